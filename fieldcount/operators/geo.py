"""Geographic operators over the site list: map extent, screen-grid clusters,
coordinate text, nearby site pairs, proximity groups and k-means regions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcount.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    mercator_cell_x,
    mercator_cell_y,
    unit_vector,
)
from fieldcount.functions.numeric import plain_decimal_text
from fieldcount.operators.clean import clean_sites


def extent(sites: DataFrame) -> DataFrame:
    """Bounding box of listed sites, NULL coordinates skipped; always one row."""
    return clean_sites(sites).agg(
        F.min("longitude").alias("min_longitude"), F.min("latitude").alias("min_latitude"),
        F.max("longitude").alias("max_longitude"), F.max("latitude").alias("max_latitude"))


def coordinates_as_text(sites: DataFrame, digits: int = 6) -> DataFrame:
    """Listed sites with coordinates as plain decimal text, rounded half to even."""
    def text(c):
        return plain_decimal_text(F.bround(F.col(c), digits), scale=digits + 2)
    return clean_sites(sites).select("site_id", "site_name",
                                     text("latitude").alias("latitude_text"),
                                     text("longitude").alias("longitude_text"))


def located(sites: DataFrame) -> DataFrame:
    """Listed sites with both coordinates."""
    return clean_sites(sites).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def cluster_points(sites: DataFrame, zoom: int = 6, cell_px: int = 80) -> DataFrame:
    """Group located sites into screen-grid cells of a Web Mercator map at
    ``zoom``; each occupied cell gives its number of sites and its centre."""
    width = 256 * (2 ** zoom) / cell_px
    pts = located(sites)
    return (pts.groupBy(mercator_cell_x(F.col("longitude"), width).cast("bigint").alias("cell_x"),
                        mercator_cell_y(F.col("latitude"), width).cast("bigint").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("n_sites"),
                 F.avg("latitude").alias("center_latitude"),
                 F.avg("longitude").alias("center_longitude")))


def site_locations(sites: DataFrame) -> DataFrame:
    """Distinct (code, latitude, longitude) of located listings."""
    return located(sites).select("site_id", "latitude", "longitude").distinct()


def nearby_pairs(locations: DataFrame, max_km: float = 2.0,
                 radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Pairs of different codes (site_a < site_b) with some locations within
    ``max_km``, and their smallest distance.

    An equi-join on a 3-D grid replaces the all-pairs comparison: points are
    placed on the sphere in Earth-centred coordinates, and the grid cell edge
    equals ``max_km``.  The straight-line (chord) distance never exceeds the
    great-circle distance, so any pair within ``max_km`` lies in the same or an
    adjacent cell; each point is matched against the 27 cells around it and the
    candidates are filtered by the exact haversine distance.  Work grows with the
    number of close pairs, not with the square of the number of sites."""
    cell = max_km / radius_km
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    pts = locations.select(
        "site_id", "latitude", "longitude",
        F.floor(x / cell).alias("gx"), F.floor(y / cell).alias("gy"), F.floor(z / cell).alias("gz"))
    neighbours = F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)])
    probes = (pts.select(F.col("site_id").alias("site_a"), F.col("latitude").alias("lat_a"),
                         F.col("longitude").alias("lon_a"), "gx", "gy", "gz",
                         F.explode(neighbours).alias("o"))
              .select("site_a", "lat_a", "lon_a",
                      (F.col("gx") + F.col("o.dx")).alias("gx"),
                      (F.col("gy") + F.col("o.dy")).alias("gy"),
                      (F.col("gz") + F.col("o.dz")).alias("gz")))
    targets = pts.select(F.col("site_id").alias("site_b"), F.col("latitude").alias("lat_b"),
                         F.col("longitude").alias("lon_b"), "gx", "gy", "gz")
    cand = probes.join(targets, on=["gx", "gy", "gz"]).filter(F.col("site_a") < F.col("site_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"), radius_km)
    return (cand.select("site_a", "site_b", dist.alias("distance_km"))
            .filter(F.col("distance_km") <= F.lit(max_km))
            .groupBy("site_a", "site_b").agg(F.min("distance_km").alias("distance_km")))


def hotspots(points: DataFrame, value: str, max_km: float = 20.0, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add ``n_neighbours``, the points within ``max_km`` (each counts itself), and ``z_score``,
    the Getis-Ord Gi* statistic: by how many standard deviations the sum of ``value`` over the
    neighbours exceeds what so many points would have by chance.

    Points of one place are added up first; then places meet those in the grid cells around
    them, as in ``nearby_pairs``.  Points without valid coordinates are left out."""
    points = points.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).checkpoint()
    total = points.agg(F.count(value).alias("n"), F.avg(value).alias("avg"), F.stddev_pop(value).alias("sd"),
                       (F.min(value) < F.max(value)).alias("differ"))
    cell = max_km / radius_km
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    places = points.groupBy("latitude", "longitude").agg(F.count(value).alias("m"), F.sum(value).alias("t")).select(
        "*", *[F.floor(c / cell).alias(name) for c, name in ((x, "gx"), (y, "gy"), (z, "gz"))])
    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = places.drop("m", "t")
    for c in ("gx", "gy", "gz"):
        around = around.withColumn("step", F.explode(near)).withColumn(c, F.col(c) + F.col("step")).drop("step")
    others = places.select("gx", "gy", "gz", "m", "t", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    sums = around.join(others, ["gx", "gy", "gz"]).filter(
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"), radius_km) <= max_km).groupBy(
        "latitude", "longitude").agg(F.sum("m").alias("n_neighbours"), F.sum("t").alias("t"))
    m, n = F.col("n_neighbours"), F.col("n")
    spread = F.col("sd") * F.sqrt(m * (n - m) / (n - 1))
    score = F.when(F.col("differ") & (m < n), (F.col("t") - m * F.col("avg")) / spread)
    return points.join(sums, ["latitude", "longitude"]).join(F.broadcast(total)).select(
        *points.columns, "n_neighbours", score.alias("z_score"))


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components by minimum-label propagation with pointer jumping.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` (undirected).  Each
    round every node takes the smallest label among its own and its neighbours',
    then the label of its label (pointer jumping, which shortens label chains
    quickly).  Labels are always ids of the same component and never increase, so
    the rounds stop exactly when no label changes -- there is no round limit.
    Labels are checkpointed every round so the plan does not grow.  Returns
    ``id`` and ``group_id`` (the smallest id in the component)."""
    und = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    und = und.checkpoint(eager=True)
    labels = nodes.select(F.col("id"), F.col("id").alias("label")).checkpoint(eager=True)
    while True:
        offered = (und.join(labels.withColumnRenamed("id", "src"), on="src")
                   .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer")))
        step = (labels.join(offered, on="id", how="left")
                .select("id", "label",
                        F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label")))
                        .alias("_new")))
        parents = labels.select(F.col("id").alias("_new"), F.col("label").alias("_jump"))
        jumped = (step.join(parents, on="_new", how="left")
                  .select("id", F.least(F.col("_new"), F.coalesce(F.col("_jump"), F.col("_new")))
                          .alias("_next"), "label"))
        jumped = jumped.checkpoint(eager=True)
        moved = jumped.filter(F.col("_next") != F.col("label")).limit(1).count()
        labels = jumped.select("id", F.col("_next").alias("label"))
        if moved == 0:
            break
    return labels.withColumnRenamed("label", "group_id")


def proximity_groups(locations: DataFrame, max_km: float = 2.0) -> DataFrame:
    """Codes grouped by chains of locations closer than ``max_km``; each code with
    the smallest code of its group and the group's size."""
    pairs = nearby_pairs(locations, max_km)
    nodes = locations.select(F.col("site_id").alias("id")).distinct()
    edges = pairs.select(F.col("site_a").alias("src"), F.col("site_b").alias("dst"))
    groups = connected_groups(nodes, edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes, on="group_id")
            .select(F.col("id").alias("site_id"), "group_id", "group_size"))


def kmeans_regions(locations: DataFrame, k: int = 8, seeds: tuple[int, ...] = (1, 2, 3),
                   max_iter: int = 300) -> DataFrame:
    """Partition locations into at most ``k`` regions by k-means on (latitude,
    longitude) with squared Euclidean distance in degrees.

    Spark ML's distributed k-means (k-means|| initialisation) runs from several
    seeds; the fit with the smallest total squared distance is kept and refined
    by Lloyd steps until no location changes region.  Regions are renumbered
    0..k'-1 and each centre is the mean of its members."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(locations)
    pts = pts.checkpoint(eager=True)
    best, best_cost = None, math.inf
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initSteps=5,
                       featuresCol="features", predictionCol="region").fit(pts)
        cost = model.summary.trainingCost
        if cost < best_cost:
            best, best_cost = model, cost
    assigned = best.transform(pts).select("site_id", "latitude", "longitude", "region")
    # Lloyd steps until no location changes region, so the result is an exact
    # fixed point even if the fit stopped at its iteration limit.  The centres
    # (at most k rows) are inlined as literals; each location picks the nearest.
    while True:
        centres = (assigned.groupBy("region")
                   .agg(F.avg("latitude").alias("center_latitude"),
                        F.avg("longitude").alias("center_longitude")))
        table = sorted((r.region, r.center_latitude, r.center_longitude)
                       for r in centres.collect())
        dist = [(F.pow(F.col("latitude") - F.lit(lat), 2) + F.pow(F.col("longitude") - F.lit(lon), 2),
                 region) for region, lat, lon in table]
        nearest = F.least(*[d for d, _ in dist]) if len(dist) > 1 else dist[0][0]
        choice = F.lit(None).cast("int")
        for d, region in reversed(dist):
            choice = F.when(d == nearest, F.lit(region)).otherwise(choice)
        own = F.lit(None).cast("double")
        for d, region in dist:
            own = F.when(F.col("region") == F.lit(region), d).otherwise(own)
        # Keep the current region on ties, so the loop cannot cycle.
        step = assigned.withColumn(
            "_next", F.when(own <= nearest, F.col("region")).otherwise(choice).cast("int"))
        step = step.checkpoint(eager=True)
        moved = step.filter(F.col("_next") != F.col("region")).limit(1).count()
        assigned = step.select("site_id", "latitude", "longitude", F.col("_next").alias("region"))
        if moved == 0:
            break
    centres = (assigned.groupBy("region")
               .agg(F.avg("latitude").alias("center_latitude"),
                    F.avg("longitude").alias("center_longitude")))
    # Dense renumbering over at most k region ids.
    renum = centres.select("region", (F.dense_rank().over(Window.orderBy("region")) - 1)
                           .cast("int").alias("_region"), "center_latitude", "center_longitude")
    return (assigned.join(F.broadcast(renum), on="region")
            .select("site_id", "latitude", "longitude", F.col("_region").alias("region"),
                    "center_latitude", "center_longitude"))

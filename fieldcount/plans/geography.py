"""Jobs over the site list: map extent, coordinate text, screen-grid clusters,
nearby pairs, proximity groups and k-means regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcount.operators import geo
from fieldcount.plans.selections import SITE_ABUNDANCE_UNROUNDED_SQL, site_abundance_unrounded
from fieldcount.sources.readers import read_sites, table_path

SITE_EXTENT_SQL = """
SELECT min(longitude) AS min_longitude, min(latitude) AS min_latitude,
       max(longitude) AS max_longitude, max(latitude) AS max_latitude
FROM sites WHERE site_id IS NOT NULL AND site_id <> ''"""


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sites(spark, table_path(data_dir, "sites"))


def site_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of all listed sites, to fit the map view."""
    return geo.extent(_sites(spark, data_dir))


def _text(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE regexp_replace(regexp_replace("
            f"CAST(CAST(round_even({c}, 6) AS DECIMAL(38, 8)) AS VARCHAR), "
            f"'(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') END")


SITE_COORDINATES_TEXT_SQL = f"""
SELECT site_id, site_name,
       CASE WHEN lt = '-0' THEN '0' ELSE lt END AS latitude_text,
       CASE WHEN ln = '-0' THEN '0' ELSE ln END AS longitude_text
FROM (SELECT site_id, site_name, {_text('latitude')} AS lt, {_text('longitude')} AS ln
      FROM sites WHERE site_id IS NOT NULL AND site_id <> '')"""


def site_coordinates_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed sites with their coordinates rendered as plain decimal text."""
    return geo.coordinates_as_text(_sites(spark, data_dir))


SITE_POINT_CLUSTERS_SQL = """
SELECT CAST(floor((longitude + 180) / 360 * 204.8) AS BIGINT) AS cell_x,
       CAST(floor((1 - asinh(tan(radians(least(greatest(latitude, -85.0511), 85.0511)))) / pi())
                  / 2 * 204.8) AS BIGINT) AS cell_y,
       CAST(count(*) AS BIGINT) AS n_sites, avg(latitude) AS center_latitude,
       avg(longitude) AS center_longitude
FROM sites
WHERE site_id IS NOT NULL AND site_id <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2"""


def site_point_clusters(spark: SparkSession, data_dir: str, zoom: int = 6,
                        cell_px: int = 80) -> DataFrame:
    """Screen-grid clusters of located sites at a zoom level, with size and centre."""
    return geo.cluster_points(_sites(spark, data_dir), zoom, cell_px)


# Distinct located listings and the haversine distance of every pair of codes.
_DISTANCE_CTES = """loc AS (
  SELECT DISTINCT site_id, latitude, longitude FROM sites
  WHERE site_id IS NOT NULL AND site_id <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT a.site_id AS site_a, b.site_id AS site_b,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km
  FROM loc a JOIN loc b ON a.site_id < b.site_id)"""

NEARBY_SITE_PAIRS_SQL = f"""
WITH {_DISTANCE_CTES}
SELECT site_a, site_b, min(distance_km) AS distance_km FROM d
WHERE distance_km <= 2.0 GROUP BY site_a, site_b"""


def nearby_site_pairs(spark: SparkSession, data_dir: str, max_km: float = 2.0) -> DataFrame:
    """Pairs of different codes located within ``max_km`` of each other."""
    return geo.nearby_pairs(geo.site_locations(_sites(spark, data_dir)), max_km)


SITE_PROXIMITY_GROUPS_SQL = f"""
WITH RECURSIVE {_DISTANCE_CTES},
links AS (
  SELECT site_a AS a, site_b AS b FROM d WHERE distance_km <= 2.0
  UNION SELECT site_b, site_a FROM d WHERE distance_km <= 2.0),
reach(site_id, group_id) AS (
  SELECT DISTINCT site_id, site_id FROM loc
  UNION SELECT l.b, r.group_id FROM reach r JOIN links l ON l.a = r.site_id),
groups AS (SELECT site_id, min(group_id) AS group_id FROM reach GROUP BY site_id)
SELECT site_id, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size
FROM groups"""


def site_proximity_groups(spark: SparkSession, data_dir: str, max_km: float = 2.0) -> DataFrame:
    """Codes grouped by chains of sites less than ``max_km`` apart."""
    return geo.proximity_groups(geo.site_locations(_sites(spark, data_dir)), max_km)


def site_kmeans_regions(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Site locations partitioned into k compact regions by k-means."""
    return geo.kmeans_regions(geo.site_locations(_sites(spark, data_dir)), k)


ABUNDANCE_HOTSPOTS_SQL = f"""
WITH points AS (
  SELECT site_id, latitude, longitude, mean_count FROM ({SITE_ABUNDANCE_UNROUNDED_SQL})
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
whole AS (SELECT count(*) AS n, avg(mean_count) AS avg, stddev_pop(mean_count) AS sd,
                 min(mean_count) < max(mean_count) AS differ FROM points),
near AS (
  SELECT a.site_id, a.latitude, a.longitude, a.mean_count, count(*) AS m, sum(b.mean_count) AS t
  FROM points a JOIN points b ON 2 * 6371.0088 * asin(least(1.0, sqrt(
    pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) <= 20
  GROUP BY ALL)
SELECT site_id, latitude, longitude, mean_count, CAST(m AS BIGINT) AS n_neighbours,
       CASE WHEN differ AND m < n THEN (t - m * avg) / (sd * sqrt(m * (n - m) / (n - 1))) END AS z_score
FROM near, whole"""


def abundance_hotspots(spark: SparkSession, data_dir: str, max_km: float = 20.0) -> DataFrame:
    """Where sites with high mean counts cluster more than chance would explain."""
    points = site_abundance_unrounded(spark, data_dir).select("site_id", "latitude", "longitude", "mean_count")
    return geo.hotspots(points, "mean_count", max_km)

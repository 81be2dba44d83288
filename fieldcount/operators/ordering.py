"""Positions and running sums in a global (or per-group) order without a window
that gathers a whole order -- or a whole large group -- into one task.

The rows are range-partitioned on (group, ordering); Spark samples the keys to
pick boundaries, so a large group spreads over several ranges.  Rows are
numbered and summed within each (range, group), and each piece is shifted by
the totals of the same group's earlier ranges.  Only one row per (range, group)
is combined across ranges, so the work stays spread over the cluster at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order: list[Column], value: str | None = None,
                   position: str = "position", running: str = "running",
                   group_by: list[str] | None = None,
                   n_ranges: int | None = None) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` (restarting in each ``group_by``
    group) and, with ``value``, the ``running`` sum of ``value`` over the rows at
    or before it.  ``order`` must be a total order within each group."""
    keys = list(group_by or [])
    spark = df.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range borders are sampled, so a second run could place rows differently.  Both uses
    # below read the rows as they were placed once.
    ranged = (df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    piece = Window.partitionBy("_range", *keys).orderBy(*order)
    local = ranged.withColumn("_pos", F.row_number().over(piece))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        local = local.withColumn(
            "_run", F.sum(value).over(piece.rowsBetween(Window.unboundedPreceding, 0)))
        aggs.append(F.sum(value).alias("_s"))
    # One row per (range, group): the rows and the sum of the group before it.
    # A group spans consecutive ranges, so there are at most ranges + groups rows.
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_piece = ranged.groupBy("_range", *keys).agg(*aggs)
    offset_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before")]
    if value is not None:
        offset_cols.append(F.sum("_s").over(before).alias("_s_before"))
    offsets = per_piece.select("_range", *[F.col(k).alias(f"_o_{k}") for k in keys], *offset_cols)
    if not keys:
        offsets = F.broadcast(offsets)      # one row per range: bounded by n
    cond = F.col("_range") == F.col("_o_range")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    out = (local.join(offsets.withColumnRenamed("_range", "_o_range"), cond, "left")
           .withColumn(position, (F.col("_n_before") + F.col("_pos")).cast("bigint")))
    if value is not None:
        run = F.when(F.col("_run").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_s_before"), F.lit(0.0)) + F.col("_run"))
        out = out.withColumn(running, run)
    drop = ["_range", "_o_range", "_pos", "_run", "_n_before", "_s_before",
            *[f"_o_{k}" for k in keys]]
    return out.drop(*[c for c in drop if c in out.columns])


def dense_rank_within(df: DataFrame, group_by: list[str], order_value: str,
                      name: str = "rank", descending: bool = True) -> DataFrame:
    """Dense rank of ``order_value`` within each group (equal values share a rank,
    ranks have no gaps), computed as the position of each value among the
    group's distinct values -- distributed, without a window per group."""
    v = F.col(order_value)
    distinct_values = df.select(*group_by, order_value).distinct()
    ranked = with_positions(distinct_values, [v.desc_nulls_last() if descending else v.asc_nulls_last()],
                            position=name, group_by=group_by)
    r = ranked.select(*[F.col(k).alias(f"_d_{k}") for k in group_by],
                      F.col(order_value).alias("_d_value"), F.col(name).cast("int").alias(name))
    cond = v.eqNullSafe(F.col("_d_value"))
    for k in group_by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_d_{k}"))
    return df.join(r, cond, "left").drop("_d_value", *[f"_d_{k}" for k in group_by])

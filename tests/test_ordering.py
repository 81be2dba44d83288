"""Positions over range partitions, against the order that they state."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldcount.operators.ordering import with_positions


def test_positions_do_not_depend_on_exchange_reuse(spark):
    n = 300_000
    rows = spark.range(n).select(((F.col("id") * 7919) % n).alias("v"), F.lit(1.0).alias("one"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = with_positions(rows, [F.col("v").asc()], "one")
        wrong = ranked.filter((F.col("position") != F.col("v") + 1) | (F.col("running") != F.col("v") + 1)).count()
        assert wrong == 0 and ranked.count() == n
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")

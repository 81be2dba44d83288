"""Column functions checked against exact arithmetic in Python."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from fieldcount.functions import haversine_km, plain_decimal_text, round_half_even


def test_round_half_even_equals_exact_rounding_of_ratios(spark):
    # Ratios rich in exact ties at 2 and 3 decimals.
    ratios = [(a, b) for a in range(0, 1000, 7) for b in (3, 7, 8, 16, 40, 80, 200, 400, 2000)]
    df = spark.createDataFrame(ratios, "a long, b long")
    got = df.select("a", "b", round_half_even(F.col("a") / F.col("b"), 2).alias("r2"),
                    round_half_even(F.col("a") / F.col("b"), 3).alias("r3")).collect()
    for r in got:
        exact = Fraction(r.a, r.b)
        for digits, value in ((2, r.r2), (3, r.r3)):
            q = Decimal(exact.numerator) / Decimal(exact.denominator)
            want = q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN)
            assert Decimal(repr(value)) == want, (r.a, r.b, digits, value, want)


def test_plain_decimal_text_matches_shortest_repr(spark):
    values = [3.0, 49.25, -123.0, 0.0, -0.0, 0.1 + 0.2, 12345678.25, 1e-7, 2.5e15, 11.67, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(plain_decimal_text(F.col("x")).alias("t")).collect()]
    for v, t in zip(values, got):
        if v is None:
            assert t is None
            continue
        want = format(Decimal(repr(v)), "f")
        if "." in want:
            want = want.rstrip("0").rstrip(".")
        if want in ("-0", ""):
            want = "0"
        assert t == want, (v, t, want)


def test_haversine_known_distance(spark):
    # One degree of latitude on the mean-radius sphere.
    df = spark.createDataFrame([(49.0, -123.0, 50.0, -123.0)], "a double, b double, c double, d double")
    d = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("d")).first().d
    assert abs(d - 6371.0088 * 3.141592653589793 / 180) < 1e-9

"""Statistical models over the survey facts, trained and applied with Spark ML.

* Detection model: logistic regression for the chance that a survey detects a
  falcon, from site, location and date.
* Peak-count model: linear regression of log peak count on site, location and
  date, used to fill gaps and flag implausible peaks.
* Reading anomaly score: how far a single reading lies from its survey's other
  readings and from its site's seasonal distribution, in robust z-units.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcount.functions.keys import key_month, key_site, month_label
from fieldcount.operators.clean import usable_readings

PROBABILITY_FLOOR = 1e-6

#: A site's own mean weighs as much as the overall mean once it has this many surveys.
PRIOR_SURVEYS = 10.0

#: One-digit months of the survey keys.
MONTHS = "123456789"


def _features(rows: DataFrame, train: DataFrame, log_odds: bool = False) -> DataFrame:
    """``rows`` with a vector ``features`` of site, location and date.

    A site counts by the mean ``label`` of its surveys in ``train``, drawn towards the
    overall mean the fewer it has; a site without any has the overall mean.  So the model
    has the same few weights for any number of sites.  ``log_odds`` is for labels of 0 and
    1.  Missing coordinates are 0 and flagged."""
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    shrunk = (F.sum("label") + F.lit(PRIOR_SURVEYS * overall)) / (F.count("label") + F.lit(PRIOR_SURVEYS))
    sites = train.groupBy(F.col("site_id").alias("_code")).agg(shrunk.alias("_mean"))
    effect = F.coalesce(F.col("_mean"), F.lit(overall))
    if log_odds:
        rate = F.least(F.greatest(effect, F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR))
        effect = F.log(rate / (1 - rate))
    numbers = {
        "_effect": effect,
        "_has_loc": (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("double"),
        "_lat": F.coalesce(F.col("latitude"), F.lit(0.0)),
        "_lon": F.coalesce(F.col("longitude"), F.lit(0.0)),
        "_day": F.coalesce(F.col("day").try_cast("double"), F.lit(0.0)),
        **{f"_month_{m}": F.col("month").eqNullSafe(m).cast("double") for m in MONTHS},
    }
    joined = rows.join(sites, F.col("site_id").eqNullSafe(F.col("_code")), "left").withColumns(numbers)
    return VectorAssembler(inputCols=list(numbers), outputCol="features").transform(joined)


def detection_examples(presence: DataFrame) -> DataFrame:
    """Distinct surveys with location, date and detection label."""
    return presence.select("record_id", "site_id", "year", "month", "day", "latitude",
                           "longitude", "detected").distinct()


def detection_model(examples: DataFrame, train_years, score_years,
                    reg_param: float = 0.01) -> DataFrame:
    """Fit on ``train_years`` and score every example of ``score_years``: one row
    per scored example with its detection probability, kept inside (0, 1)."""
    labelled = examples.withColumn("label", F.col("detected").cast("double"))
    train = labelled.filter(F.col("year").isin(list(train_years)))
    score = labelled.filter(F.col("year").isin(list(score_years)))
    # The tolerance ends the fit; with so few weights that takes tens of steps.
    model = LogisticRegression(regParam=reg_param, maxIter=1000).fit(_features(train, train, log_odds=True))
    p = vector_to_array(F.col("probability"))[1]
    clipped = F.least(F.greatest(p, F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR))
    return model.transform(_features(score, train, log_odds=True)).select(
        "record_id", "site_id", clipped.alias("probability"))


def peak_count_model(surveys_located: DataFrame, reg_param: float = 0.01,
                     flag_sigma: float = 3.0, train_years=None) -> DataFrame:
    """Predict each survey's peak count from site, location and date.

    The model is fit on counted surveys (log of 1 + peak), optionally of
    ``train_years`` only, and applied to every
    survey, zero rows included, so gaps get an expected count.  ``residual`` is
    the log ratio of observed to predicted; ``implausible`` marks counted surveys
    whose residual exceeds ``flag_sigma`` times the training residual spread."""
    labelled = surveys_located.withColumn("label", F.log1p(F.col("max_count")))
    train = labelled.filter(F.col("n_readings").isNotNull())
    if train_years is not None:
        train = train.filter(F.col("year").isin(list(train_years)))
    # So few weights are solved for directly, without iterations.
    model = LinearRegression(regParam=reg_param, solver="normal").fit(_features(train, train))
    rmse = model.summary.rootMeanSquaredError
    scored = model.transform(_features(labelled, train))
    residual = F.col("label") - F.col("prediction")
    return scored.select(
        "record_id", "site_id", "year", "max_count", "n_readings",
        F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("predicted_peak"),
        residual.alias("residual"),
        (F.col("n_readings").isNotNull() & (F.abs(residual) > F.lit(flag_sigma * rmse)))
        .alias("implausible"))


def reading_anomaly_scores(counts: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score each usable reading by how unusual it is.

    On the log scale (log of 1 + count), the reading is compared with the median
    of its survey's readings and with the median of its site's readings in the
    same month label; each distance is divided by the robust spread (median
    absolute deviation, scaled to a standard deviation, with a floor of 0.5) of
    that group.  The score is the larger of the two; readings above
    ``threshold`` are flagged.  Medians are approximate quantile sketches, so a
    site holding a large share of readings costs no more memory than any other."""
    r = (usable_readings(counts)
         .withColumns({"_x": F.log1p(F.greatest(F.col("count"), F.lit(0.0))),
                       "key_site": key_site("record_id"),
                       "month_name": month_label(key_month("record_id"))}))

    def robust(df: DataFrame, keys: list[str], tag: str) -> DataFrame:
        med = df.groupBy(*keys).agg(F.percentile_approx("_x", 0.5, 1000).alias(f"_med_{tag}"))
        dev = (df.join(med, keys).withColumn("_ad", F.abs(F.col("_x") - F.col(f"_med_{tag}")))
               .groupBy(*keys).agg(F.percentile_approx("_ad", 0.5, 1000).alias(f"_mad_{tag}")))
        return med.join(dev, keys)

    survey = robust(r, ["record_id"], "survey")
    season = robust(r, ["key_site", "month_name"], "season")
    scored = r.join(survey, "record_id").join(season, ["key_site", "month_name"])

    def z(tag: str):
        spread = F.greatest(F.col(f"_mad_{tag}") * F.lit(1.4826), F.lit(0.5))
        return F.abs(F.col("_x") - F.col(f"_med_{tag}")) / spread
    return scored.select(
        "record_id", "obs_id", "site_id", "count", "loaded_at",
        z("survey").alias("survey_z"), z("season").alias("season_z"),
        F.greatest(z("survey"), z("season")).alias("score"),
        (F.greatest(z("survey"), z("season")) > F.lit(threshold)).alias("is_anomaly"))

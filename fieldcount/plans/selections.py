"""Jobs answering the map's question: for a subject, years and months, what is
this metric at each site -- plus the map layers and legends drawn from it."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcount.operators import scales, summaries as S
from fieldcount.operators.clean import usable_readings
from fieldcount.operators.facts import (
    ABUNDANCE_COLUMNS,
    SurveyFacts,
    attach_sites,
    survey_stats,
    with_calendar,
)
from fieldcount.operators.ordering import with_positions
from fieldcount.operators.summaries import DEFAULT_MONTHS, DEFAULT_YEARS, SITE_KEYS
from fieldcount.plans.facts import survey_facts
from fieldcount.plans.reference_sql import (
    abundance_summary_ctes,
    presence_summary_ctes,
    round_even,
    scale_ctes,
    selected,
    with_facts,
)
from fieldcount.sources.readers import load_inputs
from fieldcount.sources.tables import read_table, source_tag, table_location, write_table

# Readings entered at or after this instant (UTC) count as late data.
LATE_DATA_CUTOFF = datetime(2018, 1, 1, 0, 0, 0)


def _selected(fact: str, years=DEFAULT_YEARS, months=DEFAULT_MONTHS) -> str:
    return selected(fact, years, months)


def _summary_ctes(source="abundance_fact", rounded=True, percent=True, measured=True) -> str:
    return abundance_summary_ctes(source, DEFAULT_YEARS, DEFAULT_MONTHS, rounded, percent, measured)


def abundance_of(facts: SurveyFacts, years, months, rounded: bool = True, percent: bool = True) -> DataFrame:
    """The abundance summary per site of the chosen years and month labels."""
    per_site = S.survey_abundance(S.filter_period(facts.groups, years, months), facts.located_sites)
    return S.abundance_metrics(per_site, rounded, percent)


def presence_of(facts: SurveyFacts, years, months, rounded: bool = True) -> DataFrame:
    """The falcon summary per site of the chosen years and month labels."""
    groups = S.filter_period(facts.detection_groups, years, months)
    return S.presence_metrics(S.survey_presence(groups, facts.located_sites), rounded)


def site_metric(facts: SurveyFacts, subject: str, years, months, metric: str | None = None,
                rounded: bool = True, percent: bool = True) -> DataFrame:
    """The user query: choose a subject and period, summarise per site and
    expose the chosen registered metric as ``value``."""
    metric = S.resolve_metric(subject, metric)
    if subject == "abundance":
        summary = abundance_of(facts, years, months, rounded, percent)
    else:
        summary = presence_of(facts, years, months, rounded)
    return S.select_metric(summary, metric)


# --- selections and summaries -------------------------------------------------

SURVEY_SELECTION_SQL = with_facts(
    f"SELECT * FROM {_selected('abundance_fact', ['2015'], ['August'])} AND max_count IS NOT NULL")


def survey_selection(spark: SparkSession, data_dir: str, years=("2015",),
                     months=("August",)) -> DataFrame:
    """Abundance surveys of the chosen years and month labels."""
    fact = survey_facts(spark, data_dir).abundance
    return S.drop_unmeasured(S.filter_period(fact, years, months))


SELECTION_GRAND_TOTAL_SQL = with_facts(f"""
SELECT record_id, site_id, max_count, sum(max_count) OVER () AS selection_total
FROM {_selected('abundance_fact')} AND max_count IS NOT NULL""")


def selection_grand_total(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS,
                          months=DEFAULT_MONTHS) -> DataFrame:
    """Each selected survey with the selection's total peak count attached."""
    fact = survey_facts(spark, data_dir).abundance
    sel = S.drop_unmeasured(S.filter_period(fact, years, months))
    return S.with_grand_total(sel.select("record_id", "site_id", "max_count"))


SITE_ABUNDANCE_SUMMARY_SQL = with_facts("SELECT * FROM summary", _summary_ctes())


def site_abundance_summary(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS,
                           months=DEFAULT_MONTHS) -> DataFrame:
    """Per-site surveys, total, mean and percentage share of peak counts (rounded)."""
    return abundance_of(survey_facts(spark, data_dir), years, months)


SITE_ABUNDANCE_UNROUNDED_SQL = with_facts(
    "SELECT * FROM summary", _summary_ctes(rounded=False, percent=False))


def site_abundance_unrounded(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS,
                             months=DEFAULT_MONTHS) -> DataFrame:
    """Per-site summary without rounding, share as a fraction of the total."""
    return abundance_of(survey_facts(spark, data_dir), years, months, rounded=False, percent=False)


SITE_ABUNDANCE_WITHOUT_ZERO_FILL_SQL = with_facts("SELECT * FROM summary", _summary_ctes(
    "(SELECT * FROM abundance_fact WHERE n_readings IS NOT NULL)", False, False, measured=False))


def site_abundance_without_zero_fill(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS,
                                     months=DEFAULT_MONTHS) -> DataFrame:
    """Per-site summary over counted surveys only (no zero rows), unrounded."""
    facts = survey_facts(spark, data_dir, zero_fill=False)
    return abundance_of(facts, years, months, rounded=False, percent=False)


SITE_PRESENCE_SUMMARY_SQL = with_facts(f"""
SELECT site_id, latitude, longitude,
       {round_even('sum(sighting_count)', 2)} AS total_observed,
       {round_even('avg(sighting_count)', 2)} AS mean_observed,
       CAST(sum(detected) AS BIGINT) AS n_obs, CAST(count(*) AS BIGINT) AS n_days,
       {round_even('sum(detected) / count(*)', 3)} AS probs
FROM {_selected('presence_fact')}
GROUP BY site_id, latitude, longitude""")


def site_presence_summary(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS,
                          months=DEFAULT_MONTHS) -> DataFrame:
    """Per-site falcons seen, detections, surveys and detection probability."""
    return presence_of(survey_facts(spark, data_dir), years, months)


SITE_METRIC_SELECTION_SQL = with_facts(f"""
SELECT site_id, latitude, longitude, 'mean_observed' AS metric,
       CAST({round_even('avg(sighting_count)', 2)} AS DOUBLE) AS value
FROM {_selected('presence_fact', ['2014', '2015', '2016'], ['July', 'August'])}
GROUP BY site_id, latitude, longitude""")


def site_metric_selection(spark: SparkSession, data_dir: str, subject: str = "presence",
                          years=("2014", "2015", "2016"), months=("July", "August"),
                          metric: str | None = "mean_observed") -> DataFrame:
    """One registered metric per site for a subject, years and months."""
    return site_metric(survey_facts(spark, data_dir), subject, years, months, metric)


# --- map layers and legends -----------------------------------------------------

def _default_values(spark: SparkSession, data_dir: str, subject: str, metric: str) -> DataFrame:
    """Per-site values of the default selection, materialised once.

    Scales read the values twice (their range, then each row); the per-site
    table -- one row per site location -- is checkpointed to the shared
    checkpoint folder so the fact build behind it runs once and the lineage is
    cut."""
    values = site_metric(survey_facts(spark, data_dir), subject, DEFAULT_YEARS, DEFAULT_MONTHS, metric)
    return values.checkpoint(eager=True)


_BIN_SQL = ("CAST(CASE WHEN value IS NULL THEN NULL WHEN lo = hi THEN 0 ELSE "
            "least(floor(value / step + 1e-7), i1 - 1) - i0 END AS INTEGER)")


def _values_cte(metric: str, summary: str = "summary") -> str:
    return (f"vals AS (SELECT site_id, latitude, longitude, CAST({metric} AS DOUBLE) AS value "
            f"FROM {summary})")


SITE_METRIC_MARKERS_SQL = with_facts(f"""
SELECT site_id, latitude, longitude, value, {_BIN_SQL} AS bin,
       CASE WHEN value IS NOT NULL THEN 'Site:  ' || site_id || ' <br/> Number of Counts : '
            || CAST(CAST(value AS BIGINT) AS VARCHAR) END AS label
FROM vals, rngb WHERE latitude IS NOT NULL AND longitude IS NOT NULL""",
    _summary_ctes() + ",\n" + _values_cte("n_counts") + ",\n" + scale_ctes("vals"))

def site_metric_markers(spark: SparkSession, data_dir: str, subject: str = "abundance",
                        metric: str = "n_counts") -> DataFrame:
    """Map markers for the default selection: located sites with value, bin, label."""
    values = _default_values(spark, data_dir, subject, metric)
    return scales.marker_table(values, S.resolve_metric(subject, metric))


def site_presence_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers of all falcon metrics for the default selection: one row per metric and
    located site, with value, bin and popup label."""
    layers = []
    for metric in ("probs", "total_observed", "mean_observed"):
        markers = site_metric_markers(spark, data_dir, "presence", metric)
        layers.append(markers.select(*SITE_KEYS, F.lit(metric).alias("metric"), F.col("value").cast("double").alias("value"),
                                     "bin", "label"))
    return reduce(DataFrame.unionByName, layers)


METRIC_VALUE_BINS_SQL = with_facts(f"""
SELECT site_id, latitude, longitude, value, {_BIN_SQL} AS bin FROM vals, rngb""",
    presence_summary_ctes(DEFAULT_YEARS, DEFAULT_MONTHS) + ",\n" + _values_cte("probs", "psummary")
    + ",\n" + scale_ctes("vals"))


def metric_value_bins(spark: SparkSession, data_dir: str, subject: str = "presence",
                      metric: str = "probs") -> DataFrame:
    """Each site's value and its bin on a five-bin round-edged scale."""
    values = _default_values(spark, data_dir, subject, metric)
    return scales.bin_values(values).select(*SITE_KEYS, "value", "bin")


METRIC_SCALED_VALUES_SQL = with_facts("""
SELECT site_id, latitude, longitude, value,
       CASE WHEN value IS NULL THEN NULL WHEN lo = hi THEN 0.5
            ELSE (value - lo) / (hi - lo) END AS scaled
FROM vals, rngb""", _summary_ctes() + ",\n" + _values_cte("mean_count") + ",\n" + scale_ctes("vals"))


def metric_scaled_values(spark: SparkSession, data_dir: str, subject: str = "abundance",
                         metric: str = "mean_count") -> DataFrame:
    """Each site's value min-max scaled to [0, 1]."""
    values = _default_values(spark, data_dir, subject, metric)
    return scales.scale_values(values).select(*SITE_KEYS, "value", "scaled")


METRIC_LEGEND_BINS_SQL = with_facts(f"""
SELECT CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN lo = hi THEN lo ELSE (i0 + b.bin) * step END AS lower,
       CASE WHEN lo = hi THEN hi ELSE (i0 + b.bin + 1) * step END AS upper,
       CAST((SELECT count(*) FROM vals, rngb r2 WHERE vals.value IS NOT NULL AND
             (CASE WHEN r2.lo = r2.hi THEN 0 ELSE least(floor(vals.value / r2.step + 1e-7), r2.i1 - 1)
                   - r2.i0 END) = b.bin) AS BIGINT) AS n_sites
FROM rngb, LATERAL (SELECT unnest(range(0, CAST(CASE WHEN lo = hi THEN 1 ELSE i1 - i0 END AS BIGINT)))
                    AS bin) b
WHERE lo IS NOT NULL""", _summary_ctes() + ",\n" + _values_cte("sum_count") + ",\n" + scale_ctes("vals"))


def metric_legend_bins(spark: SparkSession, data_dir: str, subject: str = "abundance",
                       metric: str = "sum_count") -> DataFrame:
    """Legend rows of a five-bin scale: edges and number of sites per bin."""
    return scales.legend_bins(_default_values(spark, data_dir, subject, metric))


METRIC_LEGEND_CONTINUOUS_SQL = with_facts("""
SELECT k * tick_step AS tick, (k * tick_step - lo) / (hi - lo) AS position
FROM rngb, LATERAL (SELECT unnest(range(CAST(ceil(lo / tick_step - 1e-7) AS BIGINT),
                                        CAST(floor(hi / tick_step + 1e-7) AS BIGINT) + 1)) AS k) t
WHERE lo IS NOT NULL AND lo <> hi
UNION ALL
SELECT lo AS tick, 0.5 AS position FROM rngb WHERE lo IS NOT NULL AND lo = hi""",
    _summary_ctes() + ",\n" + _values_cte("mean_count") + ",\n" + scale_ctes("vals"))


def metric_legend_continuous(spark: SparkSession, data_dir: str, subject: str = "abundance",
                             metric: str = "mean_count") -> DataFrame:
    """Legend ticks of a continuous scale with their positions."""
    return scales.legend_ticks(_default_values(spark, data_dir, subject, metric))


# --- rankings over the default selection ---------------------------------------------

def _site_order(first: Column) -> list[Column]:
    return [first, F.col("site_id").asc_nulls_first(), F.col("latitude").asc_nulls_first(),
            F.col("longitude").asc_nulls_first()]


_SITE_ORDER_SQL = ("sum_count DESC, site_id NULLS FIRST, latitude NULLS FIRST, "
                   "longitude NULLS FIRST")

TOP_SITES_BY_TOTAL_SQL = with_facts(f"""
SELECT CAST(row_number() OVER (ORDER BY {_SITE_ORDER_SQL}) AS INTEGER) AS rank,
       site_id, latitude, longitude, sum_count, n_counts
FROM summary ORDER BY {_SITE_ORDER_SQL} LIMIT 10""", _summary_ctes())


def top_sites_by_total(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k sites with the largest total peak count in the default selection.

    Spark plans order-by-limit as a per-partition top-k followed by a merge of k
    rows per partition; numbering happens on those k rows only."""
    summary = site_abundance_summary(spark, data_dir)
    order = _site_order(F.col("sum_count").desc())
    top = summary.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *SITE_KEYS, "sum_count", "n_counts")


SITE_PARETO_SHARE_SQL = with_facts(f"""
SELECT CAST(row_number() OVER w AS BIGINT) AS position, site_id, latitude, longitude, sum_count,
       sum(prop_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share
FROM summary WINDOW w AS (ORDER BY {_SITE_ORDER_SQL})""", _summary_ctes(rounded=False, percent=False))


def site_pareto_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites largest first with their cumulative share of the selection total."""
    summary = site_abundance_unrounded(spark, data_dir)
    order = _site_order(F.col("sum_count").desc_nulls_last())
    ranked = with_positions(summary, order, "prop_count", running="cum_share")
    return ranked.select("position", *SITE_KEYS, "sum_count", "cum_share")


# --- precomputed selections ---------------------------------------------------------

def _full_outer(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` with NULL matching NULL; keys coalesced."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "full")
    return joined.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                         *[c for c in joined.columns
                           if c not in keys and not c.startswith("_r_")])


SITE_METRIC_ALL_SELECTIONS_SQL = with_facts("""
SELECT coalesce(abs.year, pr.year) AS year, coalesce(abs.month_name, pr.month_name) AS month_name,
       coalesce(abs.site_id, pr.site_id) AS site_id, coalesce(abs.latitude, pr.latitude) AS latitude,
       coalesce(abs.longitude, pr.longitude) AS longitude,
       n_counts, sum_count, mean_count, prop_count, total_observed, mean_observed, probs
FROM abs FULL OUTER JOIN pr
  ON abs.year = pr.year AND abs.month_name = pr.month_name
 AND abs.site_id IS NOT DISTINCT FROM pr.site_id
 AND abs.latitude IS NOT DISTINCT FROM pr.latitude
 AND abs.longitude IS NOT DISTINCT FROM pr.longitude""", f"""ab AS (
  SELECT year, month_name, site_id, latitude, longitude, CAST(count(*) AS BIGINT) AS n_counts,
         sum(max_count) AS sum_count, {round_even('avg(max_count)', 2)} AS mean_count
  FROM {_selected('abundance_fact', S.ALL_YEARS, S.ALL_MONTHS)} AND max_count IS NOT NULL
  GROUP BY year, month_name, site_id, latitude, longitude),
tot AS (SELECT year, month_name, sum(sum_count) AS total FROM ab GROUP BY year, month_name),
abs AS (
  SELECT ab.*, CASE WHEN tot.total <> 0 THEN {round_even('100.0 * sum_count / tot.total', 2)} END
         AS prop_count
  FROM ab JOIN tot USING (year, month_name)),
pr AS (
  SELECT year, month_name, site_id, latitude, longitude,
         {round_even('sum(sighting_count)', 2)} AS total_observed,
         {round_even('avg(sighting_count)', 2)} AS mean_observed,
         {round_even('sum(detected) / count(*)', 3)} AS probs
  FROM {_selected('presence_fact', S.ALL_YEARS, S.ALL_MONTHS)}
  GROUP BY year, month_name, site_id, latitude, longitude)""")


def all_selection_metrics(facts: SurveyFacts, years=S.ALL_YEARS, months=S.ALL_MONTHS) -> DataFrame:
    """Every metric for every single (year, month label) selection, in one pass.

    Instead of one job per selection, the summaries are grouped by (year, month
    label, site).  The selection totals are one row per selection -- at most
    len(years) * len(months) rows -- so broadcasting them is bounded by the
    parameters, not by the data."""
    keys = ["year", "month_name", *SITE_KEYS]
    by = ("year", "month_name")
    ab = S.survey_abundance(S.filter_period(facts.groups, years, months), facts.located_sites, by)
    totals = ab.groupBy("year", "month_name").agg(F.sum("sum_count").alias("_total"))
    ab = (ab.join(F.broadcast(totals), on=["year", "month_name"], how="left")
          .select(*keys, "n_counts", "sum_count",
                  S.round_half_even(F.col("mean_count"), 2).alias("mean_count"),
                  S.round_half_even(F.lit(100.0) * F.col("sum_count")
                                    / F.when(F.col("_total") != 0, F.col("_total")), 2)
                  .alias("prop_count")))
    pr = S.presence_metrics(S.survey_presence(
        S.filter_period(facts.detection_groups, years, months), facts.located_sites, by)
    ).drop("n_obs", "n_days")
    return _full_outer(ab, pr, keys).select(
        *keys, "n_counts", "sum_count", "mean_count", "prop_count",
        "total_observed", "mean_observed", "probs")


def site_metric_all_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute all seven metrics for every single year and month label and
    write them partitioned by year and month label for fast map requests."""
    table = all_selection_metrics(survey_facts(spark, data_dir))
    path = table_location(spark, "site_metrics", source_tag(data_dir))
    write_table(table, path, partition_by=["year", "month_name"])
    return read_table(spark, path, table.schema).select(*table.columns)


# --- late data -------------------------------------------------------------------------

def entered_before(cutoff: datetime) -> Column:
    """Readings entered before the cutoff, or with no entry time.  Entry times
    are UTC wall-clock values without a zone, so the cutoff is compared the same
    way, whatever the session's time zone."""
    at = F.to_timestamp_ntz(F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")))
    return F.col("loaded_at").isNull() | (F.col("loaded_at") < at)


def late_data_restatement(spark: SparkSession, data_dir: str,
                          cutoff: datetime = LATE_DATA_CUTOFF) -> DataFrame:
    """Default site summary before and after readings entered at or after the
    cutoff, per site, with a flag for sites whose numbers changed."""
    inputs = load_inputs(spark, data_dir)

    def summary(facts: SurveyFacts, tag: str) -> DataFrame:
        s = abundance_of(facts, DEFAULT_YEARS, DEFAULT_MONTHS, rounded=False, percent=False)
        return s.select(*SITE_KEYS, F.col("n_counts").alias(f"n_counts_{tag}"),
                        F.col("sum_count").alias(f"sum_count_{tag}"))

    before = summary(SurveyFacts(inputs, readings_filter=entered_before(cutoff)), "before")
    after = summary(SurveyFacts(inputs), "after")
    joined = _full_outer(before, after, SITE_KEYS)
    changed = (~F.col("n_counts_before").eqNullSafe(F.col("n_counts_after"))
               | ~F.col("sum_count_before").eqNullSafe(F.col("sum_count_after")))
    return joined.select(*SITE_KEYS, "n_counts_before", "sum_count_before",
                         "n_counts_after", "sum_count_after", changed.alias("changed"))


def merge_late_readings(table: DataFrame, late_counts: DataFrame, facts: SurveyFacts) -> DataFrame:
    """Merge readings entered later into an abundance table, by survey key.

    Surveys that gained usable readings are recomputed from all their readings
    (``facts`` over the full reading history) and replace every row of that key
    -- counted rows and zero rows alike.  Re-applying the same readings yields
    the same table, so the merge is idempotent."""
    changed = usable_readings(late_counts).select("record_id").distinct()
    readings = facts.usable.join(changed, on="record_id", how="left_semi")
    recomputed = attach_sites(with_calendar(survey_stats(readings)), facts.located_sites)
    kept = table.join(changed, on="record_id", how="left_anti")
    return kept.select(*ABUNDANCE_COLUMNS).unionByName(recomputed.select(*ABUNDANCE_COLUMNS))


ABUNDANCE_INCREMENTAL_MERGE_SQL = with_facts("SELECT * FROM abundance_fact")


def abundance_incremental_merge(spark: SparkSession, data_dir: str,
                                cutoff: datetime = LATE_DATA_CUTOFF) -> DataFrame:
    """Store the abundance table as of the cutoff, merge the later readings into
    it by survey key, store the result and return it."""
    inputs = load_inputs(spark, data_dir)
    base = SurveyFacts(inputs, readings_filter=entered_before(cutoff)).abundance
    base_path = table_location(spark, "incremental", "abundance_at_cutoff", source_tag(data_dir))
    write_table(base, base_path)
    stored = read_table(spark, base_path, base.schema)
    late = inputs.counts.filter(~entered_before(cutoff))
    merged = merge_late_readings(stored, late, SurveyFacts(inputs))
    merged_path = table_location(spark, "incremental", "abundance_merged", source_tag(data_dir))
    write_table(merged, merged_path)
    return read_table(spark, merged_path, merged.schema).select(*merged.columns)

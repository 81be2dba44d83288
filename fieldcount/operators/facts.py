"""Per-survey fact tables.

``abundance``: one row per counted survey (its peak, mean, spread, total and number
of usable shorebird readings), plus one zero row per logged survey that has no
usable reading -- a survey that found nothing is a zero, not a missing row.

``presence``: every abundance row with a 0/1 falcon detection flag and the mean
number of falcons seen.

Both tables are matched to the site list by code; a code listed k times yields k
rows, exactly as an ordinary left join does.  Readings and log lines are grouped in
one pass into survey groups, each with the number of log lines it stands for.
Sightings join these groups, and site summaries and analyses use them directly;
only the fact tables themselves repeat rows and join the site list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcount.functions.keys import key_site, month_label, parse_count, survey_date
from fieldcount.operators.clean import clean_sites, usable_readings, with_key_parts
from fieldcount.sources.readers import SurveyInputs

ABUNDANCE_COLUMNS = [
    "record_id", "site_id", "year", "month", "day", "month_name",
    "max_count", "avg_count", "sd_count", "total_count", "n_readings",
    "site_name", "latitude", "longitude",
]

PRESENCE_COLUMNS = [
    "record_id", "site_id", "year", "month", "day", "month_name", "survey_date",
    "n_sightings", "mean_sighted", "detected", "sighting_count",
    "site_name", "latitude", "longitude",
]

SITE_COLUMNS = ["site_name", "latitude", "longitude"]

# Columns that identify one survey in the distinct-survey view.
SURVEY_COLUMNS = [
    "record_id", "site_id", "year", "month", "day", "month_name", "max_count", "n_readings",
]


def reading_statistics() -> dict[str, Column]:
    """Peak, mean, sample sd and total of the readings of a group."""
    return {"max_count": F.max("count"), "avg_count": F.avg("count"),
            "sd_count": F.stddev_samp("count"), "total_count": F.sum("count")}


def survey_stats(usable: DataFrame) -> DataFrame:
    """Per counted survey: peak, mean, sample sd, total and number of readings.

    The site is taken from the survey key, not from the typed site code.  Grouping
    by the survey key is not skewed by busy sites (a survey has tens of
    readings), and Spark combines partial aggregates before the shuffle.
    """
    return (usable.groupBy("record_id")
            .agg(*[c.alias(name) for name, c in reading_statistics().items()],
                 F.count(F.lit(1)).alias("n_readings"))
            .select("record_id", key_site("record_id").alias("site_id"),
                    "max_count", "avg_count", "sd_count", "total_count", "n_readings"))


def counted_surveys(usable: DataFrame) -> DataFrame:
    """Distinct keys of surveys with at least one usable reading."""
    return usable.select("record_id").distinct()


def missing_surveys(survey_log: DataFrame, counted: DataFrame) -> DataFrame:
    """Logged surveys (repeats kept) whose key has no usable reading.

    An anti join, not ``NOT IN``: a NULL key on either side never drops rows.
    """
    return (survey_log.join(counted.select("record_id"), on="record_id", how="left_anti")
            .select("x", "record_id", "site_id"))


def survey_groups(usable: DataFrame, survey_log: DataFrame) -> DataFrame:
    """Counted surveys, and logged surveys without a usable reading as zeros.

    A counted survey is one row.  A survey that found nothing is one row per site code
    typed in the log, with peak, mean and total 0 and neither sd nor number of readings.
    ``n_rows`` says how many log lines the row stands for (1 if counted).  Readings
    and log lines are grouped together, so the readings are read once.
    """
    reading = usable.select("record_id", F.lit(None).cast("string").alias("typed_site"),
                            F.lit(False).alias("logged"), "count")
    line = survey_log.select("record_id", F.col("site_id").alias("typed_site"),
                             F.lit(True).alias("logged"), F.lit(None).cast("double").alias("count"))
    groups = (reading.unionByName(line).groupBy("record_id", "typed_site", "logged")
              .agg(*[c.alias(name) for name, c in reading_statistics().items()],
                   F.count(F.lit(1)).alias("n")))
    logged = F.col("logged")
    never_counted = F.min("logged").over(Window.partitionBy("record_id"))

    def if_counted(value: Column, otherwise: Column) -> Column:
        return F.when(logged, otherwise).otherwise(value)

    return (groups.withColumn("never_counted", never_counted)
            .filter(~logged | F.col("never_counted"))
            .select("record_id",
                    if_counted(key_site("record_id"), F.col("typed_site")).alias("site_id"),
                    *[if_counted(F.col(c), F.lit(0.0)).alias(c) for c in ("max_count", "avg_count")],
                    "sd_count",
                    if_counted(F.col("total_count"), F.lit(0.0)).alias("total_count"),
                    F.when(~logged, F.col("n")).alias("n_readings"),
                    if_counted(F.lit(1).cast("bigint"), F.col("n")).alias("n_rows")))


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Every row as often as ``times`` says (at least 1)."""
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), times))
    return df.withColumn("_copy", copies).drop("_copy")


def with_calendar(df: DataFrame) -> DataFrame:
    """Add year, month, day and month label decoded from the survey key."""
    return with_key_parts(df).withColumn("month_name", month_label("month"))


def attach_sites(df: DataFrame, located_sites: DataFrame) -> DataFrame:
    """Left join adding site name and coordinates by site code.

    Unmatched rows keep NULL coordinates; a code listed k times gives k rows.  The
    site list is a dimension: Spark's adaptive execution broadcasts it when its
    measured size is under the broadcast threshold, and otherwise runs a
    sort-merge join whose skewed partitions (busy sites) it splits.
    """
    return df.join(located_sites.select("site_id", *SITE_COLUMNS), on="site_id", how="left")


def sighting_stats(sightings: DataFrame) -> DataFrame:
    """Per survey key and typed site: number of sighting rows, mean parsed count
    (NULL if none is numeric) and ``observed = 1`` -- any sighting is a detection."""
    return (sightings.groupBy("record_id", "site_id")
            .agg(F.count(F.lit(1)).alias("n_sightings"),
                 F.avg(parse_count("count")).alias("mean_sighted"))
            .withColumn("observed", F.lit(1)))


def align_sightings(spine: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach sighting groups to every survey row by (record_id, site_id), NULL
    matching NULL.  Groups that match no survey are dropped; unmatched surveys get
    ``detected = 0`` and ``sighting_count = 0``."""
    g = groups.select(
        F.col("record_id").alias("_g_record_id"),
        F.col("site_id").alias("_g_site_id"),
        "n_sightings", "mean_sighted", "observed")
    cond = (F.col("record_id").eqNullSafe(F.col("_g_record_id"))
            & F.col("site_id").eqNullSafe(F.col("_g_site_id")))
    joined = spine.join(g, cond, "left").drop("_g_record_id", "_g_site_id")
    return fill_presence(joined).drop("observed")


def fill_presence(joined: DataFrame) -> DataFrame:
    """Detection flag and falcons seen after matching sighting groups: 1 and the
    mean count when a group matched (a missing mean becomes 0), else 0 and 0."""
    return (joined.withColumn("detected", F.coalesce(F.col("observed"), F.lit(0)))
            .withColumn("sighting_count", F.coalesce(F.col("mean_sighted"), F.lit(0.0))))


def survey_date_of(df: DataFrame) -> Column:
    return survey_date(F.col("year"), F.col("month"), F.col("day"))


def presence_from_abundance(abundance: DataFrame, groups: DataFrame,
                            located_sites: DataFrame) -> DataFrame:
    """Presence rows over an abundance table: every abundance row (site
    multiplicity included) with its sighting group, matched to the site list
    once more.  Used when the abundance table is already built and stored."""
    spine = abundance.select("record_id", "site_id", "year", "month", "day", "month_name")
    spine = spine.withColumn("survey_date", survey_date_of(spine))
    return attach_sites(align_sightings(spine, groups), located_sites).select(*PRESENCE_COLUMNS)


@dataclass
class SurveyFacts:
    """Lazily built fact tables over one set of raw inputs.

    Every attribute is a DataFrame plan; nothing runs until an action.  With
    ``readings_filter`` only the readings passing it are used (e.g. the readings
    entered before a cutoff).  With ``zero_fill=False`` logged surveys without
    readings are left out (counted surveys only).
    """

    inputs: SurveyInputs
    zero_fill: bool = True
    readings_filter: Column | None = None

    @cached_property
    def located_sites(self) -> DataFrame:
        return clean_sites(self.inputs.sites)

    @cached_property
    def usable(self) -> DataFrame:
        counts = self.inputs.counts
        if self.readings_filter is not None:
            counts = counts.filter(self.readings_filter)
        return usable_readings(counts)

    @cached_property
    def stats(self) -> DataFrame:
        return survey_stats(self.usable)

    @cached_property
    def missing(self) -> DataFrame:
        return missing_surveys(self.inputs.survey_log, self.stats)

    @cached_property
    def groups(self) -> DataFrame:
        """Survey groups with calendar columns and ``n_rows``, the number of abundance
        rows of each before the site join."""
        if self.zero_fill:
            return with_calendar(survey_groups(self.usable, self.inputs.survey_log))
        return with_calendar(self.stats.withColumn("n_rows", F.lit(1).cast("bigint")))

    @cached_property
    def core(self) -> DataFrame:
        """Abundance rows before the site join: one per counted survey plus one per
        zero log row, with calendar columns."""
        return (repeat_rows(self.groups, F.col("n_rows"))
                .select(*[c for c in ABUNDANCE_COLUMNS if c not in SITE_COLUMNS]))

    @cached_property
    def abundance(self) -> DataFrame:
        return attach_sites(self.core, self.located_sites).select(*ABUNDANCE_COLUMNS)

    @cached_property
    def surveys(self) -> DataFrame:
        """Distinct surveys: abundance rows with repeats from the log or from the
        site list counted once."""
        return self.groups.select(*SURVEY_COLUMNS)

    @cached_property
    def sighting_groups(self) -> DataFrame:
        return sighting_stats(self.inputs.sightings)

    @cached_property
    def detection_groups(self) -> DataFrame:
        """Survey groups with their detection flag and falcons seen."""
        spine = self.groups.select("record_id", "site_id", "year", "month", "day", "month_name", "n_rows")
        return align_sightings(spine, self.sighting_groups)

    @cached_property
    def presence(self) -> DataFrame:
        """Presence fact: the spine is the abundance table (k rows for a code
        listed k times), matched to the site list once more, hence k*k rows.  One
        join does both: each listing carries k."""
        listed = F.count(F.lit(1)).over(Window.partitionBy("site_id"))
        listings = self.located_sites.withColumn("n_listed", listed)
        spine = self.detection_groups.withColumn("survey_date", survey_date_of(self.detection_groups))
        located = spine.join(listings, on="site_id", how="left")
        times = F.col("n_rows") * F.coalesce(F.col("n_listed"), F.lit(1))
        return repeat_rows(located, times).select(*PRESENCE_COLUMNS)

    @cached_property
    def survey_detections(self) -> DataFrame:
        """Distinct surveys with their detection flag and falcons seen."""
        return align_sightings(self.surveys, self.sighting_groups)

    def spine(self) -> DataFrame:
        """Every abundance row's keys and calendar date, repeats kept."""
        a = self.abundance.select("record_id", "site_id", "year", "month", "day")
        return a.withColumn("survey_date", survey_date_of(a))

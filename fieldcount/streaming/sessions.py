"""Data-entry sessions per site, kept current while readings stream in.

Rows come in any order and none may be dropped, so windows that close do not fit.  The
stream keeps a small summary per survey and day of entry instead.  All rows of one site and
day belong to the same session, as no gap within a day reaches 24 hours.  Sessions are then
put together from whole days, and a late row that fills a gap joins two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from fieldcount.functions.keys import key_site
from fieldcount.operators.clean import non_header_readings
from fieldcount.sources.readers import COUNTS_SCHEMA, table_path
from fieldcount.streaming.changelog import ChangelogTable
from fieldcount.streaming.jobs import job_location, keep_changes, stream_files

ENTRY_DAYS_SCHEMA = StructType([
    StructField("record_id", StringType()), StructField("entry_day", DateType()),
    StructField("first_entry", TimestampNTZType()), StructField("last_entry", TimestampNTZType()),
    StructField("n_rows", LongType()),
])


def maintain_entry_days(spark: SparkSession, source: str, location: str) -> ChangelogTable:
    """Keep the first and last entry and the number of rows per survey and day current."""
    table = ChangelogTable(spark, f"{location}/table", ["record_id", "entry_day"], ENTRY_DAYS_SCHEMA)
    rows = non_header_readings(stream_files(spark, source, COUNTS_SCHEMA)).filter(F.col("loaded_at").isNotNull())
    days = rows.groupBy("record_id", F.to_date("loaded_at").alias("entry_day")).agg(
        F.min("loaded_at").alias("first_entry"), F.max("loaded_at").alias("last_entry"), F.count("*").alias("n_rows"))
    keep_changes(days, table, f"{location}/checkpoint")
    return table


def entry_sessions(days: DataFrame) -> DataFrame:
    """Runs of entries of one site without a break of more than 24 hours."""
    days = days.withColumn("key_site", key_site())
    by_day = days.groupBy("key_site", "entry_day").agg(F.min("first_entry").alias("first_entry"), F.max("last_entry").alias("last_entry"))
    site = Window.partitionBy("key_site").orderBy("entry_day")
    pause = F.lag("last_entry").over(site) + F.expr("INTERVAL 24 HOURS") < F.col("first_entry")
    begins = by_day.withColumn("start", F.when(F.coalesce(pause, F.lit(True)), F.col("first_entry")))
    placed = begins.select(F.col("key_site").alias("site"), F.col("entry_day").alias("day"), F.max("start").over(site).alias("session_start"))
    return days.join(placed, F.col("key_site").eqNullSafe(F.col("site")) & (F.col("entry_day") == F.col("day"))).groupBy(
        "key_site", "session_start").agg(
        F.max("last_entry").alias("session_end"), F.sum("n_rows").alias("n_rows"),
        F.count_distinct("record_id").alias("n_surveys"))


ENTRY_SESSIONS_STREAM_SQL = """
WITH rows AS (
  SELECT substr(record_id, 1, 4) AS key_site, record_id, loaded_at FROM counts
  WHERE record_id <> 'RecordID' AND loaded_at IS NOT NULL),
marked AS (
  SELECT *, coalesce(loaded_at - lag(loaded_at) OVER (PARTITION BY key_site ORDER BY loaded_at) > INTERVAL 24 HOURS, true) AS begins
  FROM rows),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY key_site ORDER BY loaded_at) AS session FROM marked)
SELECT key_site, min(loaded_at) AS session_start, max(loaded_at) AS session_end, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT record_id) AS BIGINT) AS n_surveys
FROM numbered GROUP BY key_site, session"""


def entry_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each site's field sheets were worked through, by a stream over the readings."""
    source = table_path(data_dir, "counts")
    return entry_sessions(maintain_entry_days(spark, source, job_location(spark, "entry_days", source)).current())

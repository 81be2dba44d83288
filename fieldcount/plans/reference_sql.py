"""Building blocks for reference SQL (DuckDB dialect) that states what the jobs
compute, table by table, in plain SQL.  The test-suite runs these statements over
the same inputs registered as views named ``sites``, ``survey_log``, ``counts`` and
``sightings`` and compares the results with the Spark jobs."""

# Plain decimal number after trimming blanks (exponent allowed).
DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parsed(text: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({text}), '{DECIMAL_RE}') "
            f"THEN TRY_CAST(trim({text}) AS DOUBLE) END")


def key_date(rid: str) -> str:
    return (f"TRY_CAST(try_strptime(substr({rid},5,4) || '-' || substr({rid},9,1) || '-' || "
            f"substr({rid},10,2), '%Y-%m-%d') AS DATE)")


def round_even(x: str, d: int) -> str:
    k = 10 ** d
    return f"(round_even(round(({x}) * {k}, 6), 0) / {k})"


MONTH_NAME = ("CASE WHEN substr(record_id,9,1) = '7' THEN 'July' "
              "WHEN substr(record_id,9,1) IS NOT NULL THEN 'August' END")

# Common table expressions for the two fact tables and the distinct-survey view.
FACT_CTES = f"""
located_sites AS (
  SELECT site_id, site_name, latitude, longitude FROM sites
  WHERE site_id IS NOT NULL AND site_id <> ''),
usable AS (
  SELECT * FROM counts WHERE record_id <> 'RecordID' AND count IS NOT NULL),
stats AS (
  SELECT record_id, substr(record_id,1,4) AS site_id,
         max(count) AS max_count, avg(count) AS avg_count, stddev_samp(count) AS sd_count,
         sum(count) AS total_count, CAST(count(*) AS BIGINT) AS n_readings
  FROM usable GROUP BY record_id),
zeros AS (
  SELECT l.record_id, l.site_id, 0.0::DOUBLE AS max_count, 0.0::DOUBLE AS avg_count,
         NULL::DOUBLE AS sd_count, 0.0::DOUBLE AS total_count, NULL::BIGINT AS n_readings
  FROM survey_log l WHERE NOT EXISTS (SELECT 1 FROM stats s WHERE s.record_id = l.record_id)),
core AS (
  SELECT record_id, site_id, substr(record_id,5,4) AS year, substr(record_id,9,1) AS month,
         substr(record_id,10,2) AS day, {MONTH_NAME} AS month_name,
         max_count, avg_count, sd_count, total_count, n_readings
  FROM (SELECT * FROM stats UNION ALL SELECT * FROM zeros)),
abundance_fact AS (
  SELECT c.record_id, c.site_id, c.year, c.month, c.day, c.month_name, c.max_count,
         c.avg_count, c.sd_count, c.total_count, c.n_readings,
         s.site_name, s.latitude, s.longitude
  FROM core c LEFT JOIN located_sites s ON c.site_id = s.site_id),
sighting_groups AS (
  SELECT record_id, site_id, CAST(count(*) AS BIGINT) AS n_sightings,
         avg({parsed('count')}) AS mean_sighted
  FROM sightings GROUP BY record_id, site_id),
presence_fact AS (
  SELECT a.record_id, a.site_id, a.year, a.month, a.day, a.month_name,
         {key_date('a.record_id')} AS survey_date,
         g.n_sightings, g.mean_sighted,
         CAST(CASE WHEN g.n_sightings IS NULL THEN 0 ELSE 1 END AS INTEGER) AS detected,
         coalesce(g.mean_sighted, 0.0) AS sighting_count,
         s.site_name, s.latitude, s.longitude
  FROM abundance_fact a
  LEFT JOIN sighting_groups g
    ON a.record_id IS NOT DISTINCT FROM g.record_id AND a.site_id IS NOT DISTINCT FROM g.site_id
  LEFT JOIN located_sites s ON a.site_id = s.site_id),
surveys AS (
  SELECT DISTINCT record_id, site_id, year, month, day, month_name, max_count, n_readings
  FROM abundance_fact),
presence_surveys AS (
  SELECT DISTINCT record_id, site_id, year, month, month_name, detected, sighting_count
  FROM presence_fact)
"""


def with_facts(select: str, ctes: str = "") -> str:
    """A full statement: the fact CTEs, then ``ctes`` (more CTEs), then ``select``."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {FACT_CTES}{extra}\n{select}"


def in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def selected(fact: str, years, months) -> str:
    """``fact`` rows of the chosen years and month labels (a FROM ... WHERE clause)."""
    return f"{fact} WHERE year IN ({in_list(years)}) AND month_name IN ({in_list(months)})"


def abundance_summary_ctes(source: str, years, months, rounded: bool, percent: bool,
                           measured: bool = True) -> str:
    """CTEs ending in ``summary``: the per-site abundance summary of a selection."""
    mean = round_even("avg(max_count)", 2) if rounded else "avg(max_count)"
    share = "100.0 * sum_count / t.total" if percent else "sum_count / t.total"
    if rounded:
        share = round_even(share, 2)
    cond = " AND max_count IS NOT NULL" if measured else ""
    return f"""per_site AS (
  SELECT site_id, latitude, longitude, CAST(count(*) AS BIGINT) AS n_counts,
         sum(max_count) AS sum_count, {mean} AS mean_count
  FROM {selected(source, years, months)}{cond} GROUP BY site_id, latitude, longitude),
t AS (SELECT sum(sum_count) AS total FROM per_site),
summary AS (
  SELECT site_id, latitude, longitude, n_counts, sum_count, mean_count,
         CASE WHEN t.total <> 0 THEN {share} END AS prop_count
  FROM per_site, t)"""


def presence_summary_ctes(years, months) -> str:
    """CTE ``psummary``: the rounded per-site presence summary of a selection."""
    return f"""psummary AS (
  SELECT site_id, latitude, longitude,
         {round_even('sum(sighting_count)', 2)} AS total_observed,
         {round_even('avg(sighting_count)', 2)} AS mean_observed,
         CAST(sum(detected) AS BIGINT) AS n_obs, CAST(count(*) AS BIGINT) AS n_days,
         {round_even('sum(detected) / count(*)', 3)} AS probs
  FROM {selected('presence_fact', years, months)}
  GROUP BY site_id, latitude, longitude)"""


def round_step_sql(lo: str, hi: str, target: int) -> str:
    """The round step (1, 2 or 5 times a power of ten) for about ``target`` intervals."""
    cell = f"(({hi}) - ({lo})) / {float(target)}"
    base = f"pow(10, floor(log10(NULLIF({cell}, 0))))"
    r = f"round({cell} / {base}, 9)"
    return (f"({base} * CASE WHEN {r} <= 1.4 THEN 1 WHEN {r} <= 2.8 THEN 2 "
            f"WHEN {r} <= 7 THEN 5 ELSE 10 END)")


def scale_ctes(values: str, bins: int = 5, ticks: int = 7) -> str:
    """CTE ``rng``: range of ``values`` (a CTE with a ``value`` column) with the
    bin step, first and last bin index, and the tick step."""
    return f"""rng0 AS (SELECT min(value) AS lo, max(value) AS hi, count(value) AS n FROM {values}),
rng AS (
  SELECT lo, hi, n, {round_step_sql('lo', 'hi', bins)} AS step,
         {round_step_sql('lo', 'hi', ticks)} AS tick_step FROM rng0),
rngb AS (
  SELECT *, floor(lo / step + 1e-7) AS i0, ceil(hi / step - 1e-7) AS i1 FROM rng)"""

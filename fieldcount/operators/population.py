"""A yearly population index from surveys that visit different sites each year.

The expected peak count of a survey is its site's effect times its year's effect, such that
for every site and year the expected counts add up to the observed ones.  Given the years,
each site's effect follows at once; so only the few year effects are searched for, by
Newton's method.  Each step adds up one pass over the sites, which hold a row each.

The uncertainty comes from resampled sites.  All resamples are fitted together in the same
passes: a site has a weight in each, how often it was drawn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcount.operators.ordering import with_positions
from fieldcount.operators.seasons import year_of

#: Steps after which a search for year effects ends that has no solution to reach.
MOST_STEPS = 40
BLOCK = 256


@dataclass(frozen=True)
class SiteHistory:
    """Sites with birds: ``site`` (numbered from 0 among all), ``total``, and per year the
    surveys (``visits``) and the sum of peak counts (``birds``)."""

    sites: DataFrame
    years: list[str]
    n_sites: int
    n_surveys: int


def site_history(surveys: DataFrame) -> SiteHistory:
    cells = surveys.groupBy("site_id", year_of().alias("year")).agg(
        F.count("*").cast("double").alias("visits"), F.sum("peak_count").alias("birds"))
    by_year = cells.groupBy("site_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", F.struct("visits", "birds")))).alias("cells"))
    numbered = with_positions(by_year, [F.col("site_id")]).checkpoint()
    years = sorted(r[0] for r in numbered.select(F.explode(F.map_keys("cells"))).distinct().collect())
    every = F.array(*[F.lit(y) for y in years]).cast("array<string>")
    zero = F.lit(0.0)
    rows = numbered.select(
        (F.col("position") - 1).alias("site"),
        *[F.transform(every, lambda y: F.coalesce(F.try_element_at("cells", y)[c], zero)).alias(c) for c in ("visits", "birds")])
    counted = rows.agg(F.count("*"), F.sum(F.aggregate("visits", zero, lambda a, b: a + b))).first()
    return SiteHistory(rows, years, counted[0], int(counted[1] or 0))


def _sums(history: SiteHistory, draws: int, shapes: list[tuple[int, ...]], part: Callable[..., list[np.ndarray]]) -> list[np.ndarray]:
    """The sums over all sites of the arrays that ``part`` returns for some of them, given their
    visits, birds and weights.  The weights are 1 without ``draws``; otherwise each column is a
    resample of as many sites as there are, with replacement."""
    n, n_years, block, size = history.n_sites, len(history.years), BLOCK, sum(int(np.prod(s)) for s in shapes)

    def drawn(sites: np.ndarray) -> np.ndarray:
        # The draws are dealt to halves of the sites again and again, down to the block at hand.
        # The random numbers depend on the place in this tree only, so all tasks agree.
        out = np.empty((len(sites), draws))
        for own in np.unique(sites // block):
            low, high, count = 0, -(-n // block), np.full(draws, n)
            while high - low > 1:
                middle = (low + high) // 2
                share = (middle - low) * block / (min(high * block, n) - low * block)
                left = np.random.default_rng([low, high]).binomial(count, share)
                low, high, count = (low, middle, left) if own < middle else (middle, high, count - left)
            members = min(block, n - own * block)
            each = np.random.default_rng([own, own + 1, 1]).multinomial(count, np.full(members, 1 / members))
            mine = sites // block == own
            out[mine] = each[:, sites[mine] % block].T
        return out

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for first in range(0, len(batch), block):
                rows = batch.slice(first, block)
                visits, birds = [rows[c].flatten().to_numpy().reshape(-1, n_years) for c in ("visits", "birds")]
                weights = drawn(rows["site"].to_numpy()) if draws else np.ones((len(rows), 1))
                total += np.concatenate([x.ravel() for x in part(visits, birds, weights)])
        yield pa.RecordBatch.from_pydict({"at": np.arange(size), "part": total})

    added = history.sites.mapInArrow(add, "at long, part double").groupBy("at").agg(F.sum("part").alias("total"))
    flat = np.zeros(size)
    table = added.toArrow()
    flat[table["at"].to_numpy()] = table["total"].to_numpy()
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    return [x.reshape(s) for x, s in zip(np.split(flat, ends[:-1]), shapes)]


def year_effects(history: SiteHistory, draws: int = 0) -> np.ndarray:
    """The index of each year, relative to the first surveyed one: a row for each of ``draws``
    resamples, or one for the sites as they are.

    A year without birds has 0.  NaN stands for a year that no chain of sites with birds links
    to the first year, and for all years if the first has no birds."""
    n, y = max(draws, 1), len(history.years)

    def overview(visits, birds, weights):
        met = (visits > 0) & (birds.sum(axis=1, keepdims=True) > 0)
        pairs = met[:, :, None] & met[:, None, :]
        return [weights.T @ visits, weights.T @ birds, weights.T @ pairs.reshape(len(met), -1).astype(float)]

    surveys, birds, linked = _sums(history, draws, [(n, y), (n, y), (n, y, y)], overview)
    some = birds > 0
    reach = ((linked > 0) & some[:, :, None] & some[:, None, :]) | np.eye(y, dtype=bool)
    for _ in range(y.bit_length()):
        reach = (reach.astype(np.float32) @ reach.astype(np.float32)) > 0
    every = np.arange(n)
    first = (surveys > 0).argmax(axis=1)
    known = reach[every, first] & some & some[every, first][:, None]
    free = known.copy()
    free[every, first] = False
    level = np.where(known, np.log(np.where(known, birds, 1) / np.maximum(surveys, 1)), 0)
    level -= level[every, first][:, None]
    todo = free.any(axis=1)
    for _ in range(MOST_STEPS):
        if not todo.any():
            break
        effects = np.exp(level) * known

        def slopes(visits, birds, weights, effects=effects):
            expected = visits[:, None, :] * effects
            whole = expected.sum(axis=2, keepdims=True)
            share = np.divide(expected, whole, out=np.zeros_like(expected), where=whole > 0)
            total = weights * birds.sum(axis=1)[:, None]
            scaled = share * total[:, :, None]
            return [scaled.sum(axis=0), np.matmul(scaled.transpose(1, 2, 0), share.transpose(1, 0, 2))]

        fitted, cross = _sums(history, draws, [(n, y), (n, y, y)], slopes)
        curve = np.where(free[:, :, None] & free[:, None, :], fitted[:, :, None] * np.eye(y) - cross, 0)
        scale = birds.sum(axis=1)[:, None, None] + 1
        curve += np.eye(y) * np.where(free, 1e-13, 1)[:, :, None] * scale
        step = np.linalg.solve(curve, np.where(free, birds - fitted, 0)[:, :, None])[:, :, 0]
        level += np.where(todo[:, None] & free, np.clip(step, -3, 3), 0)
        todo &= (np.abs(step).max(axis=1) > 1e-9) & (np.ptp(level, axis=1) < 30)
    index = np.where(known, np.exp(level), np.where(some, np.nan, 0.0))
    index[~some[every, first]] = np.nan
    return np.where(surveys > 0, index, np.nan)


def yearly_factors(index: np.ndarray, years: list[str]) -> np.ndarray:
    """Per row of an index, its yearly factor of change: the slope of the line through its
    logarithms.  NaN with fewer than two years above 0."""
    usable = np.nan_to_num(index) > 0
    n = usable.sum(axis=1)
    x = np.array(years, dtype=float) * usable
    logs = np.log(np.where(usable, index, 1))
    x = (x - x.sum(axis=1, keepdims=True) / np.maximum(n, 1)[:, None]) * usable
    return np.where(n > 1, np.exp((x * logs).sum(axis=1) / np.where(n > 1, (x * x).sum(axis=1), 1)), np.nan)


def population_index(surveys: DataFrame) -> DataFrame:
    """Per year: the sites and surveys, and the index, relative to the first year."""
    history = site_history(surveys)
    index = year_effects(history)[0] if history.years else []
    known = surveys.sparkSession.createDataFrame(
        [(y, None if np.isnan(v) else float(v)) for y, v in zip(history.years, index)], "year string, population_index double")
    effort = surveys.groupBy(year_of().alias("year"), "site_id").count().groupBy("year").agg(
        F.count("*").alias("n_sites"), F.sum("count").alias("n_surveys"))
    return effort.join(F.broadcast(known), "year").select("year", "n_sites", "n_surveys", "population_index")


def population_trend(surveys: DataFrame, draws: int = 2000) -> DataFrame:
    """One row: the yearly factor of the index with its 95 % interval over resampled sites, and
    whether that shows a rise or a decline."""
    history = site_history(surveys)
    factor, low, high = [None] * 3
    if history.years:
        own = yearly_factors(year_effects(history), history.years)[0]
        if not np.isnan(own):
            drawn = yearly_factors(year_effects(history, draws), history.years)
            # Resamples of the same sites differ by rounding only; they count as equal.
            drawn = np.array([float(f"{x:.9g}") for x in drawn[~np.isnan(drawn)]])
            factor = float(own)
            low, high = map(float, np.quantile(drawn, [0.025, 0.975], method="inverted_cdf")) if len(drawn) else (factor, factor)
    direction = None if factor is None else "rise" if low > 1 else "decline" if high < 1 else "uncertain"
    return surveys.sparkSession.createDataFrame(
        [(history.n_sites, history.n_surveys, factor, low, high, direction)],
        "n_sites long, n_surveys long, yearly_factor double, lower double, upper double, direction string")

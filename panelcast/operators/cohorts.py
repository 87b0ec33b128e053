"""Cohorts: the pitchers whose history is complete over an age window or a
career prefix, with their trajectories as ``array<double>``.

A cohort depends only on ``(target_season, lo, hi)``, never on the target, so
each window is built once and shared by every target with that window.  The
window-to-age table is broadcast: its size is bounded by construction, since a
season has at most (distinct ages x look-back lengths) windows and a window
spans at most R ages.  The pitcher side is never broadcast.  Each pitcher's complete
spans of ages are found once, with the target seasons for which they hold, so that many
target seasons cost no more shuffling than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.reshape import AGE_RANGE, tenure_values
from panelcast.operators.timeline import target_rows, windows_for_targets, with_tenure

def _seasons(target_seasons: int | Iterable[int]) -> list[int]:
    if isinstance(target_seasons, int):
        return [target_seasons]
    return sorted(set(int(t) for t in target_seasons))


def target_windows(panel: DataFrame, target_seasons: int | Iterable[int],
                   lengths: Iterable[int] = (4,)) -> DataFrame:
    """Each target's window per look-back length: target rows of T−1 with ``r``, ``lo``, ``hi``."""
    ts = _seasons(target_seasons)
    return windows_for_targets(target_rows(with_tenure(panel), ts), lengths)


def distinct_windows(targets: DataFrame) -> DataFrame:
    """Distinct ``(target_season, r, lo, hi)`` of target windows, NULL windows excluded."""
    return (targets.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull())
            .select("target_season", "r", "lo", "hi").distinct())


def age_values_before(panel: DataFrame, target_seasons: Sequence[int],
                      ages: tuple[int, int] = AGE_RANGE) -> DataFrame:
    """``(target_season, player_id, age, value)`` from panel rows of seasons before each T.

    Seasons at one age add up; the value is NULL if any of them is NULL.
    """
    ts = F.array(*[F.lit(t) for t in target_seasons])
    rows = (panel.filter(F.col("age").between(*ages))
            .select("player_id", "season", "age", "value")
            .withColumn("target_season",
                        F.explode(F.filter(ts, lambda t: t > F.col("season")))))
    return rows.groupBy("target_season", "player_id", "age").agg(
        F.when(F.count_if(F.col("value").isNull()) == 0, F.sum("value")).alias("value"))


def _window_ages(windows: DataFrame) -> DataFrame:
    """One row per window and age inside it; small by construction, so broadcast."""
    return F.broadcast(windows.withColumn("age", F.explode(F.sequence("lo", "hi"))))


def complete_over_windows(values: DataFrame, windows: DataFrame,
                          key: Sequence[str] = ("target_season",)) -> DataFrame:
    """Members of each window: entities with a non-NULL value at every age ``lo..hi``.

    ``values`` is ``(*key, player_id, age, value)``; ``windows`` is ``(*key, lo, hi)``
    with few rows per key (see the module note).  Returns
    ``(*key, lo, hi, player_id, traj)``, ``traj`` in age order.
    """
    key = list(key)
    joined = values.filter(F.col("value").isNotNull()).join(
        _window_ages(windows.select(*key, "lo", "hi").distinct()), [*key, "age"])
    grouped = joined.groupBy(*key, "lo", "hi", "player_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct("age", "value"))).alias("_pts"))
    return (grouped.filter(F.col("_n") == F.col("hi") - F.col("lo") + 1)
            .select(*key, "lo", "hi", "player_id",
                    F.transform("_pts", lambda p: p["value"]).alias("traj")))


def complete_spans(panel: DataFrame, longest: int, ages: tuple[int, int] = AGE_RANGE) -> DataFrame:
    """Every span of up to ``longest`` ages at which a pitcher has values, with the values in ``traj``.

    Returns ``player_id, lo, hi, traj, since, until``.  The span holds for target seasons from
    ``since`` to before ``until``: a later season at one of its ages changes the value there.
    Values count as in :func:`age_values_before`.  One shuffle, of panel rows by pitcher.
    """
    so_far = Window.partitionBy("player_id", "age").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead("season").over(Window.partitionBy("player_id", "age").orderBy("season"))
    values = (panel.filter(F.col("age").between(*ages)).select("player_id", "season", "age", "value").repartition("player_id")
              .select("player_id", "age", (F.col("season") + 1).alias("since"),
                      F.coalesce(following + 1, F.lit(2**31 - 1)).alias("until"),
                      F.when(F.count_if(F.col("value").isNull()).over(so_far) == 0, F.sum("value").over(so_far)).alias("value"))
              .filter("value is not null"))
    # At most one entry per season of a career.
    careers = values.groupBy("player_id").agg(F.collect_list(F.struct("age", "since", "until", "value")).alias("career"))
    return careers.mapInArrow(_spans(longest, ages), "player_id long, lo int, hi int, traj array<double>, since int, until int")


def _spans(longest: int, ages: tuple[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans of many careers at a time: each goes on to the values at the age before that hold at the same time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            careers = batch.column("career")
            player = np.repeat(np.arange(len(careers)), careers.value_lengths().to_numpy(zero_copy_only=False))
            age, since, until, value = (careers.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
            at = player * (ages[1] - ages[0] + 2) + age - ages[0] + 1  # no age of one career is next to another career's
            order = np.argsort(at, kind="stable")
            player, age, since, until, value, at = (column[order] for column in (player, age, since, until, value, at))
            own, lo, traj, first, end = np.arange(len(at)), at, value[:, None], since, until
            for length in range(1, longest + 1):
                lists = pa.ListArray.from_arrays(np.arange(0, traj.size + 1, length, dtype=np.int32), traj.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("player_id").take(pa.array(player[own])), pa.array(age[own] - length + 1), pa.array(age[own]), lists,
                     pa.array(first), pa.array(end)], names=["player_id", "lo", "hi", "traj", "since", "until"])
                left = np.searchsorted(at, lo - 1)
                found = np.searchsorted(at, lo - 1, "right") - left
                span = np.repeat(np.arange(len(lo)), found)
                before = np.arange(len(span)) - np.repeat(np.cumsum(found) - found - left, found)
                both = (since[before] < end[span]) & (until[before] > first[span])
                span, before = span[both], before[both]
                own, lo, traj = own[span], lo[span] - 1, np.column_stack([value[before], traj[span]])
                first, end = np.maximum(first[span], since[before]), np.minimum(end[span], until[before])
    return run


def _holds() -> Column:
    return (F.col("target_season") >= F.col("since")) & (F.col("target_season") < F.col("until"))


def members_of(windows: DataFrame, spans: DataFrame) -> DataFrame:
    """``(target_season, lo, hi, player_id, traj)``: the cohort of every window."""
    windows = windows.select("target_season", "lo", "hi").distinct()
    return spans.join(F.broadcast(windows), ["lo", "hi"]).filter(_holds()).select("target_season", "lo", "hi", "player_id", "traj")


def window_cohorts(panel: DataFrame, target_seasons: int | Iterable[int] = 2015,
                   length: int | Iterable[int] = 4) -> DataFrame:
    """Cohort of every window needed by the targets of the given seasons and look-back
    lengths; a window shared by several lengths is built once.

    History is cut at each target season: data from season T or later never enters.
    """
    ts = _seasons(target_seasons)
    lengths = [length] if isinstance(length, int) else list(length)
    return members_of(distinct_windows(target_windows(panel, ts, lengths)), complete_spans(panel, max(lengths)))


def cohort_sizes(windows: DataFrame, spans: DataFrame) -> DataFrame:
    """``(target_season, lo, hi, n)`` for every window, empty windows with ``n = 0``."""
    windows = windows.select("target_season", "lo", "hi").distinct()
    # Counted by span first: a table as small as the windows'.
    alike = spans.groupBy("lo", "hi", "since", "until").agg(F.count(F.lit(1)).alias("n"))
    counts = (alike.join(F.broadcast(windows), ["lo", "hi"]).filter(_holds())
              .groupBy("target_season", "lo", "hi").agg(F.sum("n").alias("n")))
    return (windows.join(counts, ["target_season", "lo", "hi"], "left")
            .select("target_season", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def sizes_of(windows: DataFrame, cohorts: DataFrame) -> DataFrame:
    """:func:`cohort_sizes` counted from the windows' stored cohorts."""
    counts = cohorts.groupBy("target_season", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    return (windows.select("target_season", "lo", "hi").distinct().join(counts, ["target_season", "lo", "hi"], "left")
            .select("target_season", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def with_membership(targets: DataFrame, spans: DataFrame) -> DataFrame:
    """``targets`` with ``_in``: whether they are in the cohort of their own window."""
    # Spans outgrow the rows they are read from, by which Spark would judge them small enough to broadcast.
    own = spans.select("player_id", "lo", "hi", "since", "until").hint("merge").alias("s")
    same = [F.col(f"t.{c}") == F.col(f"s.{c}") for c in ("player_id", "lo", "hi")]
    return (targets.alias("t").join(own, [*same, _holds()], "left")
            .select("t.*", F.col("s.player_id").isNotNull().alias("_in")))


# Cluster-count step rules: (large, k_large, mid_low, divisor, small_k), read as
#   n >= large -> k_large;  mid_low <= n < large -> floor((n + 1) / divisor);  else small_k.
# A k of 0 means the cohort is too small to cluster and its targets are skipped.
COUNT_RULES = {
    "coarse": (100, 15, 7, 7, 0),
    "fine": (35, 7, 5, 5, 1),
    "fine_wide": (60, 7, 10, 10, 1),
}


def cluster_count(n: Column, rule: str = "coarse") -> Column:
    """Number of clusters for a group of ``n`` members under a step rule."""
    large, k_large, mid_low, divisor, small_k = COUNT_RULES[rule]
    return (F.when(n >= large, F.lit(k_large))
            .when(n >= mid_low, F.floor((n + 1) / divisor))
            .otherwise(F.lit(small_k))).cast("int")


def cluster_count_rule(panel: DataFrame, target_season: int = 2015, length: int = 4,
                       rule: str = "coarse") -> DataFrame:
    ts = _seasons(target_season)
    windows = distinct_windows(target_windows(panel, ts, [length])).drop("r")
    return cohort_sizes(windows, complete_spans(panel, length)).withColumn("k", cluster_count(F.col("n"), rule))


def target_window_coverage(panel: DataFrame, target_seasons: Iterable[int] = range(2006, 2020),
                           length: int = 4) -> DataFrame:
    """Per target season: targets, high-value targets, windows, cohort sizes and how many
    targets sit in the cohort of their own window.  All seasons in one plan."""
    ts = _seasons(target_seasons)
    targets = target_windows(panel, ts, [length])
    windows = distinct_windows(targets).drop("r")
    spans = complete_spans(panel, length)
    sizes = cohort_sizes(windows, spans)
    per_target = (with_membership(targets, spans)
                  .groupBy("target_season").agg(
                      F.count(F.lit(1)).alias("targets"),
                      F.count_if(F.col("actual") >= 2).alias("targets_high"),
                      F.count_if(F.col("_in")).alias("complete_targets")))
    per_window = sizes.groupBy("target_season").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("n").alias("cohort_rows"),
        F.min("n").alias("min_cohort"), F.max("n").alias("max_cohort"))
    return (per_target.join(per_window, "target_season", "left")
            .select("target_season", "targets", "targets_high",
                    F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
                    F.coalesce("cohort_rows", F.lit(0)).cast("bigint").alias("cohort_rows"),
                    F.col("min_cohort").cast("bigint"), F.col("max_cohort").cast("bigint"),
                    "complete_targets"))


def _single_window(panel: DataFrame, lo: int, hi: int) -> DataFrame:
    """Pitchers complete over ages ``lo..hi`` in their whole career (all seasons)."""
    rows = (panel.filter(F.col("age").between(lo, hi))
            .groupBy("player_id", "age").agg(
                F.when(F.count_if(F.col("value").isNull()) == 0, F.sum("value")).alias("value"))
            .withColumn("_k", F.lit(0)))
    window = rows.sparkSession.createDataFrame([(0, lo, hi)], "_k int, lo int, hi int")
    return complete_over_windows(rows, window, ["_k"]).drop("_k", "lo", "hi")


def value_at_age(panel: DataFrame, lo: int = 25, hi: int = 28) -> DataFrame:
    """Pitchers complete over ages ``lo..hi + 1``: trajectory, outcome at ``hi + 1``, change."""
    full = _single_window(panel, lo, hi + 1)
    n = hi - lo + 1
    return full.select(
        "player_id", F.slice("traj", 1, n).alias("traj"),
        F.element_at("traj", n + 1).alias("outcome"),
        (F.element_at("traj", n + 1) - F.element_at("traj", n)).alias("diff"))


def career_prefixes(panel: DataFrame, before_season: int | None = None,
                    max_length: int = 15) -> DataFrame:
    """``(player_id, values)``: values of the first active seasons in order, up to ``max_length``."""
    vals = tenure_values(panel, before_season, (1, max_length))
    return vals.groupBy("player_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("tenure", "value"))),
                    lambda p: p["value"]).alias("values"))


def _complete_length() -> Column:
    """Number of leading non-NULL values of ``values``."""
    first_null = F.array_position(F.transform("values", lambda v: v.isNull()), True)
    return F.when(first_null == 0, F.size("values")).otherwise(first_null - 1).cast("int")


def tenure_prefix_cohorts(panel: DataFrame, before_season: int | None = None,
                          max_length: int = 15) -> DataFrame:
    """For n = 1..15, the pitchers with values in each of their first n seasons."""
    pre = career_prefixes(panel, before_season, max_length).withColumn("_len", _complete_length())
    return (pre.filter(F.col("_len") > 0)
            .withColumn("n", F.explode(F.sequence(F.lit(1), F.col("_len"))))
            .select("n", "player_id", F.slice("values", 1, F.col("n")).alias("traj")))


def value_at_tenure(panel: DataFrame, n: int = 7) -> DataFrame:
    """Pitchers complete over their first ``n + 1`` seasons: prefix, outcome, change."""
    pre = career_prefixes(panel, None, n + 1).withColumn("_len", _complete_length())
    return (pre.filter(F.col("_len") >= n + 1)
            .select("player_id", F.slice("values", 1, n).alias("traj"),
                    F.element_at("values", n + 1).alias("outcome"),
                    (F.element_at("values", n + 1) - F.element_at("values", n)).alias("diff")))


# DuckDB statements that state the same results over a view named ``panel``.
WINDOW_CTES = """
tenure AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season) AS tenure FROM panel
), targets AS (
  SELECT p.player_id, p.age, p.tenure FROM tenure p
  JOIN panel c ON c.player_id = p.player_id AND c.season = {T}
  WHERE p.season = {T} - 1
), windows AS (
  SELECT DISTINCT age - least(tenure, {R}) + 1 AS lo, age AS hi FROM targets WHERE age IS NOT NULL
), vals AS (
  SELECT player_id, age, CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN sum(value) END AS v
  FROM panel WHERE season < {T} AND age BETWEEN 16 AND 46 GROUP BY player_id, age
), members AS (
  SELECT w.lo, w.hi, v.player_id, list(v.v ORDER BY v.age) AS traj, count(v.v) AS cnt
  FROM windows w JOIN vals v ON v.age BETWEEN w.lo AND w.hi
  GROUP BY w.lo, w.hi, v.player_id
  HAVING count(v.v) = w.hi - w.lo + 1
)
"""

WINDOW_COHORTS_SQL = ("WITH " + WINDOW_CTES
                      + " SELECT {T} AS target_season, lo, hi, player_id, traj FROM members")

CLUSTER_COUNT_RULE_SQL = ("WITH " + WINDOW_CTES + """
, sizes AS (SELECT lo, hi, count(*) AS n FROM members GROUP BY lo, hi)
SELECT {T} AS target_season, lo, hi, coalesce(n, 0) AS n,
  CAST(CASE WHEN coalesce(n, 0) >= 100 THEN 15
            WHEN coalesce(n, 0) >= 7 THEN floor((coalesce(n, 0) + 1) / 7) ELSE 0 END AS INT) AS k
FROM windows LEFT JOIN sizes USING (lo, hi)
""")

TENURE_PREFIX_COHORTS_SQL = """
WITH t AS (
  SELECT player_id, value, row_number() OVER (PARTITION BY player_id ORDER BY season) AS tenure
  FROM panel
), c AS (
  SELECT player_id, tenure, value,
    count(*) FILTER (WHERE value IS NULL) OVER (PARTITION BY player_id ORDER BY tenure) AS nulls
  FROM t WHERE tenure <= 15
)
SELECT CAST(c.tenure AS INT) AS n, c.player_id,
  (SELECT list(x.value ORDER BY x.tenure) FROM t x
   WHERE x.player_id = c.player_id AND x.tenure <= c.tenure) AS traj
FROM c WHERE nulls = 0
"""

VALUE_AT_AGE_SQL = """
WITH vals AS (
  SELECT player_id, age, CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN sum(value) END AS v
  FROM panel WHERE age BETWEEN {lo} AND {hi} + 1 GROUP BY player_id, age
)
SELECT player_id, list(v ORDER BY age) FILTER (WHERE age <= {hi}) AS traj,
  max(v) FILTER (WHERE age = {hi} + 1) AS outcome,
  max(v) FILTER (WHERE age = {hi} + 1) - max(v) FILTER (WHERE age = {hi}) AS diff
FROM vals GROUP BY player_id HAVING count(v) = {hi} - {lo} + 2
"""

VALUE_AT_TENURE_SQL = """
WITH t AS (
  SELECT player_id, value, row_number() OVER (PARTITION BY player_id ORDER BY season) AS tenure
  FROM panel
)
SELECT player_id, list(value ORDER BY tenure) FILTER (WHERE tenure <= {n}) AS traj,
  max(value) FILTER (WHERE tenure = {n} + 1) AS outcome,
  max(value) FILTER (WHERE tenure = {n} + 1) - max(value) FILTER (WHERE tenure = {n}) AS diff
FROM t WHERE tenure <= {n} + 1 GROUP BY player_id HAVING count(value) = {n} + 1
"""

TARGET_WINDOW_COVERAGE_SQL = """
WITH ts AS (SELECT CAST(range AS INT) AS t FROM range({first}, {last} + 1)),
tenure AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season) AS tenure FROM panel),
tw AS (
  SELECT ts.t, p.player_id, p.age - least(p.tenure, {R}) + 1 AS lo, p.age AS hi, c.value AS actual
  FROM ts JOIN tenure p ON p.season = ts.t - 1
  JOIN panel c ON c.player_id = p.player_id AND c.season = ts.t
),
windows AS (SELECT DISTINCT t, lo, hi FROM tw WHERE hi IS NOT NULL),
vals AS (
  SELECT ts.t, player_id, age,
    CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN sum(value) END AS v
  FROM ts JOIN panel ON panel.season < ts.t
  WHERE age BETWEEN 16 AND 46 GROUP BY ALL
),
members AS (
  SELECT w.t, w.lo, w.hi, v.player_id FROM windows w
  JOIN vals v ON v.t = w.t AND v.age BETWEEN w.lo AND w.hi
  GROUP BY ALL HAVING count(v.v) = w.hi - w.lo + 1
),
sizes AS (
  SELECT w.t, w.lo, w.hi, count(m.player_id) AS n FROM windows w
  LEFT JOIN members m USING (t, lo, hi) GROUP BY ALL
),
pw AS (SELECT t, count(*) AS windows, sum(n) AS cohort_rows, min(n) AS min_cohort,
         max(n) AS max_cohort FROM sizes GROUP BY t),
pt AS (
  SELECT tw.t, count(*) AS targets, count(*) FILTER (WHERE tw.actual >= 2) AS targets_high,
    count(m.player_id) AS complete_targets
  FROM tw LEFT JOIN members m ON m.t = tw.t AND m.lo = tw.lo AND m.hi = tw.hi
    AND m.player_id = tw.player_id
  GROUP BY tw.t
)
SELECT pt.t AS target_season, targets, targets_high, coalesce(windows, 0) AS windows,
  CAST(coalesce(cohort_rows, 0) AS BIGINT) AS cohort_rows, min_cohort, max_cohort, complete_targets
FROM pt LEFT JOIN pw USING (t)
"""

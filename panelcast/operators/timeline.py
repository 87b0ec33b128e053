"""Per-pitcher time-line columns of the season panel: labels, ratios, tenure, role.

The panel holds one row per ``(player_id, season)``.  The per-pitcher windows
below shuffle it once by ``player_id`` (panel rows, not raw rows), and windows
on the same key share that shuffle.  A window partition holds one pitcher's
career, at most one row per season, which bounds it by the number of seasons.

"Next season" always means ``season + 1``: a row two seasons later never
serves, so a gap year leaves the label NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import ratio

def _career() -> Window:
    return Window.partitionBy("player_id").orderBy("season")


def _next(col: str) -> F.Column:
    """Value of ``col`` in the pitcher's row of ``season + 1``, NULL when there is none."""
    nxt = F.lead(F.struct("season", col)).over(_career())
    return F.when(nxt["season"] == F.col("season") + 1, nxt[col])


def with_next_value(panel: DataFrame) -> DataFrame:
    """Add ``next_value`` (the training label) and ``delta = next_value - value``."""
    return (panel.withColumn("next_value", _next("value"))
            .withColumn("delta", F.col("next_value") - F.col("value")))


def next_season_value(panel: DataFrame) -> DataFrame:
    return with_next_value(panel).select("player_id", "season", "value", "next_value", "delta")


def with_workload_ratio(panel: DataFrame) -> DataFrame:
    """Add ``ratio``: next season's innings over this season's (NULL on a gap or zero)."""
    return panel.withColumn("ratio", ratio(_next("innings"), "innings"))


def workload_ratio(panel: DataFrame) -> DataFrame:
    return with_workload_ratio(panel).select("player_id", "season", "innings", "ratio")


def with_tenure(panel: DataFrame) -> DataFrame:
    """Add ``tenure`` (1 for the first season, gap years not counted) and ``first_season``."""
    return (panel.withColumn("tenure", F.row_number().over(_career()))
            .withColumn("first_season", F.min("season").over(Window.partitionBy("player_id"))))


def service_time(panel: DataFrame) -> DataFrame:
    return with_tenure(panel).select("player_id", "season", "tenure", "first_season")


def with_role(panel: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``start_share = starts / games`` and ``role`` (1 starter, 0 reliever)."""
    share = ratio("starts", "games")
    return (panel.withColumn("start_share", share)
            .withColumn("role", F.when(F.col("start_share") >= threshold, 1)
                        .when(F.col("start_share") < threshold, 0).cast("int")))


def role_flag(panel: DataFrame, threshold: float = 0.5) -> DataFrame:
    return with_role(panel, threshold).select("player_id", "season", "start_share", "role")


def in_workload_band(col: str = "ratio", low: float = 0.7, high: float = 1.3) -> F.Column:
    """Strict band ``low < ratio < high``; a NULL ratio is outside."""
    return (F.col(col) > low) & (F.col(col) < high)


def workload_band_rows(panel: DataFrame, low: float = 0.7, high: float = 1.3) -> DataFrame:
    return (with_workload_ratio(panel).filter(in_workload_band("ratio", low, high))
            .select("player_id", "season", "age", "value", "ratio"))


def target_rows(panel: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Targets of one or many seasons: the T−1 row of every pitcher who also has a T row.

    Returns the T−1 row's columns plus ``target_season`` and ``actual`` (the T value).
    With ``seasons`` the scan is cut to the seasons involved before the join.
    """
    prev, cur = panel, panel.select(F.col("player_id"), F.col("season").alias("target_season"),
                                     F.col("value").alias("actual"))
    if seasons is not None:
        ts = sorted(set(int(s) for s in seasons))
        prev = prev.filter(F.col("season").isin([t - 1 for t in ts]))
        cur = cur.filter(F.col("target_season").isin(ts))
    prev = prev.withColumn("target_season", F.col("season") + 1)
    return prev.join(cur, ["player_id", "target_season"], "inner")


def returning_pitchers(panel: DataFrame, target_season: int = 2015) -> DataFrame:
    return target_rows(panel, [target_season]).select(
        "player_id", "target_season",
        F.col("age").alias("prev_age"), F.col("value").alias("prev_value"),
        F.col("innings").alias("prev_innings"))


def lookback_windows(panel: DataFrame, target_season: int = 2015,
                     lengths: Iterable[int] = (2, 3, 4)) -> DataFrame:
    """Age window ``[lo, hi]`` of every target for each look-back length R.

    ``hi`` is the age in T−1 and ``lo = hi - min(tenure, R) + 1``.
    """
    return windows_for_targets(target_rows(with_tenure(panel), [target_season]), lengths).select(
        "player_id", "target_season", "r", "tenure", "lo", "hi")


def windows_for_targets(targets: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Give target rows (carrying ``age`` and ``tenure`` of T−1) one row per length R."""
    rs = F.array(*[F.lit(int(r)) for r in lengths])
    return (targets.withColumn("r", F.explode(rs))
            .withColumn("hi", F.col("age"))
            .withColumn("lo", F.col("age") - F.least(F.col("tenure"), F.col("r")) + 1))


# DuckDB statements that state the same results over a view named ``panel``.
NEXT_SEASON_VALUE_SQL = """
SELECT p.player_id, p.season, p.value, n.value AS next_value, n.value - p.value AS delta
FROM panel p LEFT JOIN panel n ON n.player_id = p.player_id AND n.season = p.season + 1
"""

WORKLOAD_RATIO_SQL = """
SELECT p.player_id, p.season, p.innings,
  CASE WHEN p.innings <> 0 THEN n.innings / p.innings END AS ratio
FROM panel p LEFT JOIN panel n ON n.player_id = p.player_id AND n.season = p.season + 1
"""

SERVICE_TIME_SQL = """
SELECT player_id, season,
  CAST(row_number() OVER (PARTITION BY player_id ORDER BY season) AS INT) AS tenure,
  min(season) OVER (PARTITION BY player_id) AS first_season
FROM panel
"""

ROLE_FLAG_SQL = """
SELECT player_id, season, start_share,
  CAST(CASE WHEN start_share >= 0.5 THEN 1 WHEN start_share < 0.5 THEN 0 END AS INT) AS role
FROM (SELECT player_id, season,
        CASE WHEN games <> 0 THEN CAST(starts AS DOUBLE) / games END AS start_share FROM panel)
"""

WORKLOAD_BAND_ROWS_SQL = f"""
SELECT p.player_id, p.season, p.age, p.value, r.ratio
FROM panel p JOIN ({WORKLOAD_RATIO_SQL}) r USING (player_id, season)
WHERE r.ratio > 0.7 AND r.ratio < 1.3
"""

RETURNING_PITCHERS_SQL = """
SELECT p.player_id, {T} AS target_season, p.age AS prev_age, p.value AS prev_value,
  p.innings AS prev_innings
FROM panel p JOIN panel c ON c.player_id = p.player_id AND c.season = {T}
WHERE p.season = {T} - 1
"""

LOOKBACK_WINDOWS_SQL = f"""
SELECT t.player_id, {{T}} AS target_season, r.r, s.tenure,
  t.prev_age - least(s.tenure, r.r) + 1 AS lo, t.prev_age AS hi
FROM ({RETURNING_PITCHERS_SQL}) t
JOIN ({SERVICE_TIME_SQL}) s ON s.player_id = t.player_id AND s.season = {{T}} - 1
CROSS JOIN (SELECT unnest([2, 3, 4]) AS r) r
"""

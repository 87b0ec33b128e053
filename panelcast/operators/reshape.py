"""Wide and vector layouts of the panel: trajectories by age or tenure, lag
columns, feature vectors, feature extremes and min-max scaling.

All per-pitcher layouts are one ``groupBy("player_id")`` with conditional
aggregates over the panel, one row per pitcher and season: the shuffle carries
panel rows, not raw rows, and a group is one career (bounded by the number of
seasons).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import FEATURES
from panelcast.operators.timeline import with_next_value, with_tenure

AGE_RANGE = (16, 46)
TENURE_RANGE = (1, 15)


def _before(panel: DataFrame, before_season: int | None) -> DataFrame:
    return panel if before_season is None else panel.filter(F.col("season") < before_season)


def sum_if_all_known(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; NULL when there is none or any is NULL."""
    return F.when(
        (F.count_if(cond) > 0) & (F.count_if(cond & value.isNull()) == 0),
        F.sum(F.when(cond, value)),
    )


def recent_seasons_pivot(panel: DataFrame, target_season: int = 2017) -> DataFrame:
    """Values of the three seasons before T as columns (0 when absent or NULL), with the
    career mean value and the highest age over all seasons."""
    def lag(k: int) -> Column:
        v = F.max(F.when(F.col("season") == target_season - k, F.col("value")))
        return F.coalesce(v, F.lit(0.0)).alias(f"value_lag{k}")

    return panel.groupBy("player_id").agg(
        lag(3), lag(2), lag(1),
        F.avg("value").alias("mean_value"),
        F.max("age").alias("max_age"),
    )


def three_lags_and_label(panel: DataFrame, target_season: int = 2017) -> DataFrame:
    """Training table: three lag values, highest age and the season-T value as label."""
    label = panel.filter(F.col("season") == target_season).select(
        "player_id", F.col("value").alias("label"))
    return (recent_seasons_pivot(panel, target_season).join(label, "player_id")
            .select("player_id", F.col("max_age").alias("age"), "value_lag3", "value_lag2",
                    "value_lag1", "label"))


def age_values(panel: DataFrame, before_season: int | None = None,
               ages: tuple[int, int] = AGE_RANGE) -> DataFrame:
    """Long trajectory form ``(player_id, age, value)``: one row per player and age.

    Seasons at the same age add up; the value is NULL if any of them is NULL.
    """
    rows = _before(panel, before_season).filter(F.col("age").between(*ages))
    return rows.groupBy("player_id", "age").agg(
        F.when(F.count_if(F.col("value").isNull()) == 0, F.sum("value")).alias("value"))


def age_trajectories(panel: DataFrame, before_season: int | None = None,
                     ages: tuple[int, int] = AGE_RANGE) -> DataFrame:
    """One row per pitcher, one column ``age_<a>`` per age."""
    rows = _before(panel, before_season).filter(F.col("age").between(*ages))
    cols = [sum_if_all_known(F.col("age") == a, F.col("value")).alias(f"age_{a}")
            for a in range(ages[0], ages[1] + 1)]
    return rows.groupBy("player_id").agg(*cols)


def tenure_values(panel: DataFrame, before_season: int | None = None,
                  tenures: tuple[int, int] = TENURE_RANGE) -> DataFrame:
    """Long form ``(player_id, tenure, value)`` of the first seasons of each career."""
    rows = _before(with_tenure(panel), before_season)
    return rows.filter(F.col("tenure").between(*tenures)).select("player_id", "tenure", "value")


def tenure_trajectories(panel: DataFrame, before_season: int | None = None,
                        tenures: tuple[int, int] = TENURE_RANGE) -> DataFrame:
    """One row per pitcher, one column ``t_<k>`` per active season."""
    rows = tenure_values(panel, before_season, tenures)
    cols = [F.max(F.when(F.col("tenure") == k, F.col("value"))).alias(f"t_{k}")
            for k in range(tenures[0], tenures[1] + 1)]
    return rows.groupBy("player_id").agg(*cols)


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Named features as one fixed-order ``array<double>`` (NULL elements kept)."""
    return F.array(*[F.col(f).cast("double") for f in features])


def feature_matrix(panel: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Every panel row as a feature vector with its next-season label."""
    return with_next_value(panel).select(
        "player_id", "season", feature_vector(features).alias("features"),
        F.col("next_value").alias("label"))


def column_extrema(panel: DataFrame, before_season: int | None = None,
                   features: Iterable[str] = FEATURES) -> DataFrame:
    """Smallest and largest value of every feature (NULL and NaN skipped), with counts.

    One pass with partial aggregates, then the single result row is unpivoted.
    """
    features = list(features)
    rows = _before(panel, before_season)
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        ok = F.when(~F.isnan(x), x)
        aggs += [F.min(ok).alias(f"{f}__min"), F.max(ok).alias(f"{f}__max"),
                 F.count(ok).alias(f"{f}__n")]
    wide = rows.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__min").alias("min_value"),
                 F.col(f"{f}__max").alias("max_value"), F.col(f"{f}__n").alias("n"))
        for f in features]))
    return wide.select(stacked.alias("e")).select("e.*")


class MinMaxScaling:
    """Min-max scaling fitted on chosen rows, applied to any rows.

    ``fit`` runs one aggregate and keeps only the extremes (two numbers per
    feature) on the driver; ``transform`` is then a projection with literals,
    so scaling a table of any size adds no join and no shuffle.
    """

    def __init__(self, extremes: dict[str, tuple[float | None, float | None]]):
        self.extremes = extremes

    @classmethod
    def fit(cls, rows: DataFrame, features: Iterable[str] = FEATURES) -> MinMaxScaling:
        ext = column_extrema(rows, None, features).collect()
        return cls({r["feature"]: (r["min_value"], r["max_value"]) for r in ext})

    def transform(self, df: DataFrame, keep: Sequence[str] = ("player_id", "season")) -> DataFrame:
        cols = [F.col(k) for k in keep]
        for f, (lo, hi) in self.extremes.items():
            if lo is None or hi is None or hi == lo:
                scaled = F.lit(None).cast("double")
            else:
                scaled = (F.col(f).cast("double") - F.lit(lo)) / F.lit(hi - lo)
            cols.append(scaled.alias(f"{f}_scaled"))
        return df.select(*cols)


def min_max_scaled_features(panel: DataFrame, fit_before: int | None = None,
                            features: Iterable[str] = FEATURES) -> DataFrame:
    """Every panel row scaled to 0..1 by extremes fitted on seasons before ``fit_before``."""
    return MinMaxScaling.fit(_before(panel, fit_before), features).transform(panel)


# DuckDB statements that state the same results over a view named ``panel``.
RECENT_SEASONS_PIVOT_SQL = """
SELECT player_id,
  coalesce(max(value) FILTER (WHERE season = {T} - 3), 0.0) AS value_lag3,
  coalesce(max(value) FILTER (WHERE season = {T} - 2), 0.0) AS value_lag2,
  coalesce(max(value) FILTER (WHERE season = {T} - 1), 0.0) AS value_lag1,
  avg(value) AS mean_value, max(age) AS max_age
FROM panel GROUP BY player_id
"""

THREE_LAGS_AND_LABEL_SQL = f"""
SELECT r.player_id, r.max_age AS age, r.value_lag3, r.value_lag2, r.value_lag1, p.value AS label
FROM ({RECENT_SEASONS_PIVOT_SQL}) r JOIN panel p ON p.player_id = r.player_id AND p.season = {{T}}
"""

AGE_TRAJECTORIES_SQL = "SELECT player_id, " + ", ".join(
    f"CASE WHEN count(*) FILTER (WHERE age = {a}) > 0 AND "
    f"count(*) FILTER (WHERE age = {a} AND value IS NULL) = 0 "
    f"THEN sum(value) FILTER (WHERE age = {a}) END AS age_{a}" for a in range(16, 47)
) + " FROM panel WHERE age BETWEEN 16 AND 46 GROUP BY player_id"

TENURE_TRAJECTORIES_SQL = "SELECT player_id, " + ", ".join(
    f"max(value) FILTER (WHERE tenure = {k}) AS t_{k}" for k in range(1, 16)
) + (" FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season) AS tenure"
     " FROM panel) WHERE tenure <= 15 GROUP BY player_id")

FEATURE_MATRIX_SQL = """
SELECT p.player_id, p.season,
  [CAST(p.value AS DOUBLE), p.innings, CAST(p.games AS DOUBLE), CAST(p.starts AS DOUBLE),
   CAST(p.strikeouts AS DOUBLE), CAST(p.walks AS DOUBLE), CAST(p.hits AS DOUBLE),
   CAST(p.home_runs AS DOUBLE), CAST(p.earned_runs AS DOUBLE)] AS features,
  n.value AS label
FROM panel p LEFT JOIN panel n ON n.player_id = p.player_id AND n.season = p.season + 1
"""

COLUMN_EXTREMA_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, min(CAST({f} AS DOUBLE)) AS min_value, "
    f"max(CAST({f} AS DOUBLE)) AS max_value, count({f}) AS n FROM panel WHERE NOT isnan({f})"
    for f in FEATURES
)

MIN_MAX_SCALED_FEATURES_SQL = "WITH e AS (" + COLUMN_EXTREMA_SQL + ") SELECT player_id, season, " + ", ".join(
    f"(SELECT CASE WHEN max_value > min_value THEN (CAST(p.{f} AS DOUBLE) - min_value) / "
    f"(max_value - min_value) END FROM e WHERE feature = '{f}') AS {f}_scaled"
    for f in FEATURES
) + " FROM panel p"

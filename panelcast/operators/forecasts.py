"""Stored forecasts: cleaning the forecast log and comparing models on it.

The log is appended to by forecasting runs.  Runs stop and restart under new
run ids, so one pitcher can have several rows for a model and season; the
clean log keeps one.  All comparisons here are keyed joins and partial
aggregates; none collects data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null, parse_int_ref
from panelcast.functions.metrics import METRIC_COLUMNS, error_metrics

FORECAST_KEY = ("model", "target_season", "player_id")
CLEAN_LOG_COLUMNS = ("model", "target_season", "player_id", "run_id", "lookback", "actual",
                     "predicted", "written_at")


def parsed_log(log: DataFrame) -> DataFrame:
    """Log rows with ``player_id`` parsed from ``player_ref`` (unreadable ones dropped)
    and NaN actual values turned into NULL."""
    return (log.withColumn("player_id", parse_int_ref("player_ref"))
            .filter(F.col("player_id").isNotNull())
            .withColumn("actual", nan_to_null("actual")))


def forecast_log_clean(log: DataFrame) -> DataFrame:
    """One forecast per ``(model, target_season, player_id)``.

    The row written last wins; among rows written at the same instant the
    greatest ``run_id``, then the smallest ``predicted``.  A single partial +
    final aggregate of a struct, so a key with many restarts never gathers its
    rows in one place.
    """
    return pick_latest(parsed_log(log))


def pick_latest(rows: DataFrame) -> DataFrame:
    """One row per forecast key from parsed rows (see :func:`forecast_log_clean`)."""
    pick = F.max(F.struct(
        F.col("written_at"), F.col("run_id"), (-F.col("predicted")).alias("neg_predicted"),
        F.col("actual"), F.col("lookback"), F.col("predicted"),
    )).alias("pick")
    return (rows.groupBy(*FORECAST_KEY).agg(pick)
            .select(*FORECAST_KEY, "pick.run_id", "pick.lookback", "pick.actual",
                    "pick.predicted", "pick.written_at"))


def forecast_error_summary(clean_log: DataFrame) -> DataFrame:
    """Error figures per model and target season, with ``rmse``."""
    return (clean_log.groupBy("model", "target_season").agg(*error_metrics())
            .withColumn("rmse", F.sqrt("mse")))


def align_forecasts(clean_log: DataFrame,
                    models: Sequence[str] = ("peer_r2_role", "peer_r3_role", "peer_r4_role")
                    ) -> DataFrame:
    """Forecasts of several models side by side, for pitchers all of them scored.

    Columns are matched by model name (``pred_<model>``); ``actual`` is the
    first listed model's.  Conditional aggregation keeps it one partial +
    final aggregate.
    """
    models = list(dict.fromkeys(models))
    m = F.col("model")
    aggs = [F.count(F.lit(1)).alias("_models"),
            F.max(F.when(m == models[0], F.col("actual"))).alias("actual")]
    aggs += [F.max(F.when(m == name, F.col("predicted"))).alias(f"pred_{name}") for name in models]
    return (clean_log.filter(m.isin(models))
            .groupBy("target_season", "player_id").agg(*aggs)
            .filter(F.col("_models") == len(models))
            .select("target_season", "player_id", "actual", *[f"pred_{n}" for n in models]))


def common_population(clean_log: DataFrame, base: str = "global",
                      other: str = "peer_r4_role") -> DataFrame:
    """The base model's forecasts cut to the pitchers and seasons the other model scored."""
    keys = ["target_season", "player_id"]
    other_rows = clean_log.filter(F.col("model") == other).select(*keys)
    return (clean_log.filter(F.col("model") == base)
            .join(other_rows, keys, "left_semi")
            .select(*keys, "actual", "predicted"))


def model_comparison_common(clean_log: DataFrame,
                            models: Sequence[str] | None = None) -> DataFrame:
    """Every listed model's error figures per season on the common population.

    A season counts when every listed model has rows in it; its population is
    the pitchers with a row of every listed model and a known actual in all.
    """
    if models is None:
        models = [r[0] for r in clean_log.select("model").distinct().collect()]
    models = list(dict.fromkeys(models))
    rows = clean_log.filter(F.col("model").isin(models))
    keys = ["target_season", "player_id"]
    population = (rows.filter(F.col("actual").isNotNull())
                  .groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
                  .filter(F.col("_m") == len(models)).drop("_m")
                  .withColumn("_in", F.lit(True)))
    seasons = (rows.groupBy("target_season").agg(F.count_distinct("model").alias("_m"))
               .filter(F.col("_m") == len(models)).select("target_season"))
    scored = (rows.join(seasons, "target_season", "left_semi")
              .join(population, keys, "left")
              .withColumn("actual", F.when(F.col("_in"), F.col("actual"))))
    return scored.groupBy("model", "target_season").agg(*error_metrics())


# DuckDB statements that state the same results over the raw log.
FORECAST_LOG_CLEAN_SQL = r"""
SELECT model, target_season, player_id, run_id, lookback, actual, predicted, written_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY model, target_season, player_id
      ORDER BY written_at DESC, run_id DESC, predicted ASC, actual DESC NULLS LAST,
               lookback DESC NULLS LAST) AS rn
  FROM (
    SELECT run_id, model, lookback, target_season,
      CAST(regexp_extract(trim(player_ref), '^(\d+)(\.0*)?$', 1) AS BIGINT) AS player_id,
      CASE WHEN NOT isnan(actual) THEN actual END AS actual, predicted, written_at
    FROM forecast_log
    WHERE regexp_matches(trim(player_ref), '^\d+(\.0*)?$')
  )
) WHERE rn = 1
"""


def metrics_sql(actual: str = "actual", predicted: str = "predicted") -> str:
    """The five error figures as DuckDB aggregate expressions."""
    known = f"({actual} IS NOT NULL AND {predicted} IS NOT NULL)"
    err = f"CASE WHEN {known} THEN abs({actual} - {predicted}) END"
    high = f"({known} AND {actual} >= 2)"
    return (f"count({err}) AS n, avg({err}) AS mae, avg(({err}) * ({err})) AS mse, "
            f"count(*) FILTER (WHERE {high}) AS n_high, "
            f"coalesce(avg(CASE WHEN {high} THEN abs({actual} - {predicted}) END), -1.0) AS mae_high")


FORECAST_ERROR_SUMMARY_SQL = f"""
SELECT *, sqrt(mse) AS rmse FROM (
  SELECT model, target_season, {metrics_sql()} FROM ({FORECAST_LOG_CLEAN_SQL}) GROUP BY ALL)
"""

ALIGN_FORECASTS_SQL = f"""
SELECT target_season, player_id,
  max(actual) FILTER (WHERE model = 'peer_r2_role') AS actual,
  max(predicted) FILTER (WHERE model = 'peer_r2_role') AS pred_peer_r2_role,
  max(predicted) FILTER (WHERE model = 'peer_r3_role') AS pred_peer_r3_role,
  max(predicted) FILTER (WHERE model = 'peer_r4_role') AS pred_peer_r4_role
FROM ({FORECAST_LOG_CLEAN_SQL})
WHERE model IN ('peer_r2_role', 'peer_r3_role', 'peer_r4_role')
GROUP BY ALL HAVING count(*) = 3
"""

COMMON_POPULATION_SQL = f"""
SELECT b.target_season, b.player_id, b.actual, b.predicted
FROM ({FORECAST_LOG_CLEAN_SQL}) b
WHERE b.model = 'global' AND EXISTS (
  SELECT 1 FROM ({FORECAST_LOG_CLEAN_SQL}) o
  WHERE o.model = 'peer_r4_role' AND o.target_season = b.target_season AND o.player_id = b.player_id)
"""

MODEL_COMPARISON_COMMON_SQL = f"""
WITH l AS ({FORECAST_LOG_CLEAN_SQL}),
m AS (SELECT count(DISTINCT model) AS k FROM l),
s AS (SELECT target_season FROM l GROUP BY 1 HAVING count(DISTINCT model) = (SELECT k FROM m)),
pop AS (SELECT target_season, player_id FROM l WHERE actual IS NOT NULL
        GROUP BY ALL HAVING count(*) = (SELECT k FROM m))
SELECT l.model, l.target_season,
  {metrics_sql("CASE WHEN pop.player_id IS NOT NULL THEN l.actual END", "l.predicted")}
FROM l JOIN s USING (target_season)
LEFT JOIN pop ON pop.target_season = l.target_season AND pop.player_id = l.player_id
GROUP BY ALL
"""

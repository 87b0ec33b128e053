"""The last-season forecast: predict season T with the pitcher's season T−1 value.

It is the baseline every model must beat, so it is scored in every season,
on other models' populations, and for ad-hoc forecast requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.metrics import error_metrics
from panelcast.operators.timeline import target_rows


def persistence_rows(panel: DataFrame, seasons=None) -> DataFrame:
    """``(player_id, target_season, actual, predicted)`` for the targets of the given seasons
    (all seasons when ``seasons`` is None)."""
    return target_rows(panel, seasons).select(
        "player_id", "target_season", "actual", F.col("value").alias("predicted"))


def persistence_forecast(panel: DataFrame, target_season: int = 2015) -> DataFrame:
    return persistence_rows(panel, [target_season])


def persistence_backtest(panel: DataFrame) -> DataFrame:
    """Error figures of the last-season forecast for every season that has targets.

    All seasons at once: one self-join of the panel on ``season + 1`` and one
    aggregate, instead of one job per season.
    """
    return persistence_rows(panel).groupBy("target_season").agg(*error_metrics())


def persistence_on_model_population(panel: DataFrame, clean_log: DataFrame,
                                    model: str = "global") -> DataFrame:
    """A stored model's errors beside the last-season forecast's, season by season,
    on exactly the pitchers that model scored (and the baseline could score)."""
    keys = ["target_season", "player_id"]
    stored = clean_log.filter(F.col("model") == model).select(
        *keys, F.col("actual").alias("m_actual"), F.col("predicted").alias("m_pred"))
    base = persistence_rows(panel).select(
        *keys, F.col("actual").alias("b_actual"), F.col("predicted").alias("b_pred"))
    both = stored.join(base, keys, "left")
    inside = (F.col("m_actual").isNotNull() & F.col("m_pred").isNotNull()
              & F.col("b_actual").isNotNull() & F.col("b_pred").isNotNull())

    def err(a: str, p: str) -> F.Column:
        return F.when(inside, F.abs(F.col(a) - F.col(p)))

    return (both.groupBy("target_season").agg(
        F.count_if(inside).alias("n"),
        F.avg(err("m_actual", "m_pred")).alias("model_mae"),
        F.avg(err("m_actual", "m_pred") ** 2).alias("model_mse"),
        F.avg(err("b_actual", "b_pred")).alias("base_mae"),
        F.avg(err("b_actual", "b_pred") ** 2).alias("base_mse"),
    ).select(F.lit(model).alias("model"), "target_season", "n", "model_mae", "model_mse",
             "base_mae", "base_mse"))


def requested_persistence_forecast(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer forecast requests (past or future seasons) with the last-season forecast.

    ``status`` is the first of ``no_target_season``, ``unknown_player``,
    ``no_prior_season``, ``ok`` that applies; ``predicted`` is set only for ``ok``.
    """
    values = panel.select("player_id", "season", "value")
    prior = values.select("player_id", F.col("season").alias("_prior_season"),
                          F.col("value").alias("_prior"), F.lit(True).alias("_has_prior"))
    cur = values.select("player_id", F.col("season").alias("target_season"),
                        F.col("value").alias("actual"))
    known = panel.groupBy("player_id").agg(F.lit(True).alias("_known"))
    req = requests.select("request_id", "player_id", "target_season").withColumn(
        "_prior_season", F.col("target_season") - 1)
    joined = (req.join(known, "player_id", "left")
              .join(prior, ["player_id", "_prior_season"], "left")
              .join(cur, ["player_id", "target_season"], "left"))
    status = (F.when(F.col("target_season").isNull(), "no_target_season")
              .when(F.col("_known").isNull(), "unknown_player")
              .when(F.col("_has_prior").isNull(), "no_prior_season")
              .otherwise("ok"))
    return joined.select(
        "request_id", "player_id", "target_season",
        F.when(status == "ok", F.col("_prior")).alias("predicted"),
        "actual", status.alias("status"))


# DuckDB statements that state the same results over a view named ``panel``.
PERSISTENCE_FORECAST_SQL = """
SELECT p.player_id, {T} AS target_season, c.value AS actual, p.value AS predicted
FROM panel p JOIN panel c ON c.player_id = p.player_id AND c.season = {T}
WHERE p.season = {T} - 1
"""

PERSISTENCE_ROWS_SQL = """
SELECT p.player_id, c.season AS target_season, c.value AS actual, p.value AS predicted
FROM panel p JOIN panel c ON c.player_id = p.player_id AND c.season = p.season + 1
"""

PERSISTENCE_ON_MODEL_POPULATION_SQL = """
SELECT '{M}' AS model, l.target_season,
  count(*) FILTER (WHERE ok) AS n,
  avg(abs(l.actual - l.predicted)) FILTER (WHERE ok) AS model_mae,
  avg((l.actual - l.predicted) ** 2) FILTER (WHERE ok) AS model_mse,
  avg(abs(b.actual - b.predicted)) FILTER (WHERE ok) AS base_mae,
  avg((b.actual - b.predicted) ** 2) FILTER (WHERE ok) AS base_mse
FROM (SELECT *, TRUE AS x FROM clean_log WHERE model = '{M}') l
LEFT JOIN persistence b ON b.target_season = l.target_season AND b.player_id = l.player_id,
LATERAL (SELECT coalesce(l.actual IS NOT NULL AND l.predicted IS NOT NULL
         AND b.actual IS NOT NULL AND b.predicted IS NOT NULL, FALSE) AS ok)
GROUP BY l.target_season
"""

REQUESTED_PERSISTENCE_FORECAST_SQL = """
SELECT r.request_id, r.player_id, r.target_season,
  CASE WHEN r.target_season IS NOT NULL AND k.player_id IS NOT NULL AND p.player_id IS NOT NULL
       THEN p.value END AS predicted,
  c.value AS actual,
  CASE WHEN r.target_season IS NULL THEN 'no_target_season'
       WHEN k.player_id IS NULL THEN 'unknown_player'
       WHEN p.player_id IS NULL THEN 'no_prior_season' ELSE 'ok' END AS status
FROM forecast_requests r
LEFT JOIN (SELECT DISTINCT player_id FROM panel) k ON k.player_id = r.player_id
LEFT JOIN panel p ON p.player_id = r.player_id AND p.season = r.target_season - 1
LEFT JOIN panel c ON c.player_id = r.player_id AND c.season = r.target_season
"""

PERSISTENCE_BACKTEST_SQL = """
SELECT c.season AS target_season,
  count(*) FILTER (WHERE ok) AS n,
  avg(abs(c.value - p.value)) FILTER (WHERE ok) AS mae,
  avg((c.value - p.value) ** 2) FILTER (WHERE ok) AS mse,
  count(*) FILTER (WHERE ok AND c.value >= 2) AS n_high,
  coalesce(avg(abs(c.value - p.value)) FILTER (WHERE ok AND c.value >= 2), -1.0) AS mae_high
FROM panel p JOIN panel c ON c.player_id = p.player_id AND c.season = p.season + 1,
LATERAL (SELECT c.value IS NOT NULL AND p.value IS NOT NULL AS ok)
GROUP BY c.season
"""

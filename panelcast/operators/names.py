"""Matching by name: outcomes attached by name, and outside projections.

Name joins multiply rows when different pitchers share a name; the results
keep every match and report how many there were (``match_count``), so a reader
can see the ambiguity instead of having it hidden.  Keys are normalized once
per distinct name, not once per row, because normalization is the only
Python step (:func:`panelcast.functions.columns.name_key`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import box_score_innings, name_key, strip_ws
from panelcast.functions.metrics import error_metrics

PROJECTION_COLUMNS = ("name_key", "name", "season", "innings", "k_9", "bb_9", "hr_9",
                      "era_plus", "proj_war", "top_comp", "published_at")


def outcome_by_name(raw: DataFrame, panel: DataFrame, target_season: int = 2017) -> DataFrame:
    """Season T−1 pitchers matched to season T pitchers by exact (trimmed) name."""
    def named(season: int, id_col: str) -> DataFrame:
        return (raw.filter(F.col("season") == season)
                .select(F.col("player_id").alias(id_col), strip_ws("name").alias("name"))
                .distinct())

    left, right = named(target_season - 1, "left_id"), named(target_season, "right_id")
    per_name = right.groupBy("name").agg(F.count(F.lit(1)).alias("match_count"))
    outcome = panel.filter(F.col("season") == target_season).select(
        F.col("player_id").alias("right_id"), F.col("value").alias("outcome"))
    return (left.join(right, "name").join(per_name, "name").join(outcome, "right_id", "left")
            .select("left_id", "right_id", "name", "outcome",
                    (F.col("left_id") == F.col("right_id")).alias("same_id"), "match_count"))


def with_name_key(df: DataFrame, name_col: str = "name", key_col: str = "name_key") -> DataFrame:
    """Add the normalized matching key, computing it once per distinct name."""
    keys = (df.select(name_col).distinct()
            .withColumn(key_col, name_key(F.col(name_col))))
    return df.join(keys, name_col, "left")


def projection_ingest(projections: DataFrame) -> DataFrame:
    """Outside projections, repeated rows removed, with a name key and true innings."""
    rows = projections.distinct()
    return (with_name_key(rows)
            .withColumn("innings", box_score_innings("ip"))
            .select(*PROJECTION_COLUMNS))


def panel_name_keys(raw: DataFrame) -> DataFrame:
    """``(name_key, season, player_id)`` for every raw season row's name."""
    pairs = raw.select("name", "season", "player_id").distinct()
    return with_name_key(pairs).select("name_key", "season", "player_id").distinct()


def compare_external(projections: DataFrame, raw: DataFrame, panel: DataFrame) -> DataFrame:
    """Each projection beside the actual value of every pitcher its name matches."""
    proj = projection_ingest(projections)
    names = panel_name_keys(raw)
    # A projection matches exactly the pitchers holding its key in its season,
    # so the match count is a property of (name_key, season).
    counts = names.groupBy("name_key", "season").agg(F.count(F.lit(1)).alias("match_count"))
    actual = panel.select("player_id", "season", F.col("value").alias("actual"))
    return (proj.join(names, ["name_key", "season"])
            .join(counts, ["name_key", "season"])
            .join(actual, ["player_id", "season"], "left")
            .select("name_key", "season", "player_id", "proj_war", "actual",
                    (F.col("proj_war") - F.col("actual")).alias("diff"),
                    "match_count", "published_at"))


def external_projection_error(compared: DataFrame, unique_only: bool = False) -> DataFrame:
    """Error figures of the outside projections per season, with mean residual ``bias``."""
    rows = compared.filter(F.col("match_count") == 1) if unique_only else compared
    known = F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    return (rows.withColumnRenamed("proj_war", "predicted")
            .groupBy("season").agg(*error_metrics(),
                                   F.avg(F.when(known, F.col("diff"))).alias("bias")))


def model_vs_external(clean_log: DataFrame, compared: DataFrame) -> DataFrame:
    """Errors of each stored model and of the outside projections on the pitchers both forecast.

    Projections count only where name and season point to one pitcher and no other
    projection does.  A model and season without common pitchers keeps its row, with ``n`` 0."""
    keys = ["target_season", "player_id"]
    single = (compared.groupBy(F.col("season").alias("target_season"), "player_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.max("match_count").alias("matches"), F.max("proj_war").alias("proj_war"))
              .filter("rows = 1 and matches = 1").select(*keys, "proj_war"))
    both = F.col("actual").isNotNull() & F.col("predicted").isNotNull() & F.col("proj_war").isNotNull()
    rows = clean_log.join(single, keys, "left").withColumn("actual", F.when(both, F.col("actual")))
    n, *model = error_metrics()
    _, *external = error_metrics(predicted="proj_war")
    names = ("mae", "mse", "n_high", "mae_high")
    return (rows.groupBy("model", "target_season")
            .agg(n, *[c.alias(f"model_{x}") for c, x in zip(model, names)], *[c.alias(f"external_{x}") for c, x in zip(external, names)])
            .select("model", "target_season", "n", "model_mae", "external_mae", "model_mse", "external_mse",
                    F.col("model_n_high").alias("n_high"), "model_mae_high", "external_mae_high"))


# DuckDB statements that state the same results.  DuckDB has no decomposition
# function, so the name-key queries are checked by the tests with a registered
# Python function under the same name.
OUTCOME_BY_NAME_SQL = r"""
WITH l AS (SELECT DISTINCT player_id AS left_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name
           FROM pitching_seasons WHERE season = {T} - 1),
r AS (SELECT DISTINCT player_id AS right_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name
      FROM pitching_seasons WHERE season = {T}),
c AS (SELECT name, count(*) AS match_count FROM r GROUP BY name)
SELECT l.left_id, r.right_id, l.name, p.value AS outcome, l.left_id = r.right_id AS same_id,
  c.match_count
FROM l JOIN r USING (name) JOIN c USING (name)
LEFT JOIN panel p ON p.player_id = r.right_id AND p.season = {T}
"""

PROJECTION_INGEST_SQL = r"""
SELECT name_key(name) AS name_key, name, season,
  CAST(floor(CAST(ip AS DECIMAL(20,4))) + CAST(floor(CAST(ip AS DECIMAL(20,4)) * 10)
       - floor(CAST(ip AS DECIMAL(20,4))) * 10 AS DOUBLE) / 3.0 AS DOUBLE) AS innings,
  k_9, bb_9, hr_9, era_plus, proj_war, top_comp, published_at
FROM (SELECT DISTINCT * FROM projections)
"""

COMPARE_EXTERNAL_SQL = f"""
WITH pr AS ({PROJECTION_INGEST_SQL}),
nm AS (SELECT DISTINCT name_key(name) AS name_key, season, player_id FROM pitching_seasons),
cnt AS (SELECT name_key, season, count(*) AS match_count FROM nm GROUP BY ALL)
SELECT pr.name_key, pr.season, nm.player_id, pr.proj_war, p.value AS actual,
  pr.proj_war - p.value AS diff, cnt.match_count, pr.published_at
FROM pr JOIN nm USING (name_key, season) JOIN cnt USING (name_key, season)
LEFT JOIN panel p ON p.player_id = nm.player_id AND p.season = pr.season
"""

EXTERNAL_PROJECTION_ERROR_SQL = f"""
SELECT season, count(*) FILTER (WHERE ok) AS n,
  avg(abs(diff)) FILTER (WHERE ok) AS mae, avg(diff * diff) FILTER (WHERE ok) AS mse,
  count(*) FILTER (WHERE ok AND actual >= 2) AS n_high,
  coalesce(avg(abs(diff)) FILTER (WHERE ok AND actual >= 2), -1.0) AS mae_high,
  avg(diff) FILTER (WHERE ok) AS bias
FROM (SELECT *, actual IS NOT NULL AND proj_war IS NOT NULL AS ok FROM ({COMPARE_EXTERNAL_SQL}))
GROUP BY season
"""

MODEL_VS_EXTERNAL_SQL = f"""
WITH e AS (SELECT season, player_id, any_value(proj_war) AS proj_war FROM ({COMPARE_EXTERNAL_SQL})
           GROUP BY ALL HAVING count(*) = 1 AND max(match_count) = 1),
j AS (SELECT l.*, proj_war, l.actual IS NOT NULL AND l.predicted IS NOT NULL AND proj_war IS NOT NULL AS ok
      FROM clean_log l LEFT JOIN e ON e.season = l.target_season AND e.player_id = l.player_id)
SELECT model, target_season, count(*) FILTER (ok) AS n,
  avg(abs(predicted - actual)) FILTER (ok) AS model_mae, avg(abs(proj_war - actual)) FILTER (ok) AS external_mae,
  avg((predicted - actual) ** 2) FILTER (ok) AS model_mse, avg((proj_war - actual) ** 2) FILTER (ok) AS external_mse,
  count(*) FILTER (ok AND actual >= 2) AS n_high,
  coalesce(avg(abs(predicted - actual)) FILTER (ok AND actual >= 2), -1.0) AS model_mae_high,
  coalesce(avg(abs(proj_war - actual)) FILTER (ok AND actual >= 2), -1.0) AS external_mae_high
FROM j GROUP BY ALL
"""

"""Job entry points: each reads the stored tables of a data folder and runs one job.

Every function takes ``(spark, data_dir)`` plus keyword parameters with their
defaults, and returns a lazy DataFrame; nothing is collected.  ``data_dir``
holds one Parquet folder per table (``pitching_seasons.parquet`` and so on).
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import cohorts as ch
from panelcast.operators import forecasts as fc
from panelcast.operators import inputs as ip
from panelcast.operators import names as nm
from panelcast.operators import panel as pn
from panelcast.operators import reshape as rs
from panelcast.operators import similar as sm
from panelcast.operators import splits as sp
from panelcast.operators import timeline as tl
from panelcast.plans import backtests as bt
from panelcast.plans import clustering as cl
from panelcast.plans import exports as ex
from panelcast.functions.metrics import error_metrics
from panelcast.plans import maintenance as mt
from panelcast.plans import models as md
from panelcast.plans import peers as pr
from panelcast.plans import persistence as ps
from panelcast.sources import tables as src
from panelcast.streaming import incremental as st
from panelcast.sources.storage import cut_lineage, read_back, run_dir, shared_dir


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season panel built from the raw stint rows of ``data_dir``, stored once.

    Most jobs read the panel in several branches (targets, cohorts, labels).
    Building it once, writing it to a fresh folder under the shared folder and
    reading that back means the raw rows are scanned and shuffled once per job,
    not once per branch; the stored copy also gives true sizes to the plans
    built on it, and a lost executor re-reads it instead of rebuilding it.
    """
    table = run_dir(spark, "panel")
    panel = pn.season_panel(src.read_pitching_seasons(spark, data_dir))
    panel.write.parquet(table)
    return read_back(panel, table).select(*pn.PANEL_COLUMNS)


def load_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's ages and values only, stored once like :func:`load_panel`."""
    table = run_dir(spark, "values")
    values = pn.season_values(src.read_pitching_seasons(spark, data_dir))
    values.write.parquet(table)
    return read_back(values, table).select(*pn.VALUE_COLUMNS)


def load_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_log_clean(src.read_forecast_log(spark, data_dir))


# --- panel ------------------------------------------------------------------

def normalize_season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.normalize_season_rows(src.read_pitching_seasons(spark, data_dir))


def season_panel(spark: SparkSession, data_dir: str, out_table: str | None = None) -> DataFrame:
    """Build the panel, store it as a table partitioned by season, and read it back."""
    table = out_table or run_dir(spark, "season_panel")
    panel = pn.season_panel(src.read_pitching_seasons(spark, data_dir))
    panel.write.mode("overwrite").partitionBy("season").parquet(table)
    return read_back(panel, table).select(*pn.PANEL_COLUMNS)


def season_row_validation(spark: SparkSession, data_dir: str,
                          quarantine_table: str | None = None) -> DataFrame:
    """Store the failing raw rows with their reasons in a quarantine table; read it back."""
    table = quarantine_table or run_dir(spark, "quarantine")
    rows = pn.season_row_validation(src.read_pitching_seasons(spark, data_dir))
    rows.write.mode("overwrite").partitionBy("reason").parquet(table)
    return read_back(rows, table).select(
        "player_id", "season", "team", "loaded_at", "reason", "copies")


# --- time line ----------------------------------------------------------------

def next_season_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.next_season_value(load_panel(spark, data_dir))


def workload_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.workload_ratio(load_panel(spark, data_dir))


def service_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.service_time(load_panel(spark, data_dir))


def role_flag(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return tl.role_flag(load_panel(spark, data_dir), threshold)


def workload_band_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.workload_band_rows(load_panel(spark, data_dir))


def returning_pitchers(spark: SparkSession, data_dir: str, target_season: int = 2015) -> DataFrame:
    return tl.returning_pitchers(load_panel(spark, data_dir), target_season)


def lookback_windows(spark: SparkSession, data_dir: str, target_season: int = 2015,
                     lengths=(2, 3, 4)) -> DataFrame:
    return tl.lookback_windows(load_panel(spark, data_dir), target_season, lengths)


# --- last-season baseline -------------------------------------------------------

def persistence_forecast(spark: SparkSession, data_dir: str, target_season: int = 2015) -> DataFrame:
    return ps.persistence_forecast(load_panel(spark, data_dir), target_season)


def persistence_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.persistence_backtest(load_panel(spark, data_dir))


def persistence_on_model_population(spark: SparkSession, data_dir: str,
                                    model: str = "global") -> DataFrame:
    return ps.persistence_on_model_population(load_panel(spark, data_dir),
                                              load_clean_log(spark, data_dir), model)


def requested_persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.requested_persistence_forecast(load_panel(spark, data_dir),
                                             src.read_forecast_requests(spark, data_dir))


# --- stored forecasts -------------------------------------------------------------

def forecast_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_log(spark, data_dir)


def forecast_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_error_summary(load_clean_log(spark, data_dir))


def align_forecasts(spark: SparkSession, data_dir: str,
                    models=("peer_r2_role", "peer_r3_role", "peer_r4_role")) -> DataFrame:
    return fc.align_forecasts(load_clean_log(spark, data_dir), models)


def common_population(spark: SparkSession, data_dir: str, base: str = "global",
                      other: str = "peer_r4_role") -> DataFrame:
    return fc.common_population(load_clean_log(spark, data_dir), base, other)


def model_comparison_common(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    return fc.model_comparison_common(load_clean_log(spark, data_dir), models)


# --- layouts ------------------------------------------------------------------------

def recent_seasons_pivot(spark: SparkSession, data_dir: str, target_season: int = 2017) -> DataFrame:
    return rs.recent_seasons_pivot(load_panel(spark, data_dir), target_season)


def three_lags_and_label(spark: SparkSession, data_dir: str, target_season: int = 2017) -> DataFrame:
    return rs.three_lags_and_label(load_panel(spark, data_dir), target_season)


def age_trajectories(spark: SparkSession, data_dir: str, before_season: int | None = None) -> DataFrame:
    return rs.age_trajectories(load_panel(spark, data_dir), before_season)


def tenure_trajectories(spark: SparkSession, data_dir: str,
                        before_season: int | None = None) -> DataFrame:
    return rs.tenure_trajectories(load_panel(spark, data_dir), before_season)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.feature_matrix(load_panel(spark, data_dir))


def column_extrema(spark: SparkSession, data_dir: str, before_season: int | None = None) -> DataFrame:
    return rs.column_extrema(load_panel(spark, data_dir), before_season)


def min_max_scaled_features(spark: SparkSession, data_dir: str,
                            fit_before: int | None = None) -> DataFrame:
    return rs.min_max_scaled_features(load_panel(spark, data_dir), fit_before)


# --- cohorts ------------------------------------------------------------------------

def window_cohorts(spark: SparkSession, data_dir: str, target_season: int = 2015,
                   length: int = 4) -> DataFrame:
    return ch.window_cohorts(load_values(spark, data_dir), target_season, length)


def tenure_prefix_cohorts(spark: SparkSession, data_dir: str,
                          before_season: int | None = None) -> DataFrame:
    return ch.tenure_prefix_cohorts(load_panel(spark, data_dir), before_season)


def cluster_count_rule(spark: SparkSession, data_dir: str, target_season: int = 2015,
                       length: int = 4, rule: str = "coarse") -> DataFrame:
    return ch.cluster_count_rule(load_values(spark, data_dir), target_season, length, rule)


def target_window_coverage(spark: SparkSession, data_dir: str,
                           target_seasons=range(2006, 2020), length: int = 4) -> DataFrame:
    return ch.target_window_coverage(load_panel(spark, data_dir), target_seasons, length)


def value_at_age(spark: SparkSession, data_dir: str, lo: int = 25, hi: int = 28) -> DataFrame:
    return ch.value_at_age(load_panel(spark, data_dir), lo, hi)


def value_at_tenure(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    return ch.value_at_tenure(load_panel(spark, data_dir), n)


# --- names and outside projections ---------------------------------------------------

def outcome_by_name(spark: SparkSession, data_dir: str, target_season: int = 2017) -> DataFrame:
    raw = src.read_pitching_seasons(spark, data_dir)
    return nm.outcome_by_name(raw, pn.season_panel(raw), target_season)


def projection_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.projection_ingest(src.read_projections(spark, data_dir))


def compare_external(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = src.read_pitching_seasons(spark, data_dir)
    return nm.compare_external(src.read_projections(spark, data_dir), raw, pn.season_panel(raw))


def external_projection_error(spark: SparkSession, data_dir: str,
                              unique_only: bool = False) -> DataFrame:
    return nm.external_projection_error(compare_external(spark, data_dir), unique_only)


def model_vs_external(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.model_vs_external(load_clean_log(spark, data_dir), compare_external(spark, data_dir))


# --- splits ------------------------------------------------------------------------

def random_holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sp.random_holdout_split(load_panel(spark, data_dir), seed)


def latest_season_split(spark: SparkSession, data_dir: str, group: str | None = None,
                        out_table: str | None = None) -> DataFrame:
    """Both splits written to one table partitioned by ``split``, then read back."""
    table = out_table or run_dir(spark, "latest_season_split")
    rows = sp.latest_season_split(load_panel(spark, data_dir), group)
    rows.write.partitionBy("split").parquet(table)
    return read_back(rows, table).select("player_id", "season", "split", "holdout_season")


# --- sinks ---------------------------------------------------------------------------

def named_forecast_export(spark: SparkSession, data_dir: str, model: str = "peer_r4_role",
                          target_season: int = 2015, out_dir: str | None = None) -> DataFrame:
    """One CSV file of name, id, actual and predicted value; returns the file read back."""
    out = out_dir or run_dir(spark, "named_forecast_export")
    ex.write_single_csv(ex.named_forecasts(load_clean_log(spark, data_dir),
                                           load_panel(spark, data_dir), model, target_season), out)
    return ex.read_csv(spark, out, ex.NAMED_FORECAST_SCHEMA)


def write_forecasts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store the clean log as a forecast table partitioned by model and season; read it back."""
    table = table or run_dir(spark, "forecasts")
    rows = ex.rounded_forecasts(load_clean_log(spark, data_dir))
    ex.write_forecast_table(rows, table)
    return read_back(rows, table).select(
        "model", "target_season", "player_id", "run_id", "actual", "predicted")


def append_run_metrics(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append each run's error figures to the run-metrics table; return the appended rows."""
    table = table or f"{shared_dir(spark)}/panelcast/run_metrics"
    batch = uuid.uuid4().hex
    rows = ex.run_metrics(src.read_forecast_log(spark, data_dir)).withColumn("batch", F.lit(batch))
    ex.append_run_metrics(rows, table, batch)
    return (read_back(rows, table).filter(F.col("batch") == batch)
            .select(*ex.RUN_METRIC_COLUMNS))


# --- clustering ----------------------------------------------------------------------

def cluster_by_value(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    return cl.cluster_by_value(load_panel(spark, data_dir), k, seed)


def cluster_by_features(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    return cl.cluster_by_features(load_panel(spark, data_dir), k, seed)


def cluster_trajectories(spark: SparkSession, data_dir: str, target_season: int = 2015,
                         length: int = 4, seed: int = 42) -> DataFrame:
    return cl.cluster_trajectories(load_values(spark, data_dir), target_season, length, seed)


def best_start_clusters(spark: SparkSession, data_dir: str, target_season: int = 2015,
                        length: int = 4, starts: int = 20, seed: int = 42) -> DataFrame:
    return cl.best_start_clusters(load_values(spark, data_dir), target_season, length, starts, seed)


def two_level_clusters(spark: SparkSession, data_dir: str, target_season: int = 2015,
                       length: int = 4, rule: str = "fine", seed: int = 42) -> DataFrame:
    return cl.two_level_clusters(load_values(spark, data_dir), target_season, length, rule, seed)


def prefix_clusters(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return cl.prefix_clusters(load_values(spark, data_dir), None, seed)


def cluster_profiles(spark: SparkSession, data_dir: str, target_season: int = 2015,
                     length: int = 4, seed: int = 42) -> DataFrame:
    cohorts = ch.window_cohorts(load_values(spark, data_dir), target_season, length)
    return cl.cluster_profiles(cl.coarse_clusters(cohorts, seed))


def cluster_history(spark: SparkSession, data_dir: str, first: int = 1, last: int = 7,
                    seed: int = 42) -> DataFrame:
    prefix = cl.prefix_clusters(load_values(spark, data_dir), None, seed)
    return cl.cluster_history(prefix, first, last)


def cluster_transitions(spark: SparkSession, data_dir: str, target_season: int = 2015,
                        length: int = 4, seed: int = 42) -> DataFrame:
    clustered = cl.cluster_trajectories(load_values(spark, data_dir), target_season, length, seed)
    return cl.cluster_transitions(clustered)


# --- peer forecasts -----------------------------------------------------------------

def _peer_setup(spark: SparkSession, data_dir: str, target_season, length, fine_rule="fine",
                seed: int = 42) -> pr.PeerSetup:
    return pr.PeerSetup(load_panel(spark, data_dir), target_season, length, fine_rule, seed)


def peer_groups(spark: SparkSession, data_dir: str, target_season: int = 2015,
                length: int = 4, fine_rule: str = "fine") -> DataFrame:
    return pr.peer_groups(pr.PeerSetup(load_values(spark, data_dir), target_season, length, fine_rule))


def peer_training_set(spark: SparkSession, data_dir: str, target_season: int = 2015,
                      length: int = 4) -> DataFrame:
    return pr.peer_training_set(_peer_setup(spark, data_dir, target_season, length))


def peer_models(spark: SparkSession, data_dir: str, target_season: int = 2015, length: int = 4,
                match_role: bool = True) -> DataFrame:
    return pr.peer_models(_peer_setup(spark, data_dir, target_season, length), match_role)


def peer_forecast(spark: SparkSession, data_dir: str, target_season: int = 2015, length: int = 4,
                  match_role: bool = True, learner: str = "boosted",
                  fine_rule: str = "fine") -> DataFrame:
    """``fine_rule='fine_wide'`` forecasts from fewer, wider peer groups."""
    return pr.peer_forecast(_peer_setup(spark, data_dir, target_season, length, fine_rule),
                            match_role, learner)


def peer_forecast_mean(spark: SparkSession, data_dir: str, target_season: int = 2015,
                       length: int = 4, match_role: bool = True, fine_rule: str = "fine") -> DataFrame:
    return pr.peer_forecast_mean(_peer_setup(spark, data_dir, target_season, length, fine_rule), match_role)


def similar_pitchers(spark: SparkSession, data_dir: str, target_season: int = 2015, length: int = 4,
                     m: int = 10) -> DataFrame:
    return sm.similar_pitchers(load_values(spark, data_dir), target_season, length, m)


def requested_peer_forecast(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """``models`` names the folder that keeps the fitted models."""
    return pr.requested_peer_forecast(load_panel(spark, data_dir), src.read_forecast_requests(spark, data_dir), models)


def peer_method_comparison(spark: SparkSession, data_dir: str, target_season: int = 2015,
                           out_table: str | None = None) -> DataFrame:
    """Forecast with every peer method, store the forecasts by method, and compare them."""
    rows = cut_lineage(pr.method_forecasts(load_panel(spark, data_dir), target_season))
    stored = rows.select("model", "target_season", "player_id", F.lit(f"methods_{uuid.uuid4().hex[:8]}").alias("run_id"),
                         F.round("actual", 2).alias("actual"), F.round("predicted", 2).alias("predicted"))
    ex.write_forecast_table(stored, out_table or run_dir(spark, "method_forecasts"))
    return pr.compare_methods(rows)


# --- full input table ---------------------------------------------------------------------

def forecast_input_table(spark: SparkSession, data_dir: str, out_table: str | None = None) -> DataFrame:
    """Build the input table, store it, and read it back."""
    table, rows = out_table or run_dir(spark, "forecast_inputs"), ip.forecast_input_table(src.read_pitching_seasons(spark, data_dir))
    rows.write.parquet(table)
    return read_back(rows, table)


def feature_set_comparison(spark: SparkSession, data_dir: str, target_season: int = 2015, sets=None) -> DataFrame:
    return md.feature_set_comparison(forecast_input_table(spark, data_dir), load_panel(spark, data_dir), target_season, sets)


# --- whole-population learners -------------------------------------------------------

def global_forecast(spark: SparkSession, data_dir: str, target_season: int = 2015,
                    out_table: str | None = None, metrics_table: str | None = None) -> DataFrame:
    """Fit the global boosted model for T, store its forecasts in the forecast table
    (partition ``model='global'``, ``target_season=T``) and append the run's metrics."""
    _, forecasts = md.global_forecast(load_panel(spark, data_dir), target_season)
    forecasts = cut_lineage(forecasts)
    run = f"global_{target_season}_{uuid.uuid4().hex[:8]}"
    stored = forecasts.select(F.lit("global").alias("model"), "target_season", "player_id",
                              F.lit(run).alias("run_id"), F.round("actual", 2).alias("actual"),
                              F.round("predicted", 2).alias("predicted"))
    ex.write_forecast_table(stored, out_table or f"{shared_dir(spark)}/panelcast/forecasts")
    metrics = (forecasts.agg(*error_metrics())
               .select(F.lit(run).alias("run_id"), F.lit("global").alias("model"),
                       F.lit(target_season).alias("target_season"), "*",
                       F.current_timestamp().alias("first_written"),
                       F.current_timestamp().alias("last_written")))
    ex.append_run_metrics(metrics, metrics_table or f"{shared_dir(spark)}/panelcast/run_metrics", run)
    return forecasts


def fit_boosted_model(spark: SparkSession, data_dir: str, rounds: int = 1000, seed: int = 42,
                      model_path: str | None = None) -> DataFrame:
    """Fit the boosted model on all labelled rows, save it, and report training error per round."""
    rows = cut_lineage(md.labelled_rows(load_panel(spark, data_dir)))
    model = md.boosted_pipeline(seed, maxIter=rounds).fit(rows)
    model.write().save(model_path or run_dir(spark, "models/boosted"))
    return md.training_error_by_round(model, rows)


def save_and_score_model(spark: SparkSession, data_dir: str, target_season: int = 2015,
                         model_path: str | None = None) -> DataFrame:
    """Fit the global model, store it, load it in a new session and score T's targets."""
    panel = load_panel(spark, data_dir)
    model, _ = md.global_forecast(panel, target_season)
    path = model_path or run_dir(spark, "models/global")
    model.write().save(path)
    other = spark.newSession()
    loaded = PipelineModel.load(path)
    targets = md.scoring_rows(load_panel(other, data_dir), target_season)
    return md.score(loaded, targets)


def holdout_evaluation(spark: SparkSession, data_dir: str, lo: int = 25, hi: int = 28,
                       seeds=(0, 1, 2, 3, 4, 42)) -> DataFrame:
    data = ch.value_at_age(load_panel(spark, data_dir), lo, hi)
    return md.holdout_evaluation(data, F.col("player_id") % 10 == 0, seeds)


# --- incremental upkeep ---------------------------------------------------------------

def panel_upsert(spark: SparkSession, data_dir: str, cutoff: str = "2015-01-01 00:00:00",
                 store: str | None = None) -> DataFrame:
    return mt.panel_upsert(spark, src.read_pitching_seasons(spark, data_dir),
                           store or run_dir(spark, "panel_store"), cutoff)


def streaming_panel_build(spark: SparkSession, data_dir: str, store: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    base = run_dir(spark, "panel_stream")
    return st.streaming_panel_build(spark, src.table_path(data_dir, "pitching_seasons"),
                                    store or f"{base}/store", checkpoint or f"{base}/checkpoint")


def streaming_run_metrics(spark: SparkSession, data_dir: str, store: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    base = run_dir(spark, "metrics_stream")
    return st.streaming_run_metrics(spark, src.table_path(data_dir, "forecast_log"),
                                    store or f"{base}/store", checkpoint or f"{base}/checkpoint")


def poly_svr_forecast(spark: SparkSession, data_dir: str, target_season: int = 2015) -> DataFrame:
    return md.poly_svr_forecast(load_panel(spark, data_dir), target_season)


def mlp_forecast(spark: SparkSession, data_dir: str, target_season: int = 2015) -> DataFrame:
    return md.mlp_forecast(load_panel(spark, data_dir), target_season)


# --- backtests and stored results ------------------------------------------------------

def cached_window_cohorts(spark: SparkSession, data_dir: str, target_season: int = 2015,
                          length: int = 4) -> DataFrame:
    return bt.cached_window_cohorts(spark, src.read_pitching_seasons(spark, data_dir),
                                    target_season, length)


def resumable_backtest(spark: SparkSession, data_dir: str, store_root: str | None = None,
                       seasons=range(2006, 2020), lengths=(2, 3, 4)) -> DataFrame:
    return bt.resumable_backtest(spark, src.read_pitching_seasons(spark, data_dir), store_root,
                                 seasons, lengths)


def segmented_forecast(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    return bt.segmented_forecast(load_panel(spark, data_dir), k, seed)


def backtest(spark: SparkSession, data_dir: str, seasons=range(2006, 2019), lengths=(2, 3, 4),
             learner: str = "boosted") -> DataFrame:
    return bt.backtest(load_panel(spark, data_dir), seasons, lengths, True, learner)


def shape_clusters(spark: SparkSession, data_dir: str, target_season: int = 2015, length: int = 4,
                   k: int = 15) -> DataFrame:
    return cl.shape_clusters(load_values(spark, data_dir), target_season, length, k)


def reduced_trajectories(spark: SparkSession, data_dir: str, senators: int = 64,
                         times: int = 5) -> DataFrame:
    return cl.reduced_trajectories(load_values(spark, data_dir), senators, times)

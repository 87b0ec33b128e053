"""Clustering jobs: seasons by value or statistics, cohorts by trajectory, two
levels of peer groups, career prefixes, and the tables read off the clusters.

Every job clusters all of its groups (windows, coarse clusters, prefix
lengths) in one :func:`panelcast.learn.kmeans.grouped_kmeans` run, never one
group at a time, so the number of Spark jobs does not grow with the number of
cohorts or targets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import FEATURES
from panelcast.learn.kmeans import best_of_starts, cluster_means, grouped_kmeans
from panelcast.learn.shapes import shape_kmeans
from panelcast.learn.simplify import kept_positions
from panelcast.operators.cohorts import (
    cluster_count,
    tenure_prefix_cohorts,
    window_cohorts,
)
from panelcast.operators.reshape import feature_vector
from panelcast.sources.storage import cut_lineage

WINDOW = ["target_season", "lo", "hi"]


def _by_size(rule: str) -> Callable[[Column], Column]:
    return lambda n: cluster_count(n, rule)


def cluster_by_value(panel: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Three value segments of all pitcher-seasons, 0 = lowest centre, with the segment mean."""
    pts = (panel.filter(F.col("value").isNotNull())
           .select("player_id", "season", "value", F.array("value").alias("traj"),
                   F.lit(0).alias("_all")))
    ks = pts.sparkSession.createDataFrame([(0, k)], "_all int, k int")
    # All rows are one group, so no task may hold it whole.
    seg = cut_lineage(grouped_kmeans(pts, ks, ["_all"], seed, label_order="centre", local_max=0))
    centres = seg.groupBy("label").agg(F.avg("value").alias("centre"))
    return (seg.join(F.broadcast(centres), "label")
            .select("player_id", "season", "value", F.col("label").alias("segment"), "centre"))


def cluster_by_features(panel: DataFrame, k: int = 3, seed: int = 42,
                        features: Iterable[str] = FEATURES) -> DataFrame:
    """Clusters of pitcher-seasons on their unscaled statistics, 1 = largest."""
    features = list(features)
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    pts = panel.filter(complete).select("player_id", "season", feature_vector(features).alias("traj"),
                                        F.lit(0).alias("_all"))
    ks = pts.sparkSession.createDataFrame([(0, k)], "_all int, k int")
    out = grouped_kmeans(pts, ks, ["_all"], seed, local_max=0)
    return out.select("player_id", "season", F.col("label").alias("cluster"), "k")


def coarse_clusters(cohorts: DataFrame, seed: int = 42, rule: str = "coarse") -> DataFrame:
    """Cluster every window cohort with k from its size; keeps ``traj``."""
    out = grouped_kmeans(cohorts, _by_size(rule), WINDOW, seed)
    return out.withColumnRenamed("label", "coarse")


def cluster_trajectories(panel: DataFrame, target_season: int = 2015, length: int = 4,
                         seed: int = 42) -> DataFrame:
    out = coarse_clusters(window_cohorts(panel, target_season, length), seed)
    return out.select(*WINDOW, "player_id", "coarse", "k")


def best_start_clusters(panel: DataFrame, target_season: int = 2015, length: int = 4, starts: int = 20,
                        seed: int = 42) -> DataFrame:
    """Every window cohort clustered from several starts, so that peer groups don't hang on one
    lucky or unlucky start; the tightest result is kept, beside the first's and the worst's figures."""
    out = best_of_starts(window_cohorts(panel, target_season, length), _by_size("coarse"), WINDOW, starts, seed)
    return out.select(*WINDOW, "player_id", F.col("label").alias("coarse"), "k", "within_ss", "first_ss", "worst_ss")


def fine_clusters(coarse: DataFrame, seed: int = 42, rule: str = "fine") -> DataFrame:
    """Split every coarse cluster again; ``fine`` is the label inside the coarse cluster."""
    out = grouped_kmeans(coarse.drop("k"), _by_size(rule), [*WINDOW, "coarse"], seed)
    return out.withColumnRenamed("label", "fine").withColumnRenamed("k", "fine_k")


def two_level_clusters(panel: DataFrame, target_season: int = 2015, length: int = 4,
                       rule: str = "fine", seed: int = 42) -> DataFrame:
    coarse = coarse_clusters(window_cohorts(panel, target_season, length), seed)
    return fine_clusters(coarse, seed, rule).select(*WINDOW, "player_id", "coarse", "fine", "fine_k")


def prefix_clusters_with_traj(panel: DataFrame, before_season: int | None = None,
                              seed: int = 42) -> DataFrame:
    return grouped_kmeans(tenure_prefix_cohorts(panel, before_season), _by_size("coarse"), ["n"], seed)


def prefix_clusters(panel: DataFrame, before_season: int | None = None, seed: int = 42) -> DataFrame:
    return prefix_clusters_with_traj(panel, before_season, seed).select("n", "player_id", "label", "k")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Mean value at every age of each cluster's window, with the cluster size."""
    pts = clustered.select("lo", "hi", "coarse", F.posexplode("traj").alias("pos", "v"))
    return (pts.groupBy("lo", "hi", "coarse", (F.col("lo") + F.col("pos")).alias("age"))
            .agg(F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("members")))


def cluster_history(prefix: DataFrame, first: int = 1, last: int = 7) -> DataFrame:
    """Each pitcher's label at every prefix length side by side, for pitchers in all."""
    ns = list(range(first, last + 1))
    cols = [F.max(F.when(F.col("n") == n, F.col("label"))).alias(f"label_{n}") for n in ns]
    wide = prefix.filter(F.col("n").between(first, last)).groupBy("player_id").agg(*cols)
    present = F.lit(True)
    for n in ns:
        present = present & F.col(f"label_{n}").isNotNull()
    return wide.filter(present)


def cluster_transitions(clustered: DataFrame) -> DataFrame:
    """Label in window ``(lo, hi)`` beside the label in ``(lo + 1, hi + 1)``, per pitcher."""
    clustered = cut_lineage(clustered)
    a = clustered.select("lo", "hi", "player_id", F.col("coarse").alias("label_from"))
    b = clustered.select((F.col("lo") - 1).alias("lo"), (F.col("hi") - 1).alias("hi"), "player_id",
                         F.col("coarse").alias("label_to"))
    return a.join(b, ["lo", "hi", "player_id"]).select("lo", "hi", "player_id", "label_from",
                                                       "label_to")


def shape_clusters(panel: DataFrame, target_season: int = 2015, length: int = 4, k: int = 15,
                   seed: int = 42) -> DataFrame:
    """Window-cohort trajectories in up to k shape clusters under discrete Fréchet distance,
    with each cluster's shape-mean representative."""
    cohorts = window_cohorts(panel, target_season, length)
    out = shape_kmeans(cohorts, WINDOW, k, seed)
    return out.select(*WINDOW, "player_id", F.col("label").alias("shape"), "k", "distance",
                      "representative")


def reduced_trajectories(panel: DataFrame, senators: int = 64, times: int = 5, seed: int = 42,
                         before_season: int | None = None) -> DataFrame:
    """Each career-prefix cohort summarized by up to ``senators`` weighted representative
    trajectories (cluster means, weight = members), each at the up to ``times`` seasons that
    describe it best when joined by straight lines."""
    cohorts = tenure_prefix_cohorts(panel, before_season)
    labelled = grouped_kmeans(cohorts, lambda n: F.least(n, F.lit(senators)), ["n"], seed)
    means = cluster_means(labelled, ["n"])
    return (means.withColumn("times", kept_positions("centre", times))
            .select("n", F.col("label").alias("senator"), F.col("members").alias("weight"), "times",
                    F.transform("times", lambda p: F.element_at("centre", p)).alias("traj")))

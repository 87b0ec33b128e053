"""Laws of the clustering jobs: nearest own mean, every label used, labels by size,
same labels for the same input and seed."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.learn.kmeans import best_of_starts, distances, grouped_kmeans, lloyd
from panelcast.operators.cohorts import window_cohorts
from panelcast.plans import clustering as cl
from panelcast.plans import jobs


def check_laws(pdf: pd.DataFrame, group: list[str], label: str = "label", k: str = "k",
               first_label: int = 1, by_size: bool = True) -> None:
    for _, g in pdf.groupby(group) if group else [(None, pdf)]:
        x = np.stack(g["traj"].to_numpy()).astype(float)
        labels = g[label].to_numpy()
        kk = int(g[k].iloc[0])
        assert sorted(set(labels)) == list(range(first_label, first_label + kk))
        means = np.array([x[labels == j].mean(axis=0) for j in range(first_label, first_label + kk)])
        d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
        own = d[np.arange(len(x)), labels - first_label]
        assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)
        if by_size:
            sizes = [int((labels == j).sum()) for j in range(first_label, first_label + kk)]
            assert sizes == sorted(sizes, reverse=True)


def test_cluster_trajectories_laws(spark, sf_dir):
    panel = jobs.load_panel(spark, sf_dir)
    out = cl.coarse_clusters(window_cohorts(panel, 2015, 4)).toPandas()
    assert len(out) > 0
    check_laws(out, ["target_season", "lo", "hi"], "coarse")


def test_two_level_fine_inside_coarse(spark, sf_dir):
    panel = jobs.load_panel(spark, sf_dir)
    coarse = cl.coarse_clusters(window_cohorts(panel, 2015, 4))
    fine = cl.fine_clusters(coarse).toPandas()
    check_laws(fine, ["target_season", "lo", "hi", "coarse"], "fine", "fine_k")
    assert (fine["fine"] <= fine["fine_k"]).all()


def test_prefix_clusters_laws(spark, sf_dir):
    out = cl.prefix_clusters_with_traj(jobs.load_panel(spark, sf_dir)).toPandas()
    check_laws(out, ["n"])


def test_cluster_by_value_segments(spark, sf_dir):
    out = jobs.cluster_by_value(spark, sf_dir).toPandas()
    out["traj"] = out["value"].map(lambda v: [v])
    out["k"] = out["segment"].nunique()
    check_laws(out, [], "segment", first_label=0, by_size=False)
    centres = out.groupby("segment")["value"].mean()
    assert list(centres.index) == sorted(centres.index)
    assert centres.is_monotonic_increasing
    assert np.allclose(out["centre"], out["segment"].map(centres))


def test_same_seed_same_labels(spark, sf_dir):
    a = jobs.cluster_trajectories(spark, sf_dir).toPandas()
    b = jobs.cluster_trajectories(spark, sf_dir).toPandas()
    key = ["lo", "hi", "player_id"]
    m = a.merge(b, on=key)
    assert len(m) == len(a) == len(b)
    assert (m["coarse_x"] == m["coarse_y"]).all()


@pytest.mark.parametrize("local_max", [0, 100_000])
def test_distributed_and_local_paths_obey_laws(spark, local_max):
    # Made-up points: three groups, one with fewer distinct points than k.
    rng = np.random.default_rng(7)
    rows = []
    for gid, (n, k) in enumerate([(60, 4), (25, 3), (5, 4)]):
        pts = rng.normal(size=(n, 2)).round(1) if gid < 2 else np.array([[0.0, 0.0], [1.0, 1.0]] * 2 + [[0.0, 0.0]])
        for i, p in enumerate(pts):
            rows.append((gid, i, [float(p[0]), float(p[1])]))
    points = spark.createDataFrame(rows, "g int, id int, traj array<double>")
    ks = spark.createDataFrame([(0, 4), (1, 3), (2, 4)], "g int, k int")
    out = grouped_kmeans(points, ks, ["g"], local_max=local_max).toPandas()
    assert len(out) == len(rows)
    check_laws(out, ["g"])
    assert int(out[out.g == 2]["k"].iloc[0]) == 2


def test_lloyd_reaches_a_fixed_point():
    x = np.array([[0.0], [0.1], [5.0], [5.2], [9.0]])
    lab = lloyd(x, np.array([[0.0], [0.1], [5.0]]))
    assert len(set(lab.tolist())) == 3


@pytest.mark.parametrize("local_max", [0, 100_000])
def test_copies_of_a_few_points_leave_k_alone(spark, local_max):
    # Made-up points: a thousand copies of one and a few others.
    points = spark.range(1010).selectExpr("0 as g", "id", "array(if(id < 1000, 0.5D, double(id))) as traj")
    out = grouped_kmeans(points, spark.createDataFrame([(0, 9)], "g int, k int"), ["g"], local_max=local_max)
    assert {r.k for r in out.select("k").distinct().collect()} == {9} and out.select("label").distinct().count() == 9


def test_lloyd_compares_few_points_again(monkeypatch):
    # Made-up points without clear clusters, which take many steps to settle.
    from panelcast.learn import kmeans

    x = np.random.default_rng(2).normal(size=(20_000, 4)).round(1)
    compared, two_nearest = [], kmeans._two_nearest
    monkeypatch.setattr(kmeans, "_two_nearest", lambda rows, c: compared.append(len(rows)) or two_nearest(rows, c))
    lab = lloyd(x, np.unique(x[:40], axis=0)[:15])
    means = np.array([x[lab == j].mean(axis=0) for j in range(15)])
    d = ((x[:, None, :] - means) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) * (1 + 1e-9))
    assert len(compared) > 50 and sum(compared) < len(x) * len(compared) / 5


def test_most_steps_read_no_points(spark, monkeypatch):
    # Made-up points without clear clusters, which take many steps to settle.
    from panelcast.learn import kmeans

    x = np.random.default_rng(2).normal(size=(20_000, 3)).round(1)
    points = spark.createDataFrame([(0, i, p) for i, p in enumerate(x.tolist())], "g int, id int, traj array<double>")
    ks = spark.createDataFrame([(0, 8)], "g int, k int")
    read, step = [], kmeans._step
    monkeypatch.setattr(kmeans, "_step", lambda *args: read.append(1) or step(*args))
    spread = grouped_kmeans(points, ks, ["g"], local_max=0).toPandas()
    check_laws(spread, ["g"])
    assert len(read) <= 25
    assert spread.set_index("id").label.equals(grouped_kmeans(points, ks, ["g"]).toPandas().set_index("id").label.loc[spread.id])


def test_k_is_kept_and_both_paths_agree(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 2, [float(v) for v in rng.normal(size=3) * 4 + i % 7]) for i in range(600)]
    points = spark.createDataFrame(rows, "id int, g int, traj array<double>")
    ks = spark.createDataFrame([(0, 20), (1, 5)], "g int, k int")
    local, steps = ({r["id"]: (r["label"], r["k"]) for r in grouped_kmeans(points, ks, ["g"], local_max=m).collect()}
                    for m in (100_000, 0))
    assert local == steps
    assert {local[0][1], local[1][1]} == {20, 5} and len({local[i][0] for i in range(0, 600, 2)}) == 20


def within(pdf: pd.DataFrame) -> float:
    """The sum of squared distances to the own cluster's mean, from the labels."""
    return sum(len(c) * np.stack(c["traj"].to_numpy()).var(axis=0).sum() for _, c in pdf.groupby("label"))


def test_best_start_equals_the_best_of_single_runs(spark):
    # Made-up points: two groups without clear clusters, and one with fewer distinct points than k.
    rng = np.random.default_rng(11)
    rows = [(g, i, [float(v) for v in rng.normal(size=3).round(1)]) for g in range(2) for i in range(90)]
    rows += [(2, i, [float(i % 2)] * 3) for i in range(7)]
    points = spark.createDataFrame(rows, "g int, id int, traj array<double>")
    ks = spark.createDataFrame([(0, 6), (1, 4), (2, 5), (3, 2)], "g int, k int")
    out = best_of_starts(points, ks, ["g"], starts=6, seed=5).toPandas()
    assert len(out) == len(rows)
    check_laws(out, ["g"])
    single = [grouped_kmeans(points, ks, ["g"], seed=5 + s).toPandas() for s in range(6)]
    for g, own in out.groupby("g"):
        every = [within(one[one.g == g]) for one in single]
        assert np.allclose(own[["within_ss", "first_ss", "worst_ss"]], [min(every), every[0], max(every)])
        assert np.isclose(within(own), own["within_ss"].iloc[0])
    fewer = best_of_starts(points, ks, ["g"], starts=2, seed=5).toPandas()
    assert (out.groupby("g").within_ss.first() <= fewer.groupby("g").within_ss.first()).all()


def test_best_start_without_rows(spark):
    points = spark.createDataFrame([], "g int, id int, traj array<double>")
    assert best_of_starts(points, spark.createDataFrame([], "g int, k int"), ["g"]).count() == 0


def test_best_start_clusters_laws(spark, sf_dir):
    panel = jobs.load_panel(spark, sf_dir)
    out = cl.best_start_clusters(panel)
    both = out.join(window_cohorts(panel, 2015, 4), ["target_season", "lo", "hi", "player_id"]).toPandas()
    assert len(both) == out.count() > 0
    check_laws(both, ["lo", "hi"], "coarse")
    for _, own in both.rename(columns={"coarse": "label"}).groupby(["lo", "hi"]):
        best, first, worst = own[["within_ss", "first_ss", "worst_ss"]].iloc[0]
        assert np.isclose(within(own), best) and best <= first <= worst


def test_equal_trajectories_are_fitted_as_one_point(spark, monkeypatch):
    # Made-up points: many members, few different trajectories, read once for sizes and clusters.
    from panelcast.learn import kmeans

    def fail(*_):
        raise AssertionError("eleven points need no distributed steps")

    monkeypatch.setattr(kmeans, "_distributed", fail)
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    points = spark.range(1010).selectExpr("0 as g", "id", "array(if(id < 1000, 0.5D, double(id))) as traj")
    out = grouped_kmeans(points.mapInArrow(seen, points.schema), lambda n: (n / 101).cast("int"), ["g"], local_max=100).toPandas()
    check_laws(out, ["g"])
    assert out["k"].unique().tolist() == [10] and read.value == 1010


VALUE_JOBS = [
    "cluster_count_rule",
    "best_start_clusters",
    "two_level_clusters",
    "shape_clusters",
    "prefix_clusters",
    "cluster_history",
    "cluster_profiles",
    "cluster_trajectories",
    "cluster_transitions",
]


@pytest.mark.parametrize("job", VALUE_JOBS)
def test_job_carries_ages_and_values_only(monkeypatch, job):
    monkeypatch.setattr(jobs, "load_panel", lambda *_: "all columns")
    monkeypatch.setattr(jobs, "load_values", lambda *_: "values")
    for module, step in ((jobs.ch, "window_cohorts"), (jobs.cl, "coarse_clusters"), (jobs.cl, "cluster_trajectories"),
                         (jobs.cl, "prefix_clusters"), (jobs.ch if hasattr(jobs.ch, job) else jobs.cl, job)):
        monkeypatch.setattr(module, step, lambda rows, *_: rows)
    assert getattr(jobs, job)(None, "") == "values"


def test_distances_of_long_trajectories_take_little_memory():
    x, c = np.random.default_rng(3).normal(size=(4096, 15)), np.random.default_rng(4).normal(size=(64, 15))
    tracemalloc.start()
    try:
        found = distances(x, c)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(found, ((x[:, None, :] - c) ** 2).sum(axis=2), rtol=1e-12)
    assert peak < 8 * found.nbytes

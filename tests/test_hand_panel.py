"""Hand-sized panel with gaps, a zero workload, ratios on the band edges and tiny cohorts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelcast.operators.cohorts import cluster_count, window_cohorts
from panelcast.operators.panel import season_panel
from panelcast.operators.reshape import age_trajectories
from panelcast.operators.timeline import (
    lookback_windows,
    returning_pitchers,
    with_next_value,
    with_workload_ratio,
    workload_band_rows,
)
from panelcast.plans import jobs
from panelcast.plans.persistence import persistence_forecast
from panelcast.sources.tables import PITCHING_SEASONS_SCHEMA

# Made-up pitchers: (id, season, age, value, innings, starter)
HAND = [
    (1, 2001, 25, 1.0, 100, 1), (1, 2002, 26, 2.0, 110, 1), (1, 2003, 27, 3.0, 77, 1),
    (1, 2004, 28, 2.5, 80, 1),
    (2, 2001, 25, 0.5, 50, 0), (2, 2003, 27, 1.5, 60, 0), (2, 2004, 28, -0.5, 78, 0),
    (3, 2003, 22, 0.0, 0, 0), (3, 2004, 23, 2.0, 40, 0),
    (4, 2002, 26, 4.0, 200, 1), (4, 2003, 27, 5.0, 180, 1),
    (5, 2004, 21, 1.0, 30, 0),
]


def _raw(spark, seasons):
    rows = []
    for pid, season, age, war, ip, starter in seasons:
        rec = {f.name: None for f in PITCHING_SEASONS_SCHEMA.fields}
        rec.update(season=season, name=f"Pitcher {pid}", team="Made-up Club", age=age,
                   g=10, gs=10 if starter else 0, ip=float(ip), so=0, bb=0, h=0, hr=0, er=0,
                   war=war, player_id=pid, loaded_at=dt.datetime(season, 11, 1))
        rows.append(tuple(rec[f.name] for f in PITCHING_SEASONS_SCHEMA.fields))
    return spark.createDataFrame(rows, PITCHING_SEASONS_SCHEMA)


def _panel(spark, seasons):
    return season_panel(_raw(spark, seasons)).cache()


@pytest.fixture(scope="module")
def panel(spark):
    return _panel(spark, HAND)


def test_targets(panel):
    assert sorted(r.player_id for r in returning_pitchers(panel, 2004).collect()) == [1, 2, 3]


def test_gap_and_zero_workload(panel):
    rows = {(r.player_id, r.season): r for r in with_workload_ratio(with_next_value(panel)).collect()}
    assert rows[(2, 2001)].next_value is None and rows[(2, 2001)].ratio is None
    assert rows[(3, 2003)].ratio is None
    assert rows[(1, 2001)].next_value == 2.0


def test_band_is_strict(panel):
    kept = sorted((r.player_id, r.season) for r in workload_band_rows(panel).collect())
    assert kept == [(1, 2001), (1, 2003), (4, 2002)]


def test_windows_and_cohorts(panel):
    w = {r.player_id: (r.lo, r.hi) for r in lookback_windows(panel, 2004, [2]).collect()}
    assert w == {1: (26, 27), 2: (26, 27), 3: (22, 22)}
    c = sorted((r.lo, r.hi, r.player_id) for r in window_cohorts(panel, 2004, 2).collect())
    assert c == [(22, 22, 3), (26, 27, 1), (26, 27, 4)]


def test_null_versus_zero_in_trajectories(panel):
    t = {r.player_id: r for r in age_trajectories(panel).collect()}
    assert t[2].age_26 is None
    assert t[3].age_22 == 0.0


@pytest.mark.parametrize("rule,cases", [
    ("coarse", {6: 0, 7: 1, 12: 1, 13: 2, 99: 14, 100: 15}),
    ("fine", {4: 1, 8: 1, 9: 2, 33: 6, 34: 7, 500: 7}),
    ("fine_wide", {9: 1, 18: 1, 19: 2, 59: 6, 60: 7}),
])
def test_cluster_count_boundaries(spark, rule, cases):
    df = spark.createDataFrame([(n,) for n in cases], "n long")
    got = {r.n: r.k for r in df.select("n", cluster_count(F.col("n"), rule).alias("k")).collect()}
    assert got == cases


# Made-up careers: seven pitchers alike at ages 25 and 26, of whom 1 and 2 also pitch in 2004.
ALIKE = [(p, s, 25 + s - first, 1.0, 100, 1) for p in range(1, 8)
         for first in [2002 if p < 3 else 1999] for s in (first, first + 1, first + 2)]


def test_tables_without_rows_are_read_back(spark, tmp_path):
    path = str(tmp_path / "data")
    _raw(spark, HAND[:1]).write.parquet(f"{path}/pitching_seasons.parquet")
    assert jobs.season_row_validation(spark, path).collect() == []
    assert jobs.season_panel(spark, path).count() == 1
    empty = str(tmp_path / "empty")
    _raw(spark, []).write.parquet(f"{empty}/pitching_seasons.parquet")
    assert jobs.season_panel(spark, empty).count() == 0
    assert jobs.latest_season_split(spark, empty).count() == 0

"""One stint re-delivered thousands of times, beside ordinary pitchers.

The stint holds most of the input: thousands of superseded deliveries, exact
copies, and two different rows sharing the latest load time.  The panel and the
quarantine must equal a brute-force pandas reading of the same rules, and no
step may need the hot stint's rows in one task (the plan has no window).
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from panelcast.operators.panel import season_panel, season_row_validation
from panelcast.sources.tables import PITCHING_SEASONS_SCHEMA

HOT_DELIVERIES = 3000


def _row(pid, season, team, war, ip, g, loaded_at):
    rec = {f.name: None for f in PITCHING_SEASONS_SCHEMA.fields}
    rec.update(season=season, name=f" Pitcher {pid} ", team=team, age=20 + season - 2000,
               g=g, gs=0, ip=ip, so=1, bb=1, h=1, hr=0, er=1, war=war, player_id=pid,
               loaded_at=loaded_at)
    return tuple(rec[f.name] for f in PITCHING_SEASONS_SCHEMA.fields)


@pytest.fixture(scope="module")
def raw_rows():
    # Made-up deliveries for the test.
    rng = random.Random(7)
    base = dt.datetime(2010, 1, 1)
    rows = []
    for i in range(HOT_DELIVERIES):
        rows.append(_row(1, 2009, "Hot Club", rng.uniform(-1, 3), 10.1, 5, base + dt.timedelta(minutes=i)))
    last = base + dt.timedelta(minutes=HOT_DELIVERIES)
    rows += [_row(1, 2009, "Hot Club", 1.5, 20.2, 9, last)] * 50   # exact copies
    rows += [_row(1, 2009, "Hot Club", 0.5, 5.1, 3, last)]          # ties on load time
    rows += [_row(1, 2009, "Other Club", 0.25, 1.0, 1, base)]       # second stint
    rows += [_row(2, 2009, "Calm Club", 2.0, 100.0, 20, base), _row(2, 2010, "Calm Club", None, 50.0, 10, base)]
    rows += [_row(3, 2009, "Calm Club", 1.0, 30.0, 8, None)]         # no load time: never latest
    rng.shuffle(rows)
    return rows


def _brute_force_panel(rows) -> pd.DataFrame:
    names = PITCHING_SEASONS_SCHEMA.fieldNames()
    df = pd.DataFrame(list(dict.fromkeys(rows)), columns=names)
    latest = df.groupby(["player_id", "season", "team"])["loaded_at"].transform("max")
    counted = df[df["loaded_at"] == latest]
    out = []
    for (pid, season), grp in counted.groupby(["player_id", "season"]):
        whole, digit = grp["ip"] // 1, ((grp["ip"] * 10).round() % 10)
        out.append({"player_id": pid, "season": season, "stints": len(grp),
                    "games": int(grp["g"].sum()),
                    "value": None if grp["war"].isna().any() else round(grp["war"].sum(), 9),
                    "innings": round((whole + digit / 3).sum(), 9)})
    return pd.DataFrame(out).sort_values(["player_id", "season"]).reset_index(drop=True)


def test_panel_equals_brute_force(spark, raw_rows):
    raw = spark.createDataFrame(raw_rows, PITCHING_SEASONS_SCHEMA).repartition(8)
    got = (season_panel(raw).toPandas()[["player_id", "season", "stints", "games", "value", "innings"]]
           .sort_values(["player_id", "season"]).reset_index(drop=True))
    expected = _brute_force_panel(raw_rows)
    for df in (got, expected):
        df["value"] = df["value"].astype(float).round(9).astype(object).where(df["value"].notna(), None)
        df["innings"] = df["innings"].astype(float).round(9)
    assert got.to_dict("records") == expected.to_dict("records")


def test_quarantine_counts_the_hot_stint(spark, raw_rows):
    raw = spark.createDataFrame(raw_rows, PITCHING_SEASONS_SCHEMA).repartition(8)
    bad = season_row_validation(raw).toPandas()
    superseded = bad[(bad["reason"] == "superseded") & (bad["team"] == "Hot Club")]
    distinct_hot = len({r for r in raw_rows if r[2] == "Hot Club"})
    # Every distinct hot delivery but the two tied latest ones is superseded.
    assert len(superseded) == distinct_hot - 2
    assert bad[bad["reason"] == "repeated_row"]["copies"].tolist() == [50]


def test_panel_plan_has_no_window(spark, raw_rows):
    raw = spark.createDataFrame(raw_rows, PITCHING_SEASONS_SCHEMA)
    for df in (season_panel(raw), season_row_validation(raw)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan

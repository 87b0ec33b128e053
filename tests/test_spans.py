"""Complete spans of ages give the cohorts of every target season, however many are asked for."""

from __future__ import annotations

from panelcast.operators import cohorts as ch
from panelcast.operators import panel as pn
from panelcast.plans import jobs
from panelcast.sources import tables as src


def made_up_panel(spark):
    """Careers with gaps, repeated ages and unknown values."""
    return spark.range(2000).selectExpr(
        "id div 10 as player_id", "cast(1998 + id % 10 * 2 + hash(id) % 2 as int) as season",
        "cast(20 + (id % 10 * 2 + hash(id, 3) % 4) * 0.7 as int) as age",
        "if(hash(id, 1) % 9 = 0, null, round(hash(id, 2) % 50 / 10.0D, 1)) as value").dropDuplicates(["player_id", "season"])


def test_spans_give_the_cohorts_of_all_seasons(spark):
    panel, seasons = made_up_panel(spark).cache(), range(2004, 2016)
    windows = ch.distinct_windows(ch.target_windows(panel, seasons, [3]))
    plain = ch.complete_over_windows(ch.age_values_before(panel, list(seasons)), windows)

    def rows(cohorts):
        return sorted((r.target_season, r.lo, r.hi, r.player_id, tuple(round(v, 6) for v in r.traj)) for r in cohorts.collect())

    assert rows(ch.window_cohorts(panel, seasons, 3)) == rows(plain) != []


def test_values_alone_are_those_of_the_panel(spark, odd_dir):
    raw = src.read_pitching_seasons(spark, odd_dir)

    def rows(panel):
        return sorted(((r.player_id, r.season, r.age, r.value if r.value is None else round(r.value, 6)) for r in panel.collect()), key=repr)

    assert rows(pn.season_values(raw)) == rows(pn.season_panel(raw)) != []


def test_cohorts_shuffle_no_box_scores(spark, tiny_dir, monkeypatch):
    """The stored input of the cohorts has the columns that they use and no others."""
    seen = []
    monkeypatch.setattr(jobs.ch, "window_cohorts", lambda panel, *_: seen.append(panel.columns) or panel)
    jobs.window_cohorts(spark, tiny_dir)
    assert seen == [["player_id", "season", "age", "value"]]

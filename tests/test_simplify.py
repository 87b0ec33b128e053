"""Curves with fewer points: the best choice, compared with all others."""

from __future__ import annotations

import numpy as np
import pytest
from panelcast.operators.cohorts import tenure_prefix_cohorts
from panelcast.plans import clustering as cl
from panelcast.plans import jobs


def missed(curve: np.ndarray, points) -> float:
    """Sum of squared errors of straight lines through the points."""
    return ((np.interp(np.arange(len(curve)), points, curve[list(points)]) - curve) ** 2).sum()


def test_reduced_trajectories_stand_for_whole_cohorts(spark, tiny_dir):
    panel = jobs.load_panel(spark, tiny_dir)
    sizes = {r["n"]: r["count"] for r in tenure_prefix_cohorts(panel).groupBy("n").count().collect()}
    out = cl.reduced_trajectories(panel, senators=8).toPandas()
    assert out.groupby("n").weight.sum().to_dict() == sizes
    assert out.groupby("n").size().max() <= 8
    for r in out.itertuples():
        assert len(r.times) == len(r.traj) == min(r.n, 5)
        assert r.times[0] == 1 and r.times[-1] == r.n and (np.diff(r.times) > 0).all()

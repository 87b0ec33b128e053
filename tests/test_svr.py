"""The support-vector learner: its kernel, its optimum and its independence of where rows are."""

from __future__ import annotations

import numpy as np
import pytest
from panelcast.learn.svr import expand, monomials


@pytest.fixture(scope="module")
def rows():
    # Made-up rows, a few of them far outside the usual range, some repeated.
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2))
    x[:5] *= 6
    y = 2 * x[:, 0] - x[:, 1] ** 2 + rng.normal(size=400) / 2 + 3
    return np.column_stack([x, y])[np.append(np.arange(400), [0, 1, 1])]


def test_terms_add_up_to_the_kernel():
    x = np.random.default_rng(2).normal(size=(6, 4)) * 3
    z, dots = expand(x, monomials(4)), x @ x.T / 4
    assert np.allclose(z @ z.T, dots + dots ** 2 + dots ** 3)

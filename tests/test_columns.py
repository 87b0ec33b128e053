"""Column expressions on single made-up values."""

from __future__ import annotations

import pytest

from panelcast.functions.columns import box_score_innings, row_fingerprint


def test_rows_that_differ_only_in_where_nulls_stand_are_kept_apart(spark):
    df = spark.createDataFrame([(None, 3), (3, None), (None, 3)], "ibb int, hbp int")
    assert df.select(row_fingerprint(df).alias("f")).distinct().count() == 2


def test_innings_keep_their_sign(spark):
    df = spark.createDataFrame([(-1.1,), (1.1,), (19.2,), (0.0,), (None,)], "ip double")
    got = [r[0] for r in df.select(box_score_innings("ip")).collect()]
    assert got[:4] == pytest.approx([-4 / 3, 4 / 3, 19 + 2 / 3, 0.0]) and got[4] is None

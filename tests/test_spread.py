"""Group-at-a-time Python work reaches every core, with one shuffle."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from panelcast.operators.spread import spread_groups, task_slots

SCHEMA = "g long, n long, part int"


def _where_fn():
    """Each group's key, size and the task partition it ran in (built here so
    that it is shipped to the workers by value)."""
    def where(pdf: pd.DataFrame) -> pd.DataFrame:
        from pyspark import TaskContext
        return pd.DataFrame({"g": [int(pdf["g"].iloc[0])], "n": [len(pdf)],
                             "part": [TaskContext.get().partitionId()]})
    return where


def test_small_groups_spread_over_tasks(spark):
    # 64 groups of 50 rows each: a few kilobytes, which adaptive execution
    # would otherwise merge into one task.
    df = spark.range(64 * 50).withColumn("g", F.col("id") % 64)
    out = spread_groups(df, ["g"]).groupBy("g").applyInPandas(_where_fn(), SCHEMA).toPandas()
    assert sorted(out["g"]) == list(range(64)) and set(out["n"]) == {50}
    assert out["part"].nunique() >= min(8, task_slots(df) // 2)


def test_one_shuffle_before_the_python_step(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 10)
    out = spread_groups(df, ["g"]).groupBy("g").applyInPandas(_where_fn(), SCHEMA)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("Exchange") == 1 and "REPARTITION_BY_NUM" in final

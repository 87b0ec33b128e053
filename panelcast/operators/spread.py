"""Spreading CPU-heavy groups over every core.

Per-group Python work (one boosted model or one clustering per group, by
``applyInPandas``) is small in bytes but heavy in CPU.  Adaptive execution
sizes shuffle partitions by bytes, so it would merge all groups into one or two
tasks and leave the other cores idle.  Hash-partitioning by the group keys with
an explicit partition count keeps them apart: adaptive execution does not merge
a repartition whose count was given, and a ``groupBy`` on the same keys reuses
this partitioning without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def task_slots(df: DataFrame) -> int:
    """Partitions to spread group work over: twice the cores the cluster runs at
    once, or the configured shuffle partitions when those are more."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2 * spark.sparkContext.defaultParallelism, shuffle)


def spread_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` over :func:`task_slots` partitions."""
    return df.repartition(task_slots(df), *keys)

"""Train/test splits of panel rows, as a ``split`` column rather than separate tables.

A row's split is decided from the row itself (a seeded hash of its key) or
from a per-group aggregate joined back, never from row order or partitioning,
so repartitioning or recomputing after a lost executor gives the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.timeline import with_role

_BUCKETS = 1_000_000


def random_holdout_split(panel: DataFrame, seed: int = 42, test_share: float = 0.1,
                         key: tuple[str, ...] = ("player_id", "season")) -> DataFrame:
    """``split`` = 'test' for about ``test_share`` of rows, chosen by a seeded hash of the key."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(_BUCKETS))
    split = F.when(bucket < int(round(test_share * _BUCKETS)), "test").otherwise("train")
    return panel.select(*key, split.alias("split"))


def latest_season_split(panel: DataFrame, group: str | None = None,
                        max_groups: int = 10_000) -> DataFrame:
    """Hold out each group's latest season: its rows are 'test', earlier rows 'train'.

    ``group`` is None (one group) or ``'role'`` (starters and relievers apart,
    rows without a role dropped).  The per-group latest seasons are one small
    aggregate, broadcast only after its size is checked.
    """
    if group is None:
        rows = panel.withColumn("_g", F.lit(0))
    elif group == "role":
        rows = with_role(panel).filter(F.col("role").isNotNull()).withColumn("_g", F.col("role"))
    else:
        rows = panel.filter(F.col(group).isNotNull()).withColumn("_g", F.col(group))
    latest = rows.groupBy("_g").agg(F.max("season").alias("holdout_season"))
    rows = rows.join(broadcast_if_small(latest, max_groups), "_g")
    split = F.when(F.col("season") == F.col("holdout_season"), "test").otherwise("train")
    return rows.select("player_id", "season", split.alias("split"), "holdout_season")


# DuckDB statement of the ungrouped split over a ``panel`` view.
LATEST_SEASON_SPLIT_SQL = """
SELECT player_id, season,
  CASE WHEN season = (SELECT max(season) FROM panel) THEN 'test' ELSE 'train' END AS split,
  (SELECT max(season) FROM panel) AS holdout_season
FROM panel
"""

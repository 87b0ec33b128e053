"""Join helpers: size-checked broadcasts and generic keyed joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    For small aggregated sides (per-group maxima, centres, grids).  The count is
    one cheap action on an already small plan; beyond the limit the plain
    DataFrame is returned and Spark plans a shuffle join instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def keyed_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
               how: str = "inner", right_prefix: str = "") -> DataFrame:
    """Join on equally named key columns; right-hand non-key columns may be prefixed
    to keep both sides' values apart."""
    keys = [on] if isinstance(on, str) else list(on)
    if right_prefix:
        right = right.select(*keys, *[F.col(c).alias(f"{right_prefix}{c}")
                                      for c in right.columns if c not in keys])
    return left.join(right, keys, how)

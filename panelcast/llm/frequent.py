"""Joining facts about keys back to rows when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 10_000


def attach(rows: DataFrame, facts: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per value of ``key`` and the
    number of rows with that value in ``copies``.

    Values of more than one row in ``FREQUENT`` number fewer than ``FREQUENT``, so their facts
    are broadcast.  The others are joined by a shuffle in which no value is frequent: rows
    that have their facts already travel under keys of their own.  Rows without a match get
    nulls.  ``rows`` must have a column doc_id; ``key`` is binary and longer than 8 bytes.
    """
    total = facts.agg(F.sum(copies)).first()[0] or 0
    names = [c for c in facts.columns if c != key]
    often = F.col(copies) > total / FREQUENT
    few = facts.where(often).select(F.col(key).alias("_few"), *[F.col(c).alias(f"_f_{c}") for c in names])
    many = facts.where(~often).select(F.col(key).alias("_many"), *[F.col(c).alias(f"_m_{c}") for c in names])
    own = F.when(F.col("_few").isNotNull(), F.unhex(F.lpad(F.hex(F.xxhash64("doc_id")), 16, "0"))).otherwise(F.col(key))
    joined = (rows.join(F.broadcast(few), F.col(key) == F.col("_few"), "left").withColumn("_own", own)
              .join(many, F.col("_own") == F.col("_many"), "left"))
    return joined.select(*[c for c in rows.columns if c not in names],
                         *[F.coalesce(f"_f_{c}", f"_m_{c}").alias(c) for c in names])

"""Groups of identical texts by an extendible-hash index on shared files.

A text's 64-bit hash says which bucket it belongs to: a bucket holds all hashes that share
their first bits.  Where a bucket holds more than it may, the directory doubles: one more
bit is read, and the overfull bucket splits in two, while the others keep their bits and are
pointed to twice.  One task owns each bucket, hence a whole range of hashes.  It chains
texts of equal hash and tells them apart by their bytes.  The index (one entry per distinct
text with its digest, copies and kept document) stays in the shared folder.

A hash that many rows share never splits.  Such hashes are found first; their texts are
counted before the shuffle, so that no task gets all copies of one text.

Defined results: a null text is empty; empty texts equal one another; a repeated doc_id
counts once per row, and each of its rows is kept if its id stays; rows with a null doc_id
stay only in a group without ids; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.frequent import FREQUENT, attach
from panelcast.operators.spread import task_slots
from panelcast.sources.storage import run_dir

KEYS = "hash long, copies long, bytes long"
INDEX = "digest binary, copies long, keep_id long"
MOST_BUCKETS = 50_000
BUCKETS_PER_TASK = 16


def _first_bits(bits: int) -> Column:
    """The number that the first bits of a row's hash form."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def directory(keys: DataFrame, bucket_bytes: int) -> tuple[int, int, DataFrame]:
    """How many buckets there are at least, the bits that the directory reads, and the
    bucket (depth, start) that each of its slots points to.

    While the buckets can't hold all bytes together, one of them must be overfull, so the
    first doublings need no look at the data.  After three more, what is still overfull are
    long texts or equal hashes, which stay together.  ``MOST_BUCKETS`` bounds the slots.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    holds = max(bucket_bytes, total // MOST_BUCKETS)
    least = math.ceil(math.log2(max(1.0, total / holds)))
    bits = least + 3
    levels = (keys.groupBy(_first_bits(bits).alias("slot")).agg(F.sum("bytes").alias("bytes"))
              .withColumn("depth", F.explode(F.sequence(F.lit(least), F.lit(bits))))
              .withColumn("start", F.expr(f"shiftright(slot, {bits} - depth)")))
    fits = (levels.groupBy("depth", "start").agg(F.sum("bytes").alias("held"))
            .where((F.col("held") <= holds) | (F.col("depth") == bits)))
    return 2 ** least, bits, (levels.join(fits, ["depth", "start"]).groupBy("slot")
                              .agg(F.min(F.struct("depth", "start")).alias("bucket")))


def build_index(docs: DataFrame, folder: str, bucket_bytes: int = 1 << 20) -> DataFrame:
    """Index the texts of ``docs`` (doc_id, text) under ``folder``: digest, copies, keep_id."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    (rows.groupBy("hash").agg(F.count("*").alias("copies"), F.sum(F.octet_length("text")).cast("long").alias("bytes"))
     .write.parquet(f"{folder}/keys"))
    keys = spark.read.schema(KEYS).parquet(f"{folder}/keys")
    often = F.col("copies") > (keys.agg(F.sum("copies")).first()[0] or 0) / FREQUENT
    buckets, bits, slots = directory(keys.where(~often), bucket_bytes)

    frequent = F.broadcast(keys.where(often).select(F.col("hash")))
    entry = [F.count("*").alias("copies"), F.max("doc_id").alias("keep_id")]
    owned = (rows.join(frequent, "hash", "left_anti").withColumn("slot", _first_bits(bits))
             .join(F.broadcast(slots), "slot")
             .repartition(max(task_slots(docs), buckets // BUCKETS_PER_TASK), "bucket")
             .groupBy("bucket", "hash", "text").agg(*entry))
    counted = rows.join(frequent, "hash", "left_semi").groupBy("hash", "text").agg(*entry)
    index = owned.drop("bucket").unionByName(counted)
    index.select(F.unhex(F.sha2("text", 256)).alias("digest"), "copies", "keep_id").write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def exact_groups(docs: DataFrame, folder: str) -> DataFrame:
    """Every row of ``docs`` with its group of identical texts; the largest doc_id stays."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    return attach(rows, build_index(docs, folder), "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which one of each group stays."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "exact_copies"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

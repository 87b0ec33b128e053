"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` stores every
stage's result in the shared folder and reads it again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import decontaminate, language, overlap, packing
from panelcast.sources.storage import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language isn't recognised."""
    return language.recognised(docs, language.fit_languages(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    return overlap.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)


STAGES = [("language", keep_known_languages), ("near duplicates", keep_one_of_each_group),
          ("decontamination", drop_benchmark_leaks), ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, data_dir)
        kept.write.parquet(f"{folder}/{k}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{k}")
    return docs

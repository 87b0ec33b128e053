"""Where jobs keep what they write, and how they write it.

Work tables (stored cohorts, forecast partitions, run metrics, stream state)
live under the shared folder the cluster names in ``spark.checkpoint.dir``.
Nothing is written to a machine-local temporary folder: on a cluster every
executor must see the same files, and a lost executor must not lose them.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no ``spark.checkpoint.dir``."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/panelcast/{kind}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared folder and drop its lineage.

    Used inside iterative jobs so that plans stay flat and a lost executor
    recomputes from the stored copy, not from the start of the loop.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_partitions(df: DataFrame, path: str, partition_by: list[str],
                     mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``partition_by``; an overwrite replaces only
    the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def read_back(df: DataFrame, path: str) -> DataFrame:
    """What ``df`` was written as at ``path``.  A partitioned write of no rows leaves no
    file to infer a schema from, so the schema is that of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


MARKER = "_COMMITTED"


def is_complete(spark: SparkSession, path: str) -> bool:
    """A stored table is complete when its writer committed: Spark's ``_SUCCESS``
    marker, or ours for tables updated by partition replacement."""
    root = path.rstrip("/")
    return path_exists(spark, f"{root}/_SUCCESS") or path_exists(spark, f"{root}/{MARKER}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Record that a table updated in place is in a consistent state."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{MARKER}")
    fs.create(p, True).close()


def input_version(df: DataFrame) -> str:
    """A fingerprint of the files behind ``df``: paths, sizes and modification times.

    Metadata only (no data is read); any rewrite of an input file changes it.
    """
    spark = df.sparkSession
    parts = []
    for f in sorted(df.inputFiles()):
        fs, p = _fs(spark, f)
        st = fs.getFileStatus(p)
        parts.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:20]


def stored_copy_path(spark: SparkSession, kind: str, params: dict, version: str) -> str:
    """Folder of the stored copy of job ``kind`` for these parameters and input version."""
    key = json.dumps({"params": params, "input": version}, sort_keys=True, default=str)
    return f"{shared_dir(spark)}/panelcast/stored/{kind}/{hashlib.sha256(key.encode()).hexdigest()[:24]}"


def complete_attempt(spark: SparkSession, path: str) -> str | None:
    """The first committed attempt folder under ``path``, or None."""
    if not path_exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    attempts = sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())
    for a in attempts:
        if is_complete(spark, a):
            return a
    return None


def stored_or_compute(spark: SparkSession, path: str, compute, partition_by=()) -> DataFrame:
    """Read the committed stored copy under ``path``; otherwise compute, store, and read it.

    Each computation writes a new attempt folder; a copy left incomplete by a
    stop has no ``_SUCCESS`` marker and is never read.  Nothing is deleted.
    """
    done = complete_attempt(spark, path)
    if done is None:
        done = f"{path}/attempt-{uuid.uuid4().hex}"
        writer = compute().write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(done)
    return spark.read.parquet(done)

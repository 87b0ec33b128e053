"""Declared schemas of the input tables and checked readers.

Each reader first compares the stored schema with the declared one (a footer
read, no data scan), fails with a clear message when a column is missing or
has an incompatible type, and then reads with the declared schema so that
nothing downstream depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I, _L, _D, _S, _TS, _B = (T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType(),
                           T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PITCHING_SEASONS_SCHEMA = _schema(
    ("season", _I), ("name", _S), ("team", _S), ("age", _I),
    ("w", _I), ("l", _I), ("era", _D), ("g", _I), ("gs", _I), ("cg", _I), ("sho", _I), ("sv", _I),
    ("ip", _D), ("tbf", _I), ("h", _I), ("r", _I), ("er", _I), ("hr", _I), ("bb", _I),
    ("ibb", _I), ("hbp", _I), ("wp", _I), ("bk", _I), ("so", _I),
    ("k_9", _D), ("bb_9", _D), ("k_bb", _D), ("h_9", _D), ("hr_9", _D),
    ("avg", _D), ("whip", _D), ("babip", _D), ("lob_pct", _S), ("fip", _D), ("rar", _D),
    ("war", _D), ("player_id", _L), ("loaded_at", _TS),
)

PROJECTIONS_SCHEMA = _schema(
    ("name", _S), ("season", _I), ("ip", _D), ("k_9", _D), ("bb_9", _D), ("hr_9", _D),
    ("era_plus", _I), ("proj_war", _D), ("top_comp", _S), ("published_at", _TS),
)

FORECAST_LOG_SCHEMA = _schema(
    ("run_id", _S), ("model", _S), ("lookback", _I), ("target_season", _I),
    ("player_ref", _S), ("actual", _D), ("predicted", _D), ("written_at", _TS),
)

FORECAST_REQUESTS_SCHEMA = _schema(
    ("request_id", _L), ("player_id", _L), ("target_season", _I), ("lookback", _I),
    ("match_role", _B), ("requested_at", _TS),
)

# Stored types a declared type may be read from without loss.
_COMPATIBLE = {
    "int": {"int", "smallint", "tinyint"},
    "bigint": {"bigint", "int", "smallint", "tinyint"},
    "double": {"double", "float", "int", "bigint", "smallint", "tinyint"},
    "string": {"string"},
    "timestamp": {"timestamp", "timestamp_ntz"},
    "boolean": {"boolean"},
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(stored: T.StructType, declared: T.StructType, where: str) -> None:
    have = {f.name.lower(): f.dataType.simpleString() for f in stored.fields}
    problems = []
    for f in declared.fields:
        want = f.dataType.simpleString()
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name} ({want})")
        elif got not in _COMPATIBLE.get(want, {want}):
            problems.append(f"column {f.name} is {got}, expected {want}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_checked(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema after checking the stored one against it."""
    stored = spark.read.format(fmt).load(path).schema
    check_schema(stored, schema, path)
    return spark.read.format(fmt).schema(schema).load(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_pitching_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "pitching_seasons"), PITCHING_SEASONS_SCHEMA)


def read_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "projections"), PROJECTIONS_SCHEMA)


def read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "forecast_log"), FORECAST_LOG_SCHEMA)


def read_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "forecast_requests"), FORECAST_REQUESTS_SCHEMA)

"""Column expressions shared by the panel jobs.

Everything here is a JVM-side ``Column`` expression, so it stays inside
whole-stage code generation, except :func:`name_key`, which needs Unicode
decomposition and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Statistics summed from stint rows into one season row, as (raw column, panel column).
SUMMED_STATS = (
    ("g", "games"),
    ("gs", "starts"),
    ("so", "strikeouts"),
    ("bb", "walks"),
    ("h", "hits"),
    ("hr", "home_runs"),
    ("er", "earned_runs"),
)

# Panel features, in the fixed order used by learners, scaling and feature vectors.
FEATURES = (
    "value",
    "innings",
    "games",
    "starts",
    "strikeouts",
    "walks",
    "hits",
    "home_runs",
    "earned_runs",
)

# A forecast counts as high-value when the actual value is at least this.
HIGH_VALUE = 2.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, not only blanks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def box_score_innings(col: str | Column) -> Column:
    """Innings in box-score notation (``6.2`` = six and two thirds) as a true number.

    The whole part plus the first decimal digit divided by three.  The value is
    read through a decimal so that ``19.2`` is not taken as ``19.1999…``.
    """
    d = _c(col).cast("decimal(20,4)")
    size = F.abs(d)
    whole = F.floor(size)
    digit = F.floor(size * 10) - whole * 10
    return (F.signum(d) * (whole + digit / F.lit(3.0))).cast("double")


def innings_digit(col: str | Column) -> Column:
    """First decimal digit of a box-score innings figure."""
    d = _c(col).cast("decimal(20,4)")
    return (F.floor(F.abs(d) * 10) - F.floor(F.abs(d)) * 10).cast("int")


def percent_share(col: str | Column) -> Column:
    """Read ``'72.1%'`` (blank before ``%`` allowed) as 0.721 and ``'0.721'`` as it is.

    Anything else, or NULL, gives NULL.
    """
    s = strip_ws(col)
    pct = F.regexp_extract(s, r"^([+-]?(\d+\.?\d*|\.\d+))\s*%$", 1)
    plain = F.regexp_extract(s, r"^([+-]?(\d+\.?\d*|\.\d+))$", 1)
    return (
        F.when(pct != "", pct.cast("double") / 100.0)
        .when(plain != "", plain.cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_int_ref(col: str | Column) -> Column:
    """Read an id written as text: digits, optionally followed by '.' and zeros only.

    ``' 48213 '`` and ``'48213.0'`` give 48213; anything else gives NULL.
    """
    s = strip_ws(col)
    digits = F.regexp_extract(s, r"^(\d+)(\.0*)?$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when the denominator is zero or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def _strip_marks(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    base = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(base.lower().split())


@F.pandas_udf(T.StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_strip_marks, na_action="ignore")


def name_key(col: str | Column) -> Column:
    """Matching key for person names.

    Decompose into base letters and combining marks, drop the marks, lower-case,
    trim, and collapse inner white space, so case, accents and Unicode form do not
    matter.  Apply it to distinct names where possible: it is the only Python step.
    """
    return _name_key_udf(_c(col))


def row_fingerprint(df, cols=None) -> Column:
    """A 128-bit fingerprint of a whole row (two seeded 64-bit hashes).

    Lets a job remove exact repeats while shuffling only the columns it uses:
    distinct on (fingerprint, used columns) keeps the same rows as distinct on
    every column, barring a 128-bit collision.  ``-0.0`` is read as ``0.0`` and
    every NaN as one NaN, as Spark's own row comparison does.
    """
    cols = list(cols or df.columns)
    parts = []
    for c in cols:
        t = df.schema[c].dataType
        if isinstance(t, (T.DoubleType, T.FloatType)):
            parts.append(F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)))
        else:
            parts.append(F.col(c))
    # A hash skips NULLs, so their places are hashed as well.
    parts.append(F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols]))
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("h1"),
                    F.xxhash64(F.lit(2), *parts).alias("h2"))

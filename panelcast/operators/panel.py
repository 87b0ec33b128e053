"""From raw stint rows to the clean season panel.

The raw export has one row per pitcher, season and team stint, re-delivered
when statistics are revised and sometimes delivered twice.  The rules:

* rows identical in every column count once;
* among rows of one stint ``(player_id, season, team)`` only those with the
  latest ``loaded_at`` count (a re-delivery replaces its stint);
* the counted rows of a ``(player_id, season)`` add up to one panel row.

Plan shape: every step is an aggregate or a join, never a window over raw
rows, so no task has to hold all rows of one key.  The exact-duplicate removal
is a distinct, whose partial aggregate collapses copies before the shuffle (a
row copied a million times costs one row per map task).  Each stint's latest
delivery is a ``max`` aggregate, also combined map-side, and is applied with a
semi-join on ``(stint, loaded_at)``: adaptive execution broadcasts the small
side at run time or splits a hot stint's rows over several tasks.  The season
aggregate is again combined map-side, so even a pitcher or stint holding a
large share of all raw rows spreads over every task.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import (
    SUMMED_STATS,
    box_score_innings,
    innings_digit,
    nan_to_null,
    percent_share,
    row_fingerprint,
    strip_ws,
)

PANEL_COLUMNS = (
    "player_id", "season", "name", "age", "value", "innings", "games", "starts",
    "strikeouts", "walks", "hits", "home_runs", "earned_runs", "stints",
)

VALUE_COLUMNS = ("player_id", "season", "age", "value")

STINT_KEY = ("player_id", "season", "team")

# Raw columns the panel uses; everything else only takes part in row identity.
PANEL_INPUTS = ("player_id", "season", "team", "loaded_at", "name", "age", "war", "ip",
                *[raw for raw, _ in SUMMED_STATS])


def normalize_season_rows(raw: DataFrame) -> DataFrame:
    """Type-clean every raw row, one output row per input row (repeats kept)."""
    return raw.select(
        "player_id", "season",
        strip_ws("name").alias("name"),
        strip_ws("team").alias("team"),
        "age",
        box_score_innings("ip").alias("innings"),
        percent_share("lob_pct").alias("lob_share"),
        nan_to_null("war").alias("war"),
        "loaded_at",
    )


def _latest_deliveries(rows: DataFrame) -> DataFrame:
    """Each stint's latest ``loaded_at``, as ``_latest_<key>`` columns and ``_latest_at``."""
    return rows.groupBy(*STINT_KEY).agg(F.max("loaded_at").alias("_latest_at")).select(
        *[F.col(c).alias(f"_latest_{c}") for c in STINT_KEY], "_latest_at")


def _stint_matches(latest: DataFrame) -> Column:
    """Join condition of a row and its stint's latest delivery (NULL keys match NULL)."""
    return functools.reduce(lambda a, b: a & b,
                            [F.col(c).eqNullSafe(latest[f"_latest_{c}"]) for c in STINT_KEY])


def counted_rows(raw: DataFrame, keep_all_columns: bool = False, inputs: Sequence[str] = PANEL_INPUTS) -> DataFrame:
    """Raw rows that count towards the panel: distinct, latest delivery of each stint.

    Repeats are removed on a whole-row fingerprint plus the columns in ``inputs``,
    so the shuffle carries those columns only (all of them with ``keep_all_columns``).
    """
    cols = list(raw.columns) if keep_all_columns else list(inputs)
    rows = raw.select(*cols, row_fingerprint(raw).alias("_row")).distinct().drop("_row")
    latest = _latest_deliveries(raw)  # repeats don't change it
    # A row without a load time is never its stint's latest delivery.
    on = _stint_matches(latest) & (F.col("loaded_at") == latest["_latest_at"])
    return rows.join(latest, on, "left_semi")


def _season_value() -> Column:
    """The season's summed value, NULL if any stint's is missing."""
    return F.when(F.count_if(F.col("war").isNull() | F.isnan("war")) == 0, F.sum("war"))


def panel_from_counted(counted: DataFrame) -> DataFrame:
    """Aggregate counted stint rows into one row per ``(player_id, season)``."""
    sums = [F.sum(raw).cast("bigint").alias(out) for raw, out in SUMMED_STATS]
    return (
        counted.groupBy("player_id", "season")
        .agg(
            F.min(strip_ws("name")).alias("name"),
            F.min("age").alias("age"),
            _season_value().alias("value"),
            F.sum(box_score_innings("ip")).alias("innings"),
            *sums,
            F.count(F.lit(1)).alias("stints"),
        )
        .select(*PANEL_COLUMNS)
    )


def season_panel(raw: DataFrame) -> DataFrame:
    """The clean season panel, one row per ``(player_id, season)``."""
    return panel_from_counted(counted_rows(raw))


def season_values(raw: DataFrame) -> DataFrame:
    """The panel's ``VALUE_COLUMNS``, for jobs that use no others: the same rows and values,
    without carrying names and box scores through the shuffles."""
    rows = counted_rows(raw, inputs=[*STINT_KEY, "loaded_at", "age", "war"])
    return rows.groupBy("player_id", "season").agg(F.min("age").alias("age"), _season_value().alias("value"))


def season_row_validation(raw: DataFrame) -> DataFrame:
    """Rows that break the panel's rules, one row per distinct raw row and failed check.

    ``copies`` is how often the raw row occurs.  Rows passing every check do not appear.
    """
    used = ["player_id", "season", "team", "loaded_at", "age", "war", "ip", "g", "gs"]
    rows = (
        raw.select(*used, row_fingerprint(raw).alias("_row"))
        .groupBy("_row", *used).agg(F.count(F.lit(1)).alias("copies"))
        .drop("_row")
    )
    latest = _latest_deliveries(rows)
    rows = (rows.join(latest, _stint_matches(latest), "left")
            .withColumn("_latest", F.col("loaded_at") == F.col("_latest_at")))
    rows = rows.withColumn("age_if_counted", F.when(F.col("_latest"), F.col("age")))
    # One counted age in two or more seasons of the same pitcher.
    ages = (rows.filter(F.col("age_if_counted").isNotNull())
            .groupBy("player_id", "age_if_counted")
            .agg((F.min("season") != F.max("season")).alias("_age_repeat"))
            .select(F.col("player_id").alias("_age_player"),
                    F.col("age_if_counted").alias("_age"), "_age_repeat"))
    rows = rows.join(ages, F.col("player_id").eqNullSafe(ages["_age_player"])
                     & (F.col("age_if_counted") == ages["_age"]), "left")
    rows = rows.withColumn("_age_repeat", F.coalesce(F.col("_age_repeat"), F.lit(False)))
    digit = innings_digit("ip")
    checks = [
        ("war_missing", F.col("war").isNull() | F.isnan("war")),
        ("age_missing", F.col("age").isNull()),
        ("bad_innings", (F.col("ip") < 0) | ~digit.isin(0, 1, 2)),
        ("starts_exceed_games", F.col("gs") > F.col("g")),
        ("repeated_row", F.col("copies") > 1),
        ("superseded", ~F.col("_latest")),
        ("age_repeat", F.col("_age_repeat")),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return (
        rows.select("player_id", "season", "team", "loaded_at", "copies",
                    F.explode(reasons).alias("reason"))
        .select("player_id", "season", "team", "loaded_at", "reason", "copies")
    )


# DuckDB statements over the raw table that state the same results, used as
# independent checks of the Spark plans above.
COUNTED_ROWS_SQL = r"""
SELECT * EXCLUDE (_latest_at) FROM (
  SELECT *, max(loaded_at) OVER (PARTITION BY player_id, season, team) AS _latest_at
  FROM (SELECT DISTINCT * FROM pitching_seasons)
) WHERE loaded_at = _latest_at
"""

INNINGS_SQL = ("(floor(CAST({c} AS DECIMAL(20,4))) + "
               "CAST(floor(CAST({c} AS DECIMAL(20,4)) * 10) - floor(CAST({c} AS DECIMAL(20,4))) * 10 AS DOUBLE) / 3.0)")

SEASON_PANEL_SQL = rf"""
SELECT player_id, season,
  min(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name,
  min(age) AS age,
  CASE WHEN count(*) FILTER (WHERE war IS NULL OR isnan(war)) = 0 THEN sum(war) END AS value,
  CAST(sum({INNINGS_SQL.format(c="ip")}) AS DOUBLE) AS innings,
  CAST(sum(g) AS BIGINT) AS games, CAST(sum(gs) AS BIGINT) AS starts,
  CAST(sum(so) AS BIGINT) AS strikeouts, CAST(sum(bb) AS BIGINT) AS walks,
  CAST(sum(h) AS BIGINT) AS hits, CAST(sum(hr) AS BIGINT) AS home_runs,
  CAST(sum(er) AS BIGINT) AS earned_runs, count(*) AS stints
FROM ({COUNTED_ROWS_SQL})
GROUP BY player_id, season
"""

NORMALIZED_SEASON_ROWS_SQL = rf"""
SELECT player_id, season,
  regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
  regexp_replace(team, '^\s+|\s+$', '', 'g') AS team,
  age,
  CAST({INNINGS_SQL.format(c="ip")} AS DOUBLE) AS innings,
  CASE
    WHEN regexp_matches(trim(lob_pct), '^[+-]?(\d+\.?\d*|\.\d+)\s*%$')
      THEN CAST(regexp_extract(trim(lob_pct), '^([+-]?(\d+\.?\d*|\.\d+))', 1) AS DOUBLE) / 100
    WHEN regexp_matches(trim(lob_pct), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim(lob_pct) AS DOUBLE)
  END AS lob_share,
  CASE WHEN NOT isnan(war) THEN war END AS war,
  loaded_at
FROM pitching_seasons
"""

SEASON_ROW_VALIDATION_SQL = rf"""
WITH d AS (
  SELECT *, count(*) AS copies FROM pitching_seasons GROUP BY ALL
), s AS (
  SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY player_id, season, team) AS latest
  FROM d
), a AS (
  SELECT *, latest AND age IS NOT NULL AND EXISTS (
      SELECT 1 FROM s s2 WHERE s2.latest AND s2.player_id = s.player_id
        AND s2.age = s.age AND s2.season <> s.season) AS age_repeat
  FROM s
), r AS (
  SELECT *, CAST(floor(CAST(ip AS DECIMAL(20,4)) * 10) - floor(CAST(ip AS DECIMAL(20,4))) * 10 AS INT) AS digit
  FROM a
)
SELECT player_id, season, team, loaded_at, 'war_missing' AS reason, copies FROM r WHERE war IS NULL OR isnan(war)
UNION ALL SELECT player_id, season, team, loaded_at, 'age_missing', copies FROM r WHERE age IS NULL
UNION ALL SELECT player_id, season, team, loaded_at, 'bad_innings', copies FROM r WHERE ip < 0 OR digit NOT IN (0, 1, 2)
UNION ALL SELECT player_id, season, team, loaded_at, 'starts_exceed_games', copies FROM r WHERE gs > g
UNION ALL SELECT player_id, season, team, loaded_at, 'repeated_row', copies FROM r WHERE copies > 1
UNION ALL SELECT player_id, season, team, loaded_at, 'superseded', copies FROM r WHERE NOT latest
UNION ALL SELECT player_id, season, team, loaded_at, 'age_repeat', copies FROM r WHERE age_repeat
"""


def over_panel(sql: str, views: str = "") -> str:
    """Prefix a DuckDB statement with the panel (and optional further views) as CTEs.

    ``sql`` may start with its own ``WITH``; its views are appended after ``panel``.
    """
    head = f"WITH panel AS ({SEASON_PANEL_SQL})" + (f", {views}" if views else "")
    body = sql.strip()
    if body[:4].upper() == "WITH":
        return f"{head}, {body[4:]}"
    return f"{head} {body}"

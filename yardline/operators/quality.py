"""Data-quality reports: repeats, contradictions, unknown codes and raw-field profiles.

These are reports only; the play table and the season reports keep every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.functions.casts import is_unconvertible
from yardline.functions.metrics import count_where, flag_set, total_where
from yardline.operators.breakdowns import _sides
from yardline.schema import PLAY_COLUMNS, PLAY_FIELDS
from yardline.sources.play_files import _sql_value


def duplicate_plays(plays: DataFrame) -> DataFrame:
    """Each row that occurs more than once, with its number of copies.

    Grouping treats NULL as equal to NULL and compares text exactly.
    """
    return (
        plays.groupBy(*PLAY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def penalty_flag_mismatch(plays: DataFrame) -> DataFrame:
    """Plays whose penalty yards and penalty flag disagree, counted by kind, in one scan.

    'yards_without_flag': yards above 0 with the flag not 1 (0, NULL or other).
    'flag_without_yards': the flag is 1 with yards 0 or NULL. Always two rows.
    """
    flagged = F.coalesce(flag_set("is_penalty"), F.lit(False))
    yards_without_flag = (F.col("penalty_yards") > 0) & ~flagged
    flag_without_yards = flagged & F.coalesce(F.col("penalty_yards") == 0, F.lit(True))
    zero = F.lit(0).cast("bigint")
    counts = plays.agg(
        count_where(yards_without_flag).alias("a_plays"),
        F.coalesce(total_where("penalty_yards", yards_without_flag), zero).alias("a_yards"),
        count_where(flag_without_yards).alias("b_plays"),
        F.coalesce(total_where("penalty_yards", flag_without_yards), zero).alias("b_yards"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("yards_without_flag").alias("kind"), F.col("a_plays").alias("plays"),
                         F.col("a_yards").alias("penalty_yards")),
                F.struct(F.lit("flag_without_yards").alias("kind"), F.col("b_plays").alias("plays"),
                         F.col("b_yards").alias("penalty_yards")),
            )
        )
    )


def implied_season(game_date) -> F.Column:
    """The season a game date falls in: its year, or the year before in January and February."""
    d = F.col(game_date) if isinstance(game_date, str) else game_date
    return (F.year(d) - F.when(F.month(d) <= 2, 1).otherwise(0)).cast("int")


def season_mismatch(plays: DataFrame) -> DataFrame:
    """Plays whose season_year differs from the season of their game date."""
    return (
        plays.where(F.col("game_date").isNotNull() & F.col("season_year").isNotNull())
        .select("season_year", implied_season("game_date").alias("implied_season"))
        .where(F.col("season_year") != F.col("implied_season"))
        .groupBy("season_year", "implied_season")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def unknown_team_codes(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Offense and defense codes that match no team code exactly, with their play counts.

    Both sides come from one scan and are counted before the anti join, so the
    join sees one row per (side, code) rather than one per play.
    """
    counts = (
        _sides(plays)
        .where(F.col("code").isNotNull())
        .groupBy("side", "code")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    known = teams.select(F.col("team_code"))
    return counts.join(known, counts["code"] == known["team_code"], "left_anti")


def raw_field_profile(raw_plays: DataFrame) -> DataFrame:
    """Missing, empty, unconvertible and distinct value counts for each raw column.

    One scan turns every row into (column, value) pairs and counts each distinct
    pair with a map-side partial aggregate; convertibility is then tested once
    per distinct value rather than once per row.
    """
    pairs = raw_plays.select(
        F.inline(
            F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"))
                      for name in PLAY_COLUMNS])
        )
    )
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    bad = F.lit(False)
    for name, dtype in reversed(PLAY_FIELDS):
        bad = F.when(F.col("column_name") == name, is_unconvertible(F.col("value"), dtype)).otherwise(bad)
    found = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empty_values"),
        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("bigint").alias("bad_values"),
        F.count("value").alias("distinct_values"),
    )
    names = raw_plays.sparkSession.createDataFrame([(name,) for name in PLAY_COLUMNS], "column_name string")
    return names.join(found, "column_name", "left").na.fill(0)


# Expected-result SQL (DuckDB) over views named plays, raw_plays and teams.
DUPLICATE_PLAYS_SQL = "SELECT *, count(*) AS copies FROM plays GROUP BY ALL HAVING count(*) > 1"
PENALTY_FLAG_MISMATCH_SQL = """
SELECT 'yards_without_flag' AS kind, count(*) AS plays, coalesce(sum(penalty_yards), 0)::BIGINT AS penalty_yards
FROM plays WHERE penalty_yards > 0 AND is_penalty IS DISTINCT FROM 1
UNION ALL
SELECT 'flag_without_yards', count(*), coalesce(sum(penalty_yards), 0)::BIGINT
FROM plays WHERE is_penalty = 1 AND (penalty_yards = 0 OR penalty_yards IS NULL)
"""
SEASON_MISMATCH_SQL = """
SELECT season_year, implied_season, count(*) AS plays FROM (
  SELECT season_year, (year(game_date) - CASE WHEN month(game_date) <= 2 THEN 1 ELSE 0 END)::INT AS implied_season
  FROM plays WHERE game_date IS NOT NULL AND season_year IS NOT NULL) s
WHERE season_year <> implied_season GROUP BY season_year, implied_season
"""
UNKNOWN_TEAM_CODES_SQL = """
SELECT side, code, count(*) AS plays FROM (
  SELECT 'offense' AS side, offense_team AS code FROM plays
  UNION ALL SELECT 'defense', defense_team FROM plays) s
WHERE code IS NOT NULL AND code NOT IN (SELECT team_code FROM teams)
GROUP BY side, code
"""
_PROFILE_PARTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS value, "
    f"({name} IS NOT NULL AND {name} <> '' AND ({_sql_value(name, name)}) IS NULL) AS bad FROM raw_plays"
    for name in PLAY_COLUMNS
)
RAW_FIELD_PROFILE_SQL = f"""
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value = '') AS empty_values, count(*) FILTER (WHERE bad) AS bad_values,
       count(DISTINCT value) AS distinct_values
FROM ({_PROFILE_PARTS}) p GROUP BY column_name
"""

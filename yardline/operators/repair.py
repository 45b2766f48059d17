"""Repairs of single plays from what the rest of their game says.

A game is played on one day by two teams, so a play with another date or with a
third team is wrong. What most plays of a game say is found in two small
aggregates, one row per game, and joined back to the plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.operators.quality import implied_season
from yardline.schema import PLAY_COLUMNS, PLAY_FIELDS

REPAIRED_COLUMNS = ("game_date", "season_year", "offense_team", "defense_team", "yards")
_GAINED = r"FOR (-?[0-9]{1,3}) YARDS"


def _most_first(value: str) -> Column:
    """Values by their number of plays, the smaller value first where equal."""
    return F.array_sort(F.collect_list(F.struct((-F.col("plays")).alias("rank"), F.col(value).alias("value"))))


def game_consensus(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """For each game the date that most plays have and the two known teams named most often.

    A column is NULL where the plays don't say; the teams are NULL unless two are known.
    """
    known = plays.where(F.col("game_id").isNotNull())
    dates = (
        known.where(F.col("game_date").isNotNull())
        .groupBy("game_id", "game_date")
        .agg(F.count(F.lit(1)).alias("plays"))
        .groupBy("game_id")
        .agg(F.min(F.struct(-F.col("plays"), "game_date"))["game_date"].alias("agreed_date"))
    )
    sides = (
        known.select("game_id", F.explode(F.array("offense_team", "defense_team")).alias("team_code"))
        .groupBy("game_id", "team_code")
        .agg(F.count(F.lit(1)).alias("plays"))
        .join(teams.select("team_code"), "team_code", "left_semi")
        .groupBy("game_id")
        .agg(_most_first("team_code").alias("codes"))
        .where(F.size("codes") >= 2)
        .select("game_id", F.col("codes")[0]["value"].alias("team_a"), F.col("codes")[1]["value"].alias("team_b"))
    )
    return dates.join(sides, "game_id", "full_outer")


def with_repairs(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Every play with its columns as they are and a struct ``repaired`` with their right values."""
    offense, defense, a, b = (F.col(c) for c in ("offense_team", "defense_team", "team_a", "team_b"))
    plays_offense, plays_defense = (F.coalesce(team.isin(a, b), F.lit(False)) for team in (offense, defense))
    date = F.coalesce("agreed_date", "game_date")
    repairs = {
        "game_date": date,
        "season_year": F.coalesce(implied_season(date), "season_year"),
        "offense_team": F.when(plays_defense & ~plays_offense, F.when(defense == a, b).otherwise(a)).otherwise(offense),
        "defense_team": F.when(plays_offense & ~plays_defense, F.when(offense == a, b).otherwise(a)).otherwise(defense),
        "yards": F.coalesce("yards", F.regexp_extract("description", _GAINED, 1).try_cast("int")),
    }
    columns = [repairs.get(name, F.col(name)).cast(dtype).alias(name) for name, dtype in PLAY_FIELDS]
    joined = plays.select(*PLAY_COLUMNS).join(game_consensus(plays, teams), "game_id", "left")
    return joined.select(*PLAY_COLUMNS, F.struct(*columns).alias("repaired"))


def repair_plays(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """The plays with repaired dates, seasons, teams and missing yards; other columns and all rows stay."""
    return with_repairs(plays, teams).select("repaired.*")


def changed_values(repairs: DataFrame) -> DataFrame:
    """From the rows of ``with_repairs``: each old and new value of a column in a game, and its number of plays."""
    values = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("old_value"),
                F.col(f"repaired.{name}").cast("string").alias("new_value"),
            )
            for name in REPAIRED_COLUMNS
        ]
    )
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    rows = repairs.select("game_id", F.explode(changed).alias("change")).select("game_id", "change.*")
    return rows.groupBy("game_id", "column_name", "old_value", "new_value").agg(F.count(F.lit(1)).alias("plays"))


# Expected-result SQL (DuckDB): the same repairs with ranked counts.
REPAIRED_PLAYS_SQL = """
WITH dates AS (
  SELECT game_id, game_date AS agreed FROM plays WHERE game_id IS NOT NULL AND game_date IS NOT NULL
  GROUP BY game_id, game_date
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY count(*) DESC, game_date) = 1),
named AS (SELECT game_id, offense_team AS code FROM plays UNION ALL SELECT game_id, defense_team FROM plays),
ranked AS (
  SELECT game_id, code, row_number() OVER (PARTITION BY game_id ORDER BY count(*) DESC, code) AS place
  FROM named WHERE code IN (SELECT team_code FROM teams) AND game_id IS NOT NULL GROUP BY game_id, code),
pairs AS (SELECT x.game_id, x.code AS a, y.code AS b FROM ranked x JOIN ranked y USING (game_id) WHERE x.place = 1 AND y.place = 2),
known AS (
  SELECT p.*, coalesce(agreed, game_date) AS day, a, b, coalesce(offense_team IN (a, b), false) AS o,
         coalesce(defense_team IN (a, b), false) AS d
  FROM plays p LEFT JOIN dates USING (game_id) LEFT JOIN pairs USING (game_id))
SELECT game_id, day AS game_date,
       CASE WHEN d AND NOT o THEN CASE defense_team WHEN a THEN b ELSE a END ELSE offense_team END AS offense_team,
       CASE WHEN o AND NOT d THEN CASE offense_team WHEN a THEN b ELSE a END ELSE defense_team END AS defense_team,
       description, coalesce(year(day) - CASE WHEN month(day) <= 2 THEN 1 ELSE 0 END, season_year)::INT AS season_year,
       coalesce(yards, TRY_CAST(regexp_extract(description, 'FOR (-?[0-9]{1,3}) YARDS', 1) AS INT)) AS yards,
       formation, is_rush, is_pass, is_sack, is_penalty, rush_direction, penalty_yards
FROM known
"""

"""Rankings, running totals and season-over-season comparisons.

Each window runs over an already aggregated table (one row per team and
season, or per team and game day), never over raw plays, so a window
partition holds at most one team-season of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.metrics import count_where, flag_set, rounded_ratio, total


def _team_season_ypr(plays: DataFrame) -> DataFrame:
    return (
        plays.where(flag_set("is_rush"))
        .groupBy("season_year", "offense_team")
        .agg(rounded_ratio(total("yards"), F.count(F.lit(1))).alias("ypr"))
    )


def team_ypr_rank(plays: DataFrame) -> DataFrame:
    """Offenses ranked by rounded yards per run within each season; ties share a rank."""
    ypr = _team_season_ypr(plays.where(F.col("offense_team").isNotNull())).where(F.col("ypr").isNotNull())
    by_season = Window.partitionBy("season_year").orderBy(F.col("ypr").desc())
    return ypr.select("season_year", "offense_team", "ypr", F.rank().over(by_season).cast("int").alias("rank"))


def season_over_season_ypr(plays: DataFrame) -> DataFrame:
    """Each offense's yards per run next to its value for the previous season.

    The previous season is looked up with a range frame of exactly one season
    back, so a gap year gives NULL instead of an older season.
    """
    keyed = plays.where(F.col("offense_team").isNotNull() & F.col("season_year").isNotNull())
    ypr = _team_season_ypr(keyed)
    previous = Window.partitionBy("offense_team").orderBy("season_year").rangeBetween(-1, -1)
    with_prev = ypr.withColumn("prev_ypr", F.max("ypr").over(previous))
    # Differences of one-decimal values, rounded back to one decimal in tenths.
    change = rounded_ratio(
        F.round(F.col("ypr") * 10).cast("bigint") - F.round(F.col("prev_ypr") * 10).cast("bigint"), F.lit(10)
    )
    return with_prev.select("offense_team", "season_year", "ypr", "prev_ypr", change.alias("change"))


def cumulative_team_rush_yards(plays: DataFrame) -> DataFrame:
    """Rushing yards per offense and game day, with the running total through the season."""
    keyed = plays.where(
        flag_set("is_rush")
        & F.col("offense_team").isNotNull()
        & F.col("season_year").isNotNull()
        & F.col("game_date").isNotNull()
    )
    daily = keyed.groupBy("offense_team", "season_year", "game_date").agg(
        F.coalesce(total("yards"), F.lit(0).cast("bigint")).alias("day_rush_yards")
    )
    to_date = (
        Window.partitionBy("offense_team", "season_year")
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("season_rush_yards", F.sum("day_rush_yards").over(to_date).cast("bigint"))


def top_rushing_games(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best single-game rushing totals by an offense, ranked 1 to ``k``.

    Planned as a top-k: each task keeps its best ``k`` groups, so only ``k``
    rows per task reach the final ranking.
    """
    rush = flag_set("is_rush")
    games = (
        plays.where(F.col("game_id").isNotNull() & F.col("offense_team").isNotNull())
        .groupBy("game_id", "offense_team")
        .agg(total(F.when(rush, F.col("yards"))).alias("rush_yards"), count_where(rush).alias("rush_attempts"))
        .where(F.col("rush_yards").isNotNull())
    )
    order = [F.col("rush_yards").desc(), F.col("game_id").asc(), F.col("offense_team").asc()]
    best = games.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "game_id", "offense_team", "rush_yards", "rush_attempts")


# Expected-result SQL (DuckDB) over a view named plays.
_TEAM_SEASON_YPR = """
SELECT season_year, offense_team, round(sum(yards) / count(*), 1) + 0.0 AS ypr
FROM plays WHERE is_rush = 1 {extra} GROUP BY season_year, offense_team
"""
TEAM_YPR_RANK_SQL = f"""
SELECT season_year, offense_team, ypr, (rank() OVER (PARTITION BY season_year ORDER BY ypr DESC))::INT AS rank
FROM ({_TEAM_SEASON_YPR.format(extra='AND offense_team IS NOT NULL')}) t WHERE ypr IS NOT NULL
"""
SEASON_OVER_SEASON_YPR_SQL = f"""
WITH t AS ({_TEAM_SEASON_YPR.format(extra='AND offense_team IS NOT NULL AND season_year IS NOT NULL')})
SELECT a.offense_team, a.season_year, a.ypr, b.ypr AS prev_ypr, round(a.ypr - b.ypr, 1) + 0.0 AS change
FROM t a LEFT JOIN t b ON a.offense_team = b.offense_team AND b.season_year = a.season_year - 1
"""
CUMULATIVE_TEAM_RUSH_YARDS_SQL = """
WITH d AS (
  SELECT offense_team, season_year, game_date, coalesce(sum(yards), 0)::BIGINT AS day_rush_yards
  FROM plays WHERE is_rush = 1 AND offense_team IS NOT NULL AND season_year IS NOT NULL AND game_date IS NOT NULL
  GROUP BY offense_team, season_year, game_date)
SELECT *, (sum(day_rush_yards) OVER (PARTITION BY offense_team, season_year ORDER BY game_date))::BIGINT
       AS season_rush_yards FROM d
"""
TOP_RUSHING_GAMES_SQL = """
WITH g AS (
  SELECT game_id, offense_team, (sum(yards) FILTER (WHERE is_rush = 1))::BIGINT AS rush_yards,
         count(*) FILTER (WHERE is_rush = 1) AS rush_attempts
  FROM plays WHERE game_id IS NOT NULL AND offense_team IS NOT NULL GROUP BY game_id, offense_team)
SELECT (row_number() OVER (ORDER BY rush_yards DESC, game_id, offense_team))::INT AS rank,
       game_id, offense_team, rush_yards, rush_attempts
FROM g WHERE rush_yards IS NOT NULL ORDER BY rank LIMIT 10
"""

"""Grouped reports: the season totals split by team, game, day, direction or formation.

Every report is one scan of the plays followed by a hash aggregate with a
partial (map-side) step, so a hot key such as one team holding a large share
of all plays is combined inside each task before the shuffle. Group values are
taken exactly as stored; NULL forms its own group. Repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.metrics import (
    count_where,
    flag_set,
    rounded_ratio,
    share,
    text_equals,
    total,
    total_where,
)
from yardline.operators.reports import DEFAULT_DIRECTION, DEFAULT_FORMATION


def _runs_stats() -> list[Column]:
    runs = F.count(F.lit(1))
    return [
        runs.alias("runs"),
        total("yards").alias("yards"),
        rounded_ratio(total("yards"), runs).alias("ypr"),
    ]


def rush_direction_breakdown(plays: DataFrame, team: str | None = None) -> DataFrame:
    """Runs, rushing yards and yards per run for each run direction, optionally for one offense."""
    runs = plays.where(flag_set("is_rush"))
    if team is not None:
        runs = runs.where(text_equals("offense_team", team))
    return runs.groupBy("rush_direction").agg(*_runs_stats())


def ypr_by_team_and_direction(plays: DataFrame) -> DataFrame:
    """Runs, yards and yards per run for each (offense, run direction)."""
    return plays.where(flag_set("is_rush")).groupBy("offense_team", "rush_direction").agg(*_runs_stats())


def rush_yards_distribution(plays: DataFrame) -> DataFrame:
    """How many runs gained each number of yards, per offense."""
    return (
        plays.where(flag_set("is_rush"))
        .groupBy("offense_team", "yards")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


def formation_usage(plays: DataFrame) -> DataFrame:
    """Play count and share of all plays for each formation value as stored.

    The total is a window over the grouped result (one row per formation
    value), so the plays are scanned once.
    """
    counts = plays.groupBy("formation").agg(F.count(F.lit(1)).alias("plays"))
    return counts.select(
        "formation", "plays", share(F.col("plays"), F.sum("plays").over(Window.partitionBy())).alias("share")
    )


def right_guard_runs_by_team(plays: DataFrame, direction: str = DEFAULT_DIRECTION) -> DataFrame:
    """Runs and runs through ``direction`` for every offense with at least one run."""
    return (
        plays.where(flag_set("is_rush"))
        .groupBy("offense_team")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            count_where(text_equals("rush_direction", direction)).alias("direction_runs"),
        )
    )


def shotgun_plays_by_team(plays: DataFrame, formation: str = DEFAULT_FORMATION) -> DataFrame:
    """Plays, plays in ``formation`` and that share, per offense."""
    return (
        plays.groupBy("offense_team")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            count_where(text_equals("formation", formation)).alias("formation_plays"),
        )
        .withColumn("share", share(F.col("formation_plays"), F.col("plays")))
    )


def _sides(plays: DataFrame) -> DataFrame:
    """One row per (side, code) of each play: its offense and its defense."""
    return plays.select(
        F.inline(
            F.array(
                F.struct(F.lit("offense").alias("side"), F.col("offense_team").alias("code")),
                F.struct(F.lit("defense").alias("side"), F.col("defense_team").alias("code")),
            )
        )
    )


def sacks_by_team(plays: DataFrame) -> DataFrame:
    """Sacks taken on offense and made on defense for each team code as stored."""
    sides = _sides(plays.where(flag_set("is_sack"))).where(F.col("code").isNotNull())
    return sides.groupBy(F.col("code").alias("team")).agg(
        count_where(F.col("side") == "offense").alias("sacks_taken"),
        count_where(F.col("side") == "defense").alias("sacks_made"),
    )


def penalty_yards_by_team(plays: DataFrame) -> DataFrame:
    """Flagged plays, penalty yards (flag ignored) and yards on unflagged plays, per offense."""
    unflagged = ~F.coalesce(flag_set("is_penalty"), F.lit(False))
    return plays.groupBy("offense_team").agg(
        count_where(flag_set("is_penalty")).alias("flagged_plays"),
        total("penalty_yards").alias("penalty_yards"),
        F.coalesce(total_where("penalty_yards", unflagged), F.lit(0).cast("bigint")).alias("unflagged_yards"),
    )


def _box_score() -> list[Column]:
    rush = flag_set("is_rush")
    return [
        F.count(F.lit(1)).alias("plays"),
        count_where(rush).alias("rush_attempts"),
        total_where("yards", rush).alias("rush_yards"),
        count_where(flag_set("is_pass")).alias("pass_attempts"),
        count_where(flag_set("is_sack")).alias("sacks"),
        total("yards").alias("total_yards"),
        total("penalty_yards").alias("penalty_yards"),
    ]


# Jersey number, hyphen, initial, full stop and surname, in any alphabet.
PLAYER_LABEL = r"[0-9]+-\p{Lu}\.[\p{L}\p{M}'\-]+"

BOX_SCORE_COLUMNS = ["plays", "rush_attempts", "rush_yards", "pass_attempts", "sacks", "total_yards", "penalty_yards"]


def game_team_totals(plays: DataFrame) -> DataFrame:
    """Box-score totals for each offense in each game."""
    return plays.groupBy("game_id", "offense_team").agg(*_box_score())


def team_season_summary(plays: DataFrame) -> DataFrame:
    """Plays, runs, rushing yards, yards per run, sacks and yardage per offense and season."""
    rush = flag_set("is_rush")
    return (
        plays.groupBy("offense_team", "season_year")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            count_where(rush).alias("rush_attempts"),
            total_where("yards", rush).alias("rush_yards"),
            count_where(flag_set("is_sack")).alias("sacks"),
            total("yards").alias("total_yards"),
            total("penalty_yards").alias("penalty_yards"),
        )
        .select(
            "offense_team", "season_year", "plays", "rush_attempts", "rush_yards",
            rounded_ratio(F.col("rush_yards"), F.col("rush_attempts")).alias("ypr"),
            "sacks", "total_yards", "penalty_yards",
        )
    )


def daily_league_totals(plays: DataFrame) -> DataFrame:
    """League-wide games, plays, yards, sacks and runs for each game day."""
    return plays.groupBy("game_date").agg(
        F.count_distinct("game_id").alias("games"),
        F.count(F.lit(1)).alias("plays"),
        total("yards").alias("yards"),
        count_where(flag_set("is_sack")).alias("sacks"),
        count_where(flag_set("is_rush")).alias("rushes"),
    )


def summary_rollup(plays: DataFrame) -> DataFrame:
    """Totals per (season, offense), per season and overall, from one rollup.

    ``grouping_id`` tells a subtotal apart from a group whose value is NULL.
    The overall row is there without any plays, too.
    """
    rush = flag_set("is_rush")
    level = (
        F.when(F.grouping_id() == 0, F.lit("team"))
        .when(F.grouping_id() == 1, F.lit("season"))
        .otherwise(F.lit("all"))
    )
    found = plays.rollup("season_year", "offense_team").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("plays"),
        count_where(rush).alias("rush_attempts"),
        total_where("yards", rush).alias("rush_yards"),
        count_where(flag_set("is_sack")).alias("sacks"),
    )
    return _with_overall_row(found, ["season_year", "offense_team"], ["plays", "rush_attempts", "sacks"]).select(
        "level", "season_year", "offense_team", "plays", "rush_attempts", "rush_yards", "sacks"
    )


def _with_overall_row(found: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """``found`` with a row of level 'all' even if it is empty, where counts are 0.

    That row is added with counts of 0 and joins the one that is there.
    """
    nothing = F.struct(F.lit("all").alias("level"), *[F.lit(0).alias(c) for c in counts])
    overall = found.sparkSession.range(0, 1, 1, 1).select(nothing.alias("row")).select("row.*")
    rows = found.unionByName(overall, allowMissingColumns=True)
    totals = [c for c in found.columns if c not in ("level", *keys)]
    return rows.groupBy("level", *keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in totals])


def player_rushing_totals(plays: DataFrame) -> DataFrame:
    """Rushing totals per season, offense and ball carrier.

    The carrier is the first player named in the description, such as
    ``22-K.Varrodar``; runs that name nobody are grouped under NULL.
    """
    runner = F.nullif(F.regexp_extract("description", PLAYER_LABEL, 0), F.lit(""))
    totals = (
        plays.where(flag_set("is_rush"))
        .groupBy("season_year", "offense_team", runner.alias("runner"))
        .agg(F.count(F.lit(1)).alias("runs"), total("yards").alias("yards"), F.max("yards").alias("longest"))
    )
    ypr = rounded_ratio(F.col("yards"), F.col("runs")).alias("ypr")
    return totals.select("season_year", "offense_team", "runner", "runs", "yards", ypr, "longest")


def distinct_games(plays: DataFrame) -> DataFrame:
    """Exact distinct games per season and overall; a game in two seasons counts once overall."""
    level = F.when(F.grouping_id() == 0, F.lit("season")).otherwise(F.lit("all"))
    found = plays.rollup("season_year").agg(level.alias("level"), F.count_distinct("game_id").alias("games"))
    return _with_overall_row(found, ["season_year"], ["games"]).select("level", "season_year", "games")


def conference_rush_summary(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Runs, rushing yards and yards per run by conference and division of the offense.

    Runs are first reduced to one row per offense code, so the join with the
    team list touches a few dozen rows, not every play. Codes with no team
    (lower case, padded, empty or NULL) fall into one row with NULL
    conference and division.
    """
    per_code = (
        plays.where(flag_set("is_rush"))
        .groupBy("offense_team")
        .agg(F.count(F.lit(1)).alias("runs"), total("yards").alias("rush_yards"))
    )
    codes = teams.select("team_code", "conference", "division")
    joined = per_code.join(codes, per_code["offense_team"] == codes["team_code"], "left")
    return (
        joined.groupBy("conference", "division")
        .agg(F.sum("runs").cast("bigint").alias("runs"), total("rush_yards").alias("rush_yards"))
        .withColumn("ypr", rounded_ratio(F.col("rush_yards"), F.col("runs")))
    )


# Expected-result SQL (DuckDB) over views named plays and teams.
_YPR = "round(sum(yards) / count(*), 1) + 0.0"
RUSH_DIRECTION_BREAKDOWN_SQL = (
    f"SELECT rush_direction, count(*) AS runs, sum(yards)::BIGINT AS yards, {_YPR} AS ypr "
    "FROM plays WHERE is_rush = 1 GROUP BY rush_direction"
)
YPR_BY_TEAM_AND_DIRECTION_SQL = (
    f"SELECT offense_team, rush_direction, count(*) AS runs, sum(yards)::BIGINT AS yards, {_YPR} AS ypr "
    "FROM plays WHERE is_rush = 1 GROUP BY offense_team, rush_direction"
)
RUSH_YARDS_DISTRIBUTION_SQL = (
    "SELECT offense_team, yards, count(*) AS runs FROM plays WHERE is_rush = 1 GROUP BY offense_team, yards"
)
FORMATION_USAGE_SQL = (
    "SELECT formation, count(*) AS plays, count(*) / (SELECT count(*) FROM plays) AS share "
    "FROM plays GROUP BY formation"
)
RIGHT_GUARD_RUNS_BY_TEAM_SQL = (
    "SELECT offense_team, count(*) AS runs, count(*) FILTER (WHERE rush_direction = 'RIGHT GUARD') "
    "AS direction_runs FROM plays WHERE is_rush = 1 GROUP BY offense_team"
)
SHOTGUN_PLAYS_BY_TEAM_SQL = (
    "SELECT offense_team, count(*) AS plays, count(*) FILTER (WHERE formation = 'SHOTGUN') AS formation_plays, "
    "count(*) FILTER (WHERE formation = 'SHOTGUN') / count(*) AS share FROM plays GROUP BY offense_team"
)
SACKS_BY_TEAM_SQL = """
SELECT team, count(*) FILTER (WHERE side = 'o') AS sacks_taken, count(*) FILTER (WHERE side = 'd') AS sacks_made
FROM (SELECT 'o' AS side, offense_team AS team FROM plays WHERE is_sack = 1
      UNION ALL SELECT 'd', defense_team FROM plays WHERE is_sack = 1) s
WHERE team IS NOT NULL GROUP BY team
"""
PENALTY_YARDS_BY_TEAM_SQL = """
SELECT offense_team, count(*) FILTER (WHERE is_penalty = 1) AS flagged_plays,
       sum(penalty_yards)::BIGINT AS penalty_yards,
       coalesce(sum(penalty_yards) FILTER (WHERE is_penalty IS DISTINCT FROM 1), 0)::BIGINT AS unflagged_yards
FROM plays GROUP BY offense_team
"""
GAME_TEAM_TOTALS_SQL = """
SELECT game_id, offense_team, count(*) AS plays, count(*) FILTER (WHERE is_rush = 1) AS rush_attempts,
       (sum(yards) FILTER (WHERE is_rush = 1))::BIGINT AS rush_yards,
       count(*) FILTER (WHERE is_pass = 1) AS pass_attempts, count(*) FILTER (WHERE is_sack = 1) AS sacks,
       sum(yards)::BIGINT AS total_yards, sum(penalty_yards)::BIGINT AS penalty_yards
FROM plays GROUP BY game_id, offense_team
"""
TEAM_SEASON_SUMMARY_SQL = """
SELECT offense_team, season_year, count(*) AS plays, count(*) FILTER (WHERE is_rush = 1) AS rush_attempts,
       (sum(yards) FILTER (WHERE is_rush = 1))::BIGINT AS rush_yards,
       round(sum(yards) FILTER (WHERE is_rush = 1) / nullif(count(*) FILTER (WHERE is_rush = 1), 0), 1) + 0.0 AS ypr,
       count(*) FILTER (WHERE is_sack = 1) AS sacks, sum(yards)::BIGINT AS total_yards,
       sum(penalty_yards)::BIGINT AS penalty_yards
FROM plays GROUP BY offense_team, season_year
"""
DAILY_LEAGUE_TOTALS_SQL = """
SELECT game_date, count(DISTINCT game_id) AS games, count(*) AS plays, sum(yards)::BIGINT AS yards,
       count(*) FILTER (WHERE is_sack = 1) AS sacks, count(*) FILTER (WHERE is_rush = 1) AS rushes
FROM plays GROUP BY game_date
"""
SUMMARY_ROLLUP_SQL = """
SELECT CASE grouping(season_year, offense_team) WHEN 0 THEN 'team' WHEN 1 THEN 'season' ELSE 'all' END AS level,
       season_year, offense_team, count(*) AS plays, count(*) FILTER (WHERE is_rush = 1) AS rush_attempts,
       (sum(yards) FILTER (WHERE is_rush = 1))::BIGINT AS rush_yards, count(*) FILTER (WHERE is_sack = 1) AS sacks
FROM plays GROUP BY ROLLUP (season_year, offense_team)
"""
DISTINCT_GAMES_SQL = """
SELECT 'season' AS level, season_year, count(DISTINCT game_id) AS games FROM plays GROUP BY season_year
UNION ALL SELECT 'all', NULL, count(DISTINCT game_id) FROM plays
"""
CONFERENCE_RUSH_SUMMARY_SQL = f"""
SELECT t.conference, t.division, count(*) AS runs, sum(p.yards)::BIGINT AS rush_yards, {_YPR.replace('yards', 'p.yards')} AS ypr
FROM plays p LEFT JOIN teams t ON p.offense_team = t.team_code
WHERE p.is_rush = 1 GROUP BY t.conference, t.division
"""
PLAYER_RUSHING_TOTALS_SQL = f"""
SELECT season_year, offense_team, runner, count(*) AS runs, sum(yards)::BIGINT AS yards, {_YPR} AS ypr,
       max(yards) AS longest
FROM (SELECT *, nullif(regexp_extract(description, '{PLAYER_LABEL.replace("'", "''")}'), '') AS runner FROM plays) p
WHERE is_rush = 1 GROUP BY season_year, offense_team, runner
"""

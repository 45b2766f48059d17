"""Player statistics and penalties read from the play descriptions, in one scan each.

Players appear as labels such as ``22-K.Varrodar``. Everything is matched in
Spark's own expressions and counted map-side, so a player or team with many
plays is combined inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.functions.metrics import flag_set
from yardline.operators.breakdowns import PLAYER_LABEL

_RECEIVER = rf"(?<![\p{{L}}\p{{M}}\p{{N}}_])TO ({PLAYER_LABEL})"
_PENALTY = rf"PENALTY ON ({PLAYER_LABEL}), ([^,]*), ([0-9]+) YARDS"


def _tacklers(description: str) -> Column:
    """The distinct labels between round brackets."""
    bracketed = F.array_join(F.regexp_extract_all(description, F.lit(r"\(([^()]*)\)"), F.lit(1)), ";")
    return F.array_distinct(F.regexp_extract_all(bracketed, F.lit(PLAYER_LABEL), F.lit(0)))


def player_stat_lines(plays: DataFrame) -> DataFrame:
    """Season stat line of every player: running, passing, catching, being sacked and tackling.

    The first player named ran, passed or was sacked; a pass is caught by the
    first player named after ``TO``; players in round brackets tackled, for the
    defense. A play that names nobody credits nobody.
    """
    rush, thrown, sack = flag_set("is_rush"), flag_set("is_pass"), flag_set("is_sack")
    first = F.regexp_extract("description", PLAYER_LABEL, 0)

    def credit(role: str, happened: Column, player: Column) -> Column:
        named = F.when(happened, player)
        return F.struct(F.lit(role).alias("role"), F.col("offense_team").alias("team"), named.alias("player"))

    tackles = F.transform(
        F.when(rush | thrown | sack, _tacklers("description")),
        lambda label: F.struct(F.lit("tackle").alias("role"), F.col("defense_team").alias("team"), label.alias("player")),
    )
    credits = F.concat(
        F.array(
            credit("rush", rush, first),
            credit("pass", thrown, first),
            credit("catch", thrown, F.regexp_extract("description", _RECEIVER, 1)),
            credit("sack", sack, first),
        ),
        F.coalesce(tackles, F.array()),
    )
    credited = (
        plays.select("season_year", "yards", F.explode(credits).alias("credit"))
        .select("season_year", "yards", "credit.*")
        .where(F.col("player") != "")
    )

    def count(role: str) -> Column:
        return F.count_if(F.col("role") == role)

    def yards(role: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("role") == role, F.col("yards"))), F.lit(0)).cast("bigint")

    return credited.groupBy("season_year", "team", "player").agg(
        count("rush").alias("rushes"),
        yards("rush").alias("rush_yards"),
        count("pass").alias("passes"),
        yards("pass").alias("pass_yards"),
        count("catch").alias("catches"),
        yards("catch").alias("catch_yards"),
        count("sack").alias("sacks_taken"),
        count("tackle").alias("tackles"),
    )


def penalties_by_infraction(plays: DataFrame) -> DataFrame:
    """Number and yards of the penalties called on each player, by season and infraction.

    A play can hold several. They are read from the description alone, so a
    missing flag or yardage does not hide them.
    """
    found = plays.select(
        "season_year", F.explode(F.regexp_extract_all("description", F.lit(_PENALTY), F.lit(0))).alias("called")
    )
    player, infraction, yards = (F.regexp_extract("called", _PENALTY, group) for group in (1, 2, 3))
    return found.groupBy(
        "season_year",
        F.regexp_replace(infraction, r'(?U)^[\s"]+|[\s"]+\z', "").alias("infraction"),
        player.alias("player"),
    ).agg(F.count(F.lit(1)).alias("penalties"), F.sum(yards.try_cast("bigint")).alias("yards"))


# Expected-result SQL (DuckDB) over a view named plays: every role from a query of its own.
_LABEL = PLAYER_LABEL.replace("'", "''")
_FIRST = f"regexp_extract(description, '{_LABEL}')"
_CAUGHT = rf"regexp_extract(description, '(?:^|[^\p{{L}}\p{{M}}\p{{N}}_])TO ({_LABEL})', 1)"
_IN_BRACKETS = rf"array_to_string(regexp_extract_all(description, '\(([^()]*)\)', 1), ';')"
PLAYER_STAT_LINES_SQL = f"""
WITH credits AS (
  SELECT season_year, offense_team AS team, {_FIRST} AS player, 'rush' AS role, yards FROM plays WHERE is_rush = 1
  UNION ALL SELECT season_year, offense_team, {_FIRST}, 'pass', yards FROM plays WHERE is_pass = 1
  UNION ALL SELECT season_year, offense_team, {_CAUGHT}, 'catch', yards FROM plays WHERE is_pass = 1
  UNION ALL SELECT season_year, offense_team, {_FIRST}, 'sack', yards FROM plays WHERE is_sack = 1
  UNION ALL SELECT season_year, defense_team, unnest(list_distinct(regexp_extract_all({_IN_BRACKETS}, '{_LABEL}'))),
                   'tackle', yards FROM plays WHERE is_rush = 1 OR is_pass = 1 OR is_sack = 1)
SELECT season_year, team, player,
       count(*) FILTER (role = 'rush') AS rushes,
       coalesce(sum(yards) FILTER (role = 'rush'), 0)::BIGINT AS rush_yards,
       count(*) FILTER (role = 'pass') AS passes,
       coalesce(sum(yards) FILTER (role = 'pass'), 0)::BIGINT AS pass_yards,
       count(*) FILTER (role = 'catch') AS catches,
       coalesce(sum(yards) FILTER (role = 'catch'), 0)::BIGINT AS catch_yards,
       count(*) FILTER (role = 'sack') AS sacks_taken, count(*) FILTER (role = 'tackle') AS tackles
FROM credits WHERE player <> '' GROUP BY ALL
"""
_CALLED = f"PENALTY ON ({_LABEL}), ([^,]*), ([0-9]+) YARDS"
PENALTIES_BY_INFRACTION_SQL = f"""
WITH called AS (SELECT season_year, unnest(regexp_extract_all(description, '{_CALLED}')) AS c FROM plays)
SELECT season_year, trim(regexp_extract(c, '{_CALLED}', 2), ' "' || chr(9) || chr(10) || chr(13)) AS infraction,
       regexp_extract(c, '{_CALLED}', 1) AS player, count(*) AS penalties,
       sum(regexp_extract(c, '{_CALLED}', 3)::BIGINT)::BIGINT AS yards
FROM called GROUP BY ALL
"""

"""Which team an unknown code most likely stands for.

Spelling is compared through a deletion index: two codes one edit apart share a
spelling once at most one character is dropped from each. So an ordinary join
on those spellings finds every close pair, and no code meets all teams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.functions.casts import normalized_text
from yardline.operators.quality import unknown_team_codes


def shortened(code: Column | str) -> Column:
    """The code itself and every spelling of it with one character left out; NULL for NULL."""
    code = F.col(code) if isinstance(code, str) else code
    places = F.sequence(F.lit(1), F.greatest(F.length(code), F.lit(1)))
    without = lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code)))
    return F.array_distinct(F.concat(F.array(code), F.transform(places, without)))


def team_code_repair(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """For each unknown code, the number of times plays use it and the nearest team codes.

    Case and white space don't count; of the codes that are then at most one
    character inserted, dropped or replaced away, ``nearest`` lists those with
    the fewest ``edits``, in order. ``team_code`` is the one to use, NULL if
    none is near or several are equally so. Offense and defense are counted
    together. Empty codes are near no team.
    """
    used = unknown_team_codes(plays, teams).groupBy("code").agg(F.sum("plays").alias("plays"))
    # A stray text may be of any length. One longer than all team codes is near none and gets no spellings.
    longest = teams.agg(F.max(F.length("team_code"))).first()[0] or 0
    tidy = normalized_text("code")
    codes = used.withColumn("spelling", F.when(F.length(tidy).between(1, longest + 1), tidy))
    known = teams.select("team_code", F.explode(shortened("team_code")).alias("variant"))
    near = (
        codes.select("code", "spelling", F.explode(shortened("spelling")).alias("variant"))
        .join(known, "variant")
        .select("code", "team_code", F.levenshtein("spelling", "team_code").alias("edits"))
        .where("edits <= 1")
        .distinct()
        .groupBy("code", "edits")
        .agg(F.sort_array(F.collect_list("team_code")).alias("nearest"))
        .groupBy("code")
        .agg(F.min("edits").alias("edits"), F.min_by("nearest", "edits").alias("nearest"))
    )
    only = F.when(F.size("nearest") == 1, F.col("nearest")[0])
    return used.join(near, "code", "left").select("code", "plays", only.alias("team_code"), "edits", "nearest")


# Expected-result SQL (DuckDB): every code compared with every team.
TEAM_CODE_REPAIR_SQL = r"""
WITH used AS (
  SELECT code, count(*) AS plays
  FROM (SELECT offense_team AS code FROM plays UNION ALL SELECT defense_team FROM plays)
  WHERE code IS NOT NULL AND code NOT IN (SELECT team_code FROM teams) GROUP BY code),
spelled AS (SELECT *, upper(trim(regexp_replace(code, '\s+', ' ', 'g'))) AS spelling FROM used),
compared AS (SELECT code, team_code, levenshtein(spelling, team_code) AS edits FROM spelled, teams WHERE spelling <> ''),
near AS (
  SELECT code, edits, list(team_code ORDER BY team_code) AS nearest FROM compared WHERE edits <= 1 GROUP BY code, edits
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY edits) = 1)
SELECT code, plays, CASE WHEN len(nearest) = 1 THEN nearest[1] END AS team_code, edits, nearest
FROM used LEFT JOIN near USING (code)
"""

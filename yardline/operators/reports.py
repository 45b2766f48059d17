"""The season reports: six one-row totals, a preview and their combinations.

The single reports filter first and aggregate after, so the filter reaches the
Parquet scan as a pushed predicate. ``season_summary`` computes all six with
conditional aggregates in one scan. Both forms use the same rules from
``yardline.functions.metrics``, so they always agree.

Two reports keep their historical meaning rather than their label:
``total_rushing_yards`` sums yards over all plays (``rush_only_yards`` is the
run-only figure) and ``total_penalty_yards`` ignores the penalty flag. Yards
per rush divides by every run, including runs whose yards are missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.functions.casts import normalize_value, normalized_text, type_plays
from yardline.functions.metrics import (
    count_where,
    flag_set,
    rounded_ratio,
    text_equals,
    total,
    total_where,
)
from yardline.schema import PLAY_COLUMNS
from yardline.sources.play_files import LENIENT_CAST_SQL

SUMMARY_COLUMNS = [
    "total_sacks",
    "total_rushing_yards",
    "total_penalty_yards",
    "run_plays_right_guard",
    "total_shotgun_plays",
    "ypr",
]

# Defaults of the season reports.
DEFAULT_TEAM = "SF"
DEFAULT_DIRECTION = "RIGHT GUARD"
DEFAULT_FORMATION = "SHOTGUN"


@dataclass(frozen=True)
class MetricRule:
    """One season total: which rows count, and whether they are counted or summed."""

    where: Column | None
    kind: str  # "count", "sum" or "ratio"
    column: str | None = None


def _matcher(normalize: bool):
    if not normalize:
        return text_equals

    def match(name: str, value: str | None) -> Column:
        if value is None:
            return F.lit(False)
        return normalized_text(name) == F.lit(normalize_value(value))

    return match


def metric_rules(
    team: str = DEFAULT_TEAM,
    direction: str = DEFAULT_DIRECTION,
    formation: str = DEFAULT_FORMATION,
    normalize: bool = False,
) -> dict[str, MetricRule]:
    """The six season totals, keyed by output column name."""
    match = _matcher(normalize)
    rush = flag_set("is_rush")
    return {
        "total_sacks": MetricRule(flag_set("is_sack"), "count"),
        "total_rushing_yards": MetricRule(None, "sum", "yards"),
        "total_penalty_yards": MetricRule(None, "sum", "penalty_yards"),
        "run_plays_right_guard": MetricRule(rush & match("rush_direction", direction), "count"),
        "total_shotgun_plays": MetricRule(match("formation", formation), "count"),
        "ypr": MetricRule(rush & match("offense_team", team), "ratio", "yards"),
    }


def _conditional(rule: MetricRule) -> Column:
    """The rule as an aggregate over all rows, for one-scan summaries."""
    if rule.kind == "count":
        return count_where(rule.where)
    if rule.kind == "sum":
        return total(rule.column) if rule.where is None else total_where(rule.column, rule.where)
    return rounded_ratio(total_where(rule.column, rule.where), count_where(rule.where))


def _filtered(plays: DataFrame, rule: MetricRule, name: str) -> DataFrame:
    """The rule as filter-then-aggregate, so its predicate is pushed to the scan."""
    rows = plays if rule.where is None else plays.where(rule.where)
    if rule.kind == "count":
        return rows.agg(F.count(F.lit(1)).alias(name))
    if rule.kind == "sum":
        return rows.agg(total(rule.column).alias(name))
    return rows.agg(rounded_ratio(total(rule.column), F.count(F.lit(1))).alias(name))


def _single(plays: DataFrame, name: str, **params) -> DataFrame:
    return _filtered(plays, metric_rules(**params)[name], name)


def total_sacks(plays: DataFrame) -> DataFrame:
    """Plays whose sack flag is 1."""
    return _single(plays, "total_sacks")


def total_rushing_yards(plays: DataFrame) -> DataFrame:
    """Sum of yards over all plays, runs or not (the historical report)."""
    return _single(plays, "total_rushing_yards")


def total_penalty_yards(plays: DataFrame) -> DataFrame:
    """Sum of penalty yards over all plays, flagged or not."""
    return _single(plays, "total_penalty_yards")


def run_plays_right_guard(plays: DataFrame, direction: str = DEFAULT_DIRECTION) -> DataFrame:
    """Runs whose direction equals ``direction`` exactly."""
    return _single(plays, "run_plays_right_guard", direction=direction)


def total_shotgun_plays(plays: DataFrame, formation: str = DEFAULT_FORMATION) -> DataFrame:
    """Plays whose formation equals ``formation`` exactly."""
    return _single(plays, "total_shotgun_plays", formation=formation)


def yards_per_rush(plays: DataFrame, team: str = DEFAULT_TEAM) -> DataFrame:
    """Yards on ``team``'s runs over the number of those runs, to one decimal."""
    return _single(plays, "ypr", team=team)


def rush_only_yards(plays: DataFrame) -> DataFrame:
    """What the rushing-yards label promises: yards summed over runs only."""
    return plays.where(flag_set("is_rush")).agg(total("yards").alias("rush_only_yards"))


def yards_per_rush_by_team(plays: DataFrame) -> DataFrame:
    """Yards per rush for every offense, by the same rule as ``yards_per_rush``."""
    return (
        plays.where(flag_set("is_rush"))
        .groupBy("offense_team")
        .agg(rounded_ratio(total("yards"), F.count(F.lit(1))).alias("ypr"))
    )


def preview_plays(plays: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` plays sorted on all columns, NULL first: a repeatable preview.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only its best
    ``n`` rows, so there is no full sort and no large shuffle.
    """
    return plays.orderBy(*[F.col(c).asc_nulls_first() for c in PLAY_COLUMNS]).limit(n)


def limit_rows(plays: DataFrame, n: int = 50) -> DataFrame:
    """A cheap look: at most ``n`` rows in no particular order; stops reading early."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return plays.select(*PLAY_COLUMNS).limit(n)


def summary_columns(
    team: str = DEFAULT_TEAM,
    direction: str = DEFAULT_DIRECTION,
    formation: str = DEFAULT_FORMATION,
    normalize: bool = False,
    metrics: list[str] | None = None,
) -> list[Column]:
    """Aggregate columns for the chosen season totals, in report order."""
    rules = metric_rules(team, direction, formation, normalize)
    chosen = SUMMARY_COLUMNS if metrics is None else list(metrics)
    unknown = [m for m in chosen if m not in rules]
    if unknown:
        raise ValueError(f"unknown metric(s): {', '.join(unknown)}; known: {', '.join(SUMMARY_COLUMNS)}")
    return [_conditional(rules[m]).alias(m) for m in chosen]


def season_summary(
    plays: DataFrame,
    season: int | None = None,
    team: str = DEFAULT_TEAM,
    metrics: list[str] | None = None,
) -> DataFrame:
    """All six season totals in one row from one pass over the plays."""
    rows = plays if season is None else plays.where(F.col("season_year") == F.lit(season))
    return rows.agg(*summary_columns(team=team, metrics=metrics))


def season_summary_by_season(plays: DataFrame, team: str = DEFAULT_TEAM) -> DataFrame:
    """The six season totals for every season_year (NULL as one group) in one pass."""
    return plays.groupBy("season_year").agg(*summary_columns(team=team))


def season_summary_normalized(
    plays: DataFrame,
    season: int | None = None,
    team: str = DEFAULT_TEAM,
) -> DataFrame:
    """The six totals with team, direction and formation compared after normalising.

    Case, outer spaces and repeated inner spaces no longer hide plays:
    'sf', ' SF' and 'Sf' all count as 'SF'.
    """
    rows = plays if season is None else plays.where(F.col("season_year") == F.lit(season))
    return rows.agg(*summary_columns(team=team, normalize=True))


def raw_season_summary(raw_plays: DataFrame, team: str = DEFAULT_TEAM) -> DataFrame:
    """The six totals straight from the text form, each field converted leniently first."""
    return season_summary(type_plays(raw_plays), team=team)


# Expected-result SQL (DuckDB) over a view named plays, used to test the reports above.
TOTAL_SACKS_SQL = "SELECT count(*) AS total_sacks FROM plays WHERE is_sack = 1"
TOTAL_RUSHING_YARDS_SQL = "SELECT sum(yards)::BIGINT AS total_rushing_yards FROM plays"
TOTAL_PENALTY_YARDS_SQL = "SELECT sum(penalty_yards)::BIGINT AS total_penalty_yards FROM plays"
RUN_PLAYS_RIGHT_GUARD_SQL = (
    "SELECT count(*) AS run_plays_right_guard FROM plays "
    "WHERE is_rush = 1 AND rush_direction = 'RIGHT GUARD'"
)
TOTAL_SHOTGUN_PLAYS_SQL = "SELECT count(*) AS total_shotgun_plays FROM plays WHERE formation = 'SHOTGUN'"
YARDS_PER_RUSH_SQL = (
    "SELECT round(sum(yards) / nullif(count(*), 0), 1) + 0.0 AS ypr FROM plays "
    "WHERE is_rush = 1 AND offense_team = 'SF'"
)
RUSH_ONLY_YARDS_SQL = "SELECT sum(yards)::BIGINT AS rush_only_yards FROM plays WHERE is_rush = 1"
YARDS_PER_RUSH_BY_TEAM_SQL = (
    "SELECT offense_team, round(sum(yards) / count(*), 1) + 0.0 AS ypr FROM plays "
    "WHERE is_rush = 1 GROUP BY offense_team"
)
PREVIEW_PLAYS_SQL = "SELECT * FROM plays ORDER BY ALL NULLS FIRST LIMIT 50"
LIMIT_ROWS_COUNT_SQL = "SELECT count(*) AS n FROM (SELECT * FROM plays LIMIT 50) t"

_SUMMARY_SELECT = """
  count(*) FILTER (WHERE is_sack = 1) AS total_sacks,
  sum(yards)::BIGINT AS total_rushing_yards,
  sum(penalty_yards)::BIGINT AS total_penalty_yards,
  count(*) FILTER (WHERE is_rush = 1 AND {rd} = 'RIGHT GUARD') AS run_plays_right_guard,
  count(*) FILTER (WHERE {fm} = 'SHOTGUN') AS total_shotgun_plays,
  round(sum(yards) FILTER (WHERE is_rush = 1 AND {ot} = 'SF')
        / nullif(count(*) FILTER (WHERE is_rush = 1 AND {ot} = 'SF'), 0), 1) + 0.0 AS ypr
"""
_EXACT = _SUMMARY_SELECT.format(rd="rush_direction", fm="formation", ot="offense_team")
_NORMALIZED = _SUMMARY_SELECT.format(
    rd="upper(trim(regexp_replace(rush_direction, '\\s+', ' ', 'g')))",
    fm="upper(trim(regexp_replace(formation, '\\s+', ' ', 'g')))",
    ot="upper(trim(regexp_replace(offense_team, '\\s+', ' ', 'g')))",
)
SEASON_SUMMARY_SQL = f"SELECT {_EXACT} FROM plays"
SEASON_SUMMARY_BY_SEASON_SQL = f"SELECT season_year, {_EXACT} FROM plays GROUP BY season_year"
SEASON_SUMMARY_NORMALIZED_SQL = f"SELECT {_NORMALIZED} FROM plays"
RAW_SEASON_SUMMARY_SQL = f"WITH plays AS ({LENIENT_CAST_SQL}) SELECT {_EXACT} FROM plays"

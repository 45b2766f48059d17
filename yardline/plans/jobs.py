"""Ready-to-run jobs over a folder of play tables.

Each job takes a session and the folder holding the Parquet tables, reads
what it needs lazily and returns the report as a DataFrame. Further named
arguments, such as ``team`` or ``season``, go to the report. Nothing is
collected: the caller decides whether to show, write or collect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.operators import breakdowns, intervals, players, quality, rankings, ratings, reports, sketches, team_codes, trends
from yardline.plans import deliveries, menu
from yardline.sources import play_files
from yardline.sources.tables import read_play_csv_lines, read_plays, read_raw_plays, read_teams


def total_sacks(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.total_sacks(read_plays(spark, folder), **parameters)


def total_rushing_yards(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.total_rushing_yards(read_plays(spark, folder), **parameters)


def total_penalty_yards(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.total_penalty_yards(read_plays(spark, folder), **parameters)


def run_plays_right_guard(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.run_plays_right_guard(read_plays(spark, folder), **parameters)


def total_shotgun_plays(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.total_shotgun_plays(read_plays(spark, folder), **parameters)


def yards_per_rush(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.yards_per_rush(read_plays(spark, folder), **parameters)


def rush_only_yards(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.rush_only_yards(read_plays(spark, folder), **parameters)


def yards_per_rush_by_team(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.yards_per_rush_by_team(read_plays(spark, folder), **parameters)


def preview_plays(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.preview_plays(read_plays(spark, folder), **parameters)


def limit_rows(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.limit_rows(read_plays(spark, folder), **parameters)


def season_summary(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.season_summary(read_plays(spark, folder), **parameters)


def season_summary_by_season(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.season_summary_by_season(read_plays(spark, folder), **parameters)


def season_summary_normalized(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.season_summary_normalized(read_plays(spark, folder), **parameters)


def raw_season_summary(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return reports.raw_season_summary(read_raw_plays(spark, folder), **parameters)


def report_by_choice(spark: SparkSession, folder: str, choice: str = "1") -> DataFrame:
    return menu.report_by_choice(read_plays(spark, folder), choice)


def rush_direction_breakdown(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.rush_direction_breakdown(read_plays(spark, folder), **parameters)


def ypr_by_team_and_direction(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.ypr_by_team_and_direction(read_plays(spark, folder), **parameters)


def rush_yards_distribution(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.rush_yards_distribution(read_plays(spark, folder), **parameters)


def formation_usage(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.formation_usage(read_plays(spark, folder), **parameters)


def right_guard_runs_by_team(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.right_guard_runs_by_team(read_plays(spark, folder), **parameters)


def shotgun_plays_by_team(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.shotgun_plays_by_team(read_plays(spark, folder), **parameters)


def sacks_by_team(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.sacks_by_team(read_plays(spark, folder), **parameters)


def penalty_yards_by_team(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.penalty_yards_by_team(read_plays(spark, folder), **parameters)


def game_team_totals(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.game_team_totals(read_plays(spark, folder), **parameters)


def team_season_summary(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.team_season_summary(read_plays(spark, folder), **parameters)


def daily_league_totals(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.daily_league_totals(read_plays(spark, folder), **parameters)


def summary_rollup(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.summary_rollup(read_plays(spark, folder), **parameters)


def distinct_games(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.distinct_games(read_plays(spark, folder), **parameters)


def conference_rush_summary(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.conference_rush_summary(read_plays(spark, folder), read_teams(spark, folder), **parameters)


def duplicate_plays(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return quality.duplicate_plays(read_plays(spark, folder), **parameters)


def penalty_flag_mismatch(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return quality.penalty_flag_mismatch(read_plays(spark, folder), **parameters)


def season_mismatch(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return quality.season_mismatch(read_plays(spark, folder), **parameters)


def unknown_team_codes(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return quality.unknown_team_codes(read_plays(spark, folder), read_teams(spark, folder), **parameters)


def raw_field_profile(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return quality.raw_field_profile(read_raw_plays(spark, folder), **parameters)


def team_ypr_rank(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return rankings.team_ypr_rank(read_plays(spark, folder), **parameters)


def season_over_season_ypr(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return rankings.season_over_season_ypr(read_plays(spark, folder), **parameters)


def cumulative_team_rush_yards(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return rankings.cumulative_team_rush_yards(read_plays(spark, folder), **parameters)


def top_rushing_games(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return rankings.top_rushing_games(read_plays(spark, folder), **parameters)


def approx_distinct_games(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return sketches.approx_distinct_games(read_plays(spark, folder), **parameters)


def approx_rush_yards_quantiles(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return sketches.approx_rush_yards_quantiles(read_plays(spark, folder), **parameters)


def approx_top_offenses(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return sketches.approx_top_offenses(read_plays(spark, folder), **parameters)


def opponent_adjusted_ypr(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return ratings.opponent_adjusted_ypr(read_plays(spark, folder), **parameters)


def rush_yards_forecast(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return ratings.rush_yards_forecast(read_plays(spark, folder), **parameters)


def lenient_cast(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return play_files.lenient_cast(read_raw_plays(spark, folder), **parameters)


def csv_scan(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return play_files.scan_play_csv_lines(read_play_csv_lines(spark, folder), **parameters)


def file_manifest(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return deliveries.file_manifest(read_play_csv_lines(spark, folder), **parameters)


def late_files(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return deliveries.late_files(read_play_csv_lines(spark, folder), **parameters)


def player_rushing_totals(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return breakdowns.player_rushing_totals(read_plays(spark, folder), **parameters)


def play_call_forecast(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return ratings.play_call_forecast(read_plays(spark, folder), **parameters)


def table_file_reconciliation(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return deliveries.table_file_reconciliation(read_plays(spark, folder), read_play_csv_lines(spark, folder), **parameters)


def delivery_changes(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return deliveries.delivery_changes(read_play_csv_lines(spark, folder), **parameters)


def weekly_totals_history(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return deliveries.weekly_totals_history(read_play_csv_lines(spark, folder), **parameters)


def player_stat_lines(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return players.player_stat_lines(read_plays(spark, folder), **parameters)


def penalties_by_infraction(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return players.penalties_by_infraction(read_plays(spark, folder), **parameters)


def ypr_intervals(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return intervals.ypr_intervals(read_plays(spark, folder), **parameters)


def ypr_change_points(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return trends.ypr_change_points(read_plays(spark, folder), **parameters)


def team_code_repair(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return team_codes.team_code_repair(read_plays(spark, folder), read_teams(spark, folder), **parameters)

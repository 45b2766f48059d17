"""Empty input, missing values and order independence of the season reports."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from yardline.operators import breakdowns, quality, reports
from yardline.schema import SCHEMA
from yardline.sources.tables import read_plays


def _plays(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _play(**values):
    base = dict.fromkeys(SCHEMA.names)
    base.update(values)
    return Row(**base)


def test_empty_input(spark):
    plays = _plays(spark, [])
    summary = reports.season_summary(plays).first().asDict()
    assert summary == {"total_sacks": 0, "total_rushing_yards": None, "total_penalty_yards": None,
                       "run_plays_right_guard": 0, "total_shotgun_plays": 0, "ypr": None}
    assert reports.total_sacks(plays).first()[0] == 0
    assert reports.yards_per_rush(plays).collect() == [Row(ypr=None)]
    assert reports.preview_plays(plays).count() == 0
    assert breakdowns.formation_usage(plays).count() == 0
    kinds = {r["kind"]: (r["plays"], r["penalty_yards"]) for r in quality.penalty_flag_mismatch(plays).collect()}
    assert kinds == {"yards_without_flag": (0, 0), "flag_without_yards": (0, 0)}


def test_runs_with_missing_yards_count_in_divisor(spark):
    # Made-up runs: two with yards, one without.
    plays = _plays(spark, [_play(offense_team="SF", is_rush=1, yards=5),
                           _play(offense_team="SF", is_rush=1, yards=4),
                           _play(offense_team="SF", is_rush=1, yards=None)])
    assert reports.yards_per_rush(plays).first()[0] == 3.0


def test_all_yards_missing_gives_null(spark):
    plays = _plays(spark, [_play(offense_team="SF", is_rush=1, yards=None)])
    assert reports.yards_per_rush(plays).first()[0] is None


def test_flags_match_only_one(spark):
    plays = _plays(spark, [_play(is_sack=1), _play(is_sack=2), _play(is_sack=None), _play(is_sack=0)])
    assert reports.total_sacks(plays).first()[0] == 1


def test_normalized_summary_matches_case_and_spacing(spark):
    plays = _plays(spark, [_play(offense_team=" sf", is_rush=1, yards=4, rush_direction="Right  Guard",
                                 formation="shotgun "),
                           _play(offense_team="SF", is_rush=1, yards=5, rush_direction="RT GUARD",
                                 formation="SHOT GUN")])
    exact = reports.season_summary(plays).first()
    loose = reports.season_summary_normalized(plays).first()
    assert (exact["run_plays_right_guard"], exact["total_shotgun_plays"], exact["ypr"]) == (0, 0, 5.0)
    assert (loose["run_plays_right_guard"], loose["total_shotgun_plays"], loose["ypr"]) == (1, 1, 4.5)


def test_results_do_not_depend_on_partitioning(spark, small):
    plays = read_plays(spark, small)
    shuffled = plays.repartition(7)
    assert reports.season_summary(plays).collect() == reports.season_summary(shuffled).collect()
    a = sorted(breakdowns.team_season_summary(plays).collect(), key=repr)
    b = sorted(breakdowns.team_season_summary(shuffled).collect(), key=repr)
    assert a == b


def test_summary_equals_single_reports(spark, small):
    plays = read_plays(spark, small)
    summary = reports.season_summary(plays).first().asDict()
    singles = {
        "total_sacks": reports.total_sacks(plays), "total_rushing_yards": reports.total_rushing_yards(plays),
        "total_penalty_yards": reports.total_penalty_yards(plays),
        "run_plays_right_guard": reports.run_plays_right_guard(plays),
        "total_shotgun_plays": reports.total_shotgun_plays(plays), "ypr": reports.yards_per_rush(plays),
    }
    assert summary == {k: v.first()[0] for k, v in singles.items()}
    by_team = {r["offense_team"]: r["ypr"] for r in reports.yards_per_rush_by_team(plays).collect()}
    assert by_team["SF"] == summary["ypr"]


def test_unknown_metric_raises(spark, small):
    with pytest.raises(ValueError):
        reports.season_summary(read_plays(spark, small), metrics=["touchdowns"])

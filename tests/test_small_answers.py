"""Breakdowns, rankings and audits over a few made-up plays, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from yardline.operators import breakdowns, quality, rankings
from yardline.schema import SCHEMA

WEEK_1, WEEK_2, NEXT_YEAR = dt.date(2021, 9, 12), dt.date(2021, 9, 19), dt.date(2022, 9, 11)
_SF_DET = {"game_id": 1, "game_date": WEEK_1, "season_year": 2021, "offense_team": "SF", "defense_team": "DET"}
_KC_SF = {"game_id": 2, "game_date": WEEK_2, "season_year": 2021, "offense_team": "KC", "defense_team": "SF"}
_SF_KC = {"game_id": 3, "game_date": NEXT_YEAR, "season_year": 2022, "offense_team": "SF", "defense_team": "KC"}
_RIGHT, _LEFT = ({"is_rush": 1, "rush_direction": d} for d in ("RIGHT GUARD", "LEFT END"))
PLAYS = [
    _SF_DET | _RIGHT | {"yards": 7, "formation": "SHOTGUN"},
    _SF_DET | _RIGHT | {"yards": 2},
    _SF_DET | {"yards": -8, "formation": "SHOTGUN", "is_sack": 1, "is_penalty": 1, "penalty_yards": 10},
    _KC_SF | _LEFT | {"yards": 3},
    _KC_SF | _LEFT | {"yards": 3},
    _SF_KC | _LEFT,
    _SF_KC | _LEFT | {"yards": 5, "penalty_yards": 5},
]
ANSWERS = {
    # Four runs to the left end, one without yards: 11 / 4 = 2.75.
    breakdowns.rush_direction_breakdown: [("RIGHT GUARD", 2, 9, 4.5), ("LEFT END", 4, 11, 2.8)],
    breakdowns.ypr_by_team_and_direction: [
        ("SF", "RIGHT GUARD", 2, 9, 4.5), ("KC", "LEFT END", 2, 6, 3.0), ("SF", "LEFT END", 2, 5, 2.5),
    ],
    breakdowns.rush_yards_distribution: [("SF", 7, 1), ("SF", 2, 1), ("SF", 5, 1), ("SF", None, 1), ("KC", 3, 2)],
    breakdowns.right_guard_runs_by_team: [("SF", 4, 2), ("KC", 2, 0)],
    breakdowns.shotgun_plays_by_team: [("SF", 5, 2, 0.4), ("KC", 2, 0, 0.0)],
    breakdowns.sacks_by_team: [("SF", 1, 0), ("DET", 0, 1)],
    breakdowns.penalty_yards_by_team: [("SF", 1, 15, 5), ("KC", 0, None, 0)],
    breakdowns.daily_league_totals: [(WEEK_1, 1, 3, 1, 1, 2), (WEEK_2, 1, 2, 6, 0, 2), (NEXT_YEAR, 1, 2, 5, 0, 2)],
    rankings.team_ypr_rank: [(2021, "SF", 4.5, 1), (2021, "KC", 3.0, 2), (2022, "SF", 2.5, 1)],
    rankings.season_over_season_ypr: [
        ("SF", 2021, 4.5, None, None), ("KC", 2021, 3.0, None, None), ("SF", 2022, 2.5, 4.5, -2.0),
    ],
    rankings.cumulative_team_rush_yards: [
        ("SF", 2021, WEEK_1, 9, 9), ("KC", 2021, WEEK_2, 6, 6), ("SF", 2022, NEXT_YEAR, 5, 5),
    ],
    rankings.top_rushing_games: [(1, 1, "SF", 9, 2), (2, 2, "KC", 6, 2), (3, 3, "SF", 5, 2)],
    quality.season_mismatch: [],
}


@pytest.fixture(scope="module")
def plays(spark):
    return spark.createDataFrame([tuple(play.get(f.name) for f in SCHEMA) for play in PLAYS], SCHEMA)


@pytest.mark.parametrize("report", ANSWERS, ids=lambda report: report.__name__)
def test_report(plays, report):
    assert sorted(map(tuple, report(plays).collect()), key=repr) == sorted(ANSWERS[report], key=repr)


def test_repeated_plays(plays):
    assert [(r.offense_team, r.yards, r.copies) for r in quality.duplicate_plays(plays).collect()] == [("KC", 3, 2)]


def test_running_total_goes_day_by_day(spark):
    days = [(WEEK_2, 4), (WEEK_1, 3), (WEEK_1, 2)]
    rows = [_SF_DET | _RIGHT | {"game_date": day, "yards": yards} for day, yards in days]
    plays = spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMA) for row in rows], SCHEMA)
    totals = rankings.cumulative_team_rush_yards(plays).orderBy("game_date").collect()
    assert [(r.day_rush_yards, r.season_rush_yards) for r in totals] == [(5, 5), (4, 9)]

"""Repairs, intervals, player credits and delivery histories on made-up plays and files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from tests.helpers import bag
from tests.test_curated_plays import LINES, _delivery, _plays
from yardline.operators.intervals import ypr_intervals
from yardline.operators.players import penalties_by_infraction, player_stat_lines
from yardline.operators.repair import changed_values, repair_plays, with_repairs
from yardline.plans.repair import repair_play_table
from yardline.schema import HEADER_LINE
from yardline.sources.play_files import scan_play_csv_lines


@pytest.fixture
def teams(spark):
    return spark.createDataFrame([("DET",), ("KC",), ("SF",)], "team_code string")


def _game(offense, defense, day="2021-09-12", **more):
    return {"game_id": 7, "offense_team": offense, "defense_team": defense, "game_date": dt.date.fromisoformat(day), **more}


def test_plays_are_repaired_from_their_game(spark, teams):
    plays = _plays(
        spark,
        *[_game("SF", "DET"), _game("DET", "SF")] * 2,
        _game("SF", "KC", "2022-01-09", season_year=2022),
        _game(None, "DET", description="RUN FOR -3 YARDS, NOT FOR 5 YARDS"),
        _game("KC", "XX", yards=4, description="RUN FOR 9 YARDS"),
        _game("SF", "SF"),
        {"game_id": None, "offense_team": "KC", "game_date": dt.date(2022, 2, 1), "season_year": 2022},
        {"game_id": 8, "offense_team": "KC", "defense_team": "kc", "season_year": 1999, "description": "FOR 1234 YARDS"},
    )
    repaired = repair_plays(plays, teams)
    got = Counter((r.game_id, str(r.game_date), r.season_year, r.offense_team, r.defense_team, r.yards) for r in repaired.collect())
    day = (7, "2021-09-12", 2021)
    assert got == {
        (*day, "SF", "DET", None): 3, (*day, "DET", "SF", None): 2, (*day, "SF", "DET", -3): 1, (*day, "KC", "XX", 4): 1,
        (*day, "SF", "SF", None): 1, (None, "2022-02-01", 2021, "KC", None, None): 1, (8, "None", 1999, "KC", "kc", None): 1,
    }
    assert bag(repair_plays(repaired, teams).collect()) == bag(repaired.collect())
    changes = {tuple(r) for r in changed_values(with_repairs(plays, teams)).where("column_name <> 'season_year'").collect()}
    assert changes == {
        (7, "game_date", "2022-01-09", "2021-09-12", 1), (7, "defense_team", "KC", "DET", 1),
        (7, "offense_team", None, "SF", 1), (7, "yards", None, "-3", 1),
    }


def test_repaired_table_is_written_beside_the_plays(spark, teams, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS repair_test LOCATION '{scratch}/repair-test'")
    plays = _plays(spark, _game("SF", "DET"), _game("SF", "DET"), _game("SF", None, season_year=2021))
    for _ in range(2):
        repaired = repair_play_table(spark, plays, teams, "repaired", "changes", "repair_test")
        assert [r.defense_team for r in repaired.collect()] == ["DET"] * 3
        rows = spark.table("repair_test.changes").orderBy("column_name").collect()
        assert list(map(tuple, rows)) == [(7, "defense_team", None, "DET", 1), (7, "season_year", None, "2021", 2)]


def test_intervals_match_drawing_games_again(spark):
    rng = np.random.default_rng(5)
    games = {"SF": 40, "KC": 15, "DET": 14}
    yards = {team: [rng.normal(4 + rng.normal(0, 1.5), 3, rng.integers(5, 40)).round() for _ in range(n)] for team, n in games.items()}
    rows = [
        {"game_id": i, "offense_team": team, "is_rush": 1, "yards": None if y == 0 else int(y)}
        for team, found in yards.items() for i, game in enumerate(found) for y in game
    ]
    others = [{"game_id": 1, "offense_team": "SF", "yards": 90}, {"offense_team": "SF", "is_rush": 1, "yards": 90}]
    plays = _plays(spark, *rows, *others)
    got = {r.offense_team: r for r in ypr_intervals(plays).collect()}
    assert {team: r.games for team, r in got.items()} == games and got["DET"].lower is got["DET"].upper is None
    for team in ("SF", "KC"):
        runs = np.array([len(g) for g in yards[team]])
        gained = np.array([g.sum() for g in yards[team]])
        drawn = rng.integers(0, len(runs), (200_000, len(runs)))
        exact = np.quantile(gained[drawn].sum(1) / runs[drawn].sum(1), [0.025, 0.975])
        assert got[team].ypr == pytest.approx(gained.sum() / runs.sum())
        assert [got[team].lower, got[team].upper] == pytest.approx(exact, abs=0.1 * (exact[1] - exact[0]))
    assert bag(ypr_intervals(plays.repartition(7, "yards")).collect()) == bag(got.values())


def test_players_are_credited_in_every_role(spark):
    season = {"season_year": 2021, "offense_team": "SF", "defense_team": "KC"}
    plays = _plays(
        spark,
        season | {"is_rush": 1, "yards": 4, "description": "(9:01) 1-A.Run TO 5 (7-T.Éclair; 8-T.Two, 7-T.Éclair)"},
        season | {"is_pass": 1, "yards": 9, "description": "2-P.Pass INTO 3-N.Not TO 4-C.Catch TO 9-N.Not (7-T.Éclair)."},
        season | {"is_sack": 1, "yards": None, "description": "2-P.Pass SACKED"},
        season | {"is_rush": 1, "description": None},
        season | {"is_rush": 2, "description": "1-A.Run (8-T.Two)"},
    )
    got = {r.player: (r.team, *tuple(r)[3:]) for r in player_stat_lines(plays).collect()}
    assert got == {
        "1-A.Run": ("SF", 1, 4, 0, 0, 0, 0, 0, 0), "2-P.Pass": ("SF", 0, 0, 1, 9, 0, 0, 1, 0),
        "4-C.Catch": ("SF", 0, 0, 0, 0, 1, 9, 0, 0), "7-T.Éclair": ("KC", 0, 0, 0, 0, 0, 0, 0, 2),
        "8-T.Two": ("KC", 0, 0, 0, 0, 0, 0, 0, 1),
    }


def test_every_penalty_of_a_play_counts(spark):
    text = 'X. PENALTY ON 3-O.Zu, "HOLDING" , 5 YARDS. PENALTY ON 3-O.Zu, HOLDING, 10 YARDS, PENALTY ON SF, CLIPPING, 5 YARDS'
    plays = _plays(spark, {"season_year": 2021, "description": text}, {"description": None})
    assert [tuple(r) for r in penalties_by_infraction(plays).collect()] == [(2021, "HOLDING", "3-O.Zu", 2, 15)]


RUN, LATER, OTHER = "7,2021-09-12,SF,KC,RUN,2021,4,,1", "7,9/20/2021,SF,KC,RUN,2021,4,,1", "7,2021-09-12,SF,KC,PASS,2021,,,0"


@pytest.fixture
def deliveries(spark):
    return spark.createDataFrame(
        [
            *_delivery("a.csv", 1, HEADER_LINE, RUN, RUN, OTHER), *_delivery("a.csv", 1, HEADER_LINE),
            *_delivery("a.csv", 3, RUN, '7,2021-09-12,"SF",KC,RUN,2021,4,,1\r', OTHER),
            *_delivery("a.csv", 5, RUN, LATER), *_delivery("b.csv", 5, OTHER), *_delivery("b.csv", 9, HEADER_LINE),
        ],
        LINES,
    )

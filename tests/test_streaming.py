"""Streaming jobs over landing files: each file once, restarts, redeliveries and late files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tests.helpers import bag
from yardline.operators import breakdowns, reports
from yardline.sources.play_files import parse_play_lines
from yardline.streaming import jobs
from yardline.streaming.files import play_file_stream
from yardline.streaming.totals import KeyedTable, KeyedTotals

HEADER = ("GameId,GameDate,OffenseTeam,DefenseTeam,Description,SeasonYear,Yards,Formation,IsRush,IsPass,"
          "IsSack,IsPenalty,RushDirection,PenaltyYards")

# Made-up deliveries: (arrival seconds, folder, file name, lines).
GAME_A = [HEADER, "1,2021-09-12,SF,DET,RUN,2021,7,SHOTGUN,1,0,0,0,RIGHT GUARD,0",
          "1,2021-09-12,SF,DET,RUN,2021,7,SHOTGUN,1,0,0,0,RIGHT GUARD,0", "",
          '1,2021-09-12,DET,SF,"SACK, LOSS",2021,-8,SHOTGUN,0,0,1,0,,0']
GAME_B = ["2,2021-09-19,KC,SF,RUN,2021,3,UNDER CENTER,1,0,0,0,LEFT END,0",
          "2,2021-09-19,SF,KC,RUN,2021,,UNDER CENTER,1,0,0,1,CENTER,10"]
GAME_C = ["﻿" + HEADER, "3,2021-09-26,SF,GB,RUN,2021,5,SHOTGUN,1,0,0,0,RIGHT GUARD,0"]
WAVE_1 = [(1_632_000_000, "d1", "game_a.csv", GAME_A), (1_632_100_000, "d2", "game_b.csv", GAME_B)]
# A redelivery of game A with other content, and a file landing months after its game.
WAVE_2 = [(1_632_200_000, "d3", "game_a.csv", GAME_A[:2]), (1_642_000_000, "d4", "game_c.csv", GAME_C)]


def _land(landing, deliveries):
    for seconds, folder, name, lines in deliveries:
        path = os.path.join(landing, folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\r\n".join(lines) + "\r\n")
        os.utime(path, (seconds, seconds))


def _expected_plays(spark):
    lines = [line for _, _, _, ls in (WAVE_1[0], WAVE_1[1], WAVE_2[1]) for line in ls]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return parse_play_lines(df.where(~df.line.contains("GameId")))


def _run_twice(spark, tmp_path, start):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(landing, WAVE_1)
    start(play_file_stream(spark, landing, max_files_per_trigger=1), state).awaitTermination()
    _land(landing, WAVE_2)
    start(play_file_stream(spark, landing, max_files_per_trigger=1), state).awaitTermination()
    start(play_file_stream(spark, landing), state).awaitTermination()
    return state


def test_incremental_load_each_file_once(spark, tmp_path):
    state = _run_twice(spark, tmp_path, jobs.incremental_file_load)
    got = jobs.loaded_plays(spark, state)
    assert got.count() == 6
    assert bag(got.collect()) == bag(_expected_plays(spark).collect())


def test_streaming_season_summary(spark, tmp_path):
    state = _run_twice(spark, tmp_path, jobs.streaming_season_summary)
    got = jobs.season_summary_from_state(spark, state).collect()
    assert bag(got) == bag(reports.season_summary(_expected_plays(spark)).collect())
    assert got[0]["ypr"] == 4.8  # (7 + 7 + 5) / 4 runs, one without yards


def test_game_totals_upsert(spark, tmp_path):
    state = _run_twice(spark, tmp_path, jobs.stream_game_totals_upsert)
    got = jobs.game_totals_from_state(spark, state)
    expected = breakdowns.game_team_totals(_expected_plays(spark))
    assert bag(got.collect()) == bag(expected.collect())


def test_weekly_totals_count_late_files(spark, tmp_path):
    state = _run_twice(spark, tmp_path, jobs.weekly_totals_stream)
    got = {(str(r["week_start"]), r["offense_team"]): (r["plays"], r["rush_attempts"], r["rush_yards"])
           for r in jobs.weekly_totals_from_state(spark, state).collect()}
    assert got == {
        ("2021-09-06", "SF"): (2, 2, 14), ("2021-09-06", "DET"): (1, 0, None),
        ("2021-09-13", "KC"): (1, 1, 3), ("2021-09-13", "SF"): (1, 1, None),
        ("2021-09-20", "SF"): (1, 1, 5),
    }


def _part(number, *yards):
    """A part of a made-up delivery: one run of game 7 for each number of yards."""
    lines = [f"20210912000007,2021-09-12,SF,DET,RUN,2021,{y},SHOTGUN,1,0,0,0,,0" for y in yards]
    return f"part-{number}.txt", [HEADER, *lines] if number == 0 else lines


def _deliver(landing, landed_at, name, *parts):
    folder = f"landed_at_ms={landed_at}/file_name={name}"
    _land(landing, [(landed_at // 1000 + i, folder, part, lines) for i, (part, lines) in enumerate(parts)])


def test_parts_of_a_delivery_in_later_batches(spark, tmp_path):
    landing, first = str(tmp_path / "landing"), 1_632_000_000_000
    expected = [{"SF": 1 + 2 + 3}, {"SF": 1 + 2 + 3 + 4}, {"SF": 1 + 2 + 3 + 4}]
    deliveries = [
        [(first, [_part(0, 1), _part(1, 2, 3)])],
        [(first, [_part(2, 4)]), (first + 10**9, [_part(0, 50)])],
        [(first + 2 * 10**9, [_part(0, 1), _part(1, 2, 3), _part(2, 4)])],
    ]
    for batch, yards in zip(deliveries, expected, strict=True):
        for landed_at, parts in batch:
            _deliver(landing, landed_at, "week%2F1.csv", *parts)
        jobs.stream_game_totals_upsert(play_file_stream(spark, landing), str(tmp_path / "totals")).awaitTermination()
        jobs.incremental_file_load(play_file_stream(spark, landing), str(tmp_path / "plays")).awaitTermination()
        got = jobs.game_totals_from_state(spark, str(tmp_path / "totals")).collect()
        assert {r.offense_team: r.total_yards for r in got} == yards
        assert jobs.loaded_plays(spark, str(tmp_path / "plays")).groupBy().sum("yards").first()[0] == yards["SF"]


def test_whole_paths_tell_files_of_one_name_apart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, [(1_632_000_000, "week1", "plays.csv", GAME_A), (1_632_000_001, "week2", "plays.csv", GAME_B)])
    for whole_path, count in ((False, 3), (True, 5)):
        state = str(tmp_path / f"state-{whole_path}")
        jobs.incremental_file_load(play_file_stream(spark, landing, whole_path=whole_path), state).awaitTermination()
        assert jobs.loaded_plays(spark, state).count() == count


def test_lines_are_not_shuffled_to_find_those_that_count(spark, tmp_path):
    _land(str(tmp_path / "landing"), WAVE_1)
    plans = []

    def note(plays, _):
        plans.append(plays._jdf.queryExecution().executedPlan().toString())

    jobs._run(play_file_stream(spark, str(tmp_path / "landing")), str(tmp_path / "state"), note, None).awaitTermination()
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0].split("InMemoryRelation")[0]


def test_lines_without_a_name_or_time_give_no_plays(spark, tmp_path):
    rows = [("a.csv", 1, GAME_B[0]), ("a.csv", 1, GAME_B[0]), ("a.csv", None, GAME_B[0]), ("b.csv", None, GAME_B[1]), (None, 1, GAME_B[1])]
    lines = spark.createDataFrame(rows, "file_name string, landed_at int, line string")
    lines.withColumn("landed_at", lines.landed_at.cast("timestamp")).write.parquet(str(tmp_path / "landing"))
    for _ in range(2):
        stream = spark.readStream.schema("file_name string, landed_at timestamp, line string").parquet(str(tmp_path / "landing"))
        jobs.stream_game_totals_upsert(stream, str(tmp_path / "state")).awaitTermination()
        got = jobs.game_totals_from_state(spark, str(tmp_path / "state")).collect()
        assert [(r.game_id, r.offense_team, r.plays) for r in got] == [(2, "KC", 2)]


TEAM = T.StructType([T.StructField("team", T.StringType())])


def _totals(spark, path):
    return KeyedTotals(spark, str(path), TEAM, ["plays"], buckets=2)


def _partials(spark, **plays):
    """Made-up totals that a batch adds; the name none stands for NULL."""
    return spark.createDataFrame([(None if k == "none" else k, v) for k, v in plays.items()], "team string, plays long")


def test_replayed_batch_is_applied_once(spark, tmp_path):
    totals = _totals(spark, tmp_path / "totals")
    assert totals.read().count() == 0
    for batch_id, plays in ((0, {"SF": 2, "none": 1}), (0, {"SF": 2, "none": 1}), (1, {"SF": 3, "KC": 1}), (2, {})):
        totals.merge(_partials(spark, **plays), batch_id)
    rows = totals.read().collect()
    assert sorted(map(tuple, rows), key=repr) == [("KC", 1), ("SF", 5), (None, 1)]


@pytest.mark.parametrize("step", ["before the rows", "before the record", "after the record"])
def test_a_batch_stopped_at_any_step_is_applied_whole_and_once(spark, tmp_path, monkeypatch, step):
    _totals(spark, tmp_path / "totals").merge(_partials(spark, SF=2, KC=1), 0)
    publish, read_rows = KeyedTable._publish, KeyedTable._rows

    def stop(*args):
        if step == "after the record":
            publish(*args)
        raise InterruptedError(step)

    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "_rows" if step == "before the rows" else "_publish", stop)
        with pytest.raises(InterruptedError):
            _totals(spark, tmp_path / "totals").merge(_partials(spark, SF=3, GB=4), 1)
    assert KeyedTable._rows is read_rows
    expected = {"SF": 5, "KC": 1, "GB": 4} if step == "after the record" else {"SF": 2, "KC": 1}
    assert sorted(map(tuple, _totals(spark, tmp_path / "totals").read().collect())) == sorted(expected.items())
    _totals(spark, tmp_path / "totals").merge(_partials(spark, SF=3, GB=4), 1)
    rows = sorted(map(tuple, _totals(spark, tmp_path / "totals").read().collect()))
    assert rows == [("GB", 4), ("KC", 1), ("SF", 5)]


def test_replaced_rows_are_removed_after_some_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("yardline.streaming.totals.KEPT_BATCHES", 2)
    totals = _totals(spark, tmp_path / "totals")
    for batch_id in range(6):
        totals.merge(_partials(spark, SF=1), batch_id)
    assert totals.read().collect() == [("SF", 6)]
    stored = [folder for folder, _, files in os.walk(tmp_path / "totals" / "rows") if any(f.endswith("parquet") for f in files)]
    assert len(stored) == 3 and len(os.listdir(tmp_path / "totals" / "records")) == 3

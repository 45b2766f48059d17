"""The curated play table, date formats, and the checks and forecasts built on plays."""

from __future__ import annotations

import datetime as dt

import pytest

from yardline.functions.casts import lenient_date
from yardline.operators.breakdowns import player_rushing_totals
from yardline.operators.ratings import play_call_forecast
from yardline.schema import HEADER_LINE, SCHEMA
from yardline.sources.play_files import read_play_files
from yardline.streaming.curated import curated_play_table, curated_plays

LINES = "file_name string, landed_at timestamp, line_number long, line string"


def _plays(spark, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMA) for row in rows], SCHEMA)


def _delivery(name, day, *lines):
    return [(name, dt.datetime(2022, 1, day), i, line) for i, line in enumerate(lines, 1)]


def test_date_formats(spark):
    texts = ["2021-10-03", "10/3/2021", "2021/10/03", "2/30/2021", "10/3/2021 ", "TBD", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    day = dt.date(2021, 10, 3)
    formats = ("yyyy-MM-dd", "M/d/yyyy", "yyyy/MM/dd")
    assert [r[0] for r in rows.select(lenient_date("t", formats)).collect()] == [day, day, day] + [None] * 5
    assert [r[0] for r in rows.select(lenient_date("t")).collect()] == [day] + [None] * 7
    for wrong in ("yyyy-MM", "yy-MM-dd", "yyyy-MM-dd-d"):
        with pytest.raises(ValueError):
            lenient_date("t", (wrong,))


def test_curated_table_replaces_redelivered_files(spark, tmp_path):
    # Made-up deliveries; game_b.csv is redelivered with nothing but its header.
    first = [
        *_delivery("game_a.csv", 1, HEADER_LINE, "1,1/9/2022, sf ,DET,RUN,2022,7,shot  gun,1,0,0,0,,0", ""),
        *_delivery("game_b.csv", 2, "2,2021-09-19,KC,SF,RUN,2021,3,,1,0,0,0,,0"),
    ]
    second = [
        *_delivery("game_a.csv", 3, "1,TBD, ,DET,RUN,2021,8,,1,0,0,0,,0", "1,2021/10/03,SF,DET,RUN,1,8,,1,0,0,0,,0"),
        *_delivery("game_b.csv", 4, HEADER_LINE),
    ]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def deliver(rows):
        lines = spark.createDataFrame(rows, LINES)
        lines.write.mode("append").parquet(landing)
        curated_play_table(spark.readStream.schema(lines.schema).parquet(landing), state).awaitTermination()
        plays = curated_plays(spark, state).orderBy("file_name", "line_number").collect()
        return [(r.file_name, r.line_number, str(r.game_date), r.season_year, r.offense_team, r.formation) for r in plays]

    assert deliver(first) == [
        ("game_a.csv", 2, "2022-01-09", 2021, "SF", "SHOT GUN"),
        ("game_b.csv", 1, "2021-09-19", 2021, "KC", None),
    ]
    replaced = [("game_a.csv", 1, "None", 2021, None, None), ("game_a.csv", 2, "2021-10-03", 2021, "SF", None)]
    assert deliver(second) == replaced
    # An old delivery that arrives late, and lines listed again, change nothing.
    assert deliver(first[:3] + second[:1]) == replaced


@pytest.mark.parametrize("first", ["", "   ", "﻿" + HEADER_LINE, "1,2021-09-12,SF"])
def test_header_option_drops_exactly_the_first_line(spark, tmp_path, first):
    for name in ("a.csv", "b.csv"):
        lines = [first, f"7,2021-09-12,{name}", "  ", "", f"8,2021-09-12,{name}"]
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = read_play_files(spark, str(tmp_path), header=True).select("game_id", "offense_team").collect()
    expected = [(i, name) for name in ("a.csv", "b.csv") for i in (7, 8)] + [(None, None)] * 2
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_header_option_on_files_read_in_parts(spark, tmp_path):
    (tmp_path / "a.csv").write_text("".join(f"{i},2021-09-12,SF\n" for i in range(5000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        ids = read_play_files(spark, str(tmp_path), header=True).select("game_id")
        assert ids.rdd.getNumPartitions() > 1
        assert sorted(r[0] for r in ids.collect()) == list(range(1, 5000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_runners(spark):
    run = {"season_year": 2021, "offense_team": "SF", "is_rush": 1}
    plays = _plays(
        spark,
        run | {"description": "(7:09) 53-M.D'Reel-Ow TO 48 (3-V.Vezubel).", "yards": 4},
        run | {"description": "53-M.D'Reel-Ow CENTER", "yards": 5},
        run | {"description": "RUN BY 7-É.Čapek", "yards": None},
        run | {"description": "7-e.Low", "yards": -2},
        run | {"description": None, "yards": 1},
        {"description": "9-P.Passer", "is_pass": 1, "yards": 50},
    )
    got = {r.runner: (r.runs, r.yards, r.ypr, r.longest) for r in player_rushing_totals(plays).collect()}
    assert got == {"53-M.D'Reel-Ow": (2, 9, 4.5, 5), "7-É.Čapek": (1, None, None, None), None: (2, -1, -0.5, 1)}


def test_play_call_forecast(spark):
    def calls(year, formation, defense, runs, passes):
        call = {"game_date": dt.date(year, 10, 3), "offense_team": "SF", "defense_team": defense, "formation": formation}
        return [call | {"is_rush": 1}] * runs + [call | {"is_sack": 1, "is_rush": 0}] * passes

    past = calls(2020, "SHOTGUN", "DET", 10, 10) + calls(2020, "SHOTGUN", None, 0, 20) + calls(2020, None, "KC", 10, 0)
    unclear = [{"game_date": dt.date(2021, 10, 3), "is_rush": 1, "is_pass": 1}, {"is_rush": 1}]
    latest = calls(2021, "SHOTGUN", "DET", 1, 2) + calls(2021, None, "GB", 0, 1) + calls(2021, "NEW", "KC", 1, 0)
    latest += calls(2021, "SHOTGUN", None, 1, 0)
    got = play_call_forecast(_plays(spark, *past, *latest, *unclear), prior_plays=20).collect()
    assert {(r.formation, r.defense_team): (r.plays, r.runs, round(r.run_probability, 6)) for r in got} == {
        ("SHOTGUN", "DET"): (3, 1, (10 + 20 * 0.25) / 40),
        ("SHOTGUN", None): (1, 1, 20 * 0.25 / 40),
        (None, "GB"): (1, 0, 1.0),
        ("NEW", "KC"): (1, 1, 0.4),
    }
    for plays in (past, []):
        assert play_call_forecast(_plays(spark, *plays)).count() == 0

"""Late files, mislabelled seasons, empty tables and odd text, with answers worked out by hand.

All plays and files here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import WAVE_1, _land
from yardline.operators import breakdowns, quality, ratings, sketches
from yardline.schema import RAW_SCHEMA, SCHEMA
from yardline.sources import storage
from yardline.sources.play_files import classify_play_lines, parse_play_lines, split_fields
from yardline.streaming import jobs
from yardline.streaming.files import play_file_stream


def plays(spark, rows):
    """Plays from dicts; every other column is NULL."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMA.fields) for row in rows], SCHEMA)


def run(date, yards, team="SF", **more):
    import datetime

    return {"game_date": datetime.date.fromisoformat(date), "yards": yards, "offense_team": team, "is_rush": 1, **more}


@pytest.mark.parametrize(
    ("start", "count"),
    [
        (jobs.incremental_file_load, lambda s, state: jobs.loaded_plays(s, state).count()),
        (jobs.streaming_season_summary, lambda s, state: jobs.season_summary_from_state(s, state).first()["total_shotgun_plays"]),
        (jobs.stream_game_totals_upsert, lambda s, state: jobs.game_totals_from_state(s, state).agg(F.sum("plays")).first()[0]),
        (jobs.weekly_totals_stream, lambda s, state: jobs.weekly_totals_from_state(s, state).agg(F.sum("plays")).first()[0]),
    ],
)
def test_a_file_dated_long_before_the_newest_is_counted(spark, tmp_path, start, count):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    line = "123456789012345678,2021-09-12,SF,DET,RUN,2021,7,SHOTGUN,1,0,0,0,RIGHT GUARD,0"
    _land(landing, WAVE_1)
    start(play_file_stream(spark, landing), state).awaitTermination()
    before = count(spark, state)
    _land(landing, [(1_632_000_000 - 100 * 86_400, "old", "old.csv", [line])])
    start(play_file_stream(spark, landing), state).awaitTermination()
    assert count(spark, state) == before + 1


def test_forecast_uses_the_whole_season_of_the_game_dates(spark):
    rows = [run("2021-12-05", 10, season_year=2021)] * 3 + [run("2022-01-02", 4, season_year=2022)]
    rows += [run("2022-01-02", None, season_year=2022), run("2020-12-01", 99, season_year=2020), run("2021-12-05", 2, team="KC")]
    got = {r.offense_team: r for r in ratings.rush_yards_forecast(plays(spark, rows)).collect()}
    # SF: 28 days before its last day, so 3 runs of 10 count half; the league mean is 36 yards over 5 known runs.
    assert got["SF"].season_year == 2021 and got["SF"].runs == 5 and float(got["SF"].ypr) == 6.8
    assert got["SF"].forecast_ypr == round((15 + 4 + 20 * 36 / 5) / (1.5 + 1 + 20), 1)
    assert got["KC"].forecast_ypr == round((2 + 20 * 36 / 5) / 21, 1)


def test_fixed_rows_are_there_without_plays(spark):
    none = plays(spark, [])
    assert [tuple(r) for r in breakdowns.distinct_games(none).collect()] == [("all", None, 0)]
    assert [tuple(r) for r in breakdowns.summary_rollup(none).collect()] == [("all", None, None, 0, 0, None, 0)]
    profile = quality.raw_field_profile(spark.createDataFrame([], RAW_SCHEMA)).collect()
    assert sorted(r[0] for r in profile) == sorted(RAW_SCHEMA.names) and {tuple(r)[1:] for r in profile} == {(0, 0, 0, 0, 0)}


def test_ratings_of_few_codes(spark):
    assert ratings.opponent_adjusted_ypr(plays(spark, [run("2021-09-12", 5, defense_team="KC")]), season=1999).count() == 0
    one = {r[0]: tuple(r)[1:] for r in ratings.opponent_adjusted_ypr(plays(spark, [run("2021-09-12", 5, defense_team="KC")])).collect()}
    assert one == {"SF": (0.0, None, 5.0), "KC": (None, 0.0, None)}
    rows = [run("2021-09-12", 2, defense_team="KC"), run("2021-09-12", 6, defense_team="GB")]
    two = {r[0]: r for r in ratings.opponent_adjusted_ypr(plays(spark, rows)).collect()}
    assert two["SF"].offense_rating == pytest.approx(0) and two["SF"].adjusted_ypr == pytest.approx(4)
    assert (two["KC"].defense_rating, two["GB"].defense_rating) == (pytest.approx(-2), pytest.approx(2))


# Made-up lines: the text of the fields description and formation, and the number of fields.
HARD_LINES = {
    "1,2021-10-03" + "," * 30_000: (None, None, 15),
    '1,2021-10-03,SF,KC,A \\"B\\" C,2021,7,"SHOT \\"GUN\\""': ('A \\"B\\" C', 'SHOT "GUN"', 8),
    '1,2021-10-03,SF,KC,"NO END, ""2021,7,SHOTGUN': ('"NO END', "SHOTGUN", 8),
    '1,2021-10-03,SF,KC,"A" B,2021,7,"C:\\D"': ('"A" B', "C:\\D", 8),
    '1,2021-10-03,SF,KC,"",2021,7,""""': (None, '"', 8),
    '1,2021-10-03,SF,KC,"' + "x, ''" * 50_000 + '",2021,7,SHOTGUN': ("x, ''" * 50_000, "SHOTGUN", 8),
    '1,2021-10-03,SF,KC,"' + '\\"' * 50_000 + '",2021,7,SHOTGUN': ('"' * 50_000, "SHOTGUN", 8),
}


def test_no_line_is_too_hard_to_parse(spark):
    lines = spark.createDataFrame([(i, x) for i, x in enumerate(HARD_LINES)], "line_number long, line string")
    expected = [tuple(x[:2]) for x in HARD_LINES.values()]
    found = parse_play_lines(lines, keep=["line_number"]).orderBy("line_number").collect()
    assert [(r.description, r.formation) for r in found] == expected
    sizes = lines.orderBy("line_number").select(F.size(split_fields("line"))).collect()
    assert [r[0] for r in sizes] == [x[2] for x in HARD_LINES.values()]
    checked = classify_play_lines(lines).orderBy("line_number").collect()
    assert [(r.description, r.formation) for r in checked] == expected
    assert {r.reason for r in checked} == {"field_count"}


def test_a_stream_takes_lines_with_too_many_fields(spark, tmp_path):
    _land(str(tmp_path / "landing"), [(1_632_000_000, "d1", "game_a.csv", list(HARD_LINES))])
    stream = play_file_stream(spark, str(tmp_path / "landing"))
    jobs.incremental_file_load(stream, str(tmp_path / "state")).awaitTermination()
    assert jobs.loaded_plays(spark, str(tmp_path / "state")).where("game_id = 1").count() == len(HARD_LINES)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_a_second_write_by_season_replaces_the_first(spark, tmp_path, mode):
    path = str(tmp_path / "seasons")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for season in (2020, 2021):
            rows = plays(spark, [{"season_year": season, "yards": k} for k in range(200)]).repartition(16)
            storage.write_plays_by_season(rows, path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert storage.read_plays_by_season(spark, path).groupBy("season_year").count().collect() == [(2021, 200)]
    assert sum(name.endswith(".parquet") for name in os.listdir(f"{path}/season_year=2021")) == 1


def test_a_share_too_small_for_the_sketch_is_refused(spark):
    with pytest.raises(ValueError, match="count exactly"):
        sketches.approx_top_offenses(plays(spark, []), share=1e-5)


def test_export_keeps_line_breaks(spark, tmp_path):
    texts = ["two\nlines", "a\r\nb", "c\rd", ' "q",\n ', "", None, "\n"]
    plays = spark.createDataFrame([tuple(t if f.name == "description" else None for f in SCHEMA) for t in texts], SCHEMA)
    back = storage.export_plays_csv(spark, plays, str(tmp_path / "out"))
    assert sorted((r.description for r in back.collect()), key=repr) == sorted(texts, key=repr)

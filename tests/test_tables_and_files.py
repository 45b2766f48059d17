"""The play table's lifecycle, CSV export and season-partitioned storage."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import Row

from tests.helpers import bag
from yardline.schema import SCHEMA
from yardline.sources import storage
from yardline.sources.tables import read_plays


@pytest.fixture()
def database(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/tests-{name}'")
    return name


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up plays with values that CSV writers often alter.
    day = dt.date(2021, 10, 3)
    rows = [
        Row(20211003000001, day, " SF", "KC ", 'He said "go", then ran; café', 2021, -4, "", 1, 0, 0, 0, None, 0),
        Row(None, None, None, None, None, None, None, None, None, None, None, None, None, None),
        Row(20211003000001, day, " SF", "KC ", 'He said "go", then ran; café', 2021, -4, "", 1, 0, 0, 0, None, 0),
        Row(1, day, "", "", ",", 2021, 0, "SHOTGUN", 0, 1, 0, 0, "  ", 15),
    ]
    plays = spark.createDataFrame(rows, SCHEMA)
    back = storage.export_plays_csv(spark, plays, str(tmp_path / "csv"))
    assert bag(back.collect()) == bag(plays.collect())
    again = storage.export_plays_csv(spark, plays, str(tmp_path / "csv"))
    assert bag(again.collect()) == bag(plays.collect())


def test_write_by_season_reads_one_season(spark, small, tmp_path):
    plays = read_plays(spark, small)
    out = str(tmp_path / "by_season")
    storage.write_plays_by_season(plays, out)
    storage.write_plays_by_season(plays, out)
    assert bag(storage.read_plays_by_season(spark, out).collect()) == bag(plays.collect())
    one = storage.read_plays_by_season(spark, out, 2020)
    assert bag(one.collect()) == bag(plays.where("season_year = 2020").collect())
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season_year" in plan

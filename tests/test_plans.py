"""Physical plans: one scan, pushed filters, pruned columns and no Python evaluation."""

from __future__ import annotations

from yardline.functions.casts import lenient_date, lenient_integer
from yardline.operators import breakdowns, reports
from yardline.sources.tables import read_plays


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_yards_per_rush_pushes_filters_and_prunes(spark, small):
    plan = _plan(reports.yards_per_rush(read_plays(spark, small)))
    assert "EqualTo(offense_team,SF)" in plan and "EqualTo(is_rush,1)" in plan
    assert "ReadSchema: struct<offense_team:string,yards:int,is_rush:int>" in plan


def test_season_summary_is_one_scan_without_python(spark, small):
    plan = _plan(reports.season_summary(read_plays(spark, small)))
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Join" not in plan


def test_preview_is_a_top_k(spark, small):
    assert "TakeOrderedAndProject" in _plan(reports.preview_plays(read_plays(spark, small)))


def test_conference_join_sees_aggregated_runs(spark, small):
    from yardline.sources.tables import read_teams

    df = breakdowns.conference_rush_summary(read_plays(spark, small), read_teams(spark, small))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate" in plan[join_at:]


def test_whole_numbers_and_iso_dates_are_converted_as_they_are(spark):
    texts = spark.range(1).selectExpr("string(id) AS t")
    number = _plan(texts.select(lenient_integer("t")))
    assert number.index("try_cast") < number.index("regexp_replace")
    assert "regexp_replace" not in _plan(texts.select(lenient_date("t")))

"""Approximate answers with bounded memory: distinct games, quantiles, frequent offenses.

Each uses a mergeable sketch that Spark keeps per task and merges after the
shuffle, so memory per group stays fixed however many plays there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.functions.metrics import flag_set
from yardline.schema import PLAY_COLUMNS

# 4,096 registers: a standard error of 1.6 % in some 2 KB.
SKETCH_SIZE = 12
DAY_SKETCHES = "game_date date, games binary, plays binary"
PERIODS = ("week", "month", "quarter", "year")


def approx_distinct_games(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct games per season (HyperLogLog++, relative standard deviation ``rsd``).

    Repeated rows hash to the same register, so they never inflate the estimate.
    """
    return plays.groupBy("season_year").agg(F.approx_count_distinct("game_id", rsd).alias("games"))


def approx_rush_yards_quantiles(plays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact run count and approximate median and 90th percentile of run yards per offense.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; its rank
    error is at most ``1 / accuracy`` of the group's size, and it always
    returns a value that occurs in the group.
    """
    runs = plays.where(flag_set("is_rush") & F.col("yards").isNotNull() & F.col("offense_team").isNotNull())
    return runs.groupBy("offense_team").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("yards", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "offense_team",
        "runs",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


def approx_top_offenses(plays: DataFrame, share: float = 0.05, slack: float = 0.01) -> DataFrame:
    """Offenses running at least ``share`` of all plays, found in two bounded passes.

    Pass one is a frequent-items sketch (Misra-Gries) with support
    ``share - slack``: it keeps at most ``1 / (share - slack)`` counters per
    task and returns every code at or above that support, plus possibly a few
    below. Pass two counts those few candidates exactly, together with the
    total, in one aggregate against a broadcast of the candidate list, whose
    size the sketch bounds. Codes below ``share`` are then dropped, so every
    reported count is exact.
    """
    if share < 1e-4:
        raise ValueError("a share below 0.0001 needs more counters than the sketch keeps; count exactly instead")
    support = max(share - slack, 1e-4)
    sketch = plays.freqItems(["offense_team"], support)
    candidates = sketch.select(F.explode(sketch.columns[0]).alias("candidate")).where(
        F.col("candidate").isNotNull()
    )
    tagged = plays.select("offense_team").join(
        F.broadcast(candidates), F.col("offense_team") == F.col("candidate"), "left"
    )
    counts = tagged.groupBy("candidate").agg(F.count(F.lit(1)).alias("plays"))
    everything = Window.partitionBy()
    return (
        counts.withColumn("total", F.sum("plays").over(everything))
        .where(F.col("candidate").isNotNull() & (F.col("plays") >= F.col("total") * F.lit(share)))
        .select(F.col("candidate").alias("offense_team"), F.col("plays").cast("bigint").alias("plays"))
    )


def add_day_sketches(plays: DataFrame, path: str) -> None:
    """Adds ``plays`` to the sketches of their game days under ``path``.

    A sketch counts nothing twice. So plays can be added in any order, as they
    arrive, and adding the same ones again after a failure does no harm. Plays
    without a date belong to no day and are left out.
    """
    days = plays.where(F.col("game_date").isNotNull()).groupBy("game_date").agg(
        F.hll_sketch_agg("game_id", SKETCH_SIZE).alias("games"),
        F.hll_sketch_agg(F.xxhash64(*PLAY_COLUMNS), SKETCH_SIZE).alias("plays"),
    )
    days.write.mode("append").parquet(path)


def games_in_range(
    spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None, period: str | None = None
) -> DataFrame:
    """Estimated distinct games and distinct plays from ``first`` to ``last``, both included, without reading plays.

    Reads the sketches of the days in the range, a few KB each. With ``period``
    ("week", "month", "quarter" or "year") there is one row for each period
    that has plays, else one row for the whole range. ``first_date`` and
    ``last_date`` are the first and last days with plays. Both estimates have a
    standard error of 1.6 %.
    """
    if period is not None and period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}")
    days = spark.read.schema(DAY_SKETCHES).parquet(path)
    if first is not None:
        days = days.where(F.col("game_date") >= F.lit(first))
    if last is not None:
        days = days.where(F.col("game_date") <= F.lit(last))
    grouped = days.groupBy(*([F.trunc("game_date", period).alias("period_start")] if period else []))
    estimate = lambda column: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(column)), F.lit(0)).cast("bigint").alias(column)
    return grouped.agg(
        F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"), estimate("games"), estimate("plays")
    )

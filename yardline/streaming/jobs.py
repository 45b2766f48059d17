"""Streaming jobs over play files as they are delivered.

Each job takes a stream of delivered lines, with the columns file_name,
landed_at and line, such as ``play_file_stream`` gives. It keeps the first
delivery of each file name, parses the data lines once, and updates durable
state under its own state folder:

* ``incremental_file_load`` appends the parsed plays of each new file;
* ``streaming_season_summary`` keeps the additive parts of the six season
  totals, from which the totals (and yards per rush) are read at any time;
* ``stream_game_totals_upsert`` upserts per-game, per-offense box scores;
* ``weekly_totals_stream`` upserts per-week, per-offense totals by game date.

Progress lives in the stream's checkpoint and in the state folder, so a job
can be stopped and restarted any number of times. Late files are counted like
any other: there is no watermark that would drop them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from yardline.functions.metrics import count_where, flag_set, rounded_ratio, total, total_where
from yardline.operators.breakdowns import BOX_SCORE_COLUMNS, GAME_TEAM_TOTALS_SQL, _box_score
from yardline.operators.reports import DEFAULT_TEAM, SEASON_SUMMARY_SQL, SUMMARY_COLUMNS, metric_rules
from yardline.sources.play_files import FIRST_DELIVERY_PLAYS_SQL
from yardline.schema import PLAY_COLUMNS, SCHEMA
from yardline.streaming.files import FirstDeliveries, parse_data_lines, write_batch_partition
from yardline.streaming.totals import KeyedTotals

BatchHandler = Callable[[DataFrame, int], None]


def _run(lines: DataFrame, state: str, handle: BatchHandler, trigger: dict | None) -> StreamingQuery:
    deliveries = FirstDeliveries(lines.sparkSession, state)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counted = deliveries.of(batch).persist()
        # This fills both caches in one pass over the source, and tells the join how short the list of deliveries is.
        counted.count()
        handle(parse_data_lines(batch.join(counted, ["file_name", "landed_at"], "left_semi")), batch_id)
        deliveries.remember(counted, batch_id)
        counted.unpersist()
        batch.unpersist()

    return (
        lines.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{state.rstrip('/')}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def incremental_file_load(
    lines: DataFrame,
    state: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Appends the plays of every newly landed file, each file name exactly once."""
    target = f"{state.rstrip('/')}/plays"

    def handle(plays: DataFrame, batch_id: int) -> None:
        write_batch_partition(plays, target, batch_id)

    return _run(lines, state, handle, trigger)


def loaded_plays(spark: SparkSession, state: str) -> DataFrame:
    """The play table built by ``incremental_file_load``."""
    schema = T.StructType([*SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{state.rstrip('/')}/plays").select(*PLAY_COLUMNS)


# Additive parts of the six season totals; yards per rush is read as a ratio of two of them.
_SUMMARY_PARTS = [
    "total_sacks", "total_rushing_yards", "total_penalty_yards", "run_plays_right_guard",
    "total_shotgun_plays", "team_run_yards", "team_runs",
]


def _summary_parts(plays: DataFrame, team: str) -> DataFrame:
    rules = metric_rules(team=team)
    ypr = rules["ypr"]
    columns = []
    for name in SUMMARY_COLUMNS[:-1]:
        rule = rules[name]
        if rule.kind == "count":
            columns.append(count_where(rule.where).alias(name))
        else:
            columns.append(total(rule.column).alias(name))
    columns += [total_where("yards", ypr.where).alias("team_run_yards"), count_where(ypr.where).alias("team_runs")]
    return plays.agg(*columns)


def _summary_totals(spark: SparkSession, state: str) -> KeyedTotals:
    return KeyedTotals(spark, f"{state.rstrip('/')}/summary", T.StructType([]), _SUMMARY_PARTS)


def streaming_season_summary(
    lines: DataFrame,
    state: str,
    team: str = DEFAULT_TEAM,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps the six season totals current as play files land."""
    totals = _summary_totals(lines.sparkSession, state)

    def handle(plays: DataFrame, batch_id: int) -> None:
        totals.merge(_summary_parts(plays, team), batch_id)

    return _run(lines, state, handle, trigger)


def season_summary_from_state(spark: SparkSession, state: str) -> DataFrame:
    """The six season totals as they stand; one row, also before any file has landed."""
    # The aggregate gives a row where nothing is stored yet.
    parts = _summary_totals(spark, state).read()
    sums = parts.agg(*[F.sum(c).cast("bigint").alias(c) for c in _SUMMARY_PARTS])
    counts = ["total_sacks", "run_plays_right_guard", "total_shotgun_plays", "team_runs"]
    filled = sums.select(
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c in counts else F.col(c) for c in _SUMMARY_PARTS]
    )
    return filled.select(
        *SUMMARY_COLUMNS[:-1], rounded_ratio(F.col("team_run_yards"), F.col("team_runs")).alias("ypr")
    )


_GAME_KEYS = T.StructType([T.StructField("game_id", T.LongType()), T.StructField("offense_team", T.StringType())])


def _game_totals(spark: SparkSession, state: str) -> KeyedTotals:
    # Files land soon after their games, so a batch changes few months: the game id starts with yyyymm.
    month = F.floor(F.col("game_id") / 10**8)
    return KeyedTotals(spark, f"{state.rstrip('/')}/game_totals", _GAME_KEYS, BOX_SCORE_COLUMNS, near=month)


def stream_game_totals_upsert(
    lines: DataFrame,
    state: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upserts per-game, per-offense box-score totals from each newly landed file."""
    totals = _game_totals(lines.sparkSession, state)

    def handle(plays: DataFrame, batch_id: int) -> None:
        totals.merge(plays.groupBy("game_id", "offense_team").agg(*_box_score()), batch_id)

    return _run(lines, state, handle, trigger)


def game_totals_from_state(spark: SparkSession, state: str) -> DataFrame:
    """The per-game, per-offense totals table as it stands."""
    return _game_totals(spark, state).read()


_WEEK_KEYS = T.StructType([T.StructField("week_start", T.DateType()), T.StructField("offense_team", T.StringType())])
_WEEK_TOTALS = ["plays", "rush_attempts", "rush_yards"]


def week_start(game_date) -> F.Column:
    """The Monday on or before a date."""
    d = F.col(game_date) if isinstance(game_date, str) else game_date
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def _week_totals(spark: SparkSession, state: str) -> KeyedTotals:
    return KeyedTotals(spark, f"{state.rstrip('/')}/weekly", _WEEK_KEYS, _WEEK_TOTALS, near=F.col("week_start"))


def weekly_totals_stream(
    lines: DataFrame,
    state: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upserts weekly plays and rushing totals per offense, by game date, late files included."""
    totals = _week_totals(lines.sparkSession, state)

    def handle(plays: DataFrame, batch_id: int) -> None:
        rush = flag_set("is_rush")
        weekly = (
            plays.where(F.col("game_date").isNotNull() & F.col("offense_team").isNotNull())
            .groupBy(week_start("game_date").alias("week_start"), "offense_team")
            .agg(
                F.count(F.lit(1)).alias("plays"),
                count_where(rush).alias("rush_attempts"),
                total_where("yards", rush).alias("rush_yards"),
            )
        )
        totals.merge(weekly, batch_id)

    return _run(lines, state, handle, trigger)


def weekly_totals_from_state(spark: SparkSession, state: str) -> DataFrame:
    """The weekly totals table as it stands."""
    return _week_totals(spark, state).read()


# Expected-result SQL (DuckDB): after every delivery has landed, each job equals its batch
# report over the first delivery of every file, header and blank lines skipped.
_LANDED = f"WITH plays AS ({FIRST_DELIVERY_PLAYS_SQL}) "
STREAMING_SEASON_SUMMARY_SQL = _LANDED + SEASON_SUMMARY_SQL
STREAM_GAME_TOTALS_SQL = _LANDED + GAME_TEAM_TOTALS_SQL
WEEKLY_TOTALS_SQL = _LANDED + """
SELECT game_date - CAST((dayofweek(game_date) + 6) % 7 AS INTEGER) AS week_start, offense_team,
       count(*) AS plays, count(*) FILTER (WHERE is_rush = 1) AS rush_attempts,
       (sum(yards) FILTER (WHERE is_rush = 1))::BIGINT AS rush_yards
FROM plays WHERE game_date IS NOT NULL AND offense_team IS NOT NULL GROUP BY ALL
"""

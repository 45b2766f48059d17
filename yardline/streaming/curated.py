"""One analysis-ready play table, kept current while files are delivered.

A delivery replaces what earlier deliveries of the same file held. Each
micro-batch stores its plays first and then notes its deliveries; readers take,
for every file, the plays of the latest delivery noted. A batch applied again
after a crash replaces only its own folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from yardline.functions.casts import ISO_DATE, normalized_text
from yardline.operators.quality import implied_season
from yardline.schema import PLAY_COLUMNS, SCHEMA
from yardline.sources.play_files import parse_play_lines
from yardline.streaming.files import data_lines, write_batch_partition

DATE_FORMATS = (ISO_DATE, "M/d/yyyy", "yyyy/MM/dd")
CODE_COLUMNS = ("offense_team", "defense_team", "formation", "rush_direction")

_DELIVERY = [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())]
_BATCH = T.StructField("batch_id", T.LongType())
_DELIVERIES = T.StructType([*_DELIVERY, _BATCH])
_PLAYS = T.StructType([*_DELIVERY, T.StructField("line_number", T.LongType()), *SCHEMA.fields, _BATCH])


def curate_lines(lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Plays from delivered lines, with tidy codes and the season that the game date falls in.

    Codes are upper-cased, white space in them is made single spaces, and empty
    ones are NULL. A play without a readable date keeps the season of its file.
    """
    plays = parse_play_lines(data_lines(lines), keep=["file_name", "landed_at", "line_number"], date_formats=date_formats)
    tidy = {name: F.nullif(normalized_text(name), F.lit("")) for name in CODE_COLUMNS}
    return plays.withColumns(tidy | {"season_year": F.coalesce(implied_season("game_date"), "season_year")})


def curated_play_table(
    lines: DataFrame,
    state: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps the table under ``state`` current with a stream of delivered lines.

    ``lines`` has the columns file_name, landed_at, line_number and line. The
    lines of a delivery may be spread over several micro-batches.
    """
    state = state.rstrip("/")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(curate_lines(batch, date_formats), f"{state}/plays", batch_id)
        write_batch_partition(batch.select("file_name", "landed_at").distinct(), f"{state}/deliveries", batch_id)

    for name, schema in (("plays", _PLAYS), ("deliveries", _DELIVERIES)):
        # An empty write creates the folder, so the table can be read before the first batch.
        empty = lines.sparkSession.createDataFrame([], schema)
        empty.write.mode("append").partitionBy("batch_id").parquet(f"{state}/{name}")
    return (
        lines.writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def curated_plays(spark: SparkSession, state: str) -> DataFrame:
    """The table as it stands: file_name, line_number and the play, for each file's latest delivery."""
    state = state.rstrip("/")
    deliveries = spark.read.schema(_DELIVERIES).parquet(f"{state}/deliveries")
    latest = deliveries.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    plays = spark.read.schema(_PLAYS).parquet(f"{state}/plays")
    # Lines listed twice are copies, possibly from different batches.
    return (
        plays.join(latest, ["file_name", "landed_at"], "left_semi")
        .select("file_name", "line_number", *PLAY_COLUMNS)
        .distinct()
    )

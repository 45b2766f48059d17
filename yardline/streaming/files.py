"""Play files as they land: a stream of their lines, and each file loaded once.

A delivery is one file name at one arrival time. It may consist of several
parts, and these may land in different micro-batches. A name may be delivered
again later; ``FirstDeliveries`` remembers for every name the delivery that
counts, so that all parts of it are loaded and no redelivery is.

Spark's sources record in the checkpoint what they have handed out, so a
restart continues where the last run stopped. A micro-batch applied again after
a failure gives the same result as the first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.schema import PLAY_COLUMNS
from yardline.sources.play_files import is_blank, is_header, parse_play_lines
from yardline.streaming.totals import KeyedTable

ANY_AGE = "36500d"
_NAMED_FOLDERS = "/landed_at_ms=([0-9]+)/file_name=([^/]+)/[^/]+$"

def play_file_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
    whole_path: bool = False,
) -> DataFrame:
    """A stream of the lines of files landing under ``landing``, at any depth.

    Columns: file_name, landed_at (the file's modification time) and line. With
    ``whole_path`` the path stands for the name, so that files of one name in
    different folders are different files. Files in a folder
    ``landed_at_ms=<milliseconds>/file_name=<name>``, as Spark writes them, are
    parts of one delivery, which takes its name and time from there.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the files
    per micro-batch. Spark's file source skips files whose
    modification time is more than ``max_file_age`` older than the newest file
    it has seen. The default skips none; the source then remembers every file,
    which takes driver memory for each. A shorter age bounds that memory where
    files never land with old timestamps.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = F.col("_metadata.file_path")
    landed_ms, name = (F.nullif(F.regexp_extract(path, _NAMED_FOLDERS, group), F.lit("")) for group in (1, 2))
    own_name = path if whole_path else F.col("_metadata.file_name")
    return reader.text(landing).select(
        F.coalesce(F.url_decode(name), own_name).alias("file_name"),
        F.coalesce(F.timestamp_millis(landed_ms.cast("bigint")), "_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Drops blank lines and header lines."""
    return lines.where(~is_blank("line") & ~is_header("line"))


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Typed plays from the data lines of landed files."""
    return parse_play_lines(data_lines(lines)).select(*PLAY_COLUMNS)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes ``df`` as the folder of ``batch_id`` under ``path``, replacing that folder only."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


class FirstDeliveries:
    """Knows, across micro-batches, which delivery of each file name is its first."""

    def __init__(self, spark: SparkSession, state: str):
        names = T.StructType([T.StructField("file_name", T.StringType())])
        arrival = T.StructType([T.StructField("landed_at", T.TimestampType())])
        self.known = KeyedTable(spark, f"{state.rstrip('/')}/deliveries", names, arrival, {"landed_at": F.min})

    def of(self, batch: DataFrame) -> DataFrame:
        """The delivery that counts for each file name in ``batch``, and whether it is new."""
        found = batch.groupBy("file_name").agg(F.min("landed_at").alias("earliest"))
        return found.join(self.known.read(), "file_name", "left").select(
            "file_name", F.coalesce("landed_at", "earliest").alias("landed_at"), F.col("landed_at").isNull().alias("is_new")
        )

    def remember(self, deliveries: DataFrame, batch_id: int) -> None:
        self.known.merge(deliveries.where("is_new"), batch_id)

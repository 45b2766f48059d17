"""Writing plays out as files: CSV exports and season-partitioned Parquet.

Also resolves the shared folder a job may use for its own state (tables,
checkpoints, staging): the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.schema import PLAY_COLUMNS, SCHEMA, TEXT_COLUMNS

# A quoted empty field reads back as this marker, so that empty text stays
# distinct from NULL (written as an unquoted empty field).
_EMPTY_MARKER = "\u0000<empty>\u0000"

# Fields may hold line breaks, so one task reads a whole file; this keeps files to some 200 MB.
ROWS_PER_CSV_FILE = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


def write_plays_csv(plays: DataFrame, path: str) -> None:
    """Writes plays as CSV files with a header line each, replacing what is at ``path``.

    Fields holding a comma, a quote or a line break are quoted, with quotes doubled; spaces
    are kept; NULL is an unquoted empty field and empty text is ``""``; dates
    are ISO yyyy-MM-dd.
    """
    (
        plays.select(*PLAY_COLUMNS)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_plays_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads CSV files written by ``write_plays_csv`` with the typed schema, never inferred."""
    typed = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("emptyValue", _EMPTY_MARKER)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .schema(SCHEMA)
        .csv(path)
    )
    restored = [
        F.when(F.col(n) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(n)).alias(n) if n in TEXT_COLUMNS else F.col(n)
        for n in PLAY_COLUMNS
    ]
    return typed.select(*restored)


def export_plays_csv(spark: SparkSession, plays: DataFrame, path: str) -> DataFrame:
    """Writes plays as CSV to ``path`` and returns the rows read back from it."""
    write_plays_csv(plays, path)
    return read_plays_csv(spark, path)


def write_plays_by_season(plays: DataFrame, path: str) -> None:
    """Writes plays as Parquet with one sub-folder per season_year, replacing earlier output.

    Rows are dealt out by season into parts of even size, so a large season is
    written by many tasks and a small one is a single file. NULL seasons get
    their own folder.
    """
    (
        plays.select(*PLAY_COLUMNS)
        .hint("rebalance", "season_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("season_year")
        .parquet(path)
    )


def read_plays_by_season(spark: SparkSession, path: str, season: int | None = None) -> DataFrame:
    """Reads season-partitioned plays; with ``season`` only that sub-folder is scanned."""
    df = spark.read.schema(SCHEMA).parquet(path)
    if season is not None:
        df = df.where(F.col("season_year") == F.lit(season))
    return df.select(*PLAY_COLUMNS)

"""Readers for a folder of Parquet tables, one file or folder per table.

The folder holds ``plays`` (typed plays), ``raw_plays`` (the same fields as
text), ``play_csv_lines`` (delivered CSV files, one row per physical line) and
``teams`` (team codes). Reads are lazy, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.schema import PLAY_FIELDS, RAW_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The typed play table, with columns in declared order and declared types."""
    df = read_table(spark, folder, "plays")
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in PLAY_FIELDS])


def read_raw_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The play table as a text serde exposes it: fourteen string columns."""
    df = read_table(spark, folder, "raw_plays")
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in RAW_SCHEMA.fields])


def read_play_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered play files: file_name, landed_at, line_number and line text."""
    return read_table(spark, folder, "play_csv_lines").select(
        "file_name", "landed_at", F.col("line_number").cast("bigint").alias("line_number"), "line"
    )


def read_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Team codes with club name, conference, division and active seasons."""
    return read_table(spark, folder, "teams")

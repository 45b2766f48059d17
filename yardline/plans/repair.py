"""A repaired copy of the play table, with a list of what was changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.operators.repair import changed_values, with_repairs
from yardline.sources.catalog import refresh_play_table, scan_play_table, table_name


def repair_play_table(
    spark: SparkSession, plays: DataFrame, teams: DataFrame, table: str, changes: str, database: str | None = None
) -> DataFrame:
    """Writes the repaired plays to ``table`` and every changed value to ``changes``; returns the repaired table.

    Both tables are replaced, so the job is safe to repeat. ``plays`` itself is
    left as it is and must not be read from either table.
    """
    repairs = with_repairs(plays, teams)
    refresh_play_table(spark, repairs.select("repaired.*"), table, database)
    changed_values(repairs).write.mode("overwrite").format("parquet").saveAsTable(table_name(changes, database))
    return scan_play_table(spark, table, database)

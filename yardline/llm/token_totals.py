"""Token totals by source, language and tokenizer version, kept current by signed changes.

Totals are sums, so a change only has to add what it alters: an insert adds a
document and its tokens, a delete subtracts them, and a revised count adds the
difference. Each batch of changes is reduced to one row per group and stored
under its own id, all at once. A batch that has been stored is never added
again, so a repeat changes nothing.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.tokens import word_tokenizer

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def token_count(text: Column | str, tokenizer: str) -> Column:
    """The number of ids of each whole text; 0 for null. ``tokenizer`` is a file's path on every machine."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = word_tokenizer(tokenizer).encode
        return pd.Series(np.array([len(encode(text)) // 4 for text in texts], np.int64))

    return count.asNondeterministic()(text)


def signed(changes: DataFrame) -> DataFrame:
    """What each change adds to its group's totals.

    ``changes`` has ``source``, ``lang``, ``tokenizer``, ``tokens_before`` and
    ``tokens_after``. An insert has no count before, a delete none after, and a
    revised count both. A row with neither adds nothing.
    """
    before, after = F.col("tokens_before"), F.col("tokens_after")
    return changes.select(
        *GROUP,
        (after.isNotNull().cast("long") - before.isNotNull().cast("long")).alias("documents"),
        (F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))).cast("long").alias("tokens"),
    )


def apply_batch(changes: DataFrame, state: str, batch_id: int) -> None:
    """Adds a batch of ``changes`` to the totals under ``state``, once, however often it is applied.

    Null sources, languages and tokenizers are groups like any other. An
    interrupted batch doesn't count and can be applied again; what it left
    behind is never read.
    """
    spark = changes.sparkSession
    if stored_batches(spark, state, batch_id):
        return
    sums = signed(changes).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.parquet(f"{state.rstrip('/')}/batch-{int(batch_id)}/{uuid.uuid4().hex}")


def stored_batches(spark: SparkSession, state: str, batch_id: int | None = None) -> list[str]:
    """One folder for each batch that was stored in full, or for ``batch_id`` alone.

    Spark writes the mark that is looked for after all other files. If two
    runs have stored the same batch at the same time, only one of them counts.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(
        f"{state.rstrip('/')}/batch-{'*' if batch_id is None else int(batch_id)}/*/_SUCCESS"
    )
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted(status.getPath().getParent().toString() for status in found)
    return list({folder.rsplit("/", 1)[0]: folder for folder in reversed(folders)}.values())


def token_totals(spark: SparkSession, state: str) -> DataFrame:
    """Documents and tokens of each group over all batches; groups that are down to nothing are left out."""
    batches = stored_batches(spark, state)
    rows = spark.read.schema(TOTALS).parquet(*batches) if batches else spark.createDataFrame([], TOTALS)
    totals = rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 OR tokens != 0")

"""From raw documents to packed training sequences, in five stages.

Each stage takes what the stage before it kept, and is stored before the next
one starts, so a run survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.llm.decontamination import drop_contaminated
from yardline.llm.language import keep_identified
from yardline.llm.packing import pack_documents
from yardline.llm.secrets import redact_secrets
from yardline.llm.simhash import keep_first_of_group
from yardline.llm.tokens import tokenizer_file
from yardline.llm.workspace import stored
from yardline.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that are clearly in one known language; all of them if ``lang`` names none."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_first_of_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat passages of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document, with the secrets in its text masked."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

All windows of a benchmark are searched for at once. A text is read through a
slot as long as a window. The last two words in the slot look up how far it
can safely move on: most pairs occur in no window, so most words are never
looked at. A pair that ends some window leads to the few windows with that
ending, which are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.workspace import free_name, stored
from yardline.sources.tables import read_table

WINDOW_WORDS = 13
# Word bytes are ASCII letters and digits and everything beyond ASCII; A-Z are lower-cased.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
RESULT_TYPE = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; null has none."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WindowSearch:
    """Shift tables and suffix buckets for all windows of some items, one pair for each window length."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window_words: int = WINDOW_WORDS):
        """``items``: (item id, text). An item shorter than a window is one window of its own length."""
        self.tables: dict[int, tuple[dict, dict]] = {}
        for item, text in items:
            words = words_of(text)
            length = min(window_words, len(words))
            for i in range(len(words) - length + 1 if length else 0):
                self._add(words[i : i + length], item)

    def _add(self, window: list[bytes], item: str) -> None:
        length = len(window)
        shifts, buckets = self.tables.setdefault(length, ({}, {}))
        block = min(2, length)
        for end in range(block, length + 1):
            pair = b" ".join(window[end - block : end])
            shifts[pair] = min(length - end, shifts.get(pair, length))
        ending = buckets.setdefault(b" ".join(window[-block:]), {})
        ending.setdefault(b" ".join(window), set()).add(item)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The word spans (start, end exclusive, merged, in order) inside any occurrence, and the items found."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for length, (shifts, buckets) in self.tables.items():
            block = min(2, length)
            skip = length - block + 1
            end = length
            while end <= len(words):
                pair = b" ".join(words[end - block : end])
                shift = shifts.get(pair, skip)
                if shift == 0:
                    found = buckets[pair].get(b" ".join(words[end - length : end]))
                    if found:
                        spans.append((end - length, end))
                        items |= found
                    shift = 1
                end += shift
        return _merged(spans), items


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def windows_in(text: Column | str, before: Column, search: WindowSearch) -> Column:
    """What ``search`` finds in each text, added to what earlier searches found (``before``, of the same type)."""

    @F.pandas_udf(RESULT_TYPE)
    def search_batches(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            rows = []
            for text, old_spans, old_items in zip(texts, earlier["spans"], earlier["items"]):
                words = words_of(text)
                spans, items = search.find(words)
                if len(old_items):
                    spans = _merged([*spans, *((s["start"], s["end"]) for s in old_spans)])
                    items |= set(old_items)
                rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search_batches.asNondeterministic()(text, before)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about ``block_bytes`` of text, one block in memory at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if text is None or item is None:
            continue
        block.append((item, text))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    name: str = "overlap",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """``documents`` with one more column, ``name``, in place of any earlier column of that name.

    It holds ``n_words``, ``spans`` (word positions inside any occurrence of a
    benchmark window) and ``items`` (ids found, sorted as strings). Benchmark
    rows without an id or without words find nothing; repeated items count
    once. Each search table covers at most about ``block_bytes`` of benchmark
    text; a larger benchmark takes one pass over the documents for each block.
    """
    result = documents.withColumn(name, F.from_json(F.lit('{"n_words": 0, "spans": [], "items": []}'), RESULT_TYPE))
    passes = 0
    for block in _blocks(benchmark, block_bytes):
        result = stored(result, "overlap") if passes else result
        result = result.withColumn(name, windows_in("text", F.col(name), WindowSearch(block, window_words)))
        passes += 1
    if not passes:
        result = result.withColumn(name, windows_in("text", F.col(name), WindowSearch([], window_words)))
    return result


def is_contaminated(overlap: Column) -> Column:
    """True when at least a twentieth of the words, and at least one, lie in benchmark windows."""
    hits = hit_words(overlap)
    return (hits > 0) & (20 * hits >= overlap["n_words"])


def hit_words(overlap: Column) -> Column:
    return F.aggregate(overlap["spans"], F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it lies in passages of the ``benchmark`` table."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("overlap")
    return benchmark_overlap(documents, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that don't repeat benchmark passages to a harmful extent."""
    name = free_name(documents, "overlap")
    checked = benchmark_overlap(documents, benchmark, name)
    return checked.where(~is_contaminated(F.col(name))).select(documents.columns)

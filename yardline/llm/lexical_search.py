"""Ranked search for whole texts, by best-first descent in K2-treaps.

The impacts of terms on documents form a grid with a row for each term and a
column for each document. A K2-treap is a quadtree over this grid that keeps
only cells with something in them, each with the greatest impact inside. A
query goes down the rows of all its terms at once, over ever smaller ranges of
documents. A range can score no more than the weighted sum of its cells, so the
most promising ranges are opened first, and those below the best documents
found are never opened.

Each task builds such grids over its own documents and returns its best ones.
Scores are whole numbers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from yardline.llm.workspace import stored
from yardline.sources.tables import read_table

RESULTS = 20
QUERY_BYTES = 4 << 20
GRID_POSTINGS = 1 << 21
RANGES_AT_ONCE = 256
NO_ID = np.iinfo(np.int64).max

# Letters and digits of ASCII, the letters in lower case, and all bytes of other characters; the rest separates terms.
_IN_TERMS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII letters and digits and of other characters."""
    return (text or b"").translate(_IN_TERMS).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total_length: int) -> np.ndarray:
    """What a term adds to a document's score per unit of weight: more occurrences add ever less."""
    relative = 75 + 25 * lengths * documents // total_length
    return 10**9 * counts // (1000 * counts + 12 * relative)


def _spread(numbers: np.ndarray) -> np.ndarray:
    """Each number with a 0 bit in front of every bit of its lower 32."""
    numbers = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        numbers = (numbers | numbers << np.uint64(shift)) & np.uint64(mask)
    return numbers


class ImpactGrid:
    """A K2-treap over (term, document) cells.

    All cells lie in three arrays, level after level: ``best`` is the greatest
    impact inside a cell, ``parts`` has a bit for each quadrant with something in
    it, and ``first`` is the cell of the first such quadrant. Cell 0 is empty.
    """

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impact: np.ndarray):
        self.levels = max(int(terms.max(initial=0)).bit_length(), int(documents.max(initial=0)).bit_length(), 1)
        codes = _spread(terms) << np.uint64(1) | _spread(documents)
        order = np.argsort(codes)
        codes, best = codes[order], impact[order]
        levels = [(best, np.zeros(len(best), np.uint8), np.zeros(len(best), np.int64))]
        for _ in range(self.levels):
            starts = np.flatnonzero(np.diff(codes >> np.uint64(2), prepend=np.uint64(2**63)))
            parts = np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), starts)
            best = np.maximum.reduceat(best, starts)
            levels.append((best, parts, starts))
            codes = codes[starts] >> np.uint64(2)
        levels.reverse()
        ends = 1 + np.cumsum([len(level[0]) for level in levels])
        nothing = np.zeros(1, np.int64)
        self.best = np.concatenate([nothing, *(level[0] for level in levels)])
        self.parts = np.concatenate([nothing.astype(np.uint8), *(level[1] for level in levels)])
        self.first = np.concatenate([nothing, *(level[2] + end for level, end in zip(levels, ends))])

    def quadrants(self, cells: np.ndarray, quadrant: np.ndarray) -> np.ndarray:
        """The cell in the given quadrant of each cell, 0 where that is empty."""
        parts, bit = self.parts[cells], np.uint8(1) << quadrant.astype(np.uint8)
        return np.where(parts & bit, self.first[cells] + np.bitwise_count(parts & (bit - np.uint8(1))), 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, count: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``count`` best with at least ``least``, and all that equal the last of them."""
        documents = scores = np.zeros(0, np.int64)
        # An open range: its level, its first document's leading bits, and the cell of each term.
        level, prefix = np.zeros((2, 1), np.int64)
        cells = np.ones((1, len(terms)), np.int64)
        bound = (self.best[cells] * weights).sum(1)
        while len(bound):
            if len(bound) > RANGES_AT_ONCE:
                ranked = np.argpartition(-bound, RANGES_AT_ONCE)
                opened, left = ranked[:RANGES_AT_ONCE], ranked[RANGES_AT_ONCE:]
            else:
                opened, left = np.arange(len(bound)), np.arange(0)
            lower_half = terms >> (self.levels - 1 - level[opened])[:, None] & 1
            halves = [self.quadrants(cells[opened], 2 * lower_half + side) for side in (0, 1)]
            new = np.concatenate(halves)
            new_bound = (self.best[new] * weights).sum(1)
            new_level = np.tile(level[opened] + 1, 2)
            new_prefix = np.concatenate([2 * prefix[opened], 2 * prefix[opened] + 1])
            single = (new_level == self.levels) & (new_bound >= least)
            if single.any():
                documents = np.concatenate([documents, new_prefix[single]])
                scores = np.concatenate([scores, new_bound[single]])
                if len(scores) > count:
                    least = max(least, int(-np.partition(-scores, count - 1)[count - 1]))
                    documents, scores = documents[scores >= least], scores[scores >= least]
            left = left[bound[left] >= least]
            wide = (new_level < self.levels) & (new_bound >= least)
            bound = np.concatenate([bound[left], new_bound[wide]])
            level = np.concatenate([level[left], new_level[wide]])
            prefix = np.concatenate([prefix[left], new_prefix[wide]])
            cells = np.concatenate([cells[left], new[wide]])
        return documents, scores


@dataclass
class Queries:
    """Some of the queries: their ids, and the place of each one's terms among the terms of all."""

    ids: list
    places: dict[bytes, int]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, items: Iterable[tuple]) -> Queries:
        queries = cls([], {}, [], [])
        for key, texts in items:
            counts = Counter(term for text in texts for term in terms_of(text))
            queries.ids.append(key)
            queries.terms.append(np.array([queries.places.setdefault(t, len(queries.places)) for t in counts], np.int64))
            queries.repeats.append(np.array(list(counts.values()), np.int64))
        return queries


def _in_blocks(items: DataFrame, query_bytes: int) -> Iterator[Queries]:
    """The queries, in blocks with a bounded amount of text."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        size += sum(map(len, row[1]))
        if size >= query_bytes:
            yield Queries.of(block)
            block, size = [], 0
    if block:
        yield Queries.of(block)


def _term_counts(batches: Iterator[pa.RecordBatch], places: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """For each document its length in terms, and which terms of ``places`` it holds how often."""
    for batch in batches:
        lengths, terms, counts = [], [], []
        for text in batch.column("text"):
            words = terms_of(text.as_py())
            found = np.fromiter(map(places.get, words, repeat(-1)), np.int32, len(words))
            held, times = np.unique(found[found >= 0], return_counts=True)
            lengths.append(len(words))
            terms.append(held)
            counts.append(times.astype(np.int32))
        ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x or [np.zeros(0, np.int32)]))) for x in (terms, counts)]
        names = ["key", "length", "terms", "counts"]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(lengths, pa.int64()), *lists], names)


def _grids(batches: Iterator[pa.RecordBatch], documents: int, total_length: int, postings: int) -> Iterator[tuple]:
    """Grids over the documents of one task, with the ids of their columns."""
    waiting, size = [], 0

    def grid() -> tuple[ImpactGrid, np.ndarray]:
        keys, lengths, held, terms, counts = (np.concatenate(x) for x in zip(*waiting))
        # Documents of like length have like impacts, which keeps the bounds of ranges close.
        order = np.argsort(lengths, kind="stable")
        column = np.empty_like(order)
        column[order] = np.arange(len(order))
        columns = np.repeat(column, held)
        return ImpactGrid(terms, columns, impacts(counts, np.repeat(lengths, held), documents, total_length)), keys[order]

    for batch in batches:
        keys = batch.column("key").fill_null(NO_ID).to_numpy()
        terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        waiting.append((keys, batch.column("length").to_numpy(), batch.column("terms").value_lengths().to_numpy(), terms, counts))
        size += len(terms)
        if size >= postings:
            yield grid()
            waiting, size = [], 0
    if size:
        yield grid()


def _best_of_task(grids: Iterable[tuple], queries: Queries, weights: np.ndarray, count: int) -> Iterator[tuple]:
    """(query, keys, scores) of the best documents in all grids, equal scores by ascending key."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
    for grid, keys in grids:
        for i, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
            before, their_scores = best[i]
            least = int(their_scores[-1]) if len(before) == count else 1
            columns, scores = grid.search(terms, repeats * weights[terms], count, max(1, least))
            found, scores = np.concatenate([before, keys[columns]]), np.concatenate([their_scores, scores])
            order = np.lexsort([found, -scores])[:count]
            best[i] = found[order], scores[order]
    for i, (keys, scores) in enumerate(best):
        if len(keys):
            yield i, keys, scores


def _ranked(documents: DataFrame, queries: Queries, item_type: T.DataType, count: int, postings: int) -> DataFrame:
    """(item_id, doc_id, score) with the best documents of every task."""
    texts = documents.select(F.col("doc_id").cast("long").alias("key"), F.col("text").cast("binary").alias("text"))
    counted = stored(
        texts.mapInArrow(lambda b: _term_counts(b, queries.places), "key long, length long, terms array<int>, counts array<int>"),
        "term-counts",
    )
    size = counted.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("length")).first()
    weights = np.zeros(len(queries.places), np.int64)
    # One row for each term of the queries, whose number is bounded.
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(size["documents"], holding)
    schema = T.StructType(
        [T.StructField("item_id", item_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]
    )

    arrow_type = to_arrow_type(item_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = _grids(batches, size["documents"], size["length"], postings)
        for i, keys, scores in _best_of_task(grids, queries, weights, count):
            ids = pa.array([queries.ids[i]] * len(keys), arrow_type)
            keys = pa.array(keys, mask=keys == NO_ID)
            yield pa.RecordBatch.from_arrays([ids, keys, pa.array(scores)], schema.names)

    return counted.mapInArrow(search, schema)


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    count: int = RESULTS,
    query_bytes: int = QUERY_BYTES,
    grid_postings: int = GRID_POSTINGS,
) -> DataFrame:
    """The ``count`` best documents for the text of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Rare terms weigh more, repeated ones add ever less, and long documents
    score less for the same terms. Documents without a common term are left
    out; equal scores rank by ascending ``doc_id``, documents without one last.
    Null texts have no terms. Rows of ``items`` with the same ``item_id`` are
    one item, whose repeated texts count once. Items are searched in blocks of
    ``query_bytes`` of text, each with a pass over the documents;
    ``grid_postings`` bounds what a task indexes at once.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    grouped = items.groupBy("item_id").agg(F.collect_set(text).alias("texts"))
    item_type = items.schema["item_id"].dataType
    found = None
    for queries in _in_blocks(grouped, query_bytes):
        part = _ranked(documents, queries, item_type, count, grid_postings)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = items.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

"""Packing tokenized documents into training sequences of fixed capacity.

Documents over a third of the capacity are matched first: at most two of them
fit into one sequence, so each takes the largest partner that still fits. The
smaller ones then go, longest first, where they leave the smallest gap.

Documents are dealt evenly into windows before packing, so every window sees
all the lengths of the table, however the table is stored. A window leaves at
most one sequence half empty.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.llm.tokens import tokenizer_file, word_tokenizer
from yardline.llm.workspace import stored
from yardline.sources.tables import read_table

CAPACITY = 2048
WINDOW_TOKENS = 1024 * CAPACITY
TOKEN_BYTES = 4
BATCH_TOKENS = 1 << 20
# About what prose has. Other texts make windows larger or smaller, by a factor of four at most upwards.
TEXT_BYTES_PER_TOKEN = 4


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``, each of 1 to ``capacity``."""
    order = sorted(range(len(lengths)), key=lengths.__getitem__)
    first_large = bisect_right(order, capacity // 3, key=lengths.__getitem__)
    small, large = order[:first_large], order[first_large:]
    sequences: list[list[int]] = []
    by_gap: dict[int, list[list[int]]] = {}
    gaps: list[int] = []

    def leave(sequence: list[int], gap: int) -> None:
        if gap and gap not in by_gap:
            insort(gaps, gap)
        by_gap.setdefault(gap, []).append(sequence)

    waiting: dict[int, list[int]] = {}
    for i in large:
        waiting.setdefault(lengths[i], []).append(i)
    sizes = sorted(waiting)

    def take(k: int) -> int:
        size = sizes[k]
        i = waiting[size].pop()
        if not waiting[size]:
            del sizes[k]
        return i

    while sizes:
        sequence = [take(len(sizes) - 1)]
        gap = capacity - lengths[sequence[0]]
        partner = bisect_right(sizes, gap) - 1
        if partner >= 0:
            sequence.append(take(partner))
            gap -= lengths[sequence[1]]
        sequences.append(sequence)
        leave(sequence, gap)

    for i in reversed(small):
        k = bisect_left(gaps, lengths[i])
        if k == len(gaps):
            sequence, gap = [], capacity
            sequences.append(sequence)
        else:
            gap = gaps[k]
            sequence = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap], gaps[k]
        sequence.append(i)
        leave(sequence, gap - lengths[i])
    return sequences


def _pieces(batches: Iterable[pa.RecordBatch], path: str, capacity: int, end_id: int, schema: pa.Schema) -> Iterator:
    """(key, piece, start, length, ids) for each text, its ids closed by ``end_id`` and cut only beyond the capacity."""
    tokenizer = word_tokenizer(path)
    end, step = end_id.to_bytes(TOKEN_BYTES, "little"), capacity * TOKEN_BYTES

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    rows, tokens = [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            key, ids = key.as_py(), tokenizer.encode(text.as_py()) + end
            for piece, at in enumerate(range(0, len(ids), step)):
                part = ids[at : at + step]
                rows.append((key, piece, at // TOKEN_BYTES, len(part) // TOKEN_BYTES, part))
                tokens += len(part) // TOKEN_BYTES
                if tokens >= BATCH_TOKENS:
                    yield batch_of(rows)
                    rows, tokens = [], 0
    if rows:
        yield batch_of(rows)


def _packed(batches: Iterable[pa.RecordBatch], capacity: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The pieces of one task, as they come, with their places after packing all of them together."""
    word_tokenizer.cache_clear()  # all texts are encoded by now, and the words it knows take much memory
    window = list(batches)
    lengths = [length for batch in window for length in batch.column("length").to_pylist()]
    first_id = TaskContext.get().partitionId() << 33
    ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_id, sequence in enumerate(pack(lengths, capacity), first_id):
        ids[sequence] = sequence_id
        offsets[sequence] = list(accumulate((lengths[i] for i in sequence[:-1]), initial=0))
    start = 0
    for batch in window:
        rows = slice(start, start := start + batch.num_rows)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids[rows]), pa.array(offsets[rows])], schema=schema)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    capacity: int = CAPACITY,
    end_id: int = 0,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``token_ids`` (little-endian unsigned 32-bit), and
    ``sequence_id`` and ``offset``; the pieces of a sequence follow each other
    without gaps from offset 0. A null or empty text is a document of the end
    id alone. Repeated rows are packed like any others. Only texts longer than
    ``capacity`` are cut. ``tokenizer`` is a file's path on every machine.
    ``window_tokens`` is about how many tokens one task packs together.
    """
    piece_type = T.StructType(
        [
            T.StructField("key", documents.schema[key].dataType),
            *(T.StructField(n, t) for n, t in (("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()))),
            T.StructField("token_ids", T.BinaryType()),
        ]
    )
    packed_type = T.StructType([*piece_type, *(T.StructField(n, T.LongType()) for n in ("sequence_id", "offset"))])

    def encode(batches):
        return _pieces(batches, tokenizer, capacity, end_id, _arrow_schema(piece_type))

    def place(batches):
        return _packed(batches, capacity, _arrow_schema(packed_type))

    texts = documents.select(F.col(key).alias("key"), "text")
    size = texts.agg(F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).first()
    tokens = size["texts"] + (size["bytes"] or 0) // TEXT_BYTES_PER_TOKEN
    # Dealt in turn rather than by key, so that neither repeated rows nor missing keys crowd one window.
    windows = texts.mapInArrow(encode, piece_type).repartition(max(1, -(-tokens // window_tokens)))
    return stored(windows.mapInArrow(place, packed_type), "packed").withColumnRenamed("key", key)


def _arrow_schema(kind: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(kind)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )

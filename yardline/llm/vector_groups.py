"""Groups of near-equal embedding vectors, by a tiled comparison that stops early.

Vectors are turned so that their coordinates are principal components, the
longest first. Two vectors are compared on the leading coordinates; what the
others can add is at most the product of their remaining lengths. So most pairs
are dropped after a quarter of the work, and no pair that is close enough is.

The table is dealt into tiles of a fixed number of vectors, and each pair of
tiles is one piece of work. It returns, for each vector, its number of links
and one neighbour that stands for all those it is connected to. Copies of one
vector are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.llm.simhash import connected_components, merged_roots
from yardline.llm.workspace import stored
from yardline.sources.tables import read_table

TILE_ROWS = 8192
ROWS_AT_ONCE = 512
# The axes only decide how early a comparison stops, so a sample of this many vectors is enough.
AXES_FROM = 4096
# More than single precision can be wrong by; closer calls are made in double precision.
SLACK = 1e-4


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Axes as columns, those along which the vectors are longest first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1, in double precision; rows may be of any length but 0."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


@dataclass
class Tile:
    """Unit vectors, ordered by their first principal coordinate."""

    order: np.ndarray
    unit: np.ndarray
    turned: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> Tile:
        unit = unit_vectors(vectors.astype(np.float64))
        turned = unit @ axes
        order = np.argsort(turned[:, 0])
        turned = turned[order]
        # rest[i, k] is the length of vector i without its first k coordinates.
        squares = np.cumsum(turned[:, ::-1] ** 2, axis=1)[:, ::-1]
        rest = np.sqrt(np.pad(squares, ((0, 0), (0, 1))))
        return cls(order, unit[order], turned.astype(np.float32), rest.astype(np.float32))


def close_pairs(a: Tile, b: Tile, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) in the two tiles with a cosine of at least ``min_cosine``, a bounded part at a time.

    A tile compared with itself gives each pair once.
    """
    size = a.turned.shape[1]
    cuts = sorted({max(1, size // 4), max(1, size // 2), size})
    lead = np.column_stack([b.turned[:, : cuts[0]], b.rest[:, cuts[0]]])
    # Vectors whose first coordinates are further apart than this cannot be close.
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK
    for start in range(0, len(a.turned), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        first = a.turned[part, 0]
        low, high = np.searchsorted(b.turned[:, 0], [first[0] - reach, first[-1] + reach])
        if a is b:
            low = max(low, start)
        bound = np.column_stack([a.turned[part, : cuts[0]], a.rest[part, cuts[0]]]) @ lead[low:high].T
        i, j = np.nonzero(bound >= min_cosine - SLACK)
        cosine = bound[i, j]
        i, j = i + start, j + low
        cosine -= a.rest[i, cuts[0]] * b.rest[j, cuts[0]]
        if a is b:
            i, j, cosine = i[i < j], j[i < j], cosine[i < j]
        for done, cut in zip(cuts, cuts[1:]):
            cosine += np.einsum("ij,ij->i", a.turned[i, done:cut], b.turned[j, done:cut])
            near = cosine + a.rest[i, cut] * b.rest[j, cut] >= min_cosine - SLACK
            i, j, cosine = i[near], j[near], cosine[near]
        unsure = np.flatnonzero(cosine < min_cosine + SLACK)
        exact = np.einsum("ij,ij->i", a.unit[i[unsure]], b.unit[j[unsure]])
        apart = unsure[exact < min_cosine]
        yield np.delete(i, apart), np.delete(j, apart)


def linked_vectors(tiles: list[tuple[Tile, np.ndarray]], min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of one or two tiles, with their numbers of copies: the copies linked to each, and its root.

    The tiles' vectors are numbered one after the other. The root is the
    smallest number that a vector reaches by the links found here.
    """
    (a, a_copies), (b, b_copies) = tiles[0], tiles[-1]
    offset = 0 if a is b else len(a_copies)
    copies = a_copies if a is b else np.concatenate([a_copies, b_copies])
    links, roots = np.zeros(len(copies), np.int64), np.arange(len(copies))
    for i, j in close_pairs(a, b, min_cosine):
        i, j = a.order[i], b.order[j] + offset
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        roots = merged_roots(roots, i, j)
    return links, roots


def is_comparable(vector: Column | str) -> Column:
    """True for vectors with a direction: finite numbers throughout, not all of them 0."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(table: pa.Table, size: int, dtype: type) -> pa.Table:
    """One row for all vectors of a tile; shorter ones end in zeros."""
    lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
    vectors = np.zeros((table.num_rows, size), dtype)
    vectors[np.arange(size) < lengths[:, None]] = table["vector"].combine_chunks().flatten().to_numpy()
    columns = (table[c].to_numpy().astype(np.int64) for c in ("tile", "number", "copies"))
    tile, number, copies = columns
    blobs = {"numbers": number, "copies": copies, "vectors": vectors}
    return pa.table({"tile": tile[:1], **{name: pa.array([x.tobytes()]) for name, x in blobs.items()}})


def _tile_links(table: pa.Table, axes: np.ndarray, dtype: type, min_cosine: float) -> pa.Table:
    tiles, numbers = [], []
    for row in table.to_pylist():
        vectors = np.frombuffer(row["vectors"], dtype).reshape(-1, len(axes))
        tiles.append((Tile.of(vectors, axes), np.frombuffer(row["copies"], np.int64)))
        numbers.append(np.frombuffer(row["numbers"], np.int64))
    links, roots = linked_vectors(tiles, min_cosine)
    number, linked = np.concatenate(numbers), np.flatnonzero(links)
    return pa.table({"number": number[linked], "links": links[linked], "root": number[roots[linked]]})


def _links_between(distinct: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """(number, links, root) for each distinct vector and pair of tiles in which it has links."""
    element = distinct.schema["vector"].dataType.elementType
    dtype = np.float32 if isinstance(element, T.FloatType) else np.float64
    size = distinct.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("length")).first()
    length, count = size["length"] or 1, max(1, -(-size["rows"] // tile_rows))
    sample = distinct.orderBy(F.xxhash64("number")).limit(AXES_FROM).select("vector").collect()
    padded = [[*row.vector, *[0.0] * (length - len(row.vector))] for row in sample]
    axes = principal_axes(unit_vectors(np.array(padded, np.float64))) if padded else np.eye(length)

    def pack(table: pa.Table) -> pa.Table:
        return _packed(table, length, dtype)

    def compare(table: pa.Table) -> pa.Table:
        return _tile_links(table, axes, dtype, min_cosine)

    tile = F.pmod(F.xxhash64("number", F.lit(1)), F.lit(count)).alias("tile")
    tiles = stored(
        distinct.select(tile, "*").groupBy("tile").applyInArrow(
            pack, "tile long, numbers binary, copies binary, vectors binary"
        ),
        "tiles",
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("other")
    pairs = tiles.select("*", other).withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    return pairs.groupBy("low", "high").applyInArrow(compare, "number long, links long, root long")


def vector_groups(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = 0.9,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Each row's ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their cosine is at least ``min_cosine``, which must
    be above 0. ``n_links`` counts the other rows linked directly, copies
    included; ``component_id`` is the smallest key reachable by links, and
    ``kept`` marks the row that has it. Vectors that are null, zero or hold null
    or non-finite numbers link with nothing. A shorter vector counts as if it
    ended in zeros. Rows without a key are compared too; a group of only such
    rows has a null ``component_id``, and they are all kept.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}")
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    classes = rows.where(is_comparable("vector")).groupBy("vector").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    distinct = stored(classes.withColumn("number", F.monotonically_increasing_id()), "distinct-vectors")
    found = stored(_links_between(distinct.select("number", "copies", "vector"), min_cosine, tile_rows), "vector-links")
    counts = found.groupBy("number").agg(F.sum("links").alias("links"))
    links = found.where("number <> root").select(F.col("number").alias("a"), F.col("root").alias("b")).distinct()
    roots = connected_components(stored(links, "links")).withColumnRenamed("node", "number")
    named = distinct.join(roots, "number", "left").withColumn("root", F.coalesce("root", "number"))
    components = named.groupBy("root").agg(F.min("first").alias("component"))
    facts = named.join(components, "root").join(counts, "number", "left").select(
        "vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    joined = rows.join(facts, "vector", "left")
    component = F.when(F.col("links").isNull(), F.col("key")).otherwise(F.col("component"))
    return joined.select(
        F.col("key").alias(key),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_groups(read_table(spark, folder, "embeddings"))

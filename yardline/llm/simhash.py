"""Near-duplicate groups by SimHash fingerprints and a binary trie self-join.

Fingerprints are the leaves of a binary trie. The join walks pairs of trie
nodes together from the top, counts the bits in which their prefixes differ,
and drops a pair as soon as that count exceeds the budget. Two fingerprints
within the budget differ in at most half of it in one of their 32-bit halves,
so the walk is done twice, once from each half, and each walk allows only that
smaller count in its leading half.

The trie's top levels are spread over the cluster: each pair of nodes at the
cut is one group of rows. Groups return links to one representative instead of
all pairs, and ``connected_components`` merges them.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.workspace import stored
from yardline.sources.tables import read_table

HASH_SEED = 42
DEEPEST_CUT = 16
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of a whole text, as an unsigned number.

    Words are split at ASCII white space and A-Z are lower-cased. Each bit is
    set when it is set in over half of the shingles' XXH64 hashes, repeats
    included. A text shorter than a shingle is one shingle; a text without
    words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, length: end + 1 + length))
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = list(zip(starts, ends[min(shingle_words, len(words)) - 1 :]))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(spans), SHINGLES_AT_ONCE):
        block = spans[i : i + SHINGLES_AT_ONCE]
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in block], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view("<u8")[0])


def simhash_of(text: Column | str, shingle_words: int = 4) -> Column:
    """``simhash`` as a column, with the 64 bits held in a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints.asNondeterministic()(text)


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = 4, node_size: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits of each other.

    ``fingerprints`` has one distinct long column, ``fingerprint``. Not every
    close pair is listed, but every close pair is connected by the links. The
    trie is cut where its largest node holds at most ``node_size``
    fingerprints, or at the deepest level allowed.
    """
    halves = [("fingerprint", max_distance // 2)]
    if max_distance > 0:
        halves.append((F.shiftrightunsigned("fingerprint", 32).bitwiseOR(F.shiftleft("fingerprint", 32)), (max_distance - 1) // 2))
    links = None
    for turned, (value, lead) in enumerate(halves):
        values = fingerprints.select((F.col(value) if isinstance(value, str) else value).alias("value"))
        depth = _cut_depth(values, node_size)
        masks = [sum(1 << b for b in bits) for n in range(min(lead, depth) + 1) for bits in combinations(range(depth), n)]
        node = F.shiftrightunsigned("value", 64 - depth)
        other = node.bitwiseXOR(F.col("mask"))
        pairs = values.withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks]))).select(
            F.least(node, other).alias("low"), F.greatest(node, other).alias("high"), "value"
        )

        found = pairs.groupBy("low", "high").applyInArrow(_node_join(depth, lead, max_distance, turned), "a long, b long")
        links = found if links is None else links.unionByName(found)
    return links.distinct()


def _node_join(depth: int, lead: int, budget: int, turned: int):
    """``trie_links`` for one group of rows, which holds one node or two; ``turned`` values get their halves back."""

    def join_nodes(nodes, group):
        values = np.sort(group["value"].to_numpy().view(np.uint64))
        present = np.unique(values >> np.uint64(64 - depth))
        if len(present) < len(set(nodes)):
            values = values[:0]  # nothing in the other node
        a, b = trie_links(values, depth, lead, budget)
        if turned:
            a, b = (x >> np.uint64(32) | x << np.uint64(32) for x in (a, b))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return join_nodes


def _cut_depth(values: DataFrame, node_size: int) -> int:
    """The first level from 4 on whose largest node is small enough; reads at most 65,536 counts."""
    cells = values.groupBy(F.shiftrightunsigned("value", 64 - DEEPEST_CUT).alias("cell")).count().collect()
    counts = np.zeros(1 << DEEPEST_CUT, np.int64)
    for cell, count in cells:
        counts[cell] = count
    return next((d for d in range(4, DEEPEST_CUT) if counts.reshape(1 << d, -1).sum(1).max() <= node_size), DEEPEST_CUT)


def trie_links(values: np.ndarray, depth: int, lead: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Joins the one or two trie nodes at ``depth`` that the sorted distinct ``values`` fall into.

    Fingerprints link when they differ in at most ``budget`` bits, at most
    ``lead`` of them in the leading 32. Each value with a link is returned
    with the smallest value that it reaches. Single-bit links come first; the
    full walk then skips node pairs that already belong to one group, so a
    dense group costs no quadratic work.
    """
    roots = np.arange(len(values))
    if not len(values):
        return values, values
    for allowed in sorted({min(1, budget), budget}):
        i, j = _walk(values, roots, depth, min(lead, allowed), allowed)
        roots = merged_roots(roots, i, j)
    linked = np.flatnonzero(roots != np.arange(len(values)))
    return values[linked], values[roots[linked]]


def _walk(values, roots, depth, lead, budget):
    """All links between unconnected groups, as index pairs; nodes are ranges of ``values``."""
    n = len(values)
    middle = int(np.searchsorted(values >> np.uint64(64 - depth), (values[-1] >> np.uint64(64 - depth))))
    # One node is joined with itself; two nodes only with each other, as each has a group of its own.
    first = (0, n, 0, n) if middle == 0 else (0, middle, middle, n)
    changes = np.concatenate([[0], np.cumsum(roots[1:] != roots[:-1])])
    differing = int(np.bitwise_count((values[0] ^ values[-1]) >> np.uint64(64 - depth)))
    stack = [(depth, np.array([[*first, differing]], np.int64).T)]
    found = []
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > 1 << 20:
            stack += [(level, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        a, b, c, d, count = pairs
        leaves = (b - a == 1) & (d - c == 1)
        i, j = a[leaves], c[leaves]
        found.append(np.stack([i, j])[:, (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)])
        one_group = (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1]) & (roots[a] == roots[c])
        a, b, c, d, count = pairs[:, ~leaves & ~one_group]
        if not len(a) or level == 64:
            continue
        zeros = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - level) & np.uint64(1)) == 0)])
        ab, cd = a + zeros[b] - zeros[a], c + zeros[d] - zeros[c]
        below = np.concatenate(
            [
                np.stack([a, ab, c, cd, count]),
                np.stack([ab, b, cd, d, count]),
                np.stack([a, ab, cd, d, count + 1]),
                np.stack([ab, b, c, cd, count + 1])[:, a != c],
            ],
            axis=1,
        )
        a, b, c, d, count = below
        below = below[:, (a < b) & (c < d) & (count <= (lead if level < 32 else budget))]
        if below.shape[1]:
            stack.append((level + 1, below))
    return np.concatenate(found, axis=1)


def merged_roots(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each index reaches over the old groups and the new links."""
    while True:
        low = np.minimum(roots[i], roots[j])
        merged = roots.copy()
        np.minimum.at(merged, roots[i], low)
        np.minimum.at(merged, roots[j], low)
        merged = merged[merged[roots]]
        if (merged == roots).all():
            return roots
        roots = merged


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b), one ``root`` that all nodes it reaches share.

    In each round every node moves to one of its neighbours or stays, whichever
    hashes lowest, and links between nodes that moved together disappear. The
    hash differs by round, so a chain shrinks by a constant share each time.
    """
    moves = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.unionByName(both.select("a", F.col("a").alias("b")))
        move = stored(
            near.groupBy(F.col("a").alias("node")).agg(F.min_by("b", F.xxhash64("b", F.lit(len(moves)))).alias("root")),
            "moves",
        )
        moves.append(move)
        links = stored(
            links.join(move.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Each row's ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints within ``max_distance`` bits are linked, and rows whose
    fingerprints are connected share a component, named by its smallest key.
    Rows with equal fingerprints are always connected, texts without words
    (fingerprint 0) included. Rows without a key are returned too; a component
    of only such rows has a null id.
    """
    rows = stored(documents.select(F.col(key).alias("key"), simhash_of("text", shingle_words).alias("fingerprint")), "simhash")
    distinct = rows.groupBy("fingerprint").agg(F.min("key").alias("first"))
    links = stored(linked_fingerprints(distinct.select("fingerprint"), max_distance), "links")
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = named.groupBy("root").agg(F.min("first").alias("component_id"))
    names = named.join(components, "root").select("fingerprint", "component_id")
    return rows.join(names, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def keep_first_of_group(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Of rows that repeat both ``doc_id`` and text, one is kept. Rows without a
    ``doc_id`` can't be told apart and are all kept.
    """
    groups = near_duplicate_groups(documents)
    first = stored(groups.where("doc_id = component_id").groupBy("doc_id").count(), "first")
    # Their ids grow with the documents, so they are never broadcast, however few they seem.
    kept = documents.join(first.where("count = 1").hint("merge"), "doc_id", "left_semi").select(documents.columns)
    repeated = first.where("count > 1")
    if not repeated.isEmpty():
        copies = documents.join(repeated, "doc_id", "left_semi").select(documents.columns)
        kept = kept.unionByName(copies.dropDuplicates(["doc_id", "text"]))
    unnamed = documents.where("doc_id IS NULL")
    return kept if unnamed.isEmpty() else kept.unionByName(unnamed)

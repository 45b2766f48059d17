"""Fingerprints against a plain count, and groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import by_id, documents, prose
from yardline.llm.simhash import (
    connected_components,
    keep_first_of_group,
    linked_fingerprints,
    near_duplicate_groups,
    simhash,
)


def plain_simhash(text: str) -> int:
    words = text.split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def groups_by_all_pairs(values: list[int], distance: int) -> dict[int, int]:
    all_ = np.array(values, np.uint64)
    near = np.bitwise_count(all_[:, None] ^ all_) <= distance
    root = np.arange(len(values))
    while (low := np.where(near, root, len(values)).min(1)).tolist() != root.tolist():
        root = low
    return dict(zip(values, root.tolist()))


@pytest.mark.parametrize("text", ["", "one", "a b c", "a b c d", "a b c d a b c d a b c d", prose(1, 300), "é ß 日本 x y z"])
def test_fingerprint(text):
    assert simhash(text) == plain_simhash(text) == simhash(text.replace(" ", "\t\n")) == simhash(text.replace("a", "A"))


def fingerprints(count: int) -> list[int]:
    """Random ones, chains of small steps, and a dense cloud around one value."""
    pick = random.Random(5)
    values = {pick.getrandbits(64) for _ in range(count)} | {0, 2**64 - 1, 15, 31}
    for start in list(values)[:20]:
        for _ in range(6):
            for bit in pick.sample(range(64), pick.randint(1, 5)):
                start ^= 1 << bit
            values.add(start)
    centre = pick.getrandbits(64)
    values |= {centre ^ 1 << a ^ 1 << b for a in range(20) for b in range(20, 30)}
    return sorted(values)


@pytest.mark.parametrize(("distance", "node_size"), [(0, 100), (3, 40), (4, 100_000)])
def test_groups_equal_those_of_all_pairs(spark, distance, node_size):
    values = fingerprints(300)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = connected_components(linked_fingerprints(rows, distance, node_size)).collect()
    root = dict(zip(signed, signed)) | {r["node"]: r["root"] for r in found}
    wanted = groups_by_all_pairs(values, distance)
    pairs = {(wanted[v], root[s]) for v, s in zip(values, signed)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(500, 501)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert len({roots[i] for i in range(41)}) == 1 and roots[500] == roots[501] != roots[0]


def test_documents_with_odd_rows(spark):
    text = prose(2, 400)
    near = text + " riverriver"
    rows = documents(spark, [(5, text, None), (3, near, None), (9, prose(3, 50), None), (7, None, None), (8, " \n", None), (None, text, None), (9, prose(3, 50), None)])
    rows = rows.withColumn("fingerprint", F.lit("clash"))
    found = near_duplicate_groups(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    assert by_id(near_duplicate_groups(rows))[7].fingerprint == "0" * 16
    kept = keep_first_of_group(rows)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 7, 9] and kept.columns == rows.columns


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0 == keep_first_of_group(documents(spark, [])).count()

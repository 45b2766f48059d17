"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.llm.rows import documents, prose
from yardline.llm.lexical_search import ImpactGrid, benchmark_matches, search_documents, terms_of
from yardline.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(CAPITALS))


def by_scoring_all(texts: list[tuple], items: dict, count: int = 20) -> set:
    """(item_id, rank, doc_id, score) from the score of every document."""
    held = {key: Counter(plain_terms(text)) for key, text in texts}
    n = sum(bool(c) for c in held.values())
    length = sum(map(Counter.total, held.values()))
    holding = Counter(term for c in held.values() for term in c)
    found = set()
    for item, text in items.items():
        scores = []
        for key, counts in held.items():
            m = 75 + 25 * counts.total() * n // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in plain_terms(text) if counts[t]
            )
            scores.append((-score, key))
        found |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:count], 1) if score}
    return found


@pytest.mark.parametrize("text", ["", "A-b_C3 d", "Ünïcode É\xa0x\x85y", "日本 語!", "a\tb\x00c\x7fd{e}", "İ ſ K"])
def test_terms(text):
    assert [t.decode() for t in terms_of(text.encode())] == plain_terms(text)


@pytest.mark.parametrize("seed", range(8))
def test_grid_finds_the_best_columns(seed):
    rng = np.random.default_rng(seed)
    rows, columns = int(rng.integers(1, 70)), int(rng.integers(1, 900))
    grid = rng.integers(1, 50, (rows, columns)) * (rng.random((rows, columns)) < 0.2)
    grid[0, 0] = 7
    terms, places = np.nonzero(grid)
    shuffled = rng.permutation(len(terms))
    treap = ImpactGrid(terms[shuffled], places[shuffled], grid[terms, places][shuffled])
    for _ in range(20):
        wanted = rng.choice(rows, min(rows, int(rng.integers(1, 9))), replace=False)
        weights = rng.integers(0, 9, len(wanted))
        scores = weights @ grid[wanted]
        last = max(1, np.sort(scores)[::-1][: 5][-1])
        found, their_scores = treap.search(wanted, weights, 5)
        assert dict(zip(found.tolist(), their_scores.tolist())) == {c: s for c, s in enumerate(scores.tolist()) if s >= last}


@pytest.mark.parametrize(("query_bytes", "grid_postings"), [(1, 1), (1 << 20, 300), (1 << 20, 1 << 20)])
def test_ranks_equal_those_of_scoring_all(spark, query_bytes, grid_postings):
    pick = random.Random(1)
    texts = [*(prose(k % 70, pick.choice([1, 5, 40, 400])) for k in range(150)), "", "!?", "Ü-ü 12", "x" * 9000]
    rows = [*((k, t, None) for k, t in enumerate(texts)), (900, None, None)]
    items = {1: prose(3, 30), 2: prose(4, 3).upper() + " " + prose(4, 3), 3: "Ü ü 12 12", 4: "nowhere", 5: "", 6: None}
    table = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    options = {"query_bytes": query_bytes, "grid_postings": grid_postings}
    found = search_documents(documents(spark, rows).repartition(3), table, **options).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == by_scoring_all([r[:2] for r in rows], items)


def test_odd_tables(spark):
    items = spark.createDataFrame([("a", "river stone"), (None, "stone"), ("a", "glass")], "item_id string, text string")
    docs = documents(spark, [(None, "stone", None), (7, "stone", None), (8, "river glass stone", None), (9, "x", None)])
    found = search_documents(docs.withColumnRenamed("lang", "rank"), items).collect()
    assert {(r.item_id, r.rank, r.doc_id) for r in found} == {
        ("a", 1, 8), ("a", 2, 7), ("a", 3, None), (None, 1, 7), (None, 2, None), (None, 3, 8),
    }
    assert search_documents(docs.limit(0), items).count() == search_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_benchmark_table(spark, folder):
    path = str(data_dir() / folder)
    texts = [tuple(r) for r in read_table(spark, path, "documents").select("doc_id", "text").collect()]
    items = {r.item_id: r.text for r in read_table(spark, path, "benchmark").collect()}
    assert set(map(tuple, benchmark_matches(spark, path).collect())) == by_scoring_all(texts, items)

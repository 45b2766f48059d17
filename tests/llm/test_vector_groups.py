"""Vector groups against all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from yardline.llm.vector_groups import embedding_duplicates, vector_groups
from yardline.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_all_pairs(rows, min_cosine=0.9) -> dict:
    """(n_links, component_id) for each key, from the whole matrix of cosines."""
    whole = [v is not None and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    length = max([len(v) for _, v in rows if v is not None], default=1)
    x = np.array([[*v, *[0] * (length - len(v))] if ok else [0.0] * length for (_, v), ok in zip(rows, whole)])
    norms = np.sqrt((x * x).sum(1))
    linked = (x @ x.T >= min_cosine * np.outer(norms, norms)) & np.outer(whole, whole)
    np.fill_diagonal(linked, True)
    root = np.array([key for key, _ in rows])
    while (low := np.where(linked, root, root.max()).min(1)).tolist() != root.tolist():
        root = low
    return {key: (int(n), int(r)) for (key, _), n, r in zip(rows, linked.sum(1) - 1, root)}


def groups(frame, **options) -> dict:
    found = vector_groups(frame, **options).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    return {r.vec_id: (r.n_links, r.component_id) for r in found}


@pytest.mark.parametrize(("size", "tile_rows"), [(1, 50), (3, 17), (16, 8192), (40, 64)])
def test_groups_equal_those_of_all_pairs(spark, size, tile_rows):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(12, size))
    # Clouds of several widths around their centres, so that many cosines lie near 0.9.
    clouds = [c * rng.uniform(0.1, 9) + rng.normal(size=(20, size)) * width for c in centres for width in (0.05, 0.3)]
    vectors = np.concatenate([*clouds, rng.normal(size=(60, size))]).astype(np.float32).tolist()
    rows = list(enumerate([*vectors, *vectors[:30], *vectors[:30], [0.0] * size, [float("nan")] * size, None], 5))
    found = groups(spark.createDataFrame([(k, v, None) for k, v in rows], SCHEMA).repartition(3), tile_rows=tile_rows)
    assert found == by_all_pairs(rows)


def test_odd_vectors(spark):
    inf = float("inf")
    rows = [
        (1, []), (2, [None, 1.0]), (3, [inf, 1.0]), (4, [0.0, 0.0]), (5, [1e-30, 0.0]), (6, [3e38, 0.0, 0.0]),
        (7, [2.0]), (8, [-1.0, 0.0]), (9, [0.0, 1.0]), (10, [-0.0, 1.0]),
    ]
    frame = spark.createDataFrame([(k, v, 1) for k, v in rows], SCHEMA)
    assert groups(frame) == {
        1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (0, 4), 5: (2, 5), 6: (2, 5), 7: (2, 5), 8: (0, 8), 9: (1, 9), 10: (1, 9),
    }
    assert vector_groups(frame.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, [1.0], 1), (None, [1.0], 1), (4, [1.0], 1), (None, None, 1)], SCHEMA)
    found = vector_groups(unnamed.withColumnRenamed("label", "component")).collect()
    assert sorted(map(tuple, found), key=repr) == [(4, 2, 4, True), (None, 0, None, True), (None, 2, 4, False), (None, 2, 4, False)]
    with pytest.raises(ValueError, match="min_cosine"):
        vector_groups(frame, min_cosine=0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_table_of_embeddings(spark, folder):
    path = str(data_dir() / folder)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, path, "embeddings").collect()]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates(spark, path).collect()}
    assert found == by_all_pairs(rows)

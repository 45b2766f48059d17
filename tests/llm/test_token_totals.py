"""Token totals after inserts, deletes, revised counts, repeats and an interrupted batch."""

from __future__ import annotations

import pytest

from yardline.llm.token_totals import apply_batch, stored_batches, token_count, token_totals
from yardline.llm.tokens import tokenizer_file
from yardline.llm.workspace import new_folder

CHANGES = "source string, lang string, tokenizer string, tokens_before long, tokens_after long"


def totals(spark, state):
    return {tuple(r)[:3]: tuple(r)[3:] for r in token_totals(spark, state).collect()}


def test_signed_batches(spark):
    state = new_folder(spark, "totals")
    assert totals(spark, state) == {}
    inserts = [("a", "en", "v1", None, 10), ("a", "en", "v1", None, 10), ("a", None, "v1", None, 0), (None, "en", "v1", None, 5)]
    later = [("a", "en", "v1", 10, None), ("a", "en", "v1", 10, 7), (None, "en", "v1", 5, None), ("b", "en", "v2", None, None)]
    first, second = (spark.createDataFrame(rows, CHANGES) for rows in (inserts, later))
    apply_batch(second, state, 2)
    apply_batch(first, state, 1)
    wanted = {("a", "en", "v1"): (1, 7), ("a", None, "v1"): (1, 0)}
    assert totals(spark, state) == wanted
    apply_batch(second, state, 2)
    apply_batch(first.limit(0), state, 3)
    assert totals(spark, state) == wanted and len(stored_batches(spark, state)) == 3


def test_an_interrupted_batch_counts_once_applied_again(spark):
    state = new_folder(spark, "totals")
    broken = spark.createDataFrame([("a", "en", "v1", None, 10)] * 3, CHANGES).selectExpr(
        "source", "lang", "tokenizer", "tokens_before", "IF(tokens_after > 0, raise_error('stopped for the test'), 0L) AS tokens_after"
    )
    with pytest.raises(Exception, match="stopped for the test"):
        apply_batch(broken, state, 1)
    assert totals(spark, state) == {}
    apply_batch(spark.createDataFrame([("a", "en", "v1", None, 10)], CHANGES), state, 1)
    assert totals(spark, state) == {("a", "en", "v1"): (1, 10)}


def test_token_count(spark):
    rows = spark.createDataFrame([(0, None), (1, ""), (2, "two words"), (3, "a " * 30_000)], "n long, text string")
    assert [r[0] for r in rows.orderBy("n").select(token_count("text", tokenizer_file())).collect()] == [0, 0, 2, 30_000]

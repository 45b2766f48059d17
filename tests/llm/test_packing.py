"""Packing: bins against a lower bound, ids against the tokenizer, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, prose
from yardline.llm.packing import pack, pack_documents
from yardline.llm.tokens import WordTokenizer, tokenizer_file

ODD_TEXTS = [
    "", " ", "\n\n", "Don't STOP,now... it's 3.14!", "a\tb\xa0c d\r\ne", "ΟΔΟΣ ΣΑΣ, Σ.", "İstanbul Straße ÅÅ ﬁ",
    "é ́e J̌", "<|endoftext|> x<|startoftext|>y", "日本語 テキスト, 한국어!", "word" * 500, "((a)) [b], 'c' \"d\".", "a''s 's ll'll",
]


def test_words_encode_like_whole_texts():
    path = tokenizer_file()
    whole, fast = Tokenizer.from_file(path), WordTokenizer(path)
    for text in [*ODD_TEXTS, " ".join(ODD_TEXTS), prose(1, 500)]:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text
    assert fast.encode(None) == b""


def test_a_tokenizer_that_joins_words_is_refused():
    with pytest.raises(ValueError, match="independently"):
        WordTokenizer(tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize("seed", range(30))
def test_pack(seed):
    pick = random.Random(seed)
    capacity = pick.choice([10, 100, 2048])
    lengths = [max(1, min(capacity, int(pick.expovariate(3 / capacity)))) for _ in range(pick.choice([0, 1, 7, 900]))]
    sequences = pack(lengths, capacity)
    assert sorted(i for s in sequences for i in s) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in s) <= capacity for s in sequences)
    assert all(sum(3 * lengths[i] > capacity for i in s) <= 2 for s in sequences)
    assert sum(2 * sum(lengths[i] for i in s) <= capacity for s in sequences) <= 1
    assert len(sequences) <= max(1, 1.1 * sum(lengths) / capacity + 1)


@pytest.mark.parametrize("window", [64, 1 << 20])
def test_documents_read_back_from_sequences(spark, window):
    texts = [*ODD_TEXTS, None, *(prose(k, 2 + 7 * k) for k in range(30))]
    rows = documents(spark, [*((k, t, None) for k, t in enumerate(texts)), (None, "no id", None), (3, "again", None)])
    packed = pack_documents(rows.repartition(3), tokenizer_file(), capacity=32, window_tokens=window).collect()
    ids = lambda row: np.frombuffer(row.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for k, text in enumerate(texts):
        if k != 3:
            pieces = sorted((r for r in packed if r.doc_id == k), key=lambda r: r.piece)
            wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert [i for r in pieces for i in ids(r)] == wanted
            assert [(r.piece, r.start) for r in pieces] == [(n, 32 * n) for n in range(len(pieces))]
    assert sum(r.doc_id is None for r in packed) == 1
    sequences = {}
    for row in sorted(packed, key=lambda r: r.offset):
        assert row.offset == sequences.get(row.sequence_id, 0) and row.length == len(ids(row))
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 32


def test_documents_stored_by_length_share_sequences(spark):
    long, short = "river " * 13, "river " * 5
    apart = documents(spark, [long] * 40 + [short] * 40).repartitionByRange(2, "doc_id")
    packed = pack_documents(apart, tokenizer_file(), capacity=20)
    assert {r.length for r in packed.select("length").distinct().collect()} == {14, 6}
    assert packed.select("sequence_id").distinct().count() == 40


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), tokenizer_file()).count() == 0

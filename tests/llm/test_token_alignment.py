"""Token alignment against whole texts encoded with the tokenizers' own libraries and compared byte by byte."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tests.llm.rows import by_id, documents, prose
from tests.llm.test_packing import ODD_TEXTS
from yardline.llm.token_alignment import (
    PIECES,
    RANKS,
    Incidence,
    PairLexicon,
    TokenPair,
    align_tokenizers,
    document_alignments,
    linked_tokens,
)
from yardline.llm.tokens import tokenizer_file
from yardline.sources.tables import read_table

FILES = tokenizer_file(RANKS), tokenizer_file(PIECES)
SPACES = ["  two  spaces ", " x\n\n  y\t z \n", "\n", " ", "a  b", "x\x1c y", "tab\t\tend\t", "don't  'll've", "1 22  333"]
TEXTS = [*ODD_TEXTS, *SPACES, "a▁b", "<s> </s> <0x41> <unk>", "emoji 👩‍🚀🏽 ok", "\x00", "é" * 40, "x" * 3000, "word, " * 300]


def _byte_level() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Plain:
    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
        self.bytes = _byte_level()

    def tokens(self, text: str | None) -> tuple[list, list]:
        """(id, start, end) of both tokenizers' tokens."""
        if not text:
            return [], []
        a = [(i, bytes(map(self.bytes.get, self.a.id_to_token(i)))) for i in self.a.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in self.b.encode(text):
            piece = self.b.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            return [], []
        return tuple([(i, int(end) - len(t), int(end)) for (i, t), end in zip(side, np.cumsum([len(t) for _, t in side]))] for side in (a, b))


def by_bytes(texts: dict) -> tuple[dict, Counter]:
    """The facts and groups of each text, and in how many texts each pair of ids is linked."""
    plain, links, groups = Plain(), {}, {}
    for key, text in texts.items():
        a, b = plain.tokens(text)
        links[key] = [(i, j) for i, start, end in a for j, s, e in b if s < end and start < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        parts = [[[str(i) for i, _, e in side if low < e <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        groups[key] = len(a), len(b), len(parts), ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in parts)
    counts = Counter(pair for found in links.values() for pair in set(found))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    facts = {}
    for key, found in links.items():
        *sizes, text = groups[key]
        facts[key] = (*sizes, len(found), sum(counts[p] == highest[p[0]] for p in found), sum(counts[p] for p in found), text)
    return facts, counts


@pytest.mark.parametrize("pairs_at_once", [100, 10**6])
def test_alignments_equal_those_of_bytes(spark, pairs_at_once, monkeypatch):
    texts = dict(enumerate([*TEXTS, *(prose(k, 40) for k in range(5)), prose(1, 40), None], 1))
    facts, counts = by_bytes(texts)
    rows = documents(spark, [(k, t, None) for k, t in texts.items()]).repartition(3)
    found = by_id(align_tokenizers(rows, *FILES, pairs_at_once=pairs_at_once))
    assert {k: tuple(r)[1:] for k, r in found.items()} == facts
    b_size = Plain().b.get_piece_size()
    assert {divmod(r.pair, b_size): r.documents for r in linked_tokens(rows, *FILES).collect()} == counts


def test_words_are_learned_again_when_forgotten():
    lexicon = PairLexicon(TokenPair(*FILES), by_group=False)
    for text in (prose(1, 50), prose(2, 50), prose(1, 50)):
        lexicon._know(set(text.split(" ")))
        lexicon.forget()
        lexicon._know(set(text.split(" ")))
        assert len(lexicon.starts) == len(lexicon.known) + 1 == len(set(text.split(" "))) + 1


def test_tokens_of_a_group_are_all_linked(spark):
    rows = documents(spark, ["unbelievable"])
    by_group, by_byte = (linked_tokens(rows, *FILES, by_group=g).count() for g in (True, False))
    (n_a, n_b, n_groups, *_, groups) = by_bytes({1: "unbelievable"})[0][1]
    sides = [[len(set(side.split(","))) for side in group.split("|")] for group in groups.split(";")]
    assert by_group == sum(a * b for a, b in sides) >= by_byte and n_groups == len(sides)


@pytest.mark.parametrize("seed", range(5))
def test_products_of_sparse_matrices(seed):
    rng = np.random.default_rng(seed)
    a, b = (rng.random(shape) < 0.3 for shape in ((7, 9), (5, 9)))
    sparse = [Incidence(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (a, b)]
    rows, columns, values = sparse[0].times(sparse[1].transposed(9))
    product = np.zeros((7, 5), int)
    product[rows, columns] = values
    assert (product == a.astype(int) @ b.T.astype(int)).all() and (values > 0).all()


def test_empty_and_odd_tables(spark):
    assert align_tokenizers(documents(spark, []), *FILES).count() == 0
    none = align_tokenizers(documents(spark, [None, ""]).withColumnRenamed("lang", "key"), *FILES).collect()
    assert [tuple(r)[1:] for r in none] == [(0,) * 6 + ("",)] * 2


def test_the_table_of_documents(spark, tmp_path):
    path = str(data_dir() / "odd")
    sample = read_table(spark, path, "documents").where("length(text) < 600 or text is null").repartition(4)
    sample.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r.doc_id: r.text for r in sample.collect()}
    facts, _ = by_bytes(texts)
    digest = lambda groups: groups and sha256(groups.encode()).hexdigest()
    found = by_id(document_alignments(spark, str(tmp_path)))
    assert {k: tuple(r)[1:] for k, r in found.items()} == {k: (*f[:-1], digest(f[-1])) for k, f in facts.items()}

"""Results over whole tables against plain Python versions, every column compared."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tests.llm.test_simhash import groups_by_all_pairs, plain_simhash
from yardline.llm.decontamination import document_contamination
from yardline.llm.language import document_languages
from yardline.llm.packing import packed_documents
from yardline.llm.quality import document_quality
from yardline.llm.secrets import document_secrets
from yardline.llm.simhash import document_duplicates
from yardline.llm.tokens import tokenizer_file
from yardline.llm.warc import archived_pages
from yardline.sources.tables import read_table

CAPITALS = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SECRETS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request) -> str:
    return str(data_dir() / request.param)


def column(spark, folder, table, key, value) -> dict:
    return {r[0]: r[1] for r in read_table(spark, folder, table).select(key, value).collect()}


def results(frame, *columns) -> dict:
    rows = frame.select(*columns).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_archives(spark, folder):
    pages = column(spark, folder, "pages", "page_id", "html")
    payloads = {key: (html or "").encode() for key, html in pages.items()}
    first = {}
    for key in sorted(payloads):
        first.setdefault(payloads[key], key)
    expected = {
        key: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == key else "revisit", None if first[p] == key else first[p])
        for key, p in payloads.items()
    }
    found = archived_pages(spark, folder)
    assert results(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_languages_mark_the_held_out_quarter(spark, folder):
    texts = column(spark, folder, "documents", "doc_id", "text")
    found = results(document_languages(spark, folder), "doc_id", "held_out", "lang_pred", "score")
    assert {k: r[0] for k, r in found.items()} == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in texts}
    assert all((found[k][1] == "und") == (not any(map(str.isalpha, text or ""))) for k, text in texts.items())
    assert all(0 <= score <= 1 for *_, score in found.values())


def test_packed_pieces(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = column(spark, folder, "documents", "doc_id", "text")
    encoded = tokenizer.encode_batch_fast([text or "" for text in texts.values()], add_special_tokens=False)
    expected = {}
    for key, encoding in zip(texts, encoded):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected[key, piece] = start, len(part), zlib.crc32(part.tobytes())
    rows = packed_documents(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    filled = Counter()
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048 and len(filled) <= 1.02 * filled.total() / 2048 + 1


def test_near_duplicates(spark, folder):
    texts = column(spark, folder, "documents", "doc_id", "text")
    prints = {k: plain_simhash(" ".join(WORD.findall((t or "").translate(CAPITALS)))) for k, t in texts.items()}
    root = groups_by_all_pairs(sorted(set(prints.values())), 4)
    smallest = {}
    for key in sorted(prints):
        smallest.setdefault(root[prints[key]], key)
    expected = {k: (f"{v:016x}", smallest[root[v]]) for k, v in prints.items()}
    assert results(document_duplicates(spark, folder), "doc_id", "fingerprint", "component_id") == expected


def test_secrets(spark, folder):
    expected = {}
    for key, text in column(spark, folder, "documents", "doc_id", "text").items():
        spans = sorted(
            (m.start(), rank, m.end(), kind)
            for rank, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
            for m in re.finditer(pattern, text or "") if len(m[group]) >= least
        )
        counts = Counter(kind for *_, kind in spans)
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        expected[key] = (*(counts[kind] for kind in SECRETS), sha256(written), written)
    found = results(document_secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert {k: r[:4] for k, r in found.items()} == {k: r[:4] for k, r in expected.items()}
    for key, (*_, spans) in found.items():
        kept = [span for span in spans.split(",") if span.split(":")[0] in SECRETS]
        assert ",".join(kept) == expected[key][-1]


def test_benchmark_passages(spark, folder):
    windows = {}
    for item, text in column(spark, folder, "benchmark", "item_id", "text").items():
        words = LETTERS.findall((text or "").translate(CAPITALS))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    expected = {}
    for key, text in column(spark, folder, "documents", "doc_id", "text").items():
        words = LETTERS.findall((text or "").translate(CAPITALS))
        hit, items = set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        expected[key] = (len(words), len(hit), len(items), sha256(",".join(sorted(items))), 0 < len(hit) and 20 * len(hit) >= len(words))
    columns = "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    assert results(document_contamination(spark, folder), "doc_id", *columns) == expected


def test_quality_counts(spark, folder):
    expected = {}
    for key, text in column(spark, folder, "documents", "doc_id", "text").items():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        expected[key] = (
            len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>")), lines.total() - len(lines), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words),
        )
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    found = document_quality(spark, folder)
    assert results(found, "doc_id", *columns) == expected
    assert found.where("base_failed AND kept").count() == 0

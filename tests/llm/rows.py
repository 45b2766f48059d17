"""Small tables that tests build."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone window garden light morning paper house green table music winter letter bridge silver".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(words))


def documents(spark, texts, lang="en"):
    """A documents table with ids from 1; a text may also be a whole (doc_id, text, lang) tuple."""
    rows = []
    for i, text in enumerate(texts, 1):
        doc_id, text, language = text if isinstance(text, tuple) else (i, text, lang)
        rows.append((doc_id, text, language, None, None if text is None else len(text)))
    return spark.createDataFrame(rows, DOCUMENTS)


def by_id(rows) -> dict:
    return {row[0]: row for row in rows.collect()}

"""Language identification: accuracy on unseen text, rejection, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.rows import documents
from yardline.llm.language import classifier, fit_language_model, keep_identified, language_of

LETTERS = {"aa": "abdeilmno", "zz": "gkrstuvwz"}
VOCABULARY = {
    lang: ["".join(random.Random(f"{lang}{k}").choices(letters, k=4 + k % 6)) for k in range(120)]
    for lang, letters in LETTERS.items()
}


def speech(lang: str, seed: int, words: int = 60) -> str:
    return " ".join(random.Random(f"{lang}{seed}").choices(VOCABULARY[lang], k=words))


def corpus(spark, count=40):
    texts = [(i, speech(lang, i), lang) for i in range(count) for lang in LETTERS]
    return documents(spark, [(k, text, lang) for k, (_, text, lang) in enumerate(texts)])


def test_unseen_texts_are_recognised(spark):
    model = fit_language_model(corpus(spark))
    assert [lang for lang, _ in model.dictionaries] == ["aa", "zz"]
    classify = classifier(model)
    for seed in range(1000, 1050):
        for lang in LETTERS:
            found, score, accepted = classify(speech(lang, seed))
            assert (found, accepted) == (lang, True) and 0 < score <= 1


def test_texts_without_letters_are_undetermined(spark):
    texts = [None, "", "  \n", "12 34 !!", "²³", speech("aa", 7), speech("aa", 7).upper()]
    found = documents(spark, texts).select("doc_id", language_of("text", fit_language_model(corpus(spark))).alias("x"))
    rows = {r.doc_id: tuple(r.x) for r in found.collect()}
    assert all(rows[i] == ("und", 0.0, False) for i in range(1, 6))
    assert rows[6][0] == rows[7][0] == "aa"


def test_a_tie_is_rejected(spark):
    text = speech("aa", 1)
    twins = documents(spark, [(1, text, "aa"), (2, text, "bb")])
    assert classifier(fit_language_model(twins))(speech("aa", 2)) == ("aa", 0.0, False)


def test_the_sample_is_bounded_and_copies_do_not_fill_it(spark):
    copies = documents(spark, [(i, speech("aa", 0), "aa") for i in range(300)] + [(1000 + i, speech("aa", i), "aa") for i in range(30)])
    (_, content), = fit_language_model(copies, texts_per_language=64, dictionary_bytes=4000).dictionaries
    assert len(content) <= 4000 and content.count(speech("aa", 0, 5).encode()) == 1


def test_keeps_clean_rows_with_all_columns(spark):
    rows = corpus(spark).unionByName(documents(spark, [(900, "123", "aa"), (901, None, None)]))
    kept = keep_identified(rows.withColumn("accepted", F.lit("mine")))
    assert kept.columns == [*rows.columns, "accepted"] and kept.count() == 80


def test_texts_in_unlearned_languages_are_rejected(spark):
    model = fit_language_model(corpus(spark, 300))
    classify = classifier(model)
    assert sum(not classify(speech(lang, seed))[2] for seed in range(2000, 2100) for lang in LETTERS) <= 4
    for letters in ("cfhjpqxy", "abdeilmnogkrstuvwz"):
        words = ["".join(random.Random(f"{letters}{k}").choices(letters, k=4 + k % 6)) for k in range(120)]
        texts = [" ".join(random.Random(seed).choices(words, k=60)) for seed in range(50)]
        assert not any(classify(text)[2] for text in texts)


def test_a_corpus_without_labels_is_kept_whole(spark):
    rows = documents(spark, [speech("aa", 1), "", None], lang=None)
    assert keep_identified(rows).count() == 3


def test_empty_table(spark):
    assert keep_identified(documents(spark, [])).count() == 0
    assert classifier(fit_language_model(documents(spark, ["text without a label"], lang=None)))("text") == ("und", 0.0, False)

"""Measures against plain Python, and verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import by_id, documents, prose
from yardline.llm.quality import BASE_THRESHOLDS, Threshold, failed_rules, judge


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    pick = random.Random(2)
    texts = [None, "", " \n\t", "a", "\x0b\x0ca\xa0b\x85c", "x y\nx y\n\n \nx y ", "é𝄞 #|$ <b>", "w " * 15, "a b c d e f g h a b c d e f g h", "a b c d e f g h " * 300]
    texts += [" ".join(pick.choice("ab") for _ in range(pick.randint(5, 80))) for _ in range(60)]
    texts += ["\n".join(pick.choice(["x", "x ", "yy", "", " "]) for _ in range(20)) for _ in range(10)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = by_id(judge(documents(spark, texts).withColumn("found", F.lit("clash"))))
    assert {i: tuple(got[i][n] for n in names) for i in got} == {i: counted(t) for i, t in enumerate(texts, 1)}


def test_verdicts(spark):
    clean = " ".join("the " + prose(k, 3) for k in range(12))
    texts = [clean, prose(1, 60), clean.upper(), clean + " " + "#" * 12, "the a of in " * 20, "the river", None, "\n".join([clean, *["of it"] * 5])]
    got = by_id(judge(documents(spark, texts)))
    assert [got[i].failed_rules for i in range(1, 9)] == [
        [], ["stop_words"], ["capitals"], ["symbols"], ["repeated_passages", "few_distinct_words"], ["too_short"], ["too_short"], ["repeated_lines"],
    ]
    assert [got[i].kept for i in range(1, 9)] == [True] + [False] * 7
    assert [got[i].base_failed for i in range(1, 9)] == [False] * 4 + [True] * 3 + [False]


def test_stop_words_are_asked_only_of_languages_with_a_list(spark):
    russian = "Утром река была тихой, старый мост стоял над водой, дети шли домой через сад, где росли яблони, груши, вишни, сливы, малина"
    greek = "Το πρωί ήταν ήσυχο, η παλιά γέφυρα στεκόταν πάνω από το νερό, τα παιδιά γύριζαν σπίτι μέσα από τον κήπο με μηλιές"
    bare = prose(1, 60)
    texts = [(1, russian, "ru"), (2, russian, None), (3, greek, "el"), (4, bare, "fi"), (5, bare, "en-GB"), (6, bare, None), (7, russian, "und")]
    got = by_id(judge(documents(spark, texts)))
    assert {i: got[i].failed_rules for i in got} == {i: ["stop_words"] if i in (5, 6) else [] for i in range(1, 8)}
    assert by_id(judge(documents(spark, texts).drop("lang")))[1].kept


def test_long_texts_may_repeat_their_words(spark):
    pick = random.Random(3)
    # Common words far more often than rare ones, as in natural text.
    book = " ".join("the" if pick.random() < 0.1 else f"word{chr(97 + pick.randrange(26))}{int(3000 ** pick.random())}" for _ in range(200_000))
    same = "the " + " ".join(w for w in "river stone window garden light morning paper".split() for _ in range(7))
    got = by_id(judge(documents(spark, [book, same])))
    assert got[1].n_distinct_words < 0.25 * got[1].n_words
    assert (got[1].kept, got[2].failed_rules) == (True, ["stop_words", "few_distinct_words"])


def test_limits_are_exact(spark):
    rows = spark.createDataFrame([(20, 6), (20, 7), (19, 0), (10, 3)], "n_words long, n_repeat_words long")
    found = F.struct("n_words", "n_repeat_words")
    assert [r[0] for r in rows.select(failed_rules(found, BASE_THRESHOLDS)).collect()] == [
        [], ["repeated_passages"], ["too_short"], ["too_short"]
    ]
    only_six = failed_rules(found, (Threshold("six", "n_repeat_words", least=6, most=6),))
    assert [r[0] for r in rows.select(only_six).collect()] == [[], ["six"], ["six"], ["six"]]


def test_empty_table_and_plan(spark):
    judged = judge(documents(spark, []))
    assert judged.count() == 0
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan

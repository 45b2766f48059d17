"""Quality rules for documents: a table of thresholds compiled into one projection.

All measures and verdicts are Spark SQL functions of the text, so the rules
run inside the scan, without user functions and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.columns import bind
from yardline.sources.tables import read_table

WINDOW_WORDS = 8
SPACES = r"[\x20\x09-\x0D]+"

# The commonest function words of English, French, German and Spanish.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = """
the of and to in a is that for it as was with be by on are this from or an at have not
le la les de des du et un une en que qui dans est pour sur pas par au avec il elle ne se
der die das und den von zu mit ist im ein eine für auf dem nicht es sich auch als er sie
el los las una por con para y lo del al como su más pero
""".split()


@dataclass(frozen=True)
class Threshold:
    """A text passes when ``measure`` divided by ``per`` is from ``least`` to ``most``."""

    rule: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=20),
    Threshold("repeated_passages", "n_repeat_words", "n_words", most=0.3),
)
THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", least=2, most=15),
    Threshold("symbols", "n_symbols", "n_words", most=0.1),
    Threshold("stop_words", "n_stop_words", "n_words", least=0.06),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.35),
    # A text's vocabulary grows about as the root of its length, so only its square keeps pace with long texts.
    Threshold("few_distinct_words", "distinct_squared", "n_words_again", least=15),
    Threshold("capitals", "n_capitals", "word_chars", most=0.3),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur at least twice."""
    many = F.size(words) - WINDOW_WORDS

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("at"))))
        again = lambda all_, x, i: (F.get(all_, i - 1)["window"] == x["window"]) | (F.get(all_, i + 1)["window"] == x["window"])
        starts = bind(
            ranked, lambda r: F.sort_array(F.transform(F.filter(r, lambda x, i: F.coalesce(again(r, x, i), F.lit(False))), lambda x: x["at"]))
        )
        step = lambda done, at: F.struct(
            (at + WINDOW_WORDS).alias("end"),
            (done["words"] + at + WINDOW_WORDS - F.greatest(at, done["end"])).alias("words"),
        )
        return F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), step, lambda done: done["words"])

    def count(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), many), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)])
        )
        return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return F.when(many < 1, 0).otherwise(bind(F.transform(words, lambda w: F.xxhash64(w)), count))


def measures(text: Column | str) -> Column:
    """A struct of whole-text counts, all long; a null text has none of anything.

    Words are separated by ASCII white space and lines by newlines. A line
    counts only if it has a word, and as repeated if it equals an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    stop = lambda w: F.rtrim(F.lower(w), F.lit(".,;:!?")).isin(STOP_WORDS)
    of_words = lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        F.size(F.array_distinct(w)).alias("n_distinct_words"),
        F.size(F.filter(w, stop)).alias("n_stop_words"),
        _repeated_words(w).alias("n_repeat_words"),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"[A-ZÀ-ÖØ-Þ]+", ""))

    def together(parts: Column) -> Column:
        names = {"words": ("n_words", "word_chars", "n_distinct_words", "n_stop_words", "n_repeat_words")}
        names["lines"] = ("n_lines", "n_dup_lines")
        counts = [parts[group][n].cast("long").alias(n) for group, ns in names.items() for n in ns]
        distinct = parts["words"]["n_distinct_words"].cast("long")
        counts.append((distinct * distinct).alias("distinct_squared"))
        counts.append((parts["words"]["n_words"] - distinct).alias("n_words_again"))
        return F.struct(*counts, *[parts[n].cast("long").alias(n) for n in ("n_symbols", "n_capitals")])

    return bind(
        F.struct(
            bind(words, of_words).alias("words"),
            bind(lines, of_lines).alias("lines"),
            symbols.alias("n_symbols"),
            capitals.alias("n_capitals"),
        ),
        together,
    )


def failed_rules(found: Column, thresholds: tuple[Threshold, ...]) -> Column:
    """The names of the rules that a text with the measures ``found`` breaks; a ratio to nothing breaks none."""

    def broken(t: Threshold) -> Column:
        # Compared without dividing, so that exact limits stay exact.
        base = found[t.per] if t.per else F.lit(1)
        limits = [(found[t.measure] * 100 < F.lit(round(t.least * 100)) * base)] if t.least is not None else []
        limits += [(found[t.measure] * 100 > F.lit(round(t.most * 100)) * base)] if t.most is not None else []
        return F.when(reduce(Column.__or__, limits), F.lit(t.rule))

    return F.array_compact(F.array(*map(broken, thresholds)))


def _has_stop_words(documents: DataFrame) -> Column:
    """Whether clean text of a row's language has any of ``STOP_WORDS``; without a language, the script decides."""
    text = F.coalesce("text", F.lit(""))
    others = F.length(text) - F.length(F.regexp_replace(text, r"[\p{L}\p{M}&&[^\p{IsLatin}]]+", ""))
    by_script = 2 * others <= F.length(F.regexp_replace(text, SPACES, ""))
    if "lang" not in documents.columns:
        return by_script
    language = F.lower(F.substring_index(F.translate(F.trim("lang"), "_", "-"), "-", 1))
    unknown = language.isNull() | language.isin("", "und")
    return F.when(unknown, by_script).otherwise(language.isin(*STOP_WORD_LANGUAGES))


def judge(documents: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS, key: str = "doc_id") -> DataFrame:
    """Each row's ``key``, its measures, ``base_failed``, ``failed_rules`` and ``kept``.

    A text is kept if it breaks neither the base rules nor any of
    ``thresholds``, whose limits count in hundredths. Null and empty texts are
    too short. Repeated rows are judged alike. Stop words are asked only of
    the languages that ``STOP_WORDS`` covers, by the column ``lang`` if there is one.
    """
    found = F.col("found")
    failed = failed_rules(found, BASE_THRESHOLDS + thresholds)
    of_stop_words = F.array(*[F.lit(t.rule) for t in thresholds if t.measure == "n_stop_words"]).cast("array<string>")
    rows = documents.select(F.col(key), measures("text").alias("found"), _has_stop_words(documents).alias("has_stop_words"))
    judged = rows.select(
        key,
        "found.*",
        (F.size(failed_rules(found, BASE_THRESHOLDS)) > 0).alias("base_failed"),
        F.when(F.col("has_stop_words"), failed).otherwise(F.array_except(failed, of_stop_words)).alias("failed_rules"),
    )
    return judged.withColumn("kept", F.size("failed_rules") == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(read_table(spark, folder, "documents")).select(*first, "failed_rules")

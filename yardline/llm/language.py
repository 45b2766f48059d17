"""Language identification by compression.

Every language gets a dictionary: plain text in that language. A text is
compressed once with each dictionary, and the language whose dictionary gives
the fewest bytes wins. When the runner-up is nearly as small, the text is not
clearly in any one language and is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.sources.tables import read_table

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
LEAST_MARGIN = 0.001
RESULT_TYPE = "language string, score double, accepted boolean"


@dataclass(frozen=True)
class LanguageModel:
    """``dictionaries``: the raw content for each language, as (language, UTF-8 bytes).

    Texts for which the runner-up needs less than ``min_margin`` more bytes, as a share, are rejected.
    """

    dictionaries: tuple[tuple[str, bytes], ...]
    level: int = 3
    block_bytes: int = 2048
    min_margin: float = LEAST_MARGIN


def letters_only(text: str) -> str:
    """Lower-cased letters with one space for everything between them."""
    return NOT_LETTERS.sub(" ", text.lower()).strip()


def fit_language_model(
    labelled: DataFrame,
    key: str = "doc_id",
    texts_per_language: int = 512,
    dictionary_bytes: int = 1 << 18,
    rejected_share: float = 0.002,
    **settings,
) -> LanguageModel:
    """Builds one dictionary per distinct non-null ``lang`` from the columns ``text`` and ``lang``.

    At most twice ``texts_per_language`` rows per language are read and at most
    ``dictionary_bytes`` of the text of half of them is kept, so only that much
    reaches the driver. Rows are picked by a hash of ``key``: two rows from each
    of ``texts_per_language`` hash ranges, whatever the size of the table. The
    other half sets the margin for rejection, so that ``rejected_share`` of its
    rightly recognised texts would be rejected. Null and letterless texts teach
    nothing; a language with no other text is left out.
    """
    ranges = F.pmod(F.xxhash64(key), F.lit(texts_per_language))
    picked = (
        labelled.where(F.col("lang").isNotNull())
        .groupBy("lang", ranges.alias("range"))
        .agg(F.min(key).alias("first"), F.max(key).alias("last"))
        .select(F.explode(F.array_distinct(F.array("first", "last"))).alias(key), (F.col("first") == F.col(key)).alias("taught"))
        .groupBy(key)
        .agg(F.max("taught").alias("taught"))
    )
    sample: dict[str, dict[str, None]] = {}
    others: list[tuple[str, str]] = []
    rows = labelled.select(key, "lang", "text").join(F.broadcast(picked), key)
    for row in rows.where("lang IS NOT NULL AND text IS NOT NULL").orderBy(key, "lang", "text").toLocalIterator():
        if text := letters_only(row["text"]):
            if row["taught"]:
                sample.setdefault(row["lang"], {})[text] = None
            else:
                others.append((row["lang"], text))
    model = LanguageModel(
        tuple((lang, _dictionary(list(texts), dictionary_bytes)) for lang, texts in sorted(sample.items())), **settings
    )
    if "min_margin" in settings or not others:
        return model
    classify = classifier(model)
    margins = sorted(score for lang, text in others for found, score, _ in [classify(text)] if found == lang)
    # So small a share of few texts is less than one text; the smallest margin is then scaled down to it.
    place = len(margins) * rejected_share
    usual = margins[int(place)] * min(1, place) if margins else 0.0
    return replace(model, min_margin=max(LEAST_MARGIN, usual))


def _dictionary(texts: list[str], size: int) -> bytes:
    """An equal share of each text, the shortest first so that long texts can use what they leave."""
    parts, left = [], size
    for done, text in enumerate(sorted(texts, key=len)):
        part = text.encode()[: left // (len(texts) - done)]
        parts.append(part)
        left -= len(part) + 1
    return b" ".join(parts)


def classifier(model: LanguageModel) -> Callable[[str | None], tuple[str, float, bool]]:
    """A function from a text to (language, score, accepted).

    The score is the share of the runner-up's excess bytes, from 0 (a tie) to
    1. Ties go to the first language in alphabetical order and are rejected.
    Null and letterless texts, and every text under a model without languages,
    give ``und``, 0 and rejection.
    """
    encoders = []
    for language, content in model.dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=model.level)
        encoders.append(
            (language, zstandard.ZstdCompressor(level=model.level, dict_data=dictionary, write_content_size=False))
        )

    def classify(text: str | None) -> tuple[str, float, bool]:
        letters = letters_only(text or "")
        if not encoders or not any(map(str.isalpha, letters)):
            return UNDETERMINED, 0.0, False
        data = letters.encode()
        # Each block starts from the dictionary alone, so a long text keeps telling languages apart.
        blocks = [data[i : i + model.block_bytes] for i in range(0, len(data), model.block_bytes)]
        sizes = sorted((sum(len(encoder.compress(b)) for b in blocks), language) for language, encoder in encoders)
        best = sizes[0][0]
        margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
        return sizes[0][1], min(1.0, margin), margin >= model.min_margin

    return classify


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct of language, score and accepted for each whole text; see ``classifier``."""

    @F.pandas_udf(RESULT_TYPE)
    def classify_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classify = classifier(model)
        for texts in batches:
            yield pd.DataFrame([classify(text) for text in texts], columns=["language", "score", "accepted"])

    return classify_batches.asNondeterministic()(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    ``held_out`` marks the quarter that the model never saw, so that accuracy
    can be measured on it.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language_of("text", model).alias("found")
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose text is clearly in one of the languages that ``lang`` names.

    With no labelled text there is nothing to compare with, and all rows are kept.
    """
    model = fit_language_model(documents)
    if not model.dictionaries:
        return documents
    found = language_of("text", model)
    return documents.where(found["accepted"])

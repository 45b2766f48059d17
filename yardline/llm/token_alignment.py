"""How the tokens of two tokenizers correspond, by products of sparse matrices.

Each tokenizer gives a matrix with a row for each token and a column for each
byte of the text. The product of one with the transpose of the other links the
tokens that share bytes. Where tokens of both end at the same byte, a group of
tokens ends; the product of the matrices of tokens by groups links the tokens of
a group.

Neither tokenizer joins a word with the space before the next one, so each word
is aligned once, together with thousands of others, and texts are put together
from their words. Only words in use are kept, up to a fixed number.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.llm.tokens import tokenizer_file
from yardline.llm.workspace import stored
from yardline.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORDS_KEPT = 300_000
WORDS_AT_ONCE = 1 << 16
TEXT_AT_ONCE = 1 << 22
PAIRS_AT_ONCE = 8_000_000

# A word starts at a single space, unless more white space follows; any other space belongs to the word before it.
_WORD_START = re.compile(r"(?<=[^ ]) (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")
_SPACES_MEET = re.compile(r" \s|\s ")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def words_of(text: str) -> list[str]:
    """The words of a text, without the space in front of each."""
    plain = text[:1] != " " and not _OTHER_SPACE.search(text)
    return text.split(" ") if plain else _WORD_START.split(text)


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


@dataclass
class Incidence:
    """A sparse matrix of ones in compressed rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_column(cls, column: np.ndarray) -> Incidence:
        """One entry in each row."""
        return cls(np.arange(len(column) + 1), column)

    def transposed(self, rows: int) -> Incidence:
        """The transpose, with as many rows as this matrix has columns."""
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=rows))])
        return Incidence(starts, np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))[order])

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gustavson's product: each row adds up the rows of ``other`` that its columns name.

        Returns rows, columns and values of the entries, by row and column.
        """
        lengths = np.diff(other.starts)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), lengths)
        columns = other.columns[_places(other.starts[self.columns], lengths)]
        entries = rows * (int(other.columns.max(initial=0)) + 1) + columns
        if (entries[1:] < entries[:-1]).any():
            order = np.argsort(entries)
            rows, columns, entries = rows[order], columns[order], entries[order]
        first = np.flatnonzero(np.diff(entries, prepend=-1))
        return rows[first], columns[first], np.diff(first, append=len(entries))


@dataclass
class Alignment:
    """Tokens a and b of several words in order, each with its word and group, and the links between them."""

    a: np.ndarray
    b: np.ndarray
    word_of_a: np.ndarray
    word_of_b: np.ndarray
    group_of_a: np.ndarray
    group_of_b: np.ndarray
    links: tuple[np.ndarray, np.ndarray, np.ndarray]

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``a`` and ``b`` of all tokens that share a group."""
        groups = int(self.group_of_a.max(initial=-1)) + 1
        in_groups = Incidence.of_column(self.group_of_b).transposed(groups)
        return Incidence.of_column(self.group_of_a).times(in_groups)[:2]


class TokenPair:
    """The two tokenizers: byte-level ranks for tokens a, pieces for tokens b."""

    def __init__(self, ranks: str, pieces: str):
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_lengths = np.zeros(max(table.values()) + 1, np.int64)
        self.a_lengths[list(table.values())] = list(map(len, table))
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.b_bytes = [
            bytes.fromhex(byte[1]) if (byte := _BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode()
            for name in names
        ]
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes):
            raise ValueError(f"{pieces} has tokens that join words")
        self.b_lengths = np.array(list(map(len, self.b_bytes)))

    def _tokens_a(self, words: list[str], ends: np.ndarray) -> np.ndarray:
        together = " " + " ".join(words) if words else ""
        # White space at the end of a word could join with the space of the next.
        if not _SPACES_MEET.search(together + " "):
            a = np.array(self.ranks.encode_ordinary(together), np.int64)
            if np.isin(ends, np.cumsum(self.a_lengths[a])).all():
                return a
        return np.array([i for word in words for i in self.ranks.encode_ordinary(" " + word)], np.int64)

    def _tokens_b(self, words: list[str], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words that their bytes give back, and which words these are."""
        found = self.pieces.encode(words, num_threads=1)
        b = np.fromiter(chain.from_iterable(found), np.int64)
        sizes = np.array(list(map(len, found)))
        texts = list(map(self.b_bytes.__getitem__, b.tolist()))
        if b"".join(texts) == (" " + " ".join(words)).encode():
            if (np.cumsum(self.b_lengths[b])[np.cumsum(sizes) - 1] == ends).all():
                return b, np.ones(len(words), bool)
        lasts = np.cumsum(sizes).tolist()
        joined = (b"".join(texts[first:last]) for first, last in zip([0, *lasts], lasts))
        whole = np.array([text == b" " + word.encode() for text, word in zip(joined, words)], bool)
        return b[np.repeat(whole, sizes)], whole

    def align(self, words: list[str]) -> tuple[Alignment, np.ndarray]:
        """The tokens of all words, and which words both tokenizers give back byte for byte.

        Words that are not given back have no tokens.
        """
        lengths = np.array([len(word.encode()) + 1 for word in words], np.int64)
        b, whole = self._tokens_b(words, np.cumsum(lengths))
        kept, ends = np.flatnonzero(whole), np.cumsum(lengths[whole])
        a = self._tokens_a(words if whole.all() else [words[i] for i in kept], ends)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        size = int(ends[-1]) if len(ends) else 0
        a_rows = Incidence(np.concatenate([[0], a_ends]), np.arange(size))
        b_rows = Incidence(np.concatenate([[0], b_ends]), np.arange(size))
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        return (
            Alignment(
                a, b, *(kept[np.searchsorted(ends, x)] for x in (a_ends, b_ends)),
                *(np.searchsorted(common, x) for x in (a_ends, b_ends)), a_rows.times(b_rows.transposed(size)),
            ),
            whole,
        )


@lru_cache(maxsize=1)
def token_pair(ranks: str, pieces: str) -> TokenPair:
    """The tokenizers of this Python process, read once for all its tasks."""
    return TokenPair(ranks, pieces)


class Lexicon:
    """What is known about the words in use, learned in blocks as texts need them."""

    def __init__(self, pair: TokenPair):
        self.pair = pair
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.whole = np.zeros(0, bool)

    def learn(self, alignment: Alignment, count: int) -> None:
        """Stores what is needed of ``count`` new words."""
        raise NotImplementedError

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray | None]]]:
        """Parts of the batches, with the numbers of each text's words; None for texts that have no tokens."""
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(sizes // TEXT_AT_ONCE)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                texts = [words_of(text) if text else [] for text in part.column("text").to_pylist()]
                self._know({word for words in texts for word in words})
                numbers = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts]
                yield part, [n if len(n) and self.whole[n].all() else None for n in numbers]

    def _know(self, words: set[str]) -> None:
        new = words.difference(self.known)
        if len(self.known) + len(new) > WORDS_KEPT:
            self.forget()
            new = words
        new = list(new)
        for start in range(0, len(new), WORDS_AT_ONCE):
            block = new[start : start + WORDS_AT_ONCE]
            alignment, whole = self.pair.align(block)
            self.learn(alignment, len(block))
            self.whole = np.concatenate([self.whole, whole])
            self.known.update(zip(block, range(len(self.known), len(self.known) + len(block))))


class PairLexicon(Lexicon):
    """The pairs of linked token ids in each word, as a * (number of tokens b) + b."""

    def __init__(self, pair: TokenPair, by_group: bool):
        self.by_group = by_group
        super().__init__(pair)

    def forget(self) -> None:
        super().forget()
        self.starts, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def learn(self, alignment: Alignment, count: int) -> None:
        i, j = alignment.group_links() if self.by_group else alignment.links[:2]
        pairs = alignment.a[i] * len(self.pair.b_lengths) + alignment.b[j]
        sizes = np.bincount(alignment.word_of_a[i], minlength=count)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.pairs = np.concatenate([self.pairs, pairs])

    def document_counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(pair, documents) for the texts of one task; a pair may come several times."""
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, documents = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], ["pair", "documents"])

        for _, texts in self.read(batches):
            for words in texts:
                if words is not None:
                    words = np.unique(words)
                    starts = self.starts[words]
                    pairs = np.unique(self.pairs[_places(starts, self.starts[words + 1] - starts)])
                    waiting.append(pairs)
                    size += len(pairs)
            if size > PAIRS_AT_ONCE:
                yield counted()
                waiting, size = [], 0
        if size:
            yield counted()


FACTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class FactLexicon(Lexicon):
    """Numbers of tokens, groups and links of each word, and its groups as text."""

    def __init__(self, pair: TokenPair, pairs: np.ndarray, documents: np.ndarray):
        self.pairs, self.documents = pairs, documents
        self.highest = np.zeros(len(pair.a_lengths), np.int64)
        np.maximum.at(self.highest, pairs // len(pair.b_lengths), documents)
        # Every token id as text, with what may follow it.
        ids = list(map(str, range(max(len(pair.a_lengths), len(pair.b_lengths)))))
        self.texts = [i + after for after in ",|;" for i in ids]
        super().__init__(pair)

    def forget(self) -> None:
        super().forget()
        self.facts = np.zeros((0, len(FACTS)), np.int64)
        self.groups: list[str] = []

    def learn(self, alignment: Alignment, count: int) -> None:
        i, j, _ = alignment.links
        a = alignment.a[i]
        wanted = a * len(self.pair.b_lengths) + alignment.b[j]
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        documents = np.where(self.pairs[place] == wanted, self.documents[place], 0) if len(self.pairs) else 0 * wanted
        best = (documents > 0) & (documents == self.highest[a])
        last_of_group = np.flatnonzero(np.diff(alignment.group_of_a, append=-1))
        words = [alignment.word_of_a, alignment.word_of_b, alignment.word_of_a[last_of_group], alignment.word_of_a[i]]
        facts = [np.bincount(w, minlength=count) for w in words]
        facts += [np.bincount(words[3], weights=x, minlength=count).astype(np.int64) for x in (best, documents)]
        self.facts = np.concatenate([self.facts, np.column_stack(facts)])
        self.groups += self._group_texts(alignment, count)

    def _group_texts(self, alignment: Alignment, count: int) -> list[str]:
        """For each word its groups, written ``a1,a2|b1;``."""
        side = np.concatenate([2 * alignment.group_of_a, 2 * alignment.group_of_b + 1])
        order = np.argsort(side, kind="stable")
        change = np.diff(side[order], append=-1)
        after = np.where(change == 0, 0, 1 + side[order] % 2)
        ids = np.concatenate([alignment.a, alignment.b])[order]
        texts = list(map(self.texts.__getitem__, (after * (len(self.texts) // 3) + ids).tolist()))
        word = np.concatenate([alignment.word_of_a, alignment.word_of_b])
        ends = np.cumsum(np.bincount(word, minlength=count)).tolist()
        return ["".join(texts[start:end]) for start, end in zip([0, *ends], ends)]

    def documents_with_facts(self, batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
        """Each document's facts, those of an earlier part of the pairs added, and its groups."""
        for part, texts in self.read(batches):
            nothing = np.zeros(len(FACTS), np.int64)
            facts = np.array([nothing if w is None else self.facts[w].sum(0) for w in texts]).reshape(-1, len(FACTS))
            groups = ["" if w is None else "".join(map(self.groups.__getitem__, w.tolist()))[:-1] for w in texts]
            columns = dict(zip(FACTS, map(pa.array, facts.T))) | {"groups": pa.array(groups, pa.string())}
            for name in ("n_best", "count_sum"):
                columns[name] = pc.add(columns[name], part.column(name))
            columns |= {name: part.column(name) for name in ("key", "text")}
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)


def linked_tokens(documents: DataFrame, ranks: str, pieces: str, by_group: bool = False) -> DataFrame:
    """In how many documents each pair of tokens is linked: ``pair`` and ``documents``.

    Tokens are linked where they share bytes, or with ``by_group`` wherever they
    are in one group. ``pair`` is the first tokenizer's id times the number of
    the second one's tokens, plus the second one's id.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return PairLexicon(token_pair(ranks, pieces), by_group).document_counts(batches)

    found = documents.select("text").mapInArrow(count, "pair long, documents long")
    return found.groupBy("pair").agg(F.sum("documents").alias("documents"))


def _pair_ranges(pairs: DataFrame, b_size: int, size: int) -> list[tuple[int, int]]:
    """Ranges of first ids that hold about ``size`` pairs each; reads one row for each id."""
    by_a = pairs.groupBy(F.floor(F.col("pair") / b_size).alias("a")).count().orderBy("a").collect()
    cuts, filled = [0], 0
    for a, count in by_a:
        if filled and filled + count > size:
            cuts.append(a)
            filled = 0
        filled += count
    return list(zip(cuts, [*cuts[1:], 1 << 31]))


def align_tokenizers(
    documents: DataFrame, ranks: str, pieces: str, key: str = "doc_id", pairs_at_once: int = PAIRS_AT_ONCE
) -> DataFrame:
    """How the tokens of each document correspond: ``key``, numbers of tokens, groups and links, and ``groups``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches at whose ends
    tokens of both end, and ``n_links`` pairs of tokens that share bytes. With
    each link goes the number of documents that link the same two ids:
    ``count_sum`` adds these up, and ``n_best`` counts the links for which it is
    the highest of their first id. ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``.
    Null and empty texts have no tokens, nor do texts that one of the tokenizers
    does not give back byte for byte. ``ranks`` and ``pieces`` are files' paths
    on every machine.

    The counts of all pairs are sent to the tasks. They are limited by the two
    vocabularies, and beyond ``pairs_at_once`` by as many passes as are needed.
    """
    pairs = stored(linked_tokens(documents, ranks, pieces), "token-pairs")
    b_size = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    zero = F.lit(0).cast("long")
    rows = documents.select(F.col(key).alias("key"), "text", zero.alias("n_best"), zero.alias("count_sum"))
    ranges = _pair_ranges(pairs, b_size, pairs_at_once)
    for number, (low, high) in enumerate(ranges, 1):
        part = pairs.where((F.col("pair") >= low * b_size) & (F.col("pair") < high * b_size)).orderBy("pair").toArrow()
        table = documents.sparkSession.sparkContext.broadcast([part[c].to_numpy() for c in ("pair", "documents")])
        fields = [rows.schema["key"], *(T.StructField(name, T.LongType()) for name in FACTS), T.StructField("groups", T.StringType())]
        if number < len(ranges):
            fields.append(rows.schema["text"])

        def add_facts(batches: Iterator[pa.RecordBatch], table=table, names=[f.name for f in fields]) -> Iterator[pa.RecordBatch]:
            return FactLexicon(token_pair(ranks, pieces), *table.value).documents_with_facts(batches, names)

        rows = rows.mapInArrow(add_facts, T.StructType(fields))
    return rows.withColumnRenamed("key", key)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of all documents, with a digest of their groups."""
    found = align_tokenizers(read_table(spark, folder, "documents"), tokenizer_file(RANKS), tokenizer_file(PIECES))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", *FACTS, digest.alias("groups_sha256"))

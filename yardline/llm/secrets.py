"""Secret scans with a trigram inverted index.

A regular expression with mandatory letters can only match a text that holds
their trigrams. Each rule's pattern is turned into a Boolean query over
trigrams; the index lists, for each of those trigrams, the documents that hold
it; and only documents that satisfy a rule's query are searched with its
pattern. Rules without a mandatory trigram search every document.

Everything runs as Spark SQL functions.
"""

from __future__ import annotations

import re._constants as code
import re._parser as regex
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.columns import bind
from yardline.llm.workspace import free_name, stored
from yardline.sources.tables import read_table

MOST_STRINGS = 64
MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` matches from left to right without overlaps; a match counts if ``group`` is long enough."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Line breaks may be written as \\n, as in JSON, and headers such as "DEK-Info: ..." may stand before the key itself.
_BREAKS = r"(?:\s|\\++[nr])*+"
_KEY_LINE = r"(?:[A-Z][A-Za-z]*-[A-Z][A-Za-z]*: ?[^\r\n\\]*+|[A-Za-z0-9+/=]++)"
PRIVATE_KEY = (
    rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_BREAKS}{_KEY_LINE})*+{_BREAKS}(?:-----END [A-Z ]*PRIVATE KEY-----)?"
)
RULES = BASE_RULES + (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

Clause = frozenset[frozenset[str]]  # at least one of these sets of trigrams is there in full


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses over lower-case trigrams that every text with a match satisfies; none if nothing is mandatory."""
    clauses: list[Clause] = []
    _finish(_read(regex.parse(pattern), {""}, clauses), clauses)
    return clauses


def _finish(strings: set[str], clauses: list[Clause]) -> None:
    """Adds what a run of known strings demands."""
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    if all(sets):
        clauses.append(frozenset(s for s in sets if not any(other < s for other in sets)))


def _read(parts, before: set[str], clauses: list[Clause]) -> set[str]:
    """The strings that may stand at the end of what has been read; a run that can't go on becomes a clause."""
    strings = before
    for kind, value in parts:
        options: set[str] | None = None
        if kind is code.LITERAL:
            options = {chr(value).lower()}
        elif kind is code.IN and all(k is code.LITERAL for k, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif kind is code.SUBPATTERN:
            strings = _read(value[-1], strings, clauses)
            continue
        elif kind is code.BRANCH:
            options = _only_strings(value[1])
        elif kind is code.MAX_REPEAT:
            low, high, repeated = value
            found = _only_strings([repeated])
            if found is not None and high <= 1:
                options = found | ({""} if low == 0 else set())
            elif low > 0:
                _finish(strings, clauses)
                _finish(_read(repeated, {""}, clauses), clauses)
                strings = {""}
                continue
        if options is None or len(options) * len(strings) > MOST_STRINGS:
            _finish(strings, clauses)
            strings = {""}
        else:
            strings = {a + b for a, b in product(strings, options)}
    return strings


def _only_strings(branches) -> set[str] | None:
    """All strings that the branches match, if they are few and nothing else matches."""
    found: set[str] = set()
    for branch in branches:
        clauses: list[Clause] = []
        if any(kind not in (code.LITERAL, code.IN, code.MAX_REPEAT, code.SUBPATTERN, code.BRANCH) for kind, _ in branch):
            return None
        marked = _read([(code.LITERAL, 0), *branch], {""}, clauses)
        if clauses or not all(s.startswith("\0") for s in marked):
            return None
        found |= {s[1:] for s in marked}
    return found


def trigram_index(documents: DataFrame, trigrams: list[str], key: str = "doc_id") -> DataFrame:
    """Postings (trigram, key): the documents whose lower-cased text holds each of ``trigrams``."""
    wanted = F.array(*map(F.lit, trigrams))
    held = bind(F.lower("text"), lambda text: F.filter(wanted, lambda trigram: F.contains(text, trigram)))
    return documents.select(F.explode(held).alias("trigram"), F.col(key).alias("key"))


def candidates(postings: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """(key, kinds): the documents that satisfy any of ``queries``, with the kinds whose queries they satisfy."""
    found = postings.groupBy("key").agg(F.collect_set("trigram").alias("trigrams"))
    has_all = lambda wanted: reduce(Column.__and__, [F.array_contains("trigrams", t) for t in sorted(wanted)])
    any_of = lambda clause: reduce(Column.__or__, [has_all(wanted) for wanted in clause])
    kinds = [F.when(reduce(Column.__and__, map(any_of, query)), F.lit(kind)) for kind, query in queries.items()]
    return found.select("key", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """The rule's spans in ``text`` as an array of (start, rank, end, kind), in code points."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    nothing = F.expr("CAST(array() AS array<struct<start: int, rank: int, end: int, kind: string>>)")

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.length(part["value"]) >= rule.min_length
        return F.struct(end.alias("at"), F.when(counts, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(nothing)


def find_secrets(
    documents: DataFrame, rules: tuple[SecretRule, ...] = RULES, key: str = "doc_id", name: str = "secrets"
) -> DataFrame:
    """``documents`` with one more column, ``name``, in place of any earlier column of that name.

    It holds every match of every rule in the whole text as (start, rank, end,
    kind), ordered by start, then by the rules' order. A null text has none.
    Rows that share a key, or have none, are each searched in full.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for clause in query for wanted in clause for t in wanted})
    rows = documents.drop(name)
    if trigrams:
        chosen = stored(candidates(trigram_index(documents, trigrams, key), queries), "candidates")
        at, kinds = free_name(rows, "candidate"), free_name(rows, "kinds")
        chosen = chosen.select(F.col("key").alias(at), F.col("kinds").alias(kinds))
        rows = rows.join(chosen, rows[key].eqNullSafe(chosen[at]), "left").drop(at)
    text = F.coalesce("text", F.lit(""))
    spans = []
    for rank, rule in enumerate(rules):
        found = matches(text, rule, rank)
        spans.append(F.when(F.array_contains(kinds, rule.kind), found) if rule.kind in queries else found)
    empty = F.expr("CAST(array() AS array<struct<start: int, rank: int, end: int, kind: string>>)")
    found = F.sort_array(F.concat(*[F.coalesce(s, empty) for s in spans]))
    return rows.select(*documents.drop(name).columns, found.alias(name))


def described(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``MASK``."""

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        grown = F.when(span["start"] >= done["at"], F.concat(done["text"], kept, F.lit(MASK))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), grown.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts of the three basic kinds, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[of_kind(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(described(base), 256).alias("base_sha256"),
        described(F.col("secrets")).alias("spans"),
    )


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All documents, with every secret in ``text`` masked and ``n_chars`` corrected where that changed it."""
    name = free_name(documents, "secrets")
    found = find_secrets(documents, name=name)
    clean = redacted(F.col("text"), F.col(name))
    text = free_name(found, "clean")
    changed = found.withColumn(text, clean)
    values = {"text": F.col(text)}
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        values["n_chars"] = F.when(F.size(name) > 0, F.length(text)).otherwise(F.col("n_chars")).cast(kind)
    return changed.select([values.get(c, F.col(c)).alias(c) for c in documents.columns])

"""Delivered play files: from raw CSV lines to typed plays.

A play file holds the fourteen fields of a play per line, comma-separated,
sometimes behind a header line (possibly with a byte-order mark), sometimes
with Windows line ends. Quoted fields may hold commas; a quote inside a quoted
field is written either doubled (``""``) or backslash-escaped (``\\"``).

Lines are split by a pattern that knows quotes, one line per row, so parsing
is spread over all tasks and never needs a whole file in one place. The split
stops after the field past the last one needed, so no line is too long or has
too many fields. Short lines get NULL trailing fields and extra fields are
dropped. Every field is then converted once, leniently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.casts import ISO_DATE, lenient_value, type_plays
from yardline.schema import HEADER_LINE, INT_COLUMNS, PLAY_COLUMNS, PLAY_FIELDS

# A quoted field, up to the quote that ends it; "" and \" are quotes inside it.
_QUOTED = r'"(?:[^"\\]++|""|\\"?+)*+"'
# A quote that never closes, or closes before the field ends, is plain text up to the next comma.
_FIELD = rf"(?:{_QUOTED}(?=,|\z)|[^,]*+)"


def line_text(line: Column | str) -> Column:
    """The line without a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def is_blank(line: Column | str) -> Column:
    """True for a line that is empty once a trailing carriage return is removed."""
    return line_text(line) == ""


def is_header(line: Column | str) -> Column:
    """True for the header line, ignoring a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(line_text(line), "^\ufeff", "") == F.lit(HEADER_LINE)


def split_fields(line: Column | str) -> Column:
    """The fields of one line as they are written, quotes included: an array.

    Holds one field more than a play has when the line has too many, however
    many there are.
    """
    # With a comma in front of each field, every match takes up at least one character.
    text = F.concat(F.lit(","), line_text(line))
    needed = F.regexp_extract(text, rf"^(?:,{_FIELD}){{0,{len(PLAY_COLUMNS) + 1}}}+", 0)
    return F.regexp_extract_all(needed, F.lit(f",({_FIELD})"), F.lit(1))


def _split_once(line: Column | str) -> Column:
    """The fields of one line, exploded as one row, so that a filter on a field does not split the line again."""
    return F.explode(F.array(split_fields(line)))


def field_text(fields: Column | str, position: int) -> Column:
    """The text of a field from ``split_fields``, without its quotes; NULL where the line is too short."""
    field = F.get(fields, F.lit(position))
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), r'""|\\"', '"')
    return F.when(field.startswith('"') & field.rlike(rf"^{_QUOTED}\z"), inner).otherwise(field)


def parse_play_lines(
    lines: DataFrame,
    line: str = "line",
    keep: list[str] | None = None,
    date_formats: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Typed plays from a DataFrame of CSV lines; blank lines give no row.

    Header lines are not removed here: they parse like any other line, giving
    NULL in typed columns and the header words in text columns. ``keep`` names
    input columns carried through in front of the play columns. ``date_formats``
    are tried in turn on each game date.
    """
    keep = keep or []
    parsed = lines.where(~is_blank(line)).select(*keep, _split_once(line).alias("_f"))
    raw = parsed.select(*keep, *[field_text("_f", i).alias(name) for i, name in enumerate(PLAY_COLUMNS)])
    return raw.select(
        *keep, *[lenient_value(F.col(name), dtype, date_formats).alias(name) for name, dtype in PLAY_FIELDS]
    )


def latest_deliveries(play_csv_lines: DataFrame) -> DataFrame:
    """For every file name, the lines of its latest delivery, each line number once.

    A file listed twice with the same arrival time is one delivery, and its
    repeated rows are exact copies, so a hash-based ``distinct`` removes them.
    The latest arrival per file is a map-side-combined aggregate; the lines are
    then kept with a semi join on (file, arrival), which adaptive execution
    can split when one file is very large.
    """
    latest = play_csv_lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    chosen = play_csv_lines.join(latest, ["file_name", "landed_at"], "left_semi")
    return chosen.distinct()


def first_deliveries(play_csv_lines: DataFrame) -> DataFrame:
    """For every file name, the lines of its first delivery, each line number once."""
    first = play_csv_lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    chosen = play_csv_lines.join(first, ["file_name", "landed_at"], "left_semi")
    return chosen.distinct()


def scan_play_csv_lines(
    play_csv_lines: DataFrame, header: bool = False, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Typed plays from delivered files: each file once, at its latest delivery.

    With ``header`` the first line of every file is dropped, as a CSV reader
    with a header option does; without it, header lines become rows.
    """
    lines = latest_deliveries(play_csv_lines)
    if header:
        lines = lines.where(F.col("line_number") != 1)
    return parse_play_lines(lines, date_formats=date_formats)


def _without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops each row whose ``starts`` differs from that of the row before, unless it is 0."""
    before = 0
    for batch in batches:
        starts = batch.column("starts").to_numpy()
        if len(starts):
            same = starts == np.concatenate(([before], starts[:-1]))
            before = starts[-1]
            yield batch.select(["line"]).filter(pa.array(same | (starts == 0)))


def read_play_files(
    spark: SparkSession, path: str, header: bool = False, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Typed plays from a folder (or glob) of play CSV files.

    Files are read line by line, so a large file still splits across tasks.
    With ``header`` the first line of every file is dropped, whatever it holds.
    A task reads the lines of a file in order, so that line is the first one
    of the part that starts at byte 0. The path is resolved when this is
    called, so a missing folder fails here, before anything that depends on
    the result is changed.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = files.select(F.col("value").alias("line"))
    if header:
        # The file's hash for lines of its first part, 0 for those of later parts.
        starts = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")).otherwise(0)
        marked = files.select(starts.alias("starts"), F.col("value").alias("line"))
        lines = marked.mapInArrow(_without_first_lines, "line string")
    return parse_play_lines(lines, date_formats=date_formats)


QUARANTINE_REASONS = ("field_count", "bad_number", "bad_date")


def classify_play_lines(lines: DataFrame) -> DataFrame:
    """Parses data lines and gives each a quarantine reason, or NULL when it is good.

    Reasons, first that applies: 'field_count' (not exactly fourteen fields),
    'bad_number' (a non-empty integer field that does not convert), 'bad_date'
    (a non-empty game date that is not ISO yyyy-MM-dd). Header and blank lines
    are skipped. Output: the input columns, the reason, and the typed plays.
    """
    data = lines.where(~is_blank("line") & ~is_header("line"))
    fields = data.select(*data.columns, _split_once("line").alias("_f")).select(
        *data.columns,
        (F.size("_f") != len(PLAY_COLUMNS)).alias("_bad_shape"),
        *[field_text("_f", i).alias(f"_raw_{name}") for i, name in enumerate(PLAY_COLUMNS)],
    )
    # Convert once; a field is unconvertible when its text is non-empty but its value is NULL.
    typed = fields.select(
        *data.columns, "_bad_shape", *[f"_raw_{name}" for name in PLAY_COLUMNS],
        *[lenient_value(F.col(f"_raw_{name}"), dtype).alias(name) for name, dtype in PLAY_FIELDS],
    )

    def unconvertible(name: str) -> Column:
        return F.col(f"_raw_{name}").isNotNull() & F.col(name).isNull()

    bad_number = F.lit(False)
    for name in ["game_id", *INT_COLUMNS]:
        bad_number = bad_number | unconvertible(name)
    reason = (
        F.when(F.col("_bad_shape"), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(unconvertible("game_date"), F.lit("bad_date"))
    )
    return typed.select(*data.columns, reason.alias("reason"), *PLAY_COLUMNS)


def lenient_cast(raw_plays: DataFrame) -> DataFrame:
    """Typed plays from plays held as text; bad numbers and dates become NULL."""
    return type_plays(raw_plays)


def _sql_int(col: str, bits: int) -> str:
    """The lenient conversion of one integer field, as DuckDB SQL for the tests."""
    t = f"trim({col}, ' ')"
    kind = "BIGINT" if bits == 64 else "INTEGER"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN "
        f"TRY_CAST((CASE WHEN starts_with({t}, '-') THEN '-' ELSE '' END) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS {kind}) END"
    )


def _sql_date(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END"


def _sql_value(raw: str, name: str) -> str:
    """The lenient conversion, as DuckDB SQL, of the text expression ``raw`` for column ``name``."""
    c = f"nullif({raw}, '')"
    if name == "game_id":
        return _sql_int(c, 64)
    if name in INT_COLUMNS:
        return _sql_int(c, 32)
    if name == "game_date":
        return _sql_date(c)
    return c


def _sql_typed(raw: dict[str, str]) -> str:
    return ", ".join(f"{_sql_value(raw[name], name)} AS {name}" for name in PLAY_COLUMNS)


# Expected-result SQL (DuckDB) for the lenient conversion of raw_plays.
LENIENT_CAST_SQL = f"SELECT {_sql_typed({n: n for n in PLAY_COLUMNS})} FROM raw_plays"

# Expected-result SQL (DuckDB) that splits CSV lines with a regular expression, independently of Spark's parser.
_SQL_TEXT = "regexp_replace(line, '\\r$', '')"
_SQL_BLANK = f"{_SQL_TEXT} = ''"
_SQL_HEADER = f"regexp_replace({_SQL_TEXT}, '^' || chr(65279), '') = '{HEADER_LINE}'"
_SQL_DEDUPED = (
    "SELECT file_name, landed_at, line_number, any_value(line) AS line FROM play_csv_lines "
    "GROUP BY file_name, landed_at, line_number"
)
_SQL_LATEST = (
    f"SELECT d.* FROM ({_SQL_DEDUPED}) d JOIN (SELECT file_name, max(landed_at) AS landed_at "
    "FROM play_csv_lines GROUP BY file_name) m USING (file_name, landed_at)"
)
_SQL_FIRST = (
    f"SELECT d.* FROM ({_SQL_DEDUPED}) d JOIN (SELECT file_name, min(landed_at) AS landed_at "
    "FROM play_csv_lines GROUP BY file_name) m USING (file_name, landed_at)"
)


def _sql_split(lines_sql: str) -> str:
    """Each non-blank line with its list of unquoted fields ``v`` and its field count ``k``."""
    text = f"replace({_SQL_TEXT}, '\\\"', '\"\"')"
    fields = f"regexp_extract_all({text} || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1)"
    unquote = (
        "list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
        "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)"
    )
    return (
        f"SELECT *, {unquote} AS v, length(f) AS k FROM (SELECT *, {fields} AS f FROM ({lines_sql}) l "
        f"WHERE NOT ({_SQL_BLANK})) s"
    )


_SQL_FIELDS = {name: f"v[{i + 1}]" for i, name in enumerate(PLAY_COLUMNS)}
CSV_SCAN_SQL = f"SELECT {_sql_typed(_SQL_FIELDS)} FROM ({_sql_split(_SQL_LATEST)}) p"
RELOAD_AND_COUNT_SACKS_SQL = f"SELECT count(*) AS total_sacks FROM ({CSV_SCAN_SQL}) t WHERE is_sack = 1"
FIRST_DELIVERY_PLAYS_SQL = (
    f"SELECT {_sql_typed(_SQL_FIELDS)} FROM ({_sql_split(_SQL_FIRST)}) p WHERE NOT ({_SQL_HEADER})"
)
# The plays of every delivery, with its file_name and landed_at.
DELIVERED_PLAYS_SQL = (
    f"SELECT file_name, landed_at, {_sql_typed(_SQL_FIELDS)} FROM ({_sql_split(_SQL_DEDUPED)}) p WHERE NOT ({_SQL_HEADER})"
)
# The same with game dates in any of the formats yyyy-MM-dd, M/d/yyyy and yyyy/MM/dd.
_SQL_ANY_DATE = (
    f"coalesce({_sql_value('v[2]', 'game_date')}, "
    "CASE WHEN regexp_full_match(v[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(v[2], '%m/%d/%Y')::DATE "
    "WHEN regexp_full_match(v[2], '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(v[2], '%Y/%m/%d')::DATE END)"
)
DELIVERED_PLAYS_ANY_DATE_SQL = DELIVERED_PLAYS_SQL.replace(_sql_value("v[2]", "game_date"), _SQL_ANY_DATE)
_SQL_BAD_NUMBER = " OR ".join(
    f"(nullif(v[{i + 1}], '') IS NOT NULL AND {_sql_value(f'v[{i + 1}]', name)} IS NULL)"
    for i, name in enumerate(PLAY_COLUMNS)
    if name == "game_id" or name in INT_COLUMNS
)
QUARANTINE_SQL = f"""
SELECT file_name, line_number, line, reason FROM (
  SELECT file_name, line_number, line,
         CASE WHEN k <> 14 THEN 'field_count'
              WHEN {_SQL_BAD_NUMBER} THEN 'bad_number'
              WHEN nullif(v[2], '') IS NOT NULL AND {_sql_value('v[2]', 'game_date')} IS NULL THEN 'bad_date'
         END AS reason
  FROM ({_sql_split(_SQL_LATEST)}) p WHERE NOT ({_SQL_HEADER})) q
WHERE reason IS NOT NULL
"""
FILE_MANIFEST_SQL = f"""
WITH per AS (
  SELECT file_name, landed_at, count(*) AS lines,
         bool_or(line_number = 1 AND {_SQL_HEADER}) AS has_header,
         count(*) FILTER (WHERE {_SQL_BLANK}) AS blank_lines,
         string_agg(line_number::VARCHAR || ':' || line, chr(10) ORDER BY line_number) AS content
  FROM ({_SQL_DEDUPED}) d GROUP BY file_name, landed_at)
SELECT file_name, count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       arg_max(lines, landed_at) AS lines, coalesce(arg_max(has_header, landed_at), false) AS has_header,
       arg_max(blank_lines, landed_at) AS blank_lines,
       arg_max(lines - blank_lines - CASE WHEN has_header THEN 1 ELSE 0 END, landed_at) AS data_lines,
       count(DISTINCT content) = 1 AS identical_deliveries
FROM per GROUP BY file_name
"""
LATE_FILES_SQL = f"""
WITH firsts AS (SELECT file_name, min(landed_at) AS first_landed_at FROM play_csv_lines GROUP BY file_name),
parsed AS (SELECT file_name, {_sql_value('v[2]', 'game_date')} AS game_date FROM ({_sql_split(_SQL_LATEST)}) p),
lasts AS (SELECT file_name, max(game_date) AS last_game_date FROM parsed GROUP BY file_name
          HAVING max(game_date) IS NOT NULL)
SELECT * FROM (
  SELECT file_name, first_landed_at, last_game_date,
         (CAST(timezone('UTC', first_landed_at) AS DATE) - last_game_date)::INT AS days_late
  FROM firsts JOIN lasts USING (file_name)) t
WHERE days_late > 7
"""

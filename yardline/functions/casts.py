"""Lenient text-to-value conversion, applied once at ingest.

Text tables expose every field as a string. These conversions never fail:
text that is not a valid value becomes NULL, so one bad field cannot stop a
load under ANSI mode. All of them are built-in column expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.schema import PLAY_FIELDS

# A decimal number with an optional sign and an optional fraction: 7, +7, -7.5, 07, 7., .5
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
ISO_DATE = "yyyy-MM-dd"
_DATE_FIELDS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "M": "[0-9]{1,2}", "dd": "[0-9]{2}", "d": "[0-9]{1,2}"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; anything else is kept exactly."""
    return F.nullif(_col(c), F.lit(""))


def lenient_integer(c: Column | str, dtype: T.DataType = T.IntegerType()) -> Column:
    """Text trimmed of spaces, read as a decimal number and truncated toward zero.

    '1', '01', '+1', ' 1 ', '1.0' and '1.9' give 1; '-7.5' gives -7. Text that
    is not such a number ('n/a', 'NaN', 'true', '') or that is out of range for
    ``dtype`` gives NULL. Truncation works on the digits themselves, so 64-bit
    values keep every digit.
    """
    text = F.trim(_col(c))
    # Drop a leading '+' and any fraction; what is left is the whole part with its sign.
    whole = F.regexp_replace(text, r"^\+|\.[0-9]*\z", "")
    whole = F.when(whole.isin("", "-"), F.lit("0")).otherwise(whole)
    # Most numbers are whole already, and rewriting text takes several times as long as checking it.
    is_whole = text.rlike(WHOLE_NUMBER_PATTERN)
    return F.when(is_whole, text.try_cast(dtype)).when(text.rlike(NUMBER_PATTERN), whole.try_cast(dtype))


def _date_pattern(date_format: str) -> str:
    """A pattern for whole texts in ``date_format``, with the groups y, M and d."""
    parts = re.findall(r"([yMd])(\1*)|([^yMd]+)", date_format)
    letters = [letter for letter, _, _ in parts if letter]
    if sorted(letters) != ["M", "d", "y"] or any(x and x + more not in _DATE_FIELDS for x, more, _ in parts):
        raise ValueError(f"date format {date_format!r} must hold yyyy, MM or M, and dd or d, once each")
    fields = (f"(?<{x}>{_DATE_FIELDS[x + more]})" if x else re.escape(other) for x, more, other in parts)
    return f"^{''.join(fields)}\\z"


def lenient_date(c: Column | str, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """The date under the first of ``formats`` that the whole text fits.

    Text that fits none, or that names no day of the calendar, gives NULL. In
    a format, M and d stand for one or two digits, MM and dd for two.
    """
    c = _col(c)
    date = F.lit(None).cast(T.DateType())
    for date_format in reversed(formats):
        pattern = _date_pattern(date_format)
        iso = c if date_format == ISO_DATE else F.regexp_replace(c, pattern, "${y}-${M}-${d}")
        date = F.when(c.rlike(pattern), iso.try_cast(T.DateType())).otherwise(date)
    return date


def lenient_value(c: Column | str, dtype: T.DataType, date_formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Converts one text field to ``dtype`` by the rules above; text stays text."""
    c = empty_to_null(c)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return lenient_integer(c, dtype)
    if isinstance(dtype, T.DateType):
        return lenient_date(c, date_formats)
    return c


def is_unconvertible(c: Column | str, dtype: T.DataType) -> Column:
    """True for non-empty text that ``lenient_value`` turns into NULL."""
    c = _col(c)
    return c.isNotNull() & (c != "") & lenient_value(c, dtype).isNull()


def type_plays(raw: DataFrame) -> DataFrame:
    """Converts the fourteen text columns of ``raw`` to the typed play schema."""
    return raw.select(*[lenient_value(F.col(name), dtype).alias(name) for name, dtype in PLAY_FIELDS])


def normalized_text(c: Column | str) -> Column:
    """Upper case, outer white space removed and inner runs of it made one space."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))


def normalize_value(value: str | None) -> str | None:
    """``normalized_text`` for a Python parameter value."""
    if value is None:
        return None
    # Spark's white space lacks the four separators that Python's has.
    return re.sub(r"[^\S\x1c-\x1f]+", " ", value).strip(" ").upper()

"""The play table's layout: one row per play, fourteen positional fields.

Every field is nullable. The typed form (``SCHEMA``) is what the reports read;
the text form (``RAW_SCHEMA``) is how a CSV file or a text serde exposes the
same fields before conversion.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names in source-file order, with their typed form.
PLAY_FIELDS: list[tuple[str, T.DataType]] = [
    ("game_id", T.LongType()),
    ("game_date", T.DateType()),
    ("offense_team", T.StringType()),
    ("defense_team", T.StringType()),
    ("description", T.StringType()),
    ("season_year", T.IntegerType()),
    ("yards", T.IntegerType()),
    ("formation", T.StringType()),
    ("is_rush", T.IntegerType()),
    ("is_pass", T.IntegerType()),
    ("is_sack", T.IntegerType()),
    ("is_penalty", T.IntegerType()),
    ("rush_direction", T.StringType()),
    ("penalty_yards", T.IntegerType()),
]

PLAY_COLUMNS: list[str] = [name for name, _ in PLAY_FIELDS]

SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in PLAY_FIELDS])

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in PLAY_COLUMNS])

TEXT_COLUMNS: list[str] = [n for n, t in PLAY_FIELDS if isinstance(t, T.StringType)]
INT_COLUMNS: list[str] = [n for n, t in PLAY_FIELDS if isinstance(t, T.IntegerType)]
BIGINT_COLUMNS: list[str] = [n for n, t in PLAY_FIELDS if isinstance(t, T.LongType)]
DATE_COLUMNS: list[str] = [n for n, t in PLAY_FIELDS if isinstance(t, T.DateType)]

# The header line of a delivered play file: the source field names in file order.
HEADER_FIELDS: list[str] = [
    "GameId", "GameDate", "OffenseTeam", "DefenseTeam", "Description", "SeasonYear", "Yards",
    "Formation", "IsRush", "IsPass", "IsSack", "IsPenalty", "RushDirection", "PenaltyYards",
]
HEADER_LINE = ",".join(HEADER_FIELDS)

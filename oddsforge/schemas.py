"""Schemas of the tables the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


# One silver row per outcome, in the order the refine step writes them.
SILVER_COLUMNS = (
    "game_id", "sport_key", "sport_title", "commence_time", "home_team", "away_team",
    "bookmaker_key", "bookmaker_title", "market_key", "team", "odds", "snapshot_time",
)
SILVER = _s(*[(c, DoubleType() if c == "odds" else StringType()) for c in SILVER_COLUMNS])

# The source table of the models has the silver columns.
ODDS_SNAPSHOTS = SILVER

FACT_COLUMNS = (
    "snapshot_id", "game_id", "home_team", "away_team", "bookmaker_key", "team",
    "odds", "snapshot_time", "commence_time",
)
FACT = _s(
    ("snapshot_id", StringType()), ("game_id", StringType()), ("home_team", StringType()),
    ("away_team", StringType()), ("bookmaker_key", StringType()), ("team", StringType()),
    ("odds", DoubleType()), ("snapshot_time", TimestampType()), ("commence_time", StringType()),
)

BRONZE_FILES = _s(
    ("bronze_key", StringType()), ("modified_at", TimestampType()),
    ("size_bytes", LongType()), ("payload", StringType()),
)

CAPTURES = _s(
    ("capture_id", LongType()), ("sport", StringType()),
    ("captured_at", TimestampType()), ("payload", StringType()),
)

LOAD_RUN_FILES = _s(
    ("run_id", LongType()), ("bronze_key", StringType()), ("read_at", TimestampType()), ("payload", StringType()),
)

PROCESSED_FILES = _s(
    ("silver_key", StringType()), ("written_at", TimestampType()), ("size_bytes", LongType()),
)

# Refine manifest: one row per bronze file a run handled, empty files included.
MANIFEST = _s(
    ("bronze_key", StringType()), ("silver_key", StringType()), ("snapshot_time", StringType()),
    ("row_count", LongType()), ("status", StringType()),
)

DIM_DATE = _s(
    ("date_day", DateType()), ("day_of_week", IntegerType()), ("month", IntegerType()),
    ("quarter", IntegerType()), ("year", IntegerType()),
)

DIM_TEAMS = _s(
    ("team_key", StringType()), ("team_name", StringType()), ("sport_key", StringType()),
    ("valid_from", StringType()), ("valid_to", TimestampType()), ("is_current", BooleanType()),
)

DIM_BOOKMAKERS = _s(
    ("bookmaker_key", StringType()), ("bookmaker_title", StringType()), ("is_active", BooleanType()),
)

REASONS = ArrayType(StringType())

TABLES = {
    "odds_snapshots": ODDS_SNAPSHOTS,
    "fct_odds_snapshots": FACT,
    "bronze_files": BRONZE_FILES,
    "captures": CAPTURES,
    "processed_files": PROCESSED_FILES,
    "load_run_files": LOAD_RUN_FILES,
}

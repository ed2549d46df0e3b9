"""Type 2 histories of display values, and lookups of the value valid at a time.

The feed identifies bookmakers, sports and games by stable keys, but their
display titles and schedules change.  Each history is built from one value
per key and capture (the smallest in binary order when a capture disagrees
with itself), so the ordered scan runs over captures, not over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsforge import schemas
from oddsforge.functions import times
from oddsforge.operators.history import attach_as_of, change_versions
from oddsforge.operators.sizing import stored_and_sized


def value_per_capture(odds: DataFrame, key: str, value: str) -> DataFrame:
    """One row per (key, capture time): the smallest non-blank value seen then."""
    ts = times.capture_ts("snapshot_time")
    rows = (odds.select(key, value, ts.alias("snapshot_ts"))
            .filter(F.col(key).isNotNull() & F.col(value).isNotNull() & (F.col(value) != "")
                    & F.col("snapshot_ts").isNotNull()))
    return rows.groupBy(key, "snapshot_ts").agg(F.min(value).alias(value))


def history(odds: DataFrame, key: str, value: str) -> DataFrame:
    """Versions of ``value`` per ``key``: ``key, value, valid_from, valid_to, is_current``."""
    return change_versions(value_per_capture(odds, key, value), [key], "snapshot_ts", value)


def bookmaker_title_history(odds: DataFrame) -> DataFrame:
    return history(odds, "bookmaker_key", "bookmaker_title")


def sport_title_history(odds: DataFrame) -> DataFrame:
    return history(odds, "sport_key", "sport_title")


def game_schedule_history(odds: DataFrame) -> DataFrame:
    return history(odds, "game_id", "commence_time")


def lines_with_sport_title_as_of(odds: DataFrame) -> DataFrame:
    """Every source line with the sport title valid at its capture time (NULL when none)."""
    versions = sport_title_history(odds)
    rows = odds.select(*schemas.SILVER_COLUMNS, times.capture_ts("snapshot_time").alias("snapshot_ts"))
    out = attach_as_of(rows, versions, ["sport_key"], "snapshot_ts", "sport_title", "title_as_of")
    return out.select(*schemas.SILVER_COLUMNS, "snapshot_ts", "title_as_of")


def fact_with_bookmaker(fact: DataFrame, dim_bookmakers: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Fact rows with the bookmaker's current title; NULL for a NULL or unknown key.

    The dimension has one row per bookmaker; it is broadcast when its size
    check passes, otherwise joined with a shuffle.
    """
    dim = (dim_bookmakers.filter(F.col("bookmaker_key").isNotNull())
           .select(F.col("bookmaker_key").alias("__k"), "bookmaker_title"))
    dim, small = stored_and_sized(dim, broadcast_rows)
    if small:
        dim = F.broadcast(dim)
    return (fact.join(dim, fact["bookmaker_key"] == dim["__k"], "left")
            .select(*[fact[c] for c in schemas.FACT_COLUMNS], "bookmaker_title"))

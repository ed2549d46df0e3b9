"""Gold layer: staging view, dimensions and the price fact.

* staging passes the twelve silver columns through with a typed price and a
  surrogate key per line; no filter, no deduplication;
* ``dim_teams`` has one row per sport and team name (home and away columns
  only) with the first capture it was seen in;
* ``dim_bookmakers`` keeps the latest title of each bookmaker (type 1);
* ``dim_date`` is the calendar;
* the fact has one row per line with its key and parsed capture time, and is
  loaded incrementally above a high-water mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsforge import schemas
from oddsforge.functions import keys, times
from oddsforge.operators.ranking import first_per_group


def stg_odds_snapshots(odds: DataFrame) -> DataFrame:
    """The source lines with ``odds`` as double and ``stg_odds_snapshot_id``."""
    return odds.select(
        *[F.col(c).cast("double").alias(c) if c == "odds" else F.col(c) for c in schemas.SILVER_COLUMNS],
        keys.line_key().alias("stg_odds_snapshot_id"),
    )


def dim_teams(odds: DataFrame) -> DataFrame:
    """One row per (sport_key, team_name) from the home and away columns, first seen first.

    Both team columns come out of one scan; ``valid_from`` is the smallest
    capture id text.  A NULL and an ``''`` team of one sport share a key, as
    the key reads NULL as ``''``.
    """
    sides = odds.select(
        "sport_key", "snapshot_time",
        F.explode(F.array(F.col("home_team"), F.col("away_team"))).alias("team_name"),
    )
    first = sides.groupBy("sport_key", "team_name").agg(F.min("snapshot_time").alias("valid_from"))
    return first.select(
        keys.team_key("team_name", "sport_key").alias("team_key"),
        "team_name", "sport_key", "valid_from",
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_bookmakers(odds: DataFrame) -> DataFrame:
    """Latest title per bookmaker key: greatest capture id text, then smallest title, NULL last."""
    latest = first_per_group(
        odds.select("bookmaker_key", "bookmaker_title", "snapshot_time"),
        ["bookmaker_key"],
        [F.col("snapshot_time").desc_nulls_last(), F.col("bookmaker_title").asc_nulls_last()],
    )
    return latest.select("bookmaker_key", "bookmaker_title", F.lit(True).alias("is_active"))


def dim_date(spark: SparkSession, start: str = times.CALENDAR_START, end: str = times.CALENDAR_END) -> DataFrame:
    """Every day from ``start`` to ``end``, both included; day_of_week runs Sunday = 1 to Saturday = 7."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    return days.select(
        "date_day",
        F.dayofweek("date_day").alias("day_of_week"),
        F.month("date_day").alias("month"),
        F.quarter("date_day").alias("quarter"),
        F.year("date_day").alias("year"),
    )


def fct_rows(odds: DataFrame) -> DataFrame:
    """Fact rows of source lines: key over the raw capture id, then the parsed capture time."""
    return odds.select(
        keys.line_key().alias("snapshot_id"),
        "game_id", "home_team", "away_team", "bookmaker_key", "team",
        F.col("odds").cast("double").alias("odds"),
        times.capture_ts("snapshot_time").alias("snapshot_time"),
        "commence_time",
    )


def high_water_mark(fact: DataFrame) -> DataFrame:
    """One row: newest fact capture (epoch when none), all rows, rows with a NULL time."""
    return fact.agg(
        F.coalesce(F.max("snapshot_time"), times.epoch()).alias("mark"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("snapshot_time").isNull()).alias("null_time_rows"),
    )


def mark_text(fact: DataFrame) -> str:
    """The fact's high-water mark as capture-id text (``yyyyMMdd'T'HHmmss'Z'``, UTC).

    One scalar, fetched once, so the cut-off can be used as a literal.
    """
    return high_water_mark(fact).select(
        F.date_format("mark", times.CAPTURE_ID_TEXT_FORMAT).alias("m")).first()["m"]


def newer_than(odds: DataFrame, mark: str) -> DataFrame:
    """Source lines whose capture id parses to a time after ``mark`` (capture-id text).

    Valid capture ids are fixed-width digits, so their text order is their
    time order: the raw-text comparison is exact for them and, unlike the
    parsed one, is pushed down to the Parquet scan to skip row groups and
    files.  The parsed comparison then drops invalid ids.
    """
    cut = F.to_timestamp(F.lit(mark), times.CAPTURE_ID_FORMAT)
    return odds.filter((F.col("snapshot_time") > F.lit(mark)) & (times.capture_ts("snapshot_time") > cut))


def late_rows_dropped(odds: DataFrame, fact: DataFrame) -> DataFrame:
    """Source lines an incremental load never adds: time unparsed, or not after the mark, and key unknown.

    The mark is fetched once and compared as a literal.  Keys barely compress,
    so lines are shuffled without theirs, and looked up in hash tables of the
    fact's keys, which spares sorting them.
    """
    cut = F.to_timestamp(F.lit(mark_text(fact)), times.CAPTURE_ID_FORMAT)
    parsed = times.capture_ts("snapshot_time")
    late = odds.select(*schemas.SILVER_COLUMNS).filter(parsed.isNull() | (parsed <= cut))
    known = fact.select(F.col("snapshot_id").alias("__known")).filter(F.col("__known").isNotNull()).hint("shuffle_hash")
    return late.join(known, keys.line_key() == F.col("__known"), "left_anti").select(
        *schemas.SILVER_COLUMNS, keys.line_key().alias("snapshot_id"),
        F.when(parsed.isNull(), F.lit("unparsed")).otherwise(F.lit("late")).alias("reason"))


def merged(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge on ``snapshot_id``: target rows whose key is in ``new_rows`` are replaced by them."""
    new_keys = new_rows.select("snapshot_id").filter(F.col("snapshot_id").isNotNull())
    kept = target.join(new_keys, "snapshot_id", "left_anti")
    return kept.select(*schemas.FACT_COLUMNS).unionByName(new_rows.select(*schemas.FACT_COLUMNS))


def merge_conflicts(target_keys: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Keys where one target row would match several different new rows (a merge must refuse them).

    ``target_keys`` holds the target's keys (at least those matching new rows).
    """
    keys_in_target = target_keys.select("snapshot_id").filter(F.col("snapshot_id").isNotNull())
    matched = new_rows.join(keys_in_target, "snapshot_id", "left_semi")
    return (matched.groupBy("snapshot_id")
            .agg(F.count_distinct(F.struct(*[c for c in schemas.FACT_COLUMNS if c != "snapshot_id"])).alias("variants"))
            .filter(F.col("variants") > 1))

"""Bronze layer: landed raw captures, their keys, and flattening into silver rows.

Input rows are landed files: ``bronze_key, modified_at, size_bytes, payload``
(see :mod:`oddsforge.sources.bronze` for reading them from a folder).  Only
*layout keys* (``bronze/odds/...``, ending ``.json``, case-sensitive) belong
to the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from oddsforge import schemas
from oddsforge.functions import keys, payload, times
from oddsforge.functions.json_paths import json_paths
from oddsforge.functions.json_text import json_fault
from oddsforge.operators.ranking import sequence_number

# Columns of a flattened silver row with the file it came from.
FLAT_COLUMNS = (*schemas.SILVER_COLUMNS, "bronze_key")
FLAT_SCHEMA = StructType([*schemas.SILVER.fields, StructField("bronze_key", StringType())])


def layout_files(files: DataFrame) -> DataFrame:
    """Landed files whose key is a bronze layout key."""
    return files.filter(keys.is_layout_key("bronze_key"))


def inventory(files: DataFrame) -> DataFrame:
    """Layout files with sport, capture date and capture id read from the key; bodies unread."""
    return layout_files(files).select(
        "bronze_key",
        keys.key_segment("bronze_key", 3).alias("sport"),
        keys.key_segment("bronze_key", 4).alias("capture_date"),
        keys.snapshot_id("bronze_key").alias("snapshot_time"),
        "size_bytes", "modified_at",
    )


def key_mapping(files: DataFrame) -> DataFrame:
    """Every key with its silver key (NULL outside the layout) and snapshot id."""
    return files.select(
        "bronze_key",
        keys.silver_key("bronze_key").alias("silver_key"),
        keys.snapshot_id("bronze_key").alias("snapshot_id"),
    )


def unlisted(files: DataFrame, done_silver_keys: DataFrame) -> DataFrame:
    """Layout files whose silver key is not yet listed: ``bronze_key, silver_key, snapshot_time``."""
    todo = layout_files(files).select(
        "bronze_key", keys.silver_key("bronze_key").alias("silver_key"),
        keys.snapshot_id("bronze_key").alias("snapshot_time"))
    done = done_silver_keys.select("silver_key").filter(F.col("silver_key").isNotNull())
    return todo.join(done, "silver_key", "left_anti").select("bronze_key", "silver_key", "snapshot_time")


def pending(files: DataFrame, done_silver_keys: DataFrame) -> DataFrame:
    """Layout files whose silver key is not yet listed, numbered in processing (key) order."""
    return sequence_number(unlisted(files, done_silver_keys), ["bronze_key"], "seq") \
        .select("bronze_key", "silver_key", "snapshot_time", "seq")


def checked(files: DataFrame) -> DataFrame:
    """Layout files with ``valid`` (exactly one JSON document) and the parsed ``root``."""
    return (layout_files(files).withColumn("root", payload.document("payload"))
            .withColumn("valid", F.col("root").isNotNull()))


def flatten_checked(chk: DataFrame) -> DataFrame:
    """One silver row per outcome of the valid files of :func:`checked`, with ``bronze_key``."""
    g = (chk.filter(F.col("valid"))
         .select("bronze_key", keys.snapshot_id("bronze_key").alias("snapshot_time"),
                 F.explode(payload.games("root")).alias("g")))
    game_fields = [
        payload.text_field("g", "id").alias("game_id"),
        payload.text_field("g", "sport_key").alias("sport_key"),
        payload.text_field("g", "sport_title").alias("sport_title"),
        payload.text_field("g", "commence_time").alias("commence_time"),
        payload.text_field("g", "home_team").alias("home_team"),
        payload.text_field("g", "away_team").alias("away_team"),
    ]
    b = g.select("bronze_key", "snapshot_time", *game_fields,
                 F.explode(payload.list_field("g", "bookmakers")).alias("b"))
    game_cols = ["game_id", "sport_key", "sport_title", "commence_time", "home_team", "away_team"]
    m = b.select("bronze_key", "snapshot_time", *game_cols,
                 payload.text_field("b", "key").alias("bookmaker_key"),
                 payload.text_field("b", "title").alias("bookmaker_title"),
                 F.explode(payload.list_field("b", "markets")).alias("m"))
    o = m.select("bronze_key", "snapshot_time", *game_cols, "bookmaker_key", "bookmaker_title",
                 payload.text_field("m", "key").alias("market_key"),
                 F.explode(payload.list_field("m", "outcomes")).alias("o"))
    return o.select(
        *game_cols, "bookmaker_key", "bookmaker_title", "market_key",
        payload.text_field("o", "name").alias("team"),
        payload.price_field("o", "price").alias("odds"),
        "snapshot_time", "bronze_key",
    )


def flatten(files: DataFrame) -> DataFrame:
    """Flatten every valid layout file into silver rows (13 columns, ``bronze_key`` last)."""
    return flatten_checked(checked(files))


def quarantined(files: DataFrame) -> DataFrame:
    """Layout files whose body is not exactly one JSON document."""
    return (checked(files).filter(~F.col("valid"))
            .select("bronze_key", keys.snapshot_id("bronze_key").alias("snapshot_time"), "size_bytes"))


def quarantine_report(reads: DataFrame) -> DataFrame:
    """Each time a load run read a layout file that is not one JSON document: its size, and what is wrong with it."""
    bad = checked(reads).filter(~F.col("valid")).withColumn("reason", json_fault("payload"))
    return bad.filter(F.col("reason").isNotNull()).select(
        "run_id", "bronze_key", "read_at", F.coalesce(F.octet_length("payload"), F.lit(0)).cast("bigint").alias("size_bytes"), "reason")


def snapshot_profile(files: DataFrame) -> DataFrame:
    """Per valid layout file: games in the root, the first game as JSON, outcome rows it yields."""
    games = payload.game_count("root")
    return checked(files).filter(F.col("valid")).select(
        "bronze_key", games.alias("games"), F.when(games > 0, payload.first_game("root")).alias("first_game"),
        payload.outcome_count("root").alias("outcome_rows"))


def empty_snapshot_files(files: DataFrame) -> DataFrame:
    """Layout files that yield no outcome rows, with the first matching reason."""
    root_list = payload.as_list("root")
    has_object = F.coalesce(F.size(payload.objects("root")) > 0, F.lit(False)) | payload.is_object("root")
    reason = (F.when(~F.col("valid"), F.lit("invalid_json"))
              .when(F.coalesce(F.size(root_list) == 0, F.lit(False)), F.lit("empty_array"))
              .when(~has_object, F.lit("no_games"))
              .otherwise(F.lit("no_outcomes")))
    return (checked(files).filter(~F.col("valid") | (payload.outcome_count("root") == 0))
            .select("bronze_key", keys.snapshot_id("bronze_key").alias("snapshot_time"), reason.alias("reason")))


def duplicate_payloads(files: DataFrame) -> DataFrame:
    """Bodies whose UTF-8 bytes occur in two or more files (all keys), grouped by their MD5.

    Grouping on the 32-character hash keeps file bodies out of the shuffle.
    """
    hashed = files.select("bronze_key", F.md5(F.col("payload")).alias("payload_md5"),
                          F.octet_length("payload").cast("bigint").alias("size"))
    return (hashed.groupBy("payload_md5")
            .agg(F.count(F.lit(1)).alias("files"), F.min("bronze_key").alias("first_key"),
                 F.max("bronze_key").alias("last_key"), F.max("size").alias("size_bytes"))
            .filter(F.col("files") >= 2))


def arrival_lag(files: DataFrame, late_seconds: int = 86_400) -> DataFrame:
    """Layout files with a valid capture id: seconds from capture to landing, and whether late."""
    ts = times.capture_ts(keys.snapshot_id("bronze_key"))
    rows = layout_files(files).withColumn("capture_ts", ts).filter(F.col("capture_ts").isNotNull())
    lag = F.floor((F.unix_micros("modified_at") - F.unix_micros("capture_ts")) / F.lit(1_000_000)).cast("bigint")
    return rows.select("bronze_key", "capture_ts", "modified_at", lag.alias("lag_seconds")) \
        .withColumn("late", F.col("lag_seconds") > late_seconds)


def feed_schema_history(files: DataFrame) -> DataFrame:
    """Per sport, the paths and JSON types in its valid layout files: how often, in how many files, since and until when.

    A file is counted where it is read, so only one row per file, path and type
    reaches the aggregation.  Capture times that are not valid are passed over.
    """
    found = (checked(files).filter(F.col("valid"))
             .select(keys.key_segment("bronze_key", 3).alias("sport"),
                     times.capture_ts(keys.snapshot_id("bronze_key")).alias("ts"), json_paths("payload").alias("paths"))
             .select("sport", "ts", F.inline("paths")))
    return found.groupBy("sport", "path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("files"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))

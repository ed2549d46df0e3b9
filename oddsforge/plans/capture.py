"""Captured responses before landing: their bronze keys and key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsforge.functions import keys, payload


def with_keys(captures: DataFrame) -> DataFrame:
    """Captures with their bronze key, their rank among captures sharing it, and the share count.

    Captures of one sport in one second share a key; the earliest (then the
    smallest id) is the one that lands.
    """
    keyed = captures.withColumn("bronze_key", keys.bronze_key("sport", "captured_at"))
    same = Window.partitionBy("bronze_key")
    return (keyed.withColumn("rank", F.row_number().over(same.orderBy("captured_at", "capture_id")))
            .withColumn("n", F.count("*").over(same).cast("int")))


def key_collisions(captures: DataFrame) -> DataFrame:
    """Captures whose bronze key is shared with another capture."""
    return (with_keys(captures).filter(F.col("n") > 1)
            .select("capture_id", "bronze_key", "captured_at", "rank", "n"))


def landing_plan(captures: DataFrame, existing_keys: DataFrame | None = None) -> DataFrame:
    """What landing will do: ``capture_id, bronze_key, written, games, payload``.

    A capture is written when it ranks first on its key and no file exists at
    the key yet (``existing_keys``), so an existing file is never overwritten.
    """
    keyed = captures.withColumn("bronze_key", keys.bronze_key("sport", "captured_at"))
    # Rows meet by capture, not by key, so the payloads of a busy key stay spread over all tasks.
    first = (keyed.groupBy("bronze_key").agg(F.min(F.struct("captured_at", "capture_id")).alias("first"))
             .select("bronze_key", "first.*"))
    if existing_keys is not None:
        first = first.join(existing_keys.select("bronze_key"), "bronze_key", "left_anti")
    capture = ["bronze_key", "captured_at", "capture_id"]
    first = first.select(*[F.col(c).alias(f"__{c}") for c in capture], F.lit(True).alias("__first"))
    planned = keyed.join(first, [keyed[c].eqNullSafe(first[f"__{c}"]) for c in capture], "left")
    # A repeated capture lands once.
    repeat = F.row_number().over(Window.partitionBy(*capture).orderBy("capture_id"))
    first = F.col("__first").isNotNull() & (repeat == 1)
    games = payload.game_count(payload.parse("payload"))
    return planned.select("capture_id", "bronze_key", first.alias("written"), games.alias("games"), "payload")

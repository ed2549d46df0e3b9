"""Cheap approximate statistics for dashboards at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsforge.functions import times
from oddsforge.operators.ranking import is_finite

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_distinct_games_per_day(odds: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact line count and a HyperLogLog++ estimate of distinct games (1% relative error)."""
    ts = times.capture_ts("snapshot_time")
    return (odds.withColumn("__ts", ts).filter(F.col("__ts").isNotNull())
            .groupBy(times.utc_date("__ts").alias("date_day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("game_id", rsd).cast("double").alias("games_estimate")))


def approx_price_quantiles(odds: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per bookmaker: exact count and approximate price quantiles (each one of the observed prices)."""
    rows = odds.filter(F.col("bookmaker_key").isNotNull() & is_finite("odds") & (F.col("odds") > 1.0))
    agg = rows.groupBy("bookmaker_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("odds", list(QUANTILES), accuracy).alias("__q"))
    names = ["q05", "q25", "q50", "q75", "q95"]
    return agg.select("bookmaker_key", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_games(odds: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-quoted games (a top-k report).

    Counts are exact: a grouped count is partially aggregated before the
    shuffle, so a hot game costs one row per input partition, and the top-k is
    a bounded ordered take.
    """
    counts = (odds.filter(F.col("game_id").isNotNull())
              .groupBy("game_id").agg(F.count(F.lit(1)).alias("est_lines")))
    order = [F.col("est_lines").desc(), F.col("game_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "game_id", "est_lines")

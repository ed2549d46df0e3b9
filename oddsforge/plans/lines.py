"""Typed and deduplicated silver, and the line and quote sets the analyses read.

* conformed silver parses both time columns and changes nothing else;
* deduplicated silver keeps one row per grain, the highest price winning;
* *lines* are deduplicated rows with a valid capture time, with ``snapshot_ts``;
* *quotes* are lines with all four series keys present and a finite price above 1.0;
* *prices* are quotes without the descriptive columns, which makes them cheaper;
* *series lines* are lines with few columns, dealt out by their series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsforge import schemas
from oddsforge.functions import keys, times
from oddsforge.operators.ranking import first_per_group, is_finite, nan_as_null

# Tie-breakers among rows of one grain with the same price, in order, and how many reach to the start time.
DEDUPE_TIEBREAK = ("sport_key", "sport_title", "commence_time", "home_team", "away_team", "bookmaker_title")
TO_START = DEDUPE_TIEBREAK.index("commence_time") + 1


def conformed(odds: DataFrame) -> DataFrame:
    """The source lines plus ``snapshot_ts`` and ``commence_ts`` (NULL when not a valid time)."""
    return odds.select(
        *schemas.SILVER_COLUMNS,
        times.capture_ts("snapshot_time").alias("snapshot_ts"),
        times.commence_ts("commence_time").alias("commence_ts"),
    )


def _dedupe_order():
    return [nan_as_null("odds").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in DEDUPE_TIEBREAK]]


def deduplicated(odds: DataFrame) -> DataFrame:
    """One row per grain (NULL equal to NULL): highest price (NaN as NULL, NULL lowest), then tie-breakers."""
    return first_per_group(odds.select(*schemas.SILVER_COLUMNS), list(keys.GRAIN), _dedupe_order())


def lines(odds: DataFrame) -> DataFrame:
    """Deduplicated rows with a valid capture time, plus ``snapshot_ts``.

    The time filter runs before the deduplication: every row of a grain shares
    its capture id, so the result is the same and fewer rows are shuffled.
    """
    valid = odds.select(*schemas.SILVER_COLUMNS).filter(times.capture_ts("snapshot_time").isNotNull())
    return deduplicated(valid).withColumn("snapshot_ts", times.capture_ts("snapshot_time"))


def series_rows(odds: DataFrame, described: int = 0) -> DataFrame:
    """What :func:`one_per_capture` needs of every row with a valid capture time.

    The first ``described`` tie-breakers are kept.  The others only matter where no row
    has a price, to tell NaN from NULL, and are kept for such rows alone.
    """
    ties = [part for c in DEDUPE_TIEBREAK for part in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c))]
    rows = odds.select(*keys.SERIES, times.capture_ts("snapshot_time").alias("snapshot_ts"), "odds", *DEDUPE_TIEBREAK[:described],
                       F.when(nan_as_null("odds").isNull(), F.struct(*ties)).alias("__ties"))
    return rows.filter(F.col("snapshot_ts").isNotNull())


def one_per_capture(rows: DataFrame, described: int = 0) -> DataFrame:
    """The lines of :func:`series_rows`, dealt out by their series."""
    order = [nan_as_null("odds").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in DEDUPE_TIEBREAK[:described]], F.col("__ties")]
    return first_per_group(rows.repartition(*keys.SERIES), [*keys.SERIES, "snapshot_ts"], order).drop("__ties")


def series_lines(odds: DataFrame, described: int = 0) -> DataFrame:
    """The series, ``snapshot_ts`` and ``odds`` of every line, with the first ``described`` tie-breakers.

    All lines of a series are in one partition, so work by series needs no
    further shuffle.
    """
    return one_per_capture(series_rows(odds, described), described)


def series_quotes(odds: DataFrame, described: int = 0) -> DataFrame:
    """The series lines that are quotes."""
    return series_lines(odds.dropna(subset=list(keys.SERIES)), described).filter(is_finite("odds") & (F.col("odds") > 1.0))


def quotes(odds: DataFrame) -> DataFrame:
    """Lines with game, bookmaker, market and team present and a finite price above 1.0.

    Key filters run before the deduplication (they are grain columns); the
    price filter runs after it, since the highest price of a grain decides.
    """
    keyed = odds
    for c in keys.SERIES:
        keyed = keyed.filter(F.col(c).isNotNull())
    return lines(keyed).filter(is_finite("odds") & (F.col("odds") > 1.0))


def prices(odds: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """The series, ``snapshot_ts`` and price of every quote, without its descriptive columns.

    The highest price of a grain decides, so an aggregate finds it, and repeats
    are merged before the shuffle.  With ``dealt_by``, some of the series'
    columns, rows are shuffled by these alone, and work by them needs no further shuffle.
    """
    keyed = odds.select(*keys.SERIES, times.capture_ts("snapshot_time").alias("snapshot_ts"), nan_as_null("odds").alias("odds"))
    grain = [*keys.SERIES, "snapshot_ts"]
    keyed = keyed.dropna(subset=grain)
    if dealt_by:
        keyed = keyed.repartition(*dealt_by)
    best = keyed.groupBy(*grain).agg(F.max("odds").alias("odds"))
    return best.filter(is_finite("odds") & (F.col("odds") > 1.0))

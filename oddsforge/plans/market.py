"""Market analyses over quotes: best prices, consensus, margins, arbitrage, activity.

A *quote* is a deduplicated line with a valid capture time, all four series
keys present and a finite price above 1.0 (see :func:`oddsforge.plans.lines.quotes`).
An *outcome point* is ``(game_id, market_key, team, snapshot_ts)``; an *offer*
is one bookmaker's market at one capture, ``(game_id, bookmaker_key,
market_key, snapshot_ts)``.  Groups of both are bounded by the number of
bookmakers and outcomes, so windows over them are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsforge.functions import times
from oddsforge.operators.ordered import previous_row
from oddsforge.operators.ranking import is_finite
from oddsforge.plans import gold
from oddsforge.plans import lines as L
from oddsforge.plans.history import value_per_capture

POINT = ["game_id", "market_key", "team", "snapshot_ts"]
OFFER = ["game_id", "bookmaker_key", "market_key", "snapshot_ts"]
SERIES_COLS = ["game_id", "bookmaker_key", "market_key", "team"]

# Width of an implied-probability histogram bucket (twenty buckets over [0, 1)).
BUCKET_WIDTH = 0.05


def best_price_by_outcome(odds: DataFrame) -> DataFrame:
    """Per outcome point: best price, the bookmaker offering it (smallest key on ties), quote count."""
    q = L.prices(odds)
    return q.groupBy(*POINT).agg(
        F.max("odds").alias("best_odds"),
        F.min_by("bookmaker_key", F.struct((-F.col("odds")).alias("o"), F.col("bookmaker_key").alias("k")))
        .alias("best_bookmaker"),
        F.count(F.lit(1)).alias("bookmakers"),
    )


def consensus_price(odds: DataFrame) -> DataFrame:
    """Per outcome point: quote count, median price (mean of the middle two), min, max, spread."""
    q = L.prices(odds)
    return q.groupBy(*POINT).agg(
        F.count(F.lit(1)).alias("bookmakers"),
        F.median("odds").alias("median_odds"),
        F.min("odds").alias("min_odds"),
        F.max("odds").alias("max_odds"),
    ).withColumn("spread", F.col("max_odds") - F.col("min_odds"))


def game_starts(odds: DataFrame) -> DataFrame:
    """The ``start`` of every game by its latest schedule, NULL if that is not a valid time."""
    return value_per_capture(odds, "game_id", "commence_time").groupBy("game_id").agg(
        times.commence_ts(F.max_by("commence_time", "snapshot_ts")).alias("start"))


def market_convergence(odds: DataFrame) -> DataFrame:
    """Mean distance of the consensus probability from its closing value, per market and whole hours to the start.

    A game starts when its latest schedule says; games without a valid start are
    left out.  An outcome's close is its last capture before the start.
    """
    consensus = L.prices(odds).groupBy(*POINT).agg(F.median(1.0 / F.col("odds")).alias("consensus"))
    points = consensus.join(game_starts(odds), "game_id").filter("snapshot_ts < start")
    outcome = ["game_id", "market_key", "team"]
    closes = points.groupBy(*outcome).agg(F.max("snapshot_ts").alias("closed_at"),
                                          F.max_by("consensus", "snapshot_ts").alias("close"))
    hours = F.floor((F.unix_seconds("start") - F.unix_seconds("snapshot_ts")) / 3600)
    return (points.join(closes, outcome).filter("snapshot_ts < closed_at")
            .groupBy("market_key", hours.alias("hours_to_start"))
            .agg(F.count("*").alias("points"), F.avg(F.abs(F.col("consensus") - F.col("close"))).alias("mean_gap")))


def bookmaker_margin(odds: DataFrame) -> DataFrame:
    """Per offer with at least two quotes: outcomes, sum of implied probabilities, overround."""
    q = L.prices(odds)
    return (q.groupBy(*OFFER)
            .agg(F.count(F.lit(1)).alias("outcomes"), F.sum(1.0 / F.col("odds")).alias("implied_sum"))
            .filter(F.col("outcomes") >= 2)
            .withColumn("overround", F.col("implied_sum") - 1.0))


def no_vig_probabilities(odds: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Per quote of an offer with at least two quotes: implied and margin-free probability.

    ``dealt_by``, some of the offer's columns, is as in :func:`oddsforge.plans.lines.prices`.
    """
    q = L.prices(odds, dealt_by).withColumn("implied", 1.0 / F.col("odds"))
    w = Window.partitionBy(*OFFER)
    return (q.withColumn("__n", F.count(F.lit(1)).over(w))
            .withColumn("__sum", F.sum("implied").over(w))
            .filter(F.col("__n") >= 2)
            .select(*OFFER, "team", "odds", "implied", (F.col("implied") / F.col("__sum")).alias("fair_prob")))


def arbitrage_opportunities(odds: DataFrame) -> DataFrame:
    """Head-to-head captures where backing every outcome at its best price guarantees a profit."""
    q = L.prices(odds).filter(F.col("market_key") == "h2h")
    best = q.groupBy("game_id", "snapshot_ts", "team").agg(F.max("odds").alias("best"))
    arb = best.groupBy("game_id", "snapshot_ts").agg(
        F.count(F.lit(1)).alias("outcomes"), F.sum(1.0 / F.col("best")).alias("arb_sum"))
    books = q.groupBy("game_id", "snapshot_ts").agg(F.count_distinct("bookmaker_key").alias("bookmakers"))
    found = arb.filter((F.col("outcomes") >= 2) & (F.col("arb_sum") < 1.0))
    return (found.join(books, ["game_id", "snapshot_ts"])
            .select("game_id", "snapshot_ts", "outcomes", "arb_sum",
                    ((1.0 / F.col("arb_sum") - 1.0) * 100.0).alias("profit_pct"), "bookmakers"))


def bookmaker_deviation(odds: DataFrame, min_bookmakers: int = 3) -> DataFrame:
    """Per bookmaker: how far its implied probabilities sit from the point's median, on average."""
    q = L.prices(odds).withColumn("__imp", 1.0 / F.col("odds"))
    w = Window.partitionBy(*POINT)
    dev = (q.withColumn("__n", F.count(F.lit(1)).over(w))
           .withColumn("__cons", F.median("__imp").over(w))
           .filter(F.col("__n") >= min_bookmakers)
           .withColumn("__dev", F.col("__imp") - F.col("__cons")))
    return dev.groupBy("bookmaker_key").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("__dev").alias("mean_dev"),
        F.avg(F.abs("__dev")).alias("mean_abs_dev"),
    )


def steam_moves(odds: DataFrame, min_movers: int = 3) -> DataFrame:
    """Outcome points where at least ``min_movers`` bookmakers move the price the same way at once."""
    q = L.prices(odds, SERIES_COLS)
    moved = previous_row(q, SERIES_COLS, "snapshot_ts", ["odds"], "__prev", bucket_seconds=None).withColumn(
        "__chg", F.col("odds") - F.col("__prev").getField("odds"))
    per_point = moved.groupBy(*POINT).agg(
        F.count_if(F.col("__chg") < 0).alias("down"),
        F.avg(F.when(F.col("__chg") < 0, F.col("__chg"))).alias("down_mean"),
        F.count_if(F.col("__chg") > 0).alias("up"),
        F.avg(F.when(F.col("__chg") > 0, F.col("__chg"))).alias("up_mean"),
    )
    sides = F.array(
        F.struct(F.lit("down").alias("direction"), F.col("down").alias("movers"), F.col("down_mean").alias("mean_change")),
        F.struct(F.lit("up").alias("direction"), F.col("up").alias("movers"), F.col("up_mean").alias("mean_change")),
    )
    return (per_point.select(*POINT, F.explode(sides).alias("__s"))
            .select(*POINT, "__s.direction", "__s.movers", "__s.mean_change")
            .filter(F.col("movers") >= min_movers))


def opening_closing_lines(odds: DataFrame) -> DataFrame:
    """Per series: opening quote, closing quote (latest before the quote's own start time) and the move."""
    q = L.series_quotes(odds, L.TO_START).withColumn("__start", times.commence_ts("commence_time"))
    before_start = F.when(F.col("snapshot_ts") < F.col("__start"), F.col("snapshot_ts"))
    agg = q.groupBy(*SERIES_COLS).agg(
        F.min_by(F.struct("snapshot_ts", "odds"), F.col("snapshot_ts")).alias("__open"),
        F.max_by(F.struct("snapshot_ts", "odds"), before_start).alias("__close"),
    )
    return agg.select(
        *SERIES_COLS,
        F.col("__open.snapshot_ts").alias("opening_ts"), F.col("__open.odds").alias("opening_odds"),
        F.col("__close.snapshot_ts").alias("closing_ts"), F.col("__close.odds").alias("closing_odds"),
        (F.col("__close.odds") - F.col("__open.odds")).alias("move"),
    )


def odds_distribution(odds: DataFrame) -> DataFrame:
    """Histogram of implied probability per market in twenty equal-width buckets, all rows counted."""
    rows = odds.filter(is_finite("odds") & (F.col("odds") > 1.0)).withColumn(
        "bucket", F.floor((1.0 / F.col("odds")) / F.lit(BUCKET_WIDTH)).cast("int"))
    hist = rows.groupBy("market_key", "bucket").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("market_key"))
    return hist.select(
        "market_key", "bucket",
        (F.col("bucket") * F.lit(BUCKET_WIDTH)).alias("lo"),
        (F.col("bucket") * F.lit(BUCKET_WIDTH) + F.lit(BUCKET_WIDTH)).alias("hi"),
        "lines",
        (F.col("lines") / total).alias("share"),
    )


def capture_gaps(odds: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Consecutive captures of a sport more than ``threshold_seconds`` apart."""
    caps = (odds.select("sport_key", times.capture_ts("snapshot_time").alias("ts"))
            .filter(F.col("ts").isNotNull()).distinct())
    with_prev = previous_row(caps, ["sport_key"], "ts", [], "__prev")
    gap = F.unix_seconds("ts") - F.unix_seconds(F.col("__prev").getField("ts"))
    return (with_prev.filter(F.col("__prev").isNotNull())
            .select("sport_key", F.col("__prev").getField("ts").alias("gap_start"),
                    F.col("ts").alias("gap_end"), gap.alias("gap_seconds"))
            .filter(F.col("gap_seconds") > threshold_seconds))


def _nonblank(c: str):
    return F.when(F.col(c) != "", F.col(c))


def game_summary(odds: DataFrame) -> DataFrame:
    """One row per game: teams, latest schedule, coverage and capture period."""
    ts = times.capture_ts("snapshot_time")
    rows = odds.filter(F.col("game_id").isNotNull()).withColumn("__ts", ts)
    sched_order = F.when(
        F.col("__ts").isNotNull() & (F.col("commence_time") != ""),
        F.struct((-F.unix_micros("__ts")).alias("t"), F.col("commence_time").alias("c")))
    return rows.groupBy("game_id").agg(
        F.min(_nonblank("sport_key")).alias("sport_key"),
        F.min(_nonblank("home_team")).alias("home_team"),
        F.min(_nonblank("away_team")).alias("away_team"),
        F.min_by("commence_time", sched_order).alias("commence_time"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("bookmaker_key").alias("bookmakers"),
        F.count_distinct("market_key").alias("markets"),
        F.min("__ts").alias("first_ts"),
        F.max("__ts").alias("last_ts"),
    )


def market_daily_summary(odds: DataFrame) -> DataFrame:
    """Per UTC day, sport and market: quotes, games, bookmakers and mean overround of offers."""
    q = L.quotes(odds).withColumn("date_day", times.utc_date("snapshot_ts"))
    group = ["date_day", "sport_key", "market_key"]
    activity = q.groupBy(*group).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("bookmaker_key").alias("bookmakers"),
    )
    offers = (q.groupBy(*group, "game_id", "bookmaker_key", "snapshot_ts")
              .agg(F.count(F.lit(1)).alias("__n"), F.sum(1.0 / F.col("odds")).alias("__imp"))
              .filter(F.col("__n") >= 2)
              .groupBy(*group).agg(F.avg(F.col("__imp") - 1.0).alias("mean_overround")))
    cond = [activity[c].eqNullSafe(offers[c]) for c in group]
    return (activity.join(offers, cond, "left")
            .select(*[activity[c] for c in group], "quotes", "games", "bookmakers", "mean_overround"))


def bookmaker_coverage(odds: DataFrame) -> DataFrame:
    """Per bookmaker key: lines, distinct games, markets and captures, first and last valid capture."""
    ts = times.capture_ts("snapshot_time")
    return odds.withColumn("__ts", ts).groupBy("bookmaker_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("market_key").alias("markets"),
        F.count_distinct("snapshot_time").alias("snapshots"),
        F.min("__ts").alias("first_ts"),
        F.max("__ts").alias("last_ts"),
    )


def daily_line_series(spark: SparkSession, odds: DataFrame) -> DataFrame:
    """Every calendar day with its lines, games, bookmakers and captures; zeros on quiet days.

    The per-day aggregate has one row per day, so joining it to the calendar is cheap.
    """
    ts = times.capture_ts("snapshot_time")
    per_day = (odds.withColumn("__ts", ts).filter(F.col("__ts").isNotNull())
               .groupBy(times.utc_date("__ts").alias("date_day"))
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count_distinct("game_id").alias("games"),
                    F.count_distinct("bookmaker_key").alias("bookmakers"),
                    F.count_distinct("snapshot_time").alias("snapshots")))
    cal = gold.dim_date(spark).select("date_day")
    joined = cal.join(per_day, "date_day", "left")
    return joined.select(
        "date_day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "games", "bookmakers", "snapshots")],
    )


def fact_daily_rollup(fact: DataFrame) -> DataFrame:
    """Per UTC capture date and bookmaker of the loaded fact: lines, games and mean implied probability.

    Rows without a capture time are left out; the mean covers finite prices above 1.0 only.
    """
    priced = is_finite("odds") & (F.col("odds") > 1.0)
    return (fact.filter(F.col("snapshot_time").isNotNull())
            .groupBy(times.utc_date("snapshot_time").alias("date_day"), "bookmaker_key")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("game_id").alias("games"),
                 F.avg(F.when(priced, 1.0 / F.col("odds"))).alias("mean_implied")))


def closing_line_value(odds: DataFrame) -> DataFrame:
    """Per bookmaker: how often and by how much its opening prices beat the closing consensus.

    An outcome's close is its latest capture before the start (the quote's own
    start time); the closing consensus is the median price across bookmakers
    then.  A series (one bookmaker's outcome) beats the close when its opening
    price is higher; ``mean_clv`` is the mean of opening / closing consensus - 1.
    """
    q = L.series_quotes(odds, L.TO_START).withColumn("__start", times.commence_ts("commence_time"))
    before_start = F.when(F.col("snapshot_ts") < F.col("__start"), F.col("snapshot_ts"))
    # A quote at the outcome's close is the last one of its series before the start.
    ends = q.groupBy(*SERIES_COLS).agg(F.min_by("odds", "snapshot_ts").alias("open_odds"), F.max(before_start).alias("last_ts"),
                                       F.max_by("odds", before_start).alias("last_odds"))
    outcome = Window.partitionBy("game_id", "market_key", "team")
    at_close = F.when(F.col("last_ts") == F.col("close_ts"), F.col("last_odds"))
    series = (ends.withColumn("close_ts", F.max("last_ts").over(outcome)).filter("close_ts IS NOT NULL")
              .withColumn("close_consensus", F.median(at_close).over(outcome)))
    return series.groupBy("bookmaker_key").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_if(F.col("open_odds") > F.col("close_consensus")).alias("beats"),
        (F.count_if(F.col("open_odds") > F.col("close_consensus")) / F.count(F.lit(1))).alias("beat_rate"),
        F.avg(F.col("open_odds") / F.col("close_consensus") - 1.0).alias("mean_clv"),
    )

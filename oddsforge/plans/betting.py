"""Who sets prices and who follows, and which quotes paid more than they should."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsforge.functions import keys
from oddsforge.operators.ordered import previous_row
from oddsforge.plans import lines as L
from oddsforge.plans.market import game_starts, no_vig_probabilities

OUTCOME = ["game_id", "market_key", "team"]
#: The least edge that is more than rounding.
LEAST_EDGE = 0.000001


def bookmaker_latency(odds: DataFrame) -> DataFrame:
    """Per bookmaker: how many captures it trails the first one to move an outcome's price.

    Moves of an outcome in one direction form waves, which end when any
    bookmaker moves the other way.  A bookmaker's lag in a wave counts the
    outcome's captures from the wave's first to its own first move; waves of a
    single bookmaker don't count.  After the search for moves, an outcome is one
    row per capture, so no task gets more rows than there were captures.
    """
    series = list(keys.SERIES)
    quotes = previous_row(L.prices(odds, series), series, "snapshot_ts", ["odds"], "before", bucket_seconds=None)
    way = F.signum(F.col("odds") - F.col("before.odds")).cast("int")
    moves = quotes.select(*series, "snapshot_ts", F.when(way != 0, F.struct("bookmaker_key", way.alias("way"))).alias("move"))
    captures = moves.groupBy(*OUTCOME, "snapshot_ts").agg(F.collect_list("move").alias("moves"))

    in_order = Window.partitionBy(*OUTCOME).orderBy("snapshot_ts")
    so_far, before = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(Window.unboundedPreceding, -1)
    captures = captures.withColumn("number", F.row_number().over(in_order).cast("bigint"))
    for name, way in (("up", 1), ("down", -1)):
        moved = F.when(F.array_contains("moves.way", way), F.col("number"))
        turned = F.when(F.array_contains("moves.way", -way), F.col("number"))
        last, other = F.max(moved).over(before), F.max(turned).over(so_far)
        captures = captures.withColumn(f"{name}_starts", F.when(last.isNull() | (other > last), moved))
    waves = captures.select(*OUTCOME, "number", "moves", *[F.max(f"{x}_starts").over(so_far).alias(x) for x in ("up", "down")])

    wave = [*OUTCOME, "way", "first"]
    lags = (waves.select(*OUTCOME, "number", "up", "down", F.inline("moves"))
            .withColumn("first", F.when(F.col("way") > 0, F.col("up")).otherwise(F.col("down")))
            .groupBy(*wave, "bookmaker_key").agg((F.min("number") - F.col("first")).alias("lag"))
            .withColumn("movers", F.count("*").over(Window.partitionBy(*wave))).filter("movers > 1"))
    return lags.groupBy("bookmaker_key").agg(F.count("*").alias("waves"), F.count_if(F.col("lag") == 0).alias("led"),
                                             F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag"))


def value_bets(odds: DataFrame, min_bookmakers: int = 3) -> DataFrame:
    """Quotes before the start that paid more than the market's fair probability warrants.

    The fair probability of an outcome at a capture is the median of the
    margin-free ones of at least ``min_bookmakers`` bookmakers.  ``edge`` is the
    expected gain of a bet of one by it, ``closing_edge`` that by the outcome's
    last fair probability before the start.  Quotes are shuffled once, by game,
    and games are merged to them; Spark might broadcast the quotes otherwise.
    """
    starts = game_starts(odds).hint("merge")
    fair = no_vig_probabilities(odds, ["game_id"]).join(starts, "game_id").filter("snapshot_ts < start")
    points = (fair.groupBy(*OUTCOME, "snapshot_ts")
              .agg(F.median("fair_prob").alias("market_prob"), F.collect_list(F.struct("bookmaker_key", "odds")).alias("quotes"))
              .filter(F.size("quotes") >= min_bookmakers))
    close = F.max_by("market_prob", "snapshot_ts").over(Window.partitionBy(*OUTCOME))
    quotes = points.withColumn("close", close).select(*OUTCOME, "snapshot_ts", "market_prob", "close", F.inline("quotes"))
    return (quotes.withColumn("edge", F.col("odds") * F.col("market_prob") - 1).filter(F.col("edge") > LEAST_EDGE)
            .select("game_id", "bookmaker_key", "market_key", "team", "snapshot_ts", "odds", "market_prob", "edge",
                    (F.col("odds") * F.col("close") - 1).alias("closing_edge")))


def market_suspensions(odds: DataFrame) -> DataFrame:
    """Stretches of a game's captures in which a bookmaker that had quoted a market before did not.

    ``missed`` counts the captures, ``closed_together`` the bookmakers that
    took the same market down at the same capture.  Quotes are shuffled once, by
    game, and captures are numbered with one row each.
    """
    offer = ["game_id", "bookmaker_key", "market_key"]
    game = Window.partitionBy("game_id")
    captures = (L.prices(odds, ["game_id"]).groupBy("game_id", "snapshot_ts")
                .agg(F.collect_set(F.struct("bookmaker_key", "market_key")).alias("offers"))
                .withColumn("number", F.row_number().over(game.orderBy("snapshot_ts")))
                .withColumn("closed_ts", F.lead("snapshot_ts").over(game.orderBy("snapshot_ts")))
                .withColumn("captures", F.count("*").over(game)))
    quoted = captures.select("game_id", "snapshot_ts", "number", "closed_ts", "captures", F.inline("offers"))
    again = F.lead(F.struct("snapshot_ts", "number")).over(Window.partitionBy(*offer).orderBy("number"))
    missed = F.coalesce(F.col("again.number") - 1, "captures") - F.col("number")
    return (quoted.withColumn("again", again).withColumn("missed", missed).filter("missed > 0")
            .select(*offer, "closed_ts", F.col("snapshot_ts").alias("last_open_ts"),
                    F.col("again.snapshot_ts").alias("reopened_ts"), "missed",
                    F.count("*").over(Window.partitionBy("game_id", "market_key", "closed_ts")).alias("closed_together")))


def bookmaker_portfolio(odds: DataFrame) -> DataFrame:
    """The order in which to open accounts, so that each further bookmaker adds most to the prices to be had.

    The score of a set of bookmakers is the mean, over outcomes and captures, of
    its best price over the market's best, or 0 where it has none.  Prices are
    gathered and stored once; each step then adds up what every bookmaker would
    gain, and only those sums, one per bookmaker, reach the driver.
    """
    points = (L.prices(odds).groupBy(*OUTCOME, "snapshot_ts")
              .agg(F.max("odds").alias("best"), F.collect_list(F.struct("bookmaker_key", "odds")).alias("quotes"))
              .select(F.transform("quotes", lambda q: F.struct(q.bookmaker_key.alias("bookmaker_key"),
                                                               (q.odds / F.col("best")).alias("share"))).alias("quotes"))
              .checkpoint())
    total, score, order = points.count(), 0.0, []
    while True:
        chosen = [bookmaker for _, bookmaker, _ in order]
        shares = F.transform(F.filter("quotes", lambda q: q.bookmaker_key.isin(chosen)), lambda q: q.share)
        had = F.coalesce(F.array_max(shares), F.lit(0.0))
        gains = (points.select(had.alias("had"), F.inline("quotes")).filter(~F.col("bookmaker_key").isin(chosen))
                 .groupBy("bookmaker_key").agg(F.sum(F.greatest(F.col("share") - F.col("had"), F.lit(0.0))).alias("gain"))
                 .collect())
        if not gains:
            return odds.sparkSession.createDataFrame(order, "rank bigint, bookmaker_key string, score double")
        most = max(row.gain for row in gains)
        # Scores this close count as equal.
        best = min((row for row in gains if (most - row.gain) / total <= 1e-9), key=lambda row: row.bookmaker_key.encode())
        score += best.gain / total
        order.append((len(order) + 1, best.bookmaker_key, score))

"""Read-only jobs over the source table (and the fact): quality, history, series, market, approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsforge.plans import approx, betting, gold, history, lines, market, models, quality, series, teams
from oddsforge.session import new_run_folder, prepare
from oddsforge.sources import tables
from oddsforge.sources.team_history import TeamHistoryStore


def _odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return tables.odds_snapshots(spark, tables_dir)


# -- quality ---------------------------------------------------------------

def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(gold.stg_odds_snapshots(_odds(spark, tables_dir)))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_odds(spark, tables_dir))


def fact_referential_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    odds = _odds(spark, tables_dir)
    return quality.fact_referential_check(tables.fct_odds_snapshots(spark, tables_dir), odds.select("bookmaker_key"))


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.team_name_variants(_odds(spark, tables_dir))


def outcome_team_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.outcome_team_mismatch(_odds(spark, tables_dir))


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.layer_reconciliation(tables.bronze_files(spark, tables_dir), _odds(spark, tables_dir),
                                        tables.fct_odds_snapshots(spark, tables_dir))


# -- conformed and deduplicated silver -------------------------------------

def silver_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.conformed(_odds(spark, tables_dir))


def silver_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.deduplicated(_odds(spark, tables_dir))


# -- histories -------------------------------------------------------------

def bookmaker_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.bookmaker_title_history(_odds(spark, tables_dir))


def sport_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.sport_title_history(_odds(spark, tables_dir))


def game_schedule_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.game_schedule_history(_odds(spark, tables_dir))


def lines_with_sport_title_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.lines_with_sport_title_as_of(_odds(spark, tables_dir))


def team_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.team_history(_odds(spark, tables_dir))


def team_history_incremental(spark: SparkSession, tables_dir: str, loads: int = 3) -> DataFrame:
    """The team history, stored and brought up to date load by load; a load holds captures of the whole span."""
    odds = _odds(spark, tables_dir)
    store = TeamHistoryStore(spark, new_run_folder(spark, "team_history_incremental"))
    for i in range(loads):
        store.load(odds.filter(F.pmod(F.crc32("snapshot_time"), F.lit(loads)) == i))
    return store.history()


def lines_with_team_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.lines_with_team_as_of(_odds(spark, tables_dir))


def fact_with_bookmaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    odds = _odds(spark, tables_dir)
    return history.fact_with_bookmaker(tables.fct_odds_snapshots(spark, tables_dir), gold.dim_bookmakers(odds))


# -- line series -----------------------------------------------------------

def line_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.line_movement(_odds(spark, tables_dir))


def line_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.line_trend(_odds(spark, tables_dir))


def price_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.price_as_of(_odds(spark, tables_dir))


def series_forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_forward_fill(_odds(spark, tables_dir))


def longest_unchanged_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.longest_unchanged_run(_odds(spark, tables_dir))


def price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.price_volatility(_odds(spark, tables_dir))


def top_line_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.top_line_moves(_odds(spark, tables_dir))


# -- market ----------------------------------------------------------------

def steam_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.steam_moves(_odds(spark, tables_dir))


def odds_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.odds_distribution(_odds(spark, tables_dir))


def capture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.capture_gaps(_odds(spark, tables_dir))


def game_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.game_summary(_odds(spark, tables_dir))


def market_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_daily_summary(_odds(spark, tables_dir))


def best_price_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.best_price_by_outcome(_odds(spark, tables_dir))


def opening_closing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.opening_closing_lines(_odds(spark, tables_dir))


def market_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_convergence(_odds(spark, tables_dir))


def bookmaker_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.bookmaker_margin(_odds(spark, tables_dir))


def no_vig_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.no_vig_probabilities(_odds(spark, tables_dir))


def arbitrage_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.arbitrage_opportunities(_odds(spark, tables_dir))


def consensus_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.consensus_price(_odds(spark, tables_dir))


def bookmaker_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.bookmaker_deviation(_odds(spark, tables_dir))


def bookmaker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.bookmaker_coverage(_odds(spark, tables_dir))


def daily_line_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.daily_line_series(spark, _odds(spark, tables_dir))


# -- approximate -----------------------------------------------------------

def approx_distinct_games_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_games_per_day(_odds(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(_odds(spark, tables_dir))


def approx_top_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_games(_odds(spark, tables_dir))


# -- models ----------------------------------------------------------------

def team_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.team_strength_ratings(_odds(spark, tables_dir))


def team_matchup_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.team_matchup_components(_odds(spark, tables_dir))


def bookmaker_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.bookmaker_clusters(_odds(spark, tables_dir))


def price_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.price_anomaly_scores(_odds(spark, tables_dir))


def closing_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.closing_price_forecast(_odds(spark, tables_dir))


# -- added analyses ----------------------------------------------------------

def fact_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return market.fact_daily_rollup(tables.fct_odds_snapshots(spark, tables_dir))


def closing_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.closing_line_value(_odds(spark, tables_dir))


# -- betting ---------------------------------------------------------------

def bookmaker_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return betting.bookmaker_latency(_odds(spark, tables_dir))


def value_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return betting.value_bets(_odds(spark, tables_dir))


def market_suspensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return betting.market_suspensions(_odds(spark, tables_dir))


def bookmaker_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return betting.bookmaker_portfolio(_odds(spark, tables_dir))

"""Data-quality checks: column assertions, quarantine rules and consistency findings."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from oddsforge import schemas
from oddsforge.functions import keys, times
from oddsforge.operators.ranking import is_finite
from oddsforge.operators.sizing import stored_and_sized
from oddsforge.plans import bronze

# The model assertions: (model, column, test), in report order.
GOLD_ASSERTIONS = (
    ("stg_odds_snapshots", "stg_odds_snapshot_id", "unique"),
    ("stg_odds_snapshots", "stg_odds_snapshot_id", "not_null"),
    ("stg_odds_snapshots", "game_id", "not_null"),
    ("stg_odds_snapshots", "snapshot_time", "not_null"),
    ("dim_teams", "team_key", "unique"),
    ("dim_teams", "team_key", "not_null"),
    ("dim_teams", "team_name", "not_null"),
    ("dim_teams", "sport_key", "not_null"),
    ("dim_bookmakers", "bookmaker_key", "unique"),
    ("dim_bookmakers", "bookmaker_key", "not_null"),
    ("dim_bookmakers", "bookmaker_title", "not_null"),
    ("dim_bookmakers", "is_active", "not_null"),
    ("dim_date", "date_day", "unique"),
    ("dim_date", "date_day", "not_null"),
    ("dim_date", "day_of_week", "not_null"),
    ("dim_date", "month", "not_null"),
    ("dim_date", "quarter", "not_null"),
    ("dim_date", "year", "not_null"),
    ("fct_odds_snapshots", "snapshot_id", "unique"),
    ("fct_odds_snapshots", "snapshot_id", "not_null"),
    ("fct_odds_snapshots", "game_id", "not_null"),
    ("fct_odds_snapshots", "snapshot_time", "not_null"),
)

# Outcome names a market accepts besides the game's own teams.
H2H_EXTRA_OUTCOMES = ("Draw",)
TOTALS_OUTCOMES = ("Over", "Under")


def duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their count."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def check_unique(stg: DataFrame) -> DataFrame:
    """Staged surrogate keys occurring more than once: count and distinct non-NULL prices."""
    return (stg.filter(F.col("stg_odds_snapshot_id").isNotNull())
            .groupBy("stg_odds_snapshot_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("odds").alias("distinct_prices"))
            .filter(F.col("n") > 1))


def check_not_null(odds: DataFrame) -> DataFrame:
    """Per source column: NULL rows, rows exactly '' (text columns) and total rows; one scan."""
    cols = list(schemas.SILVER_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        blank = F.lit(0) if c == "odds" else F.count_if(F.col(c) == "")
        aggs.append(blank.cast("bigint").alias(f"b__{c}"))
    totals = odds.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"), F.col(f"b__{c}").alias("blanks"))
        for c in cols]))
    return totals.select(per_col.alias("__c"), "__rows").select(
        "__c.column_name", "__c.nulls", "__c.blanks", F.col("__rows").alias("rows"))


def assertion_failures(models: dict[str, DataFrame], assertions=GOLD_ASSERTIONS) -> DataFrame:
    """One row per assertion: failures (duplicated values, or NULL rows) and passed.

    Each model is scanned once for all its not-null counts; each unique test is
    one grouped count.
    """
    parts = []
    for model, df in models.items():
        mine = [a for a in assertions if a[0] == model]
        nn = [c for (_, c, t) in mine if t == "not_null"]
        if nn:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
            parts.append(counts.select(F.explode(F.array(*[
                F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                         F.lit("not_null").alias("test"), F.col(c).cast("bigint").alias("failures"))
                for c in nn])).alias("__a")).select("__a.*"))
        for (_, c, t) in mine:
            if t == "unique":
                dup = duplicated_values(df, c).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(dup.select(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                                        F.lit("unique").alias("test"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def _missing(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def with_quarantine_reasons(odds: DataFrame) -> DataFrame:
    """Each source line with the sorted list of rules it breaks and its status."""
    odds_ok = is_finite("odds") & (F.col("odds") > 1.0)
    rules = [
        ("bad_odds", ~F.coalesce(odds_ok, F.lit(False))),
        ("bad_snapshot_time", times.capture_ts("snapshot_time").isNull()),
        ("missing_bookmaker", _missing("bookmaker_key")),
        ("missing_game", _missing("game_id")),
        ("missing_market", _missing("market_key")),
        ("missing_team", _missing("team")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules)]),
                       lambda r: r.isNotNull())
    return odds.select(*schemas.SILVER_COLUMNS, reasons.alias("reasons")).withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantined")))


def fact_referential_check(fact: DataFrame, bookmaker_keys: DataFrame,
                           broadcast_rows: int = 1_000_000) -> DataFrame:
    """Fact rows whose bookmaker is unknown or whose capture date is outside the calendar."""
    known = bookmaker_keys.select(F.col("bookmaker_key").alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    known, small = stored_and_sized(known.withColumn("__known", F.lit(True)), broadcast_rows)
    if small:
        known = F.broadcast(known)
    flagged = fact.join(known, fact["bookmaker_key"] == known["__k"], "left")
    day = times.utc_date("snapshot_time")
    outside = (F.col("snapshot_time").isNull()
               | (day < F.to_date(F.lit(times.CALENDAR_START))) | (day > F.to_date(F.lit(times.CALENDAR_END))))
    unknown = F.col("__known").isNull()
    reasons = F.filter(F.array(F.when(outside, F.lit("date_outside_calendar")),
                               F.when(unknown, F.lit("unknown_bookmaker"))), lambda r: r.isNotNull())
    return (flagged.select(*[fact[c] for c in schemas.FACT_COLUMNS], reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def outcome_team_mismatch(odds: DataFrame) -> DataFrame:
    """Lines whose outcome name does not fit their market: h2h, spreads and totals are checked."""
    team = F.col("team")
    is_home_or_away = F.coalesce(team == F.col("home_team"), F.lit(False)) | F.coalesce(
        team == F.col("away_team"), F.lit(False))
    fits_h2h = is_home_or_away | F.coalesce(team.isin(*H2H_EXTRA_OUTCOMES), F.lit(False))
    fits_totals = F.coalesce(team.isin(*TOTALS_OUTCOMES), F.lit(False))
    market = F.col("market_key")
    bad = (F.when(market == "h2h", ~fits_h2h)
           .when(market == "spreads", ~is_home_or_away)
           .when(market == "totals", ~fits_totals)
           .otherwise(F.lit(False)))
    return odds.select(*schemas.SILVER_COLUMNS).filter(F.coalesce(bad, F.lit(False)))


def normalize_name(name: str | None) -> str | None:
    """NFC form, trimmed, inner white space collapsed to one space, case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


@pandas_udf(StringType())
def name_norm(names: pd.Series) -> pd.Series:
    """Vectorized :func:`normalize_name`, applied to distinct names only."""
    return names.map(normalize_name)


def team_name_variants(odds: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Names of one sport that differ only in case, blanks or Unicode form.

    Normalizing runs on the distinct (sport, name) pairs, which are few.  Rows
    are then counted through one lookup join per name column (broadcast when
    the lookup's size allows): each row contributes once to every normalized
    name it holds.
    """
    name_cols = ("home_team", "away_team", "team")
    names = (odds.select("sport_key", F.explode(F.array(*[F.col(c) for c in name_cols])).alias("name"))
             .filter(F.col("name").isNotNull() & (F.col("name") != ""))
             .distinct()
             .withColumn("norm", name_norm("name")))
    groups = (names.groupBy("sport_key", "norm")
              .agg(F.array_sort(F.collect_list("name")).alias("variants"))
              .filter(F.size("variants") >= 2))
    lookup = (groups.select("sport_key", "norm", F.explode("variants").alias("name"))
              .select(F.col("sport_key").alias("__ls"), F.col("name").alias("__ln"), F.col("norm").alias("__lnorm")))
    lookup, small = stored_and_sized(lookup, broadcast_rows)
    rows = odds.select("sport_key", *name_cols)
    for i, c in enumerate(name_cols):
        lk = lookup.select(F.col("__ls").alias(f"__s{i}"), F.col("__ln").alias(f"__n{i}"),
                           F.col("__lnorm").alias(f"__norm{i}"))
        if small:
            lk = F.broadcast(lk)
        rows = rows.join(lk, rows["sport_key"].eqNullSafe(lk[f"__s{i}"]) & (rows[c] == lk[f"__n{i}"]), "left")
    norms = F.array_distinct(F.filter(F.array(*[F.col(f"__norm{i}") for i in range(len(name_cols))]),
                                      lambda n: n.isNotNull()))
    counts = (rows.select("sport_key", F.explode(norms).alias("norm"))
              .groupBy("sport_key", "norm").agg(F.count(F.lit(1)).alias("rows")))
    cond = [groups["sport_key"].eqNullSafe(counts["sport_key"]), groups["norm"] == counts["norm"]]
    return groups.join(counts, cond).select(groups["sport_key"], groups["norm"], "variants", "rows")


#: Layers in the order that lines pass through them, each with a bit of its own.
LAYERS = {"bronze": 1, "source": 2, "fact": 4}


def layer_reconciliation(files: DataFrame, odds: DataFrame, fact: DataFrame) -> DataFrame:
    """Per capture date: distinct lines in the raw files, the source table and the fact, and those another layer lacks.

    Every line is shuffled once, by its key, with the layers and dates it was
    found in.  A line lacks in a layer if that has its key on no date.
    """
    day = times.utc_date(times.capture_ts("snapshot_time")).alias("day")
    key = keys.line_key().alias("key")
    layers = {"bronze": bronze.flatten(files).select(key, day), "source": odds.select(key, day),
              "fact": fact.select(F.col("snapshot_id").alias("key"), times.utc_date("snapshot_time").alias("day"))}
    found = reduce(DataFrame.unionByName, [rows.withColumn("layer", F.lit(LAYERS[name])) for name, rows in layers.items()])
    lines = (found.groupBy("key").agg(F.collect_set(F.struct("day", "layer")).alias("places"), F.bit_or("layer").alias("layers"))
             .select("layers", F.inline("places")))

    def count(name: str, lacking: str | None = None) -> Column:
        there = F.col("layer") == LAYERS[name]
        return F.count_if(there & (F.col("layers").bitwiseAND(LAYERS[lacking]) == 0) if lacking else there)

    return lines.groupBy(F.col("day").alias("date_day")).agg(
        *[count(name).alias(f"{name}_lines") for name in LAYERS],
        *[count(a, b).alias(f"{a}_not_in_{b}") for a, b in (("bronze", "source"), ("source", "fact"), ("fact", "source"))])

"""The gold build in dependency order, over a warehouse folder.

staging (view) -> dim_teams, dim_bookmakers (replaced tables), dim_date
(replaced table) and the fact (merged incrementally above its high-water
mark, or built in full when it does not exist).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from oddsforge.plans import gold, quality
from oddsforge.sources.warehouse import Warehouse

FACT = "fct_odds_snapshots"

BUILD_REPORT = StructType([
    StructField("model", StringType()), StructField("kind", StringType()), StructField("rows", LongType()),
])


def load_fact_increment(warehouse: Warehouse, staging: DataFrame) -> dict:
    """Merge staged lines newer than the fact's mark into the fact (full build when absent).

    The mark is fetched first and applied as a literal, so the cut-off reaches
    the source scan.
    """
    if warehouse.exists(FACT):
        # A half-written merge would move the mark past rows that are still missing.
        warehouse.finish_merges(FACT)
        staging = gold.newer_than(staging, gold.mark_text(warehouse.read_fact(FACT)))
    return warehouse.merge_fact(gold.fct_rows(staging), FACT)


def gold_build(spark: SparkSession, warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Build every gold model from ``source`` and report each model's rows after the run."""
    stg = warehouse.create_view(gold.stg_odds_snapshots(source), "stg_odds_snapshots")
    teams = warehouse.replace_table(gold.dim_teams(stg), "dim_teams")
    books = warehouse.replace_table(gold.dim_bookmakers(stg), "dim_bookmakers")
    dates = warehouse.replace_table(gold.dim_date(spark), "dim_date")
    load_fact_increment(warehouse, stg)
    fact = warehouse.read_fact(FACT)
    counts = [
        ("stg_odds_snapshots", "view", stg.count()),
        ("dim_teams", "table", teams.count()),
        ("dim_bookmakers", "table", books.count()),
        ("dim_date", "table", dates.count()),
        (FACT, "incremental", fact.count()),
    ]
    return spark.createDataFrame(counts, BUILD_REPORT)


def gold_models(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    """The built models as the warehouse holds them."""
    return {
        "stg_odds_snapshots": spark.table("stg_odds_snapshots"),
        "dim_teams": warehouse.read_table("dim_teams"),
        "dim_bookmakers": warehouse.read_table("dim_bookmakers"),
        "dim_date": warehouse.read_table("dim_date"),
        FACT: warehouse.read_fact(FACT),
    }


def gold_data_tests(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The 22 column assertions over the built models."""
    return quality.assertion_failures(gold_models(spark, warehouse)).select(
        "model", "column_name", "test", F.col("failures").cast("bigint"), "passed")

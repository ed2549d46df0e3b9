"""Streaming jobs over bronze files and over the source table.

Each ``start_*`` function starts a stream with ``trigger(availableNow=True)``
and returns the query; each ``read_*`` function reads the stream's output
table in its final form.  ``run_*`` does both.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oddsforge import schemas
from oddsforge.functions import keys, times
from oddsforge.plans import bronze, gold, series
from oddsforge.plans.lines import DEDUPE_TIEBREAK, one_per_capture, series_rows
from oddsforge.sources.bronze import path_exists
from oddsforge.sources.warehouse import Warehouse

SERIES_COLS = list(keys.SERIES)

# Hash buckets of the line store; a micro-batch rereads only the buckets of the series it touches.
LINE_BUCKETS = 64


def _start(df: DataFrame, checkpoint: str, handler) -> StreamingQuery:
    return (df.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _latest_batches(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


# -- bronze files -> silver -------------------------------------------------

def start_silver_stream(files: DataFrame, silver_root: str, checkpoint: str) -> StreamingQuery:
    """Flatten each micro-batch of landed files into ``{silver_root}/rows`` (13 columns).

    Files outside the layout are ignored; bodies that are not exactly one
    JSON document go to ``{silver_root}/quarantine``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        chk = bronze.checked(batch).persist()
        bronze.flatten_checked(chk).write.mode("overwrite").parquet(f"{silver_root}/rows/batch_id={batch_id}")
        (chk.filter(~F.col("valid")).select("bronze_key", keys.snapshot_id("bronze_key").alias("snapshot_time"),
                                            "size_bytes")
            .write.mode("overwrite").parquet(f"{silver_root}/quarantine/batch_id={batch_id}"))
        chk.unpersist()

    return _start(files, checkpoint, handle)


def read_silver_stream(spark: SparkSession, silver_root: str) -> DataFrame:
    rows = _latest_batches(spark, f"{silver_root}/rows")
    if rows is None:
        return spark.createDataFrame([], bronze.FLAT_SCHEMA)
    return rows.select(*bronze.FLAT_COLUMNS)


# -- latest price per series -------------------------------------------------

def _dedupe_key() -> list:
    """Sort key of a line within its series: newest capture first, then the grain's dedupe order."""
    odds_ok = F.col("odds").isNotNull() & ~F.isnan("odds")
    parts = [(-F.unix_micros("snapshot_ts")).alias("t"),
             (~odds_ok).alias("o_missing"),
             F.when(odds_ok, -F.col("odds")).alias("o")]
    for c in DEDUPE_TIEBREAK:
        parts += [F.col(c).isNull().alias(f"{c}_n"), F.coalesce(F.col(c), F.lit("")).alias(c)]
    return parts


def _valid_lines(rows: DataFrame) -> DataFrame:
    return (rows.select(*schemas.SILVER_COLUMNS, times.capture_ts("snapshot_time").alias("snapshot_ts"))
            .filter(F.col("snapshot_ts").isNotNull()))


def start_latest_prices(rows: DataFrame, table_root: str, checkpoint: str) -> StreamingQuery:
    """Keep ``{table_root}`` at each series' latest line, whatever order rows arrive in.

    A streaming aggregation keeps, per series, the smallest sort key (newest
    capture, then the grain's highest price) in the state store; each
    micro-batch upserts the changed series into a new version of the table.
    """
    best = (_valid_lines(rows)
            .groupBy(*SERIES_COLS)
            .agg(F.min(F.struct(F.struct(*_dedupe_key()).alias("k"), "snapshot_ts", "odds")).alias("__b")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*SERIES_COLS, F.col("__b.snapshot_ts").alias("snapshot_ts"),
                               F.col("__b.odds").alias("odds"))
        current = _current_version(spark, table_root, before=batch_id)
        if current is not None:
            kept = current.join(changed, [current[c].eqNullSafe(changed[c]) for c in SERIES_COLS], "left_anti")
            changed = kept.unionByName(changed)
        changed.write.mode("overwrite").parquet(f"{table_root}/version={batch_id}")

    return (best.writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _versions(spark: SparkSession, table_root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _current_version(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame | None:
    vs = [v for v in _versions(spark, table_root) if before is None or v < before]
    if not vs:
        return None
    return spark.read.parquet(f"{table_root}/version={vs[-1]}")


def read_latest_prices(spark: SparkSession, table_root: str) -> DataFrame:
    cur = _current_version(spark, table_root)
    if cur is None:
        return spark.createDataFrame([], "game_id string, bookmaker_key string, market_key string, team string, "
                                         "snapshot_ts timestamp, odds double")
    return cur.select(*SERIES_COLS, "snapshot_ts", "odds")


# -- line movement ---------------------------------------------------------

def _bucket() -> F.Column:
    return F.pmod(F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in SERIES_COLS]), F.lit(LINE_BUCKETS))


def start_line_movement(rows: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Maintain line movement under ``root`` as rows arrive, late rows included.

    Each micro-batch appends its valid lines to a line store bucketed by
    series hash, recomputes the movement of the series it touched from the
    store (only their buckets are read) and writes those series' rows under
    the batch id.  The table's current rows are, per series, those of the
    latest batch that touched it.  The store keeps only what movement needs.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = series_rows(batch).withColumn("bucket", _bucket()).persist()
        lines.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/lines/batch_id={batch_id}")
        touched = [r[0] for r in lines.select("bucket").distinct().collect()]
        affected = lines.select(*SERIES_COLS).distinct()
        lines.unpersist()
        if not touched:
            return
        store = spark.read.parquet(f"{root}/lines")
        # The batch's own lines all belong to series it touched; only earlier ones are looked up.
        own = store.filter(F.col("batch_id") == batch_id)
        earlier = store.filter(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
        earlier = earlier.join(affected, [earlier[c].eqNullSafe(affected[c]) for c in SERIES_COLS], "left_semi")
        moves = series.movement(one_per_capture(own.unionByName(earlier).drop("bucket", "batch_id")))
        moves.write.mode("overwrite").parquet(f"{root}/movement/batch_id={batch_id}")

    return _start(rows, checkpoint, handle)


def read_line_movement(spark: SparkSession, root: str) -> DataFrame:
    mv = _latest_batches(spark, f"{root}/movement")
    cols = ["game_id", "bookmaker_key", "market_key", "team", "snapshot_ts", "odds", "prev_ts", "prev_odds", "change"]
    if mv is None:
        return spark.createDataFrame([], "game_id string, bookmaker_key string, market_key string, team string, "
                                         "snapshot_ts timestamp, odds double, prev_ts timestamp, prev_odds double, "
                                         "change double")
    newest = mv.agg(F.max("batch_id")).first()[0]
    # All rows of the newest batch are current; of the others, those whose series no later batch touched.
    current, earlier = mv.filter(F.col("batch_id") == newest), mv.filter(F.col("batch_id") < newest)
    touched = current.select(*SERIES_COLS, "batch_id").distinct()
    last = F.max("batch_id").over(Window.partitionBy(*SERIES_COLS))
    kept = (earlier.unionByName(touched, allowMissingColumns=True).withColumn("__last", last)
            .filter((F.col("batch_id") == F.col("__last")) & (F.col("batch_id") < newest)))
    return current.select(*cols).unionByName(kept.select(*cols))


# -- hourly line counts ------------------------------------------------------

def start_hourly_line_counts(rows: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Lines and distinct games per sport in tumbling UTC hours, no row dropped as late.

    A windowed streaming aggregation without a watermark keeps every hour's
    state (one row per hour and sport with its set of games), so late rows
    still count; each micro-batch writes the complete result as a new version.
    """
    valid = _valid_lines(rows)
    counts = (valid.groupBy(F.window("snapshot_ts", "1 hour").alias("w"), "sport_key")
              .agg(F.count(F.lit(1)).alias("lines"), F.collect_set("game_id").alias("__games")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sport_key",
                      "lines", F.size("__games").cast("bigint").alias("games"))
            .write.mode("overwrite").parquet(f"{root}/version={batch_id}"))

    return (counts.writeStream.outputMode("complete").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_hourly_line_counts(spark: SparkSession, root: str) -> DataFrame:
    cur = _current_version(spark, root)
    if cur is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, sport_key string, "
                                         "lines bigint, games bigint")
    return cur.select("window_start", "window_end", "sport_key", "lines", "games")


# -- fact append -----------------------------------------------------------

def start_fact_append(spark: SparkSession, rows: DataFrame, warehouse: Warehouse, checkpoint: str) -> StreamingQuery:
    """Append source lines newer than the fact's mark at start to the fact, continuously.

    The mark and the first stream load id are fixed when the stream first
    starts and kept beside its checkpoint, so restarts use the same cut-off.
    Micro-batch ``n`` writes load ``first + n``; a replay rewrites that load's
    own partitions.  Rows of the fact as it was at start whose key matches a
    new row are removed, as in the batch merge.
    """
    meta_path = f"{checkpoint}/_fact_append.json"
    meta = _read_meta(spark, meta_path)
    if meta is None:
        meta = {"mark": gold.mark_text(warehouse.read_fact()), "first_load": warehouse.next_load_id()}
        _write_meta(spark, meta_path, meta)
    first_load = int(meta["first_load"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = gold.fct_rows(gold.newer_than(batch, meta["mark"]))
        warehouse.merge_fact(new, load_id=first_load + batch_id, replace_loads_below=first_load)

    return _start(rows, checkpoint, handle)


def _read_meta(spark: SparkSession, path: str) -> dict | None:
    if not path_exists(spark, path):
        return None
    return json.loads("\n".join(r.value for r in spark.read.text(path).collect()))


def _write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(path)


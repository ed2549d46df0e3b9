"""Gold tables on plain Parquet: views, replaced tables and a date-partitioned fact.

There is no transactional table format here, so the fact's merge is done the
way one does it on Parquet: new rows go into partitions of their own load,
and the few older partitions holding replaced rows are staged and overwritten
(dynamic partition overwrite).  Untouched partitions are never rewritten.
One writer at a time.  A merge stages everything it is about to write first; if it
fails while writing, the next merge writes the staged rows again before its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsforge import schemas
from oddsforge.functions import times
from oddsforge.operators.sizing import stored_and_sized
from oddsforge.plans import gold

PARTITION = "capture_date"
LOAD = "load_id"


class MergeConflict(RuntimeError):
    """One target row matches several different source rows."""


class Warehouse:
    """A folder of gold tables, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str, broadcast_rows: int = 5_000_000) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.broadcast_rows = broadcast_rows

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether table ``name`` has been written."""
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    # -- views and tables -------------------------------------------------

    def create_view(self, df: DataFrame, name: str) -> DataFrame:
        """Expose ``df`` as a temporary view: computed when read, never stored."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def replace_table(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` in full and return it as stored."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def append_table(self, df: DataFrame, name: str) -> None:
        """Append ``df`` to table ``name`` (created on first use)."""
        df.write.mode("append").parquet(self.path(name))

    def read_table(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    # -- the fact ---------------------------------------------------------
    #
    # The fact is partitioned by UTC capture date and by load: every load (a
    # full build, an incremental merge, a stream micro-batch) writes its new
    # rows into partitions of its own ``load_id``.  Re-running a load rewrites
    # exactly its own partitions, which makes loads idempotent; rows a load
    # replaces are removed by rewriting the few older partitions holding them.

    def read_fact(self, name: str = "fct_odds_snapshots") -> DataFrame:
        """The fact's nine columns (partition columns dropped)."""
        return self._fact_partitions(name).select(*schemas.FACT_COLUMNS)

    def _fact_partitions(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def replace_fact(self, rows: DataFrame, name: str = "fct_odds_snapshots") -> DataFrame:
        """Rebuild the fact in full as load 0, partitioned by UTC capture date."""
        out = (rows.select(*schemas.FACT_COLUMNS)
               .withColumn(PARTITION, times.utc_date("snapshot_time"))
               .withColumn(LOAD, F.lit(0).cast("bigint")))
        # No shuffle: each task sorts its rows by date and writes one file per date it holds;
        # source rows arrive roughly in capture order, so a task holds few dates.
        (out.sortWithinPartitions(PARTITION)
            .write.mode("overwrite").partitionBy(PARTITION, LOAD).parquet(self.path(name)))
        return self.read_fact(name)

    def next_load_id(self, name: str = "fct_odds_snapshots") -> int:
        """One more than the highest load id in the fact (0 when there is no fact)."""
        if not self.exists(name):
            return 0
        row = self._fact_partitions(name).agg(F.max(LOAD)).first()
        return int(row[0] or 0) + 1

    def merge_fact(self, new_rows: DataFrame, name: str = "fct_odds_snapshots", *,
                   refuse_conflicts: bool = True, load_id: int | None = None,
                   replace_loads_below: int | None = None) -> dict:
        """Merge ``new_rows`` into the fact on ``snapshot_id``.

        Every new row is inserted (repeats included) into partitions of load
        ``load_id`` (the next free id by default); target rows of earlier loads
        (below ``replace_loads_below`` when given) whose key matches a new row
        are removed.  Only the touched partitions are written.  Refuses
        (``MergeConflict``) when one target row would match several different
        new rows, unless ``refuse_conflicts`` is off (a backfill, where all
        source rows with a key replace the target rows with that key).  Builds
        the fact in full when it does not exist yet.
        """
        new_rows = new_rows.select(*schemas.FACT_COLUMNS)
        if not self.exists(name):
            self.replace_fact(new_rows, name)
            return {"inserted": self.read_fact(name).count(), "load_id": 0}
        self.finish_merges(name)
        if load_id is None:
            load_id = self.next_load_id(name)
        target = self._fact_partitions(name)
        if replace_loads_below is not None:
            target = target.filter(F.col(LOAD) < replace_loads_below)
        else:
            target = target.filter(F.col(LOAD) != load_id)
        staged = f"{self.root}/_merges/{name}/{uuid.uuid4().hex}"
        (new_rows.withColumn(PARTITION, times.utc_date("snapshot_time")).withColumn(LOAD, F.lit(load_id).cast("bigint"))
            .write.parquet(f"{staged}/new"))
        new = self.spark.read.parquet(f"{staged}/new")
        inserted = new.count()
        if inserted == 0:
            return {"inserted": 0, "load_id": load_id}

        # The batch's keys are few next to the fact's: store them once and, when their size
        # allows, broadcast them so the fact's key column is only streamed past them.
        new_keys, small = stored_and_sized(new.select("snapshot_id").distinct(), self.broadcast_rows)
        probe = F.broadcast(new_keys) if small else new_keys
        matched = target.select("snapshot_id", PARTITION, LOAD).join(probe, "snapshot_id", "left_semi")
        if refuse_conflicts:
            matched_keys = matched.select("snapshot_id").distinct()
            if gold.merge_conflicts(matched_keys, new).limit(1).count() > 0:
                raise MergeConflict(f"a {name} row matches several different new rows")
        matched.select(PARTITION, LOAD).distinct().write.parquet(f"{staged}/touched")
        touched = self.spark.read.parquet(f"{staged}/touched")
        self._rows_of(name, touched).join(probe, "snapshot_id", "left_anti").write.parquet(f"{staged}/kept")
        self._publish(name, staged)
        return {"inserted": inserted, "load_id": load_id, "rewritten_partitions": touched.count()}

    def _rows_of(self, name: str, touched: DataFrame) -> DataFrame:
        """The fact's rows in the ``touched`` (date, load) partitions."""
        found = touched.collect()
        days, loads = ({r[i] for r in found} for i in (0, 1))
        # The two lists let Spark skip other partitions' files; the join is exact.
        near = self._fact_partitions(name).filter(
            F.col(LOAD).isin(loads) & (F.col(PARTITION).isNull() | F.col(PARTITION).isin(days - {None})))
        part = touched.toDF("day", "load")
        rows = near.join(part, near[PARTITION].eqNullSafe(part["day"]) & (near[LOAD] == part["load"]), "left_semi")
        return rows.select(*schemas.FACT_COLUMNS, PARTITION, LOAD)

    def finish_merges(self, name: str = "fct_odds_snapshots") -> int:
        """Write the staged rows of merges that failed while writing; return how many there were.

        A merge that failed before all its rows were staged has changed nothing and is left alone.
        """
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = f"{self.root}/_merges/{name}"

        def merges_with(file: str) -> set[str]:
            pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/*/{file}")
            found = pattern.getFileSystem(conf).globStatus(pattern) or []
            return {x.getPath().toString().removesuffix(f"/{file}").rsplit("/", 1)[1] for x in found}

        unfinished = merges_with("kept/_SUCCESS") - merges_with("done/_SUCCESS")
        for merge in unfinished:
            self._publish(name, f"{folder}/{merge}")
        return len(unfinished)

    def _publish(self, name: str, staged: str) -> None:
        """Write a staged merge into the fact: its new rows, and touched partitions without replaced rows.

        Every step overwrites whole partitions with staged rows, so repeating it is harmless.
        """
        new, kept, touched = (self.spark.read.parquet(f"{staged}/{part}") for part in ("new", "kept", "touched"))
        for rows in (new, kept):
            (rows.sortWithinPartitions(PARTITION)
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION, LOAD).parquet(self.path(name)))
        left = {tuple(r) for r in kept.select(PARTITION, LOAD).distinct().collect()}
        for day, load in {tuple(r) for r in touched.collect()} - left:
            # Every row of this partition was replaced.
            self._empty_partition(name, day, load)
        touched.limit(0).write.parquet(f"{staged}/done")

    def _empty_partition(self, name: str, day, load) -> None:
        """Overwrite one (date, load) partition of the fact with no rows."""
        day_text = "__HIVE_DEFAULT_PARTITION__" if day is None else str(day)
        (self.spark.createDataFrame([], schemas.FACT).write.mode("overwrite")
            .parquet(f"{self.path(name)}/{PARTITION}={day_text}/{LOAD}={load}"))

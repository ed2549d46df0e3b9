"""Top-1 per group and ordering helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsforge.session import work_root


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``; NULL keys form one group.

    Planned as ``row_number() = 1``, which Spark turns into a partial
    per-partition group limit before the shuffle, so a hot key is cut down to
    one row per input partition before it moves.
    """
    rn = "__rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def nan_as_null(col: Column | str) -> Column:
    """A double with NaN read as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def is_finite(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def sequence_number(df: DataFrame, order: Sequence[str], out: str = "seq") -> DataFrame:
    """Add a 1-based position of each row in ascending ``order`` over the whole DataFrame.

    Computed without a single-partition window: rows are range-partitioned on
    ``order``, numbered within their range, and each range is offset by the
    sizes of the ranges before it (one small row per range).  The ranges are
    stored first, since Spark may draw them differently when it computes them again.
    """
    pid = "__pid"
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn(pid, F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(out, F.row_number().over(Window.partitionBy(pid).orderBy(*order)))
    sizes = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(pid, (F.sum("__n").over(Window.orderBy(pid)) - F.col("__n")).alias("__off"))
    return (local.join(F.broadcast(offsets), pid)
            .withColumn(out, (F.col(out) + F.col("__off")).cast("bigint"))
            .drop(pid, "__off"))

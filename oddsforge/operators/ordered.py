"""Ordered scans within keys that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task; with a handful of sports or bookmakers, or one hot line series, that
task holds a large share of the data.  The scans here split each key's
timeline into buckets (calendar days by default):

1. within each ``(key, bucket)`` the scan runs as an ordinary window;
2. a per-bucket summary (one row per key and bucket, built with partial
   aggregation) carries the last value of each bucket forward across buckets,
   in a window whose partitions hold one row per bucket only;
3. the carried value enters each bucket as a leading "carrier" row, so the
   in-bucket window continues the scan across the bucket boundary.

No join and no collect: one shuffle of the rows, one of the small summary.

A key with few rows, such as a line series with one row per capture, needs no
buckets.  Without them the scan is one window, and rows that are already dealt
out by their key are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_B = "__bucket"
_P = "__payload"
_CARRIER = "__carrier"
_ORD = "__ord"


def day_bucket(ts: Column | str, seconds: int = SECONDS_PER_DAY) -> Column:
    """Bucket of a timestamp: whole ``seconds``-long periods since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(seconds))


def last_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column | None,
    payload: Column,
    out: str,
    *,
    inclusive: bool = False,
    reverse: bool = False,
) -> DataFrame:
    """Add column ``out``: the last non-NULL ``payload`` strictly before each row.

    Rows are ordered by ``order`` (ascending; descending when ``reverse``, which
    gives "first non-NULL payload after") within ``keys``, NULL keys forming one
    group.  With ``inclusive`` the row's own payload counts.  ``bucket`` must
    not decrease along ``order`` (e.g. :func:`day_bucket` of the order time);
    ``None`` scans each key in one window.

    With a payload that is never NULL this is ``lag(payload)``; with a payload
    set only on some rows it is a forward fill.
    """
    keys = list(keys)
    if bucket is None:
        in_order = (Window.partitionBy(*keys).orderBy(*[o.desc() if reverse else o.asc() for o in order])
                    .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
        return df.withColumn(out, F.last(payload, ignorenulls=True).over(in_order))
    order_struct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    d = (df.withColumn(_B, bucket)
           .withColumn(_ORD, order_struct)
           .withColumn(_P, payload)
           .withColumn(_CARRIER, F.lit(False)))

    pick = F.min_by if reverse else F.max_by
    summary = d.groupBy(*keys, _B).agg(pick(F.col(_P), F.when(F.col(_P).isNotNull(), F.col(_ORD))).alias(_P))
    bucket_order = F.col(_B).desc() if reverse else F.col(_B).asc()
    across = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carriers = (summary
                .withColumn(_P, F.last(F.col(_P), ignorenulls=True).over(across))
                .filter(F.col(_P).isNotNull())
                .withColumn(_CARRIER, F.lit(True)))

    rows = d.unionByName(carriers, allowMissingColumns=True)
    row_order = F.col(_ORD).desc() if reverse else F.col(_ORD).asc()
    within = (Window.partitionBy(*keys, _B)
              .orderBy(F.col(_CARRIER).desc(), row_order)
              .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    return (rows
            .withColumn(out, F.last(F.col(_P), ignorenulls=True).over(within))
            .filter(~F.col(_CARRIER))
            .drop(_B, _P, _CARRIER, _ORD))


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    cols: Sequence[str],
    out: str = "prev",
    *,
    bucket_seconds: int | None = SECONDS_PER_DAY,
) -> DataFrame:
    """Add struct ``out`` holding ``ts`` and ``cols`` of the previous row by ``ts`` within ``keys``.

    ``ts`` must be non-NULL and unique within a key.  Without ``bucket_seconds``
    each key is scanned in one window.
    """
    payload = F.struct(F.col(ts).alias(ts), *[F.col(c).alias(c) for c in cols])
    if bucket_seconds is None:
        return df.withColumn(out, F.lag(payload).over(Window.partitionBy(*keys).orderBy(ts)))
    return last_before(df, keys, [F.col(ts)], day_bucket(ts, bucket_seconds), payload, out)


def next_row(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    cols: Sequence[str],
    out: str = "next",
    *,
    bucket_seconds: int | None = SECONDS_PER_DAY,
) -> DataFrame:
    """Add struct ``out`` holding ``ts`` and ``cols`` of the next row by ``ts`` within ``keys``."""
    payload = F.struct(F.col(ts).alias(ts), *[F.col(c).alias(c) for c in cols])
    if bucket_seconds is None:
        return df.withColumn(out, F.lead(payload).over(Window.partitionBy(*keys).orderBy(ts)))
    return last_before(df, keys, [F.col(ts)], day_bucket(ts, bucket_seconds), payload, out, reverse=True)

"""Type 2 histories and as-of lookups against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsforge.operators.ordered import SECONDS_PER_DAY, day_bucket, last_before, next_row, previous_row
from oddsforge.operators.sizing import stored_and_sized


def change_versions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    *,
    bucket_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Type 2 versions of ``value`` per ``keys`` from one row per key and time.

    Walking a key's times in order, a version starts at the first time and
    whenever the value differs (exact text) from the previous time's value, so
    a return to an old value opens a new version.  ``valid_to`` is the next
    version's ``valid_from``; the last version is open (NULL) and current.
    Versions of a key neither overlap nor leave gaps.
    """
    keys = list(keys)
    with_prev = previous_row(df.select(*keys, ts, value), keys, ts, [value], "__prev",
                             bucket_seconds=bucket_seconds)
    prev_value = F.col("__prev").getField(value)
    starts = with_prev.filter(F.col("__prev").isNull() | ~prev_value.eqNullSafe(F.col(value)))
    closed = next_row(starts.select(*keys, ts, value), keys, ts, [], "__next", bucket_seconds=bucket_seconds)
    valid_to = F.col("__next").getField(ts)
    return closed.select(
        *keys, value,
        F.col(ts).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def value_at(
    points: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    out: str,
    *,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """For each distinct (keys, ts) point, the ``value`` of the version valid at ``ts``.

    ``versions`` has ``keys, value, valid_from, valid_to`` with ``valid_from <=
    ts < valid_to`` (open end for NULL).  A bounded version table is broadcast
    and matched by key and range; a larger one is merged into the points'
    timeline and carried forward with :func:`last_before`, which needs no join.
    Points with a NULL key or time, or before the first version, get NULL.
    """
    keys = list(keys)
    pts = points.select(*keys, ts).filter(F.col(ts).isNotNull())
    for k in keys:
        pts = pts.filter(F.col(k).isNotNull())
    pts = pts.distinct()
    versions, small = stored_and_sized(versions, broadcast_rows)
    if small:
        v = versions.select(*[F.col(k).alias(f"__v_{k}") for k in keys],
                            F.col(value).alias(out), "valid_from", "valid_to")
        cond = [pts[k] == v[f"__v_{k}"] for k in keys]
        cond.append(v["valid_from"] <= pts[ts])
        cond.append(v["valid_to"].isNull() | (pts[ts] < v["valid_to"]))
        return pts.join(F.broadcast(v), cond, "left").select(*keys, ts, out)
    # Version rows sort before points at the same time, so a version starting at ts covers ts.
    vrows = versions.select(*keys, F.col("valid_from").alias(ts), F.col(value).alias("__val"),
                            F.lit(0).alias("__kind"))
    prow = pts.select(*keys, ts, F.lit(None).cast("string").alias("__val"), F.lit(1).alias("__kind"))
    both = vrows.unionByName(prow)
    filled = last_before(
        both, keys, [F.col(ts), F.col("__kind")], day_bucket(ts),
        F.when(F.col("__kind") == 0, F.struct(F.col("__val").alias("v"))), "__cur", inclusive=True,
    )
    return filled.filter(F.col("__kind") == 1).select(*keys, ts, F.col("__cur").getField("v").alias(out))


def attach_as_of(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    out: str,
    *,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Left-join to every row the ``value`` valid at its ``ts`` (see :func:`value_at`).

    The lookup is resolved once per distinct (keys, ts) point, so the join back
    is an equi-join on a key that includes the time and cannot concentrate a
    whole key in one task.
    """
    keys = list(keys)
    lookup = value_at(rows, versions, keys, ts, value, out, broadcast_rows=broadcast_rows)
    lookup, small = stored_and_sized(lookup, broadcast_rows)
    renamed = lookup.select(*[F.col(c).alias(f"__l_{c}") for c in [*keys, ts]], out)
    if small:
        renamed = F.broadcast(renamed)
    cond = [rows[c] == renamed[f"__l_{c}"] for c in [*keys, ts]]
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"__l_{c}" for c in [*keys, ts]])



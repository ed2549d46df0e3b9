"""Object keys of the bronze and silver layers, and the surrogate keys of the models.

All tests on keys are exact and case-sensitive, like the object store's own
key comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the raw (bronze) and refined (silver) layers.
BRONZE_PREFIX = "bronze/odds/"
SILVER_PREFIX = "silver/odds/"
JSON_SUFFIX = ".json"
PARQUET_SUFFIX = ".parquet"

# Separator of surrogate key parts.
SEP = "|"

# One price line: game, bookmaker, outcome, capture id, market, in hashing order.
GRAIN = ("game_id", "bookmaker_key", "team", "snapshot_time", "market_key")

# A line series: one outcome of one market at one bookmaker, over all captures.
SERIES = ("game_id", "bookmaker_key", "market_key", "team")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_layout_key(key: Column | str) -> Column:
    """True for keys that start with ``bronze/odds/`` and end with ``.json``."""
    k = _c(key)
    return k.startswith(BRONZE_PREFIX) & k.endswith(JSON_SUFFIX)


def silver_key(key: Column | str) -> Column:
    """The silver key of a bronze layout key; NULL for any other key."""
    k = _c(key)
    inner = F.substring(k, len(BRONZE_PREFIX) + 1, F.length(k) - len(BRONZE_PREFIX) - len(JSON_SUFFIX))
    return F.when(is_layout_key(k), F.concat(F.lit(SILVER_PREFIX), inner, F.lit(PARQUET_SUFFIX)))


def key_basename(key: Column | str) -> Column:
    """The last ``/``-separated segment of a key."""
    return F.substring_index(_c(key), "/", -1)


def snapshot_id(key: Column | str) -> Column:
    """The capture id of a key: its last segment less one trailing ``.json``.

    Not validated: ``manual_x.json`` gives ``manual_x`` and ``x.JSON`` stays as it is.
    """
    base = key_basename(key)
    return F.when(
        base.endswith(JSON_SUFFIX), F.substring(base, F.lit(1), F.length(base) - len(JSON_SUFFIX))
    ).otherwise(base)


def key_segment(key: Column | str, n: int) -> Column:
    """The n-th (1-based) ``/``-separated segment of a key, NULL when absent."""
    return F.try_element_at(F.split(_c(key), "/", -1), F.lit(n))


def bronze_key(sport: Column | str, captured_at: Column | str) -> Column:
    """``bronze/odds/{sport}/{yyyy-MM-dd}/{yyyyMMdd'T'HHmmss'Z'}.json`` in UTC, fraction dropped.

    Needs the session time zone to be UTC (see :func:`oddsforge.session.prepare`).
    """
    ts = _c(captured_at)
    return F.concat(
        F.lit(BRONZE_PREFIX), _c(sport), F.lit("/"),
        F.date_format(ts, "yyyy-MM-dd"), F.lit("/"),
        F.date_format(ts, "yyyyMMdd'T'HHmmss'Z'"), F.lit(JSON_SUFFIX),
    )


def line_key(*cols: Column | str) -> Column:
    """Surrogate key of a price line: MD5 of the grain joined by ``|``, NULL parts skipped.

    ``''`` stays an empty part; text is hashed as stored (no trimming or case folding).
    """
    parts = cols or GRAIN
    return F.md5(F.concat_ws(SEP, *[_c(c) for c in parts]))


def team_key(team_name: Column | str, sport_key: Column | str) -> Column:
    """Surrogate key of a team: MD5 of name and sport joined by ``|``, NULL read as ``''``."""
    return F.md5(F.concat_ws(SEP, F.coalesce(_c(team_name), F.lit("")), F.coalesce(_c(sport_key), F.lit(""))))

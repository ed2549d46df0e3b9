"""Size checks that guard broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsforge.session import work_root


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def stored_and_sized(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Store ``df`` once (reliable checkpoint in the shared folder) and tell whether it fits ``max_rows``.

    Meant for the small side of a join: the size check and the join then read
    the stored rows instead of computing them twice.  The caller marks the
    side it joins with ``broadcast`` when the check passes.
    """
    work_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return stored, fits(stored, max_rows)

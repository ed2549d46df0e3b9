"""Placement of rows on named shards through a permutation-filled lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Slots of the table; a prime, and over a hundred times the usual number of shards.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard (by position in ``shards``) of every slot.

    Each shard prefers the slots in an order of its own, a walk of fixed step
    from a start, both hashed from its name; as ``slots`` is prime, the walk
    meets every slot.  The shards take turns claiming the next free slot they
    prefer, so their shares differ by one slot at most, and adding or removing
    a shard moves few slots between the others.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be named, distinct and no more than the slots")
    at = [xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(min(len(shards), free)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            free -= 1
    return owner


def place(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by the hash of ``key``.

    The table has ``slots`` rows whatever the size of the input and is
    broadcast, so no row is moved to be placed.  Equal keys go to one shard;
    all NULL keys go to the same one.  An empty table stays empty.  Input
    columns ``slot`` and ``shard`` are replaced.
    """
    owner = fill_slots(shards, slots)
    table = rows.sparkSession.createDataFrame(
        pd.DataFrame({"slot": range(slots), "shard": [shards[i] for i in owner]}), "slot int, shard string")
    keyed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table), "slot").select(*keyed.columns, "shard")

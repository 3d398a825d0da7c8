"""Shards by jump consistent hashing, with a gapless slot for every row of a shard.

A row's key and the number of shards alone decide its shard, so there is no ring
or table to keep, and adding a shard moves only the rows that the new one takes
(J. Lamping and E. Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm").
Slots follow a second hash of the key: reading a shard from front to back is
reading it in a shuffled order that is the same on every run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.numbering import number

#: Multiplier of the published generator; its last 31 bits decide how far a key jumps.
STEP = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each unsigned 64-bit key."""
    keys = keys.copy()
    shard = np.zeros(len(keys), np.int64)
    target = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = target[moving]
        keys[moving] = keys[moving] * STEP + np.uint64(1)
        reach = 2.0**31 / ((keys[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target[moving] = ((shard[moving] + 1) * reach).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key by its text, so ``7`` and ``'7'`` agree; NULL is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def found(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return found(F.xxhash64(key.cast("string")))


def place(df: DataFrame, key: str, shards: int, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, gapless from 0 in every shard.

    Every row is kept, repeated and NULL keys too; rows with one key share a
    shard, and their slots follow the order in which they were read.  Columns
    already named ``shard`` or ``slot`` are replaced.  An empty table stays empty.
    """
    kept = [c for c in df.columns if c.lower() not in (shard.lower(), slot.lower())]
    order = [F.xxhash64(F.lit("slot"), F.col(key).cast("string")), F.col(key)]
    return number(df.select(*kept, shard_of(F.col(key), shards).alias(shard)), [shard], order, slot)


def write(df: DataFrame, key: str, shards: int, folder: str) -> None:
    """Write ``df`` into ``folder``, a subfolder ``shard=<number>`` for each, rows in the order of their slots.

    Large shards become several files, cut by ranges of slots.
    """
    placed = place(df, key, shards)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)

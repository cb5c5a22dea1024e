"""Assigning rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuepulse.operators.partitioning import index_within

# Rows of a shard are numbered in this many independent parts.
SLOT_BUCKETS = 512


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key.

    A key walks through the shard counts at which it moves and stays at the last
    one below ``shards``; with one more shard it therefore keeps its place or
    moves into the new shard.  The walk has about log(shards) steps.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    while len(live):
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1
        after = ((shard[live] + 1) * (2.0**31 / draw)).astype(np.int64)
        stays = after >= shards
        live, after = live[~stays], after[~stays]
        shard[live] = after
    return shard.astype(np.int32)


def shard_of(keys: list[str], shards: int) -> Column:
    """The shard (from 0) of a row, by the values of ``keys`` alone."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(key.to_numpy(np.int64).view(np.uint64), shards))

    return place(F.xxhash64(*keys))


def assign_shards(rows: DataFrame, keys: list[str], shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard) and ``slot`` to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps, in a hashed order.
    Equal keys share a shard; null keys count as one key.  ``keys`` decides the
    shard, so it does not depend on other rows, files or partitions.  Columns
    called shard, grown_shard or slot are replaced.
    """
    rows = rows.drop("shard", "grown_shard", "slot")
    names = [f"_key{i}" for i in range(len(keys))]
    placed = rows.select(F.struct("*").alias("_row"), *[F.col(k).alias(n) for k, n in zip(keys, names)],
                         shard_of(keys, shards).alias("shard"), shard_of(keys, shards + 1).alias("grown_shard"))
    return index_within(placed, ["shard"], names, SLOT_BUCKETS).select(
        "_row.*", "shard", "grown_shard", F.col("idx").alias("slot"))


def write_shards(rows: DataFrame, path: str, keys: list[str], shards: int, files: int = 1) -> None:
    """Write one folder ``shard=N`` per shard, each of up to ``files`` files."""
    (rows.drop("shard").withColumn("shard", shard_of(keys, shards))
     .withColumn("_part", F.pmod(F.xxhash64(F.lit("file"), *keys), F.lit(files)))
     .repartition(shards * files, "shard", "_part").drop("_part")
     .write.partitionBy("shard").parquet(path))

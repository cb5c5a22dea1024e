"""Row numbering inside possibly hot keys, without funnelling a key into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def index_within(df: DataFrame, keys: list[str], tiebreak: list[str], buckets: int = 64,
                 seed: int = 0) -> DataFrame:
    """Add ``idx`` (0-based) and ``n`` per ``keys`` in a deterministic hash order.

    Rows are spread over ``buckets`` salt buckets by a hash of ``tiebreak``;
    each (key, bucket) is numbered by its own window and shifted by the sizes of
    the key's earlier buckets (a running sum over bucket counts, which are tiny).
    A key holding a third of all rows is therefore numbered by ``buckets`` tasks.
    The order is (bucket, hash, tiebreak), fixed by ``seed`` and the data only.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in tiebreak])
    salted = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = salted.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    kw = Window.partitionBy(*keys)
    offsets = sizes.select(
        *keys, "_b",
        (F.sum("_c").over(kw.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
        F.sum("_c").over(kw).alias("n"))
    bw = Window.partitionBy(*keys, "_b").orderBy("_h", *tiebreak)
    numbered = salted.withColumn("_r", F.row_number().over(bw) - 1)
    return (numbered.join(offsets, keys + ["_b"])
            .withColumn("idx", F.coalesce(F.col("_off"), F.lit(0)) + F.col("_r"))
            .drop("_h", "_b", "_r", "_off"))


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                      bucket) -> DataFrame:
    """Add ``prev_<v>``: each value of the previous row in ``order`` within ``keys`` (null on the first).

    ``bucket`` must be non-decreasing in ``order`` (for example the hour of a
    timestamp).  The lag is taken inside (keys, bucket) window partitions; the
    first row of a bucket takes the last row of the key's previous non-empty
    bucket, found from one row per bucket.  A hot key is thus sorted by as many
    tasks as it has buckets.
    """
    b = df.withColumn("_bk", bucket)
    inside = Window.partitionBy(*keys, "_bk").orderBy(*order)
    b = b.withColumn("_pos", F.row_number().over(inside))
    for v in values:
        b = b.withColumn(f"_lag_{v}", F.lag(v).over(inside))
    last = b.groupBy(*keys, "_bk").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(c) for c in order]))
        .alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bk")
    prev_bucket = last.select(*keys, "_bk", F.lag("_last").over(across).alias("_pb"))
    out = b.join(prev_bucket, keys + ["_bk"], "left")
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(F.col("_pos") == 1, F.col("_pb")[v])
                             .otherwise(F.col(f"_lag_{v}")))
    return out.drop("_bk", "_pos", "_pb", *[f"_lag_{v}" for v in values])


def position_in_order(df: DataFrame, keys: list[str], order: list[str], bucket) -> DataFrame:
    """Add ``pos`` (0-based position in ``order`` within ``keys``) and ``n`` (rows of the key).

    ``bucket`` must be non-decreasing in ``order``.  Rows are numbered inside
    (keys, bucket) window partitions and shifted by the sizes of the key's
    earlier buckets, so a hot key is numbered by many tasks.
    """
    b = df.withColumn("_bk", bucket)
    sizes = b.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("_c"))
    kw = Window.partitionBy(*keys)
    offsets = sizes.select(
        *keys, "_bk",
        F.coalesce(F.sum("_c").over(kw.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_c").over(kw).alias("n"))
    inside = Window.partitionBy(*keys, "_bk").orderBy(*order)
    numbered = b.withColumn("_r", F.row_number().over(inside) - 1)
    return (numbered.join(offsets, keys + ["_bk"])
            .withColumn("pos", F.col("_off") + F.col("_r")).drop("_bk", "_r", "_off"))

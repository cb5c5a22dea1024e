"""Population stability index of features between an earlier and a later period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-10


def unpivot_features(df: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Long form ``keys..., feature, value`` of the numeric ``features``."""
    cast = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in features])
    return cast.unpivot(keys, features, "feature", "value")


def psi_report(long: DataFrame, by: list[str], min_values: int = 20, bins: int = 10) -> DataFrame:
    """PSI per group from ``long`` rows of ``by..., side, value``, side 'expected' or 'actual'.

    Edges are the distinct deciles (linear interpolation) of the expected values;
    bins are half-open with the last closed.  Actual values outside the edges are
    dropped and counted.  Shares add ``EPS`` to each bin count before
    normalising.  Exact percentiles hold one group's expected values in memory;
    groups are (queue, feature) pairs, bounded by the snapshot grid.
    """
    values = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    levels = [i / bins for i in range(bins + 1)]
    sizes = values.groupBy(*by).agg(
        F.count(F.when(F.col("side") == "expected", 1)).alias("n_e"),
        F.count(F.when(F.col("side") == "actual", 1)).alias("n_a"))
    edges = (values.where(F.col("side") == "expected").groupBy(*by)
             .agg(F.array_distinct(F.percentile("value", F.array(*[F.lit(q) for q in levels])))
                  .alias("edges")))
    v = F.col("value")
    nb = F.size("edges") - 1
    idx = F.when(v == F.element_at("edges", -1), nb - 1).otherwise(
        F.size(F.filter("edges", lambda e: e <= v)) - 1)
    in_range = (v >= F.element_at("edges", 1)) & (v <= F.element_at("edges", -1))
    binned = (values.join(edges, by)
              .select(*by, "side", F.when(in_range, idx).alias("bin"), in_range.alias("ok")))
    oor = (binned.where((F.col("side") == "actual") & ~F.col("ok"))
           .groupBy(*by).agg(F.count(F.lit(1)).alias("out_of_range")))
    counts = (binned.where(F.col("ok")).groupBy(*by, "bin")
              .agg(F.count(F.when(F.col("side") == "expected", 1)).alias("c_e"),
                   F.count(F.when(F.col("side") == "actual", 1)).alias("c_a")))
    all_bins = edges.where(F.size("edges") >= 2).select(
        *by, F.explode(F.sequence(F.lit(0), F.size("edges") - 2)).alias("bin"))
    g = Window.partitionBy(*by)
    shares = (all_bins.join(counts, by + ["bin"], "left")
              .select(*by, (F.coalesce("c_e", F.lit(0)) + EPS).alias("f_e"),
                      (F.coalesce("c_a", F.lit(0)) + EPS).alias("f_a"))
              .select(*by, (F.col("f_e") / F.sum("f_e").over(g)).alias("e"),
                      (F.col("f_a") / F.sum("f_a").over(g)).alias("a")))
    psi = shares.groupBy(*by).agg(
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi_raw"))
    out = (sizes.join(edges, by, "left").join(psi, by, "left").join(oor, by, "left")
           .select(*by,
                   F.when((F.col("n_e") < min_values) | (F.col("n_a") < min_values), None)
                   .when(F.size("edges") < 2, F.lit(0.0))
                   .otherwise(F.col("psi_raw")).cast("double").alias("psi"),
                   F.coalesce("out_of_range", F.lit(0)).cast("long").alias("out_of_range")))
    return out.withColumn(
        "level", F.when(F.col("psi").isNull(), None).when(F.col("psi") < 0.1, "stable")
        .when(F.col("psi") < 0.2, "moderate").otherwise("significant"))

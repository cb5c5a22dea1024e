"""Queue-to-queue dependencies from snapshot series.

``top_dependencies`` scores every ordered pair of queues by the Pearson
correlation of the source's WIP with the destination's WIP ``lag`` ticks later.
It pivots snapshots to one row per tick with one column per queue and lets
Spark ML compute the correlation matrix (a distributed Gramian over tick rows),
so no row is emitted per pair of queues.  The matrix is queues x queues, bounded
by the queue dimension.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuepulse.functions.columns import MICROS_PER_MINUTE, micros
from queuepulse.sources.tables import small_side


def lagged_correlations(snapshots: DataFrame, queue_names: list[str], lag: int = 12,
                        step_minutes: int = 5, value: str = "wip_count") -> DataFrame:
    """``src, dst, score`` for every ordered pair of distinct queues with a defined correlation."""
    spark: SparkSession = snapshots.sparkSession
    names = sorted(set(queue_names))
    cols = [f"q{i}" for i in range(len(names))]
    wide = (snapshots.select(micros("snapshot_time").alias("t"), "queue_name", value)
            .groupBy("t").pivot("queue_name", names).agg(F.first(value))
            .toDF("t", *cols))
    shift = lag * step_minutes * MICROS_PER_MINUTE
    later = wide.select((F.col("t") - F.lit(shift)).alias("t"),
                        *[F.col(c).alias(f"y{c}") for c in cols])
    paired = wide.join(later, "t").na.drop()
    if not names:
        return spark.createDataFrame([], "src string, dst string, score double")
    vec = VectorAssembler(inputCols=cols + [f"y{c}" for c in cols], outputCol="v",
                          handleInvalid="skip").transform(paired).select("v")
    matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    later_half = matrix[:len(names), len(names):].tolist()  # a row per queue
    scores = spark.createDataFrame(list(zip(names, later_half)), "src string, scores array<double>")
    return scores.select("src", F.posexplode("scores").alias("i", "score")).select(
        "src", F.get(F.array(*map(F.lit, names)), F.col("i")).alias("dst"), "score").where("src != dst and not isnan(score)")


def top_k_edges(scores: DataFrame, k: int = 3) -> DataFrame:
    w = Window.partitionBy("src").orderBy(F.desc("score"), F.asc("dst"))
    return (scores.select("src", F.row_number().over(w).alias("rank"), "dst", "score")
            .where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int")))


def neighbour_features(snapshots: DataFrame, edges: DataFrame,
                       features=("wip_count", "utilization_rate", "time_pressure")) -> DataFrame:
    """One- and two-hop softmax-weighted sums of destination queues' features per tick."""
    w = Window.partitionBy("src")
    weights = small_side(edges.select(
        "src", "dst", (F.exp("score") / F.sum(F.exp("score")).over(w)).alias("w")))

    def hop(frame: DataFrame, cols: list[str], suffix: str) -> DataFrame:
        return (frame.join(weights, frame["queue_name"] == weights["dst"])
                .groupBy(F.col("src").alias("queue_name"), "snapshot_time")
                .agg(*[F.sum(F.col("w") * F.col(c)).alias(f"{c.split('_hop')[0]}_{suffix}")
                       for c in cols]))

    base = snapshots.select("queue_name", "snapshot_time", *features)
    hop1 = hop(base, list(features), "hop1")
    hop2 = hop(hop1, [f"{c}_hop1" for c in features], "hop2")
    out = base.select("queue_name", "snapshot_time").join(hop1, ["queue_name", "snapshot_time"],
                                                          "left")
    out = out.join(hop2, ["queue_name", "snapshot_time"], "left")
    return out.select("queue_name", "snapshot_time",
                      *[F.coalesce(f"{c}_hop1", F.lit(0.0)).alias(f"{c}_hop1") for c in features],
                      *[F.coalesce(f"{c}_hop2", F.lit(0.0)).alias(f"{c}_hop2") for c in features])

"""Breach-probability uncertainty from an ensemble of bootstrap-fitted classifiers.

Each member is a logistic regression fitted with Poisson(1) bootstrap weights
drawn from a hash of the seed, the member and the row key, so the resample is
fixed by the seed and does not depend on partitioning.  Members are fitted
concurrently; each is then applied as a column expression from its
coefficients, so all members score every row in one pass.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBERS = 20
# Cumulative Poisson(1) probabilities for counts 0..7, used to draw bootstrap weights.
POISSON_CDF = [math.exp(-1) * sum(1 / math.factorial(j) for j in range(k + 1)) for k in range(8)]


def poisson_weight(seed: int, member: int, keys: list[str]) -> Column:
    """A Poisson(1) draw per row from a uniform hashed from (seed, member, keys)."""
    u = (F.pmod(F.xxhash64(F.lit(seed), F.lit(member), *[F.col(k) for k in keys]),
                F.lit(1 << 52)) / F.lit(float(1 << 52)))
    w = F.lit(len(POISSON_CDF))
    for k in reversed(range(len(POISSON_CDF))):
        w = F.when(u < POISSON_CDF[k], F.lit(k)).otherwise(w)
    return w.cast("double")


def fit_members(rows: DataFrame, inputs: list[str], keys: list[str], members: int = MEMBERS,
                seed: int = 42, parallel: int = 8) -> list[tuple[list[float], float]]:
    """(coefficients, intercept) of each bootstrap member."""
    data = VectorAssembler(inputCols=inputs, outputCol="features").transform(
        rows.select(*keys, *inputs, "label")).select(*keys, "features", "label").persist()

    def fit(m):
        sample = data.withColumn("w", poisson_weight(seed, m, keys)).where(F.col("w") > 0)
        model = LogisticRegression(weightCol="w", regParam=1e-3, maxIter=100).fit(sample)
        return list(model.coefficients.toArray()), float(model.intercept)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        out = list(pool.map(fit, range(members)))
    data.unpersist()
    return out


def member_probability(inputs: list[str], coef: list[float], intercept: float) -> Column:
    z = F.lit(intercept)
    for c, w in zip(inputs, coef):
        z = z + F.col(c) * F.lit(float(w))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def interpolated(sorted_values: Column, n: int, q: float) -> Column:
    """Linear-interpolation percentile of a sorted array of ``n`` values."""
    pos = (n - 1) * q
    lo, frac = int(math.floor(pos)), pos - math.floor(pos)
    a = sorted_values[lo]
    return a if frac == 0 else a + (sorted_values[min(lo + 1, n - 1)] - a) * F.lit(frac)


def uncertainty(rows: DataFrame, inputs: list[str], members: list[tuple[list[float], float]]
                ) -> DataFrame:
    """Mean, P10, P90, epistemic, aleatoric and total uncertainty per row."""
    n = len(members)
    ps = F.array(*[member_probability(inputs, c, b) for c, b in members])
    out = rows.select("queue_name", "snapshot_time", ps.alias("ps"))
    out = out.withColumn("sorted", F.array_sort("ps"))
    # The mean as an offset from the middle member: equal members give exactly their value.
    mid = F.col("sorted")[n // 2]
    mean = mid + F.aggregate("ps", F.lit(0.0), lambda a, p: a + (p - mid)) / F.lit(float(n))
    out = out.withColumn("mean_p", mean)
    epi = F.aggregate("ps", F.lit(0.0), lambda a, p: a + (p - F.col("mean_p")) * (p - F.col("mean_p"))) \
        / F.lit(float(n))
    ale = F.aggregate("ps", F.lit(0.0), lambda a, p: a + p * (F.lit(1.0) - p)) / F.lit(float(n))
    out = out.select("queue_name", "snapshot_time", "mean_p",
                     interpolated(F.col("sorted"), n, 0.1).alias("p10"),
                     interpolated(F.col("sorted"), n, 0.9).alias("p90"),
                     epi.alias("epistemic"), ale.alias("aleatoric"))
    return out.select("*", (F.col("epistemic") + F.col("aleatoric")).alias("total"),
                      F.when(F.col("epistemic") > F.col("aleatoric"), "epistemic")
                      .otherwise("aleatoric").alias("dominant"))

"""Rejecting documents by a text classifier combined with the record of the sites they come from."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuepulse.session import cut_lineage
from queuepulse.sources.tables import small_side

TRAINING_ROWS = 20_000  # labelled documents that the classifier is fitted on, at most
FEATURES = 1 << 15  # vectors of weights stay small in the memory of Spark's driver
SAMPLE_PARTITIONS = 4  # so few that a round of the fit is one stage: their sums go straight to Spark's driver
STEM_LETTERS = 4
_TERMS, _FEATURES = "_terms", "_features"


def text_terms(text: Column) -> Column:
    """Words, word stems, and marks for how much of a text is repeated, in capitals or symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.lower(text), r"[^\p{L}]+")
    stems = F.transform(words, lambda w: F.concat(F.substring(w, 1, STEM_LETTERS), F.lit("*")))
    length = F.greatest(F.length(text), F.lit(1))
    tenth = lambda name, part: F.concat(F.lit(f"#{name}"), F.floor(10 * part).cast("string"))
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / length
    marks = F.array(tenth("distinct", F.size(F.array_distinct(words)) / F.size(words)),
                    tenth("capitals", kept(r"[^\p{Lu}]+")), tenth("symbols", 2 * kept(r"[\p{L}\p{N}\s]+")))
    return F.concat(words, stems, marks)


class QualityModel:
    """A fitted text classifier and the labelled record of every site.

    Sites form a hierarchy, such as host and path.  A site's rate of bad documents is
    shrunk towards the rate of the site above it, the top ones towards the global
    rate, by a weight that is estimated from how much sites differ (empirical
    Bayes).  Sites with few labels thus take over what is known above them.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, site: list[str], training_rows: int = TRAINING_ROWS):
        """``labels`` has doc_id and bad (1, 0); documents without a label are not used here."""
        self.site = site
        labels = labels.where("bad is not null").groupBy("doc_id").agg(F.max("bad").cast("double").alias("bad"))
        marked = docs.select("doc_id", *site).join(labels, "doc_id")
        self._rate_sites(cut_lineage(marked.groupBy(*site).agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))))
        chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
        sample = cut_lineage(self._features(docs.select("doc_id", "text").join(small_side(chosen), "doc_id"))
                             .select(_FEATURES, "bad").repartition(SAMPLE_PARTITIONS))
        rows, bad = sample.agg(F.count(F.lit(1)), F.sum("bad")).first()
        self.classifier = None
        if rows and 0 < bad < rows:
            self.base = bad / rows
            self.classifier = LogisticRegression(
                featuresCol=_FEATURES, labelCol="bad", standardization=False, maxIter=60,
                regParam=1e-4, elasticNetParam=0.5,  # few terms matter: the rest get no weight
                probabilityCol="_probability", predictionCol="_prediction", rawPredictionCol="_raw").fit(sample)

    @staticmethod
    def _features(docs: DataFrame) -> DataFrame:
        return HashingTF(inputCol=_TERMS, outputCol=_FEATURES, numFeatures=FEATURES, binary=True).transform(
            docs.withColumn(_TERMS, text_terms(F.col("text")))).drop(_TERMS)

    def _rate_sites(self, counts: DataFrame) -> None:
        """Shrunk rates of every site, level by level from the top."""
        total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
        self.rate = ((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)
        rates = None
        for depth in range(1, len(self.site) + 1):
            keys = self.site[:depth]
            level = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
            weight = _prior_weight(level, self.rate)
            if rates is None:
                level = level.withColumn("above", F.lit(self.rate))
            else:
                same = [F.col(f"u.{k}").eqNullSafe(F.col(f"l.{k}")) for k in self.site[:depth - 1]]
                level = level.alias("l").join(rates.alias("u"), same).select("l.*", F.col("u.rate").alias("above"))
            rates = level.select(*keys, ((F.col("bad") + weight * F.col("above")) / (F.col("n") + weight)).alias("rate"))
            setattr(self, f"_level{depth}", cut_lineage(rates))

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``bad_score``: the probability that a document is bad.

        Text and site count as separate evidence: their log odds add up, less those
        that the classifier already has from its training rows.  A site without
        labels takes the rate above it.  Null and empty texts are judged by the
        marks of an empty text.  Without two kinds of labels the site decides.
        """
        site_rate = F.lit(self.rate)
        out = docs.drop("bad_score")
        for depth in range(1, len(self.site) + 1):
            keys = self.site[:depth]
            rates = getattr(self, f"_level{depth}").select(
                *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("rate").alias(f"_rate{depth}"))
            out = out.join(small_side(rates), [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)],
                           "left").drop(*[f"_k{i}" for i in range(depth)])
            site_rate = F.coalesce(F.col(f"_rate{depth}"), site_rate)
        odds = lambda p: F.log(p / (1 - p))
        evidence = odds(site_rate)
        if self.classifier is not None:
            out = self.classifier.transform(self._features(out))
            evidence = evidence + vector_to_array("_raw")[1] - odds(F.lit(self.base))
        return out.withColumn("bad_score", 1 / (1 + F.exp(-evidence))).select(*docs.drop("bad_score").columns, "bad_score")


def _prior_weight(sites: DataFrame, rate: float) -> float:
    """How many labels the level above is worth, from the variance between sites (method of moments)."""
    p = F.col("bad") / F.col("n")
    k, n, squares, between, within = sites.agg(
        F.count(F.lit(1)), F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n")),
        F.sum(F.col("n") * (p - rate) ** 2), F.sum(F.col("n") * p * (1 - p))).first()
    if k is None or k < 2 or n <= k:
        return 100.0
    between, within = between / (k - 1), within / (n - k)
    size = (n - squares / n) / (k - 1)
    share = (between - within) / (between + (size - 1) * within) if between > within else 0.0
    return min(max((1 - share) / max(share, 1e-4), 1.0), 10_000.0)

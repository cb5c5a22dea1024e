"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode a corpus.

``run(spark, folder)`` reads ``documents`` of a table folder, applies the stages in
order and writes each result as Parquet, which the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuepulse.llm import decontaminate, jobs, simhash
from queuepulse.session import fresh_path
from queuepulse.sources.tables import read_table


def drop_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from those of ``docs`` with a label."""
    scored = jobs.score_documents(docs, docs, read_table(spark, folder, "labels"))
    return scored.where(F.col("bad_score") <= jobs.MAX_BAD_SCORE).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    found = decontaminate.find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the training mixture takes."""
    return jobs.mix_corpus(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files; one row per document tells where its ids are."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality classifier", drop_bad),
    ("SimHash near-dedup", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

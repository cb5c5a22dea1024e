"""Corpus jobs over a folder of Parquet tables; each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuepulse.llm import (
    collocations, decontaminate, divergence, fertility, line_dedup, mixing, passages, quality, sharding, simhash,
    token_files, url_filter, vector_search,
)
from queuepulse.llm.url_filter import Rule
from queuepulse.session import fresh_path
from queuepulse.sources.tables import read_table

# Hosts that are known to be good or bad, with their subdomains.
PAGE_RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]
SHARDS = 16
MAX_BAD_SCORE = 0.4
# Weights among siblings in the tree of length class, language and source; all others weigh 1.
MIX_WEIGHTS = {("long", "en"): 4.0, ("short", "en"): 4.0, ("long",): 2.0}
LONG_CHARS = 4_000
MIX_SHARE = 0.7  # of the corpus' words
MIX_EPOCHS = 4  # a scarce branch is read so often at most


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), PAGE_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth one."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def mix_corpus(docs: DataFrame, max_epochs: int = 1) -> DataFrame:
    """Documents mixed by length class, language and source, each read ``max_epochs`` times at most."""
    levels = [F.when(F.length("text") >= LONG_CHARS, "long").otherwise("short"), F.col("lang"), F.col("source")]
    words = docs.agg(F.sum(mixing.count_words(F.col("text")))).first()[0] or 0
    return mixing.mix_documents(docs, levels, MIX_WEIGHTS, MIX_SHARE * words, max_epochs=max_epochs)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the training mixture takes, and how often."""
    return mix_corpus(read_table(spark, folder, "documents"), MIX_EPOCHS).select("doc_id", "lang", "source", "copies")


def score_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the probability that a reader would reject them, learned from ``labelled`` documents."""
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    model = quality.QualityModel(labelled, labels.select("doc_id", bad.alias("bad")), ["source", "lang"])
    return model.score(docs)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rejection score and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, docs, read_table(spark, folder, "labels")).select(
        "doc_id", "source", "lang", "bad_score", (F.col("bad_score") <= MAX_BAD_SCORE).alias("keep"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, now and with one more shard."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` and describe every document from what the files hold."""
    spark = docs.sparkSession
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_index(spark, path).join(token_files.read_checksums(spark, path), "place").select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in the corpus' token files."""
    return encode_documents(read_table(spark, folder, "documents"))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to earlier copies, and what is left of it."""
    docs = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return docs.select("doc_id", "removed_lines", F.length("text").alias("kept_chars"),
                       F.crc32(F.encode("text", "UTF-8")).alias("kept_crc32"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of benchmark items."""
    found = decontaminate.find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of every language differ in their words, and by which ones."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def vocabulary_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether it reads like its language."""
    rated = fertility.rate_texts(read_table(spark, folder, "documents"),
                                 os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "token_chars", "byte_share", "entropy")

"""Removing runs of lines that an earlier place in the corpus already has."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuepulse.session import cut_lineage

MIN_RUN_LINES = 2
MIN_RUN_WORDS = 5


def _line_hashes(text: Column, min_words: int) -> Column:
    """(position, hash, whether it has ``min_words``) of every line that is not blank; outer white space does not count."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("line"), F.trim(F.regexp_replace(line, r"\s+$", "")).alias("text")))
    return F.transform(F.filter(lines, lambda x: x["text"] != ""), lambda x: F.struct(
        x["line"].alias("line"), F.xxhash64(x["text"]).alias("hash"),
        (F.regexp_count(x["text"], F.lit(r"\S+")) >= min_words).alias("long")))


def repeated_lines(docs: DataFrame, min_run: int = MIN_RUN_LINES, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``doc_id``, ``copy`` and ``lines``: the line positions that repeat an earlier run.

    A run is ``min_run`` or more lines in a row, blank lines aside, or a single
    line of ``min_words`` or more words.  So a long line goes wherever it is
    repeated, and a short one only together with a neighbour.  Long lines and
    windows of ``min_run`` lines with a short one among them are compared.  All
    but the first place of each in (doc_id, position) order are repeats, unless
    they overlap that place.  Neighbouring repeats add up to the whole run.

    Both comparisons are aggregations that combine before they shuffle, so a line
    that all documents have costs no more than others.  ``copy`` tells apart
    different texts under one doc_id.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("copy"), _line_hashes(F.col("text"), min_words).alias("lines"))
    starts = F.when(F.size("lines") >= min_run, F.sequence(F.lit(1), F.size("lines") - (min_run - 1))).otherwise(
        F.array().cast("array<int>"))
    runs = F.filter(F.transform(starts, lambda i: F.slice("lines", i, min_run)),
                    lambda run: F.exists(run, lambda x: ~x["long"]))
    single = F.transform(F.filter("lines", lambda x: x["long"]), lambda x: F.array(x))
    windows = cut_lineage(lines.select("doc_id", "copy", F.explode(F.concat(runs, single)).alias("window")).select(
        "doc_id", "copy", F.col("window.line").alias("lines"), F.xxhash64("window.hash").alias("content")))
    places = windows.select("content", F.xxhash64("doc_id", "copy", "lines").alias("place"))
    shared = places.groupBy("content").agg(F.min("place").alias("a"), F.max("place").alias("b")).where(
        "a != b").select("content")
    place = F.struct("doc_id", "copy", "lines")
    live = windows.join(shared, "content", "left_semi")
    first = live.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "first != last").select("content", "first")
    overlaps = ((F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.copy") == F.col("copy"))
                & (F.array_min("lines") <= F.array_max("first.lines")))
    return (live.join(first, "content").where(~overlaps)
            .select("doc_id", "copy", F.explode("lines").alias("line"))
            .groupBy("doc_id", "copy").agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(docs: DataFrame, min_run: int = MIN_RUN_LINES, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with repeated runs of lines cut out of ``text``, and ``removed_lines`` (their number).

    The first place of a run keeps it.  Every row stays, also if its text becomes
    empty; a null text stays null.  Rows that repeat whole count as one document
    and are treated alike.
    """

    @F.pandas_udf("string")
    def keep(text: pd.Series, lines: pd.Series) -> pd.Series:
        out = []
        for value, drop in zip(text, lines):
            if value is not None and drop is not None:
                gone = set(drop)
                value = "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)
            out.append(value)
        return pd.Series(out, dtype=object)

    repeats = repeated_lines(docs, min_run, min_words).select(
        F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy"), F.col("lines").alias("_lines"))
    joined = docs.drop("removed_lines").join(
        repeats, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_copy")), "left")
    return (joined.withColumn("text", keep("text", "_lines"))
            .withColumn("removed_lines", F.coalesce(F.size("_lines"), F.lit(0))).drop("_doc", "_copy", "_lines"))

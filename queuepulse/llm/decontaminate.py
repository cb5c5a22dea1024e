"""Finding benchmark passages in a corpus by a prefix-filtered join on their rarest shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuepulse.llm.text_arrays import Words, slices
from queuepulse.session import cut_lineage

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
FILTER_BITS = 22  # the broadcast filter has 2**22 one-byte slots, whatever the benchmark's size

_PLACE = "struct<gram:long,pos:int,before:int,words:array<string>>"


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _context(words: Words, text: int, at: int, size: int, window: int) -> dict:
    """A shingle with the words around it that can share a window with it."""
    lo = max(words.first[text], at - (window - size))
    hi = min(words.first[text + 1], at + window)
    return {"pos": int(at - words.first[text]), "before": int(at - lo), "words": words.spell(lo, hi)}


def item_shingles(items: DataFrame, window: int = WINDOW_WORDS,
                  shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Every shingle of every item, with its context; an item of fewer words has shorter shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            words, rows = Words(batch.column(2)), []
            lengths = np.diff(words.first)
            for size in range(1, shingle + 1):
                hashes, at = words.shingles(size)
                texts = np.searchsorted(words.first, at, "right") - 1
                for h, i, t in zip(hashes.view(np.int64), at, texts):
                    if size == min(shingle, lengths[t]):
                        rows.append({"row": batch.column(0)[int(t)].as_py(),
                                     "item_id": batch.column(1)[int(t)].as_py(),
                                     "n_words": int(lengths[t]), "size": size, "gram": int(h),
                                     **_context(words, t, i, size, window)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("row", pa.int64()), ("item_id", pa.string()), ("n_words", pa.int32()),
                ("size", pa.int32()), ("gram", pa.int64()), ("pos", pa.int32()),
                ("before", pa.int32()), ("words", pa.list_(pa.string()))]))

    numbered = items.select(F.monotonically_increasing_id().alias("row"),
                            F.col("item_id").cast("string"), "text")
    return numbered.mapInArrow(
        run,
        "row long, item_id string, n_words int, size int, gram long, pos int, before int, words array<string>")


def _filter(shingles: DataFrame):
    """A broadcast slot table of the shingles' hashes: no misses, few false passes."""
    slots = shingles.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).cast("int").alias("s")).distinct()
    table = np.zeros(1 << FILTER_BITS, bool)
    table[[r.s for r in slots.toLocalIterator()]] = True  # as many slots as the table has, at most
    return shingles.sparkSession.sparkContext.broadcast(table)


def _corpus_counts(docs: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """How often each shingle of the items occurs in all documents (``gram``, ``n``)."""
    wanted = _filter(shingles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            words = Words(batch.column(0))
            hashes = np.concatenate([words.shingles(size)[0] for size in sizes])
            grams, counts = np.unique(hashes[wanted.value[_slot(hashes)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _prefixes(shingles: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The shingles that are the rarest of some window of their item: every window keeps one."""
    length = F.least(F.lit(window), F.col("n_words"))
    inside = (shingles.select("row", "pos", "gram", "n_words", "size").join(counts, "gram", "left")
              .withColumn("window", F.explode(F.sequence(
                  F.greatest(F.lit(0), F.col("pos") - (length - F.col("size"))),
                  F.least(F.col("pos"), F.col("n_words") - length)))))
    rarest = inside.groupBy("row", "window").agg(
        F.min_by("pos", F.struct(F.coalesce("n", F.lit(0)), "gram", "pos")).alias("pos"))
    return shingles.join(rarest.select("row", "pos").distinct(), ["row", "pos"]).select(
        "gram", "size", "item_id", F.col("row").alias("item"), F.col("before").alias("item_before"),
        F.col("words").alias("item_words"), length.alias("length"))


def _candidates(docs: DataFrame, prefixes: DataFrame, sizes: list[int], window: int) -> DataFrame:
    """Every document row with its word count and the places where a prefix shingle may occur."""
    wanted = _filter(prefixes)
    struct = pa.struct([("gram", pa.int64()), ("pos", pa.int32()), ("before", pa.int32()),
                        ("words", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = Words(batch.column(1))
            places: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for size in sizes:
                hashes, at = words.shingles(size)
                found = np.flatnonzero(wanted.value[_slot(hashes)])
                texts = np.searchsorted(words.first, at[found], "right") - 1
                for h, i, t in zip(hashes[found].view(np.int64), at[found], texts):
                    places[t].append({"gram": int(h), **_context(words, t, i, size, window)})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first), pa.int64()), pa.array(places, pa.list_(struct))],
                ["doc_id", "n_words", "places"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_words long, places array<{_PLACE}>")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                            shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: how many of its words lie in passages of benchmark items.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Words are runs of
    letters, digits and non-ASCII characters, with A-Z in lower case.  A window
    is ``window`` consecutive words of an item (the whole item if it is
    shorter); a document word is hit if it lies in an occurrence of a window.

    A window can only occur where its rarest shingle does, so the join runs on
    that one shingle per window, by counts over the whole corpus.  The words
    around both sides are then compared exactly.

    Returns doc_id, n_words, n_hit, ``items`` (sorted distinct item ids as
    strings) and contaminated.  A null or empty text has no words; repeated
    documents each get a row; without items nothing is hit.
    """
    shingles = cut_lineage(item_shingles(items, window, shingle))
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect()) or [shingle]
    prefixes = cut_lineage(_prefixes(shingles, _corpus_counts(docs, shingles, sizes), window))
    rows = cut_lineage(_candidates(docs, prefixes, sizes, window)
                       .withColumn("row", F.monotonically_increasing_id()))
    places = rows.select("row", F.explode("places").alias("place")).select("row", "place.*")
    # Windows that hold the shingle start up to length - size words before it.
    matches = F.expr("""filter(
        sequence(-least(length - size, before, item_before), 0),
        o -> o + length <= least(size(words) - before, size(item_words) - item_before)
             and slice(words, greatest(before + o + 1, 1), length)
                 = slice(item_words, greatest(item_before + o + 1, 1), length))""")
    hits = (places.join(prefixes, "gram").withColumn("starts", matches).where(F.size("starts") > 0)
            .select("row", "item_id", F.sequence(
                F.col("pos") + F.array_min("starts"),
                F.col("pos") + F.array_max("starts") + F.col("length") - 1).alias("hit")))
    found = hits.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    return rows.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))

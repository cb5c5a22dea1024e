"""Mining phrases whose words occur together more often than apart."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.llm.term_runs import group_codes, letters_table, term_runs, word_codes
from queuepulse.llm.text_arrays import Words, slices
from queuepulse.session import cut_lineage
from queuepulse.sources.tables import small_side

LONGEST = 4
MIN_COUNT = 30
TOP_PHRASES = 2_000
SCORE_SCALE = 2_000_000
PART_OF_LONGER = 80  # per cent of a phrase's places that lie in one longer phrase
_BREAKS = b".,;:!?\n\v\f\r"
_LETTERS = letters_table(b" \t" + _BREAKS)
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(_BREAKS, np.uint8))

SHARED_WORDS = 2_000_000  # frequent words that tasks get as a table (16 MB), at most
HOT_SHARE = 1_000  # a word with a larger part of all words than one in so many is a hot one
SALTS = 64
_BLOCK_ROWS = 1 << 19
_BLOCK_BYTES = 24 << 20
_COLUMNS = ["w1", "w2", "w3", "w4"]


def _pieces(column: pa.Array) -> np.ndarray:
    """For every byte of the texts, how many breaks lie before it."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.cumsum(_IS_BREAK[np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]], dtype=np.int32)


def _add_up(windows: list[np.ndarray]) -> pa.RecordBatch:
    """Equal windows of a block as one row with their number, in order."""
    columns = [np.concatenate(part) for part in zip(*windows)]
    order = np.lexsort(columns[::-1])
    columns = [column[order] for column in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    first = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays(
        [pa.array(column[first]) for column in columns] + [pa.array(np.diff(np.append(first, len(order))))], [*_COLUMNS, "salt", "n"])


def longest_windows(docs: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """``w1`` to ``w4``, ``salt`` and ``n``: the windows of four words and how often each occurs.

    A window starts at every word that another one follows, and is padded with
    zeros behind the end of its piece.  Words that are too rare for a phrase end a
    window too.  Words are numbers: places in a table of frequent words, or their
    hashes where that table would be too large to hand to every task.  ``salt``
    spreads the windows of two hot words by the third.
    """
    known = None
    if words.limit(SHARED_WORDS + 1).count() <= SHARED_WORDS:
        known = words.select("code").toArrow().column(0).to_numpy().view(np.uint64)
        known = np.sort(known)
    hot = words.where(F.col("count") * HOT_SHARE > total).select("code").toArrow().column(0).to_numpy().view(np.uint64)
    hot = np.sort(hot) if known is None else np.searchsorted(known, np.sort(hot)) + 1
    shared = docs.sparkSession.sparkContext.broadcast((known, hot.astype(np.uint64).view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hot = shared.value
        block, rows = [], 0
        for batch in slices(batches, 1):
            found = Words(batch.column(1), _LETTERS)
            if len(found.start) < 2:
                continue
            code = word_codes(found, group_codes([batch.column(0)]))
            if known is not None:
                at = np.searchsorted(known, code)
                code = np.where(np.append(known, np.uint64(0))[at] == code, at + 1, 0).astype(np.uint64)
            code = np.append(code.view(np.int64), np.zeros(LONGEST, np.int64))
            piece = _pieces(batch.column(1))[found.start] + np.repeat(np.arange(batch.num_rows), np.diff(found.first))
            piece = np.append(piece, np.full(LONGEST, -1))
            at = np.flatnonzero((code[:-LONGEST] != 0) & (code[1:1 - LONGEST] != 0) & (piece[:-LONGEST] == piece[1:1 - LONGEST]))
            window = [code[at], code[at + 1]]
            for step in range(2, LONGEST):
                window.append(np.where((piece[at] == piece[at + step]) & (window[-1] != 0), code[at + step], 0))
            both = np.isin(window[0], hot) & np.isin(window[1], hot)
            window.append(np.where(both, 1 + window[2] % SALTS, 0))
            block.append(window)
            rows += len(at)
            if rows >= _BLOCK_ROWS:
                yield _add_up(block)
                block, rows = [], 0
        if rows:
            yield _add_up(block)

    return docs.select("lang", "text").mapInArrow(run, "w1 long, w2 long, w3 long, w4 long, salt long, n long")


def _numbered(words: DataFrame) -> DataFrame:
    """``words`` with the number (``w``) that windows use for them."""
    if words.limit(SHARED_WORDS + 1).count() > SHARED_WORDS:
        return words.withColumn("w", F.col("code"))
    codes = words.select("code").toArrow().column(0).to_numpy()
    codes = codes[np.argsort(codes.view(np.uint64))]
    numbers = words.sparkSession.createDataFrame(pa.table({"code": codes, "w": np.arange(1, len(codes) + 1)}))
    return words.join(numbers, "code")


def phrase_counts(windows: DataFrame, min_count: int) -> DataFrame:
    """``words`` and ``count`` of all phrases of two or more words with ``min_count`` occurrences.

    Windows that begin alike meet in one task.  Those of a rare pair go, and those
    of a rare triple lose its end, so that few rows are left for the ROLLUP, which
    sums the longest windows to successively shorter beginnings.
    """
    near = windows.repartition("w1", "w2", "salt").sortWithinPartitions("w1", "w2", "salt", "w3")
    pair, triple = Window.partitionBy("w1", "w2", "salt"), Window.partitionBy("w1", "w2", "salt", "w3")
    often = near.withColumn("pair", F.sum("n").over(pair)).where((F.col("pair") >= min_count) | (F.col("salt") > 0))
    often = often.withColumn("triple", F.sum("n").over(triple)).select(
        "w1", "w2", "n", *[F.when(F.col("triple") >= min_count, F.col(w)).otherwise(0).alias(w) for w in ("w3", "w4")])
    sums = often.rollup(*_COLUMNS).agg(F.sum("n").alias("count"), F.grouping_id().alias("level")).where(
        F.col("count") >= min_count)
    size = F.when(F.col("level") == 0, 4).when(F.col("level") == 1, 3).when(F.col("level") == 3, 2)
    phrases = sums.select(F.slice(F.array(*_COLUMNS), 1, size).alias("words"), "count").where(size.isNotNull())
    return phrases.where(~F.array_contains("words", F.lit(0).cast("long")))


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Each phrase with the cut at which its parts belong together least."""
    size = F.size("words")
    cuts = phrases.select("words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", 1, F.col("k")).alias("left"),
                       F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select(F.col("words").alias(side), F.col("count").alias(name)), side)
    score = F.call_function("div", F.col("a").cast("decimal(20,0)") * F.lit(Decimal(SCORE_SCALE)),
                            (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    return cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "words", "a", "cut.l", "cut.r", "cut.score")


def _free_standing(phrases: DataFrame) -> DataFrame:
    """Phrases that do not mostly occur inside one longer phrase."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, n))))
    longer = phrases.where(size > 2).select(F.explode(inner).alias("words"), "count").groupBy("words").agg(
        F.max("count").alias("longer"))
    return phrases.join(longer, "words", "left").where(
        F.coalesce(100 * F.col("longer") < PART_OF_LONGER * F.col("count"), F.lit(True))).drop("longer")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of two to four words per ``lang``, by how much their parts keep together.

    A phrase lies inside a piece of text between two marks or line ends and has
    ``min_count`` or more places (``a``).  Its score compares them with those of
    the two parts (``l``, ``r``) at its weakest cut.  Phrases that mostly occur in
    one longer phrase are left out.  ``n`` is the number of words of the language.

    A null language is ``und``, a null text has no words, and repeated rows count
    as often as they occur.  Ties in score rank by places, then phrase.  Words are
    compared by 64-bit hashes of word and language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = cut_lineage(term_runs(docs, ["lang"], _LETTERS, _BLOCK_BYTES).groupBy("lang", "term", "code").agg(F.sum("count").alias("count")))
    totals = cut_lineage(counts.groupBy("lang").agg(F.sum("count").alias("n")))
    words = cut_lineage(_numbered(counts.where(F.col("count") >= min_count)))
    total = totals.agg(F.sum("n")).first()[0] or 0
    phrases = cut_lineage(phrase_counts(longest_windows(docs, words, total), min_count))
    parts = phrases.unionByName(words.select(F.array("w").alias("words"), "count"))
    scored = _scored(_free_standing(phrases), parts)
    spelled = scored.select("*", F.posexplode("words").alias("place", "w")).join(words.select("w", "lang", "term"), "w")
    spelled = spelled.groupBy("words", "a", "l", "r", "score", "lang").agg(
        F.array_sort(F.collect_list(F.struct("place", "term"))).alias("terms"))
    phrase = F.array_join(F.col("terms.term"), " ")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(small_side(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""Rejecting texts that a tokenizer's vocabulary splits unlike other texts of their language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuepulse.llm.term_runs import letters_table, spell_words
from queuepulse.llm.text_arrays import Words, mix, slices
from queuepulse.session import cut_lineage
from queuepulse.sources.tables import small_side

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED = 30  # per cent of a text's words
MEASURES = ["token_chars", "byte_share", "entropy"]
BAND_WIDTH = 2.0  # how many interquartile ranges a band reaches beyond the quartiles
BAND_DOCS = 100  # documents that a band of their own needs
_LETTERS = letters_table(SPACES.encode(), lower=False)
_KEPT_WORDS = 1_000_000


class Vocabulary:
    """Token ids of words, each word tokenized once."""

    def __init__(self, model: bytes):
        """``model`` is the content of a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.size)])
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids per word."""
        if len(self.places) > _KEPT_WORDS:
            self._forget()
        word, codes = pd.factorize(words.hashes)
        first = np.empty(len(codes), np.int64)
        first[word[::-1]] = np.arange(len(word))[::-1]
        codes = codes.tolist()
        new = [i for i, code in enumerate(codes) if code not in self.places]
        if new:
            found = self.model.encode(spell_words(words, first[new]).to_pylist(), num_threads=1)
            for i in new:
                self.places[codes[i]] = len(self.places)
            self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found))])
            self.ids = np.concatenate([self.ids, *(np.array(ids, np.int64) for ids in found)])
        place = np.fromiter(map(self.places.__getitem__, codes), np.int64, len(codes))[word]
        sizes = self.sizes[place]
        starts = (np.cumsum(self.sizes) - self.sizes)[place]
        return self.ids[np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)], sizes


def _repeated_words(words: Words, doc: np.ndarray, docs: int) -> np.ndarray:
    """Per text, the words inside windows that it has more than once."""
    runs, at = words.shingles(REPEAT_WINDOW)
    run, codes = pd.factorize(mix(runs ^ mix(doc[at].astype(np.uint64))))
    twice = at[np.bincount(run, minlength=len(codes))[run] > 1]
    edges = np.zeros(len(doc) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + REPEAT_WINDOW, -1)
    return np.bincount(doc[np.cumsum(edges[:-1]) > 0], minlength=docs)


def _token_measures(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    docs = batch.num_rows
    words = Words(batch.column(0), _LETTERS)
    doc = np.repeat(np.arange(docs), np.diff(words.first))
    ids, sizes = vocabulary.encode(words)
    owner = np.repeat(doc, sizes)
    tokens = np.bincount(owner, minlength=docs)
    pair, codes = pd.factorize(owner * vocabulary.size + ids)
    times = np.bincount(pair, minlength=len(codes))
    some = np.maximum(tokens, 1)
    spread = np.bincount(codes // vocabulary.size, times * np.log2(np.maximum(times, 1)), minlength=docs)
    return {"n_words": np.diff(words.first), "n_repeat_words": _repeated_words(words, doc, docs), "n_tokens": tokens,
            "byte_share": np.bincount(owner, vocabulary.is_byte[ids], minlength=docs) / some,
            "entropy": np.log2(some) - spread / some}


def measure_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``lang``, counts of a text's words, symbols and repeats, and how the vocabulary splits it.

    ``token_chars`` is the number of characters per token, ``byte_share`` the share
    of tokens for single bytes of characters that the vocabulary lacks, and
    ``entropy`` that of a text's tokens in bits.  Words are tokenized one by one,
    as behind a space.  A null text has no words, symbols or lines.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # half a megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.value)
        for batch in slices(batches, 0):
            found = _token_measures(batch, vocabulary)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(found[name]) for name in found)], [*batch.schema.names[1:], *found])

    text = F.coalesce("text", F.lit(""))
    without = lambda value, letters: F.translate(value, letters, "")
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, SPACES) != "")
    counted = docs.select(
        "text", "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.length(without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))
    kept = ", ".join(f"{name} {kind}" for name, kind in counted.dtypes[1:])
    found = counted.mapInArrow(run, kept + ", n_words long, n_repeat_words long, n_tokens long, byte_share double, entropy double")
    return found.withColumn("token_chars", F.col("word_chars") / F.greatest("n_tokens", F.lit(1)))


def _bands(measured: DataFrame, keys: list[str]) -> DataFrame:
    """The quartiles of every measure per group with enough documents.

    Measures are rounded, so a group's quartiles come from a bounded number of
    values, counted before the shuffle.
    """
    quartiles = [F.percentile(F.round(m, 3), F.array(F.lit(0.25), F.lit(0.75))).alias(m) for m in MEASURES]
    groups = measured.groupBy(*keys).agg(F.count(F.lit(1)).alias("docs"), *quartiles)
    return groups.where(F.col("docs") >= BAND_DOCS).select(*keys, F.struct(*MEASURES).alias("_".join(["by", *keys])))


def _inside(measure: str, band: Column) -> Column:
    low, high = band[measure][0], band[measure][1]
    reach = BAND_WIDTH * (high - low) + 0.001  # rounding moves no document out
    return F.col(measure).between(low - reach, high + reach)


def rate_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """The measures of every text, ``base_failed`` and ``kept``: whether it reads like text of its language.

    A text fails with fewer than 20 words or with more than 30 % of them in
    repeated windows.  Of the others, those outside the band of any token measure
    are rejected.  A band reaches two interquartile ranges beyond the quartiles of
    the texts of one language and size class, as entropy grows with length; too
    few of these take the band of all languages, and if that is missing too, texts
    are kept.  Bands come from all texts that did not fail.

    Every row counts and is judged by itself, repeated ones too.  A null language
    is one of its own.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = cut_lineage(measure_texts(docs, model_file).withColumn("base_failed", failed).withColumn(
        "size", F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))))
    passed = measured.where(~F.col("base_failed"))
    rated = measured
    for keys in (["lang", "size"], ["size"]):
        rated = rated.join(small_side(cut_lineage(_bands(passed, keys))), keys, "left")
    band = F.coalesce("by_lang_size", "by_size")
    fits = F.lit(True)
    for measure in MEASURES:
        fits = fits & _inside(measure, band)
    return rated.withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(True))).drop("by_lang_size", "by_size", "size")

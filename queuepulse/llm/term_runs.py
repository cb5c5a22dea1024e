"""Counting the terms of a corpus: every task indexes its documents in memory and passes on sorted runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuepulse.llm.text_arrays import Words, mix, slices

BLOCK_BYTES = 64 << 20
# Stands for a zero byte inside a word, as zero parts words; no UTF-8 text has this byte.
_ZERO = 0xFF


def letters_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """A table for :class:`Words`: all bytes but ``separators`` make words, A-Z become a-z if asked for."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = _ZERO
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


def spell_words(words: Words, at: np.ndarray) -> pa.Array:
    """The words with the numbers ``at`` as strings."""
    sizes = words.end[at] - words.start[at]
    ends = np.cumsum(sizes)
    data = words.text[np.arange(sizes.sum()) + np.repeat(words.start[at] - (ends - sizes), sizes)]
    data[data == _ZERO] = 0
    return pa.Array.from_buffers(pa.string(), len(at), [
        None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)])


def group_codes(columns: list[pa.Array]) -> np.ndarray:
    """A 64-bit hash of every row's key strings."""
    codes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys = column.dictionary_encode()
        own = np.array([xxhash.xxh64_intdigest(key) for key in keys.dictionary.to_pylist()], np.uint64)
        codes = mix(codes + own[keys.indices.to_numpy()])
    return codes


def word_codes(words: Words, groups: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word together with its document's group."""
    return mix(words.hashes ^ np.repeat(groups, np.diff(words.first)))


def _count(batch: pa.RecordBatch, keys: list[str], table: np.ndarray) -> pa.Table:
    words = Words(batch.column(len(keys)), table)
    doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    term, codes = pd.factorize(word_codes(words, group_codes(batch.columns[:len(keys)])))
    first = np.empty(len(codes), np.int64)
    first[term[::-1]] = np.arange(len(term))[::-1]
    held = pd.unique(doc * len(codes) + term)
    owners = pa.array(doc[first])
    return pa.table({
        **{key: batch.column(i).take(owners) for i, key in enumerate(keys)},
        "term": spell_words(words, first), "code": codes.view(np.int64),
        "count": np.bincount(term, minlength=len(codes)),
        "docs": np.bincount(held % max(len(codes), 1), minlength=len(codes))})


def _merge(block: list[pa.Table], keys: list[str]) -> pa.Table:
    names = [*keys, "term", "code"]
    merged = pa.concat_tables(block).group_by(names, use_threads=False).aggregate([("count", "sum"), ("docs", "sum")])
    return merged.rename_columns([*names, "count", "docs"])


def term_runs(docs: DataFrame, keys: list[str], table: np.ndarray, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``keys``, ``term``, ``code``, ``count`` and ``docs`` (documents with the term), in runs sorted by term.

    ``keys`` are string columns without nulls; ``table`` says which bytes make
    words (see :func:`letters_table`).  A task reads its documents once and adds
    up their terms in a block.  When the distinct terms of a block take
    ``block_bytes``, they leave as a run and a new block begins, so memory stays
    bounded and a term comes back once per run at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = [(name, "ascending") for name in (keys[0], "term")]
        block, size = [], 0
        for batch in slices(batches, len(keys)):
            block.append(_count(batch, keys, table))
            size += block[-1].nbytes
            if size > block_bytes:
                block = [_merge(block, keys)]
                size = block[0].nbytes
                if size > block_bytes // 2:
                    yield from block[0].sort_by(order).to_batches()
                    block, size = [], 0
        if block:
            yield from _merge(block, keys).sort_by(order).to_batches()

    schema = "".join(f"{key} string, " for key in keys) + "term string, code long, count long, docs long"
    return docs.select(*keys, "text").mapInArrow(run, schema)


def _close(rows: pa.Table) -> pa.Table:
    """Rows of one term and source added up."""
    names = ["lang", "term", "source"]
    return rows.group_by(names, use_threads=False).aggregate([("count", "sum"), ("docs", "sum")]).rename_columns(
        [*names, "count", "docs"])


def merge_runs(runs: DataFrame, min_docs: int) -> DataFrame:
    """One row per ``lang`` and ``term`` in ``min_docs`` or more documents, with its ``source`` and ``count`` lists.

    Runs are dealt to shards by a hash of the term and merged by Spark's external
    sort.  A shard is then read as a stream that holds one term at a time.  A
    term has one row per run and source at most, so no shard is much larger than
    others however common a term is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            terms = _close(rows).group_by(["lang", "term"], use_threads=False).aggregate(
                [("docs", "sum"), ("source", "list"), ("count", "list")])
            kept = terms.filter(pc.greater_equal(terms["docs_sum"], min_docs))
            yield from kept.select(["lang", "term", "source_list", "count_list"]).rename_columns(
                ["lang", "term", "source", "count"]).combine_chunks().to_batches()

        last = None  # the rows of the term that the next batch may go on with
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([last, rows]) if last is not None else rows
            same = pc.and_(*(pc.equal(rows[name], rows[name][-1]) for name in ("lang", "term")))
            last = _close(rows.filter(same))
            yield from finish(rows.filter(pc.invert(same)))
        if last is not None:
            yield from finish(last)

    shards = runs.select("lang", "term", "source", "count", "docs").repartition("lang", "term")
    return shards.sortWithinPartitions("lang", "term").mapInArrow(
        run, "lang string, term string, source array<string>, count array<long>")

"""Token ids of a corpus in compact files: Simple-8b words in Parquet rows.

A file row is one document: ``place`` (orders the documents over all files),
``doc_id``, ``n_ids``, ``blocks`` (the first word of every block of
:data:`BLOCK_IDS` ids, for reading from the middle) and ``words``, a run of
little-endian 64-bit words.  The top four bits of a word select how many ids it
holds in its other 60 bits.  An id of more than 60 bits is led by an escape word
with its upper bits.  No word reaches from one block into the next, so words can
be decoded together, whichever documents they come from.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 4096
END_ID = 0
ESCAPE = 0
_TEXTS_AT_ONCE = 1_000
# Ids per word by selector; each id has 60 // count bits.
COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0])
BITS = np.array([0, *(60 // n for n in COUNTS[1:15]), 0])
_PAYLOAD = np.uint64((1 << 60) - 1)
# Pieces of text whose ids a worker keeps, and ids kept for them: both bound its memory.
_KEPT_PIECES, _KEPT_IDS = 400_000, 3_000_000
# A space that a word follows always opens a new piece, so the ids before and after it are independent.
_OPENING_SPACE, _OTHER_SPACE = re.compile(r" (?=\S)"), re.compile(r" (?:\s|\Z)")
# Letters, the marks after them and a line break are a piece each for the tokenizer; an apostrophe may belong to either.
_WORDS_AND_MARKS = re.compile(r"(L+)(M*)(?:(\n)(L+)(M*))?".replace("L", "[A-Za-zÀ-ÖØ-öø-ÿ]").replace("M", r"[!-&(-/:-@\[-`{-~]"))


def _reach(ids: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For every position, how many ids from there on one word can hold (at most ``room``)."""
    n, best = len(ids), np.ones(len(ids), np.int8)
    widest = np.frexp(ids.astype(np.float64))[1].astype(np.int8)  # of the ids that a word would hold
    width = widest.copy()
    room = np.minimum(room, COUNTS.max()).astype(np.int8)
    seen = 1
    for count in COUNTS[2:15].tolist():
        for ahead in range(seen, min(count, n)):
            np.maximum(widest[:n - ahead], width[ahead:], out=widest[:n - ahead])
        seen = count
        fits = (widest <= 60 // count) & (room >= count)
        if not fits.any():
            break
        best[fits] = count
    return best


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of several documents' ids, and for each word the position of its first id."""
    if not len(ids):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    ids = ids.astype(np.uint64)
    ends = np.cumsum(lengths)
    position = np.arange(len(ids)) - np.repeat(ends - lengths, lengths)
    room = np.minimum(np.repeat(lengths, lengths) - position, BLOCK_IDS - position % BLOCK_IDS)
    reach, at, i = _reach(ids, room).tolist(), [], 0
    while i < len(reach):
        at.append(i)
        i += reach[i]
    first = np.array(at, np.int64)
    count = np.diff(np.append(first, len(ids)))
    selector = np.searchsorted(COUNTS[1:15], count) + 1
    bits = BITS[selector].astype(np.uint64)
    words = selector.astype(np.uint64) << np.uint64(60)
    for k in range(count.max()):
        full = np.flatnonzero(count > k)
        words[full] |= (ids[first[full] + k] & _PAYLOAD) << (bits[full] * np.uint64(k))
    large = np.flatnonzero((count == 1) & (ids[first] > _PAYLOAD))
    return np.insert(words, large, ids[first[large]] >> np.uint64(60)), np.insert(first, large, first[large])


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of any run of whole documents' or blocks' words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count, bits = COUNTS[selector], BITS[selector].astype(np.uint64)
    first = np.cumsum(count) - count
    ids = np.zeros(count.sum(), np.uint64)
    for k in range(count.max(initial=0)):
        full = np.flatnonzero(count > k)
        ids[first[full] + k] = (words[full] >> (bits[full] * np.uint64(k))) & (
            (np.uint64(1) << bits[full]) - np.uint64(1))
    escapes = np.flatnonzero(selector == ESCAPE)
    ids[first[escapes]] |= (words[escapes] & _PAYLOAD) << np.uint64(60)
    return ids


class _Pieces(dict):
    """Numbers the pieces of text in the order in which they are first asked for."""

    def __missing__(self, piece: str | None) -> int:
        self[piece] = number = len(self)
        return number


class _ModelIds(dict):
    """Ids of single pieces as 32-bit integers in bytes, each looked up in a byte-level vocabulary once."""

    def __init__(self, tokenizer):
        super().__init__({"": b"", None: b""})
        self.model = tokenizer.model
        spell = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in (10, 32, *range(0xC0, 0x100))}

    def __missing__(self, piece: str) -> bytes:
        spelled = piece.translate(self.spelling)
        self[piece] = ids = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        return ids


class TextEncoder:
    """Ids of whole texts; pieces that recur are tokenized once.

    Texts are cut where a byte-level tokenizer cuts them anyway; any other
    tokenizer gets them whole.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        """``definition`` is the text of a tokenizer file."""
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        cuts = self.tokenizer.pre_tokenizer
        self.byte_level = (self.tokenizer.normalizer is None and isinstance(cuts, pre_tokenizers.ByteLevel)
                           and cuts.use_regex and not cuts.add_prefix_space)
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.pieces = _Pieces({None: 0})  # None ends a document
        self.words = _ModelIds(self.tokenizer) if self.byte_level else None
        self.ids, self.sizes = np.array([self.end_id], np.uint32), np.array([1])

    def _learn(self) -> None:
        ids, others, words = [], {}, self.words
        for piece in islice(self.pieces, len(self.sizes), None):
            known = _WORDS_AND_MARKS.fullmatch(piece) if self.byte_level else None
            if known:
                word, marks, line, next_word, next_marks = known.groups()
                found = words[" " + word] + words[marks]
                ids.append(found + words[line] + words[next_word] + words[next_marks] if line else found)
            else:  # the first piece of a text is marked; all others follow a space
                others[len(ids)] = piece[1:] if piece[:1] == "\0" else " " + piece
                ids.append(None)
        for at, found in zip(others, self.tokenizer.encode_batch_fast(list(others.values()), add_special_tokens=False)):
            ids[at] = array("I", found.ids).tobytes()
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, ids), np.int64, len(ids)) // 4])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id, and the number of ids per text."""
        parts, counts = [], []
        for text in texts:
            text = text or ""
            if "\0" in text or not self.byte_level:
                own = [text]
            else:
                own = _OPENING_SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
            own[0] = "\0" + own[0]
            own.append(None)
            parts += own
            counts.append(len(own))
        numbers = np.fromiter(map(self.pieces.__getitem__, parts), np.int64, len(parts))
        if len(self.pieces) > len(self.sizes):
            self._learn()
        sizes = self.sizes[numbers]
        first = (np.cumsum(self.sizes) - self.sizes)[numbers]
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)]
        lengths = np.add.reduceat(sizes, np.cumsum(counts) - counts)
        if len(self.pieces) > _KEPT_PIECES or len(self.ids) > _KEPT_IDS:
            self._forget()
        return ids, lengths


def _rows(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    words, first = pack(ids, lengths)
    starts = np.cumsum(lengths) - lengths
    own = np.append(np.searchsorted(first, starts), len(words))
    per_doc = -(-lengths // BLOCK_IDS)
    block = np.arange(per_doc.sum()) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    at = np.searchsorted(first, np.repeat(starts, per_doc) + block * BLOCK_IDS) - np.repeat(own[:-1], per_doc)
    return pa.RecordBatch.from_arrays([
        doc_ids, pa.array(lengths, pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_doc)), pa.int32()), pa.array(at, pa.int32())),
        pa.Array.from_buffers(pa.binary(), len(lengths), [
            None, pa.py_buffer((own * 8).astype(np.int32)), pa.py_buffer(words.astype("<u8"))])],
        ["doc_id", "n_ids", "blocks", "words"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` (doc_id, text) and write their ids to a new folder, in ascending doc_id order.

    Every text is encoded whole and followed by ``end_id``; a null or empty one has
    the end id alone.  Files cover ranges of doc_id, so the order needs one shuffle
    of the texts and no task holds more than its range.  Rows with one doc_id are
    ordered by text.  Only the driver reads the tokenizer file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})  # a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps its copy of a broadcast value, so its next tasks find the encoder and what it learned.
        own = shared.value
        encoder = own.get("encoder")
        if encoder is None:
            encoder = own["encoder"] = TextEncoder(own["definition"], end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                yield _rows(part.column(0), *encoder.encode(part.column(1).to_pylist()))

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "doc_id long, n_ids long, blocks array<int>, words binary")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``place``, ``doc_id``, ``start`` (ids of all documents before it) and ``n_ids`` per document.

    Sums run inside each written partition; one number per partition adds up across.
    """
    rows = spark.read.parquet(path).select("place", "doc_id", "n_ids", F.shiftright("place", 33).alias("part"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("ids")).select("part", F.coalesce(
        F.sum("ids").over(before(Window.orderBy("part"))), F.lit(0)).alias("earlier"))
    own = F.coalesce(F.sum("n_ids").over(before(Window.partitionBy("part").orderBy("place"))), F.lit(0))
    return rows.withColumn("own", own).join(parts, "part").select(
        "place", "doc_id", (F.col("earlier") + F.col("own")).alias("start"), "n_ids")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``place``, ``doc_id`` and ``ids`` (array) of every document in the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.append(0, np.cumsum(batch.column("n_ids").to_numpy()))
            ids = unpack(_stored_words(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int64)))],
                ["place", "doc_id", "ids"])

    return spark.read.parquet(path).select("place", "doc_id", "n_ids", "words").mapInArrow(
        run, "place long, doc_id long, ids array<long>")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``place`` and ``ids_crc32``: the checksum of a document's ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = 4 * np.cumsum(batch.column("n_ids").to_numpy())
            data = memoryview(unpack(_stored_words(batch)).astype("<u4").tobytes())
            sums = [zlib.crc32(data[a:b]) for a, b in zip(np.append(0, ends), ends)]
            yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(sums, pa.int64())],
                                             ["place", "ids_crc32"])

    return spark.read.parquet(path).select("place", "n_ids", "words").mapInArrow(
        run, "place long, ids_crc32 long")


def _stored_words(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("words")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]].copy().view("<u8")

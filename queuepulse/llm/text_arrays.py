"""Words of Arrow text columns as flat NumPy arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_table(word_bytes: bytes) -> np.ndarray:
    """A 256-entry table: A-Z become a-z, bytes outside ``word_bytes`` become 0 (a separator)."""
    table = np.zeros(256, np.uint8)
    kept = np.frombuffer(word_bytes, np.uint8)
    table[kept] = np.frombuffer(word_bytes.lower(), np.uint8)
    return table


_SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in parts with a few megabytes of column ``text`` or a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


# Digits, letters and every byte of a non-ASCII character.
LETTERS_AND_DIGITS = byte_table(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal inputs stay equal and near ones part."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of a column of texts.

    ``first[d]:first[d + 1]`` are the words of text ``d``; ``start`` and ``end``
    bound each word in ``text`` (normalised bytes), ``hashes`` holds a 64-bit
    hash of each word.  A null text has no words.
    """

    def __init__(self, column: pa.Array, table: np.ndarray = LETTERS_AND_DIGITS):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        self.text = np.concatenate([table[raw], np.zeros(8, np.uint8)])
        inside = self.text != 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = bounds[1:-1]  # a word never runs from one text into the next
        opens[edges] |= inside[edges]
        inner = edges[edges > 0] - 1
        closes[inner] |= inside[inner]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        lanes = np.ndarray((len(self.text) - 7,), "<u8", self.text, strides=(1,))
        masks = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
        left = self.end - self.start
        out = left.astype(np.uint64) * _MULTIPLIER
        at, live = self.start, None
        while len(at):
            lane = lanes[at] & masks[np.minimum(left, 8)]
            if live is None:
                out = (out ^ lane) * _MULTIPLIER
                out ^= out >> np.uint64(29)
                live = np.flatnonzero(left > 8)
                at, left = at[live] + 8, left[live] - 8
            else:
                part = (out[live] ^ lane) * _MULTIPLIER
                out[live] = part ^ (part >> np.uint64(29))
                more = left > 8
                live, at, left = live[more], at[more] + 8, left[more] - 8
        return mix(out)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words inside one text, and the first word of each run."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(n - size + 1, np.uint64)
        for i in range(size):
            total = total * _MULTIPLIER + self.hashes[i:n - size + 1 + i]
        crosses = np.zeros(n + 1, bool)
        for i in range(1, size):
            over = self.first[1:] - i
            crosses[over[over >= 0]] = True
        at = np.flatnonzero(~crosses[:n - size + 1])
        return mix(total[at] + np.uint64(size)), at

    def spell(self, lo: int, hi: int) -> list[str]:
        """The normalised words ``lo`` to ``hi`` - 1."""
        return [self.text[a:b].tobytes().decode("utf-8", "replace")
                for a, b in zip(self.start[lo:hi], self.end[lo:hi])]

"""Near-duplicate documents by SimHash fingerprints, compared around the points of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuepulse.llm.components import connected_components
from queuepulse.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CODE_BITS = 63  # a Hamming code of this length: every point lies within one bit of a code word
CODE_RADIUS = 1
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits over the hashes of a text's word shingles (zero without words)."""
    words = (text or "").encode().lower().split()  # both touch ASCII letters and white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i:i + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def _flips_by_syndrome(radius: int) -> list[tuple[int, list[int]]]:
    """For each syndrome, the bit patterns of weight up to ``radius`` that lead to a code word.

    Bit p (from 0) carries the syndrome p + 1, and a pattern's syndrome is the
    exclusive or over its bits, so a point plus any pattern of its own syndrome
    is a code word.
    """
    flips: dict[int, list[int]] = {s: [] for s in range(CODE_BITS + 1)}
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            syndrome = mask = 0
            for bit in bits:
                syndrome ^= bit + 1
                mask |= 1 << bit
            flips[syndrome].append(mask)
    return list(flips.items())


def _at_anchors(prints: DataFrame, max_distance: int) -> DataFrame:
    """Copy each fingerprint to every anchor it may share with another one in reach.

    Two points within ``max_distance`` have a midpoint within half of that of
    both, and an anchor lies within the code's radius of the midpoint.  Copying
    both sides to all anchors within radius plus half the distance therefore
    brings every pair together, with 32 copies for a distance of 2.
    """
    radius = CODE_RADIUS + (max_distance + 1) // 2
    flips = F.broadcast(prints.sparkSession.createDataFrame(  # 64 rows
        _flips_by_syndrome(radius), "syndrome int, flips array<long>"))
    syndrome = F.lit(0)
    for k in range(6):
        members = sum(1 << p for p in range(CODE_BITS) if (p + 1) >> k & 1)
        odd = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(members))) % 2
        syndrome = syndrome + odd * (1 << k)
    return (prints.withColumn("syndrome", syndrome.cast("int")).join(flips, "syndrome")
            .select("node", "fingerprint", F.explode("flips").alias("flip"))
            .select(F.col("fingerprint").bitwiseAND(F.lit((1 << CODE_BITS) - 1))
                    .bitwiseXOR(F.col("flip")).alias("anchor"), "node", "fingerprint"))


def _roots(nodes: np.ndarray, prints: np.ndarray, max_distance: int) -> list[dict]:
    """Links from each member of an anchor to the smallest node it reaches among the members."""
    order = np.argsort(nodes)
    nodes, prints = nodes[order], prints[order]
    near = np.stack([np.bitwise_count((prints ^ p).view(np.uint64)) <= max_distance for p in prints])
    label = np.arange(len(nodes))
    while True:
        lower = np.where(near, label, len(nodes)).min(axis=1)
        if (lower == label).all():
            return [{"a": int(a), "b": int(b)} for a, b in zip(nodes, nodes[label]) if a != b]
        label = lower


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Fingerprints that differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links.  Copies meet in
    one aggregate first, so only distinct fingerprints are compared.  An anchor
    has few points within reach, so its group is bounded however many documents
    there are.  A null, empty or blank text has fingerprint zero and is linked
    like any other; an empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                           .where("node is not null"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def compare(nodes: pd.Series, prints: pd.Series) -> pd.Series:
        return pd.Series([_roots(n, p, max_distance) for n, p in zip(nodes, prints)])

    links = (_at_anchors(distinct, max_distance).groupBy("anchor")
             .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("prints"))
             .where(F.size("nodes") > 1)
             .select(F.explode(compare("nodes", "prints")).alias("link")).select("link.*"))
    classes = distinct.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")

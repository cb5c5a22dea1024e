"""Exact top-k inner-product search, with candidates ruled out through a table of pivot distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.session import cut_lineage

PIVOTS = 16
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
_QUERIES_AT_ONCE = 64
_SLICE = 1_024
_ROUNDING = 1e-6  # of the largest norm: more than single precision takes from a distance

_RESULT = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table.column(column).combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _best(queries: int, found: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int):
    """The k highest scores of each query, ties to the smaller id, and the score to beat."""
    order = np.lexsort((ids, -scores, found))
    found, scores, ids = found[order], scores[order], ids[order]
    rank = np.arange(len(found)) - np.searchsorted(found, found)
    bar = np.full(queries, np.iinfo(np.int64).min)
    last = rank == k - 1
    bar[found[last]] = scores[last]
    kept = rank < k
    return found[kept], scores[kept], ids[kept], bar


def _pivot_table(batches: Iterator[pa.RecordBatch], pivots: list[list[int]],
                 largest: float) -> Iterator[pa.RecordBatch]:
    """Add each vector's distances to the pivots, as a candidate and, if it is one, as a query.

    The pivots are candidates themselves.  For vectors of another length they are
    cut or filled with zeros: any point can serve as a pivot.
    """
    for batch in batches:
        for length in np.unique(batch.column("length").to_numpy()):
            part = batch.filter(pc.equal(batch.column("length"), int(length)))
            points = part.column("vector").flatten().to_numpy().reshape(-1, length).astype(np.float64)
            lift = np.sqrt(np.maximum(largest - (points ** 2).sum(axis=1), 0))
            table, query = np.empty((len(points), len(pivots))), np.empty((len(points), len(pivots)))
            for i, pivot in enumerate(pivots):
                at = np.zeros(length)
                at[:min(length, len(pivot))] = pivot[:length]
                top = np.sqrt(max(largest - (at ** 2).sum(), 0))
                flat = ((points - at) ** 2).sum(axis=1)
                table[:, i] = np.sqrt(flat + (lift - top) ** 2)
                query[:, i] = np.sqrt(flat + top ** 2)
            asks = part.column("is_query").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("length"), part.column("vector"), pa.array(list(table)),
                 pa.array([q if ask else None for q, ask in zip(query, asks)], pa.list_(pa.float64()))],
                ["vec_id", "length", "vector", "pivots", "query_pivots"])


def search_block(candidates: pa.Table, queries: pa.Table, k: int, largest: float) -> pa.Table:
    """The ``k`` best candidates of every query, from one block of each.

    Both tables hold vec_id, vector (integers) and pivots (distances to the same
    pivots).  With one more coordinate that gives all candidates the squared norm
    ``largest``, a greater inner product is a smaller distance.  By the triangle
    inequality that distance is at least the largest difference of pivot
    distances, which bounds the score from above.  Slices of candidates are scored
    in the order of their bounds until no bound reaches the k-th score.
    """
    ids, own = (t.column("vec_id").to_numpy() for t in (candidates, queries))
    exact = np.float64 if largest < 2**52 else np.int64
    base, wanted = (_matrix(t, "vector").astype(exact) for t in (candidates, queries))
    far, near = (_matrix(t, "pivots").astype(np.float32) for t in (candidates, queries))
    out = [pa.table({"query_id": own[:0], "vec_id": ids[:0], "score": np.empty(0, np.int64)})]
    if not len(ids):
        return out[0]
    for at in range(0, len(own), _QUERIES_AT_ONCE):
        q, q_ids = wanted[at:at + _QUERIES_AT_ONCE], own[at:at + _QUERIES_AT_ONCE]
        bound = np.zeros((len(q), len(ids)), np.float32)
        for p in range(far.shape[1]):
            np.maximum(bound, np.abs(near[at:at + len(q), p, None] - far[None, :, p]), out=bound)
        bound = np.maximum(bound - np.float32(_ROUNDING * largest ** 0.5), 0).astype(np.float64)
        norms = (q.astype(np.float64) ** 2).sum(axis=1)
        top = (largest + norms[:, None] - bound ** 2) / 2 * (1 + 1e-12) + 0.5
        order = np.argsort(-top.max(axis=0), kind="stable")
        cuts = np.arange(0, len(ids), _SLICE)
        ahead = np.maximum.reduceat(top[:, order], cuts, axis=1)
        ahead = np.maximum.accumulate(ahead[:, ::-1], axis=1)[:, ::-1]
        found, scores, hits = (np.empty(0, np.int64) for _ in range(3))
        bar = np.full(len(q), np.iinfo(np.int64).min)
        for i, cut in enumerate(cuts):
            if (ahead[:, i] < bar).all():
                break
            part = order[cut:cut + _SLICE]
            products = (q @ base[part].T).astype(np.int64)
            row, col = np.nonzero((products >= bar[:, None]) & (ids[part][None, :] != q_ids[:, None]))
            found, scores, hits, bar = _best(
                len(q), np.concatenate([found, row]), np.concatenate([scores, products[row, col]]),
                np.concatenate([hits, ids[part][col]]), k)
        out.append(pa.table({"query_id": q_ids[found], "vec_id": hits, "score": scores}))
    return pa.concat_tables(out)


def top_k(vectors: DataFrame, is_query, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best other vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on them.
    Components become floor(``scale`` * x), and the score is the integer inner
    product, ties going to the smaller vec_id.  A vector that is null, or holds a
    null or non-finite component, takes no part; only vectors of one length are
    compared.  Queries with fewer candidates get all of them.

    Queries and candidates meet in blocks of bounded size, so no task holds either
    side whole; a last window keeps the best over a query's blocks.
    """
    usable = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    vectors = cut_lineage(vectors.where(usable).select(
        F.col("vec_id").cast("long"), F.size("embedding").alias("length"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        is_query.alias("is_query")).where("length > 0"))
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    count, asked, squared_norm = vectors.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(squared)).first()
    largest = float(squared_norm or 0.0)
    pivots = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    table = vectors.mapInArrow(
        lambda batches: _pivot_table(batches, pivots, largest),
        "vec_id long, length int, vector array<long>, pivots array<double>, query_pivots array<double>")
    blocks = max(1, -(-count // CANDIDATES_PER_BLOCK))
    query_blocks = max(1, -(-asked // QUERIES_PER_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "block", "query_block"]
    candidates = table.select("length", block(blocks).alias("block"), every(query_blocks).alias("query_block"),
                              "vec_id", "vector", "pivots")
    queries = table.where("query_pivots is not null").select(
        "length", every(blocks).alias("block"), block(query_blocks).alias("query_block"),
        "vec_id", "vector", F.col("query_pivots").alias("pivots"))
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        lambda left, right: search_block(left, right, k, largest), _RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

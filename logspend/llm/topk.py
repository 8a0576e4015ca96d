"""Exact top-k search by inner product, dimension block by dimension block.

Vectors lie in vertical layout: one row per dimension. The scores of a block of
candidates are summed over a few dimensions at a time. What the remaining
dimensions can still add is bounded by the product of the lengths of the
remaining parts, so candidates that can no longer reach a query's k-th best
score are dropped, and the survivors are compacted before the next dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
TOP = 20
STEP = 16
QUERY_ROWS = 1024
CANDIDATE_ROWS = 8192


def best_scores(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                top: int = TOP, step: int = STEP, chunk: int = 1024):
    """The ``top`` best (query row, vector row, score) of each query, itself left out.

    Both matrices hold whole numbers. Ties go to the smaller id. Candidates are
    taken in chunks; each chunk starts with the k-th best scores found before it.
    """
    peak = max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0))
    kind = np.float64 if float(peak) ** 2 * max(queries.shape[1], 1) < 2 ** 52 else np.int64
    flat, columns = queries.astype(kind), np.ascontiguousarray(vectors.T.astype(kind))
    starts = list(range(0, queries.shape[1], step))
    rest = [(np.sqrt((flat[:, s:].astype(float) ** 2).sum(axis=1)), np.sqrt((columns[s:].astype(float) ** 2).sum(axis=0)))
            for s in starts[1:]]
    found = (np.empty(0, np.int64),) * 2 + (np.empty(0, kind),)
    least = np.full(len(queries), -np.inf)
    for first in range(0, len(vectors), chunk):
        part = slice(first, first + chunk)
        rows, at, score = None, None, None
        dense = np.zeros((len(queries), len(ids[part])), kind)
        for i, start in enumerate(starts):
            dims = slice(start, start + step)
            if rows is None:
                dense += flat[:, dims] @ columns[dims, part]
            else:
                score = score + np.einsum("ij,ij->i", flat[rows, dims], columns[dims, part].T[at])
            if i + 1 == len(starts):
                break
            left, right = rest[i]
            right = right[part]
            if rows is None:
                alive = dense + np.outer(left, right) * (1 + 1e-9) >= least[:, None]
                if alive.mean() < 0.1:
                    rows, at = np.nonzero(alive)
                    score = dense[rows, at]
            else:
                alive = score + left[rows] * right[at] * (1 + 1e-9) >= least[rows]
                rows, at, score = rows[alive], at[alive], score[alive]
        if rows is None:
            rows, at = np.nonzero(dense >= least[:, None])
            score = dense[rows, at]
        other = query_ids[rows] != ids[part][at]
        found = tuple(np.concatenate(pair) for pair in zip(found, (rows[other], at[other] + first, score[other])))
        order = np.lexsort((ids[found[1]], -found[2], found[0]))
        owner = found[0][order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = place < top
        found = tuple(x[order][kept] for x in found)
        last = place[kept] == top - 1
        least[found[0][last]] = found[2][last]
    return found


def matrix(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return np.clip(np.floor(out * SCALE), -2.0 ** 62, 2.0 ** 62).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """For each query, the ``top`` vectors with the highest inner product.

    Both tables hold vec_id and embedding. Components become floor(64 * x), so
    scores are whole numbers. Vectors that are null or hold a null, NaN or
    infinite component take no part; shorter vectors count as filled up with
    zeros. A vector is no candidate for a query of its own id; other repeated
    rows are candidates like any. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id.

    Repeated query rows count once. If one id has different query vectors, it
    gets the ``top`` best matches of all of them together, and a vector that
    several of them match may stand there once for each.

    Every pair of a query block and a candidate block is one group, and each
    returns at most ``top`` rows per query, so no task holds more than one
    block of either side.
    """
    finite = (F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    whole = lambda df: df.where(finite).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked, offered = whole(queries).dropDuplicates(["vec_id", "embedding"]), whole(vectors)
    blocks = lambda df, rows: max(1, -(-df.count() // rows))
    ask_blocks, offer_blocks = blocks(asked, QUERY_ROWS), blocks(offered, CANDIDATE_ROWS)
    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (asked.withColumn("ask", block(ask_blocks, "query")).withColumn("offer", every(offer_blocks))
             .withColumn("is_query", F.lit(True)))
    offered = (offered.withColumn("offer", block(offer_blocks, "vector")).withColumn("ask", every(ask_blocks))
               .withColumn("is_query", F.lit(False)))

    def search(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy()
        ids = table.column("vec_id").to_numpy()
        rows = table.column("embedding").to_pylist()
        values = matrix(rows, max(map(len, rows), default=0))
        query_ids, vector_ids = ids[is_query], ids[~is_query]
        at, to, score = best_scores(values[is_query], query_ids, values[~is_query], vector_ids, top)
        return pa.table({"query_id": pa.array(query_ids[at], pa.int64()), "vec_id": pa.array(vector_ids[to], pa.int64()),
                         "score": pa.array(score.astype(np.int64), pa.int64())})

    near = (asked.unionByName(offered).groupBy("ask", "offer")
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))

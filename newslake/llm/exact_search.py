"""Exact top-k by inner product: columnar branch-and-bound over integer vectors.

A block of vectors lies in vertical layout, one row per dimension. Products are summed
sixteen dimensions at a time; after each step a candidate survives only if its sum plus the
most that the remaining dimensions can add (the product of the remaining lengths) can
still beat the query's k-th best score. Once few pairs survive they are compacted into a
list and finished alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.llm.vectorblocks import best, matrix, search_blocks, usable_vectors

STEP = 16
QUERIES, VECTORS = 256, 1024


def _survivors(q: np.ndarray, x: np.ndarray, q_rest: np.ndarray, x_rest: np.ndarray, beat: np.ndarray):
    """Pairs (query, vector) that may beat ``beat``, with their full products."""
    sums = np.zeros((q.shape[0], x.shape[1]))
    dims = x.shape[0]
    for step, d in enumerate(range(0, dims, STEP), 1):
        sums += q[:, d:d + STEP] @ x[d:d + STEP]
        if d + STEP >= dims:
            break
        bound = q_rest[step][:, None] * x_rest[step]
        bound += sums
        alive = bound > beat[:, None]
        if np.count_nonzero(alive) < 0.1 * alive.size:
            i, j = np.nonzero(alive)
            total = sums[i, j]
            for e in range(d + STEP, dims, STEP):
                total += np.einsum("ij,ji->i", q[i, e:e + STEP], x[e:e + STEP, j])
                keep = total + q_rest[e // STEP + 1][i] * x_rest[e // STEP + 1][j] > beat[i]
                i, j, total = i[keep], j[keep], total[keep]
            return i, j, total
    i, j = np.nonzero(sums > beat[:, None])
    return i, j, sums[i, j]


def _rest(x: np.ndarray) -> list[np.ndarray]:
    """Lengths of the columns of ``x`` without their first 0, 16, 32, ... dimensions, rounded up."""
    squares = np.vstack([np.cumsum((x * x)[::-1], axis=0)[::-1], np.zeros((1, x.shape[1]))])
    return [np.sqrt(squares[min(d, len(x))]) * (1 + 1e-9) for d in range(0, len(x) + STEP, STEP)]


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, x = matrix(vectors)
        query_ids, q = matrix(queries)
        out: list[tuple[np.ndarray, ...]] = []
        columns = np.ascontiguousarray(x.T) if len(ids) else x
        chunks = [(a, columns[:, a:a + VECTORS], _rest(columns[:, a:a + VECTORS])) for a in range(0, len(ids), VECTORS)]
        for b in range(0, len(query_ids) if len(ids) else 0, QUERIES):
            own, part = query_ids[b:b + QUERIES], q[b:b + QUERIES]
            rest = _rest(part.T)
            top = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
            beat = np.full(len(own), -np.inf)
            for a, chunk, chunk_rest in chunks:  # in order of the ids, so an equal score that comes later loses
                i, j, score = _survivors(part, chunk, rest, chunk_rest, beat)
                other = ids[a + j] != own[i]
                i, j, score = (np.concatenate(y) for y in zip(top, (i[other], a + j[other], score[other]), strict=True))
                order = np.lexsort((j, -score, i))
                i, j, score = i[order], j[order], score[order]
                first = np.searchsorted(i, np.arange(len(own)))
                keep = np.arange(len(i)) - first[i] < k
                top = i, j, score = i[keep], j[keep], score[keep]
                full = np.bincount(i, minlength=len(own)) == k
                last = np.searchsorted(i, np.arange(len(own)), "right") - 1
                beat[full] = score[last[full]]
            i, j, _ = top
            exact = np.einsum("ij,ij->i", part[i].astype(np.int64), x[j].astype(np.int64))
            out.append((own[i], ids[j], exact))
        found = [np.concatenate(y) for y in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], found, strict=True)))
    return run


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query row.

    Each component ``x`` counts as ``floor(scale * x)``. ``vectors`` has ``vec_id`` and
    ``embedding``; ``is_query`` is a condition on ``vec_id``. Returns ``query_id, rank,
    vec_id, score``, ties to the smaller ``vec_id``; a query never finds its own id, and
    gets fewer rows if there are fewer others. Unusable rows (see ``usable_vectors``) take
    no part. Sums are exact below 2**53.
    """
    rows = usable_vectors(vectors).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return best(search_blocks(rows, is_query, _search(k), "long", vector_block=8192, query_block=32768), k)

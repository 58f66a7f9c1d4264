"""Approximate nearest neighbours by cosine over robust-pruned directed graphs.

Vectors are dealt into shards of bounded size and each shard builds its own graph. Points
enter in growing batches: a greedy search over the graph so far proposes neighbours, and
relaxed distance pruning keeps edges that point in different directions. A beam search per
shard then answers the queries, and the shards' answers are ranked by the exact cosine of
the original vectors. Equal vectors are one point that remembers its smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from newslake.llm.vectorblocks import best, matrix, search_blocks, usable_vectors

#: Edges per point, width of the beam, how much farther an edge may be than its detour.
DEGREE, BEAM, RELAX = 32, 64, 1.2
BATCH = 512
SHARD = 5000


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The ``BEAM`` nearest points that a search from ``entries`` meets, nearest first, -1 where fewer."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for "no point"
    seen[:, -1] = True
    beam = np.tile(entries, (n, 1))
    near = queries @ points[entries].T
    seen[rows, beam] = True
    opened = np.zeros(beam.shape, bool)
    while True:
        rank = np.where(opened | (beam < 0), -np.inf, near)
        pick = np.argsort(-rank, axis=1)[:, :4]
        live = np.isfinite(np.take_along_axis(rank, pick, 1))
        if not live.any():
            return beam
        opened[rows, pick] |= live
        found = np.where(live[:, :, None], edges[np.take_along_axis(beam, pick, 1)], -1).reshape(n, -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows, found]] = -1
        seen[rows, found] = True
        cosine = np.where(found < 0, -np.inf, np.einsum("nd,nkd->nk", queries, points[found]))
        beam, near = np.concatenate([beam, found], 1), np.concatenate([near, cosine], 1)
        opened = np.concatenate([opened, np.zeros(found.shape, bool)], 1)
        order = np.argsort(-near, axis=1, kind="stable")[:, :BEAM]
        beam, near, opened = (np.take_along_axis(x, order, 1) for x in (beam, near, opened))


def robust_prune(points: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """``DEGREE`` edges for each point ``own`` out of its candidates ``near`` (-1: none).

    The nearest candidate becomes an edge and removes those that are closer to it, by the
    factor ``RELAX``, than to the point itself; then the next nearest that is left.
    """
    rows = np.arange(len(own))
    spread = points[near]
    far = 2 - 2 * np.einsum("nd,nkd->nk", points[own], spread)
    between = 2 - 2 * spread @ spread.transpose(0, 2, 1)
    far[(near < 0) | (near == own[:, None])] = np.inf
    left, edges = far.copy(), np.full((len(own), DEGREE), -1)
    for e in range(DEGREE):
        pick = np.argmin(left, axis=1)
        live = np.isfinite(left[rows, pick])
        if not live.any():
            break
        edges[live, e] = near[rows, pick][live]
        left[live[:, None] & (RELAX**2 * between[rows, pick] <= far)] = np.inf
        left[rows, pick] = np.inf
    return edges


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a robust-pruned graph over unit vectors, and the points where searches begin."""
    n = len(points)
    order = np.random.default_rng(n).permutation(n)
    entries = order[:min(n, 16)]
    edges = np.full((n, DEGREE), -1)
    edges[entries] = robust_prune(points, entries, np.tile(entries, (len(entries), 1)))
    done = len(entries)
    while done < n:
        new = order[done:done + min(BATCH, done)]
        edges[new] = robust_prune(points, new, beam_search(points, edges, entries, points[new]))
        source, slot = np.nonzero(edges[new] >= 0)
        target, source = edges[new][source, slot], new[source]
        touched, where = np.unique(target, return_inverse=True)
        by = np.lexsort((-np.einsum("nd,nd->n", points[target], points[source]), where))
        place = np.arange(len(by)) - np.searchsorted(where[by], np.arange(len(touched)))[where[by]]
        back = np.full((len(touched), min(int(place.max()) + 1, 2 * DEGREE)), -1)
        fits = place < back.shape[1]
        back[where[by][fits], place[fits]] = source[by][fits]
        edges[touched] = robust_prune(points, touched, np.concatenate([edges[touched], back], 1))
        done += len(new)
    return edges, entries


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, x = matrix(vectors)
        query_ids, q = matrix(queries)
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(ids) and len(query_ids):
            distinct, group = np.unique(x, axis=0, return_inverse=True)
            group = group.ravel()
            order = np.argsort(group, kind="stable")
            place = np.arange(len(order)) - np.searchsorted(group[order], np.arange(len(distinct)))[group[order]]
            copies = np.full((len(distinct), min(k + 1, int(place.max()) + 1)), -1)
            fits = place < copies.shape[1]
            copies[group[order][fits], place[fits]] = order[fits]
            unit = lambda m: m / np.abs(m).max(axis=1, keepdims=True)  # no overflow in the squares
            distinct, q = unit(distinct), unit(q)
            distinct /= np.linalg.norm(distinct, axis=1, keepdims=True)
            q /= np.linalg.norm(q, axis=1, keepdims=True)
            points = distinct.astype(np.float32)
            edges, entries = build_graph(points)
            for a in range(0, len(q), BATCH):
                beam = beam_search(points, edges, entries, q[a:a + BATCH].astype(np.float32))
                i, b = np.nonzero(beam >= 0)
                score = np.einsum("nd,nd->n", q[a + i], distinct[beam[i, b]])
                row = copies[beam[i, b]]
                i, score, row = (np.repeat(i, row.shape[1]), np.repeat(score, row.shape[1]), row.ravel())
                use = (row >= 0) & (ids[row] != query_ids[a + i])
                i, score, row = i[use], score[use], row[use]
                by = np.lexsort((row, -score, i))
                i, score, row = i[by], score[by], row[by]
                keep = np.arange(len(i)) - np.searchsorted(i, np.arange(i.max(initial=-1) + 1))[i] < k
                out.append((query_ids[a + i[keep]], ids[row[keep]], score[keep]))
        found = [np.concatenate(y) for y in zip(*out, strict=True)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], found, strict=True)))
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """About the ``k`` nearest vectors by cosine for each query row, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    Returns ``query_id, rank, vec_id, score`` with the exact cosine as score and ties to the
    smaller ``vec_id``. A query never finds its own id. Unusable and all-zero vectors (see
    ``usable_vectors``) take no part; an empty table gives an empty result.
    """
    rows = usable_vectors(vectors, nonzero=True)
    return best(search_blocks(rows, is_query, _search(k), "double", vector_block=SHARD, query_block=32768), k)

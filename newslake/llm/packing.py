"""Packing tokenised documents into training sequences of balanced attention cost.

Each task tokenises its own documents and packs them from a pool of a few million tokens,
so nothing is shuffled. A piece of ``n`` tokens costs ``n + n * n / length``: the linear
layers plus attention. Pieces go in descending order to the cheapest sequence that has
room. What fits nowhere whole is cut to fill the gaps. The last tokens of a task fill
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.bytepairs import vocabulary
from newslake.session import bound_arrow_batches

POOL_TOKENS = 4_000_000


def assign(lengths: np.ndarray, length: int) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int]]]:
    """Pack pieces into full sequences: ``(piece, start, length, sequence, offset)``, and what is left over.

    The total of what is left over (``piece, start, length``) is below ``length``.
    """
    placed, left = [], []
    n = int(lengths.sum()) // length
    if not n:
        return placed, [(i, 0, int(x)) for i, x in enumerate(lengths) if x]
    used, cost = np.zeros(n, np.int64), np.zeros(n)
    rest: list[tuple[int, int, int]] = []
    sequence = 0
    for i, size in enumerate(lengths.tolist()):
        for start in range(0, size - length + 1, length):  # whole sequences of one document
            placed.append((i, start, length, sequence, 0))
            used[sequence], cost[sequence] = length, np.inf
            sequence += 1
        if size % length:
            rest.append((i, size - size % length, size % length))
    for i, start, size in sorted(rest, key=lambda x: -x[2]):
        fits = np.where(used <= length - size, cost, np.inf)
        best = int(fits.argmin())
        if fits[best] == np.inf:
            left.append((i, start, size))
            continue
        placed.append((i, start, size, best, int(used[best])))
        used[best] += size
        cost[best] += size + size * size / length
    gaps = iter(np.flatnonzero(used < length).tolist())
    gap, over = next(gaps, None), []
    for i, start, size in left:
        while size and gap is not None:
            part = min(size, length - int(used[gap]))
            placed.append((i, start, part, gap, int(used[gap])))
            used[gap] += part
            start, size = start + part, size - part
            if used[gap] == length:
                gap = next(gaps, None)
        if size:
            over.append((i, start, size))
    return placed, over


def _pack(path: str, length: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        base = TaskContext.get().partitionId() << 36
        made = 0
        pool: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, ids before, ids of the document, ids

        def rows(placed) -> Iterator[pa.RecordBatch]:
            for a in range(0, len(placed), 2000):
                part = [(*pool[i], start, size, sequence, offset) for i, start, size, sequence, offset in placed[a:a + 2000]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([p[0] for p in part], pa.int64()),
                    "start": pa.array([p[1] + p[4] for p in part], pa.int64()),
                    "length": pa.array([p[5] for p in part], pa.int64()),
                    "ids": pa.array([p[3][p[4]:p[4] + p[5]].tobytes() for p in part], pa.binary()),
                    "doc_tokens": pa.array([p[2] for p in part], pa.int64()),
                    "sequence_id": pa.array([base + made + p[6] for p in part], pa.int64()),
                    "offset": pa.array([p[7] for p in part], pa.int64())})

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal pool, made
            placed, over = assign(np.array([len(p[3]) for p in pool], np.int64), length)
            yield from rows(placed)
            made += max((p[3] for p in placed), default=-1) + 1
            pool = [(pool[i][0], pool[i][1] + start, pool[i][2], pool[i][3][start:start + size].copy()) for i, start, size in over]
            pa.default_memory_pool().release_unused()  # else idle Python workers keep it beside the next job

        tokens = 0
        for batch in batches:
            encoded, starts = words.encode(batch.column("text"))
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                ids = np.append(encoded[a:b], np.uint32(end))
                pool.append((doc_id, 0, len(ids), ids))
                tokens += len(ids)
                if tokens >= POOL_TOKENS:
                    yield from flush()
                    tokens = sum(len(p[3]) for p in pool)
        yield from flush()
        placed, at, room, used = [], 0, 0, 0
        left = sum(len(p[3]) for p in pool)
        for i, (_, _, _, ids) in enumerate(pool):
            start = 0
            while start < len(ids):
                if used == room:
                    room, used, at = 1 << (left.bit_length() - 1), 0, at + 1
                part = min(room - used, len(ids) - start)
                placed.append((i, start, part, at, used))
                start, used, left = start + part, used + part, left - part
        yield from rows(placed)
    return run


def pack_documents(docs: DataFrame, vocabulary_path: str, length: int = 2048, end: int = 1) -> DataFrame:
    """Pieces of ``docs(doc_id, text)`` in sequences of at most ``length`` tokens.

    ``vocabulary_path`` is a byte-level ``tokenizers`` file that every executor can read; each document is
    its ids followed by ``end``, so a null or empty text is that one id. Returns one row per
    piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit values), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every
    id is in exactly one piece. Repeated rows are packed as often as they occur; other
    columns are ignored. ``length`` must be a power of two.
    """
    bound_arrow_batches(docs.sparkSession, 4 << 20)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _pack(vocabulary_path, length, end),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

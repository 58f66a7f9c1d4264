"""Which rows bear a digest that a smaller id bears too, with a counting Bloom filter first.

Each task sends the counters that its rows raise; the merged filter holds a counter's value as
none, one or more. A digest with any counter at one is certainly the only one of its kind, so only
the other rows are shuffled for the smallest id of each digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.session import checkpoint_root

#: Counters that a digest raises, counters per row, and the most of all (32 MB as bits). With far more rows the
#: filter clears fewer of them, and more digests are shuffled; the result is the same.
RAISED, PER_ROW, MOST = 4, 8, 1 << 28
#: Counters are merged in segments of this many.
SEGMENT = 1 << 16


def _places(digests: pa.Array, counters: int) -> np.ndarray:
    """The counters of every digest (of at least 32 bytes), one row each; no two of them are the same."""
    numbers = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(len(digests), -1)[:, :RAISED]
    part = counters // RAISED
    return (numbers % np.uint64(part)).astype(np.int64) + np.arange(RAISED) * part


def _raise(counters: int, size: int):
    def sent(places: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(places), return_counts=True)
        cuts = np.flatnonzero(np.diff(found // size, prepend=-1))
        rows = [(found[a] // size, found[a:b] % size, times[a:b]) for a, b in zip(cuts, [*cuts[1:], len(found)], strict=True)]
        return pa.RecordBatch.from_pydict({
            "segment": pa.array([int(s) for s, _, _ in rows], pa.int32()),
            "once": pa.array([at[n == 1].astype("<u2").tobytes() for _, at, n in rows], pa.binary()),
            "more": pa.array([at[n > 1].astype("<u2").tobytes() for _, at, n in rows], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: list[np.ndarray] = []
        for batch in batches:
            if len(batch):
                places.append(_places(batch.column("digest"), counters).ravel())
            if sum(map(len, places)) > 2_000_000:
                yield sent(places)
                places = []
        if places:
            yield sent(places)
    return run


def _merge(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The counters above one of each segment, as bits; rows arrive sorted by segment."""
        segment, once, more = None, np.zeros(size, bool), np.zeros(size, bool)

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": pa.array([np.packbits(more).tobytes()], pa.binary())})

        for batch in batches:
            for row in batch.to_pylist():
                if row["segment"] != segment:
                    if segment is not None:
                        yield merged()
                    segment = row["segment"]
                    once[:], more[:] = False, False
                ones = np.frombuffer(row["once"], "<u2")
                more[ones[once[ones]]] = True
                once[ones] = True
                both = np.frombuffer(row["more"], "<u2")
                once[both], more[both] = True, True
        if segment is not None:
            yield merged()
    return run


def possible_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with ``repeats``: false where no other row can have the same ``digest``."""
    counters = min(MOST, 1 << max(10, (PER_ROW * rows.count()).bit_length()))
    size = min(SEGMENT, counters)
    raised = rows.select("digest").mapInArrow(_raise(counters, size), "segment int, once binary, more binary")
    merged = raised.repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge(size), "segment int, bits binary")
    bits = np.zeros(counters // 8, np.uint8)
    for row in merged.toLocalIterator():
        bits[row.segment * size // 8:(row.segment + 1) * size // 8] = np.frombuffer(row.bits, np.uint8)
    above_one = rows.sparkSession.sparkContext.broadcast(bits)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _places(batch.column("digest"), counters) if len(batch) else np.zeros((0, RAISED), np.int64)
            raised = above_one.value[at >> 3] >> (7 - (at & 7)) & 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raised.all(axis=1))], [*batch.schema.names, "repeats"])

    return rows.mapInArrow(look_up, T.StructType([*rows.schema, T.StructField("repeats", T.BooleanType())]))


def mark_repeats(rows: DataFrame) -> DataFrame:
    """``rows(doc_id, digest, ...)`` with ``repeated``: whether a smaller ``doc_id`` has the same ``digest``.

    ``digest`` has at least 32 bytes. Rows without a ``doc_id`` neither repeat another nor are repeated. Rows with the same
    id and digest get the same answer. ``rows`` is read three times and should be stored.
    """
    checkpoint_root(rows.sparkSession)
    checked = possible_repeats(rows).checkpoint()
    candidates = checked.where("repeats and doc_id is not null").drop("repeats")
    firsts = candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = candidates.join(firsts, ["doc_id", "digest"], "left").withColumn("repeated", F.col("first").isNull()).drop("first")
    return marked.unionByName(checked.where("not repeats or doc_id is null").drop("repeats").withColumn("repeated", F.lit(False)))

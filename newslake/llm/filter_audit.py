"""How corpus filters act on each other: what each removes in every order of applying them.

One pass over the texts gives each document its failed filters as a bit mask. A document that
passes all filters of a set adds to that set's count, so every figure of every order is a
difference of such counts: the audit never runs the filters in order.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.repeats import mark_repeats
from newslake.llm.wordarrays import text_bytes
from newslake.session import bound_arrow_batches, checkpoint_root

#: The filters and what fails them.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than 2% of the characters are capital letters A to Z",
    "D": "holds one of # $ % & * |",
    "E": "repeats the text of a document with a smaller id",
}
FEWEST_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT = 200, 50, 2
_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
_REPEATED = 1 << list(FILTERS).index("E")


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mask of the filters that look at one text only, and the text's digest."""
    for batch in batches:
        data, starts = text_bytes(batch.column("text"))
        capitals, symbols, inner = (np.diff(np.searchsorted(np.flatnonzero(found), starts)) for found in (
            (data >= ord("A")) & (data <= ord("Z")), _SYMBOLS[data], (data & 0xC0) == 0x80))
        characters = np.diff(starts) - inner
        words, distinct, digests = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), []
        for i, (a, b) in enumerate(itertools.pairwise(starts.tolist())):
            text = data[a:b].tobytes()
            own = text.split()  # white space is U+0020 and U+0009 to U+000D in bytes
            words[i], distinct[i] = len(own), len(set(own))
            digests.append(hashlib.sha256(text).digest())
        fails = [words < FEWEST_WORDS, 100 * distinct < DISTINCT_PERCENT * words, 100 * capitals > CAPITAL_PERCENT * characters, symbols > 0]
        mask = sum(failed.astype(np.int32) << i for i, failed in enumerate(fails))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(mask), pa.array(digests, pa.binary())],
                                         ["doc_id", "part", "mask", "digest"])


def filter_masks(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask`` for every row of ``docs``; bit ``i`` is set where filter ``i`` fails."""
    checkpoint_root(docs.sparkSession)
    bound_arrow_batches(docs.sparkSession, 16 << 20)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                       F.col("text").cast("string").alias("text")).mapInArrow(_failures, "doc_id long, part string, mask int, digest binary")
    repeated = F.when(F.col("repeated"), _REPEATED).otherwise(0)
    return mark_repeats(rows.checkpoint()).select("doc_id", "part", F.col("mask").bitwiseOR(repeated).alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per source.

    ``docs`` has ``doc_id, text, source``, and ``labels`` has ``doc_id, quality, toxic``. A null text is empty,
    a null source is the part ``""``. Returns ``part``, ``filter_order`` (such as ``BADCE``), ``step`` from 1 and the documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (they fail its filter but were gone before),
    ``unique_fails`` (they fail this filter only), ``good_lost`` and ``toxic_lost`` (removed, with label 1), and
    ``shapley``: what the filter removes, summed over all orders. Documents without a label count as
    neither good nor toxic; one with several labels counts if any is 1. Repeated rows count each. An empty
    table has no parts. Other columns are ignored.
    """
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counts = (filter_masks(docs).join(known, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
              .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks")))  # at most 32 masks
    names = "".join(FILTERS)
    orders = F.split(F.lit(" ".join(map("".join, itertools.permutations(names)))), " ")
    steps = (counts.select("part", "masks", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step")))
    places = [F.locate(name, F.col("filter_order")) for name in names]
    before = sum((F.when(place < F.col("step"), 1 << i).otherwise(0) for i, place in enumerate(places)), F.lit(0))
    own = sum((F.when(place == F.col("step"), 1 << i).otherwise(0) for i, place in enumerate(places)), F.lit(0))
    steps = steps.withColumns({"before": before, "own": own})

    def passing(filters: Column, field: str) -> Column:
        """Documents that fail none of ``filters``."""
        return F.aggregate("masks", F.lit(0).cast("long"), lambda total, m: total + F.when(m.mask.bitwiseAND(filters) == 0, m[field]).otherwise(0))

    def lost(field: str) -> Column:
        return passing(F.col("before"), field) - passing(F.col("before").bitwiseOR(F.col("own")), field)

    others = F.lit((1 << len(names)) - 1) - F.col("own")
    every = F.lit((1 << len(names)) - 1)
    figures = steps.select(
        "part", "filter_order", "step", passing(F.col("before").bitwiseOR(F.col("own")), "n").alias("kept"), lost("n").alias("removed"),
        (passing(F.lit(0), "n") - passing(F.col("own"), "n") - lost("n")).alias("redundant"),
        (passing(others, "n") - passing(every, "n")).alias("unique_fails"), lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), "own")
    return figures.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")

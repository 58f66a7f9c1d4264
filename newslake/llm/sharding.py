"""Shards of near-equal bytes by k-d tree partitioning over document metadata.

The documents are split again and again at a weighted median along the dimension (source,
language, length or id) in which the part at hand is widest, until there is one part per
shard. Documents with equal text stay together, unless their group is heavy: it is then cut into
portions far smaller than a shard. Only sums leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.weightedcuts import weighted_cuts
from newslake.session import checkpoint_root

DIMENSIONS = ("source", "lang", "length", "id")
#: A group of equal texts is cut into portions above this part of a shard.
PORTION = 1 / 64
ROWS_PER_SLOT_RANGE = 200_000


def _place(value: Column, low: float, high: float) -> Column:
    """``value`` within ``[low, high]`` as a whole number of 20 bits; null is 0."""
    return F.coalesce(((value - low) / max(high - low, 1e-9) * ((1 << 20) - 1)).cast("long"), F.lit(0))


def _split(units: DataFrame, shards: int) -> DataFrame:
    """``units`` with ``shard``; ``units`` has one 20-bit place per dimension, ``unit`` and ``bytes``."""
    parts = {0: shards}  # first shard of a part: number of its shards
    placed = units.withColumn("shard", F.lit(0))
    while max(parts.values()) > 1:
        widths = placed.groupBy("shard").agg(*((F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS), F.sum("bytes").alias("bytes")).collect()
        wide = {r.shard: max(range(len(DIMENSIONS)), key=lambda i, r=r: r[DIMENSIONS[i]]) for r in widths if parts[r.shard] > 1}
        if not wide:
            break
        goals = {r.shard: r.bytes * (parts[r.shard] // 2) / parts[r.shard] for r in widths if r.shard in wide}
        axis = F.get(F.array(*(F.lit(wide.get(s, 0)) for s in range(shards))), F.col("shard"))
        tie = F.shiftrightunsigned(F.xxhash64("unit", "shard"), 64 - 28)  # equal places are ordered at random, but fixed
        key = F.shiftleft(F.get(F.array(*DIMENSIONS), axis), 28).bitwiseOR(tie)
        cuts = weighted_cuts(placed.where(F.col("shard").isin(*wide)), F.col("shard"), key, F.col("bytes"), goals)
        last = {s: c.key - (c.below + c.at - goals[s] > goals[s] - c.below) for s, c in cuts.items()}
        ends = F.get(F.array(*(F.lit(last.get(s, 1 << 60)).cast("long") for s in range(shards))), F.col("shard"))
        step = F.get(F.array(*(F.lit(parts.get(s, 0) // 2) for s in range(shards))), F.col("shard"))
        placed = placed.withColumn("shard", F.when(key > ends, F.col("shard") + step).otherwise(F.col("shard"))).checkpoint()
        for s in wide:
            left = parts[s] // 2
            parts[s + left] = parts[s] - left
            parts[s] = left
    return placed


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``docs`` has ``doc_id, text, lang, source, n_chars``; other columns are ignored. ``size`` is the UTF-8
    length of the text (null: 0) plus 8, and the shards' sums are near equal. ``slot`` numbers a
    shard's rows from 0 without gaps. Nulls take the lowest place of their dimension.
    Repeated rows are placed like any others. A document larger than a shard fills one alone.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("unit"),
        F.crc32(F.coalesce("source", F.lit("")).cast("binary")).alias("source"), F.crc32(F.coalesce("lang", F.lit("")).cast("binary")).alias("lang"),
        F.log1p(F.greatest(F.col("n_chars"), F.lit(0))).alias("length")).checkpoint()
    n, total, longest, first, final = rows.agg(F.count(F.lit(1)), F.sum("size"), F.max("length"), F.min("doc_id"), F.max("doc_id")).first()
    portion = max(1.0, (total or 0) / shards * PORTION)
    # Groups above a portion number at most shards / PORTION, so they may be broadcast.
    heavy = (rows.groupBy("unit").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > portion)
             .select("unit", F.ceil(F.col("bytes") / portion).alias("portions")))
    cut = F.xxhash64("unit", F.pmod(F.xxhash64("doc_id", "source"), F.col("portions")))
    rows = (rows.join(F.broadcast(heavy), "unit", "left")
            .withColumn("unit", F.when(F.col("portions").isNotNull(), cut).otherwise(F.col("unit"))).drop("portions").checkpoint())
    units = rows.groupBy("unit").agg(
        F.sum("size").alias("bytes"), _place(F.min("source"), 0, 1 << 32).alias("source"), _place(F.min("lang"), 0, 1 << 32).alias("lang"),
        _place(F.min("length"), 0, longest or 0).alias("length"), _place(F.min("doc_id"), first or 0, final or 0).alias("id")).checkpoint()
    placed = rows.select("doc_id", "size", "text_crc32", "unit").join(_split(units, shards).select("unit", "shard"), "unit")
    ranges = max(8, n // ROWS_PER_SLOT_RANGE // shards)
    placed = placed.withColumn("range", F.pmod(F.xxhash64("doc_id", "unit"), F.lit(ranges)).cast("int")).checkpoint()
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32", "size"))
    return (placed.withColumn("within", within).join(starts, ["shard", "range"])
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("start") + F.col("within") - 1).cast("long").alias("slot")))

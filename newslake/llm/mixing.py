"""Mixing sources to target token weights by entropy balancing.

Every document gets a rate, the number of times it should appear. Of all rates that meet the
sources' token targets, entropy balancing takes those closest to even. They have the form
``most / (1 + exp(-tilt * size))`` with one tilt per source, which Newton steps on the convex
dual find; each step is one aggregate over the documents. A source that must shrink gives
up long documents first and so keeps the most documents for its tokens. Rates become whole
copies by a fixed random number per document, shifted so that the copies meet the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.llm.weightedcuts import BITS, weighted_cuts
from newslake.session import checkpoint_root

WORDS = r"[^ \t\n\x0B\f\r]+"
#: Newton steps end when a source's tokens are this close; the shift of the copies takes up the rest.
TOLERANCE, STEPS = 1e-3, 40


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Token targets: ``share`` of all tokens by repeating ``weights``, at most ``most`` times a source's own.

    Sources are in code point order, null last. What a full source cannot take goes to the
    others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, total = set(order), share * sum(sizes.values())
    while left:
        unit = (total - sum(targets.values())) / sum(weight[s] for s in left)
        full = {s for s in left if unit * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in left}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= full
    return targets


def _tilts(rows: DataFrame, sums: dict[int, int], targets: dict[int, float], most: int) -> dict[int, float]:
    """Newton steps on the dual, all sources at once; a step that leaves the known bracket is halved instead."""
    tilt = {g: 0.0 for g in targets if 0 < targets[g] < most * sums[g] * (1 - 1e-9)}
    low, high = dict.fromkeys(tilt, -math.inf), dict.fromkeys(tilt, math.inf)
    open_groups = set(tilt)
    for _ in range(STEPS):
        if not open_groups:
            break
        known = F.array(*(F.lit(tilt.get(g)).cast("double") for g in range(max(targets) + 1)))
        odds = F.get(known, F.col("g")) * F.col("x")
        part = 1 / (1 + F.exp(-odds))
        state = (rows.withColumn("part", part).groupBy("g")
                 .agg(F.sum(F.col("size") * F.col("part") * most).alias("tokens"),
                      F.sum(F.col("size") * F.col("x") * F.col("part") * (1 - F.col("part")) * most).alias("slope")).collect())
        for g, tokens, slope in state:
            if g not in open_groups:
                continue
            miss = targets[g] - tokens
            if abs(miss) <= TOLERANCE * targets[g]:
                open_groups.discard(g)
                continue
            if miss > 0:
                low[g] = tilt[g]
            else:
                high[g] = tilt[g]
            step = tilt[g] + miss / slope if slope > 0 else math.inf * miss
            if not low[g] < step < high[g] or math.isinf(step):
                step = (low[g] + high[g]) / 2 if math.isfinite(low[g] + high[g]) else (2 * tilt[g] + math.copysign(1, miss))
            tilt[g] = step
    return tilt | {g: math.inf * (1 if targets[g] > 0 else -1) for g in targets if g not in tilt}


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    ``size`` is the number of words of ``text`` (null: 0); a null ``source`` is a source of its own.
    A source's copies hold its target to within about one document. Documents without words
    count nothing and stay once. Rows that repeat in full share their random number. The sources' names and
    totals are held by the driver, one row per source. Columns of the same names are
    replaced.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.drop("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - 40) / float(1 << 40)
    rows = docs.select("source", size.alias("size"), chance.alias("chance")).checkpoint()
    sizes = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    if not sizes:
        return docs.select("*", *(F.lit(0).cast(t).alias(c) for c, t in (("size", "long"), ("source_size", "long"), ("target", "double"), ("copies", "int"))))
    targets = source_targets(sizes, weights, share, most)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    means = {r.source: r.mean or 1.0 for r in rows.groupBy("source").agg(F.avg("size").alias("mean")).collect()}

    facts = [(s, g, sizes[s], float(targets[s]), float(means[s])) for g, s in enumerate(names)]
    table = spark.createDataFrame(facts, "name string, g int, source_size long, target double, mean double")

    def known(frame: DataFrame, extra: DataFrame) -> DataFrame:
        return frame.join(F.broadcast(extra), frame["source"].eqNullSafe(extra["name"]), "left").drop("name")

    measured = known(rows, table).withColumn("x", F.col("size") / F.col("mean")).select("g", "size", "x", "chance").checkpoint()
    goal = {g: targets[s] for g, s in enumerate(names)}
    tilts = _tilts(measured, {g: sizes[s] for g, s in enumerate(names)}, goal, most)
    tilt = spark.createDataFrame([(*f, tilts[f[1]]) for f in facts], "name string, g int, source_size long, target double, mean double, tilt double")

    def turn(copy: Column, odds: Column, chance: Column) -> Column:
        """When copy number ``copy`` joins as the common shift grows, scaled to whole numbers."""
        return ((copy - most / (1 + F.exp(-odds)) - chance + most) / (2 * most) * float((1 << BITS) - 1)).cast("long")

    odds = F.when(F.col("size") > 0, F.col("tilt") * F.col("size") / F.col("mean")).otherwise(F.lit(0.0))
    turns = (measured.join(F.broadcast(tilt.select("g", "tilt")), "g")
             .select("g", "size", "chance", (F.when(F.col("size") > 0, F.col("tilt") * F.col("x")).otherwise(F.lit(0.0))).alias("odds"),
                     F.explode(F.sequence(F.lit(1), F.lit(most))).alias("copy")))
    cuts = weighted_cuts(turns.where("size > 0"), F.col("g"), turn(F.col("copy"), F.col("odds"), F.col("chance")), F.col("size"), goal)
    last = {g: c.key - (c.below + c.at - goal[g] > goal[g] - c.below) for g, c in cuts.items()}
    final = spark.createDataFrame([(*f, tilts[f[1]], last[f[1]]) for f in facts],
                                  "name string, g int, source_size long, target double, mean double, tilt double, last long")
    out = known(docs.withColumns({"size": size, "_chance": chance}), final)
    copies = sum((turn(F.lit(c), odds, F.col("_chance")) <= F.col("last")).cast("int") for c in range(1, most + 1))
    return (out.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.lit(1)).cast("int"))
            .drop("g", "mean", "tilt", "last", "_chance"))

"""Where the running weight of a table reaches given targets, without sorting it.

A cut is found digit by digit: each pass sums the weights of 4,096 slices of the range still
open, so the driver sees a few thousand sums per group however large the table is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS, DIGIT = 48, 12


class Cut(NamedTuple):
    key: int
    below: float
    at: float


def weighted_cuts(rows: DataFrame, group: Column, key: Column, weight: Column, targets: dict[int, float]) -> dict[int, Cut]:
    """For each group the key at which the weight in order of ``key`` passes the target.

    ``group`` is a small whole number from 0 and ``key`` lies in ``[0, 2**48)``. A cut holds the key, the
    weight of all smaller keys and that of the key itself. Where the whole group weighs no more
    than its target, the key is ``2**48`` and nothing lies at it.
    """
    rows = rows.select(group.cast("int").alias("g"), key.cast("long").alias("k"), weight.cast("double").alias("w"))
    prefix = {g: 0 for g in targets}
    below = {g: 0.0 for g in targets}
    at = dict.fromkeys(targets, 0.0)
    over: dict[int, Cut] = {}
    for shift in range(BITS - DIGIT, -1, -DIGIT):
        if not prefix:
            break
        known = F.array(*(F.lit(prefix.get(g, -1)).cast("long") for g in range(max(prefix) + 1)))
        open_part = rows.where(F.col("g").between(0, max(prefix)) & (F.get(known, F.col("g")) == F.shiftright("k", shift + DIGIT)))
        slices = (open_part.groupBy("g", F.shiftright("k", shift).bitwiseAND(F.lit((1 << DIGIT) - 1).cast("long")).alias("slice"))
                  .agg(F.sum("w").alias("w")).collect())
        sums = {g: np.zeros(1 << DIGIT) for g in prefix}
        for row in slices:
            sums[row.g][row.slice] = row.w
        for g, part in sums.items():
            running = below[g] + np.cumsum(part)
            if running[-1] <= targets[g]:  # only in the first pass: the group is lighter than its target
                over[g] = Cut(1 << BITS, float(running[-1]), 0.0)
                continue
            digit = int(np.argmax(running > targets[g]))
            prefix[g] = prefix[g] << DIGIT | digit
            below[g], at[g] = float(running[digit] - part[digit]), float(part[digit])
        prefix = {g: p for g, p in prefix.items() if g not in over}
    return over | {g: Cut(prefix[g], below[g], at[g]) for g in prefix}

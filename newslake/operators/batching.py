"""Token counts and embedding batches packed under a token budget.

Packing is next-fit over one global order: a record opens a new batch when the current
batch is not empty and its total plus the record's tokens would pass the budget. That
rule is sequential, yet it is computed here in parallel and exactly:

1. Records are range-partitioned by the order and numbered within partitions; the
   numbered rows are checkpointed so every later pass sees the same partitioning.
2. Per partition, prefix sums give for every record the start of the next batch if a
   batch began there (a binary search), and a backward pass gives the number of batch
   starts and the final batch total from each record to the partition's end. Only the
   part needed to enter the partition (the records whose prefix fits in one budget) is
   kept as a small summary.
3. The summaries are chained in partition order - one small row per partition - to
   find each partition's incoming batch number and open-batch total.
4. Each partition then numbers its batches from that entry state.

No step holds more than one range partition in a task, and the driver sees nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.functions.tokens import DEFAULT_ENCODING, count_tokens, resolve_encoding
from newslake.session import bound_arrow_batches, checkpoint_root, spread

DEFAULT_BUDGET = 50_000
_LOCAL_BITS = 33


def token_counts(articles: DataFrame, text_col: str = "content",
                 encoding: str = DEFAULT_ENCODING, out_col: str = "tokens") -> DataFrame:
    """``articles`` plus the byte-pair token count of ``text_col`` (null counts as 0)."""
    from pyspark.sql.functions import pandas_udf

    encoding = resolve_encoding(encoding)

    @pandas_udf("bigint")
    def _count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(count_tokens(texts.tolist(), encoding), dtype="int64")

    bound_arrow_batches(articles.sparkSession)
    return spread(articles).withColumn(out_col, _count(F.col(text_col)))


# --- next-fit arithmetic on one partition -----------------------------------------------

def _next_starts(prefix: np.ndarray, budget: int) -> np.ndarray:
    """For each record j, where the next batch starts if a batch starts at j."""
    n = len(prefix) - 1
    j = np.arange(n)
    m = np.searchsorted(prefix, prefix[:-1] + budget, side="right")
    return np.maximum(j + 1, m - 1)


def _tails(prefix: np.ndarray, nxt: np.ndarray):
    """Batch starts after j and the last batch's total, following the chain from j."""
    n = len(nxt)
    breaks = np.zeros(n, dtype=np.int64)
    last = np.zeros(n, dtype=np.int64)
    for j in range(n - 1, -1, -1):
        k = nxt[j]
        if k >= n:
            last[j] = prefix[n] - prefix[j]
        else:
            breaks[j] = breaks[k] + 1
            last[j] = last[k]
    return breaks, last


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("_part", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("prefix", T.ArrayType(T.LongType())),
    T.StructField("breaks", T.ArrayType(T.LongType())),
    T.StructField("last", T.ArrayType(T.LongType())),
])


def _summarize(budget: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_local")
        t = pdf["tokens"].to_numpy(dtype=np.int64)
        prefix = np.concatenate([[0], np.cumsum(t)])
        nxt = _next_starts(prefix, budget)
        breaks, last = _tails(prefix, nxt)
        m = min(int(np.searchsorted(prefix, budget, side="right")), len(t))
        return pd.DataFrame({"_part": [int(pdf["_part"].iloc[0])], "n": [len(t)],
                             "prefix": [prefix[:m + 1].tolist()], "breaks": [breaks[:max(m, 1)].tolist()],
                             "last": [last[:max(m, 1)].tolist()]})
    return run


_ENTRY_SCHEMA = T.StructType([
    T.StructField("_part", T.LongType()),
    T.StructField("in_total", T.LongType()),
    T.StructField("in_batch", T.LongType()),
])


def _chain(budget: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_part")
        total, batch = -1, 1  # -1: the first batch is still empty
        out = []
        for part, n, prefix, breaks, last in zip(pdf["_part"], pdf["n"], pdf["prefix"],
                                                 pdf["breaks"], pdf["last"]):
            out.append((int(part), total, batch))
            if n == 0:
                continue
            prefix = np.asarray(prefix, dtype=np.int64)
            if total < 0:
                batch += int(breaks[0])
                total = int(last[0])
                continue
            m = int(np.searchsorted(prefix, budget - total, side="right"))
            if m > n:
                total += int(prefix[n])
            else:
                i = max(m - 1, 0)
                batch += 1 + int(breaks[i])
                total = int(last[i])
        return pd.DataFrame(out, columns=["_part", "in_total", "in_batch"])
    return run


def _assign(budget: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_local")
        t = pdf["tokens"].to_numpy(dtype=np.int64)
        n = len(t)
        total, batch = int(pdf["in_total"].iloc[0]), int(pdf["in_batch"].iloc[0])
        prefix = np.concatenate([[0], np.cumsum(t)])
        starts = np.zeros(n, dtype=np.int64)
        if total < 0:
            j = 0
        else:
            m = int(np.searchsorted(prefix, budget - total, side="right"))
            j = max(m - 1, 0) if m <= n else n
            if j < n:
                starts[j] = 1
        nxt = _next_starts(prefix, budget) if n else np.zeros(0, dtype=np.int64)
        while j < n:
            j = int(nxt[j])
            if j < n:
                starts[j] = 1
        return pd.DataFrame({"_mid": pdf["_mid"], "batch_id": batch + np.cumsum(starts)})
    return run


def token_batches(records: DataFrame, order: list, budget: int = DEFAULT_BUDGET,
                  carry: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Number next-fit batches over ``records`` (which hold ``tokens``) in ``order``.

    ``order`` is a list of columns or column expressions; range partitioning uses its
    leading plain columns, so records equal on those land in one partition, and the
    full order sorts within partitions. ``carry`` columns are returned with
    ``tokens``, ``batch_id`` (from 1, never empty) and ``seq`` (increasing in the
    packing order). The result is checkpointed.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    carry = list(carry or [])
    range_keys = [c for c in order if isinstance(c, str)][:3] or order
    rows = records.select(*carry, *[c for c in records.columns if c not in carry])
    # Without an explicit count adaptive execution may merge adjacent ranges (order kept).
    rows = rows.repartitionByRange(partitions, *range_keys) if partitions else rows.repartitionByRange(*range_keys)
    staged = (rows.sortWithinPartitions(*order)
              .select(*carry, F.col("tokens").cast("bigint").alias("tokens"),
                      F.monotonically_increasing_id().alias("_mid"))
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .checkpoint(eager=True))
    summaries = (staged.select("_part", "_local", "tokens").groupBy("_part")
                 .applyInPandas(_summarize(budget), _SUMMARY_SCHEMA))
    entries = (summaries.withColumn("_all", F.lit(0)).groupBy("_all")
               .applyInPandas(_chain(budget), _ENTRY_SCHEMA))
    # Only positions and token counts are grouped; texts and other columns are joined back.
    numbered = (staged.select("_part", "_local", "_mid", "tokens").join(F.broadcast(entries), "_part", "inner")
                .groupBy("_part").applyInPandas(_assign(budget), "_mid long, batch_id long"))
    return (staged.join(numbered, "_mid")
            .select(*carry, "tokens", F.col("_mid").alias("seq"), "batch_id").checkpoint(eager=True))


def batch_token_totals(batches: DataFrame) -> DataFrame:
    """Records and tokens per batch, plus a total row with a null ``batch_id``."""
    return (batches.rollup("batch_id")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("tokens").cast("bigint").alias("tokens"))
            .select(F.col("batch_id").cast("bigint"), "records", "tokens"))


def article_order() -> list:
    """The packing order of stored articles: arrival, file, id, text (nulls first), title."""
    return ["scraped_at", "source_file", "md5_id", F.col("content").asc_nulls_first(), "title"]

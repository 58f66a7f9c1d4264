"""Meeting a stated set of query vectors with all vectors, block against block.

Vectors and queries are dealt into blocks of bounded size and each pair of blocks is one
task's work, so neither side is broadcast and no pair of rows becomes a row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, nonzero: bool = False) -> DataFrame:
    """``vec_id, vector`` of the rows that can be searched, one per ``vec_id``.

    Rows with a null id, a null or empty vector, or a null or non-finite component take no
    part, nor, with ``nonzero``, all-zero vectors. Of rows that repeat an id the smallest
    vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))
    if nonzero:
        rows = rows.where(F.exists("embedding", lambda x: x != 0))
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table, in order of the ids."""
    ids = table.column("vec_id").to_numpy()
    if not len(ids):
        return ids, np.zeros((0, 0))
    values = table.column("vector").combine_chunks()
    values = values.flatten() if isinstance(values, pa.ListArray) else pa.concat_arrays([c.flatten() for c in values.chunks])
    order = np.argsort(ids, kind="stable")
    return ids[order], values.to_numpy(zero_copy_only=False).reshape(len(ids), -1)[order]


def search_blocks(vectors: DataFrame, is_query: Column, search: Callable[[pa.Table, pa.Table], pa.Table], score_type: str,
                  vector_block: int, query_block: int) -> DataFrame:
    """``query_id, vec_id, score`` as ``search(vectors, queries)`` finds them in each pair of blocks.

    Vectors of different length never meet.
    """
    vectors = vectors.withColumn("dims", F.size("vector"))
    n, asked = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    parts, query_parts = max(1, -(-n // vector_block)), max(1, -(-asked // query_block))

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))))

    keys = ["dims", "part", "query_part"]
    left = dealt(vectors, "part", parts, "query_part", query_parts).groupBy(*keys)
    right = dealt(vectors.where(is_query), "query_part", query_parts, "part", parts).groupBy(*keys)
    return left.cogroup(right).applyInArrow(search, f"query_id long, vec_id long, score {score_type}")


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller ``vec_id``, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""A corpus stored with a manifest of its shards, so that a reader can verify what it read."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The values that make up a record, in the order in which they enter its digest.
RECORD = ("title", "content", "url", "md5_id")


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, bytes and checksum of each shard; its rows arrive one after the other, sorted by digest."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"shard": shard, "rows": rows, "bytes": size, "checksum": md5.hexdigest()}], schema)

    schema = pa.schema([("shard", pa.string()), ("rows", pa.int64()), ("bytes", pa.int64()), ("checksum", pa.string())])
    shard, rows, size, md5 = None, 0, 0, None
    for batch in batches:
        runs, start = pc.run_end_encode(batch.column("shard")), 0
        for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            if md5 is None or name != shard:
                if md5 is not None:
                    yield row()
                shard, rows, size, md5 = name, 0, 0, hashlib.md5(usedforsecurity=False)
            part = batch.slice(start, end - start)
            md5.update("".join(part.column("digest").to_pylist()).encode())
            rows, size, start = rows + len(part), size + pc.sum(part.column("bytes")).as_py(), end
    if md5 is not None:
        yield row()


def shard_manifest(corpus: DataFrame, shard: str = "source_file") -> DataFrame:
    """``shard, rows, bytes, checksum`` of each shard of ``corpus``.

    ``bytes`` is the UTF-8 length of all values. The checksum covers every record with its repeats and does not depend on
    their order: it is the MD5 of the sorted record digests, and a digest is the MD5 of the values' MD5s, with ``-`` for a null.
    Only digests are shuffled; a shard's digests pass through one task as a stream, which spills to disk if it is long.
    """
    digest = F.md5(F.concat(*(F.coalesce(F.md5(c), F.lit("-")) for c in RECORD)))
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in RECORD), F.lit(0).cast("long"))
    return (corpus.select(F.col(shard).alias("shard"), digest.alias("digest"), size.alias("bytes"))
            .repartition("shard").sortWithinPartitions("shard", "digest")
            .mapInArrow(_sum_up, "shard string, rows long, bytes long, checksum string"))


def store_corpus(records: DataFrame, folder: str, shard: str = "source_file") -> DataFrame:
    """Write ``records`` and their manifest below ``folder``; returns the stored manifest."""
    records.select(*RECORD, F.col(shard).alias("shard")).write.parquet(f"{folder}/records")
    shard_manifest(records, shard).write.parquet(f"{folder}/manifest")
    return records.sparkSession.read.parquet(f"{folder}/manifest")


def differing_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the shards below ``folder`` whose records are not those of the manifest, lost and added shards included."""
    kept = spark.read.parquet(f"{folder}/manifest").select("shard", F.struct("rows", "bytes", "checksum").alias("kept"))
    read = shard_manifest(spark.read.parquet(f"{folder}/records"), "shard").select(F.col("shard").alias("name"), F.struct("rows", "bytes", "checksum").alias("read"))
    return (kept.join(read, F.col("shard").eqNullSafe(F.col("name")), "full").filter(~F.col("kept").eqNullSafe(F.col("read")))
            .select(F.coalesce("shard", "name").alias("shard")))


#: SQL (DuckDB) stating the manifest of the stored articles.
CORPUS_SHARD_MANIFEST_SQL = """
WITH records AS (
  SELECT source_file AS shard, md5(coalesce(md5(title), '-') || coalesce(md5(content), '-') || coalesce(md5(url), '-') || coalesce(md5(md5_id), '-')) AS digest,
         coalesce(strlen(title), 0) + coalesce(strlen(content), 0) + coalesce(strlen(url), 0) + coalesce(strlen(md5_id), 0) AS bytes
  FROM scraped_articles)
SELECT shard, count(*) AS rows, CAST(sum(bytes) AS BIGINT) AS bytes, md5(string_agg(digest, '' ORDER BY digest)) AS checksum FROM records GROUP BY shard
"""

"""Article files: crawler JSON arrays, JSON Lines, the keyed export and batch files."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.schemas import ARTICLE_COLUMNS, ARTICLE_SCHEMA
from newslake.session import bound_arrow_batches


def articles_json_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of the pretty-printed JSON arrays below ``path``.

    The schema is fixed, so a file whose elements all lack ``content`` still gives the
    column (null), and values are read exactly as written.
    """
    return (spark.read.schema(ARTICLE_SCHEMA).option("multiLine", True)
            .option("recursiveFileLookup", True).json(path)
            .select(*ARTICLE_COLUMNS))


def articles_jsonl_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per JSON line below ``path``; missing or null content reads as ``''``."""
    return (spark.read.schema(ARTICLE_SCHEMA).option("recursiveFileLookup", True).json(path)
            .select("title", F.coalesce("content", F.lit("")).alias("content"), "url", "md5_id"))


#: Name of the folder level that addresses the keyed export.
KEY_PREFIX = "id_prefix"


def keyed_json_export(articles: DataFrame, path: str, prefix_len: int = 2,
                      partitions: int | None = None) -> None:
    """Write articles as JSON Lines in folders ``id_prefix=<first hex digits of md5_id>``.

    Finding an id reads only its folder. Rows are range-partitioned by ``md5_id`` (and a
    hash of the rest, so a much-repeated id spreads over several tasks) which keeps the
    number of files per folder small and the write parallel. Without ``partitions`` the
    session's shuffle settings decide the number of tasks.
    """
    keys = ["md5_id", F.xxhash64(*ARTICLE_COLUMNS)]
    (articles.select(*ARTICLE_COLUMNS)
     .withColumn(KEY_PREFIX, F.substring("md5_id", 1, prefix_len))
     .repartitionByRange(*([partitions] if partitions else []), *keys)
     .write.mode("overwrite").partitionBy(KEY_PREFIX).json(path))


def keyed_json_read(spark: SparkSession, path: str, md5_id: str | None = None,
                    prefix_len: int = 2) -> DataFrame:
    """Read the keyed export; with an id, only that id's folder is listed and read.

    The prefix is declared a string, so hex prefixes such as ``12e3`` are never taken
    for numbers.
    """
    schema = T.StructType(ARTICLE_SCHEMA.fields + [T.StructField(KEY_PREFIX, T.StringType())])
    if md5_id is not None:
        folder = f"{path}/{KEY_PREFIX}={md5_id[:prefix_len]}"
        return (spark.read.schema(ARTICLE_SCHEMA).json(folder)
                .filter(F.col("md5_id") == md5_id).select(*ARTICLE_COLUMNS))
    return spark.read.schema(schema).json(path).select(*ARTICLE_COLUMNS)


def _batch_files(root: str):
    """Stream sorted records into one JSON array file per batch, batch by batch."""
    def run(batches):
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root)
        filesystem.create_dir(base, recursive=True)
        current, out, count, done = None, None, 0, []

        def close():
            if out is not None:
                out.write(b"]")
                out.close()
                done.append((current, f"batch_{current}.json", count))

        for pdf in batches:
            for row in pdf.itertuples(index=False):
                batch = int(row.batch_id)
                if batch != current:
                    close()
                    current, count = batch, 0
                    out = filesystem.open_output_stream(f"{base.rstrip('/')}/batch_{batch}.json")
                    out.write(b"[")
                record = {c: (v if isinstance(v, str) else None)
                          for c, v in zip(ARTICLE_COLUMNS, (row.title, row.content, row.url, row.md5_id))}
                out.write((b"," if count else b"") + json.dumps(record, ensure_ascii=False).encode("utf-8"))
                count += 1
            if done:
                yield pd.DataFrame(done, columns=["batch_id", "file_name", "records"])
                done.clear()
        close()
        if done:
            yield pd.DataFrame(done, columns=["batch_id", "file_name", "records"])
    return run


def batch_json_export(batched: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write each batch as ``batch_<id>.json``: one JSON array of its records in packing order.

    ``batched`` holds the article columns, ``batch_id`` and ``seq`` (the packing order).
    Batches are hash-partitioned and sorted by packing order, and each task streams its
    records into the files as they arrive, so no batch is ever held whole in memory.
    Returns ``batch_id, file_name, records``; files lie directly in ``path``.
    """
    bound_arrow_batches(batched.sparkSession)
    ordered = (batched.select("batch_id", "seq", *ARTICLE_COLUMNS)
               .repartition(*([partitions] if partitions else []), "batch_id").sortWithinPartitions("batch_id", "seq"))
    return ordered.mapInPandas(_batch_files(path), "batch_id long, file_name string, records long")


def read_batch_file(spark: SparkSession, file_path: str) -> DataFrame:
    """Read one batch file back: its records in order."""
    return (spark.read.schema(ARTICLE_SCHEMA).option("multiLine", True).json(file_path)
            .select(*ARTICLE_COLUMNS))


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name; missing columns become null, duplicates stay."""
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out

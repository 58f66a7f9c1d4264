"""Archive landing: unzip exports as they arrive and land their members as files.

A ``binaryFile`` stream picks up new ``.zip`` objects. Each micro-batch expands them
on executors, keeps per target key the member of the latest arrival (ties: greater
object key) among this batch and everything landed before, writes the winning members'
bytes to the landing folder from the executors, and then publishes a new snapshot of
the landing ledger ``target_key, object_key, size, arrived_at``. Unreadable archives
are recorded with their error. Outputs are keyed by batch id, so a replayed batch
rewrites the same files and the same snapshot.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.session import finished
from newslake.sources.archives import unzip_archives
from newslake.sources.files import OUTSIDE, file_writer

LEDGER_SCHEMA = T.StructType([
    T.StructField("target_key", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
ERROR_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def _relative_key(path_col: str, root: str) -> F.Column:
    """The object key: the file path after the raw root (with or without a scheme)."""
    root_path = re.sub(r"^file:(//)?", "", root).rstrip("/") + "/"
    return F.substring_index(F.col(path_col), root_path, -1)


def _write_members(landing: str):
    """Executor-side writer of member bytes; works for any pyarrow file system URI."""
    def run(batches):
        put = file_writer(landing)
        for pdf in batches:
            for key, body in zip(pdf["target_key"], pdf["content"]):
                put(key, bytes(body))
            yield pd.DataFrame({"target_key": pdf["target_key"]})
    return run


class ArchiveLanding:
    """The landing folder and its ledger below one root."""

    def __init__(self, spark: SparkSession, raw: str, root: str):
        self.spark = spark
        self.raw = raw.rstrip("/")
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landed"

    def ledger(self, before: int | None = None) -> DataFrame:
        """The newest completed snapshot (of batches before ``before``)."""
        done = [b for b in finished(self.spark, f"{self.root}/ledger", "batch=") if before is None or b < before]
        if not done:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/ledger/batch={done[-1]}")

    def errors(self) -> DataFrame:
        return self.spark.read.schema(ERROR_SCHEMA).parquet(f"{self.root}/errors")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.select(_relative_key("path", self.raw).alias("object_key"),
                             F.col("modificationTime").alias("arrived_at"), "content")
        members = unzip_archives(files).join(files.select("object_key", "arrived_at"), "object_key")
        outside = F.col("target_key").rlike(OUTSIDE)
        members = members.withColumn("error", F.when(outside, "path outside the landing folder").otherwise(F.col("error"))).persist()
        (members.filter(F.col("error").isNotNull()).select("object_key", "error", "arrived_at")
         .write.mode("overwrite").parquet(f"{self.root}/errors/batch={batch_id}"))
        fresh = members.filter(F.col("error").isNull())
        # Winners are chosen without their bytes, which are joined back for the new ones only. Members of one
        # archive that land at the same key are told apart by their number.
        fresh = fresh.withColumn("_member", F.monotonically_increasing_id()).persist()
        columns = ["target_key", "object_key", "size", "arrived_at"]
        before = self.ledger(before=batch_id).select(*columns, F.lit(None).cast("long").alias("_member"))
        w = Window.partitionBy("target_key").orderBy(F.col("arrived_at").desc(), F.col("object_key").desc(), F.col("_member").desc_nulls_last())
        winners = fresh.select(*columns, "_member").unionByName(before).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).persist()
        (fresh.join(winners.select("_member"), "_member", "left_semi").select("target_key", "content")
         .mapInPandas(_write_members(self.landing), "target_key string").write.format("noop")
         .mode("overwrite").save())
        (winners.select("target_key", "object_key", "size", "arrived_at")
         .write.mode("overwrite").parquet(f"{self.root}/ledger/batch={batch_id}"))
        for table in (winners, fresh, members):
            table.unpersist()

    def run(self, checkpoint: str, max_files_per_trigger: int | None = 64,
            timeout_s: float | None = None) -> DataFrame:
        reader = (self.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                  .option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.load(self.raw).writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(self.process).trigger(availableNow=True).start())
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
        return self.ledger().select("target_key", "object_key", "size")


def archive_landing(spark: SparkSession, raw: str, root: str, checkpoint: str,
                    max_files_per_trigger: int | None = 64) -> DataFrame:
    """Land every ``.zip`` under ``raw``; return ``target_key, object_key, size``.

    Archives are taken at most ``max_files_per_trigger`` per micro-batch, which bounds
    the bytes one batch unzips.
    """
    return ArchiveLanding(spark, raw, root).run(checkpoint, max_files_per_trigger)

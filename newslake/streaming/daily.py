"""The daily-volume series kept current while bronze rows stream in.

Rows are counted per export-file date in the stream's state store: one row of state
per date, so state stays small however many events arrive. There is no watermark, so
late rows for an old date update that date instead of being dropped. Each micro-batch
replaces the published series with the full current counts (complete mode), keyed by
batch id, so a restart from the checkpoint counts no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.columns import PLATINUM_FILE_PATTERN, file_date
from newslake.schemas import BRONZE_SCHEMA, FILE_COLUMN
from newslake.session import hadoop_fs


def daily_counts_stream(events: DataFrame) -> DataFrame:
    """A streaming aggregate of event rows per file date."""
    return (events.select(file_date(FILE_COLUMN, PLATINUM_FILE_PATTERN).alias("date"))
            .groupBy("date").agg(F.count(F.lit(1)).alias("news_per_day")))


def news_per_day_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        timeout_s: float | None = None, state_partitions: int = 16) -> DataFrame:
    """Stream the Parquet bronze rows at ``source`` into the series at ``output``.

    The state holds one row per date however many events arrive, so it lives in
    ``state_partitions`` partitions (fixed by the first run of a checkpoint); rows are
    partially counted per task before they reach it.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = hadoop_fs(spark, source)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        # A single-file table: watch its folder for files of that name only.
        reader = reader.option("pathGlobFilter", jpath.getName())
        source = jpath.getParent().toString()
    counts = daily_counts_stream(reader.parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("news_per_day", F.col("news_per_day").cast("bigint"))
         .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))
        marker = batch.sparkSession.createDataFrame([(batch_id,)], "batch_id long")
        marker.write.mode("overwrite").parquet(f"{output}/_current")

    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        # A streaming query takes its own copy of the session settings when it starts.
        query = (counts.writeStream.outputMode("complete")
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(publish)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    return read_series(spark, output)


def read_series(spark: SparkSession, output: str) -> DataFrame:
    """The series as last published, newest date first."""
    current = spark.read.parquet(f"{output}/_current").agg(F.max("batch_id")).first()[0]
    return (spark.read.parquet(f"{output}/batch={current}")
            .select("date", "news_per_day").orderBy(F.col("date").desc_nulls_last()))

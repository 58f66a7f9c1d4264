"""The crawl loop: lease pending URLs, fetch, extract and store, then acknowledge.

A run numbers the pending URLs once, in frontier order, and stores them by round: at most
``leases_per_round`` leases of ten (the queue's read size). Each round reads its own URLs
only, fetches them through a transport, turns the answers into articles and writes them,
and only then appends an outcome for every URL taken to the ledger. Both outputs are
partitioned by round and replaced as a whole, so a restarted round rewrites the same rows
instead of adding new ones. A restarted run goes on with the rounds that are still open
and then looks for URLs that were queued since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.functions.columns import SOUTH_AMERICA_FIPS, md5_id
from newslake.operators.crawl import frontier
from newslake.operators.extract import judged_pages, page_parts
from newslake.operators.layers import region_filter
from newslake.operators.ordering import chunk_of, with_positions
from newslake.session import finished, list_dirs

LEASE_SIZE = 10
#: A restart repeats at most one round of this many leases.
LEASES_PER_ROUND = 10_000

LEDGER_SCHEMA = T.StructType([
    T.StructField("md5_id", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("lease", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("round", T.LongType())])
ARTICLE_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("md5_id", T.StringType()),
    T.StructField("round", T.LongType())])


class CrawlLoop:
    """Articles and ledger of a crawl below one root folder."""

    def __init__(self, spark: SparkSession, root: str, transport, lease_size: int = LEASE_SIZE,
                 leases_per_round: int | None = LEASES_PER_ROUND):
        self.spark = spark
        self.root = root.rstrip("/")
        self.transport = transport
        self.lease_size = lease_size
        self.leases_per_round = leases_per_round

    def _rounds(self, name: str) -> list[int]:
        return finished(self.spark, f"{self.root}/{name}", "round=")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        rounds = self._rounds(name)
        if not rounds:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        return rows.filter(F.col("round").isin(rounds)) if len(rounds) <= rounds[-1] else rows.filter(F.col("round") <= rounds[-1])

    def ledger(self) -> DataFrame:
        """Outcomes of all completed rounds."""
        return self._read("ledger", LEDGER_SCHEMA)

    def articles(self) -> DataFrame:
        """Articles of all completed rounds."""
        return self._read("articles", ARTICLE_SCHEMA)

    def pending(self, queue: DataFrame, before: int | None = None) -> DataFrame:
        """Frontier items without an outcome in the ledger (of rounds before ``before``)."""
        done = self.ledger()
        if before is not None:
            done = done.filter(F.col("round") < before)
        return frontier(queue).join(done.select("md5_id"), "md5_id", "left_anti")

    def _frontier(self, pending: DataFrame) -> DataFrame:
        return with_positions(pending, ["md5_id", "url"], name="pos").withColumn("lease", chunk_of("pos", self.lease_size))

    def _plan_rounds(self, queue: DataFrame, first: int) -> None:
        """Store the pending URLs of ``queue`` by the round that will take them, from round ``first`` on."""
        rows = self._frontier(self.pending(queue))
        number = chunk_of("pos", self.lease_size * self.leases_per_round) if self.leases_per_round else F.lit(0)
        (rows.withColumn("round", number + first).write.mode("overwrite").partitionBy("round")
         .parquet(f"{self.root}/frontier/start={first}"))

    def _open_rounds(self) -> dict[int, str]:
        """Rounds of the last plan that the ledger lacks, and where their URLs are stored."""
        plans = finished(self.spark, f"{self.root}/frontier", "start=")
        if not plans:
            return {}
        folder, done = f"{self.root}/frontier/start={plans[-1]}", set(self._rounds("ledger"))
        planned = sorted(int(name.removeprefix("round=")) for name in list_dirs(self.spark, folder) if name.startswith("round="))
        return {r: f"{folder}/round={r}" for r in planned if r not in done}

    def run_round(self, queue: DataFrame, round_id: int) -> int:
        """Crawl what is pending of ``queue`` as one round; returns the number of URLs taken."""
        pending = self.pending(queue, before=round_id)
        if self.leases_per_round:
            pending = pending.orderBy("md5_id", "url").limit(self.lease_size * self.leases_per_round)
        return self._crawl(self._frontier(pending).checkpoint(eager=True), round_id)

    def _crawl(self, taken: DataFrame, round_id: int) -> int:
        n = taken.count()
        if n == 0:
            return 0
        got = self.transport.fetch(taken.select("url").distinct()).checkpoint(eager=True)  # each URL is requested once
        pages = (got.select("url", F.decode("body", "UTF-8").alias("html"))
                 .join(taken.select("url", "md5_id", "lease", "pos"), "url")
                 .withColumn("fetch_id", F.col("pos")))
        judged = judged_pages(page_parts(pages))
        outcome = (pages.select("fetch_id", "md5_id", "url", "lease", F.col("html").isNull().alias("no_html"))
                   .join(judged, "fetch_id", "left")
                   .select("md5_id", "url", "lease", "title", "content",
                           F.when(F.col("no_html"), F.lit("fetch_failed"))
                           .when(F.col("is_error"), F.lit("error_page"))
                           .when(F.col("content").isNull() | (F.col("content") == ""), F.lit("empty"))
                           .otherwise(F.lit("saved")).alias("outcome"))
                   .checkpoint(eager=True))
        # Articles first, then the acknowledgements: a crash between them replays the round.
        (outcome.filter(F.col("outcome") == "saved")
         .select(F.when(F.col("title").isNull() | (F.col("title") == ""), F.lit("untitled"))
                 .otherwise(F.col("title")).alias("title"), "content", "url", "md5_id")
         .write.mode("overwrite").parquet(f"{self.root}/articles/round={round_id}"))
        (outcome.select("md5_id", "url", F.col("lease").cast("bigint"), "outcome")
         .write.mode("overwrite").parquet(f"{self.root}/ledger/round={round_id}"))
        return n

    def run(self, queue: DataFrame, max_rounds: int | None = None) -> DataFrame:
        """Crawl until nothing is pending (or ``max_rounds``); return the ledger."""
        rounds = 0
        while True:
            waiting = self._open_rounds()
            if not waiting:
                self._plan_rounds(queue, max(self._rounds("ledger"), default=-1) + 1)
                waiting = self._open_rounds()
            if not waiting:
                return self.ledger()
            for round_id, folder in waiting.items():
                if rounds == max_rounds:
                    return self.ledger()
                self._crawl(self.spark.read.parquet(folder), round_id)
                rounds += 1

    def stream(self, queue_path: str, queue_schema, checkpoint: str, timeout_s: float | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
        """Crawl work items as their files land in ``queue_path`` (Parquet).

        Each micro-batch is one round with the batch id as round id, so a batch the
        stream replays after a failure rewrites its own round instead of adding one.
        """
        reader = self.spark.readStream.schema(queue_schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.parquet(queue_path).writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda batch, batch_id: self.run_round(batch, batch_id))
                 .trigger(availableNow=True).start())
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
        return self.ledger()


def crawl_cycle(spark: SparkSession, queue: DataFrame, transport, root: str,
                leases_per_round: int | None = LEASES_PER_ROUND) -> DataFrame:
    """Crawl the pending frontier of ``queue``; the ledger: ``md5_id, url, outcome``."""
    loop = CrawlLoop(spark, root, transport, leases_per_round=leases_per_round)
    return loop.run(queue).select("md5_id", "url", "outcome")


def queue_new_urls(urls: DataFrame, queue: DataFrame, root: str) -> DataFrame:
    """Add to the queue what it never held; returns all work items added below ``root`` so far.

    ``urls`` and ``queue`` have ``url``, compared exactly. Each call stores its new items as one batch, so a
    URL is queued once however often it comes, and a call that is stopped adds nothing.
    """
    spark = urls.sparkSession
    batches = finished(spark, root, "batch=")
    known = queue.select("url")
    if batches:
        known = known.union(spark.read.parquet(*(f"{root}/batch={b}" for b in batches)).select("url"))
    number = batches[-1] + 1 if batches else 0
    (urls.select("url").distinct().join(known, "url", "left_anti")
     .select(md5_id("url").alias("md5_id"), "url", F.current_timestamp().alias("enqueued_at"))
     .write.mode("overwrite").parquet(f"{root}/batch={number}"))
    return spark.read.parquet(*(f"{root}/batch={b}" for b in [*batches, number]))


def crawl_new_citations(spark: SparkSession, events: DataFrame, queue: DataFrame, transport, root: str, codes=SOUTH_AMERICA_FIPS,
                        leases_per_round: int | None = LEASES_PER_ROUND) -> DataFrame:
    """Queue the web addresses that the region's events cite and ``queue`` never held, crawl them and store the articles.

    One row per new citation: ``md5_id, url, outcome, title, content``; title and content are null unless the
    outcome is ``saved``. Queue, articles and ledger are kept below ``root``: running again on the same events
    queues, fetches and stores nothing more.
    """
    cited = region_filter(events, codes).filter(F.col("sourceurl").rlike(r"\A(?i:https?)://")).select(F.col("sourceurl").alias("url"))
    items = queue_new_urls(cited, queue, f"{root}/queue")
    loop = CrawlLoop(spark, f"{root}/crawl", transport, leases_per_round=leases_per_round)
    return (loop.run(items).select("md5_id", "url", "outcome")
            .join(loop.articles().select("md5_id", "title", "content"), "md5_id", "left"))

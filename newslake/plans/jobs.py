"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the raw tables it needs from ``<data_dir>/<table>.parquet`` (or a
folder of Parquet files of that name), runs the library's DataFrame operators on them
and returns the result lazily. Jobs that publish tables or files write below a fresh
folder of the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.operators import layers, planning, series
from newslake.schemas import DEFAULT_NAMESPACE
from newslake.session import checkpoint_root, fresh_dir, ship_package
from newslake.sources.catalog import Lake

#: Parameters of the stock jobs.
BACKFILL_START = "2023-08-13"
BACKFILL_END = "2024-08-14"
EXPORT_SITE = "http://data.feed-mirror.example"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table of ``data_dir``."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze event rows."""
    return table(spark, data_dir, "news_events")


# --- event layers ---------------------------------------------------------------

def news_per_day(spark, data_dir):
    return layers.news_per_day(bronze(spark, data_dir))


def total_database_size(spark, data_dir):
    return layers.total_database_size(bronze(spark, data_dir))


def region_filter(spark, data_dir):
    return layers.region_filter(bronze(spark, data_dir))


def geo_points(spark, data_dir):
    return layers.geo_points(bronze(spark, data_dir))


def event_sample(spark, data_dir):
    return layers.event_sample(bronze(spark, data_dir))


def unique_urls(spark, data_dir):
    return layers.unique_urls(bronze(spark, data_dir))


def unique_urls_filtered(spark, data_dir):
    return layers.unique_urls_filtered(bronze(spark, data_dir))


def gold_events(spark, data_dir):
    events = bronze(spark, data_dir)
    return layers.gold_events(events, layers.unique_urls(events))


def gold_articles(spark, data_dir):
    events = bronze(spark, data_dir)
    gold = layers.gold_events(events, layers.unique_urls(events))
    return layers.gold_articles(gold, table(spark, data_dir, "scraped_articles"))


def country_news_per_day(spark, data_dir):
    return layers.country_news_per_day(bronze(spark, data_dir))


def rescued_rows_per_file(spark, data_dir):
    return layers.rescued_rows_per_file(bronze(spark, data_dir))


def report_lag_per_day(spark, data_dir):
    return layers.report_lag_per_day(bronze(spark, data_dir))


def approx_distinct_urls_per_day(spark, data_dir):
    return layers.approx_distinct_urls_per_day(bronze(spark, data_dir))


# --- layer refreshes -------------------------------------------------------------

def _lake(spark) -> Lake:
    return Lake(spark, fresh_dir(spark, "lake"))


def silver_refresh(spark, data_dir):
    from newslake.plans.refresh import silver_refresh as run
    return run(_lake(spark), bronze(spark, data_dir))


def current_events(spark, data_dir):
    """Refresh the silver event table and return it."""
    from newslake.plans.refresh import events_refresh
    return events_refresh(_lake(spark), bronze(spark, data_dir))


def country_briefing(spark, data_dir):
    from newslake.operators import events
    return events.country_briefing(current_events(spark, data_dir), _articles(spark, data_dir))


def conflict_warnings(spark, data_dir):
    from newslake.operators import events
    return events.conflict_warnings(current_events(spark, data_dir))


def question_events(spark, data_dir):
    from newslake.operators import events
    return events.question_events(knn_cosine(spark, data_dir), current_events(spark, data_dir))


def gold_refresh(spark, data_dir):
    from newslake.plans.refresh import gold_refresh as run, silver_refresh as silver
    lake = _lake(spark)
    events = bronze(spark, data_dir)
    silver(lake, events)
    return run(lake, events)


def platinum_refresh(spark, data_dir):
    from newslake.plans.refresh import platinum_refresh as run
    return run(_lake(spark), bronze(spark, data_dir))


def table_scan(spark, data_dir):
    from newslake.plans.refresh import publish_all
    lake = _lake(spark)
    publish_all(lake, bronze(spark, data_dir))
    return lake.table_scan()


def table_overwrite(spark, data_dir):
    events = bronze(spark, data_dir)
    lake = _lake(spark)
    urls = layers.unique_urls(events)
    lake.overwrite(urls, "silver", "urls")
    return lake.overwrite(layers.gold_events(events, urls), "silver", "urls", merge_schema=True)


# --- daily series ------------------------------------------------------------------

def _daily(spark, data_dir):
    """The daily series, computed once and cut from its lineage (it is one row per day,
    and the statistics read it several times)."""
    checkpoint_root(spark)
    return layers.news_per_day(bronze(spark, data_dir)).checkpoint(eager=True)


def headline_metrics(spark, data_dir):
    return series.headline_metrics(_daily(spark, data_dir))


def daily_histogram(spark, data_dir):
    return series.daily_histogram(_daily(spark, data_dir))


def day_month_heatmap(spark, data_dir):
    return series.day_month_heatmap(_daily(spark, data_dir))


def daily_box_stats(spark, data_dir):
    return series.daily_box_stats(_daily(spark, data_dir))


def moving_average(spark, data_dir):
    return series.moving_average(_daily(spark, data_dir))


def trailing_ranges(spark, data_dir):
    return series.trailing_ranges(_daily(spark, data_dir))


def country_moving_average(spark, data_dir):
    daily = (layers.country_news_per_day(bronze(spark, data_dir))
             .filter(F.col("country").isNotNull()))
    return series.moving_average(daily, by=["country"]).select("country", "date", "news_per_day", "ma")


def status_dashboard(spark, data_dir):
    from newslake.plans.dashboard import status_dashboard as run
    return run(_daily(spark, data_dir))


# --- acquisition planning ------------------------------------------------------------

def manifest_parse(spark, data_dir):
    return planning.manifest_parse(table(spark, data_dir, "listing_pages"))


def manifest_range(spark, data_dir):
    return planning.manifest_range(planning.manifest_parse(table(spark, data_dir, "listing_pages")),
                                   BACKFILL_START, BACKFILL_END)


def backfill_plan(spark, data_dir):
    """The plan; its download requests are written as JSON Lines below the checkpoint folder."""
    plan = planning.backfill_plan(table(spark, data_dir, "listing_pages"), BACKFILL_START, BACKFILL_END)
    planning.backfill_requests(plan).write.json(fresh_dir(spark, "backfill-requests"))
    return plan


def work_chunks(spark, data_dir):
    return (planning.work_chunks(table(spark, data_dir, "url_queue"), ["enqueued_at", "message_id"],
                                 keep=["message_id", "enqueued_at"])
            .select("message_id", F.col("position").cast("bigint"), "chunk"))


def daily_file_plan(spark, data_dir):
    return planning.daily_file_plan(table(spark, data_dir, "download_requests"), EXPORT_SITE)


# --- pages and crawl ------------------------------------------------------------------

def _pages(spark, data_dir):
    return table(spark, data_dir, "fetched_pages")


def page_titles(spark, data_dir):
    from newslake.operators import extract
    return extract.page_titles(extract.page_parts(_pages(spark, data_dir)))


def page_content(spark, data_dir):
    from newslake.operators import extract
    return extract.page_content(extract.page_parts(_pages(spark, data_dir)))


def error_page_filter(spark, data_dir):
    from newslake.operators import extract
    return extract.error_page_filter(extract.page_titles(extract.page_parts(_pages(spark, data_dir))))


def clean_text(spark, data_dir):
    from newslake.operators import extract
    return extract.clean_text(extract.page_content(extract.page_parts(_pages(spark, data_dir))))


def attach_url_ids(spark, data_dir):
    from newslake.operators import extract
    return extract.attach_url_ids(_pages(spark, data_dir), table(spark, data_dir, "url_queue"))


def article_records(spark, data_dir):
    from newslake.operators import extract
    return extract.article_records(_pages(spark, data_dir), table(spark, data_dir, "url_queue"))


def url_status(spark, data_dir):
    from newslake.operators import crawl
    return crawl.url_status(_pages(spark, data_dir))


def crawl_run_stats(spark, data_dir):
    from newslake.operators import crawl
    return crawl.crawl_run_stats(crawl.crawl_outcomes(_pages(spark, data_dir)))


def crawl_ledger_history(spark, data_dir):
    from newslake.operators import crawl
    return crawl.crawl_ledger_history(crawl.crawl_outcomes(_pages(spark, data_dir)))


def pending_urls(spark, data_dir):
    from newslake.operators import crawl
    return crawl.pending_urls(table(spark, data_dir, "url_queue"),
                              crawl.acknowledged_ids(_pages(spark, data_dir)))


def frontier_head(spark, data_dir):
    from newslake.operators import crawl
    pending = crawl.pending_urls(table(spark, data_dir, "url_queue"),
                                 crawl.acknowledged_ids(_pages(spark, data_dir)))
    return crawl.frontier_head(pending, 10)


# --- articles, tokens and batches --------------------------------------------------------

def _articles(spark, data_dir):
    return table(spark, data_dir, "scraped_articles")


def token_counts(spark, data_dir):
    from newslake.operators import batching
    return batching.token_counts(_articles(spark, data_dir)).select("md5_id", "url", "scraped_at", "tokens")


def _batched(spark, data_dir, carry=("md5_id", "url", "scraped_at")):
    from newslake.operators import batching
    counted = batching.token_counts(_articles(spark, data_dir))
    return batching.token_batches(counted, batching.article_order(), carry=list(carry))


def token_batches(spark, data_dir):
    return _batched(spark, data_dir).select("md5_id", "url", "scraped_at", "tokens", "batch_id")


def batch_token_totals(spark, data_dir):
    from newslake.operators import batching
    return batching.batch_token_totals(_batched(spark, data_dir))


def batch_json_export(spark, data_dir):
    from newslake.sources.articles import batch_json_export as export
    batched = _batched(spark, data_dir, ("title", "content", "url", "md5_id"))
    return export(batched, fresh_dir(spark, "batches"))


def keyed_json_export(spark, data_dir):
    from newslake.sources.articles import keyed_json_export as export, keyed_json_read
    path = fresh_dir(spark, "keyed")
    export(_articles(spark, data_dir), path)
    return keyed_json_read(spark, path)


def article_cards(spark, data_dir):
    from newslake.operators import search
    return search.article_cards(_articles(spark, data_dir))


# --- vectors and search ------------------------------------------------------------------

def _index(spark, data_dir):
    """The stored vector index of ``article_vectors``; the first job that needs it makes it."""
    from newslake.operators.vectors import VectorIndex
    from newslake.plans.published import published, source
    updates = table(spark, data_dir, "article_vectors")
    folder = published(spark, "vectors", [source(data_dir, "article_vectors")], lambda made: VectorIndex(spark, made).upsert(updates))
    return VectorIndex(spark, folder).current()


def vector_upsert(spark, data_dir):
    """Upsert the vector updates into a new index (created when absent); the rejects
    are stored beside the snapshot."""
    from newslake.operators.vectors import VectorIndex
    index = VectorIndex(spark, fresh_dir(spark, "index"))
    index.upsert(table(spark, data_dir, "article_vectors"))
    return index.current().select("namespace", "id", "embedding", "version")


def vector_index_stats(spark, data_dir):
    from newslake.operators import vectors
    return vectors.vector_index_stats(_index(spark, data_dir))


def articles_missing_vectors(spark, data_dir):
    from newslake.operators import vectors
    return vectors.articles_missing_vectors(_articles(spark, data_dir), _index(spark, data_dir))


def vector_index_drift(spark, data_dir):
    """Counts per namespace; the changed vectors are listed as Parquet below the checkpoint folder."""
    from newslake.operators import vectors
    index = _index(spark, data_dir)
    folder = fresh_dir(spark, "vector-drift")
    vectors.vector_text_states(index, _articles(spark, data_dir)).write.parquet(f"{folder}/states")
    states = spark.read.parquet(f"{folder}/states")
    states.filter("state = 'changed'").select("namespace", "id").orderBy("namespace", "id").write.parquet(f"{folder}/changed")
    return vectors.vector_index_drift(states)


def knn_cosine(spark, data_dir):
    from newslake.operators import search
    return search.knn_cosine(_index(spark, data_dir), table(spark, data_dir, "questions"))


def ann_search(spark, data_dir):
    from newslake.operators import search
    return search.ann_search(_index(spark, data_dir), table(spark, data_dir, "questions"))


def lookup_articles(spark, data_dir):
    from newslake.operators import search
    hits = search.knn_cosine(_index(spark, data_dir), table(spark, data_dir, "questions"))
    return search.lookup_articles(hits.select("question_id", "rank", "id"), _articles(spark, data_dir))


def question_search(spark, data_dir):
    from newslake.operators import search
    return search.question_search(_index(spark, data_dir), table(spark, data_dir, "questions"),
                                  _articles(spark, data_dir))


def search_hit_cards(spark, data_dir):
    from newslake.operators import search
    return search.search_hit_cards(question_search(spark, data_dir))


def summary_requests(spark, data_dir):
    from newslake.operators import search
    return search.summary_requests(question_search(spark, data_dir))


def summary_generation(spark, data_dir):
    from newslake.operators import search
    return search.summary_generation(summary_requests(spark, data_dir))


def tool_search_strings(spark, data_dir):
    from newslake.operators import search
    return search.tool_search_strings(table(spark, data_dir, "tool_requests"))


def embed_documents(spark, data_dir):
    from newslake.operators import vectors
    docs = (_articles(spark, data_dir).filter(F.col("content").isNotNull() & (F.col("content") != ""))
            .groupBy("md5_id").agg(F.min("content").alias("content")))
    return vectors.embed_documents(docs).select("md5_id", "embedding")


def _article_index(spark, data_dir):
    """The stored index of the articles' texts under the default embedder, made by the first search."""
    from newslake.operators import vectors
    from newslake.plans.published import published, source

    def build(folder):
        docs = (_articles(spark, data_dir).filter(F.col("content").isNotNull() & (F.col("content") != ""))
                .groupBy("md5_id").agg(F.min("content").alias("content")))
        embedded = (vectors.embed_documents(docs)
                    .select(F.lit(DEFAULT_NAMESPACE).alias("namespace"), F.col("md5_id").alias("id"), "embedding", F.lit(1).cast("long").alias("version")))
        vectors.VectorIndex(spark, folder).upsert(embedded.checkpoint())

    folder = published(spark, "article-texts", [source(data_dir, "scraped_articles")], build)
    return vectors.VectorIndex(spark, folder).current()


def topic_retrieval(spark, data_dir):
    from newslake.plans.indexing import topic_retrieval as run
    return run(table(spark, data_dir, "tool_requests"), _article_index(spark, data_dir),
               _articles(spark, data_dir))


def semantic_search(spark, data_dir):
    from newslake.plans.indexing import semantic_search as run
    return run(table(spark, data_dir, "questions"), _article_index(spark, data_dir), _articles(spark, data_dir))


def vector_index_refresh(spark, data_dir):
    """Bring the index of ``article_vectors`` up to date with the articles; the batch report is stored beside it."""
    from newslake.operators.vectors import VectorIndex
    from newslake.plans.indexing import vector_index_refresh as run
    folder = fresh_dir(spark, "index")
    index = VectorIndex(spark, folder)
    index.upsert(table(spark, data_dir, "article_vectors"))
    actions, report = run(_articles(spark, data_dir), index)
    report.write.parquet(f"{folder}/report")
    return actions


def vector_index_build(spark, data_dir):
    from newslake.operators.vectors import VectorIndex
    from newslake.plans.indexing import vector_index_build as run
    index = VectorIndex(spark, fresh_dir(spark, "index"))
    return run(_articles(spark, data_dir), index)


# --- archives and streams ----------------------------------------------------------------

def unzip_archives(spark, data_dir):
    from newslake.sources.archives import unzip_archives as run
    return run(table(spark, data_dir, "archives"))


def news_per_day_stream(spark, data_dir):
    from newslake.streaming.daily import news_per_day_stream as run
    work = fresh_dir(spark, "daily-stream")
    return run(spark, f"{data_dir.rstrip('/')}/news_events.parquet", f"{work}/series", f"{work}/checkpoint")


# --- checks of the data ------------------------------------------------------------------

def events_profile(spark, data_dir):
    from newslake.operators.monitoring import column_profile
    return column_profile(bronze(spark, data_dir))


def source_funnel(spark, data_dir):
    """Cited articles per news site and stage; the list of articles with their stages is stored."""
    from newslake.operators import monitoring
    folder = fresh_dir(spark, "source-funnel")
    monitoring.cited_article_stages(bronze(spark, data_dir), table(spark, data_dir, "url_queue"), table(spark, data_dir, "fetched_pages"),
                                    _articles(spark, data_dir), _index(spark, data_dir)).write.parquet(f"{folder}/articles")
    return monitoring.source_funnel(spark.read.parquet(f"{folder}/articles"))


def corpus_shard_manifest(spark, data_dir):
    """Store the articles as a corpus with its manifest, and the names of shards that read back otherwise."""
    from newslake.sources.manifests import differing_shards, store_corpus
    folder = fresh_dir(spark, "corpus")
    manifest = store_corpus(_articles(spark, data_dir), folder)
    differing_shards(spark, folder).write.parquet(f"{folder}/differing")
    return manifest


def events_enrich(spark, data_dir):
    return layers.events_enrich(bronze(spark, data_dir))


def layer_tables(spark, data_dir):
    """Create the layer schemas and the commented bronze table, load bronze, describe it."""
    from newslake.sources.catalog import layer_tables as create
    lake = _lake(spark)
    create(spark, lake.root)
    lake.append(bronze(spark, data_dir), "bronze", "events")
    return lake.describe("bronze", "events")

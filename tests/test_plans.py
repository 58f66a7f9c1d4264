import datetime
import os

from newslake.operators import layers, vectors
from newslake.plans.dashboard import status_dashboard
from newslake.plans.indexing import vector_index_build
from newslake.plans.refresh import publish_all
from newslake.sources.catalog import Lake
from newslake.streaming.daily import news_per_day_stream


def test_overwrite_widens_and_replaces(spark, scratch):
    lake = Lake(spark, scratch)
    lake.overwrite(spark.createDataFrame([("u1", "a"), ("u2", "b")], "sourceurl string, md5_id string"),
                   "silver", "t")
    wide = spark.createDataFrame([("c", "u3", "c", "c")], "md5_id string, sourceurl string, content string, title string")
    out = lake.overwrite(wide, "silver", "t", merge_schema=True)
    assert out.columns == ["sourceurl", "md5_id", "content", "title"]
    assert [tuple(r) for r in out.collect()] == [("u3", "c", "c", "c")]
    again = lake.overwrite(wide, "silver", "t", merge_schema=True)
    assert [tuple(r) for r in again.collect()] == [("u3", "c", "c", "c")]


def test_publish_all_lists_seven_tables(spark, scratch, data_root):
    bronze = spark.read.parquet(os.path.join(data_root, "sf0.001", "news_events.parquet"))
    lake = Lake(spark, scratch)
    publish_all(lake, bronze)
    rows = {r["table_name"]: r["row_count"] for r in lake.table_scan().collect()}
    assert set(rows) == {"bronze.events", "silver.unique_urls", "silver.unique_urls_filtered",
                         "gold.geo_filtered", "gold.events", "platinum.news_per_day",
                         "platinum.total_database_size"}
    assert rows["bronze.events"] == bronze.count() and rows["platinum.total_database_size"] == 1
    assert spark.table("bronze.events").count() == bronze.count()


def test_bronze_table_has_comments(spark, scratch, data_root):
    lake = Lake(spark, scratch)
    lake.create_bronze()
    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "news_events.parquet"))
    lake.append(events, "bronze", "events")
    lake.append(events, "bronze", "events")
    described = {r["col_name"]: r["comment"] for r in lake.describe("bronze", "events").collect()}
    assert described["sourceurl"] and "_rescued_data" in described
    assert spark.table("bronze.events").count() == 2 * events.count()


def test_stream_series_restarts_without_double_counting(spark, scratch, data_root):
    src = os.path.join(data_root, "sf0.001", "news_events.parquet")
    want = {r["date"]: r["news_per_day"] for r in layers.news_per_day(spark.read.parquet(src)).collect()}
    first = {r["date"]: r["news_per_day"] for r in
             news_per_day_stream(spark, src, f"{scratch}/out", f"{scratch}/ck").collect()}
    again = {r["date"]: r["news_per_day"] for r in
             news_per_day_stream(spark, src, f"{scratch}/out", f"{scratch}/ck").collect()}
    assert first == want and again == want


def test_index_build_isolates_bad_batches(spark, scratch):
    # Made-up articles for the test.
    arts = spark.createDataFrame(
        [(f"t{i}", ("word " * (30 if i != 3 else 5)).strip(), f"u{i}", f"m{i}",
          datetime.datetime(2024, 1, 1, 0, i), "f") for i in range(6)],
        "title string, content string, url string, md5_id string, scraped_at timestamp, source_file string")

    def flaky(texts):
        if any(len(t.split()) == 5 for t in texts):
            raise RuntimeError("model refused the batch")
        return [[1.0] + [0.0] * 1535 for _ in texts]

    index = vectors.VectorIndex(spark, scratch)
    report = vector_index_build(arts, index, embedder=flaky, budget=60).collect()
    failed = [r for r in report if r["status"] == "failed"]
    assert len(failed) == 1 and "refused" in failed[0]["error"]
    stored = index.current().count()
    assert stored == sum(r["records"] for r in report if r["status"] == "upserted") and stored > 0


def test_dashboard_panels(spark):
    daily = spark.createDataFrame([(datetime.date(2024, 1, d), d) for d in range(1, 11)],
                                  "date date, news_per_day long")
    panels = {r["panel"] for r in status_dashboard(daily).collect()}
    assert panels == {"headline", "histogram", "heatmap", "box", "moving_average", "range"}


def test_semantic_search_finds_the_matching_article(spark):
    from newslake.plans.indexing import semantic_search
    # Made-up articles and question for the test.
    arts = spark.createDataFrame([("River flood", "river flood bridge storm warning", "u1", "m1"),
                                  ("Budget vote", "budget vote council tax increase", "u2", "m2")],
                                 "title string, content string, url string, md5_id string")
    index = vectors.embed_documents(arts).selectExpr("'ns1' AS namespace", "md5_id AS id", "embedding")
    questions = spark.createDataFrame([(1, "council vote on the budget and tax")], "question_id long, question string")
    top = semantic_search(questions, index, arts, k=1).collect()
    assert [(r["id"], r["title"]) for r in top] == [("m2", "Budget vote")]

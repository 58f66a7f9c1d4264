import os

from pyspark.sql import functions as F

from newslake.operators import layers
from newslake.schemas import BRONZE_SCHEMA


def _bronze(spark, rows):
    """Bronze rows from (sourceurl, country, file path, sqldate); other feed columns null."""
    full = []
    for url, country, path, sqldate in rows:
        rec = {c.name: None for c in BRONZE_SCHEMA.fields}
        rec.update(sourceurl=url, actiongeo_countrycode=country, input_file_name=path, sqldate=sqldate,
                   globaleventid=str(len(full)))
        full.append(tuple(rec[c.name] for c in BRONZE_SCHEMA.fields))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_urls_and_gold_join(spark):
    b = _bronze(spark, [("u", "BR", "/x/events/20240814.export.CSV", None),
                        ("u", "BR", "/x/events/20240814.export.CSV", None),
                        (None, "AR", "/x/events/20240814.export.CSV", None)])
    urls = layers.unique_urls(b)
    assert urls.count() == 2
    gold = layers.gold_events(b, urls).collect()
    assert len(gold) == 1 and gold[0]["title"] == gold[0]["md5_id"] == gold[0]["content"]


def test_date_comes_from_file_name(spark):
    b = _bronze(spark, [("u", None, "s3://b/events/20240814.export.CSV", "20230101"),
                        ("v", None, "s3://b/events_backfill/20240813.export.CSV", "20240813"),
                        ("w", None, "s3://b/events/20241345.export.CSV", "20240813")])
    rows = layers.news_per_day(b).collect()
    assert [(str(r["date"]), r["news_per_day"]) for r in rows] == [("2024-08-14", 1), ("None", 2)]


def test_region_is_exact(spark):
    b = _bronze(spark, [("a", "BL", "p", None), ("b", "BO", "p", None), ("c", "br", "p", None),
                        ("d", None, "p", None), ("e", " BR", "p", None)])
    assert [r["sourceurl"] for r in layers.region_filter(b).collect()] == ["a"]


def test_geo_points_keep_unparsable(spark):
    b = _bronze(spark, [("a", "BR", "p", None)]).withColumn("actiongeo_lat", F.lit("n/a")) \
        .withColumn("actiongeo_long", F.lit("-47.5"))
    r = layers.geo_points(b).first()
    assert r["lat"] is None and r["lon"] == -47.5


def test_sample_is_stable_and_full_at_one(spark):
    b = _bronze(spark, [(f"u{i}", None, "p", None) for i in range(200)])
    one = layers.event_sample(b, 0.3).orderBy("globaleventid").collect()
    two = layers.event_sample(b.repartition(7), 0.3).orderBy("globaleventid").collect()
    assert one == two and 20 < len(one) < 100
    assert layers.event_sample(b, 1.0).count() == 200


def test_counts_sum_to_total_on_data(spark, data_root):
    b = spark.read.parquet(os.path.join(data_root, "sf0.001", "news_events.parquet"))
    total = layers.total_database_size(b).first()[0]
    assert layers.news_per_day(b).agg(F.sum("news_per_day")).first()[0] == total
    assert layers.country_news_per_day(b).agg(F.sum("news_per_day")).first()[0] == total
    per_file = layers.rescued_rows_per_file(b)
    assert per_file.agg(F.sum("rows")).first()[0] == total


def test_approx_distinct_is_close(spark, data_root):
    b = spark.read.parquet(os.path.join(data_root, "sf0.01", "news_events.parquet"))
    approx = {r["date"]: r["urls"] for r in layers.approx_distinct_urls_per_day(b).collect()}
    exact = (b.withColumn("date", layers.file_date("input_file_name"))
             .groupBy("date").agg(F.countDistinct("sourceurl").alias("n")).collect())
    for r in exact:
        assert abs(approx[r["date"]] - r["n"]) <= max(1, 0.05 * r["n"])


def test_enrich_uses_the_silver_file_pattern(spark):
    b = _bronze(spark, [("u", None, "s3://b/events_backfill/20240813.export.CSV", None), (None, None, "x", None)])
    rows = layers.events_enrich(b).select("date", "md5_id").collect()
    assert str(rows[0]["date"]) == "2024-08-13" and rows[0]["md5_id"] == "7b774effe4a349c6dd82ad4f4f21d34c"
    assert rows[1]["date"] is None and rows[1]["md5_id"] is None


def test_report_lag_buckets(spark):
    rows = [("a", None, "s3://b/events/20240814.export.CSV", d)
            for d in ("20240814", "20240810", "20240720", "20231001", "20200101", "junk", "20240815")]
    out = layers.report_lag_per_day(_bronze(spark, rows)).first()
    assert (out["rows"], out["same_day"], out["within_week"], out["within_month"], out["within_year"],
            out["older"], out["undated_or_ahead"]) == (7, 1, 1, 1, 1, 1, 2)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    b = spark.read.parquet(os.path.join(data_root, "sf0.01", "news_events.parquet"))
    spread = b.repartition(7)
    for job in (layers.news_per_day, layers.unique_urls, layers.country_news_per_day,
                layers.rescued_rows_per_file, layers.report_lag_per_day):
        one = sorted(map(tuple, job(b).collect()), key=repr)
        seven = sorted(map(tuple, job(spread).collect()), key=repr)
        assert one == seven, job.__name__
    urls = layers.unique_urls(b)
    assert sorted(map(tuple, layers.gold_events(b, urls).collect())) == sorted(
        map(tuple, layers.gold_events(spread, layers.unique_urls(spread)).collect()))

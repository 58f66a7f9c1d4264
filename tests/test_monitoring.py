"""Column profiles, the path of cited articles and shard manifests, on rows made up for each case."""

import pytest
from pyspark.sql import functions as F

from newslake.operators import monitoring
from newslake.sources import manifests


def test_profile_of_odd_columns(spark):
    rows = spark.createDataFrame([("b", " ", None), ("a", "", None), ("B", "-1.50", None), ("a", "1.", None), ("b", "é7", None)], "`x.y` string, t string, none string")
    got = {r.column_name: tuple(r)[1:] for r in monitoring.column_profile(rows).collect()}
    assert got == {"x.y": (5, 0, 0, 3, 1, 1, "a", 2), "t": (5, 2, 1, 5, 0, 5, "", 1), "none": (0, 0, 0, 0, None, None, None, 0)}
    assert {tuple(r)[1:] for r in monitoring.column_profile(rows.limit(0)).collect()} == {(0, 0, 0, 0, None, None, None, 0)}


def test_each_cited_article_counts_at_its_furthest_stage(spark):
    urls = [f"https://Site.example{end}" for end in ("", "/1", "?2", "#3", "/4", "/5")]

    def table(*rows, schema):
        return spark.createDataFrame([*rows, *rows], schema)

    ids = {r.u: r.i for r in spark.createDataFrame([(u,) for u in urls], "u string").withColumn("i", F.md5("u")).collect()}
    stages = monitoring.cited_article_stages(
        table(*((u,) for u in urls), (None,), (" http://x.example",), ("BBC",), ("HTTP://x.example/a",), schema="sourceurl string"),
        table((urls[1],), (urls[5],), ("http://uncited.example",), schema="url string"),
        table((urls[2], None), (urls[3], None), (urls[3], 500), schema="url string, status_code int"),
        table((ids[urls[4]], "text"), (ids[urls[3]], ""), (ids[urls[2]], None), schema="md5_id string, content string"),
        table(("ns1", ids[urls[5]]), ("other", ids[urls[0]]), schema="namespace string, id string"))
    assert {r.url: r.stage for r in stages.collect() if r.url in ids} == dict(zip(urls, monitoring.STAGES, strict=True))
    assert sorted(tuple(r) for r in monitoring.source_funnel(stages).collect()) == [("site.example", 6, 1, 1, 1, 1, 1, 1), ("x.example", 1, 1, 0, 0, 0, 0, 0)]


RECORDS = [("t", "text", "u", "1", "a"), ("t", "text", "u", "1", "a"), (None, None, "u", "2", "a"), ("", "é", "u", "3", "A "), ("t", None, None, None, None)]


@pytest.mark.parametrize(("change", "named"), [
    (lambda r: r[::-1], set()), (lambda r: r[1:], {"a"}), (lambda r: [*r, r[3]], {"A "}), (lambda r: [*r[:4], ("T", *r[4][1:])], {None}),
    (lambda r: [*r[:2], ("", *r[2][1:]), *r[3:]], {"a"}), (lambda r: [*r[:3], r[4]], {"A "}), (lambda r: [*r, ("n", "", "", "", "new")], {"new"})])
def test_changed_shards_are_named(spark, scratch, change, named):
    schema = "title string, content string, url string, md5_id string, source_file string"
    stored = manifests.store_corpus(spark.createDataFrame(RECORDS, schema), scratch)
    assert {r.shard: (r.rows, r.bytes) for r in stored.collect()} == {"a": (3, 16), "A ": (1, 4), None: (1, 1)}
    spark.createDataFrame(change(RECORDS), schema).withColumnRenamed("source_file", "shard").write.mode("overwrite").parquet(f"{scratch}/records")
    assert {r.shard for r in manifests.differing_shards(spark, scratch).collect()} == named

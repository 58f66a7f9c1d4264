"""The physical plans keep their scale properties: pushed filters, pruned scans, no
row-at-a-time Python and no window that gathers unaggregated rows into one task."""

import os

import pytest

from newslake.operators import  layers, search, series, vectors


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return {n: spark.read.parquet(os.path.join(d, f"{n}.parquet"))
            for n in ("news_events", "fetched_pages", "url_queue", "article_vectors", "questions")}


def test_region_filter_is_pushed_to_the_scan(tables):
    p = plan(layers.region_filter(tables["news_events"]))
    assert "PushedFilters: [In(actiongeo_countrycode" in p


def test_daily_counts_read_one_column(tables):
    p = plan(layers.news_per_day(tables["news_events"]))
    assert "ReadSchema: struct<input_file_name:string>" in p


def test_urls_read_only_the_url(tables):
    p = plan(layers.unique_urls(tables["news_events"]))
    assert "ReadSchema: struct<sourceurl:string>" in p


def test_knn_never_pairs_rows(tables):
    index = vectors.vector_upsert(tables["article_vectors"])
    p = plan(search.knn_cosine(index, tables["questions"]))
    assert "FlatMapCoGroupsInPandas" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p


def test_series_windows_run_on_aggregates(tables):
    daily = layers.news_per_day(tables["news_events"])
    p = plan(series.moving_average(daily))
    window_at = p.index("Window")
    assert "HashAggregate" in p[window_at:]

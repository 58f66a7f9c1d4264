"""Publishing crawled articles: the silver article table and the keyed JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslake.sources.articles import articles_json_scan, keyed_json_export
from newslake.sources.catalog import Lake


def scraped_publish(spark: SparkSession, articles_path: str, lake_root: str) -> DataFrame:
    """Read the crawler's JSON array files, replace ``silver.scraped`` with every element
    (at-least-once delivery, so duplicates stay) and write the keyed export next to it.
    Returns the table's rows."""
    lake = Lake(spark, lake_root)
    published = lake.overwrite(articles_json_scan(spark, articles_path), "silver", "scraped")
    keyed_json_export(published, f"{lake_root}/exports/articles_by_id")
    return published.select("title", "content", "url", "md5_id")

"""Layer refreshes: rebuild silver, gold and platinum from bronze, replacing old rows.

Each refresh writes its tables through :class:`~newslake.sources.catalog.Lake` and
returns what the tables hold afterwards, so a rerun on the same bronze gives the same
tables. Gold reads the silver URL table as published, not a recomputation of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.operators import events, layers
from newslake.sources.catalog import Lake


def silver_refresh(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Write ``silver.unique_urls``, ``silver.unique_urls_filtered`` and ``gold.geo_filtered``."""
    outputs = [
        ("silver", "unique_urls", layers.unique_urls(bronze)),
        ("silver", "unique_urls_filtered", layers.unique_urls_filtered(bronze)),
        ("gold", "geo_filtered", layers.geo_points(bronze)),
    ]
    counts = None
    for layer, name, df in outputs:
        written = lake.overwrite(df, layer, name)
        row = written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f"{layer}.{name}").alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def events_refresh(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Write ``silver.events``, each event once with typed columns, and its rejects, whole, to ``silver.rejected_events``."""
    lake.overwrite(events.rejected_events(bronze), "silver", "rejected_events")
    return lake.overwrite(events.current_events(bronze), "silver", "events")


def gold_refresh(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Write ``gold.events`` from bronze and the published ``silver.unique_urls``."""
    urls = lake.load("silver", "unique_urls")
    return lake.overwrite(layers.gold_events(bronze, urls), "gold", "events", merge_schema=True)


def platinum_refresh(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Write ``platinum.news_per_day`` and ``platinum.total_database_size``."""
    daily = lake.overwrite(layers.news_per_day(bronze), "platinum", "news_per_day")
    lake.overwrite(layers.total_database_size(bronze), "platinum", "total_database_size")
    return daily.select("date", "news_per_day")


def publish_all(lake: Lake, bronze: DataFrame) -> None:
    """Store bronze as ``bronze.events`` and run every refresh on the stored table."""
    lake.create_layers()
    stored = lake.overwrite(bronze, "bronze", "events")
    silver_refresh(lake, stored)
    gold_refresh(lake, stored)
    platinum_refresh(lake, stored)

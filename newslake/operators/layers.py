"""Bronze to silver, gold and platinum: the event-layer jobs.

Every job reads only the columns it needs, so the Parquet scan prunes the other 56
feed columns and pushes filters down. Aggregations that derive a date from the file
path first count per file (map-side partial aggregation), so the path pattern runs once
per file instead of once per row; a hot URL or a hot file is absorbed by the partial
aggregate before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.functions.columns import (
    PLATINUM_FILE_PATTERN, SILVER_FILE_PATTERN, SOUTH_AMERICA_FIPS, file_date, in_region, md5_id,
    yyyymmdd_date)
from newslake.schemas import FILE_COLUMN, RESCUE_COLUMN


def events_enrich(bronze: DataFrame) -> DataFrame:
    """Bronze rows plus the export file's ``date`` and the URL's ``md5_id``."""
    return (bronze
            .withColumn("date", file_date(FILE_COLUMN, SILVER_FILE_PATTERN))
            .withColumn("md5_id", md5_id("sourceurl")))


def region_filter(events: DataFrame, codes=SOUTH_AMERICA_FIPS) -> DataFrame:
    """Events whose action country is one of ``codes`` (exact, case-sensitive)."""
    return events.filter(in_region("actiongeo_countrycode", codes))


def geo_points(events: DataFrame, codes=SOUTH_AMERICA_FIPS) -> DataFrame:
    """Regional action coordinates as doubles; repeats stay, unparsable text gives null."""
    return (region_filter(events, codes)
            .filter(F.col("actiongeo_lat").isNotNull() & F.col("actiongeo_long").isNotNull())
            .select(F.col("actiongeo_lat").try_cast("double").alias("lat"),
                    F.col("actiongeo_long").try_cast("double").alias("lon")))


def _distinct_urls(events: DataFrame) -> DataFrame:
    # Hash after the distinct: one MD5 per URL instead of one per event row.
    return events.select("sourceurl").distinct().withColumn("md5_id", md5_id("sourceurl"))


def unique_urls(events: DataFrame) -> DataFrame:
    """Distinct ``(sourceurl, md5_id)``; a null URL gives one ``(null, null)`` row."""
    return _distinct_urls(events)


def unique_urls_filtered(events: DataFrame, codes=SOUTH_AMERICA_FIPS) -> DataFrame:
    """Distinct URLs of the events in the region."""
    return _distinct_urls(region_filter(events, codes))


def gold_events(bronze: DataFrame, urls: DataFrame) -> DataFrame:
    """Distinct event URLs inner-joined to the silver URL table on ``md5_id``.

    ``title`` and ``content`` hold the id as placeholders; the crawled text is attached
    by :func:`gold_articles`. Null URLs drop at the join.
    """
    # Grouping by the 32-character id, not the URL, keeps the partial aggregate small and
    # leaves the ids partitioned by the join key.
    event_ids = (bronze.filter(F.col("sourceurl").isNotNull())
                 .select(md5_id("sourceurl").alias("md5_id")).distinct())
    silver = urls.filter(F.col("md5_id").isNotNull()).select("md5_id", "sourceurl")
    return (event_ids.join(silver, "md5_id", "inner")
            .select("md5_id", "sourceurl",
                    F.col("md5_id").alias("content"), F.col("md5_id").alias("title")))


def gold_articles(gold: DataFrame, articles: DataFrame) -> DataFrame:
    """Gold URLs with the crawled title and text; the least article per id wins.

    Articles are reduced to one row per ``md5_id`` with a partial aggregate before the
    join, so an id stored many times never crowds one task.
    """
    best = (articles.groupBy("md5_id")
            .agg(F.min(F.struct("title", "content", "url")).alias("a")))
    return (gold.select("md5_id", "sourceurl")
            .join(best, "md5_id", "left")
            .select("md5_id", "sourceurl", F.col("a.title").alias("title"),
                    F.col("a.content").alias("content"),
                    F.col("a").isNotNull().alias("scraped")))


def _per_file_counts(bronze: DataFrame, *keys: str) -> DataFrame:
    return bronze.groupBy(FILE_COLUMN, *keys).agg(F.count(F.lit(1)).alias("n"))


def news_per_day(bronze: DataFrame) -> DataFrame:
    """Event rows per export-file date, newest first, the null date last."""
    return (_per_file_counts(bronze)
            .withColumn("date", file_date(FILE_COLUMN, PLATINUM_FILE_PATTERN))
            .groupBy("date").agg(F.sum("n").cast("bigint").alias("news_per_day"))
            .orderBy(F.col("date").desc_nulls_last()))


def total_database_size(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("total_database_size"))


def country_news_per_day(bronze: DataFrame) -> DataFrame:
    """Event rows per export-file date and action country, as stored."""
    return (_per_file_counts(bronze, "actiongeo_countrycode")
            .withColumn("date", file_date(FILE_COLUMN, PLATINUM_FILE_PATTERN))
            .groupBy("date", F.col("actiongeo_countrycode").alias("country"))
            .agg(F.sum("n").cast("bigint").alias("news_per_day")))


def rescued_rows_per_file(bronze: DataFrame) -> DataFrame:
    """Ingest health per export file: rows, rescued rows, distinct events, file date."""
    return (bronze.groupBy(FILE_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(RESCUE_COLUMN).alias("rescued"),
                 F.countDistinct("globaleventid").alias("distinct_events"))
            .select(FILE_COLUMN, file_date(FILE_COLUMN, PLATINUM_FILE_PATTERN).alias("file_date"),
                    "rows", "rescued", "distinct_events"))


def event_sample(events: DataFrame, fraction: float = 0.01) -> DataFrame:
    """A sample decided by each event id's MD5, so it is the same on every run.

    A row is kept when the first eight hex digits of ``md5(globaleventid)``, as an
    unsigned integer, are below ``fraction * 2^32``. Copies of a row share their fate.
    """
    bucket = F.conv(F.substring(F.md5("globaleventid"), 1, 8), 16, 10).cast("bigint")
    return (events.filter(F.col("globaleventid").isNotNull()
                          & (bucket.cast("double") < F.lit(float(fraction) * 4294967296.0)))
            .select("globaleventid", "sourceurl", FILE_COLUMN))


def approx_distinct_urls_per_day(bronze: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct source URLs per export-file date.

    One HyperLogLog sketch per file is merged per date, so the date pattern runs once
    per file and the shuffle carries sketches, not URLs. ``lg_config_k = 14`` gives a
    relative standard error near 0.8%.
    """
    sketches = (bronze.groupBy(FILE_COLUMN)
                .agg(F.hll_sketch_agg("sourceurl", lg_config_k).alias("sketch")))
    return (sketches.withColumn("date", file_date(FILE_COLUMN, PLATINUM_FILE_PATTERN))
            .groupBy("date").agg(F.hll_union_agg("sketch", True).alias("sketch"))
            .select("date", F.hll_sketch_estimate("sketch").cast("bigint").alias("urls")))


#: Lag buckets in days between an event's own date and its export file's date.
LAG_BUCKETS = [("same_day", 0, 0), ("within_week", 1, 7), ("within_month", 8, 30),
               ("within_year", 31, 365), ("older", 366, None)]


def report_lag_per_day(bronze: DataFrame) -> DataFrame:
    """Per export-file date: rows, and rows by how many days the event's own date
    (``sqldate``) lies before the file date; unparsable or later event dates are
    counted apart. Counting is conditional, so a hot day aggregates map-side."""
    lag = F.datediff(file_date(FILE_COLUMN, PLATINUM_FILE_PATTERN), yyyymmdd_date("sqldate"))
    counts = [F.count(F.lit(1)).alias("rows")]
    for name, lo, hi in LAG_BUCKETS:
        cond = (lag >= lo) if hi is None else lag.between(lo, hi)
        counts.append(F.count_if(cond).alias(name))
    counts.append(F.count_if(lag.isNull() | (lag < 0)).alias("undated_or_ahead"))
    return (bronze.select(FILE_COLUMN, "sqldate")
            .withColumn("date", file_date(FILE_COLUMN, PLATINUM_FILE_PATTERN))
            .groupBy("date").agg(*counts))


# --- SQL (DuckDB) stating the results of the layer jobs, over tables registered by name

#: The platinum file date of an event row, in DuckDB.
FILE_DATE_SQL = (r"CAST(try_strptime(nullif(regexp_extract(input_file_name, "
                 r"'/events/(\d{8})\.export\.CSV', 1), ''), '%Y%m%d') AS DATE)")
REGION_SQL = "('AR','BL','BR','CI','CO','EC','GY','PA','PE','NS','UY','VE')"

NEWS_PER_DAY_SQL = f"""
SELECT {FILE_DATE_SQL} AS date, CAST(count(*) AS BIGINT) AS news_per_day
FROM news_events GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

TOTAL_DATABASE_SIZE_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_database_size FROM news_events"

REGION_FILTER_SQL = f"SELECT * FROM news_events WHERE actiongeo_countrycode IN {REGION_SQL}"

GEO_POINTS_SQL = f"""
SELECT TRY_CAST(actiongeo_lat AS DOUBLE) AS lat, TRY_CAST(actiongeo_long AS DOUBLE) AS lon
FROM news_events
WHERE actiongeo_countrycode IN {REGION_SQL}
  AND actiongeo_lat IS NOT NULL AND actiongeo_long IS NOT NULL
"""

EVENT_SAMPLE_SQL = """
SELECT globaleventid, sourceurl, input_file_name FROM news_events
WHERE globaleventid IS NOT NULL
  AND CAST(('0x' || substr(md5(globaleventid), 1, 8)) AS UBIGINT) < 0.01 * 4294967296.0
"""

UNIQUE_URLS_SQL = "SELECT DISTINCT sourceurl, md5(sourceurl) AS md5_id FROM news_events"

UNIQUE_URLS_FILTERED_SQL = f"""
SELECT DISTINCT sourceurl, md5(sourceurl) AS md5_id FROM news_events
WHERE actiongeo_countrycode IN {REGION_SQL}
"""

GOLD_EVENTS_SQL = """
SELECT u.md5_id, u.sourceurl, u.md5_id AS content, u.md5_id AS title
FROM (SELECT DISTINCT md5(sourceurl) AS md5_id FROM news_events WHERE sourceurl IS NOT NULL) e
JOIN (SELECT DISTINCT sourceurl, md5(sourceurl) AS md5_id FROM news_events) u USING (md5_id)
"""

GOLD_ARTICLES_SQL = """
WITH gold AS (SELECT DISTINCT md5(sourceurl) AS md5_id, sourceurl FROM news_events WHERE sourceurl IS NOT NULL),
best AS (
  SELECT md5_id, title, content FROM (
    SELECT md5_id, title, content, row_number() OVER (PARTITION BY md5_id
      ORDER BY title ASC NULLS FIRST, content ASC NULLS FIRST, url ASC NULLS FIRST) AS r
    FROM scraped_articles) WHERE r = 1)
SELECT g.md5_id, g.sourceurl, b.title, b.content, b.md5_id IS NOT NULL AS scraped
FROM gold g LEFT JOIN best b USING (md5_id)
"""

COUNTRY_NEWS_PER_DAY_SQL = f"""
SELECT {FILE_DATE_SQL} AS date, actiongeo_countrycode AS country, CAST(count(*) AS BIGINT) AS news_per_day
FROM news_events GROUP BY 1, 2
"""

RESCUED_ROWS_PER_FILE_SQL = f"""
SELECT input_file_name, {FILE_DATE_SQL} AS file_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(_rescued_data) AS BIGINT) AS rescued,
       CAST(count(DISTINCT globaleventid) AS BIGINT) AS distinct_events
FROM news_events GROUP BY 1
"""

APPROX_DISTINCT_URLS_PER_DAY_SQL = f"""
SELECT {FILE_DATE_SQL} AS date, CAST(count(DISTINCT sourceurl) AS BIGINT) AS urls
FROM news_events GROUP BY 1
"""

REPORT_LAG_PER_DAY_SQL = f"""
WITH l AS (
  SELECT {FILE_DATE_SQL} AS date,
         date_diff('day', CAST(try_strptime(sqldate, '%Y%m%d') AS DATE), {FILE_DATE_SQL}) AS lag
  FROM news_events)
SELECT date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag = 0) AS BIGINT) AS same_day,
       CAST(count(*) FILTER (WHERE lag BETWEEN 1 AND 7) AS BIGINT) AS within_week,
       CAST(count(*) FILTER (WHERE lag BETWEEN 8 AND 30) AS BIGINT) AS within_month,
       CAST(count(*) FILTER (WHERE lag BETWEEN 31 AND 365) AS BIGINT) AS within_year,
       CAST(count(*) FILTER (WHERE lag >= 366) AS BIGINT) AS older,
       CAST(count(*) FILTER (WHERE lag IS NULL OR lag < 0) AS BIGINT) AS undated_or_ahead
FROM l GROUP BY 1
"""

EVENTS_ENRICH_SQL = r"""
SELECT *, CAST(try_strptime(nullif(regexp_extract(input_file_name, '(\d{8}).export', 1), ''), '%Y%m%d') AS DATE)
       AS date, md5(sourceurl) AS md5_id
FROM news_events
"""

SILVER_REFRESH_SQL = f"""
SELECT 'silver.unique_urls' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({UNIQUE_URLS_SQL})
UNION ALL
SELECT 'silver.unique_urls_filtered', CAST(count(*) AS BIGINT) FROM ({UNIQUE_URLS_FILTERED_SQL})
UNION ALL
SELECT 'gold.geo_filtered', CAST(count(*) AS BIGINT) FROM ({GEO_POINTS_SQL})
"""

TABLE_SCAN_SQL = f"""
SELECT 'bronze' AS layer, 'bronze.events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM news_events
UNION ALL
SELECT 'silver', table_name, row_count FROM ({SILVER_REFRESH_SQL}) WHERE table_name LIKE 'silver.%'
UNION ALL
SELECT 'gold', table_name, row_count FROM ({SILVER_REFRESH_SQL}) WHERE table_name LIKE 'gold.%'
UNION ALL
SELECT 'gold', 'gold.events', CAST(count(*) AS BIGINT) FROM ({GOLD_EVENTS_SQL})
UNION ALL
SELECT 'platinum', 'platinum.news_per_day', CAST(count(*) AS BIGINT) FROM ({NEWS_PER_DAY_SQL})
UNION ALL
SELECT 'platinum', 'platinum.total_database_size', CAST(1 AS BIGINT)
"""

TABLE_OVERWRITE_SQL = f"SELECT sourceurl, md5_id, content, title FROM ({GOLD_EVENTS_SQL})"

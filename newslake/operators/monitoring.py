"""Checks of the data itself: what the event feed's columns hold, and where cited articles get lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions.columns import md5_id
from newslake.schemas import DEFAULT_NAMESPACE

#: Text that holds a number.
NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
#: How far a cited article can get, nearest to the feed first.
STAGES = ("not_queued", "not_fetched", "fetch_failed", "not_stored", "not_indexed", "indexed")


def column_profile(rows: DataFrame) -> DataFrame:
    """One row per column of ``rows``: how filled and varied it is, and how much of its text is a number.

    ``top_value`` is the most frequent value, ties to the least. A column without values has zero counts and null
    for the rest, also in an empty table. Each value is counted once per task before anything is shuffled, and its text is
    looked at once, however often it occurs.
    """
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, rows.columns))).alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).alias("n"))
    values = (rows.select(*(F.col(f"`{c}`").cast("string").alias(c) for c in rows.columns))
              .unpivot([], [f"`{c}`" for c in rows.columns], "column_name", "value").filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))

    def rows_where(held: Column) -> Column:
        return F.sum(F.when(held, F.col("n")).otherwise(0))

    most = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))
    return (values.unionByName(names).groupBy("column_name")
            .agg(F.sum("n").alias("filled"), rows_where(F.trim("value") == "").alias("blank"), rows_where(F.col("value").rlike(NUMBER)).alias("numeric"),
                 F.count("value").alias("distinct_values"), F.min(F.length("value")).alias("shortest"), F.max(F.length("value")).alias("longest"), most.alias("top"))
            .select("column_name", "filled", "blank", "numeric", "distinct_values", "shortest", "longest",
                    F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count")))


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to the next ``/``, ``?`` or ``#``, lower-cased; null without ``://``."""
    rest = F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1)
    return F.when(F.contains(F.col(url) if isinstance(url, str) else url, F.lit("://")), F.lower(rest))


def cited_article_stages(events: DataFrame, queue: DataFrame, fetches: DataFrame, articles: DataFrame, index: DataFrame,
                         namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """``url, md5_id, stage`` of each web address that the events cite: how far its article got.

    The furthest stage counts, also if an earlier one is missing. All tables meet in one aggregate by id, so a URL
    with a large share of the rows is one row per task before the shuffle. Rows without a URL or id are left out.
    """
    cited = events.filter(F.col("sourceurl").rlike(r"\A(?i:https?)://")).select(F.col("sourceurl").alias("url"), md5_id("sourceurl").alias("md5_id"), F.lit(0).alias("reached"))
    answered = F.when(F.col("status_code").isNotNull(), STAGES.index("not_stored")).otherwise(STAGES.index("fetch_failed"))
    reached = [
        queue.select(md5_id("url").alias("md5_id"), F.lit(STAGES.index("not_fetched")).alias("reached")),
        fetches.select(md5_id("url").alias("md5_id"), answered.alias("reached")),
        articles.filter(F.col("content") != "").select("md5_id", F.lit(STAGES.index("not_indexed")).alias("reached")),
        index.filter(F.col("namespace") == namespace).select(F.col("id").alias("md5_id"), F.lit(STAGES.index("indexed")).alias("reached")),
    ]
    everywhere = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reached, cited)
    return (everywhere.groupBy("md5_id").agg(F.max("url").alias("url"), F.max("reached").alias("reached")).filter(F.col("url").isNotNull())
            .select("url", "md5_id", F.get(F.array(*map(F.lit, STAGES)), F.col("reached")).alias("stage")))


def source_funnel(stages: DataFrame) -> DataFrame:
    """Per news site: its cited articles, and how many of them stopped at each stage."""
    return stages.groupBy(url_host("url").alias("host")).agg(
        F.count(F.lit(1)).alias("cited"), *(F.count_if(F.col("stage") == s).alias(s) for s in STAGES))


# --- SQL (DuckDB) stating the results, over tables registered by name

EVENTS_PROFILE_SQL = r"""
WITH vals AS (
  SELECT name AS column_name, value, count(value) AS n
  FROM news_events UNPIVOT INCLUDE NULLS (value FOR name IN (*)) GROUP BY name, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS r FROM vals)
SELECT column_name, CAST(sum(n) AS BIGINT) AS filled,
       CAST(coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0) AS BIGINT) AS blank,
       CAST(coalesce(sum(n) FILTER (regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')), 0) AS BIGINT) AS "numeric",
       count(value) AS distinct_values, min(length(value)) AS shortest, max(length(value)) AS longest,
       max(value) FILTER (r = 1) AS top_value, max(n) FILTER (r = 1) AS top_count
FROM ranked GROUP BY column_name
"""

SOURCE_FUNNEL_SQL = r"""
WITH cited AS (SELECT DISTINCT sourceurl AS url, md5(sourceurl) AS id FROM news_events WHERE regexp_matches(sourceurl, '^(?i:https?)://')),
staged AS (
  SELECT url, CASE
    WHEN id IN (SELECT id FROM article_vectors WHERE namespace = 'ns1' AND id IS NOT NULL AND len(embedding) = 1536) THEN 'indexed'
    WHEN id IN (SELECT md5_id FROM scraped_articles WHERE content <> '') THEN 'not_indexed'
    WHEN url IN (SELECT url FROM fetched_pages WHERE status_code IS NOT NULL) THEN 'not_stored'
    WHEN url IN (SELECT url FROM fetched_pages) THEN 'fetch_failed'
    WHEN url IN (SELECT url FROM url_queue) THEN 'not_fetched'
    ELSE 'not_queued' END AS stage
  FROM cited)
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, count(*) AS cited,
       count(*) FILTER (stage = 'not_queued') AS not_queued, count(*) FILTER (stage = 'not_fetched') AS not_fetched,
       count(*) FILTER (stage = 'fetch_failed') AS fetch_failed, count(*) FILTER (stage = 'not_stored') AS not_stored,
       count(*) FILTER (stage = 'not_indexed') AS not_indexed, count(*) FILTER (stage = 'indexed') AS indexed
FROM staged GROUP BY 1
"""

"""The silver event table and what is read from it: briefings, warnings, events behind articles.

Bronze keeps every exported line as text. Here each event appears once, as last exported,
with real dates and numbers. Everything else in this module reads that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions.columns import SILVER_FILE_PATTERN, SOUTH_AMERICA_FIPS, file_date, in_region, md5_id, yyyymmdd_date
from newslake.operators.layers import REGION_SQL
from newslake.operators.search import KNN_COSINE_SQL, best_articles
from newslake.schemas import FEED_COLUMNS, FILE_COLUMN, RESCUE_COLUMN, TYPED_COLUMNS
from newslake.session import checkpoint_root

#: A number as the feed writes it, in whole-number and in decimal columns.
WHOLE, DECIMAL = r"\A-?[0-9]+\z", r"\A-?[0-9]+(\.[0-9]+)?\z"
#: Columns in the order that decides between versions of an event.
_VERSION_ORDER = ["dateadded", FILE_COLUMN, *(c for c in FEED_COLUMNS if c != "dateadded")]
#: Quad classes of conflict: in words and in deeds.
CONFLICT = (3, 4)


def _utc_time(text: Column) -> Column:
    """Fourteen digits ``yyyyMMddHHmmss`` as a UTC time, whatever the session's time zone."""
    hour, minute, second = (F.substring(text, at, 2).cast("int") for at in (9, 11, 13))
    real = text.rlike(r"\A[0-9]{14}\z") & (F.substring(text, 9, 2) < "24") & (F.substring(text, 11, 2) < "60") & (F.substring(text, 13, 2) < "60")
    day = yyyymmdd_date(F.when(real, F.substring(text, 1, 8)))
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + hour * 3600 + minute * 60 + second)


def typed(name: str) -> Column:
    """A feed column with its type in the silver table; text that is no such value gives null."""
    text, kind = F.col(name), TYPED_COLUMNS.get(name)
    if kind is None:
        return text
    if kind == "date":
        return yyyymmdd_date(F.when(text.rlike(r"\A[0-9]{8}\z"), text))
    if kind == "timestamp":
        return _utc_time(text)
    number = F.when(text.rlike(DECIMAL if kind == "double" else WHOLE), text).try_cast(kind)
    return F.when(F.abs(number) < float("inf"), number) if kind == "double" else number


def _is_event() -> Column:
    return F.col(RESCUE_COLUMN).isNull() & typed("globaleventid").isNotNull()


def current_events(bronze: DataFrame) -> DataFrame:
    """Each event once, as last exported, with typed columns, its file's ``date`` and its URL's ``md5_id``.

    The version with the greatest ``dateadded`` counts, then the greatest file name, then the greatest other
    columns in feed order, all as stored text with nulls lowest. Repeated or reordered rows therefore
    change nothing. Rescued rows and rows without a numeric id are left to ``rejected_events``.
    """
    versions = bronze.filter(_is_event()).select(typed("globaleventid").alias("_event"), F.struct(*_VERSION_ORDER).alias("_version"))
    last = versions.groupBy("_event").agg(F.max("_version").alias("_version")).select("_version.*")
    return last.select(*(typed(c).alias(c) for c in FEED_COLUMNS), file_date(FILE_COLUMN, SILVER_FILE_PATTERN).alias("date"),
                       md5_id("sourceurl").alias("md5_id"))


def rejected_events(bronze: DataFrame) -> DataFrame:
    """The bronze rows, whole, that ``current_events`` cannot use."""
    return bronze.filter(~_is_event())


def _top(value: str, rows: str = "n") -> Column:
    """The value with most rows, ties to the least; nulls do not compete."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(rows)).alias("rows"), F.col(value).alias("value"))))


def country_briefing(events: DataFrame, articles: DataFrame, codes=SOUTH_AMERICA_FIPS) -> DataFrame:
    """One row per country and week: events, conflict, mean tone and the article behind most events.

    ``events`` is the silver table; ``week`` is a Monday. ``previous_events`` are those of the calendar week
    before, 0 if it has none. Counts are taken per URL first, so a much-cited article is one row
    per country and week before anything is gathered.
    """
    means = {"goldstein": "goldsteinscale", "tone": "avgtone"}
    per_url = (events.filter(in_region("actiongeo_countrycode", codes) & F.col("sqldate").isNotNull())
               .groupBy(F.col("actiongeo_countrycode").alias("country"), F.trunc("sqldate", "week").alias("week"), "sourceurl")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quadclass").isin(*CONFLICT)).alias("conflict"),
                    *(F.sum(c).alias(f"{name}_sum") for name, c in means.items()), *(F.count(c).alias(f"{name}_n") for name, c in means.items())))
    weekly = per_url.groupBy("country", "week").agg(
        F.sum("n").alias("events"), F.sum("conflict").alias("conflict_events"), _top("sourceurl").alias("top"),
        *((F.sum(f"{name}_sum") / F.nullif(F.sum(f"{name}_n"), F.lit(0))).alias(name) for name in means))
    week_before = Window.partitionBy("country").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    weekly = weekly.withColumn("previous_events", F.coalesce(F.sum("events").over(week_before), F.lit(0))).withColumn("id", md5_id("top.value"))
    titles = best_articles(articles, weekly.select("id")).select("id", "title")
    return weekly.join(titles, "id", "left").select(
        "country", "week", "events", "previous_events", "conflict_events", "goldstein", "tone", F.col("top.value").alias("top_url"),
        F.coalesce(-F.col("top.rows"), F.lit(0)).alias("top_events"), F.col("title").alias("top_title"))


def _quartile(values: Column, n: int, part: float) -> Column:
    """The ``part`` quantile of ``n`` sorted values, between neighbours in proportion."""
    below, rest = divmod(part * (n - 1), 1)
    low = F.get(values, F.lit(int(below)))
    return low if not rest else low * (1 - rest) + F.get(values, F.lit(int(below) + 1)) * rest


def conflict_warnings(events: DataFrame, days: int = 28, codes=SOUTH_AMERICA_FIPS) -> DataFrame:
    """Days on which a country saw far more conflict than in the ``days`` before, with place and article.

    ``events`` is the silver table. A day's limit is the upper fence of a box plot over the days before it;
    days without conflict between a country's first and last count 0. Only earlier days count, so later
    events never change a warning.
    """
    checkpoint_root(events.sparkSession)
    details = (events.filter(in_region("actiongeo_countrycode", codes) & F.col("sqldate").isNotNull() & F.col("quadclass").isin(*CONFLICT))
               .groupBy(F.col("actiongeo_countrycode").alias("country"), F.col("sqldate").alias("day"), "actiongeo_fullname", "sourceurl")
               .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    daily = details.groupBy("country", "day").agg(F.sum("n").alias("events"))
    every_day = daily.groupBy("country").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    earlier = Window.partitionBy("country").orderBy("day").rowsBetween(-days, -1)
    counts = (every_day.join(daily, ["country", "day"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
              .withColumn("before", F.sort_array(F.collect_list("events").over(earlier))))
    q1, q3 = (_quartile(F.col("before"), days, part) for part in (0.25, 0.75))
    warned = (counts.filter(F.size("before") == days).withColumn("upper_limit", (q3 + 1.5 * (q3 - q1)).cast("double"))
              .filter(F.col("events") > F.col("upper_limit")).select("country", "day", "events", "upper_limit"))
    tops = [details.groupBy("country", "day", c).agg(F.sum("n").alias("n")).groupBy("country", "day").agg(_top(c).getField("value").alias(name))
            for c, name in (("actiongeo_fullname", "top_place"), ("sourceurl", "top_url"))]
    return warned.join(tops[0], ["country", "day"], "left").join(tops[1], ["country", "day"], "left")


#: Event columns shown for a search hit.
HIT_EVENT_COLUMNS = ["globaleventid", "sqldate", "actor1name", "actor2name", "eventcode", "actiongeo_fullname", "actiongeo_lat",
                     "actiongeo_long", "sourceurl"]


def question_events(hits: DataFrame, events: DataFrame, events_per_part: int = 100_000) -> DataFrame:
    """The events that the articles found for each question report.

    ``hits`` has ``question_id, rank, id``; ``events`` is the silver table. A hit without events keeps one row. An
    article with more than ``events_per_part`` events is joined in several parts, so one that stands
    behind a third of all events does not fill one task.
    """
    checkpoint_root(events.sparkSession)
    found = hits.select(F.col("id").alias("md5_id")).distinct()
    cited = events.select("md5_id", *HIT_EVENT_COLUMNS).join(found, "md5_id", "left_semi").checkpoint()
    parts = cited.groupBy(F.col("md5_id").alias("id")).agg(F.ceil(F.count(F.lit(1)) / events_per_part).alias("parts"))
    wanted = (hits.select("question_id", "rank", "id").join(parts, "id", "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))))
    dealt = (cited.withColumnRenamed("md5_id", "id").join(parts, "id")
             .withColumn("part", F.pmod(F.xxhash64("globaleventid"), F.col("parts"))).drop("parts"))
    return (wanted.join(dealt, ["id", "part"], "left").filter(F.col("parts").isNull() | F.col("globaleventid").isNotNull())
            .select("question_id", "rank", "id", *HIT_EVENT_COLUMNS))


# --- SQL (DuckDB) stating the results of these jobs, over tables registered by name

def _typed_sql(name: str) -> str:
    kind = TYPED_COLUMNS.get(name)
    if kind is None:
        return name
    if kind in ("date", "timestamp"):
        digits, form = (8, "%Y%m%d") if kind == "date" else (14, "%Y%m%d%H%M%S")
        return f"CAST(try_strptime(CASE WHEN regexp_full_match({name}, '[0-9]{{{digits}}}') THEN {name} END, '{form}') AS {kind}) AS {name}"
    pattern = r"-?[0-9]+(\.[0-9]+)?" if kind == "double" else "-?[0-9]+"
    return f"TRY_CAST(CASE WHEN regexp_full_match({name}, '{pattern}') THEN {name} END AS {kind}) AS {name}"


CURRENT_EVENTS_SQL = rf"""
SELECT {", ".join(map(_typed_sql, FEED_COLUMNS))},
       CAST(try_strptime(nullif(regexp_extract(input_file_name, '(\d{{8}}).export', 1), ''), '%Y%m%d') AS DATE) AS date,
       md5(sourceurl) AS md5_id
FROM (SELECT *, row_number() OVER (PARTITION BY event ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _VERSION_ORDER)}) AS r
      FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(globaleventid, '-?[0-9]+') THEN globaleventid END AS BIGINT) AS event
            FROM news_events WHERE _rescued_data IS NULL)
      WHERE event IS NOT NULL)
WHERE r = 1
"""

COUNTRY_BRIEFING_SQL = f"""
WITH e AS (SELECT *, actiongeo_countrycode AS country, CAST(date_trunc('week', sqldate) AS DATE) AS week FROM ({CURRENT_EVENTS_SQL})
           WHERE sqldate IS NOT NULL AND actiongeo_countrycode IN {REGION_SQL}),
w AS (SELECT country, week, count(*) AS events, count(*) FILTER (quadclass IN (3, 4)) AS conflict_events,
             avg(goldsteinscale) AS goldstein, avg(avgtone) AS tone FROM e GROUP BY country, week),
u AS (SELECT country, week, sourceurl, count(*) AS n, row_number() OVER (PARTITION BY country, week ORDER BY count(*) DESC, sourceurl) AS r
      FROM e WHERE sourceurl IS NOT NULL GROUP BY country, week, sourceurl),
t AS (SELECT md5_id, min(title) AS title FROM scraped_articles GROUP BY md5_id)
SELECT w.country, w.week, w.events, COALESCE(p.events, 0) AS previous_events, w.conflict_events, w.goldstein, w.tone,
       u.sourceurl AS top_url, COALESCE(u.n, 0) AS top_events, t.title AS top_title
FROM w LEFT JOIN w p ON p.country = w.country AND p.week = w.week - 7
LEFT JOIN u ON u.country = w.country AND u.week = w.week AND u.r = 1
LEFT JOIN t ON t.md5_id = md5(u.sourceurl)
"""

CONFLICT_WARNINGS_SQL = f"""
WITH e AS (SELECT *, actiongeo_countrycode AS country, sqldate AS day FROM ({CURRENT_EVENTS_SQL})
           WHERE sqldate IS NOT NULL AND quadclass IN (3, 4) AND actiongeo_countrycode IN {REGION_SQL}),
days AS (SELECT country, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e GROUP BY country),
c AS (SELECT country, day, count(e.globaleventid) AS events FROM days LEFT JOIN e USING (country, day) GROUP BY country, day),
q AS (SELECT a.country, a.day, a.events, count(*) AS n, quantile_cont(b.events, 0.25) AS q1, quantile_cont(b.events, 0.75) AS q3
      FROM c a JOIN c b ON a.country = b.country AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY a.country, a.day, a.events),
place AS (SELECT country, day, actiongeo_fullname AS top_place, row_number() OVER (PARTITION BY country, day ORDER BY count(*) DESC, actiongeo_fullname) AS r
          FROM e WHERE actiongeo_fullname IS NOT NULL GROUP BY country, day, actiongeo_fullname),
url AS (SELECT country, day, sourceurl AS top_url, row_number() OVER (PARTITION BY country, day ORDER BY count(*) DESC, sourceurl) AS r
        FROM e WHERE sourceurl IS NOT NULL GROUP BY country, day, sourceurl)
SELECT country, day, events, q3 + 1.5 * (q3 - q1) AS upper_limit, top_place, top_url
FROM q LEFT JOIN (FROM place WHERE r = 1) USING (country, day) LEFT JOIN (FROM url WHERE r = 1) USING (country, day)
WHERE n = 28 AND events > q3 + 1.5 * (q3 - q1)
"""

QUESTION_EVENTS_SQL = f"""
SELECT h.question_id, h.rank, h.id, {", ".join(f"e.{c}" for c in HIT_EVENT_COLUMNS)}
FROM ({KNN_COSINE_SQL}) h LEFT JOIN ({CURRENT_EVENTS_SQL}) e ON e.md5_id = h.id
"""

"""Statistics of a daily series ``(date, news_per_day)``: the status-page numbers.

Each function takes the series as a DataFrame and optional ``by`` columns, so one job
computes one statistic for many series at once (for example one per country). A series
holds one row per day per group; the global figures it needs (minimum, maximum,
quartiles, latest date) are one-row aggregates joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dated(daily: DataFrame) -> DataFrame:
    """The series days: rows with a date (the null-date row of undated files drops)."""
    return daily.filter(F.col("date").isNotNull())


def _join_stats(df: DataFrame, stats: DataFrame, by) -> DataFrame:
    by = list(by)
    if by:
        return df.join(stats, by, "inner")
    return df.crossJoin(F.broadcast(stats))  # one row of aggregates per series


def headline_metrics(daily: DataFrame, by=()) -> DataFrame:
    """Latest date, its count and the total over all rows (the null date included)."""
    agg = daily.groupBy(*by) if by else daily
    return agg.agg(F.max("date").alias("latest_date"),
                   F.max_by("news_per_day", "date").cast("bigint").alias("latest_count"),
                   F.sum("news_per_day").cast("bigint").alias("total"))


def daily_histogram(daily: DataFrame, bins: int = 30, by=()) -> DataFrame:
    """Days per equal-width bin of the daily counts; the maximum falls in the last bin.

    ``lower <= count < upper`` defines a bin; a computed bin is nudged by one when
    floating-point division lands on the wrong side of an edge. When all counts are
    equal there is one bin holding every day.
    """
    by = list(by)
    series = dated(daily)
    stats = (series.groupBy(*by) if by else series).agg(
        F.min("news_per_day").cast("double").alias("lo"),
        F.max("news_per_day").cast("double").alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    c = F.col("news_per_day").cast("double")
    guess = F.least(F.greatest(F.floor(F.try_divide(c - F.col("lo"), F.col("w"))) + 1, F.lit(1)),
                    F.lit(bins))
    binned = (_join_stats(series, stats, by)
              .withColumn("g", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(guess))
              .withColumn("g", F.when((F.col("g") > 1) & (c < _lower_edge(F.col("g"))), F.col("g") - 1)
                          .when((F.col("g") < bins) & (c >= _lower_edge(F.col("g") + 1)), F.col("g") + 1)
                          .otherwise(F.col("g")))
              .withColumn("g", F.when(c == F.col("hi"), F.when(F.col("hi") == F.col("lo"), 1)
                                      .otherwise(bins)).otherwise(F.col("g")))
              .groupBy(*by, F.col("g").cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("days")))
    grid = (stats.withColumn("bin", F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
                                              .otherwise(F.sequence(F.lit(1), F.lit(bins)))))
            .withColumn("lower", _lower_edge(F.col("bin")))
            .withColumn("upper", F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                        .otherwise(F.col("lo") + F.col("bin") * F.col("w"))))
    return (grid.join(binned, by + ["bin"], "left")
            .select(*by, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce("days", F.lit(0)).cast("bigint").alias("days")))


def _lower_edge(b):
    return F.col("lo") + (b - 1) * F.col("w")


def day_month_heatmap(daily: DataFrame) -> DataFrame:
    """Counts summed by day of month (rows) and month (columns ``m1`` to ``m12``)."""
    pivot = (dated(daily).withColumn("m", F.month("date"))
             .groupBy(F.dayofmonth("date").alias("day"))
             .pivot("m", list(range(1, 13)))
             .agg(F.sum("news_per_day")))
    return pivot.select(F.col("day").cast("int").alias("day"),
                        *[F.col(str(m)).cast("bigint").alias(f"m{m}") for m in range(1, 13)])


def daily_box_stats(daily: DataFrame, by=()) -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR and the outlier count."""
    by = list(by)
    series = dated(daily)
    q = (series.groupBy(*by) if by else series).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile("news_per_day", [0.25, 0.5, 0.75]).alias("q"))
    q = q.select(*by, "n_days", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    c = F.col("news_per_day")
    whiskers = (_join_stats(series, q, by).groupBy(*by).agg(
        F.min(F.when(c >= lo_fence, c)).cast("bigint").alias("lower_whisker"),
        F.max(F.when(c <= hi_fence, c)).cast("bigint").alias("upper_whisker"),
        F.count(F.when((c < lo_fence) | (c > hi_fence), 1)).alias("outliers")))
    out = q.join(whiskers, by, "left") if by else q.crossJoin(F.broadcast(whiskers))
    return out.select(*by, F.col("n_days").cast("bigint").alias("n_days"), "q1", "median", "q3",
                      "iqr", "lower_whisker", "upper_whisker",
                      F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def moving_average(daily: DataFrame, n: int = 7, descending: bool = False, by=()) -> DataFrame:
    """Mean of each row and the ``n - 1`` rows before it; null until the frame is full.

    The frame counts rows, not calendar days: missing days are not filled.
    ``descending=True`` orders by date descending, averaging each day with later ones.
    """
    order = F.col("date").desc() if descending else F.col("date").asc()
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(1 - n, 0)
    return (dated(daily)
            .select(*by, "date", "news_per_day",
                    F.when(F.count(F.lit(1)).over(w) == n,
                           F.avg("news_per_day").over(w)).alias("ma")))


#: Trailing ranges: name and the months to step back from the latest date
#: (None means January 1 of its year; "all" has no lower bound).
RANGES = [("1m", 1), ("6m", 6), ("YTD", None), ("1y", 12), ("all", "all")]


def trailing_ranges(daily: DataFrame, by=()) -> DataFrame:
    """The series sliced to ranges ending at its latest date, inclusive at both ends."""
    by = list(by)
    series = dated(daily)
    anchor = (series.groupBy(*by) if by else series).agg(F.max("date").alias("anchor"))
    starts = []
    for name, back in RANGES:
        if back == "all":
            start = F.lit(None).cast("date")
        elif back is None:
            start = F.trunc("anchor", "year")
        else:
            start = F.add_months("anchor", -back)
        starts.append(F.struct(F.lit(name).alias("name"), start.alias("start")))
    ranges = anchor.select(*by, "anchor", F.array(*starts).alias("ranges"))
    return (_join_stats(series, ranges, by)
            .select(*by, "date", "news_per_day", F.explode(F.filter(
                "ranges", lambda r: r["start"].isNull() | (F.col("date") >= r["start"]))).alias("r"))
            .select(*by, F.col("r.name").alias("range_name"), "date", "news_per_day"))


# --- SQL (DuckDB) stating the results of the series statistics over the daily series of the events

_DAILY_SQL = (r"(SELECT CAST(try_strptime(nullif(regexp_extract(input_file_name, "
              r"'/events/(\d{8})\.export\.CSV', 1), ''), '%Y%m%d') AS DATE) AS date, "
              r"CAST(count(*) AS BIGINT) AS news_per_day FROM news_events GROUP BY 1)")
_SERIES_SQL = f"(SELECT * FROM {_DAILY_SQL} WHERE date IS NOT NULL)"

HEADLINE_METRICS_SQL = f"""
SELECT max(date) AS latest_date, CAST(arg_max(news_per_day, date) AS BIGINT) AS latest_count,
       CAST(sum(news_per_day) AS BIGINT) AS total
FROM {_DAILY_SQL}
"""

DAILY_HISTOGRAM_SQL = f"""
WITH s AS {_SERIES_SQL},
st AS (SELECT min(news_per_day)::DOUBLE AS lo, max(news_per_day)::DOUBLE AS hi FROM s),
bins AS (SELECT b::INTEGER AS bin FROM st, range(1, CASE WHEN hi = lo THEN 2 ELSE 31 END) t(b)),
edges AS (SELECT bin, lo + (bin - 1) * (hi - lo) / 30 AS lower,
                 CASE WHEN hi = lo THEN lo ELSE lo + bin * (hi - lo) / 30 END AS upper, lo, hi FROM bins, st)
SELECT e.bin, e.lower, e.upper,
       CAST(count(s.news_per_day) AS BIGINT) AS days
FROM edges e LEFT JOIN s ON
   (e.hi = e.lo) OR (s.news_per_day >= e.lower AND (s.news_per_day < e.upper
                    OR (e.bin = 30 AND s.news_per_day = e.hi)))
GROUP BY 1, 2, 3 ORDER BY 1
"""

DAY_MONTH_HEATMAP_SQL = f"""
SELECT CAST(day(date) AS INTEGER) AS day,
""" + ",\n".join(f"  CAST(sum(CASE WHEN month(date) = {m} THEN news_per_day END) AS BIGINT) AS m{m}"
                 for m in range(1, 13)) + f"""
FROM {_SERIES_SQL} GROUP BY 1 ORDER BY 1
"""

DAILY_BOX_STATS_SQL = f"""
WITH s AS {_SERIES_SQL},
q AS (SELECT CAST(count(*) AS BIGINT) AS n_days, quantile_cont(news_per_day, 0.25) AS q1,
             quantile_cont(news_per_day, 0.5) AS median, quantile_cont(news_per_day, 0.75) AS q3 FROM s)
SELECT n_days, q1, median, q3, q3 - q1 AS iqr,
  (SELECT CAST(min(news_per_day) AS BIGINT) FROM s WHERE news_per_day >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT CAST(max(news_per_day) AS BIGINT) FROM s WHERE news_per_day <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT CAST(count(*) AS BIGINT) FROM s WHERE news_per_day < q1 - 1.5 * (q3 - q1)
                                          OR news_per_day > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q
"""

MOVING_AVERAGE_SQL = f"""
SELECT date, news_per_day,
  CASE WHEN count(*) OVER w = 7 THEN avg(news_per_day) OVER w END AS ma
FROM {_SERIES_SQL}
WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

TRAILING_RANGES_SQL = f"""
WITH s AS {_SERIES_SQL}, a AS (SELECT max(date) AS anchor FROM s),
r AS (SELECT * FROM (VALUES ('1m', 1), ('6m', 6), ('YTD', -1), ('1y', 12), ('all', -2)) t(name, back))
SELECT r.name AS range_name, s.date, s.news_per_day
FROM s, a, r
WHERE r.back = -2
   OR (r.back = -1 AND s.date >= date_trunc('year', a.anchor))
   OR (r.back > 0 AND s.date >= CAST(a.anchor - to_months(r.back) AS DATE))
"""

COUNTRY_MOVING_AVERAGE_SQL = r"""
WITH c AS (
  SELECT CAST(try_strptime(nullif(regexp_extract(input_file_name, '/events/(\d{8})\.export\.CSV', 1), ''),
              '%Y%m%d') AS DATE) AS date, actiongeo_countrycode AS country, CAST(count(*) AS BIGINT) AS news_per_day
  FROM news_events GROUP BY 1, 2)
SELECT country, date, news_per_day,
  CASE WHEN count(*) OVER w = 7 THEN avg(news_per_day) OVER w END AS ma
FROM c WHERE date IS NOT NULL AND country IS NOT NULL
WINDOW w AS (PARTITION BY country ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

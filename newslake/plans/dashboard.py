"""The daily-volume status page as one long table of panels.

Every statistic of the page comes from one daily series; the panels are unioned into
``panel, label, date, value`` rows so a page (or a notebook) can draw all of them from
a single small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.operators import series


def _null(kind: str):
    return F.lit(None).cast(kind)


def status_dashboard(daily: DataFrame) -> DataFrame:
    """Headline figures, histogram, heatmap, box plot, moving average and range slices."""
    daily = daily.persist()
    head = series.headline_metrics(daily)
    panels = [
        head.select(F.lit("headline").alias("panel"), F.lit("latest_count").alias("label"),
                    F.col("latest_date").alias("date"), F.col("latest_count").cast("double").alias("value")),
        head.select(F.lit("headline"), F.lit("total"), _null("date"), F.col("total").cast("double")),
        series.daily_histogram(daily).select(
            F.lit("histogram"), F.format_string("%d [%.2f, %.2f)", "bin", "lower", "upper"), _null("date"),
            F.col("days").cast("double")),
        series.day_month_heatmap(daily).select(
            "day", F.explode(F.map_from_arrays(
                F.array(*[F.lit(m) for m in range(1, 13)]),
                F.array(*[F.col(f"m{m}").cast("double") for m in range(1, 13)]))).alias("month", "value"))
        .select(F.lit("heatmap"), F.format_string("day %d month %d", "day", "month"), _null("date"), "value"),
        series.daily_box_stats(daily).select(F.explode(F.create_map(
            *[x for name in ("n_days", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")
              for x in (F.lit(name), F.col(name).cast("double"))])).alias("label", "value"))
        .select(F.lit("box"), "label", _null("date"), "value"),
        series.moving_average(daily).select(F.lit("moving_average"), _null("string"), "date", "ma"),
        series.trailing_ranges(daily).select(F.lit("range"), "range_name", "date",
                                             F.col("news_per_day").cast("double")),
    ]
    out = None
    for p in panels:
        p = p.toDF("panel", "label", "date", "value")
        out = p if out is None else out.unionByName(p)
    return out

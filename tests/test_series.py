import datetime

from pyspark.sql import functions as F

from newslake.operators import series


def _daily(spark, rows):
    return spark.createDataFrame(rows, "date date, news_per_day long")


def _days(n, start=datetime.date(2024, 1, 1)):
    return [start + datetime.timedelta(days=i) for i in range(n)]


def test_moving_average_trailing_and_descending(spark):
    daily = _daily(spark, [(d, i + 1) for i, d in enumerate(_days(8))])
    asc = [r["ma"] for r in series.moving_average(daily).orderBy("date").collect()]
    assert asc == [None] * 6 + [4.0, 5.0]
    desc = [r["ma"] for r in series.moving_average(daily, descending=True).orderBy("date").collect()]
    assert desc == [4.0, 5.0] + [None] * 6


def test_heatmap_adds_years(spark):
    daily = _daily(spark, [(datetime.date(2023, 8, 14), 2), (datetime.date(2024, 8, 14), 3), (None, 9)])
    row = series.day_month_heatmap(daily).collect()
    assert len(row) == 1 and row[0]["day"] == 14 and row[0]["m8"] == 5 and row[0]["m1"] is None
    assert series.day_month_heatmap(daily).columns == ["day"] + [f"m{m}" for m in range(1, 13)]


def test_box_stats_quartiles(spark):
    daily = _daily(spark, [(d, c) for d, c in zip(_days(4), [1, 2, 3, 4])])
    r = series.daily_box_stats(daily).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"], r["n_days"]) == (1, 4, 0, 4)


def test_box_stats_outlier(spark):
    daily = _daily(spark, [(d, c) for d, c in zip(_days(5), [10, 11, 12, 13, 100])])
    r = series.daily_box_stats(daily).first()
    assert r["outliers"] == 1 and r["upper_whisker"] == 13


def test_histogram_law_and_last_bin(spark):
    daily = _daily(spark, [(d, c) for d, c in zip(_days(7), [0, 1, 3, 30, 29, 15, 30])])
    rows = series.daily_histogram(daily).orderBy("bin").collect()
    assert len(rows) == 30 and sum(r["days"] for r in rows) == 7
    assert rows[-1]["days"] == 3 and rows[0]["days"] == 1 and rows[0]["lower"] == 0.0


def test_histogram_single_value(spark):
    daily = _daily(spark, [(d, 5) for d in _days(3)])
    rows = series.daily_histogram(daily).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["days"]) for r in rows] == [(1, 5.0, 5.0, 3)]


def test_trailing_ranges_clamp_month_end(spark):
    days = [datetime.date(2024, 2, 28), datetime.date(2024, 2, 29), datetime.date(2024, 3, 31),
            datetime.date(2023, 12, 31), datetime.date(2023, 3, 30)]
    daily = _daily(spark, [(d, 1) for d in days])
    got = {}
    for r in series.trailing_ranges(daily).collect():
        got.setdefault(r["range_name"], set()).add(r["date"])
    assert got["1m"] == {datetime.date(2024, 2, 29), datetime.date(2024, 3, 31)}
    assert got["YTD"] == {datetime.date(2024, 2, 28), datetime.date(2024, 2, 29), datetime.date(2024, 3, 31)}
    assert datetime.date(2023, 3, 30) not in got["1y"] and datetime.date(2023, 12, 31) in got["1y"]
    assert len(got["all"]) == 5


def test_headline_metrics(spark):
    daily = _daily(spark, [(datetime.date(2024, 1, 2), 5), (datetime.date(2024, 1, 1), 7), (None, 3)])
    r = series.headline_metrics(daily).first()
    assert (r["latest_date"], r["latest_count"], r["total"]) == (datetime.date(2024, 1, 2), 5, 15)


def test_by_country_series(spark):
    rows = [("AR", d, i + 1) for i, d in enumerate(_days(7))] + [("BR", d, 1) for d in _days(3)]
    daily = spark.createDataFrame(rows, "country string, date date, news_per_day long")
    out = series.moving_average(daily, by=["country"]).filter(F.col("ma").isNotNull()).collect()
    assert [(r["country"], r["ma"]) for r in out] == [("AR", 4.0)]

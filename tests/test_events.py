"""The silver event table and its readers on rows made up for each case."""

import datetime

import pytest
from pyspark.sql import functions as F

from newslake.operators import events
from newslake.plans.refresh import events_refresh
from newslake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from newslake.sources.catalog import Lake

FILE = "/mnt/events/20240105.export.CSV"


def _bronze(spark, *rows):
    return spark.createDataFrame([tuple({"input_file_name": FILE, **r}.get(c) for c in BRONZE_COLUMNS) for r in rows], BRONZE_SCHEMA)


def test_the_last_export_of_an_event_counts_whatever_the_order(spark):
    rows = [{"globaleventid": "7", "dateadded": "20240101000000", "actor1name": "OLD"},
            {"globaleventid": "007", "dateadded": "20240102000000", "actor1name": "A"},
            {"globaleventid": "7", "dateadded": "20240102000000", "actor1name": "B"},
            {"globaleventid": "7", "dateadded": "20240102000000"},
            {"globaleventid": "7", "dateadded": None, "actor1name": "Z"}]
    for order in (rows, rows[::-1] * 2):
        (got,) = events.current_events(_bronze(spark, *order)).collect()
        assert (got.globaleventid, got.actor1name, got.date) == (7, "B", datetime.date(2024, 1, 5))


@pytest.mark.parametrize(("column", "text", "value"), [
    ("sqldate", "20240229", datetime.date(2024, 2, 29)), ("sqldate", "20230229", None), ("sqldate", "2024022", None), ("sqldate", "20240229\n", None),
    ("dateadded", "20240105235959", datetime.datetime(2024, 1, 5, 23, 59, 59)), ("dateadded", "20240105240000", None), ("dateadded", "20240105", None),
    ("year", "2024", 2024), ("year", "2024.0", None), ("year", " 2024", None), ("year", "99999999999", None), ("year", "-5", -5),
    ("avgtone", "-1.25", -1.25), ("avgtone", "1e3", None), ("avgtone", "9" * 400, None), ("avgtone", ".5", None), ("avgtone", "", None),
    ("eventcode", "012 ", "012 ")])
def test_values_that_are_no_numbers_or_times_are_null(spark, column, text, value):
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        got = events.current_events(_bronze(spark, {"globaleventid": "1", column: text})).select(
            F.unix_seconds(column) if column == "dateadded" else column).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == (value.replace(tzinfo=datetime.UTC).timestamp() if isinstance(value, datetime.datetime) else value)


def test_unusable_rows_are_kept_whole(spark, scratch):
    rows = [{"globaleventid": "1"}, {"globaleventid": "x1", "actor1name": "N"}, {"globaleventid": None}, {"globaleventid": "2", "_rescued_data": "a\tb"}]
    lake = Lake(spark, scratch)
    assert [r.globaleventid for r in events_refresh(lake, _bronze(spark, *rows)).collect()] == [1]
    rejected = lake.load("silver", "rejected_events")
    assert rejected.columns == BRONZE_COLUMNS
    assert sorted((r.globaleventid, r.actor1name, r._rescued_data) for r in rejected.where("globaleventid is not null").collect()) == [("2", None, "a\tb"), ("x1", "N", None)]
    assert rejected.count() == 3


def _event(i, day, url="u", country="BR", quad="1", **more):
    return {"globaleventid": str(i), "sqldate": day, "sourceurl": url, "actiongeo_countrycode": country, "quadclass": quad, **more}


def test_a_week_after_a_gap_has_no_previous_events(spark):
    rows = [_event(1, "20240101", "b"), _event(2, "20240107", "a", quad="4", avgtone="2"), _event(3, "20240110", None, avgtone="x"),
            _event(4, "20240122", "a"), _event(5, "20240122", "b"), _event(6, "20240123", "b"), _event(7, "20240101", country="br"), _event(8, None)]
    articles = spark.createDataFrame([("T", None, "b", "92eb5ffee6ae2fec3ad71c777531578f")], "title string, content string, url string, md5_id string")
    got = {str(r.week): r for r in events.country_briefing(events.current_events(_bronze(spark, *rows)), articles).collect()}
    assert {w: (r.events, r.previous_events, r.top_url, r.top_events, r.top_title) for w, r in got.items()} == {
        "2024-01-01": (2, 0, "a", 1, None), "2024-01-08": (1, 2, None, 0, None), "2024-01-22": (3, 0, "b", 2, "T")}
    assert (got["2024-01-01"].conflict_events, got["2024-01-01"].tone, got["2024-01-08"].tone) == (1, 2.0, None)


def test_a_burst_of_conflict_is_warned_of_and_later_days_change_nothing(spark):
    day = lambda i: (datetime.date(2024, 1, 1) + datetime.timedelta(i)).strftime("%Y%m%d")
    rows = [_event(i, day(i), quad="3") for i in range(0, 30, 2)] + [_event(100 + i, day(29), f"u{i % 3}", quad="4", actiongeo_fullname="Lima") for i in range(9)]
    found = events.conflict_warnings(events.current_events(_bronze(spark, *rows))).collect()
    assert [(str(r.day), r.events, r.upper_limit, r.top_place, r.top_url) for r in found] == [("2024-01-30", 9, 2.5, "Lima", "u0")]
    later = [_event(200 + i, day(40), quad="3") for i in range(50)]
    assert found[0] in events.conflict_warnings(events.current_events(_bronze(spark, *rows, *later))).collect()


def test_a_much_cited_article_is_joined_in_parts(spark):
    urls = {"hot": 500, "cold": 3}
    rows = [_event(i + 1000 * len(u), "20240101", u) for u, n in urls.items() for i in range(n)]
    silver = events.current_events(_bronze(spark, *rows))
    ids = {r.sourceurl: r.md5_id for r in silver.select("sourceurl", "md5_id").distinct().collect()}
    hits = spark.createDataFrame([(1, 1, ids["hot"]), (1, 2, "gone"), (2, 1, ids["hot"]), (2, 2, ids["cold"])], "question_id long, rank int, id string")
    for size in (7, 100_000):
        got = events.question_events(hits, silver, events_per_part=size)
        counts = {(r.question_id, r["rank"]): (r.n, r.events) for r in got.groupBy("question_id", "rank").agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("globaleventid").alias("events")).collect()}
        assert counts == {(1, 1): (500, 500), (1, 2): (1, 0), (2, 1): (500, 500), (2, 2): (3, 3)}


def test_empty_tables(spark):
    silver = events.current_events(_bronze(spark, {"globaleventid": "1"}).limit(0))
    articles = spark.createDataFrame([], "title string, content string, url string, md5_id string")
    assert events.country_briefing(silver, articles).collect() == [] == events.conflict_warnings(silver).collect()

"""The historical load and the crawl of new citations, stopped midway and run again."""

import io
import zipfile

import pytest
from newslake.schemas import BRONZE_COLUMNS, FEED_COLUMNS
from newslake.sources.catalog import BRONZE_COMMENTS

SITE = "http://site.example"


def _line(event, fields=58):
    return "\t".join([str(event), *["x"] * (fields - 1)])


def _zip(*members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in members:
            z.writestr(name, body)
    return out.getvalue()


# Archives made up for the test: good, broken and odd ones.
ARCHIVES = {
    "20240101": _zip(("20240101.export.CSV", _line(1) + "\n" + _line(2) + "\n")),
    "20240102": _zip(("a/20240102.export.CSV", _line(3)), ("b/20240102.export.CSV", _line(4, 57)), ("_hidden", _line(5)), ("../up", _line(6)), ("folder/", "")),
    "20240103": _zip(("20240103.export.CSV", _line(7) * 50))[:60],
    "20240104": b"d41d8cd98f00b204",
    "20240105": _zip(),
    "20240106": _zip(("20240106.export.CSV", "")),
    "20240108": _zip(("20240101.export.CSV", _line(1) + "\n" + _line(2) + "\n")),
}


def test_feed_columns_are_all_described():
    assert len(FEED_COLUMNS) == 58 and set(BRONZE_COMMENTS) == set(BRONZE_COLUMNS)

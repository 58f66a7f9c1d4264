"""Column expressions shared by the event layers: ids, file dates and the region."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Export-file pattern of the platinum layer: the date is the file's eight digits.
PLATINUM_FILE_PATTERN = r"/events/(\d{8})\.export\.CSV"

#: Looser export-file pattern of the silver layer.
SILVER_FILE_PATTERN = r"(\d{8}).export"

#: Default region: twelve South American FIPS 10-4 country codes
#: (BL Bolivia, CI Chile, PA Paraguay, NS Suriname).
SOUTH_AMERICA_FIPS = ("AR", "BL", "BR", "CI", "CO", "EC", "GY", "PA", "PE", "NS", "UY", "VE")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_id(url: str | Column = "sourceurl") -> Column:
    """Lower-case hex MD5 of the URL exactly as stored; null stays null."""
    return F.md5(col_of(url))


def yyyymmdd_date(text: str | Column) -> Column:
    """Parse eight digits as a date; empty, short or impossible dates give null."""
    return F.try_to_date(col_of(text), "yyyyMMdd")


def file_date(path: str | Column = "input_file_name",
              pattern: str = PLATINUM_FILE_PATTERN) -> Column:
    """The date an export file stands for, taken from its path; null when unmatched."""
    digits = F.regexp_extract(col_of(path), pattern, 1)
    return F.when(digits != "", yyyymmdd_date(digits)).cast("date")


def in_region(country: str | Column = "actiongeo_countrycode",
              codes=SOUTH_AMERICA_FIPS) -> Column:
    """Exact code match: case and blanks matter, null is out."""
    return col_of(country).isin(list(codes))

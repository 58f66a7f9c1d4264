"""Jobs that are stopped in the middle of a write, and tables they do not own."""

import datetime
import io
import zipfile
from newslake.sources.catalog import Lake
from newslake.streaming.landing import BINARY_FILE_SCHEMA, ArchiveLanding

NO_MARK = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def _archive(name: str, body: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr(name, body)
    return out.getvalue()


def _batch(spark, *files):
    at = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(f"file:/raw/{k}", at, len(b), bytearray(b)) for k, b in files], BINARY_FILE_SCHEMA)


def test_landing_ignores_a_half_written_ledger(spark, scratch):
    landing = ArchiveLanding(spark, "file:/raw", scratch)
    landing.process(_batch(spark, ("a.zip", _archive("a.CSV", b"1"))), 0)
    landing.ledger().limit(0).write.option(*NO_MARK).parquet(f"{scratch}/ledger/batch=1")
    landing.process(_batch(spark, ("b.zip", _archive("b.CSV", b"2"))), 1)
    assert landing.ledger().count() == 2


def test_landing_rejects_members_that_leave_the_folder(spark, scratch):
    landing = ArchiveLanding(spark, "file:/raw", scratch)
    # An archive made up for this test, with a member path that climbs out.
    landing.process(_batch(spark, ("a.zip", _archive("../../x", b"1"))), 0)
    assert landing.ledger().count() == 0
    assert "outside" in landing.errors().first()["error"]


def test_refresh_leaves_other_tables_alone(spark, scratch):
    spark.sql("CREATE SCHEMA IF NOT EXISTS silver")
    spark.sql("DROP TABLE IF EXISTS silver.mine")
    spark.range(3).write.saveAsTable("silver.mine")
    try:
        lake = Lake(spark, scratch)
        assert lake.overwrite(spark.range(5), "silver", "mine").count() == 5
        lake.append(spark.range(1), "silver", "mine")
        assert lake.load("silver", "mine").count() == 6
        assert spark.table("silver.mine").count() == 3
    finally:
        spark.sql("DROP TABLE silver.mine")

import io
import json
import os
import zipfile

from pyspark.sql import functions as F
from newslake.sources import articles as files


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write(path, text):
    path = local(path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def line(n_fields, first="1"):
    return "\t".join([first] + [f"f{i}" for i in range(1, n_fields)])


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_json_arrays_and_lines(spark, scratch):
    # Made-up articles for the test.
    arr = [{"title": "T1", "content": "a\nb é", "url": "u1", "md5_id": "m1"}, {"title": "T2", "url": "u2", "md5_id": "m2"}]
    write(f"{scratch}/arrays/news-1.json", json.dumps(arr, indent=2, ensure_ascii=False))
    got = sorted(map(tuple, files.articles_json_scan(spark, f"{scratch}/arrays").collect()))
    assert got == [("T1", "a\nb é", "u1", "m1"), ("T2", None, "u2", "m2")]
    write(f"{scratch}/lines/part.json", "\n".join(json.dumps(a) for a in arr))
    got = sorted(map(tuple, files.articles_jsonl_scan(spark, f"{scratch}/lines").collect()))
    assert got[1] == ("T2", "", "u2", "m2")


def test_keyed_export_reads_one_folder(spark, scratch):
    arts = spark.createDataFrame([("t", "c", "u", "12e3aa"), ("t2", "c2", "u2", "12e3aa"), ("x", "y", "z", "ff00")],
                                 "title string, content string, url string, md5_id string")
    files.keyed_json_export(arts, f"{scratch}/keyed", partitions=2)
    back = files.keyed_json_read(spark, f"{scratch}/keyed")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, arts.collect()))
    one = files.keyed_json_read(spark, f"{scratch}/keyed", "12e3aa").collect()
    assert len(one) == 2 and {r["md5_id"] for r in one} == {"12e3aa"}


def test_batch_files_round_trip(spark, scratch):
    rows = [("t%d" % i, "c%d" % i, "u%d" % i, "m%d" % i, i // 3 + 1, i) for i in range(7)]
    batched = spark.createDataFrame(rows, "title string, content string, url string, md5_id string, "
                                          "batch_id long, seq long")
    out = {r["batch_id"]: r for r in files.batch_json_export(batched, f"{scratch}/b").collect()}
    assert {b: r["records"] for b, r in out.items()} == {1: 3, 2: 3, 3: 1}
    assert out[2]["file_name"] == "batch_2.json"
    back = files.read_batch_file(spark, f"{scratch}/b/batch_2.json").collect()
    assert [r["title"] for r in back] == ["t3", "t4", "t5"]


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([("t", "c")], "title string, content string")
    b = spark.createDataFrame([("t2",), ("t2",)], "title string")
    out = files.union_batches([a, b]).collect()
    assert len(out) == 3 and sum(r["content"] is None for r in out) == 2
    assert files.union_batches([a, b]).filter(F.col("title") == "t2").count() == 2

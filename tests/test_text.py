import pytest
from pyspark.sql import functions as F

from newslake.functions.text import clean_text, cut_text, error_title, trim_ws

NBSP, BOM = "\u00a0", "\ufeff"

CLEAN_CASES = [
    ("a  b\n\nc", "a b c"),
    ("a\nb", "a\nb"),
    (f"a{NBSP}{NBSP}b", "a b"),
    ("see https://x.example/a now", "see  now"),
    ("a (b (c) d) e", "a  d) e"),
    ("rose 3.5 points", "rose 3 points"),
    ("One.Two three.", "One three."),
    ("fin.Été", "fin.Été"),
    ("x var n = 1; y", "x  y"),
    ("a<script>x</script><style>y</style><!-- z -->b", "ab"),
    (f"{BOM} lead and trail {NBSP}", "lead and trail"),
    ("keep [bracket] out", "keep  out"),
    ("cnxXcmdYpush() and new Image() and document.write here", "and  and  here"),
]


@pytest.mark.parametrize("raw,want", CLEAN_CASES)
def test_clean_text_steps(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(clean_text("t").alias("c")).first()["c"]
    assert got == want


def test_clean_text_blank_lines_removed(spark):
    raw = "a\n[x]\nb"
    got = spark.createDataFrame([(raw,)], "t string").select(clean_text("t").alias("c")).first()["c"]
    assert got == "a\nb"


def test_trim_ws_unicode(spark):
    got = spark.createDataFrame([(f"{NBSP} x {BOM}",)], "t string").select(trim_ws("t").alias("c")).first()["c"]
    assert got == "x"


def test_error_titles(spark):
    # Made-up titles for the test.
    rows = [("404",), ("Terror alert",), ("Markets rise",), (None,), ("ACCESS DENIED",), ("",)]
    df = spark.createDataFrame(rows, "title string")
    substring = [r[0] for r in df.filter(~error_title("title")).collect()]
    assert substring == ["Markets rise", None, ""]
    whole = [r[0] for r in df.filter(~error_title("title", whole_word=True)).collect()]
    assert whole == ["Terror alert", "Markets rise", None, ""]


def test_cut_text_lengths(spark):
    df = spark.createDataFrame([("x" * 200,), ("é" * 201,)], "t string")
    lens = [r[0] for r in df.select(F.length(cut_text("t"))).collect()]
    assert lens == [200, 203]

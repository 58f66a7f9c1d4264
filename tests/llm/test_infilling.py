"""Fill-in-the-middle texts against plain slicing, and ranks against plain counts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslake.llm.infilling import fill_in_middle, original_text
from newslake.llm.waveletmatrix import WaveletMatrix

PIECES = ["a", "Bc", " ", "  ", "\n", "é", "中文", "\U0001f600", "<", "P>", "<S", ">", ".", "$1"]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(6)
    texts = ["".join(rnd.choices(PIECES, k=rnd.randint(1, 40))) for _ in range(1500)]
    return [None, "", "x", "é" * 50_000, "a<P>b", "<M>", "\n\n", *texts]


def _starts(text, unit):
    """Where each unit of a text begins, and its end."""
    pattern = {"character": r"[\s\S]", "word": r"(?<![^ \t-\r])[^ \t-\r]", "line": r"(?<![^\n])[\s\S]"}[unit]
    return [m.start() for m in re.finditer(pattern, text)]


def _expected(doc_id, text, unit):
    text = text or ""
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    starts = _starts(text, unit)
    n = len(starts)
    a, b = (([*starts, len(text)] if n else [len(text)])[k] for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_texts_are_cut_and_restored(spark, texts, unit):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, prefix string")
    rows = {r.doc_id: r for r in fill_in_middle(docs, unit).withColumn("restored", original_text()).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(i, text, unit)
        assert r.restored == (text or "")
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (3, "some text"), (3, "some text")], "doc_id long, text string")
    rows = fill_in_middle(docs).withColumn("restored", original_text()).collect()
    assert [r.restored for r in rows] == ["some text"] * 3
    assert fill_in_middle(docs.where(F.lit(False))).collect() == []


def test_ranks_of_a_wavelet_matrix():
    values = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix = WaveletMatrix(values, 3)
    places = np.arange(1001)
    for value in range(8):
        assert matrix.rank(value, places).tolist() == [0, *np.cumsum(values == value).tolist()]
    assert WaveletMatrix(values[:0], 3).rank(2, np.array([0])).tolist() == [0]

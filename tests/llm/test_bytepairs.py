"""Token ids and decoded texts against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from newslake.llm.bytepairs import decode_texts, encode_texts, vocabulary

PIECES = ["'s", "'re", "'ll", "'", " ", "  ", "\n", "\t", "\r", " ", "　", " ", "\x85", "\x1c", "\x00", "é", "Ж", "р", "中", "\U0001f600", "é",
          "<|endoftext|>", "<|", "|>", "!", "?", "--", ".", "1", "234", "a", "word", "Qx", "zqj", "THE"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    return [None, "", " ", "x" * 30_000, "word " * 9000, *("".join(rnd.choices(PIECES, k=rnd.randint(1, 16))) for _ in range(20_000))]


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, path, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = spark.createDataFrame([(i, 7, t) for i, t in enumerate(texts)], "doc_id long, ids int, text string")
    encoded = encode_texts(rows, path).cache()
    got = {r.doc_id: r.ids for r in encoded.collect()}
    assert [got[i] for i in range(len(texts))] == [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    decoded = {r.doc_id: r.text for r in decode_texts(encoded, path).collect()}
    assert [decoded[i] for i in range(len(texts))] == [t or "" for t in texts]


def test_odd_rows(spark, path):
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted(str(r.doc_id) + decode for r, decode in ((r, r.text) for r in decode_texts(encode_texts(rows, path), path).collect())) == ["1a b", "1a b", "Nonea b"]
    assert decode_texts(encode_texts(rows.limit(0), path), path).collect() == []
    ids = spark.createDataFrame([(1, None), (2, [10 ** 6, -5, None]), (3, [])], "doc_id long, ids array<int>")
    assert [r.text for r in decode_texts(ids, path).collect()] == ["", "", ""]


def test_decoding_single_ids_as_the_library_does(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ids = [[i] for i in range(0, 50_257, 7)] + [[i, i + 9] for i in range(100, 256)] + [[50_256, 64]]
    starts = np.cumsum([0, *map(len, ids)])
    decoded = vocabulary(path).decode(np.concatenate(ids), starts).to_pylist()
    assert decoded == tokenizer.decode_batch(ids, skip_special_tokens=False)


def test_words_are_cut_only_where_no_token_reaches_across(path):
    words = vocabulary(path)
    assert words._borders[ord("a") * 256 + ord(" ")] and not words._borders[ord(" ") * 256 + ord("a")]
    ids, starts = words.encode(pa.array(["one", None, "two"]))
    assert starts.tolist()[1] == starts.tolist()[2] and starts[-1] == len(ids)

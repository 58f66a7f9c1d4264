"""The corpus pipeline and its jobs on small tables written for each test."""

import collections
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newslake.llm import jobs
from newslake.llm.graph_search import nearest_neighbours
from newslake.llm.licenses import scan_licenses
from newslake.llm.main_text import extract_main_text
from newslake.llm.packing import pack_documents
from newslake.llm.quality import score_quality
from newslake.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
WORDS = [a + b for a in "ka lo mi nu pe ra su ti vo zy".split() for b in "bel dor fin gus han jol kem".split()]


def _write(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture()
def corpus(spark, scratch):
    rnd = random.Random(12)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randint(30, 300))) + "." for _ in range(240)]
    # Insults and shouting made up for the test, so that both filters have something to reject.
    texts = [t + " You idiot, you scum, you moron!" if i % 8 == 1 else " ".join(w.upper() + "!!" for w in t.split()) if i % 8 == 2 else t for i, t in enumerate(texts)]
    texts += texts[:20] + [None, ""]
    docs = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return _write(spark, scratch, docs, [(i, int(i % 8 != 2), int(i % 8 == 1)) for i in range(200)])


def test_stages_take_effect_one_after_the_other(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, corpus).checkpoint()
        assert docs.columns == columns
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "quality":
            assert sum(i % 8 == 2 for i in ids) <= 2 and sum(i % 8 != 2 for i in ids) >= 220
        if name == "toxicity":
            assert sum(i % 8 == 1 for i in ids) <= 2 and sum(i % 8 not in (1, 2) for i in ids) >= 170
        if name == "near duplicates":
            assert docs.groupBy("text").count().where("count > 1 and text <> ''").count() == 0
            assert docs.select("text").distinct().count() == before.select("text").distinct().count()
    packed = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids


def test_documents_without_an_id_and_different_texts_under_one_stay(spark):
    text = " ".join(WORDS[:20])
    rows = spark.createDataFrame([(None, text, "en", "s", 1), (7, text + " end", "en", "s", 1), (7, "another text", "en", "s", 1), (7, "another text", "en", "s", 1),
                                  (None, "third", "en", "s", 1), (8, None, "en", "s", 0), (9, None, "en", "s", 0)], DOCS)
    kept = corpus_pipeline.one_of_each(spark, rows, "").collect()
    assert sorted((r.text or "")[:7] for r in kept) == sorted(["", "", "another", "third", text[:7]])


def test_empty_tables_give_empty_results(spark, scratch):
    folder = _write(spark, scratch, [], [])
    for job in (jobs.document_quality, jobs.document_toxicity, jobs.packed_sequences, jobs.license_scan, jobs.filter_interactions, jobs.filled_in_middle,
                jobs.token_round_trip, jobs.balanced_shards, jobs.source_mix, jobs.document_components, corpus_pipeline.run):
        assert job(spark, folder).collect() == [], job.__name__
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") == 1, 5).collect() == []
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
    assert scan_licenses(spark.createDataFrame([], DOCS)).collect() == []


def test_sizes_and_checksums_of_the_jobs(spark, corpus):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    for r in jobs.balanced_shards(spark, corpus).collect():
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
    mix = jobs.source_mix(spark, corpus).collect()
    totals = collections.Counter()
    for r in mix:
        assert r["size"] == len(texts[r.doc_id].split()) and 0 <= r.taken <= 2 * r["size"]
        totals[r.doc_id % 3] += r["size"]
    assert all(r.source_size == totals[r.doc_id % 3] for r in mix)
    for r in jobs.packed_sequences(spark, corpus).where("start = 0").collect():
        assert 0 < r.length <= r.doc_tokens


def test_a_special_token_in_a_text_is_that_token(spark):
    row = pack_documents(spark.createDataFrame([(1, "a<|endoftext|>b")], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = b"".join(r.ids for r in row.orderBy("start").collect())
    assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == [64, 50256, 65, 1]


@pytest.mark.parametrize("job", [
    lambda docs: pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    lambda docs: score_quality(docs, object()), lambda docs: score_toxicity(docs, object())])
def test_long_texts_reach_python_in_small_batches(spark, job):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.unset(key)
    try:
        docs = spark.range(0, 120, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"), *(F.lit(None).alias(c) for c in ("source", "lang", "n_chars")))
        job(docs)
        sizes = docs.select("text").mapInArrow(lambda batches: (b.from_pydict({"bytes": [b.nbytes]}) for b in batches), "bytes long").collect()
    finally:
        spark.conf.set(key, before)
    assert sum(r.bytes for r in sizes) > 12e6 * 0.99 and max(r.bytes for r in sizes) < 5e6

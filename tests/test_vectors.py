import datetime
import os
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newslake.operators import search, vectors
from newslake.plans import indexing
from newslake.schemas import VECTOR_DIM

TS = datetime.datetime(2024, 1, 1)


def _vec(values, dim=4):
    return [float(x) for x in values] + [0.0] * (dim - len(values))


def test_upsert_highest_version_and_rejects(spark):
    rows = [("ns1", "a", _vec([1]), 1, TS), ("ns1", "a", _vec([2]), 2, TS),
            ("ns1", None, _vec([1]), 1, TS), ("ns1", "b", [1.0], 1, TS), ("ns1", "c", None, 1, TS)]
    ups = spark.createDataFrame(rows, "namespace string, id string, embedding array<float>, version long, "
                                      "updated_at timestamp")
    merged, rejects = vectors.merge_vectors(None, ups, dim=4)
    got = merged.collect()
    assert [(r["id"], r["version"]) for r in got] == [("a", 2)]
    assert rejects.count() == 3


def test_snapshots_are_idempotent(spark, scratch):
    ups = spark.createDataFrame([("ns1", "a", _vec([1]), 1, TS)],
                                "namespace string, id string, embedding array<float>, version long, "
                                "updated_at timestamp")
    index = vectors.VectorIndex(spark, scratch, dim=4)
    index.upsert(ups)
    first = sorted(map(tuple, index.current().collect()))
    index.upsert(ups)
    assert sorted(map(tuple, index.current().collect())) == first


def _index(spark, rows):
    return spark.createDataFrame([("ns1", i, _vec(v)) for i, v in rows],
                                 "namespace string, id string, embedding array<float>")


def _questions(spark, rows):
    return spark.createDataFrame([(q, "ns1", k, _vec(v)) for q, k, v in rows],
                                 "question_id long, namespace string, k int, embedding array<float>")


def test_knn_scale_invariant_and_ties_by_id(spark):
    idx = _index(spark, [("a", [1, 0]), ("b", [2, 0]), ("c", [0, 1]), ("z", [0, 0])])
    qs = _questions(spark, [(1, 4, [1, 0]), (2, 0, [1, 0]), (3, None, [0, 0])])
    got = [(r["question_id"], r["rank"], r["id"], round(r["score"], 6))
           for r in search.knn_cosine(idx, qs, dim=4).orderBy("question_id", "rank").collect()]
    assert got == [(1, 1, "a", 1.0), (1, 2, "b", 1.0), (1, 3, "c", 0.0)]


def test_knn_blocks_give_same_answer(spark):
    import random
    rnd = random.Random(3)
    idx = _index(spark, [(f"v{i:03d}", [rnd.uniform(-1, 1) for _ in range(4)]) for i in range(300)])
    qs = _questions(spark, [(q, 5, [rnd.uniform(-1, 1) for _ in range(4)]) for q in range(20)])
    one = search.knn_cosine(idx, qs, dim=4).orderBy("question_id", "rank").collect()
    many = search.knn_cosine(idx, qs, dim=4, vector_block=16, question_block=3).orderBy(
        "question_id", "rank").collect()
    assert one == many and len(one) == 100


def test_ann_recall(spark):
    import random
    rnd = random.Random(5)
    idx = _index(spark, [(f"v{i:03d}", [rnd.gauss(0, 1) for _ in range(4)]) for i in range(400)])
    qs = _questions(spark, [(q, 5, [rnd.gauss(0, 1) for _ in range(4)]) for q in range(25)])
    exact = {}
    for r in search.knn_cosine(idx, qs, dim=4).collect():
        exact.setdefault(r["question_id"], set()).add(r["id"])
    approx = {}
    for r in search.ann_search(idx, qs, dim=4).collect():
        approx.setdefault(r["question_id"], set()).add(r["id"])
    recall = sum(len(approx.get(q, set()) & ids) / len(ids) for q, ids in exact.items()) / len(exact)
    assert recall >= 0.9


def test_lookup_keeps_order_and_misses(spark):
    reqs = spark.createDataFrame([(1, 1, "b"), (1, 2, "missing"), (1, 3, "a")],
                                 "question_id long, rank int, id string")
    arts = spark.createDataFrame([("tb", "cb", "ub", "b"), ("ta2", "x", "u", "a"), ("ta1", "y", "u", "a")],
                                 "title string, content string, url string, md5_id string")
    rows = search.lookup_articles(reqs, arts).orderBy("rank").collect()
    assert [(r["id"], r["title"]) for r in rows] == [("b", "tb"), ("missing", None), ("a", "ta1")]


def test_embedding_ranks_own_text_first(spark):
    docs = spark.createDataFrame([("d1", "river flood bridge storm"), ("d2", "budget vote council tax"),
                                  ("d3", "river port ship trade")], "md5_id string, content string")
    emb = vectors.embed_documents(docs).select(F.lit("ns1").alias("namespace"),
                                                F.col("md5_id").alias("id"), "embedding")
    q = vectors.embed_documents(spark.createDataFrame([(7, "budget vote council tax")],
                                                      "question_id long, content string"))
    qs = q.select("question_id", F.lit("ns1").alias("namespace"), F.lit(1).alias("k"), "embedding")
    assert search.knn_cosine(emb, qs).first()["id"] == "d2"


def test_stats_on_data(spark, data_root):
    av = spark.read.parquet(os.path.join(data_root, "sf0.01", "article_vectors.parquet"))
    stats = vectors.vector_index_stats(vectors.vector_upsert(av)).collect()
    assert all(r["dimension"] == 1536 for r in stats)


def test_ann_returns_k_rows_from_tight_clusters(spark):
    import random
    rnd = random.Random(11)
    # Many tight clusters, each with fewer vectors than k.
    rows = []
    for c in range(30):
        centre = [rnd.gauss(0, 1) for _ in range(4)]
        rows += [(f"c{c:02d}v{j}", [x + rnd.gauss(0, 0.01) for x in centre]) for j in range(2)]
    idx = _index(spark, rows + [("zero", [0, 0, 0, 0])])
    qs = _questions(spark, [(q, 12, [rnd.gauss(0, 1) for _ in range(4)]) for q in range(5)])
    got = search.ann_search(idx, qs, dim=4).groupBy("question_id").count().collect()
    assert sorted(r["count"] for r in got) == [12] * 5


def test_ann_is_exact_on_a_small_index(spark):
    import random
    rnd = random.Random(13)
    idx = _index(spark, [(f"v{i:03d}", [rnd.gauss(0, 1) for _ in range(4)]) for i in range(200)])
    qs = _questions(spark, [(q, 6, [rnd.gauss(0, 1) for _ in range(4)]) for q in range(10)])
    exact = search.knn_cosine(idx, qs, dim=4).orderBy("question_id", "rank").collect()
    approx = search.ann_search(idx, qs, dim=4).orderBy("question_id", "rank").collect()
    assert exact == approx


def test_ann_meets_recall_on_data(spark, data_root):
    av = spark.read.parquet(os.path.join(data_root, "sf0.1", "article_vectors.parquet"))
    qs = spark.read.parquet(os.path.join(data_root, "sf0.1", "questions.parquet"))
    index = vectors.vector_upsert(av)
    exact, approx = {}, {}
    for r in search.knn_cosine(index, qs).collect():
        exact.setdefault(r["question_id"], set()).add(r["id"])
    for r in search.ann_search(index, qs).collect():
        approx.setdefault(r["question_id"], set()).add(r["id"])
    assert {q: len(v) for q, v in approx.items()} == {q: len(v) for q, v in exact.items()}
    recall = sum(len(approx[q] & ids) / len(ids) for q, ids in exact.items()) / len(exact)
    assert recall >= 0.9


def test_upsert_keeps_rejects_beside_the_snapshot(spark, scratch):
    ups = spark.createDataFrame([("ns1", "a", _vec([1]), 1, TS), ("ns1", "b", [1.0], 1, TS)],
                                "namespace string, id string, embedding array<float>, version long, "
                                "updated_at timestamp")
    index = vectors.VectorIndex(spark, scratch, dim=4)
    rejects = index.upsert(ups).collect()
    assert [(r["id"], r["reason"]) for r in rejects] == [("b", "embedding length 1, expected 4")]
    assert [r["id"] for r in index.current().collect()] == ["a"]


def test_upsert_continues_after_a_stopped_write(spark, scratch):
    ups = spark.createDataFrame([("ns1", "a", _vec([1]), 1, TS)],
                                "namespace string, id string, embedding array<float>, version long, updated_at timestamp")
    index = vectors.VectorIndex(spark, scratch, dim=4)
    index.upsert(ups)
    # A stopped upsert leaves vectors, and at worst a manifest without _SUCCESS.
    for folder in ("vectors/snapshot=2/bucket=0", "manifest/snapshot=2"):
        spark.createDataFrame([(0, 2)], "bucket int, written long").write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/{folder}")
    index.upsert(ups.withColumn("id", F.lit("b")))
    assert sorted(r["id"] for r in index.current().collect()) == ["a", "b"]


def test_embedding_is_tried_three_times():
    calls = []

    def embedder(texts, failures):
        calls.append(len(texts))
        if len(calls) <= failures:
            raise OSError("busy")
        return [[1.0, 0.0]] * len(texts)

    batch = pd.DataFrame({"batch_id": [1, 1], "md5_id": ["a", "b"], "version": [1, 1], "content": ["x", None]})
    done = indexing._embed_batches(lambda t: embedder(t, 2), 2, pause=0)(batch)
    assert len(calls) == 3 and done["error"].isna().all() and len(done["embedding"][1]) == 2
    calls.clear()
    failed = indexing._embed_batches(lambda t: embedder(t, 3), 2, pause=0)(batch)
    assert len(calls) == 3 and set(failed["error"]) == {"OSError: busy"} and failed["embedding"].isna().all()


UPDATES = "namespace string, id string, embedding array<float>, version long, updated_at timestamp"


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root.removeprefix("file:")) for f in names if f.endswith(".parquet")}


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, scratch):
    index = vectors.VectorIndex(spark, scratch, dim=4, buckets=8)
    index.upsert(spark.createDataFrame([("ns1", f"v{i}", _vec([i + 1, -2]), 1, TS) for i in range(100)], UPDATES))
    before = _files(f"{scratch}/vectors")
    index.upsert(spark.createDataFrame([("ns1", "v7", _vec([9]), 2, TS)], UPDATES))
    after = _files(f"{scratch}/vectors")
    assert before.items() <= after.items()
    assert len({os.path.dirname(f) for f in after.keys() - before.keys()}) == 1
    rows = {r.id: r for r in vectors.VectorIndex(spark, scratch, dim=4).current().collect()}
    assert len(rows) == 100 and rows["v7"].version == 2 and rows["v7"].codes == [127, 0, 0, 0] and rows["v0"].codes == [64, -127, 0, 0]


def test_stored_codes_are_searched_as_they_are(spark, scratch):
    index = vectors.VectorIndex(spark, scratch, dim=4)
    index.upsert(spark.createDataFrame([("ns1", f"v{i}", _vec([i, 50 - i]), 1, TS) for i in range(50)] + [("ns1", "zero", _vec([0]), 1, TS)], UPDATES))
    found = search.ann_search(index.current(), _questions(spark, [(1, 3, [0, 1])]), dim=4)
    assert "array_max" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r.id for r in found.orderBy("rank").collect()] == ["v0", "v1", "v2"]


def test_refresh_embeds_only_new_and_changed_texts(spark, scratch):
    at = lambda day: datetime.datetime(2024, 1, day)
    index = vectors.VectorIndex(spark, scratch, dim=4)
    index.upsert(spark.createDataFrame([("ns1", "same", _vec([1]), 3, at(5)), ("ns1", "changed", _vec([1]), 3, at(5)), ("ns1", "later", _vec([1]), 1, at(1)),
                                        ("ns1", "gone", _vec([1]), 1, at(5)), ("ns2", "new", _vec([1]), 1, at(5))], UPDATES))
    # Articles made up for the test.
    articles = spark.createDataFrame([("same", "a", at(1)), ("same", "b", at(2)), ("same", "b", at(9)), ("changed", "a", at(1)), ("changed", "b", at(8)),
                                      ("later", "a", at(3)), ("new", "n", at(3)), ("new", "n", at(3)), ("bad", "refused", at(3)), ("none", None, at(3)), ("none", "", at(4))],
                                     "md5_id string, content string, scraped_at timestamp")
    seen = spark.sparkContext.accumulator(0)

    def embedder(texts):
        seen.add(len(texts))
        if "refused" in texts:
            raise OSError("busy")
        return [[2.0, 0.0, 0.0, 0.0]] * len(texts)

    indexing.EMBED_PAUSE, pause = 0.01, indexing.EMBED_PAUSE
    try:
        run = lambda model: indexing.vector_index_refresh(articles, index, model, budget=1, dim=4)
        actions, report = run(embedder)
        expected = {"same": ("kept", 3), "changed": ("replaced", 4), "later": ("replaced", 2), "new": ("added", 1), "bad": ("added", 1)}
        assert {r.id: (r.action, r.version) for r in actions.collect()} == expected
        assert sorted((r.status, r.error) for r in report.collect()) == [("failed", "OSError: busy")] + [("upserted", None)] * 3
        assert seen.value == 3 + 3
        rows = {(r.namespace, r.id): (r.version, r.embedding[0]) for r in index.current().collect()}
        assert rows == {("ns1", "same"): (3, 1), ("ns1", "changed"): (4, 2), ("ns1", "later"): (2, 2), ("ns1", "gone"): (1, 1), ("ns2", "new"): (1, 1), ("ns1", "new"): (1, 2)}
        assert {r.id for r in run(lambda texts: [[1.0] * 4] * len(texts))[0].filter("action <> 'kept'").collect()} == {"bad"}
        assert {r.action for r in run(embedder)[0].collect()} == {"kept"}
    finally:
        indexing.EMBED_PAUSE = pause


def test_published_results_follow_their_sources(spark, scratch):
    from newslake.plans.published import published
    made = []

    def build(folder):
        made.append(folder)
        spark.read.parquet(f"{scratch}/t").write.parquet(f"{folder}/copy")

    for n in (3, 3, 4):
        if not made or n == 4:
            spark.range(n).write.mode("overwrite").parquet(f"{scratch}/t")
        assert spark.read.parquet(published(spark, "copy", [f"{scratch}/t"], build) + "/copy").count() == n
    assert len(made) == 2


def test_texts_are_embedded_in_small_batches(spark):
    def embedder(texts):
        return [[float(len(texts))]] * len(texts)

    docs = spark.range(3 * vectors.VECTOR_BATCH).coalesce(1).select(F.concat(F.lit("text "), "id").alias("content"))
    rows = vectors.embed_documents(docs, dim=1, embedder=embedder).collect()
    assert len(rows) == 3 * vectors.VECTOR_BATCH and max(r.embedding[0] for r in rows) <= vectors.VECTOR_BATCH


def test_embedding_counts_signed_words(spark):
    docs = spark.createDataFrame([("storm storm, river",), ("",), (None,), ("river",)], "content string")
    both, empty, missing, river = (np.array(r.embedding) for r in vectors.embed_documents(docs.coalesce(1), dim=64).collect())
    assert not empty.any() and not missing.any()
    assert np.abs(river).sum() == 1 and sorted(np.abs(both[both != 0])) == pytest.approx([1 / 5 ** 0.5, 2 / 5 ** 0.5])
    assert both @ river == pytest.approx(1 / 5 ** 0.5)


def test_a_block_of_equal_scores_takes_little_memory_and_ranks_by_id():
    n, dim, asked = 4096, 1536, 600
    V, Q = np.zeros((n, dim), np.float32), np.zeros((asked, dim), np.float32)
    V[:, 0], Q[:, 1] = np.arange(1, n + 1), 1
    lists = lambda m: pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * dim, m.ravel())
    vecs = pa.table({"id": [f"v{n - i:04d}" for i in range(n)], "embedding": lists(V)})
    questions = pa.table({"question_id": np.arange(asked), "k": np.full(asked, 2), "embedding": lists(Q)})
    tracemalloc.start()
    try:
        hits = search._block_topk(vecs, questions)
        assert tracemalloc.get_traced_memory()[1] < 64e6
    finally:
        tracemalloc.stop()
    assert hits["id"].to_pylist() == ["v0001", "v0002"] * asked and set(hits["score"].to_pylist()) == {0.0}


def test_questions_with_the_same_text_are_searched_once(spark):
    rest = [0.0] * (VECTOR_DIM - 2)

    def embedder(texts):
        if len(set(texts)) < len(texts):
            raise ValueError("a text came twice")
        return [([1.0, 0.0] if t == "flood" else [0.0, 1.0]) + rest for t in texts]

    questions = spark.createDataFrame([(1, "flood"), (2, "vote"), (3, "flood"), (4, None)], "question_id long, question string").coalesce(1)
    articles = spark.createDataFrame([("ta", "ca", "ua", "a")], "title string, content string, url string, md5_id string")
    index = spark.createDataFrame([("ns1", "a", _vec([1, 0], VECTOR_DIM)), ("ns1", "b", _vec([0, 1], VECTOR_DIM))], "namespace string, id string, embedding array<float>")
    found = indexing.semantic_search(questions, index, articles, 1, embedder=embedder)
    assert sorted((r.question_id, r.rank, r.id, r.score, r.title) for r in found.collect()) == [
        (1, 1, "a", 1.0, "ta"), (2, 1, "b", 1.0, None), (3, 1, "a", 1.0, "ta")]


def test_text_search_compares_small_blocks(spark, monkeypatch):
    groups, cogroup = [], search._cogroup_topk

    def watched(vecs, qs, keys):
        groups.extend([vecs.groupBy(*keys).count(), qs.groupBy(*keys).count()])
        return cogroup(vecs, qs, keys)

    monkeypatch.setattr(search, "_cogroup_topk", watched)
    questions = spark.range(2000).select(F.col("id").alias("question_id"), F.concat(F.lit("flood "), "id").alias("question"))
    index = spark.range(4000).select(F.lit("ns1").alias("namespace"), F.col("id").cast("string").alias("id"),
                                     F.array_repeat(F.lit(1.0).cast("float"), VECTOR_DIM).alias("embedding"))
    articles = spark.createDataFrame([], "title string, content string, url string, md5_id string")
    indexing.semantic_search(questions, index, articles)
    vecs, asked = ([r["count"] for r in g.collect()] for g in groups)
    # Each of 2 question blocks meets all vectors, and each of 4 vector blocks all questions.
    assert sum(vecs) == 2 * 4000 and sum(asked) == 4 * 2000
    assert max(vecs + asked) < 1.2 * 1024

"""The filter audit against applying the filters one after the other."""

import itertools
import random
import re

from newslake.llm import repeats
from newslake.llm.filter_audit import audit_filters, filter_masks

SOURCES = ["a", "b", None, ""]


def _documents():
    rnd = random.Random(4)
    common = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(150):
        words = rnd.choices(common[:rnd.choice([30, 400])], k=rnd.choice([0, 5, 199, 200, 210, 330]))
        if rnd.random() < 0.3:
            words = [w.upper() for w in words]
        texts.append(rnd.choice([" ", "\n", "  "]).join(words) + rnd.choice(["", "", " $", "é&"]))
    texts += rnd.choices(texts, k=60) + [texts[7]] * 80 + [None, "", "A" * 30_000]
    ids = list(range(len(texts)))
    rnd.shuffle(ids)
    return [(i, t, rnd.choice(SOURCES)) for i, t in zip(ids, texts, strict=True)] + [(5, "a second text of id 5", "a"), (None, None, "a"), (None, texts[7], "b")]


def _masks(rows):
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        first = all(t != text or i is None or doc_id is None or i >= doc_id for i, t in ((i, t or "") for i, t, _ in rows))
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), not first]
        out.append(sum(f << i for i, f in enumerate(fails)))
    return out


def test_every_order_equals_applying_the_filters(spark):
    rows = _documents()
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 300, 2)] + [(4, 1, None), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int").repartition(7)
    masks = _masks(rows)
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert len(got) == 3 * 120 * 5
    for part in ("a", "b", ""):
        own = [(r[0], m) for r, m in zip(rows, masks, strict=True) if (r[2] or "") == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                bit = 1 << "ABCDE".index(name)
                gone, left = [r for r in left if r[1] & bit], [r for r in left if not r[1] & bit]
                removed_in_all[name] += len(gone)
                r = got[part, order, step]
                assert (r.kept, r.removed) == (len(left), len(gone))
                assert r.redundant == sum(1 for x in own if x[1] & bit) - len(gone)
                assert r.unique_fails == sum(1 for x in own if x[1] == bit)
                assert (r.good_lost, r.toxic_lost) == (sum(x[0] in good for x in gone), sum(x[0] in toxic for x in gone))
        for (p, order, step), r in got.items():
            if p == part:
                assert r.shapley == removed_in_all[order[step - 1]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).collect() == []
    some = spark.createDataFrame([(1, "a b", "s")], docs.schema)
    assert audit_filters(some, labels).where("removed > 0 and good_lost + toxic_lost = 0").count() == 120


def test_a_full_counting_filter_changes_nothing_but_the_work(spark, monkeypatch):
    rows = _documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = sorted(zip(((r[0] or -1) for r in rows), _masks(rows), strict=True))
    monkeypatch.setattr(repeats, "MOST", 64)
    assert sorted((r.doc_id or -1, r["mask"]) for r in filter_masks(docs).collect()) == expected

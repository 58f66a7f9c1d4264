"""Corpus operators against plain brute-force versions on small tables made for each test."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslake.llm import licenses, main_text, quality, toxicity
from newslake.llm import near_duplicates as near_duplicates_module
from newslake.llm.components import components
from newslake.llm.exact_search import exact_top_k
from newslake.llm.graph_search import nearest_neighbours
from newslake.llm.mixing import mix_sources, source_targets
from newslake.llm.near_duplicates import near_duplicates
from newslake.llm.packing import pack_documents
from newslake.llm.sharding import shard_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ka lo mi nu pe ra su ti vo zy".split() for b in "bel dor fin gus han jol kem".split()]


def _docs(spark, texts, first=0):
    rows = [(first + i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    out = [" ".join(rnd.choices(WORDS, k=rnd.randint(6, 200))) for _ in range(120)]
    for base in out[:20]:  # near copies with one to six changed words
        words = base.split()
        for _ in range(rnd.randint(1, 6)):
            words[rnd.randrange(len(words))] = rnd.choice(WORDS)
        out.append(" ".join(words))
    return out + out[:5] + [None, "", "  \n", "one two", "ONE  two", "x" * 50_000, "cc-by All rights\nreserved é"]


def _shingles(text):
    w = [x.lower() for x in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _components(texts):
    sets = [_shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            return sets, root


def test_near_duplicates_match_all_pairs(spark, texts):
    sets, root = _components(texts)
    got = {r.doc_id: r for r in near_duplicates(_docs(spark, texts).withColumn("node", F.lit(1)), 85).collect()}
    assert [got[i].component_id for i in range(len(sets))] == root
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_in_regions_above_the_size_limit(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "REGION_SIZE", 12)
    words = random.Random(4).choices(WORDS, k=300)
    copies = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(0, 300, 5)]
    docs = texts[:140] + copies
    got = {r.doc_id: r.component_id for r in near_duplicates(_docs(spark, docs), 85).collect()}
    assert [got[i] for i in range(len(docs))] == _components(docs)[1]


def test_pairs_in_a_large_family_below_the_threshold_share_a_region(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "REGION_SIZE", 12)
    rnd = random.Random(8)
    slots = [[" ".join(rnd.choices(WORDS, k=12)) for _ in range(2)] for _ in range(40)]
    family = [[rnd.random() < 0.05 for _ in slots] for _ in range(600)]
    family += [[not picks[0], not picks[1], *picks[2:]] for picks in family[:60]]
    docs = _docs(spark, [" ".join(slot[pick] for slot, pick in zip(slots, picks, strict=True)) for picks in family])
    classes = docs.select("doc_id", "text").mapInArrow(
        near_duplicates_module._describe(5), "doc_id long, n_shingles long, node long, regions array<long>, marks binary").checkpoint()
    distinct = classes.dropDuplicates(["node"])
    regions = collections.defaultdict(set)
    for r in near_duplicates_module._regions(distinct).join(classes, "node").select("doc_id", "region").collect():
        regions[r.doc_id].add(r.region)
    assert [i for i in range(60) if not regions[i] & regions[600 + i]] == []


def test_near_duplicates_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "A b c")], "doc_id long, text string")
    got = near_duplicates(rows).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in got if r.doc_id) == [(4, 4, True), (4, 4, True), (9, 4, False)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, False)]
    assert near_duplicates(rows.limit(0)).count() == 0


def _vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 20))
    x[700:900] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [float("nan")] * 20), (2002, [0.0] * 20), (None, [1.0] * 20), (2003, [None] * 20)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_exact_top_k_matches_brute_force(spark):
    x, table = _vectors(spark)
    x = np.vstack([np.floor(64 * x.astype(np.float32).astype(float)), np.zeros(20)])
    ids = np.append(np.arange(1500), 2002)
    got = collections.defaultdict(list)
    for r in exact_top_k(table, F.col("vec_id") % 100 == 0, 7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert len(got) == 15
    for q in range(0, 1500, 100):
        s = x @ x[q]
        order = [i for i in np.lexsort((ids, -s)) if ids[i] != q][:7]
        assert got[q] == [(ids[i], int(s[i])) for i in order]
    assert exact_top_k(table.limit(0), F.col("vec_id") == 1, 7).count() == 0


def test_graph_search_recall(spark):
    x, table = _vectors(spark)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, 5).collect()
    got = collections.defaultdict(set)
    for r in found:
        got[r.query_id].add(r.vec_id)
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-6
    hits = 0
    for q in range(0, 1500, 50):
        order = np.lexsort((np.arange(1500), -np.round(x @ x[q], 9)))
        hits += len(got[q] & set([int(i) for i in order if i != q][:5]))
    assert hits >= 0.9 * 5 * 30


def test_license_places(spark, texts):
    extra = ["Licensed under the GNU General Public License version 3", "cc by cc by all rights reserved", "éall rights reserved", "MIT License."]
    docs = texts + extra
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for r in licenses.scan_licenses(_docs(spark, docs)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), docs[r.doc_id] or ""))
        at = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i:i + len(p)] == p]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), ",".join(sorted({x for _, x in at})))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        if r.doc_id == len(texts):
            assert r.labels == "gpl,gpl-3.0" or "gpl-3.0" in r.labels and r.score >= 0.8
        if r.doc_id == len(docs) - 1:
            assert r.labels == "mit"


def test_shards_are_even_and_gapless(spark, texts):
    docs = _docs(spark, [t for t in texts if len(t or "") < 5000] * 4)
    rows = shard_documents(docs, shards=6).collect()
    assert len(rows) == docs.count()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(6)) and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, texts):
    docs = _docs(spark, [t for t in texts if len(t or "") < 5000] * 6)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 200 for s, t in target.items())
    assert sorted(rows, key=str) == sorted(mix_sources(docs.repartition(3)).collect(), key=str)
    assert mix_sources(docs.limit(0)).count() == 0


def test_targets_pass_on_what_a_full_source_cannot_take():
    targets = source_targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.5, 2)
    assert targets["a"] == 20 and abs(sum(targets.values()) - 315) < 1e-9
    assert all(t <= 2 * s for t, s in zip([targets["a"], targets["b"], targets[None]], [10, 100, 100], strict=True))


def test_packing_is_a_round_trip(spark, texts):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = [*texts, "two  spaces \n and more ", " lead", "it's 12 o'clock!\n\n\nx"]
    pieces, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in pack_documents(_docs(spark, odd), os.path.join(folder, "byte_bpe_50k.json")).collect():
        assert r.length == len(r.ids) // 4 and zlib.crc32(r.ids)
        pieces[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(odd):
        ids = np.frombuffer(b"".join(pieces[i][s] for s in sorted(pieces[i])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0


def test_quality_on_held_out_documents(spark, texts):
    rnd = random.Random(8)
    plain = [" ".join(rnd.choices(WORDS, k=60)) + "." for _ in range(300)]
    docs = _docs(spark, [t if i % 3 else " ".join(w.upper() + "!!" for w in t.split()) for i, t in enumerate(plain)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).where("doc_id between 200 and 299").collect()
    assert sum((r.quality.combined >= 0.5) == (r.doc_id % 3 > 0) for r in scored) >= 95


def test_toxicity_on_held_out_documents(spark):
    rnd = random.Random(9)
    # Insults made up for the test, so that the chain has something to find.
    docs = _docs(spark, [" ".join(rnd.choices(WORDS, k=40) + (["You", rnd.choice(["idiot!", "scum.", "moron"])] if i % 4 == 0 else [])) for i in range(400)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 300").collect()
    assert len(scored) == 102
    assert sum((r.toxicity.toxic >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 400) for r in scored) >= 100


def test_main_text_leaves_out_furniture(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>part</b>
    of it.<p>Second.</article><div id="comments"><p>Nice!</p></div><form>Name</form><footer>&copy; site</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p>cut &am")], "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract_main_text(rows).collect()}
    assert got[1].text == "Head & line\n\nFirst part of it.\n\nSecond."
    assert got[1].n_chars == len(got[1].text) and (got[2].text, got[3].n_chars) == ("", 0)


def test_blocks_without_an_article_element():
    long = "The river rose in the night and the people of the town went to the hills with their animals, as they had done in the years before. "
    page = f"<div><a href=a>Home</a> <a href=b>News of the day and more</a></div><div><p>{long * 2}</p><p>Short one.</p><p>{long * 2}</p></div>"
    assert main_text.main_text(page) == "\n\n".join([(long * 2).strip(), "Short one.", (long * 2).strip()])


@pytest.mark.parametrize("task_edges", [1 << 20, 7])
def test_components_whatever_a_task_holds(spark, task_edges):
    rnd = random.Random(3)
    edges = [(rnd.randrange(90), rnd.randrange(90)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)] + [(200, i) for i in range(201, 230)]
    least = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    table = spark.createDataFrame(edges + edges[:9], "a long, b long")
    got = components(table.repartition(6), task_edges).collect()
    assert sorted(tuple(r) for r in got) == sorted(least.items())
    assert components(table.limit(0), task_edges).count() == 0

"""Near-duplicate documents by MinHash with an LSH forest.

A document is its set of word shingles. Documents with equal sets form one class first, so
large groups of exact copies become one row. Each class gets sixteen sorted orders of its
signature (the trees of the forest). A region is a run of one order that shares the first
four values; regions that are still large are followed deeper, value by value and on through
the values of the other trees, until they fit a bounded size. Within a region every class
proposes the neighbours that agree with it best, and a link counts only after the full shingle
sets confirm it. Two classes that share regions of several trees are compared in the first of
them only.

Proposals are repeated between the components found so far, with more neighbours each
time, until every match between two components has been tested. A group of thousands of linked
texts is therefore joined by a sparse graph, never by all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.components import components
from newslake.llm.wordarrays import Block, blocks, mix, shingles
from newslake.session import bound_arrow_batches, checkpoint_root

TREES, VALUES, DEPTH = 16, 8, 4
#: Values of the trees, and of all: the others only sharpen the estimate of how similar two sets are.
IN_TREES = TREES * VALUES
HASHES = 4 * IN_TREES
#: How many further values a large region is followed at a time.
STEP = 12
#: Most classes that one region compares at once.
REGION_SIZE = 2000
_seeds = np.random.default_rng(7)
_XOR = _seeds.integers(0, 2**63, IN_TREES, dtype=np.uint64)
_TIMES = _seeds.integers(0, 2**63, IN_TREES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Each tree's order of all values: first its own, then those of the others in an order of its own.
_ORDERS = np.stack([np.append(np.arange(t * VALUES, (t + 1) * VALUES), _seeds.permutation(np.delete(np.arange(IN_TREES), np.s_[t * VALUES:(t + 1) * VALUES])))
                    for t in range(TREES)])
_XOR = np.append(_XOR, _seeds.integers(0, 2**63, HASHES - IN_TREES, dtype=np.uint64))
_TIMES = np.append(_TIMES, _seeds.integers(0, 2**63, HASHES - IN_TREES, dtype=np.uint64) * np.uint64(2) + np.uint64(1))


def _sets(block: Block, size: int) -> list[np.ndarray]:
    hashes, starts = shingles(block, size)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        part = np.sort(hashes[a:b])
        if len(part) > 1:
            part = part[np.concatenate([[True], part[1:] != part[:-1]])]
        out.append(part)
    return out


def _node(shingle_set: np.ndarray) -> int:
    """One number for an equal set, as a signed 64-bit value."""
    return int(mix(mix(shingle_set + np.uint64(len(shingle_set))).sum(keepdims=True)).astype(np.int64)[0])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of every hash function over every (non-empty) set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), HASHES), np.uint64)
    for j in range(HASHES):
        out[:, j] = np.minimum.reduceat((joined ^ _XOR[j]) * _TIMES[j], starts)
    return mix(out)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                sets = _sets(block, size)
                full = [s for s in sets if len(s)]
                values = _signatures(full) if full else np.empty((0, HASHES), np.uint64)
                trees = values[:, :IN_TREES].reshape(-1, TREES, VALUES)[:, :, :DEPTH]
                regions = np.full(trees.shape[:2], 0, np.uint64) + np.arange(TREES, dtype=np.uint64)
                for depth in range(DEPTH):
                    regions = mix(regions ^ trees[:, :, depth]) + np.uint64(depth)
                regions, marks = iter(regions.astype(np.int64).tolist()), iter((values >> np.uint64(56)).astype(np.uint8))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(block.first, len(block)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                    "regions": pa.array([next(regions) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    "marks": pa.array([next(marks).tobytes() if len(s) else None for s in sets], pa.binary())})
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                sets = [s for s in _sets(block, size) if len(s)]
                yield pa.RecordBatch.from_pydict({"node": pa.array([_node(s) for s in sets], pa.int64()),
                                                  "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
    return run


def _by_region(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Regions, trees, nodes, components, set sizes, signature bytes and depths of each region; rows arrive sorted by region."""
    kept: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(-1, HASHES)
        depths = batch.column("depths").flatten().to_numpy(zero_copy_only=False).reshape(-1, TREES)
        region, tree, node, component, sizes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("region", "tree", "node", "component", "n_shingles"))
        cuts = np.flatnonzero(region[1:] != region[:-1]) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(region)], strict=True):
            if a == b:
                continue
            if kept and kept[0][0][0] != region[a]:
                yield tuple(np.concatenate(x) for x in zip(*kept, strict=True))
                kept = []
            kept.append((region[a:b], tree[a:b], node[a:b], component[a:b], sizes[a:b], marks[a:b], depths[a:b]))
    if kept:
        yield tuple(np.concatenate(x) for x in zip(*kept, strict=True))


def _earlier(marks: np.ndarray, depths: np.ndarray, tree: int) -> np.ndarray:
    """The region of every row in each tree before ``tree``, as the values it shares there; 0 for none."""
    shared = (np.uint64(1) << (np.uint64(8) * np.minimum(depths[:, :tree], 7).astype(np.uint64))) - np.uint64(1)
    shared[depths[:, :tree] == VALUES] = ~np.uint64(0)
    found = np.ascontiguousarray(marks[:, :IN_TREES]).view("<u8")[:, :tree] & shared
    for t in range(tree):
        for depth in np.unique(depths[depths[:, t] > VALUES, t]):
            rows = np.flatnonzero(depths[:, t] == depth)
            key = np.zeros(len(rows), np.uint64)
            for place in _ORDERS[t, :depth]:
                key = mix(key ^ marks[rows, place]) + np.uint64(1)
            found[rows, t] = key
    return found


def _neighbours(component: np.ndarray, sizes: np.ndarray, marks: np.ndarray, earlier: np.ndarray, least: int, percent: int, most: int):
    """Index pairs of one region: for each row its best matches in other components, and the hub.

    Rows that also share an earlier region were compared there, and sets of too different sizes cannot be
    linked. The last value tells whether a row has more matches than ``most``.
    """
    n = len(component)
    if n == 2:  # most regions
        near = (component[0] != component[1] and np.count_nonzero(marks[0] == marks[1]) >= least and 100 * sizes.min() >= percent * sizes.max()
                and not np.any((earlier[0] == earlier[1]) & (earlier[0] != 0)))
        return (np.array([0]), np.array([1]), False) if near else (np.zeros(0, int), np.zeros(0, int), False)
    same = np.zeros((n, n), np.int32)
    step = max(1, 4_000_000 // (n * HASHES))
    for a in range(0, n, step):
        same[a:a + step] = np.count_nonzero(marks[a:a + step, None] == marks[None], axis=2)
        part = earlier[a:a + step, None]
        same[a:a + step][np.any((part == earlier[None]) & (part != 0), axis=2)] = 0
        same[a:a + step][100 * sizes[a:a + step, None] < percent * sizes[None]] = 0
    same[(same < least) | (same.T == 0) | (component[:, None] == component[None])] = 0
    matches = np.count_nonzero(same, axis=0)
    hub = int(np.argmax(matches))
    to_hub = np.flatnonzero(same[:, hub])
    order = same * n + np.arange(n - 1, -1, -1, dtype=np.int32)  # ties go to the smaller node
    best = np.argpartition(-order, min(most, n - 1), axis=1)[:, :most] if most < n else np.tile(np.arange(n), (n, 1))
    rows = np.repeat(np.arange(n), best.shape[1])
    linked = same[rows, best.ravel()] > 0
    return np.concatenate([to_hub, rows[linked]]), np.concatenate([np.full(len(to_hub), hub), best.ravel()[linked]]), bool(matches.max() > most)


def _propose(least: int, percent: int, most: int):
    """Pairs ``a < b`` to compare; a region ``a`` without ``b`` has further ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        unfinished: list[int] = []
        for region, tree, node, component, sizes, marks, depths in _by_region(batches):
            if (component == component[0]).all():
                continue
            order = np.argsort(node)
            node, marks = node[order], marks[order]
            i, j, more = _neighbours(component[order], sizes[order], marks, _earlier(marks, depths[order], int(tree[0])), least, percent, most)
            if len(i):
                found.append(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])]))
            if more:
                unfinished.append(int(region[0]))
            if sum(x.shape[1] for x in found) > 50_000:
                yield _pairs(found)
                found = []
        if found:
            yield _pairs(found)
        yield pa.RecordBatch.from_pydict({"a": pa.array(unfinished, pa.int64()), "b": pa.nulls(len(unfinished), pa.int64())})
    return run


def _pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.RecordBatch.from_pydict({"a": pa.array(pairs[0]), "b": pa.array(pairs[1])})


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _dealt(large: DataFrame) -> DataFrame:
    """Each large region in parts that share one class, dealt differently in each tree.

    So all meet that class. As they do not all meet each other, the depth is 0.
    """
    anchors = large.groupBy("region").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("anchor"))
    parts = F.ceil(F.col("size") / (REGION_SIZE // 2)).cast("int")
    dealt = large.join(anchors, "region").where("node <> anchor").select(
        F.xxhash64("region", F.pmod(F.xxhash64("node", "tree"), parts)).alias("region"), "node", "anchor", "tree", F.lit(0).alias("depth"))
    return (dealt.select("region", "node", "tree", "depth")
            .union(dealt.select("region", F.col("anchor").alias("node"), "tree", "depth").distinct()))


def _regions(classes: DataFrame) -> DataFrame:
    """``(region, node, tree, depth)`` of all regions with two classes or more and at most about ``REGION_SIZE``.

    ``depth`` is how many values of the tree's order the region shares. A larger region is split by the
    next values, for each class up to the first depth that fits. A class whose next value is its own would
    then meet nobody, so large regions are also dealt into parts.
    """
    rows = classes.select("node", F.posexplode("regions").alias("tree", "region"))
    sizes = rows.groupBy("region").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sized = rows.join(sizes, "region").checkpoint()
    done = sized.where(F.col("size") <= REGION_SIZE).select("region", "node", "tree", F.lit(DEPTH).alias("depth"))
    large = sized.where(F.col("size") > REGION_SIZE).select("node", "tree", "region")
    for depth in range(DEPTH, IN_TREES - STEP + 1, STEP):
        if large.isEmpty():
            return done
        done = done.union(_dealt(large))
        places = F.array(*(F.lit((order[depth:depth + STEP] + 1).tolist()) for order in _ORDERS))[F.col("tree")]
        values = F.transform(places, lambda place: F.substring(F.col("marks"), place, F.lit(1)))
        deeper = (large.join(classes.select("node", "marks"), "node").select("node", "tree", "region", values.alias("values"))
                  .select("node", "tree", F.posexplode(F.array(*(F.xxhash64("region", F.slice("values", 1, n + 1)) for n in range(STEP)))).alias("step", "region")))
        sizes = deeper.groupBy("region").agg(F.count(F.lit(1)).alias("size"))
        split = (deeper.join(sizes, "region").groupBy("node", "tree")
                 .agg(F.min(F.when(F.col("size") <= REGION_SIZE, F.struct("step", "region", "size"))).alias("fits"),
                      F.max(F.struct("step", "region")).alias("last")).checkpoint())
        done = done.union(split.where("fits.size > 1").select("fits.region", "node", "tree", F.col("fits.step") + depth + 1))
        large = split.where("fits is null").select("node", "tree", "last.region")
    return done.union(_dealt(large))


def _full_sets_of(nodes: DataFrame, members: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of the given classes, dealt by ``node`` once: later joins move the pairs, not the sets."""
    texts = docs.join(members.join(nodes, "node", "left_semi").select("doc_id"), "doc_id", "left_semi")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (texts.mapInArrow(_full_sets(size), "node long, shingles binary").repartition(parts, "node")
            .groupBy("node").agg(F.min("shingles").alias("shingles")).checkpoint())


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5, first_neighbours: int = 2) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when the shared part of their shingle sets is at least
    ``percent`` of the union. ``component_id`` is the smallest ``doc_id`` reachable over
    links; ``kept`` marks the document that bears it. A null, empty or blank text has no
    shingles and is its own component. A text shorter than a shingle counts as one
    shingle. Rows without a ``doc_id`` get no component and are not kept. Other columns
    are ignored. ``first_neighbours`` is how many matches a class proposes per region in the first pass;
    each pass takes eight times as many.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bound_arrow_batches(spark, 16 << 20)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = docs.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, node long, regions array<long>, marks binary").checkpoint()
    classes = (described.where("node is not null and doc_id is not null")
               .groupBy("node").agg(F.min(F.struct("doc_id", "n_shingles", "regions", "marks")).alias("least"))
               .select("node", "least.*").checkpoint())
    regions = _regions(classes)
    depths = F.array(*(F.coalesce(F.max(F.when(F.col("tree") == t, F.col("depth"))), F.lit(0)).cast("byte") for t in range(TREES)))
    members = regions.groupBy("node").agg(depths.alias("depths")).join(classes.select("node", "doc_id", "n_shingles", "marks"), "node").checkpoint()
    regions = regions.select("region", "tree", "node").checkpoint()
    share = percent / 100
    # 4.2 standard deviations: an estimate falls short of a real link about once in 75,000 links at the threshold.
    least = int(HASHES * max(0.0, share - 4.2 * (share * (1 - share) / HASHES) ** 0.5))
    tested = links = labels = sets = None
    rows = regions.withColumn("component", F.col("node"))  # signatures join each pass anew: later passes need few of them
    most = first_neighbours
    while True:
        # Dealt by a hash of the region: Spark leaves out a repartition by the key of an earlier join, and adaptive execution
        # may then read that join's rows where they lie, which tears regions apart.
        found = (rows.join(members, "node").select("region", "tree", "node", "component", "n_shingles", "marks", "depths")
                 .repartition(F.xxhash64("region")).sortWithinPartitions("region")
                 .mapInArrow(_propose(least, percent, most), "a long, b long").distinct().checkpoint())
        pairs = found.where("b is not null")
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti").checkpoint()
        if sets is None:  # whoever has a match proposes one in the first pass, so no other sets are ever needed
            sets = _full_sets_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), members, docs, shingle_words)
        confirmed = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
                     .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
                     .mapInArrow(_confirm(percent), "a long, b long").checkpoint())
        tested = pairs if tested is None else tested.union(pairs)
        if labels is None or not confirmed.isEmpty():
            links = confirmed if links is None else links.union(confirmed)
            labels = components(links)
        unfinished = found.where("b is null").select(F.col("a").alias("region"))
        if unfinished.isEmpty():
            break
        rows = (regions.join(unfinished, "region", "left_semi").join(labels, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
        most *= 8

    joined = classes.select("node", "doc_id").join(labels, "node")
    names = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = joined.join(names, "component").select("node", "component_id")
    named = classes.select("node", F.col("doc_id").alias("least_id")).join(linked, "node", "left").select(
        "node", F.coalesce("component_id", "least_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (described.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))

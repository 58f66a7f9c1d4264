import random

import pytest
from pyspark.sql import functions as F

from newslake.functions.tokens import count_tokens
from newslake.operators.batching import batch_token_totals, token_batches


def next_fit(tokens, budget):
    """Sequential next-fit: the rule the parallel packer must reproduce."""
    out, batch, total, empty = [], 1, 0, True
    for t in tokens:
        if not empty and total + t > budget:
            batch, total = batch + 1, 0
        total += t
        empty = False
        out.append(batch)
    return out


def packed(spark, tokens, budget, partitions):
    df = spark.createDataFrame(list(enumerate(tokens)), "i long, tokens long")
    rows = token_batches(df, ["i"], budget, carry=["i"], partitions=partitions).orderBy("i").collect()
    return [r["batch_id"] for r in rows]


@pytest.mark.parametrize("tokens,want", [
    ([4, 6, 1], [1, 1, 2]),
    ([6, 6, 6], [1, 2, 3]),
    ([3, 12, 0, 2], [1, 2, 3, 3]),
    ([12, 1], [1, 2]),
    ([0, 0, 11, 0], [1, 1, 2, 3]),
])
def test_next_fit_cases(spark, tokens, want):
    assert packed(spark, tokens, 10, 1) == want


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_parallel_equals_sequential(spark, partitions):
    rnd = random.Random(partitions)
    tokens = [rnd.choice([0, 1, 2, 5, 9, 10, 11, 25]) for _ in range(400)]
    assert packed(spark, tokens, 10, partitions) == next_fit(tokens, 10)


def test_totals_roll_up(spark):
    df = spark.createDataFrame(list(enumerate([4, 6, 1, 12])), "i long, tokens long")
    b = token_batches(df, ["i"], 10, carry=["i"])
    rows = {r["batch_id"]: (r["records"], r["tokens"]) for r in batch_token_totals(b).collect()}
    assert rows == {1: (2, 10), 2: (1, 1), 3: (1, 12), None: (4, 23)}


def test_token_counts_treat_null_as_empty(spark):
    assert count_tokens([None, "", "hello world"])[:2] == [0, 0]
    assert count_tokens(["hello world"])[0] > 0
    # Special-token text counts as ordinary text.
    assert count_tokens(["<|endoftext|>"])[0] > 1


def test_batches_keep_every_row_once(spark, data_root):
    import os
    from newslake.operators.batching import article_order, token_counts
    arts = spark.read.parquet(os.path.join(data_root, "sf0.01", "scraped_articles.parquet"))
    b = token_batches(token_counts(arts), article_order(), 50_000, carry=["md5_id"])
    assert b.count() == arts.count()
    over = (b.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("t"))
            .filter((F.col("n") > 1) & (F.col("t") > 50_000)).count())
    assert over == 0


@pytest.mark.parametrize("budget", [50_000, 3_000])
def test_packing_on_articles_equals_sequential(spark, data_root, budget):
    import os
    from newslake.operators.batching import article_order, token_counts
    arts = spark.read.parquet(os.path.join(data_root, "sf0.01", "scraped_articles.parquet"))
    counted = token_counts(arts).checkpoint(eager=True)
    packed = token_batches(counted, article_order(), budget, carry=["md5_id"], partitions=5)
    got = [r["batch_id"] for r in packed.orderBy("seq").collect()]
    ordered = [r["tokens"] for r in counted.orderBy(*article_order()).select("tokens").collect()]
    assert got == next_fit(ordered, budget)


def test_packing_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=12, deadline=None)
    @given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=60),
           st.integers(min_value=1, max_value=40), st.integers(min_value=1, max_value=6))
    def check(tokens, budget, partitions):
        got = packed(spark, tokens, budget, partitions)
        assert got == next_fit(tokens, budget)
        sums = {}
        for b, t in zip(got, tokens):
            sums.setdefault(b, []).append(t)
        assert all(sum(v) <= budget for v in sums.values() if len(v) > 1)
        assert sorted(set(got)) == list(range(1, max(got) + 1))

    check()

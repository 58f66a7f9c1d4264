"""Index building and retrieval flows over articles.

``vector_index_build`` validates articles, counts tokens, packs them into budgeted
batches, embeds each batch and upserts the vectors into a new index snapshot. A batch
whose embedding fails is reported with its error and the other batches still land.
``semantic_search`` embeds question texts the way the index was embedded and resolves
the nearest articles; ``topic_retrieval`` turns agent tool calls into search strings and
answers each with the top news cards found that way.
"""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.operators import batching, search, vectors
from newslake.schemas import DEFAULT_NAMESPACE, VECTOR_DIM


#: How often a batch is sent to the embedder before it counts as failed, and the first pause in seconds.
EMBED_TRIES, EMBED_PAUSE = 3, 1.0
#: Vectors, and questions, that a task of a text search compares at one time. Vectors of hashed words are mostly zeros,
#: so many small blocks cost little to shuffle.
TEXT_BLOCK = 1024


def _embed_batches(embedder, dim: int, pause: float | None = None):
    pause = EMBED_PAUSE if pause is None else pause

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        texts = pdf["content"].fillna("").tolist()
        vecs, error = [None] * len(texts), None
        for attempt in range(EMBED_TRIES):
            if attempt:
                time.sleep(pause * 2 ** (attempt - 1))
            try:
                found = [np.asarray(v, dtype=np.float32) for v in embedder(texts)]
                if len(found) != len(texts) or any(len(v) != dim for v in found):
                    raise ValueError("embedder returned a wrong count or dimension")
                vecs, error = found, None
                break
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        return pd.DataFrame({"batch_id": pdf["batch_id"], "md5_id": pdf["md5_id"], "version": pdf["version"], "embedding": vecs,
                             "error": [error] * len(texts)})
    return run


def _with_text() -> F.Column:
    return F.col("md5_id").isNotNull() & F.col("content").isNotNull() & (F.col("content") != "")


def _embed_and_upsert(articles: DataFrame, index: vectors.VectorIndex, embedder, budget: int, namespace: str, dim: int) -> DataFrame:
    """Embed ``articles`` (with a ``version`` each) batch by batch and upsert what succeeds; a report row per batch."""
    articles = articles.withColumn("source_file", F.coalesce(F.col("source_file") if "source_file" in articles.columns
                                                             else F.lit(None).cast("string"), F.lit("")))
    packed = batching.token_batches(batching.token_counts(articles), batching.article_order(), budget, carry=["md5_id", "content", "version"])
    if embedder is None:
        embedded = (vectors.embed_documents(packed, "content", dim)
                    .select("batch_id", "md5_id", "version", "embedding", F.lit(None).cast("string").alias("error")))
    else:
        schema = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("md5_id", T.StringType()), T.StructField("version", T.LongType()),
                               T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("error", T.StringType())])
        embedded = packed.groupBy("batch_id").applyInPandas(_embed_batches(embedder, dim), schema)
    embedded = embedded.checkpoint(eager=True)
    bad = embedded.filter(F.col("error").isNotNull()).select("batch_id").distinct()
    updates = (embedded.join(bad, "batch_id", "left_anti")
               .select(F.lit(namespace).alias("namespace"), F.col("md5_id").alias("id"), "embedding", "version",
                       F.current_timestamp().alias("updated_at")))
    rejects = index.upsert(updates)
    rejected = rejects.groupBy(F.col("id").alias("md5_id")).agg(F.first("reason").alias("reason"))
    report = (packed.join(embedded.select("batch_id", "md5_id", "error").dropDuplicates(["batch_id", "md5_id"]),
                          ["batch_id", "md5_id"], "left")
              .join(rejected, "md5_id", "left")
              .groupBy("batch_id")
              .agg(F.count(F.lit(1)).alias("records"), F.sum("tokens").cast("bigint").alias("tokens"),
                   F.first("error", ignorenulls=True).alias("error"),
                   F.count("reason").alias("rejected")))
    return report.select("batch_id", "records", "tokens",
                         F.when(F.col("error").isNotNull(), F.lit("failed")).otherwise(F.lit("upserted"))
                         .alias("status"), "rejected", "error")


def vector_index_build(articles: DataFrame, index: vectors.VectorIndex, embedder=None,
                       budget: int = batching.DEFAULT_BUDGET, namespace: str = DEFAULT_NAMESPACE,
                       version: int = 1, dim: int = VECTOR_DIM) -> DataFrame:
    """Embed and upsert articles batch by batch; one report row per batch.

    Articles need an id and non-empty text. With no ``embedder`` the default feature
    hashing is applied as Spark expressions; a caller's embedder (texts to vectors)
    runs per batch, up to three times, so a failure is confined to its batch.
    """
    versioned = articles.filter(_with_text()).withColumn("version", F.lit(version).cast("bigint"))
    return _embed_and_upsert(versioned, index, embedder, budget, namespace, dim)


def vector_index_refresh(articles: DataFrame, index: vectors.VectorIndex, embedder=None, budget: int = batching.DEFAULT_BUDGET,
                         namespace: str = DEFAULT_NAMESPACE, dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame]:
    """Embed the articles whose text is new or has changed, and leave all other vectors alone.

    Returns what happens to each article with a text (``id, action, version``) and a report row per batch. The
    action is ``added`` without a vector so far, ``replaced`` where the latest text up to the vector's
    ``updated_at`` is not the latest of all, else ``kept``. An article of a batch that failed three times keeps its old
    state in the index, so the next run takes it again. ``articles`` has ``md5_id, content, scraped_at``.
    """
    held = index.current().filter(F.col("namespace") == namespace).select(F.col("id").alias("md5_id"), F.col("version").alias("held"), "updated_at")
    text = F.struct("scraped_at", "content")
    latest = (articles.filter(_with_text()).select("md5_id", "scraped_at", "content").join(held, "md5_id", "left").groupBy("md5_id")
              .agg(F.max(text).alias("now"), F.max(F.when(F.col("scraped_at") <= F.col("updated_at"), text)).alias("embedded"),
                   F.max("held").alias("held"), F.count("updated_at").alias("vectors")))
    action = (F.when(F.col("vectors") == 0, "added").when(F.col("embedded.content") == F.col("now.content"), "kept").otherwise("replaced"))
    # Stored before the index changes, so that the answer does not follow the change.
    planned = (latest.withColumn("action", action)
               .select("md5_id", "action", F.when(F.col("action") == "kept", F.col("held")).otherwise(F.coalesce("held", F.lit(0)) + 1).alias("version"),
                       "now.scraped_at", F.when(F.col("action") != "kept", F.col("now.content")).alias("content")).checkpoint())
    changed = planned.filter("action <> 'kept'").withColumn("title", F.lit(None).cast("string"))
    report = _embed_and_upsert(changed, index, embedder, budget, namespace, dim)
    return planned.select(F.col("md5_id").alias("id"), "action", "version"), report


def semantic_search(questions: DataFrame, index: DataFrame, articles: DataFrame, k: int = 4,
                    text_col: str = "question", namespace: str = DEFAULT_NAMESPACE,
                    dim: int = VECTOR_DIM, embedder=None) -> DataFrame:
    """Embed each question's text, rank the index by cosine and resolve the hits.

    The questions must be embedded the way the index was (the default embedder, or the
    same caller's model). Questions with the same text are searched once and share the
    answer. Returns ``question_id, rank, id, score, title, content, url``.
    """
    texts = questions.filter(F.col(text_col).isNotNull()).select(F.col("question_id").cast("bigint"), F.col(text_col).alias("text"))
    first = texts.groupBy("text").agg(F.min("question_id").alias("first"))
    asked = (vectors.embed_documents(first, "text", dim, embedder=embedder)
             .select(F.col("first").alias("question_id"), F.lit(namespace).alias("namespace"),
                     F.lit(k).alias("k"), "embedding"))
    answers = search.question_search(index, asked, articles, vector_block=TEXT_BLOCK, question_block=TEXT_BLOCK).withColumnRenamed("question_id", "first")
    return (texts.join(first, "text").join(answers, "first")
            .select("question_id", "rank", "id", "score", "title", "content", "url"))


def topic_retrieval(requests: DataFrame, index: DataFrame, articles: DataFrame, k: int = 5,
                    topic: str = "monkeypox", namespace: str = DEFAULT_NAMESPACE,
                    dim: int = VECTOR_DIM) -> DataFrame:
    """Top ``k`` news cards per agent tool call, searched in the article index.

    The search string is embedded with the same default embedder as the index. Calls
    that build no search string keep one row with their error and no card.
    """
    strings = search.tool_search_strings(requests, topic)
    asked = strings.select(F.col("request_id").alias("question_id"), "search")
    hits = semantic_search(asked, index, articles, k, "search", namespace, dim)
    cards = search.search_hit_cards(hits).withColumnRenamed("question_id", "request_id")
    return (strings.join(cards, "request_id", "left")
            .select("request_id", "function", "search", "error", "rank", "score", "title", "content", "url"))

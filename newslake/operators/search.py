"""Similarity search and its answers: exact and approximate kNN, lookups, cards, prompts.

Exact cosine kNN compares every question with every vector of its namespace. Instead
of materialising those pairs as rows, both sides are cut into blocks: vectors by a hash
of their id into ``ceil(n / vector_block)`` blocks per namespace, questions likewise.
Each vector block meets each question block of its namespace once in a cogrouped
Arrow task, which computes the block's cosines as one matrix product and keeps only
each question's best ``k``. A final per-question ranking merges the block winners.
Memory per task is bounded by the block sizes, a large namespace is split over many
tasks, and nothing is broadcast whose size grows with the data.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.functions.text import cut_text
from newslake.operators.vectors import byte_codes
from newslake.schemas import VECTOR_DIM
from newslake.session import bound_arrow_batches

DEFAULT_K = 4
#: Block counts of at most this many namespaces are sent to every task.
BROADCAST_NAMESPACES = 10_000
_HIT_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


#: Rows of a block that are held in double precision at one time.
SLICE = 512


def _matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Equally long arrays without nulls as one matrix in their own, compact type."""
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in embeddings.chunks if len(c)]
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).reshape(len(embeddings), -1)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` greatest scores, greatest first, ties by position."""
    if k < len(scores):
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        found = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    else:
        found = np.arange(len(scores))
    return found[np.lexsort((found, -scores[found]))]


def _block_topk(vecs: pa.Table, questions: pa.Table) -> pa.Table:
    """Each question's best ``k`` of a block of vectors, with slices of both in double precision at a time."""
    if vecs["embedding"].null_count:
        vecs = vecs.filter(pc.is_valid(vecs["embedding"]))
    out_q, out_id, out_s = [], [], []
    if len(vecs) and len(questions):
        ids, V = vecs["id"].to_numpy(), _matrix(vecs["embedding"])
        vn = np.concatenate([np.linalg.norm(V[at:at + SLICE].astype(np.float64), axis=1) for at in range(0, len(V), SLICE)])
        usable = np.flatnonzero((vn > 0) & (vn < np.inf))
        usable = usable[np.argsort(ids[usable], kind="stable")]  # equal scores then rank by position
        ids, vn = ids[usable], vn[usable]
        for start in range(0, len(questions) if len(ids) else 0, SLICE):
            part = questions.slice(start, SLICE)
            Q = _matrix(part["embedding"]).astype(np.float64)
            qn = np.linalg.norm(Q, axis=1)
            # Values that are zero in every question add nothing; questions of a few hashed words have few others.
            used = np.flatnonzero(Q.any(axis=0))
            S = np.empty((len(Q), len(ids)))
            for at in range(0, len(ids), SLICE):
                np.matmul(Q[:, used], V[np.ix_(usable[at:at + SLICE], used)].astype(np.float64).T, out=S[:, at:at + SLICE])
            S /= vn
            for row, (question, k) in enumerate(zip(part["question_id"].to_pylist(), part["k"].to_pylist(), strict=True)):
                if not 0 < qn[row] < np.inf:
                    continue
                k = min(k, len(ids))
                # The matrix product may differ in the last bits between blocks, so the best rows
                # are scored again one by one; equal vectors then tie exactly.
                near = np.partition(S[row], len(ids) - k)[len(ids) - k] - 1e-9 * qn[row]
                cand, own = np.flatnonzero(S[row] >= near), np.flatnonzero(Q[row])
                s = np.concatenate([(V[np.ix_(usable[cand[at:at + SLICE]], own)] * Q[row, own]).sum(axis=1) for at in range(0, len(cand), SLICE)])
                s /= qn[row] * vn[cand]
                best = _best(s, k)
                out_q.append(np.full(len(best), question))
                out_id.append(ids[cand[best]])
                out_s.append(s[best])
    joined = [np.concatenate(x) if x else [] for x in (out_q, out_id, out_s)]
    return pa.table([pa.array(x, t) for x, t in zip(joined, (pa.int64(), pa.string(), pa.float64()), strict=True)], names=_HIT_SCHEMA.names)


def _cogroup_topk(vecs: DataFrame, qs: DataFrame, keys: list[str]) -> DataFrame:
    bound_arrow_batches(vecs.sparkSession)

    def run(vec_pdf: pd.DataFrame, q_pdf: pd.DataFrame) -> pd.DataFrame:
        return _block_topk(pa.Table.from_pandas(vec_pdf, preserve_index=False), pa.Table.from_pandas(q_pdf, preserve_index=False)).to_pandas()
    return vecs.groupBy(*keys).cogroup(qs.groupBy(*keys)).applyInPandas(run, _HIT_SCHEMA)


def _rank(hits: DataFrame, ks: DataFrame) -> DataFrame:
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), F.col("id").asc())
    return (hits.withColumn("rank", F.row_number().over(w))
            .join(ks, "question_id", "inner")
            .filter(F.col("rank") <= F.col("k"))
            .select("question_id", F.col("rank").cast("int"), "id", "score"))


def search_queries(questions: DataFrame, dim: int = VECTOR_DIM, default_k: int = DEFAULT_K) -> DataFrame:
    """Questions that can be searched: an embedding of length ``dim`` and ``k > 0``."""
    return (questions.filter(F.col("embedding").isNotNull() & (F.size("embedding") == dim))
            .withColumn("k", F.coalesce(F.col("k").cast("int"), F.lit(default_k)))
            .filter(F.col("k") > 0)
            .select(F.col("question_id").cast("bigint"), "namespace", "k", "embedding"))


def knn_cosine(index: DataFrame, questions: DataFrame, dim: int = VECTOR_DIM,
               default_k: int = DEFAULT_K, vector_block: int = 2048,
               question_block: int = 2048) -> DataFrame:
    """The ``k`` vectors of the question's namespace most similar by cosine.

    Scores are computed in double precision; ties rank by id. Zero vectors never
    match and zero questions get no rows. See the module notes for the blocking.
    """
    qs = search_queries(questions, dim, default_k)
    # Block counts come from (namespace, id) alone, so this pass never moves embeddings;
    # rows without an embedding are skipped inside the block tasks.
    vecs = index.select("namespace", "id", "embedding")
    sizes = (index.select("namespace", "id").groupBy("namespace").agg(F.count(F.lit(1)).alias("nv"))
             .join(qs.groupBy("namespace").agg(F.count(F.lit(1)).alias("nq")), "namespace")
             .select("namespace",
                     F.ceil(F.col("nv") / vector_block).cast("int").alias("vb"),
                     F.ceil(F.col("nq") / question_block).cast("int").alias("qb")))
    known = sizes.limit(BROADCAST_NAMESPACES + 1).collect()
    if len(known) <= BROADCAST_NAMESPACES:  # else a join by namespace
        sizes = F.broadcast(index.sparkSession.createDataFrame(known, sizes.schema))
    vec_blocks = (vecs.join(sizes, "namespace")
                  .withColumn("vblock", F.pmod(F.xxhash64("id"), F.col("vb")).cast("int"))
                  .withColumn("qblock", F.explode(F.sequence(F.lit(0), F.col("qb") - 1)))
                  .select("namespace", "vblock", "qblock", "id", "embedding"))
    q_blocks = (qs.join(sizes, "namespace")
                .withColumn("qblock", F.pmod(F.xxhash64("question_id"), F.col("qb")).cast("int"))
                .withColumn("vblock", F.explode(F.sequence(F.lit(0), F.col("vb") - 1)))
                .select("namespace", "vblock", "qblock", "question_id", "k", "embedding"))
    hits = _cogroup_topk(vec_blocks, q_blocks, ["namespace", "vblock", "qblock"])
    return _rank(hits, qs.select("question_id", "k"))


def ann_search(index: DataFrame, questions: DataFrame, dim: int = VECTOR_DIM,
               default_k: int = DEFAULT_K, candidates: int = 8) -> DataFrame:
    """Approximate cosine kNN over compact codes, the same way at every size.

    A blocked scan of one-byte codes (a quarter of the vectors' size) finds ``candidates * k`` ids per
    question; only their original vectors are fetched and ranked by exact cosine. A stored index has the
    codes as ``codes``; for any other table they are computed first. A question gets ``min(k, usable vectors)`` rows.
    """
    qs = search_queries(questions, dim, default_k)
    codes = F.col("codes") if "codes" in index.columns else byte_codes("embedding")
    codes = index.select("namespace", "id", codes.alias("embedding")).filter(F.col("embedding").isNotNull())
    rough = knn_cosine(codes, qs.withColumn("k", F.col("k") * candidates), dim)
    found = (rough.select("question_id", "id").join(qs.select("question_id", "namespace"), "question_id")
             .join(index.select("namespace", "id", "embedding"), ["namespace", "id"])
             .select("question_id", "id", "embedding"))
    return _rank(_cogroup_topk(found, qs, ["question_id"]), qs.select("question_id", "k"))


def best_articles(articles: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One article per ``md5_id``: the least ``(title, content, url)``, nulls first.

    With ``ids``, articles are first semi-joined to the requested ids.
    """
    if ids is not None:
        articles = articles.join(ids.select(F.col("id").alias("md5_id")).distinct(), "md5_id", "left_semi")
    return (articles.groupBy("md5_id")
            .agg(F.min(F.struct("title", "content", "url")).alias("a"))
            .select(F.col("md5_id").alias("id"), "a.title", "a.content", "a.url"))


def lookup_articles(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Each requested ``(question_id, rank, id)`` with its article; misses keep null fields."""
    best = best_articles(articles, requests)
    return (requests.join(best, "id", "left")
            .select("question_id", "rank", "id", "title", "content", "url"))


def question_search(index: DataFrame, questions: DataFrame, articles: DataFrame, **kw) -> DataFrame:
    """kNN hits resolved to their articles: rank, id, score, title, content, url."""
    hits = knn_cosine(index, questions, **kw)
    best = best_articles(articles, hits)
    return (hits.join(best, "id", "left")
            .select("question_id", "rank", "id", "score", "title", "content", "url"))


#: Card defaults for missing fields and the text width of a card.
CARD_DEFAULTS = {"title": "No title", "content": "No content", "url": "No URL"}
CARD_WIDTH = 200


def card_columns(width: int = CARD_WIDTH) -> list:
    return [F.coalesce("title", F.lit(CARD_DEFAULTS["title"])).alias("title"),
            F.when(F.col("content").isNull(), F.lit(CARD_DEFAULTS["content"]))
            .otherwise(cut_text("content", width)).alias("content"),
            F.coalesce("url", F.lit(CARD_DEFAULTS["url"])).alias("url")]


def article_cards(articles: DataFrame, width: int = CARD_WIDTH) -> DataFrame:
    return articles.select("md5_id", *card_columns(width))


def search_hit_cards(hits: DataFrame, width: int = CARD_WIDTH) -> DataFrame:
    return hits.select("question_id", "rank", "score", *card_columns(width))


#: The summary instruction and prompt head given to a chat model.
SUMMARY_SYSTEM = "You are a helpful assistant that summarizes news articles."
SUMMARY_PROMPT = "Please summarize the following content:\n\n"
SUMMARY_CHARS = 500


def summary_requests(hits: DataFrame) -> DataFrame:
    """A summary prompt per hit from the first 500 characters of its text."""
    return hits.select("question_id", "rank", "id", F.lit(SUMMARY_SYSTEM).alias("system"),
                       F.concat(F.lit(SUMMARY_PROMPT),
                                F.substring(F.coalesce("content", F.lit("")), 1, SUMMARY_CHARS)).alias("prompt"))


def lead_sentences(prompts: list[str], sentences: int = 2) -> list[str]:
    """A model-free stand-in summariser: the first sentences of the prompt's text."""
    import re
    out = []
    for p in prompts:
        body = (p or "").split("\n\n", 1)[-1]
        parts = re.split(r"(?<=[.!?])\s+", body.strip())
        out.append(" ".join(parts[:sentences]))
    return out


def summary_generation(requests: DataFrame, model=None) -> DataFrame:
    """Apply a chat model to each prompt on executors, in Arrow batches.

    ``model`` maps ``(systems, prompts)`` lists to a list of summaries; without one,
    :func:`lead_sentences` stands in. A failing batch yields null summaries with the
    error, and the other batches go on.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("struct<summary:string,error:string>")
    def apply(systems: pd.Series, prompts: pd.Series) -> pd.DataFrame:
        try:
            texts = (model(systems.tolist(), prompts.tolist()) if model is not None
                     else lead_sentences(prompts.tolist()))
            return pd.DataFrame({"summary": texts, "error": [None] * len(texts)})
        except Exception as exc:
            return pd.DataFrame({"summary": [None] * len(prompts),
                                 "error": [f"{type(exc).__name__}: {exc}"] * len(prompts)})

    return (requests.withColumn("_r", apply("system", "prompt"))
            .select("question_id", "rank", "id", "_r.summary", "_r.error"))


#: Search strings of the agent's tools; ``{topic}`` is the subject of the deployment.
TOOL_TEMPLATES = {
    "monitor_travel_restrictions": ("travel restrictions related to {topic} for {region}", ["region"]),
    "analyze_public_sentiment": ("perception towards {destination} about {topic} in the past {time_frame}",
                                 ["destination"]),
    "validate_news_sources": ("is it true that {new}", ["new"]),
}
OPTIONAL_DEFAULT = "None"
NO_FUNCTION = "Error, no function was called"
MISSING = "Missing mandatory parameter: "


def _param(name: str) -> F.Column:
    matches = F.filter("parameters", lambda p: p["name"] == name)
    return F.when(F.size(matches) > 0, F.element_at(matches, -1)["value"])


def tool_search_strings(requests: DataFrame, topic: str = "monkeypox") -> DataFrame:
    """Each agent tool call's search string, or the error explaining why there is none.

    Values are used as given; a repeated parameter name takes its last value; a
    missing optional value prints as ``None``.
    """
    search = F.lit(None).cast("string")
    error = F.lit(NO_FUNCTION)
    for fn, (template, required) in TOOL_TEMPLATES.items():
        pieces, pos = [], 0
        for m in re.finditer(r"\{(\w+)\}", template):
            pieces.append(F.lit(template[pos:m.start()]))
            key = m.group(1)
            pieces.append(F.lit(topic) if key == "topic" else
                          _param(key) if key in required else F.coalesce(_param(key), F.lit(OPTIONAL_DEFAULT)))
            pos = m.end()
        pieces.append(F.lit(template[pos:]))
        missing = None
        for key in reversed(required):
            absent = _param(key).isNull() | (_param(key) == "")
            missing = F.when(absent, F.lit(MISSING + key)) if missing is None else \
                F.when(absent, F.lit(MISSING + key)).otherwise(missing)
        is_fn = F.col("function") == fn
        search = F.when(is_fn, F.when(missing.isNull(), F.concat(*pieces))).otherwise(search)
        error = F.when(is_fn, missing).otherwise(error)
    return requests.select(F.col("request_id").cast("bigint"), "function", search.alias("search"),
                           error.alias("error"))


# --- SQL (DuckDB) stating the results of the search jobs, over tables registered by name

_INDEX_SQL = """
SELECT namespace, id, embedding FROM (
  SELECT *, row_number() OVER (PARTITION BY namespace, id
                               ORDER BY version DESC, updated_at DESC, embedding DESC) AS r
  FROM article_vectors
  WHERE namespace IS NOT NULL AND id IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 1536)
WHERE r = 1
"""

KNN_COSINE_SQL = f"""
WITH idx AS ({_INDEX_SQL}),
q AS (SELECT question_id, namespace, COALESCE(k, 4) AS k, embedding FROM questions
      WHERE COALESCE(k, 4) > 0 AND embedding IS NOT NULL AND len(embedding) = 1536
        AND list_sum(list_transform(embedding, lambda x: x * x)) > 0),
s AS (SELECT q.question_id, q.k, i.id,
             round(list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(i.embedding AS DOUBLE[])), 12) AS score
      FROM q JOIN idx i USING (namespace)
      WHERE list_sum(list_transform(i.embedding, lambda x: x * x)) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, id) AS rank FROM s)
SELECT question_id, CAST(rank AS INTEGER) AS rank, id, score FROM r WHERE rank <= k
"""

_BEST_ARTICLE_SQL = """
SELECT md5_id AS id, title, content, url FROM (
  SELECT *, row_number() OVER (PARTITION BY md5_id
    ORDER BY title ASC NULLS FIRST, content ASC NULLS FIRST, url ASC NULLS FIRST) AS r
  FROM scraped_articles) WHERE r = 1
"""

LOOKUP_ARTICLES_SQL = f"""
SELECT h.question_id, h.rank, h.id, b.title, b.content, b.url
FROM ({KNN_COSINE_SQL}) h LEFT JOIN ({_BEST_ARTICLE_SQL}) b USING (id)
"""

QUESTION_SEARCH_SQL = f"""
SELECT h.question_id, h.rank, h.id, h.score, b.title, b.content, b.url
FROM ({KNN_COSINE_SQL}) h LEFT JOIN ({_BEST_ARTICLE_SQL}) b USING (id)
"""

_CARD_SQL = """COALESCE(title, 'No title') AS title,
       CASE WHEN content IS NULL THEN 'No content'
            WHEN length(content) > 200 THEN substr(content, 1, 200) || '...' ELSE content END AS content,
       COALESCE(url, 'No URL') AS url"""

ARTICLE_CARDS_SQL = f"SELECT md5_id, {_CARD_SQL} FROM scraped_articles"

SEARCH_HIT_CARDS_SQL = f"SELECT question_id, rank, score, {_CARD_SQL} FROM ({QUESTION_SEARCH_SQL})"

SUMMARY_REQUESTS_SQL = f"""
SELECT question_id, rank, id, 'You are a helpful assistant that summarizes news articles.' AS system,
       'Please summarize the following content:' || chr(10) || chr(10)
       || substr(COALESCE(content, ''), 1, 500) AS prompt
FROM ({QUESTION_SEARCH_SQL})
"""


def _param_sql(name: str) -> str:
    return f"list_filter(parameters, lambda p: p.name = '{name}')[-1].value"


TOOL_SEARCH_STRINGS_SQL = f"""
SELECT request_id, function,
  CASE WHEN function = 'monitor_travel_restrictions' AND COALESCE({_param_sql('region')}, '') <> ''
         THEN 'travel restrictions related to monkeypox for ' || {_param_sql('region')}
       WHEN function = 'analyze_public_sentiment' AND COALESCE({_param_sql('destination')}, '') <> ''
         THEN 'perception towards ' || {_param_sql('destination')} || ' about monkeypox in the past '
              || COALESCE({_param_sql('time_frame')}, 'None')
       WHEN function = 'validate_news_sources' AND COALESCE({_param_sql('new')}, '') <> ''
         THEN 'is it true that ' || {_param_sql('new')} END AS search,
  CASE WHEN function = 'monitor_travel_restrictions'
         THEN CASE WHEN COALESCE({_param_sql('region')}, '') = '' THEN 'Missing mandatory parameter: region' END
       WHEN function = 'analyze_public_sentiment'
         THEN CASE WHEN COALESCE({_param_sql('destination')}, '') = ''
                   THEN 'Missing mandatory parameter: destination' END
       WHEN function = 'validate_news_sources'
         THEN CASE WHEN COALESCE({_param_sql('new')}, '') = '' THEN 'Missing mandatory parameter: new' END
       ELSE 'Error, no function was called' END AS error
FROM tool_requests
"""

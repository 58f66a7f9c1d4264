"""The vector index: validated upserts into buckets, statistics and embeddings.

The index holds ``namespace, id, embedding, codes, version, updated_at``; ``codes`` are the
embedding's values as single bytes, for approximate search. Vectors lie in a fixed number of
buckets by a hash of their namespace and id. An upsert rewrites only the buckets that its
updates fall into and then publishes a new manifest, which names the files of every bucket. Files
that a manifest names never change, so readers always see one complete snapshot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.schemas import DEFAULT_NAMESPACE, VECTOR_DIM
from newslake.session import bound_arrow_batches, finished

INDEX_SCHEMA = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("codes", T.ArrayType(T.ByteType())),
    T.StructField("version", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])
#: Buckets of a new index. About a gigabyte each is a good size: 100 million vectors take some 600.
BUCKETS = 32


def byte_codes(embedding: str) -> F.Column:
    """Each value as a signed byte relative to the vector's largest; null for zero vectors.

    The largest value enters as the only element of an array, so it is found once per vector and not
    once per value.
    """
    largest = F.array(F.nullif(F.array_max(F.transform(embedding, F.abs)), F.lit(0.0).cast("float")))
    return F.get(F.transform(largest, lambda m: F.when(m.isNotNull(), F.transform(
        embedding, lambda x: F.round(x / m * 127).cast("tinyint")))), F.lit(0))


def reject_reason(dim: int = VECTOR_DIM) -> F.Column:
    """Why an update is invalid, or null when it is valid."""
    return (F.when(F.col("namespace").isNull(), F.lit("null namespace"))
            .when(F.col("id").isNull(), F.lit("null id"))
            .when(F.col("embedding").isNull(), F.lit("null embedding"))
            .when(F.size("embedding") != dim, F.format_string("embedding length %d, expected %d",
                                                              F.size("embedding"), F.lit(dim))))


def merge_vectors(current: DataFrame | None, updates: DataFrame, dim: int = VECTOR_DIM):
    """``(index, rejects)``: valid updates merged into ``current``.

    Per ``(namespace, id)`` the row with the greatest version wins, then the latest
    ``updated_at``, then the greatest embedding element-wise, so the result does not
    depend on input order and applying the same updates twice changes nothing.
    """
    cols = ["namespace", "id", "embedding", "version", "updated_at"]
    ups = updates.select(*[F.col(c) if c in updates.columns else F.lit(None).cast(INDEX_SCHEMA[c].dataType)
                           .alias(c) for c in cols]).withColumn("reason", reject_reason(dim))
    rejects = ups.filter(F.col("reason").isNotNull())
    valid = ups.filter(F.col("reason").isNull()).drop("reason")
    rows = valid if current is None else current.select(*cols).unionByName(valid)
    best = (rows.groupBy("namespace", "id")
            .agg(F.max(F.struct("version", "updated_at", "embedding")).alias("w"))
            .select("namespace", "id", F.col("w.embedding").alias("embedding"),
                    F.col("w.version").alias("version"), F.col("w.updated_at").alias("updated_at")))
    return best, rejects


class VectorIndex:
    """The buckets and manifests of one index below ``root``; the highest manifest is current."""

    def __init__(self, spark: SparkSession, root: str, dim: int = VECTOR_DIM, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dim = dim
        self._new_buckets = buckets

    def _manifest(self) -> tuple[int, int, dict[int, int]]:
        """Number of the current snapshot, number of buckets, and the snapshot that wrote each filled bucket."""
        snapshots = finished(self.spark, f"{self.root}/manifest", "snapshot=")
        if not snapshots:
            return 0, self._new_buckets, {}
        rows = self.spark.read.parquet(f"{self.root}/manifest/snapshot={snapshots[-1]}").collect()  # one row per bucket
        return snapshots[-1], len(rows), {r.bucket: r.written for r in rows if r.written is not None}

    def _read(self, written: dict[int, int]) -> DataFrame:
        if not written:
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(*(f"{self.root}/vectors/snapshot={n}/bucket={b}" for b, n in sorted(written.items())))

    def current(self) -> DataFrame:
        return self._read(self._manifest()[2])

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` into the buckets they fall into; returns the rejected rows.

        The rejects of snapshot ``n`` are kept at ``<root>/rejects/snapshot=<n>`` with their reason. An upsert that is stopped
        leaves no manifest and is overwritten by the next one.
        """
        last, buckets, written = self._manifest()
        new = last + 1
        bucket = F.pmod(F.xxhash64("namespace", "id"), F.lit(buckets)).cast("int")
        valid = updates.filter(reject_reason(self.dim).isNull())
        touched = [r.bucket for r in valid.select(bucket.alias("bucket")).distinct().collect()]
        merged, rejects = merge_vectors(self._read({b: n for b, n in written.items() if b in touched}), updates, self.dim)
        (merged.withColumns({"codes": byte_codes("embedding"), "bucket": bucket}).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/vectors/snapshot={new}"))
        rejects.write.mode("overwrite").parquet(f"{self.root}/rejects/snapshot={new}")
        written |= dict.fromkeys(touched, new)
        rows = [(b, written.get(b)) for b in range(buckets)]
        (self.spark.createDataFrame(rows, "bucket int, written long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/manifest/snapshot={new}"))
        return self.spark.read.parquet(f"{self.root}/rejects/snapshot={new}")


def vector_upsert(updates: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """The index an empty index becomes after ``updates``: namespace, id, embedding, version."""
    merged, _ = merge_vectors(None, updates, dim)
    return merged.select("namespace", "id", "embedding", "version")


def vector_index_stats(index: DataFrame) -> DataFrame:
    """Vector count and the greatest embedding length per namespace."""
    return index.groupBy("namespace").agg(F.count(F.lit(1)).alias("vector_count"),
                                          F.max(F.size("embedding")).cast("int").alias("dimension"))


def articles_missing_vectors(articles: DataFrame, index: DataFrame,
                             namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Ids of articles with text and no vector in ``namespace``: the next indexing work."""
    with_text = (articles.filter(F.col("content").isNotNull() & (F.col("content") != ""))
                 .select("md5_id").distinct())
    indexed = index.filter(F.col("namespace") == namespace).select(F.col("id").alias("md5_id"))
    return with_text.join(indexed, "md5_id", "left_anti")


def vector_text_states(index: DataFrame, articles: DataFrame) -> DataFrame:
    """``namespace, id, state`` of every vector: did its article's text change after it was embedded?

    ``index`` has ``namespace``, ``id`` and ``updated_at``. The latest text up to ``updated_at`` is compared with the
    latest of all: ``changed``, ``unchanged``, or ``unknown`` without a text up to then.
    """
    texts = (articles.filter(F.col("content") != "").groupBy(F.col("md5_id").alias("id"), "scraped_at")
             .agg(F.max("content").alias("content")))
    text = F.struct("scraped_at", "content")
    compared = (index.select("namespace", "id", "updated_at").join(texts, "id", "left").groupBy("namespace", "id")
                .agg(F.max(text).alias("now"), F.max(F.when(F.col("scraped_at") <= F.col("updated_at"), text)).alias("embedded")))
    return compared.select("namespace", "id", F.when(F.col("embedded").isNull(), "unknown")
                           .when(F.col("embedded.content") == F.col("now.content"), "unchanged").otherwise("changed").alias("state"))


def vector_index_drift(states: DataFrame) -> DataFrame:
    """Vectors per namespace, and how many of them have a changed, unchanged or unknown text."""
    return states.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("vectors"), *[F.count_if(F.col("state") == s).alias(s) for s in ("changed", "unchanged", "unknown")])


# --- embeddings ------------------------------------------------------------------------

#: Word pattern of the default embedder: runs of letters and digits.
WORD_SPLIT = r"[^\p{L}\p{N}]+"
#: Texts embedded at one time by a task. A short text becomes a vector of several kilobytes, which the bytes of a batch don't tell.
VECTOR_BATCH = 1000


def hashed_features(text: str | F.Column, dim: int = VECTOR_DIM) -> F.Column:
    """Signed bucket ids of the lower-cased words of ``text``: ``sign * (bucket + 1)``.

    Bucket and sign come from two independent hashes of the word, computed in the JVM.
    """
    c = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), WORD_SPLIT), lambda w: w != "")
    return F.transform(words, lambda w: (F.pmod(F.xxhash64(w), F.lit(dim)) + 1)
                       * F.when(F.pmod(F.hash(w), F.lit(2)) == 0, F.lit(1)).otherwise(F.lit(-1)))


def _dense(dim: int):
    """One ``dim``-long unit vector per list of signed bucket ids, written into one compact array per batch."""
    def run(features: pa.Array) -> pa.Array:
        ends, signed = features.offsets.to_numpy(), features.values.to_numpy()
        out = np.zeros((len(features), dim), dtype=np.float32)
        for row in range(len(features)):
            f = signed[ends[row]:ends[row + 1]]
            if len(f):
                vec = np.bincount(np.abs(f) - 1, weights=np.sign(f), minlength=dim)
                norm = float(np.linalg.norm(vec))
                out[row] = vec / norm if norm > 0 else vec
        return pa.ListArray.from_arrays(np.arange(len(features) + 1, dtype=np.int32) * dim, out.ravel())
    return F.arrow_udf(run, T.ArrayType(T.FloatType()))


def embed_documents(docs: DataFrame, text_col: str = "content", dim: int = VECTOR_DIM,
                    out_col: str = "embedding", embedder=None) -> DataFrame:
    """``docs`` plus one ``dim``-long vector per text.

    The default embedder is signed feature hashing of words (unit length): words are
    split and hashed by Spark, and only the scatter-add into a dense vector runs in an
    Arrow-batched UDF. It is lexical, so a text ranks its own copies first. A caller's
    model is a function from a list of texts to a list of vectors, applied to Arrow
    batches on executors.
    """
    bound_arrow_batches(docs.sparkSession, max_rows=VECTOR_BATCH)
    if embedder is None:
        return docs.withColumn(out_col, _dense(dim)(hashed_features(text_col, dim)))
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.ArrayType(T.FloatType()))
    def model(texts: pd.Series) -> pd.Series:
        vecs = embedder([t if isinstance(t, str) else "" for t in texts])
        return pd.Series([np.asarray(v, dtype=np.float32) for v in vecs])

    return docs.withColumn(out_col, model(F.col(text_col)))


# --- SQL (DuckDB) stating the results of the index jobs, over tables registered by name

VECTOR_UPSERT_SQL = """
SELECT namespace, id, embedding, version FROM (
  SELECT *, row_number() OVER (PARTITION BY namespace, id
                               ORDER BY version DESC, updated_at DESC, embedding DESC) AS r
  FROM article_vectors
  WHERE namespace IS NOT NULL AND id IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 1536)
WHERE r = 1
"""

VECTOR_INDEX_STATS_SQL = f"""
SELECT namespace, CAST(count(*) AS BIGINT) AS vector_count, CAST(max(len(embedding)) AS INTEGER) AS dimension
FROM ({VECTOR_UPSERT_SQL}) GROUP BY 1
"""

ARTICLES_MISSING_VECTORS_SQL = f"""
SELECT DISTINCT md5_id FROM scraped_articles a
WHERE content IS NOT NULL AND content <> ''
  AND NOT EXISTS (SELECT 1 FROM ({VECTOR_UPSERT_SQL}) v WHERE v.namespace = 'ns1' AND v.id = a.md5_id)
"""

VECTOR_INDEX_DRIFT_SQL = """
WITH vectors AS (
  SELECT namespace, id, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY namespace, id
                                 ORDER BY version DESC, updated_at DESC, embedding DESC) AS r
    FROM article_vectors
    WHERE namespace IS NOT NULL AND id IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 1536)
  WHERE r = 1),
texts AS (
  SELECT namespace, id, scraped_at <= updated_at AS before,
         row_number() OVER (PARTITION BY namespace, id, scraped_at <= updated_at ORDER BY scraped_at DESC, content DESC) AS r,
         content
  FROM vectors JOIN scraped_articles ON md5_id = id WHERE content <> ''),
latest AS (
  SELECT namespace, id, max(content) FILTER (before) AS embedded, max(content) FILTER (NOT before) AS later
  FROM texts WHERE r = 1 GROUP BY ALL)
SELECT namespace, count(*) AS vectors,
       count(*) FILTER (embedded IS NOT NULL AND later IS NOT NULL AND later <> embedded) AS changed,
       count(*) FILTER (embedded IS NOT NULL AND (later IS NULL OR later = embedded)) AS unchanged,
       count(*) FILTER (embedded IS NULL) AS unknown
FROM vectors LEFT JOIN latest USING (namespace, id) GROUP BY namespace
"""

VECTOR_INDEX_REFRESH_SQL = """
WITH vectors AS (
  SELECT id, version, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY namespace, id
                                 ORDER BY version DESC, updated_at DESC, embedding DESC) AS r
    FROM article_vectors
    WHERE namespace = 'ns1' AND id IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 1536)
  WHERE r = 1),
texts AS (
  SELECT md5_id AS id, content, version, updated_at,
         row_number() OVER (PARTITION BY md5_id ORDER BY scraped_at DESC, content DESC) AS latest,
         CASE WHEN scraped_at <= updated_at THEN
           row_number() OVER (PARTITION BY md5_id, scraped_at <= updated_at ORDER BY scraped_at DESC, content DESC) END AS embedded
  FROM scraped_articles LEFT JOIN vectors ON id = md5_id WHERE content <> ''),
states AS (
  SELECT id, any_value(version) AS version, max(content) FILTER (latest = 1) AS now, max(content) FILTER (embedded = 1) AS embedded
  FROM texts GROUP BY id)
SELECT id, CASE WHEN version IS NULL THEN 'added' WHEN now = embedded THEN 'kept' ELSE 'replaced' END AS action,
       CASE WHEN version IS NULL THEN 1 WHEN now = embedded THEN version ELSE version + 1 END AS version
FROM states
"""

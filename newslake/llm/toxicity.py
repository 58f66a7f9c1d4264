"""Toxicity by a chain of linear classifiers over words.

Words count whole and by their first four, five and six bytes, so that inflected forms share what is
learned. The links predict one category after the other, and each also sees the probabilities of the
categories before it. For training these come from models that did not see the document
(out-of-fold), so later links learn how far to trust them. The last link is the overall label.
Categories without labels of their own are toxic documents that hold words of the category.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.linearmodels import fit_logistic, predict, sigmoid
from newslake.llm.wordarrays import NOT_ALPHANUMERIC, blocks
from newslake.session import bound_arrow_batches

#: Typical words of each category; the models learn others from the labels.
CATEGORIES = {
    "insult": "idiot moron stupid fool dumb clown loser imbecile jerk",
    "contempt": "worthless pathetic disgusting trash scum garbage filth vermin",
}
LINKS = (*CATEGORIES, "toxic")
FEATURES, FOLDS = 512, 4
STEMS = (4, 5, 6)
SPARSITY, STEPS = 1e-4, 300


def _words(column: pa.Array) -> list[np.ndarray]:
    """Hashes of the distinct words and stems of each text, sorted."""
    return [np.unique(np.concatenate([w[s:e] for w in (b.words, *b.stems)])) for b in blocks(column, NOT_ALPHANUMERIC, STEMS)
            for s, e in zip(b.word_starts[:-1], b.word_starts[1:], strict=True)]


@dataclass
class ToxicityModel:
    words: np.ndarray  # sorted hashes
    links: list[np.ndarray]

    def presence(self, column: pa.Array) -> np.ndarray:
        """Which of the model's words each text holds."""
        out = np.zeros((len(column), len(self.words)), np.float32)
        likely = np.zeros(1 << 16, bool)
        likely[self.words >> np.uint64(48)] = True
        for block in blocks(column, NOT_ALPHANUMERIC, STEMS):
            for words in (block.words, *block.stems):
                at = np.flatnonzero(likely[words >> np.uint64(48)])
                place = np.minimum(np.searchsorted(self.words, words[at]), len(self.words) - 1)
                hit = self.words[place] == words[at]
                owner = np.searchsorted(block.word_starts, at[hit], "right") - 1
                out[block.first + owner, place[hit]] = 1
        return out

    def scores(self, column: pa.Array) -> np.ndarray:
        """A probability per text and link."""
        return _chain(self.links, self.presence(column))


def _chain(links: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    for w in links:
        x = np.column_stack([x, sigmoid(predict(w, x))])
    return x[:, x.shape[1] - len(links):]


def fit_chain(words: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Choose the words that tell toxic from other documents best, then fit the links in turn."""
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    distinct, place = np.unique(np.concatenate([*words, np.zeros(1, np.uint64)]), return_inverse=True)
    place = place[:-1]
    everywhere = np.bincount(place, minlength=len(distinct))
    expected = everywhere * toxic.mean()
    surplus = (np.bincount(place, toxic[owner], len(distinct)) - expected) / np.sqrt(expected + 1)
    chosen = np.sort(np.argsort(-np.where(everywhere >= 3, np.abs(surplus), -1), kind="stable")[:FEATURES])
    x = np.zeros((len(words), len(chosen)), np.float32)
    at = np.minimum(np.searchsorted(chosen, place), len(chosen) - 1)
    hit = chosen[at] == place
    x[owner[hit], at[hit]] = 1

    typical = [np.concatenate([b.words for b in blocks(pa.array([seeds]), NOT_ALPHANUMERIC)]) for seeds in CATEGORIES.values()]
    labels = [toxic * np.array([np.isin(seeds, w).any() for w in words]) for seeds in typical] + [toxic]
    fold = np.arange(len(words)) % FOLDS
    links = []
    for y in labels:
        links.append(fit_logistic(x, y, SPARSITY, STEPS))
        unseen = np.zeros(len(x))
        for f in range(FOLDS):
            rest = fold != f
            unseen[~rest] = sigmoid(predict(fit_logistic(x[rest], y[rest], SPARSITY, STEPS), x[~rest])) if rest.any() else y.mean()
        x = np.column_stack([x, unseen]).astype(np.float32)
    return ToxicityModel(distinct[chosen], links)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 6_000) -> ToxicityModel | None:
    """Fit the chain on at most ``most`` labelled rows of ``docs(doc_id, text)``, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Other values and unknown documents are ignored; a repeated id
    counts once. Without any labelled document there is no model.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "toxic": b.column("toxic"),
                                              "words": pa.array([w.tobytes() for w in _words(b.column("text"))], pa.binary())})

    bound_arrow_batches(docs.sparkSession, 4 << 20)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(most))
    rows = (docs.join(F.broadcast(known), "doc_id").mapInArrow(run, "doc_id long, toxic int, words binary")
            .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("words").alias("words")))
    table = rows.toArrow().sort_by("doc_id")
    if not len(table):
        return None
    return fit_chain([np.frombuffer(w, np.uint64) for w in table.column("words").to_pylist()], table.column("toxic").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` plus ``toxicity``: a probability for each category and for ``toxic``.

    Every row is scored over its whole text; a null or empty text holds no words. A column named ``toxicity``
    is replaced. Without a model every probability is 0.
    """
    if model is None:
        return docs.withColumn("toxicity", F.struct(*(F.lit(0.0).alias(c) for c in LINKS)))

    def run(text: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(s.astype(float)) for s in model.scores(text).T], list(LINKS))

    bound_arrow_batches(docs.sparkSession, 4 << 20)
    score = F.arrow_udf(run, ", ".join(f"{c} double" for c in LINKS)).asNondeterministic()  # evaluated once
    return docs.withColumn("toxicity", score(F.col("text").cast("string")))

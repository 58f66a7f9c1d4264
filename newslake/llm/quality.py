"""Document quality by co-training on two views.

One classifier sees how the text is written (kinds of characters, repetition, word lengths), the
other only what is known about the document (source, language, length). In each round every
view labels the unlabelled documents it is surest about for the other view. Both are then
calibrated on labelled documents held back from training, and combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.llm.linearmodels import fit_logistic, predict, sigmoid
from newslake.llm.wordarrays import Block, blocks
from newslake.session import bound_arrow_batches

_PUNCTUATION = ".,;:!?|#$%&*@/\\-_=+<>()[]{}\"'"
#: Kind of each byte: punctuation by character, then lower, upper, digit, line end, other white space, rest.
_KINDS = np.full(256, len(_PUNCTUATION) + 5)
for _at, _chars in enumerate([*_PUNCTUATION, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n\r", " \t"]):
    _KINDS[[ord(c) for c in _chars]] = _at
N_KINDS = len(_PUNCTUATION) + 6
SOURCES, LANGUAGES = 32, 8


def _text_view(block: Block) -> np.ndarray:
    n = len(block)
    sizes, counts = np.diff(block.byte_starts), np.diff(block.word_starts)
    owner = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(owner * N_KINDS + _KINDS[block.data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    word_owner = np.repeat(np.arange(n), counts)
    again = (block.words[1:] == block.words[:-1]) & (word_owner[1:] == word_owner[:-1])
    repeats = np.bincount(word_owner[1:][again], minlength=n)
    distinct = np.unique((block.words >> np.uint64(24)) ^ (word_owner.astype(np.uint64) << np.uint64(40)))
    distinct = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=n)[:n] if n < 1 << 24 else counts
    words = np.maximum(counts, 1)
    return np.column_stack([np.sqrt(kinds / np.maximum(sizes, 1)[:, None]), np.sqrt(repeats / words), distinct / words,
                            np.log1p(counts) / 10, np.log1p(sizes / words) / 3, counts == 0])


def text_view(column: pa.Array) -> np.ndarray:
    """How each text is written, one row per text; a null text is an empty one."""
    parts = [_text_view(b) for b in blocks(column)]
    return np.concatenate(parts) if parts else np.zeros((0, N_KINDS + 5))


def metadata_view(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """What is known about each document without its text; nulls are values of their own."""
    out = np.zeros((len(source), SOURCES + LANGUAGES + 12))
    rows = np.arange(len(out))
    for column, first, width in ((source, 0, SOURCES), (lang, SOURCES, LANGUAGES)):
        codes = column.dictionary_encode()
        place = np.array([hash_text(v) % width for v in codes.dictionary.to_pylist()] + [0])
        out[rows, first + place[codes.indices.fill_null(len(place) - 1).to_numpy(zero_copy_only=False)]] = 1
    size = np.log2(1 + np.maximum(n_chars.fill_null(0).to_numpy(zero_copy_only=False), 0))
    out[rows, SOURCES + LANGUAGES + np.minimum(size / 2, 10).astype(int)] = 1
    out[:, -1] = size / 20
    return out


def hash_text(value: str) -> int:
    """A hash that is the same in every process."""
    return int.from_bytes(value.encode(), "little") % 1_000_003


@dataclass
class QualityModel:
    text: np.ndarray
    metadata: np.ndarray
    calibration: np.ndarray  # slope and offset of each view
    combination: np.ndarray

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality: by text, by metadata, by both."""
        views = np.column_stack([predict(self.text, text), predict(self.metadata, metadata)]) * self.calibration[0] + self.calibration[1]
        return sigmoid(np.column_stack([views, predict(self.combination, views)]))


def co_train(text: np.ndarray, metadata: np.ndarray, labels: np.ndarray, rounds: int = 4, sure: float = 0.95, per_round: float = 0.1) -> QualityModel:
    """Fit both views; ``labels`` are 1, 0 or -1 (unlabelled).

    Each round a view passes on at most ``per_round`` of the unlabelled documents, surest first,
    and only those whose label it holds for at least ``sure``.
    """
    labelled = np.flatnonzero(labels >= 0)
    if not len(labelled):
        raise ValueError("quality needs labelled documents")
    # A quarter of each class is held back for calibration, so that a rare class is never missing there.
    held = np.sort(np.concatenate([np.flatnonzero(labels == value)[::4] for value in (0, 1)]))
    train = np.setdiff1d(labelled, held)
    train = train if len(train) else held
    views = (text, metadata)
    known = [np.where(np.isin(np.arange(len(labels)), train), labels, -1) for _ in views]
    models: list[np.ndarray] = []
    for left in range(rounds, -1, -1):
        models = [fit_logistic(x[k >= 0], k[k >= 0]) for x, k in zip(views, known, strict=True)]
        if not left:
            break
        for own, x in enumerate(views):
            other = known[1 - own]
            free = np.flatnonzero((labels < 0) & (other < 0))
            good = sigmoid(predict(models[own], x[free]))
            certain = np.maximum(good, 1 - good)
            best = np.argsort(-certain, kind="stable")[:int(per_round * (labels < 0).sum())]
            best = best[certain[best] >= sure]
            other[free[best]] = good[best] > 0.5
    z = np.column_stack([predict(m, x[held]) for m, x in zip(models, views, strict=True)])
    fits = np.array([fit_logistic(z[:, i:i + 1], labels[held], 1e-5, 400) for i in range(2)])
    calibration = fits.T
    return QualityModel(models[0], models[1], calibration, fit_logistic(z * calibration[0] + calibration[1], labels[held], 1e-5, 400))


def _sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled and as many other documents, chosen by a hash of their id."""
    order = F.xxhash64("doc_id")
    known = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
             .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(order).limit(most))
    others = docs.where("doc_id is not null").select("doc_id", F.lit(-1).alias("label")).distinct().orderBy(order).limit(most)
    return known.union(others).groupBy("doc_id").agg(F.max("label").alias("label"))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> QualityModel | None:
    """Co-train on at most ``most`` labelled and ``most`` unlabelled rows of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Labels of unknown documents and other values
    are ignored; a repeated id counts once. Without any labelled document there is no model.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            both = np.column_stack([text_view(b.column("text")), metadata_view(*(b.column(c) for c in ("source", "lang", "n_chars")))])
            yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "label": b.column("label"), "row": pa.array(list(both.astype(np.float32)), pa.list_(pa.float32()))})

    bound_arrow_batches(docs.sparkSession, 4 << 20)
    docs = docs.select(*_columns())
    chosen = docs.join(F.broadcast(_sample(docs, labels, most)), "doc_id")  # at most twice ``most`` small rows
    rows = chosen.mapInArrow(run, "doc_id long, label int, row array<float>").groupBy("doc_id").agg(F.max("label").alias("label"), F.min("row").alias("row"))
    table = rows.toArrow().sort_by("doc_id")
    if not np.any(table.column("label").to_numpy() >= 0):
        return None
    x = np.stack(table.column("row").to_numpy())
    return co_train(x[:, :N_KINDS + 5], x[:, N_KINDS + 5:], table.column("label").to_numpy())


def _columns() -> list[Column]:
    return [F.col(c).cast(t).alias(c) for c, t in (("doc_id", "long"), ("text", "string"), ("source", "string"), ("lang", "string"), ("n_chars", "long"))]


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` plus ``quality``: the probabilities ``by_text``, ``by_metadata`` and ``combined``.

    Every row is scored; nulls count as empty texts and as values of their own. A column named ``quality`` is replaced.
    Without a model every probability is one half.
    """
    views = ("by_text", "by_metadata", "combined")
    if model is None:
        return docs.withColumn("quality", F.struct(*(F.lit(0.5).alias(v) for v in views)))

    def run(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        scores = model.scores(text_view(text), metadata_view(source, lang, n_chars))
        return pa.StructArray.from_arrays([pa.array(s) for s in scores.T], list(views))

    bound_arrow_batches(docs.sparkSession, 4 << 20)
    score = F.arrow_udf(run, "by_text double, by_metadata double, combined double").asNondeterministic()  # evaluated once
    return docs.withColumn("quality", score(*_columns()[1:]))

"""Byte-pair encoding and decoding of whole texts, cut where no token can reach across.

Merges only ever join bytes that stand side by side inside some token. Two neighbouring bytes
that no token of the vocabulary holds are therefore always a border between tokens. A text
is cut at all these places at once; the fragments are encoded each on its own and their ids
joined. Most fragments are single words that come again and again, so each task encodes a
fragment once and remembers it.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslake.llm.wordarrays import text_bytes
from newslake.session import bound_arrow_batches

#: Fragments that a task remembers, and the longest of them in bytes.
KNOWN_FRAGMENTS, KNOWN_LENGTH = 500_000, 32
#: White space outside ASCII, as UTF-8.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in ascending order for
    the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level ``tokenizers`` file: encodes and decodes whole Arrow columns."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        byte = _byte_of_character()
        tokens = {i: bytes(byte[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self._tokens = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())
        self._borders = self._find_borders(tokens.values())
        self._known: dict[bytes, bytes] = {}

    @staticmethod
    def _find_borders(tokens) -> np.ndarray:
        """For every pair of bytes (left * 256 + right) whether a text may be cut between them.

        Words are found before the merges, by a pattern that looks ahead over white space and
        for an apostrophe that begins a word's ending. No cut is made where that could differ.
        """
        inside = np.zeros((256, 256), bool)
        for token in tokens:
            values = np.frombuffer(token, np.uint8)
            inside[values[:-1], values[1:]] = True
        borders = ~inside
        borders[:0x21] = False  # after white space or a control character
        borders[:, 0x80:0xC0] = False  # within a character
        borders[[b for b in range(256) if not (b < 128 and chr(b).isalnum())], ord("'")] = False
        return borders.ravel()

    def _encode_fragment(self, fragment: bytes) -> bytes:
        if fragment[fragment[:1] == b" ":].isalpha():  # one word, which needs no pattern
            return array("I", [t.id for t in self._model.tokenize(fragment.decode().replace(" ", "Ġ"))]).tobytes()
        return array("I", self._tokenizer.encode(fragment.decode(), add_special_tokens=False).ids).tobytes()

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        known, out = self._known, []
        for fragment in fragments:
            ids = known.get(fragment)
            if ids is None:
                ids = self._encode_fragment(fragment)
                if len(fragment) <= KNOWN_LENGTH:
                    if len(known) >= KNOWN_FRAGMENTS:
                        known.clear()
                    known[fragment] = ids
            out.append(ids)
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column and where each text's begin; null counts as empty."""
        data, starts = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = self._borders[data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]]
        for space in WIDE_SPACE.finditer(data):
            cut[space.end()] = False
        cut[starts] = True
        at = np.flatnonzero(cut)
        fragments = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))])
        coded = fragments.dictionary_encode()
        ids, ends = _taken(pa.array(self._ids_of(coded.dictionary.to_pylist()), pa.large_binary()), coded.indices.to_numpy())
        return ids.view("<u4"), ends[np.searchsorted(at, starts)] // 4

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The texts of ids that begin at ``starts``; bytes that form no character become U+FFFD.

        Numbers outside the vocabulary stand for nothing.
        """
        ids = np.where((ids >= 0) & (ids < len(self._tokens)), ids, len(self._tokens))
        data, ends = _taken(pa.concat_arrays([self._tokens, pa.array([b""], pa.large_binary())]), ids)
        raw = data.tobytes()
        at = ends[starts].tolist()
        return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())


def _taken(values: pa.Array, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``values`` at ``places``, joined, and where each begins (one more than places)."""
    joined = values.take(pa.array(places))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[:len(places) + 1]
    data = joined.buffers()[2]
    return np.frombuffer(data, np.uint8)[:ends[-1]] if data else np.zeros(0, np.uint8), ends


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary file ``path``, loaded once per Python process."""
    return Vocabulary(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``: the token ids of the whole text.

    ``path`` is a byte-level ``tokenizers`` file that every executor can read. The ids are those
    of that library without special tokens added; a special token's name in a text is that token. A null
    or empty text has no ids. Repeated rows are encoded each on its own; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            ids, starts = words.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    bound_arrow_batches(docs.sparkSession, 4 << 20)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``text`` in place of ``ids``: the text that the ids stand for.

    Null ids give an empty text, and so do ids outside the vocabulary.
    """
    kept = [c for c in encoded.columns if c not in ("ids", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            ids = batch.column("ids")
            starts = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            texts = words.decode(ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False), starts)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, "text"])

    bound_arrow_batches(encoded.sparkSession, 4 << 20)
    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("text", T.StringType())])
    return encoded.select(*kept, "ids").mapInArrow(run, schema)

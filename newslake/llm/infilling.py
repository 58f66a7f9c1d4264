"""Fill-in-the-middle training texts: a text in three parts, the middle one moved to the end.

Every byte of a batch gets a class that says whether a character, a word or a line begins with
it. A wavelet matrix over these classes answers how many units lie before any byte, as a sum of
ranks; bisection on these counts finds both cuts of all texts of the batch at once. The
two cuts and the form follow from a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.llm.waveletmatrix import WaveletMatrix
from newslake.llm.wordarrays import WHITE_SPACE, text_bytes
from newslake.session import bound_arrow_batches

#: Class digits: the byte begins a character, a line, a word. Bytes within a character are class 0.
CHARACTER, LINE, WORD = 4, 2, 1
UNITS = {"character": CHARACTER, "line": LINE, "word": WORD}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that begin at ``starts``."""
    first = np.zeros(len(data), bool)
    first[starts[starts < len(data)]] = True
    space = WHITE_SPACE[data]
    after_space, after_line = np.ones(len(data), bool), np.ones(len(data), bool)
    after_space[1:], after_line[1:] = space[:-1], data[:-1] == ord("\n")
    out = np.where((data & 0xC0) != 0x80, CHARACTER, 0).astype(np.uint8)
    out |= np.where(first | after_line, LINE, 0).astype(np.uint8)
    return out | np.where(~space & (first | after_space), WORD, 0).astype(np.uint8)


def _cut(unit: int):
    counted = tuple(c for c in range(8) if c & unit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            begin, end = starts[:-1], starts[1:]
            matrix = WaveletMatrix(byte_classes(data, starts), 3)
            before = matrix.count(counted, begin)
            units = matrix.count(counted, end) - before
            draws = np.stack([batch.column(c).to_numpy() % (units + 1) for c in ("draw1", "draw2")])
            cuts = [matrix.last_place(counted, before + draw, begin, end) for draw in (draws.min(axis=0), draws.max(axis=0))]
            edges = np.append(np.stack([begin, *cuts], axis=1).ravel(), starts[-1])
            parts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])
            places = np.arange(0, len(parts), 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(units), batch.column("form"), *(parts.take(pa.array(places + i)).cast(pa.string()) for i in range(3))],
                ["doc_id", "n", "form", "prefix", "middle", "suffix"])
    return run


def fill_in_middle(docs: DataFrame, unit: str = "character", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs(doc_id, text)``.

    ``n`` counts the text's units: ``character`` (code points), ``word`` or ``line``. Both cuts fall on
    a place from 0 to ``n`` drawn by the document's id and ``seed``; white space before a word or line
    stays with the part before it. Forms: ``psm`` is prefix, suffix, middle; ``spm``, for about
    ``suffix_first_percent`` of the others, begins with the suffix; ``plain``, for about
    ``plain_percent`` of all, is the text as it is. Each part follows its marker, so empty texts and texts
    that hold a marker are plain. A null text counts as empty, and rows without a ``doc_id`` are drawn
    alike. Repeated rows give repeated rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (F.col("draw3") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("draw4") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    bound_arrow_batches(docs.sparkSession, 16 << 20)
    parts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *(d.alias(f"draw{i + 1}") for i, d in enumerate(draws)))
             .select("doc_id", "text", "draw1", "draw2", form.alias("form"))
             .mapInArrow(_cut(UNITS[unit]), "doc_id long, n long, form string, prefix string, middle string, suffix string"))
    output = (F.when(F.col("form") == "plain", F.concat("prefix", "middle", "suffix"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .otherwise(F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")))
    return parts.select("doc_id", "n", "form", *(F.when(F.col("form") != "plain", F.length(c)).cast("long").alias(f"{c}_chars") for c in ("prefix", "middle")),
                        output.alias("output"))


def original_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    in_order = [F.concat(*(F.get(parts, F.lit(i)) for i in places)) for places in ((1, 3, 2), (2, 3, 1))]
    return F.when(form == "psm", in_order[0]).when(form == "spm", in_order[1]).otherwise(output)

"""Byte-pair token counts, with the vocabulary loaded once per Python worker.

``cl100k_base`` is used when tiktoken can load it (from its cache or the network).
Otherwise the public byte-level BPE rank file in the folder ``TOKENIZER_DIR`` stands in, so
counts are comparable in size but not identical. The choice is made once per job, before
any task runs, so all tasks count with the same vocabulary.
"""

from __future__ import annotations

import base64
import functools
import os

DEFAULT_ENCODING = "cl100k_base"
#: Rank file that stands in where the default cannot be loaded, and how it splits a text.
FALLBACK_VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def resolve_encoding(name: str = DEFAULT_ENCODING) -> str:
    """``name`` if it can be loaded here, else the path of the rank file that stands in."""
    if name.endswith(".tiktoken"):
        return name
    import tiktoken
    try:
        tiktoken.get_encoding(name)
    except (OSError, ValueError):  # no network (requests' errors are OSErrors), unknown name
        return os.path.join(os.environ["TOKENIZER_DIR"], FALLBACK_VOCABULARY)
    return name


@functools.cache
def encoder(name: str):
    """The encoder for a resolved name or rank file."""
    import tiktoken
    if not name.endswith(".tiktoken"):
        return tiktoken.get_encoding(name)
    with open(name, "rb") as fh:
        ranks = {base64.b64decode(tok): int(rank) for tok, rank in
                 (line.split() for line in fh if line.strip())}
    return tiktoken.Encoding(os.path.basename(name), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_tokens(texts, name: str | None = None) -> list[int]:
    """Token counts of ``texts`` under ordinary encoding; None counts as ``''``."""
    enc = encoder(name or resolve_encoding())
    # One thread per task: Spark already runs a task on every core.
    return [len(enc.encode_ordinary(x)) if isinstance(x, str) else 0 for x in texts]

"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in batches that are balanced by bytes.  A long text is cut
where the tokenizer cannot join pieces, so that one very long text neither
holds a large encoder state nor unbalances a batch.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.texts import as_bytes, text_function

PART_BYTES = 16 << 10  # texts are cut into parts of about this size
BATCH_BYTES = 1 << 20  # and encoded in batches of about this size

# A single space between ASCII letters: the tokenizer starts a new piece there.
_BOUNDARY = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")


def parts(text: bytes, size: int = PART_BYTES) -> list[bytes]:
    """``text`` cut at word boundaries into parts of at least ``size`` bytes; the space between two parts is left out.

    The tokenizer puts a word mark before each text it is given, which stands
    for that space, so the parts have as many tokens as the whole.
    """
    found, start = [], 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        found.append(text[start : cut.start()])
        start = cut.end()
    return [*found, text[start:]]


@cache
def _tokenizer(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def token_counter(model: str):
    """A Spark function of a text column: tokens of each text under the SentencePiece ``model`` file."""

    def count(texts: pa.Array) -> pa.Array:
        encoder = _tokenizer(model)
        owner, pieces = [], []
        for i, text in enumerate(as_bytes(texts)):
            cut = parts(text)
            pieces += cut
            owner += [i] * len(cut)
        total = np.zeros(len(texts), np.int64)
        sizes = np.cumsum([len(p) for p in pieces]) // BATCH_BYTES
        for batch in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(sizes)) + 1):
            encoded = encoder.encode([pieces[i].decode() for i in batch], num_threads=1)
            np.add.at(total, [owner[i] for i in batch], [len(ids) for ids in encoded])
        return pa.array(total)

    return text_function(count, "long")


def count_tokens(docs: DataFrame, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document.

    ``model`` is a SentencePiece model file that every executor can read (by
    default the 32k model in the folder ``TOKENIZER_DIR``).  No begin, end or
    other special token is added and nothing is truncated.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  A null text
    counts as empty: 0 bytes and 0 tokens.  Other columns are not read.
    """
    tokens = token_counter(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

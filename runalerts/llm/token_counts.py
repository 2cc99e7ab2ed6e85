"""Number of tokens of each text, from a forward pass that words with the same beginning share.

A text falls apart into words, and each distinct word's count is looked up or computed once: the
words are walked as a trie, each shared beginning is scored once, and the
count stands at the word's end.

Defined results: NULL and empty texts have no tokens. Repeated rows are counted alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from runalerts.llm.piece_scores import load, prefixed, units, words_of
from runalerts.llm.text_arrays import encode_units


def token_count(text: Column, model: bytes) -> Column:
    """Tokens of each text under a SentencePiece model, as its own library counts them."""

    def counted(column: pa.Array) -> pa.Array:
        pieces, out = load(model), [np.zeros(0, np.int64)]

        def count(new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            words = words_of(new)
            ends = {word: n for word, _, n in pieces.forward(set(words))}
            return np.array([ends[word] for word in words], np.uint32), np.ones(len(words), np.int64)

        for texts in prefixed(column):
            counts, bounds = encode_units(texts, units(texts), pieces.counts, count)
            sums = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
            out.append(np.diff(sums[bounds]))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(counted, "bigint")(text.cast("string"))

"""Text embedding with a pluggable encoder, run as an iterator pandas UDF.

The encoder is built once per Python worker (the iterator form) and sees
Arrow batches of texts, never single rows. The default encoder is signed
feature hashing of word tokens (Weinberger et al., 2009): it needs no model
files, is deterministic, and maps any text to a fixed-length vector. A
transformer or any other model plugs in through `encoder_factory`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from convorec.functions.vectors import DIMENSION

TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Signed feature hashing of lower-cased word tokens, L2-normalised."""

    def __init__(self, dim: int = DIMENSION, seed: int = 0):
        import xxhash

        self.dim = dim
        self.seed = seed
        self._hash = xxhash.xxh64_intdigest

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, text in enumerate(texts):
            if text is None:
                continue
            for tok in TOKEN.findall(text.lower()):
                h = self._hash(tok, seed=self.seed)
                out[i, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return out


def embedding_column(text: Column, encoder_factory: Callable[[], object] | None = None,
                     dim: int = DIMENSION) -> Column:
    """array<float> embedding of a text column computed by the encoder."""
    factory = encoder_factory or (lambda: HashingEncoder(dim))

    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = factory()
        for texts in batches:
            vecs = encoder.encode(texts.tolist()).astype(np.float32)
            yield pd.Series(list(vecs))

    return encode(text)

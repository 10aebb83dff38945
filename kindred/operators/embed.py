"""Embedding post texts with a pluggable encoder.

An encoder factory is called once per Python worker and returns a function
from a list of texts to an ``(n, width)`` float matrix; Spark feeds it Arrow
batches through an iterator pandas UDF, so the model is loaded once per
worker, not once per row.

``hashing_encoder`` is the default: signed feature hashing of lower-cased
word tokens (Weinberger et al., ICML 2009), L2-normalised.  It is lexical,
needs no model files, and does not reproduce a pretrained sentence model's
scores.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMBEDDING_WIDTH = 384
_TOKEN = re.compile(r"\w+", re.UNICODE)

Encoder = Callable[[list[str]], np.ndarray]


def hashing_encoder(width: int = EMBEDDING_WIDTH) -> Callable[[], Encoder]:
    """Factory of the feature-hashing encoder of the given width."""

    def make() -> Encoder:
        def encode(texts: list[str]) -> np.ndarray:
            out = np.zeros((len(texts), width), dtype=np.float32)
            for i, t in enumerate(texts):
                if not t:
                    continue
                for tok in _TOKEN.findall(t.lower()):
                    h = int.from_bytes(hashlib.md5(tok.encode("utf-8")).digest()[:8], "little")
                    out[i, h % width] += 1.0 if (h >> 63) & 1 else -1.0
            n = np.linalg.norm(out, axis=1, keepdims=True)
            return out / np.where(n == 0, 1.0, n)

        return encode

    return make


def embed_column(text: str, factory: Callable[[], Encoder]) -> F.Column:
    """``array<float>`` embedding of a text column, one Arrow batch at a time."""

    @F.pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = factory()
        for texts in batches:
            m = encode(texts.fillna("").tolist())
            yield pd.Series(list(m))

    return embed(F.col(text))


def embed_posts(posts: DataFrame, factory: Callable[[], Encoder] | None = None) -> DataFrame:
    """Add ``embedding`` to every post from its ``text``."""
    return posts.withColumn("embedding", embed_column("text", factory or hashing_encoder()))

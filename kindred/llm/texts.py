"""Text columns of Arrow batches as bytes, in slices of bounded size, and size-checked joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.settings import materialize

SLICE_BYTES = 2 << 20
BROADCAST_BYTES = 32 << 20

#: ASCII letters lower-cased, digits kept, every other ASCII byte a space; UTF-8 bytes of other characters stay.
ALNUM_LOWER = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def slices(batch: pa.RecordBatch, text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` that hold about ``limit`` bytes of text each, a single longer text by itself."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def as_bytes(batch: pa.RecordBatch, text_col: str) -> list[bytes]:
    """The texts as UTF-8; a null text is empty."""
    col = batch.column(text_col)
    return pc.fill_null(col.cast(pa.large_binary() if pa.types.is_large_string(col.type) else pa.binary()), b"").to_pylist()


def join_stored(left: DataFrame, right: DataFrame, on: str, how: str, size: Column | int = 32) -> DataFrame:
    """Join with ``right``, stored first; it is broadcast only if its rows sum up to ``BROADCAST_BYTES`` or less.

    ``size`` says how many bytes a row has.  Beyond the limit both sides are
    shuffled by the key.
    """
    right = materialize(right)
    total = right.agg(F.sum(size if isinstance(size, Column) else F.lit(size))).first()[0] or 0
    return left.join(F.broadcast(right) if total <= BROADCAST_BYTES else right.hint("merge"), on, how)


def ship(df: DataFrame, model: Any) -> Callable[[], Any]:
    """A function that gives tasks ``model``, to be called once in each; workers need not have its class installed."""
    pickled = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled.value)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

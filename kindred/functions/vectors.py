"""Vector expressions: dot products, norms, cosine, unit vectors and
sign-random-projection bucket keys.

Vectors are ``array<float>`` columns.  Every product and sum is done in
double, and a zero norm gives a cosine of 0.0 instead of a division error.
All of these are built-in higher-order functions, so they run in the JVM
without a Python round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product in double.  Null if the widths differ."""
    prods = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def sq_norm(a: Column | str) -> Column:
    """Squared Euclidean norm in double."""
    return F.aggregate(
        _c(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def norm(a: Column | str) -> Column:
    """Euclidean norm in double."""
    return F.sqrt(sq_norm(a))


def cosine(a: Column | str, b: Column | str, norm_a: Column | str, norm_b: Column | str) -> Column:
    """Cosine of two vectors given their precomputed norms; 0.0 when either is 0."""
    na, nb = _c(norm_a), _c(norm_b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def unit_vector(a: Column | str, norm_a: Column | str, as_float: bool = True) -> Column:
    """``a`` divided by ``norm_a`` (a column holding its norm); zero stays zero.

    ``norm_a`` must be a plain column, not the ``norm`` expression itself:
    inside the lambda an expression would be evaluated again for every
    element.  ``with_unit_vector`` adds the norm column first.
    """
    n = _c(norm_a)
    t = "float" if as_float else "double"
    return F.transform(
        _c(a), lambda x: F.when(n == 0, F.lit(0.0)).otherwise(x.cast("double") / n).cast(t)
    )


def with_unit_vector(df: DataFrame, col: str, out: str, as_float: bool = True) -> DataFrame:
    """Add ``out``: vector ``col`` scaled to unit length in double (stored as
    float unless ``as_float`` is false); a zero vector stays zero."""
    tmp = f"__{out}_norm"
    return df.withColumn(tmp, norm(col)).withColumn(out, unit_vector(col, tmp, as_float)).drop(tmp)


def vector_problem(a: Column | str, width: int) -> Column:
    """The first problem of a vector, or null: ``null_vector``, ``null_element``,
    ``wrong_width``, ``non_finite`` or ``zero_norm``."""
    v = _c(a)
    has_null = F.exists(v, lambda x: x.isNull())
    non_finite = F.exists(v, lambda x: F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    all_zero = F.forall(v, lambda x: x == 0)
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(has_null, F.lit("null_element"))
        .when(F.size(v) != width, F.lit("wrong_width"))
        .when(non_finite, F.lit("non_finite"))
        .when(all_zero, F.lit("zero_norm"))
    )


# Hash planes are small fixed parameters (bits x width doubles).  They are
# brought to the driver once and inlined in the plan as literals, never joined.
MAX_PLANES = 256
MAX_WIDTH = 16384


def load_planes(planes: DataFrame, table_no: int = 0, bits: int = 10) -> list[list[float]]:
    """Planes ``0..bits-1`` of hash table ``table_no``, in plane order."""
    if not 1 <= bits <= MAX_PLANES:
        raise ValueError(f"bits must be in 1..{MAX_PLANES}, got {bits}")
    rows = (
        planes.where((F.col("table_no") == table_no) & (F.col("plane_id") < bits) & (F.col("plane_id") >= 0))
        .select("plane_id", "weights")
        .dropDuplicates(["plane_id"])
        .limit(bits + 1)
        .collect()
    )
    by_id = {r["plane_id"]: r["weights"] for r in rows}
    missing = [i for i in range(bits) if i not in by_id]
    if missing:
        raise ValueError(f"hash table {table_no} lacks planes {missing}")
    out = [list(map(float, by_id[i])) for i in range(bits)]
    widths = {len(w) for w in out}
    if len(widths) != 1 or max(widths) > MAX_WIDTH:
        raise ValueError(f"hash planes must share one width <= {MAX_WIDTH}, got {sorted(widths)}")
    return out


def projection_code(a: Column | str, planes: Sequence[Sequence[float]], strict: bool = True) -> Column:
    """Sign bits of ``a`` against ``planes`` packed into a long: bit i is 1
    when ``dot(a, plane_i) > 0`` in double.

    The projections are one matrix product per Arrow batch (NumPy), about ten
    times faster than per-row higher-order functions.  With ``strict`` a
    vector that is null, of another width, or holds a null or non-finite
    element fails the job.
    """
    if len(planes) > 62:
        raise ValueError("at most 62 planes fit in one code")
    w = np.asarray(planes, dtype=np.float64).T.copy()
    width = w.shape[0]
    weights = (1 << np.arange(w.shape[1], dtype=np.int64)).astype(np.int64)

    @F.pandas_udf("long")
    def _code(vectors: pd.Series) -> pd.Series:
        out = np.zeros(len(vectors), dtype=np.int64)
        ok = np.ones(len(vectors), dtype=bool)
        if len(vectors) == 0:
            return pd.Series(out)
        m = np.zeros((len(vectors), width), dtype=np.float64)
        for i, v in enumerate(vectors):
            if v is None or len(v) != width:
                ok[i] = False
            else:
                m[i] = np.asarray(v, dtype=np.float64)
        finite = np.isfinite(m).all(axis=1)
        bad = ~(ok & finite)
        if strict and bad.any():
            raise ValueError(f"vector is null, not {width} wide, or holds a null or non-finite element")
        bits = (m @ w) > 0
        out = bits.astype(np.int64) @ weights
        return pd.Series(out)

    return _code(_c(a))


def code_to_key(code: Column, bits: int) -> Column:
    """Render a packed code as the bucket key: bits joined by ``_`` in plane order."""
    digits = [F.when(code.bitwiseAND(F.lit(1 << i)) != 0, "1").otherwise("0") for i in range(bits)]
    return F.concat_ws("_", *digits)


def with_bucket_key(
    df: DataFrame, col: str, planes: Sequence[Sequence[float]], out: str = "hash_key", strict: bool = True
) -> DataFrame:
    """Add the sign-random-projection bucket key of vector column ``col``.

    A zero vector gets all zeros.  With ``strict`` a vector of another width,
    or holding a null or non-finite element, fails the job.
    """
    tmp = f"__{out}_code"
    return (
        df.withColumn(tmp, projection_code(F.col(col), planes, strict))
        .withColumn(out, code_to_key(F.col(tmp), len(planes)))
        .drop(tmp)
    )

"""Vector table jobs: checks, unit vectors, author profiles, dense vector ids,
and rescoring stored pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import cosine, norm, vector_problem, with_unit_vector


def check_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Posts whose vector the similarity jobs must refuse or treat specially."""
    return vectors.select("post_id", vector_problem(F.col("embedding"), width).alias("problem")).where(
        F.col("problem").isNotNull()
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Every vector scaled to unit length (zero stays zero), stored as float."""
    return with_unit_vector(vectors.select("post_id", "embedding"), "embedding", "unit").select("post_id", "unit")


def _partial_sums(key: str, col: str):
    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            m = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[col]])
            codes, uniques = pd.factorize(pdf[key], use_na_sentinel=False)
            sums = np.zeros((len(uniques), m.shape[1]))
            np.add.at(sums, codes, m)
            counts = np.bincount(codes, minlength=len(uniques))
            yield pd.DataFrame({key: list(uniques), "n": counts.astype(np.int64), "s": list(sums)})

    return run


def mean_vectors(df: DataFrame, key: str, col: str = "embedding") -> DataFrame:
    """Element-wise mean of ``col`` per ``key``, in double: ``key, n, mean``.

    Each Arrow batch is first summed per key in NumPy (a map-side combine),
    so only one partial vector per key and batch is exploded and summed per
    (key, position) across the cluster.  An author holding a large share of
    all posts never lands whole in one task, and the shuffle carries partial
    sums rather than every element of every vector.
    """
    partial = df.select(key, col).where(F.col(col).isNotNull()).mapInPandas(
        _partial_sums(key, col), f"{key} string, n long, s array<double>"
    )
    counts = partial.groupBy(key).agg(F.sum("n").alias("n"))
    el = partial.select(key, F.posexplode("s").alias("pos", "x"))
    sums = el.groupBy(key, "pos").agg(F.sum("x").alias("s"))
    vec = sums.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "s"))).alias("v"))
    return vec.join(counts, key).select(
        key, "n", F.transform(F.col("v"), lambda e: e["s"] / F.col("n")).alias("mean")
    )


def author_profiles(vectors: DataFrame, as_float: bool = True) -> DataFrame:
    """One profile per author: the normalised mean of their post vectors, stored as float unless ``as_float`` is false."""
    m = mean_vectors(vectors, "user_id")
    return with_unit_vector(m, "mean", "profile", as_float).select("user_id", F.col("n").alias("n_posts"), "profile")


def score_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Distinct unordered pairs of the pair table rescored by the cosine of
    the current vectors; pairs with a post lacking a vector are dropped."""
    ids = pairs.where(F.col("post_id_1") != F.col("post_id_2")).select(
        F.least("post_id_1", "post_id_2").alias("post_id_1"), F.greatest("post_id_1", "post_id_2").alias("post_id_2")
    ).distinct()
    v = vectors.select("post_id", "embedding", norm("embedding").alias("norm"))
    a = v.select(F.col("post_id").alias("post_id_1"), F.col("embedding").alias("e1"), F.col("norm").alias("n1"))
    b = v.select(F.col("post_id").alias("post_id_2"), F.col("embedding").alias("e2"), F.col("norm").alias("n2"))
    j = ids.join(a, "post_id_1").join(b, "post_id_2")
    return j.select("post_id_1", "post_id_2", cosine("e1", "e2", "n1", "n2").alias("similarity"))

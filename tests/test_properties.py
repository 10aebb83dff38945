"""Properties: blocked joins equal plain joins however hot the keys, cosine
laws, and pairing by batches equals pairing all at once."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "post_id bigint, user_id string, batch_id bigint, embedding array<float>")


def test_cosine_symmetric_and_scale_invariant(spark):
    from kindred.functions.vectors import cosine, norm

    df = spark.createDataFrame([([1.0, 2.0, 3.0], [-2.0, 0.5, 4.0])], "a array<float>, b array<float>")
    df = df.withColumn("a2", F.transform("a", lambda x: x * 7.0))
    r = df.select(
        cosine("a", "b", norm("a"), norm("b")).alias("ab"),
        cosine("b", "a", norm("b"), norm("a")).alias("ba"),
        cosine("a2", "b", norm("a2"), norm("b")).alias("a2b"),
    ).first()
    assert r["ab"] == pytest.approx(r["ba"]) == pytest.approx(r["a2b"])


@SLOW
@given(
    rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a"]), st.integers(0, 30)), max_size=60),
    block_rows=st.integers(min_value=1, max_value=6),
)
def test_rank_within_equals_window(spark, rows, block_rows):
    from pyspark.sql import Window

    from kindred.operators.ordering import rank_within

    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v bigint, id bigint")
    got = {
        r["id"]: r["rank"]
        for r in rank_within(df, ["g"], "v", [F.asc("v"), F.asc("id")], block_rows=block_rows).collect()
    }
    w = Window.partitionBy("g").orderBy("v", "id")
    want = {r["id"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_dense_index_is_dense_and_ordered(spark):
    from kindred.operators.ordering import dense_index

    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"))
    out = dense_index(df, ["k"], "i", partitions=7).collect()
    assert sorted((r["k"], r["i"]) for r in out) == [(k, k) for k in range(500)]


USERS = ["a", "b", "c", "d", None]


@SLOW
@given(
    rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.sampled_from([0, 0, 0, 1, 2]), st.integers(0, 50)),
                  max_size=60),
    block_rows=st.integers(min_value=1, max_value=5),
)
def test_rank_within_splits_ties(spark, rows, block_rows):
    from pyspark.sql import Window

    from kindred.operators.ordering import rank_within

    df = spark.createDataFrame([(g, v, t, i) for i, (g, v, t) in enumerate(rows)], "g string, v bigint, t bigint, id bigint")
    got = rank_within(df, ["g"], "v", [F.asc("v"), F.asc("t"), F.asc("id")], block_rows=block_rows, tie_col="t")
    w = Window.partitionBy("g").orderBy("v", "t", "id")
    want = {r["id"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert {r["id"]: r["rank"] for r in got.collect()} == want

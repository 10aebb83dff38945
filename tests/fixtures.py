"""Small hand-built inputs shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Eight 2-D posts in two batches; with planes [1, 0] and [0, 1] the keys are
# 1_1 for the first quadrant, 0_1 for (-3, 4) and 0_0 for (0, 0) and (-4, -3).
GOLDEN_POSTS = [
    (0, 1, "ann", [3.0, 4.0]),
    (0, 2, "bob", [4.0, 3.0]),
    (0, 3, "cat", [-3.0, 4.0]),
    (1, 4, "bob", [6.0, 8.0]),
    (1, 5, "dan", [5.0, 12.0]),
    (1, 6, "eve", [0.0, 0.0]),
    (1, 7, "fay", [-4.0, -3.0]),
    (1, 8, "ann", [12.0, 5.0]),
]


def golden_vectors(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(p, u, b, e) for b, p, u, e in GOLDEN_POSTS],
        "post_id bigint, user_id string, batch_id bigint, embedding array<float>",
    )


def planes(spark: SparkSession, weights=((1.0, 0.0), (0.0, 1.0)), table_no: int = 0) -> DataFrame:
    return spark.createDataFrame(
        [(table_no, i, list(w)) for i, w in enumerate(weights)], "table_no int, plane_id int, weights array<double>"
    )

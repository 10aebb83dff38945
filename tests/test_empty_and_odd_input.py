"""Empty tables and repeated JSON fields: every job still has a defined result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kindred.functions.posts_json import decode_post_json

from .conftest import tables


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("empty")
    for name in ("post_messages", "post_embeddings", "like_events", "feed_lines"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{out}/{name}.parquet")
    spark.read.parquet(f"{tables('sf0.001')}/hash_planes.parquet").write.parquet(f"{out}/hash_planes.parquet")
    return str(out)


POST = '"tweet_id": 7, "user_id": "u", "text": "t"'


@pytest.mark.parametrize(
    ("message", "reason"),
    [
        (f'{{{POST}, "x": 1, "x": 2}}', None),
        (f'{{"x": {{"y": 1, "y": 2}}, {POST}}}', None),
        (f' \n{{{POST}}} ', None),
        (f'{{{POST}}} {{}}', "not_json"),
        (f'{{{POST}}}, 1', "not_json"),
        (f'{{{POST}}}, 1] ', "not_json"),
        (f'{{{POST}', "not_json"),
        (f'[{{{POST}}}]', "not_json"),
        (f"{{{POST}, 'x': 1}}", "not_json"),
        (f'{{{POST}, "x": NaN}}', "not_json"),
        (f'{{{POST}, "x": }}', "not_json"),
        ('"text"', "not_json"),
        ("", "not_json"),
        ("{}", "bad_id"),
        ('{"tweet_id": "7", "user_id": "u", "text": "t"}', "bad_id"),
        ('{"tweet_id": 7.5, "user_id": "u", "text": "t"}', "bad_id"),
        ('{"tweet_id": 99999999999999999999, "user_id": "u", "text": "t"}', "bad_id"),
        ('{"tweet_id": 7, "user_id": 8, "text": "t"}', "bad_user"),
        ('{"tweet_id": 7, "user_id": "u", "text": {"a": 1, "a": 2}}', "bad_text"),
        ('{"tweet_id": 7, "user_id": "u", "text": null}', "bad_text"),
    ],
)
def test_reasons_for_rejecting_a_message(spark, message, reason):
    got = spark.createDataFrame([(message,)], "m string").select(decode_post_json(F.col("m")).alias("p")).first().p
    assert (got.reason, got.post_id) == (reason, 7 if reason is None else None)

"""Edge cases of cleaning, decoding, vectors, likes, requests and the store."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from kindred.functions.vectors import load_planes
from kindred.operators import likes as L
from kindred.operators import vectors as V
from kindred.sources import dump as D
from kindred.sources.feed import decode_feed_lines, feed_posts, read_feed_files

from .fixtures import planes


def test_clean_twice_is_clean_once(spark):
    df = spark.createDataFrame([(1, " a "), (2, "\t"), (3, "b ")], "row_no bigint, text string")
    once = D.clean_dump_text(df)
    twice = D.clean_dump_text(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def _messages(spark, values):
    rows = [(None, v if v is None else bytearray(v.encode("utf-8")), "posts", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )


def test_encode_round_trip(spark):
    posts = spark.createDataFrame(
        [(1, None, 'a "quoted", comma\nline ☃'), (2, "u", "x")], "post_id bigint, user_id string, text string"
    )
    got = {r["post_id"]: json.loads(bytes(r["value"]).decode("utf-8")) for r in D.encode_posts(posts).collect()}
    assert got == {1: {"tweet_id": 1, "user_id": None, "text": 'a "quoted", comma\nline ☃'}, 2: {"tweet_id": 2, "user_id": "u", "text": "x"}}


def test_missing_feed_is_empty(spark, tmp_path):
    df = read_feed_files(spark, str(tmp_path / "nothing-here"))
    assert df.count() == 0 and df.columns == ["file_name", "line_no", "line"]


def test_feed_files_round_trip(spark, tmp_path):
    d = tmp_path / "feed"
    d.mkdir()
    (d / "a.jsonl").write_text('{"tweet_id": 1, "user_id": "u", "text": "x"}\n\n{"tweet_id": 2\n', encoding="utf-8")
    (d / "b.jsonl").write_text('{"tweet_id": 1, "user_id": "v", "text": "x"}\n', encoding="utf-8")
    lines = read_feed_files(spark, str(d))
    posts = decode_feed_lines(lines)
    assert posts.count() == 2
    first = feed_posts(lines).collect()
    assert len(first) == 1 and first[0]["user_id"] == "u"


def test_missing_planes_fail(spark):
    with pytest.raises(ValueError):
        load_planes(planes(spark), 0, 3)


def test_vector_checks_and_units(spark):
    rows = [(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [1.0]), (6, [float("inf"), 1.0])]
    vecs = spark.createDataFrame(rows, "post_id bigint, embedding array<float>")
    problems = {r["post_id"]: r["problem"] for r in V.check_vectors(vecs, 2).collect()}
    assert problems == {2: "zero_norm", 3: "null_vector", 4: "null_element", 5: "wrong_width", 6: "non_finite"}
    units = {r["post_id"]: r["unit"] for r in V.normalize_vectors(vecs.where("post_id <= 2")).collect()}
    assert units[1] == pytest.approx([0.6, 0.8]) and units[2] == [0.0, 0.0]


def test_latest_like_counts_first_likes(spark):
    likes = spark.createDataFrame(
        [(1, "v", 1, "2026-03-02 00:00:01"), (2, "v", 2, "2026-03-02 00:00:02"), (3, "v", 1, "2026-03-02 00:00:03"),
         (4, "w", 0, "2026-03-02 00:00:01"), (5, "w", 99, "2026-03-02 00:00:09")],
        "event_id bigint, viewer_id string, post_id bigint, liked_at string",
    ).withColumn("liked_at", F.to_timestamp("liked_at"))
    feed = spark.createDataFrame([(0,), (1,), (2,)], "post_id bigint")
    seeds = {r["viewer_id"]: r["post_id"] for r in L.latest_like(L.first_likes(likes, feed)).collect()}
    assert seeds == {"v": 2, "w": 0}


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, viewer_id string, seed_post_id string, top_k int")


PAIRS = [(1, "ann", 2, "bob", 0.5), (1, "ann", 3, "cat", 0.9), (3, "cat", 1, "ann", 0.9), (1, "ann", 1, "ann", 1.0),
         (4, None, 1, "ann", 0.7)]


def test_embedding_is_deterministic_unit_or_zero(spark):
    from kindred.operators.embed import embed_posts

    # Made-up post texts, including an empty one.
    posts = spark.createDataFrame(
        [(1, "Hello hello world"), (2, "hello world hello"), (3, ""), (4, None)], "post_id bigint, text string"
    )
    vecs = {r["post_id"]: r["embedding"] for r in embed_posts(posts).collect()}
    assert all(len(v) == 384 for v in vecs.values())
    assert vecs[1] == vecs[2]
    assert abs(sum(x * x for x in vecs[1]) - 1.0) < 1e-5
    assert not any(vecs[3]) and not any(vecs[4])

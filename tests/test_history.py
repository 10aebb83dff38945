"""Counts of what came before, and recommendations put in order by a model of the past."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from kindred.operators import history as H
from kindred.operators import refine
from kindred.sources.feed import feed_posts
from kindred.sources.tables import read_table

from .conftest import tables

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_counts_match_a_comparison_of_all_rows(spark):
    """Many rows share a key, a minute or an instant; some keys are null."""
    draw = random.Random(7)
    rows = [(i, draw.choice(["a", "a", "b", None]), draw.choice([1, 1, 2, None]), START + timedelta(seconds=20 * draw.randrange(30))) for i in range(400)]
    events, questions = rows[:250], rows[250:]
    schema = "id long, who string, what long, at timestamp"
    figures = {"both": ("who", "what"), "one": ("what",)}
    got = H.count_before(spark.createDataFrame(questions, schema), "id", "at", spark.createDataFrame(events, schema), "at", figures)

    def count(key, at):
        return sum(e[3] < at and key(e) for e in events)

    want = {
        i: (
            0 if who is None or what is None else count(lambda e: e[1:3] == (who, what), at),
            0 if what is None else count(lambda e: e[2] == what, at),
        )
        for i, who, what, at in questions
    }
    assert {r.id: (r.both, r.one) for r in got.collect()} == want


def _inputs(spark, sf):
    names = ("like_events", "feed_impressions", "pair_log")
    feed = feed_posts(read_table(spark, tables(sf), "feed_lines"), with_text=False)
    return feed, *(read_table(spark, tables(sf), n) for n in names)


def test_the_learned_order_beats_similarity_on_later_days(spark):
    feed, likes, shown, pairs = _inputs(spark, "sf0.01")
    rows = refine.materialize(refine.mornings(feed, likes, shown, pairs))
    past = rows.where(F.col("liked").isNotNull())
    days = sorted(r.day for r in past.select("day").distinct().collect())
    cut = F.lit(days[len(days) * 7 // 10])
    model = refine.fit_ranking(past.where(F.col("day") < cut))
    liked = H.liked_authors(H.with_author(H.first_likes(likes, feed), feed))

    def reciprocal_rank(m):
        rates = H.hit_rates(refine.rank_again(past.where(F.col("day") >= cut), m, 5), liked)
        return rates.agg(F.sum(F.col("mrr") * F.col("n_viewers")) / F.sum("n_viewers")).first()[0]

    assert reciprocal_rank(model) > 1.1 * reciprocal_rank(None) > 0


def test_without_likes_nobody_gets_recommendations(spark):
    feed, likes, shown, pairs = _inputs(spark, "sf0.001")
    assert refine.refine_recommendations(feed, likes.limit(0), shown, pairs).collect() == []


def test_one_day_of_likes_keeps_the_order_of_similarity(spark):
    """Nothing can be learned from a first day, so the most similar authors stay in front."""
    feed = spark.createDataFrame([(1, "ann"), (2, "bob"), (3, "cat")], "post_id long, user_id string")
    likes = spark.createDataFrame([("v", 1, START)], "viewer_id string, post_id long, liked_at timestamp")
    shown = spark.createDataFrame([(1, "v", 1, START)], "impression_id long, viewer_id string, post_id long, shown_at timestamp")
    pairs = spark.createDataFrame(
        [(1, "ann", 2, "bob", 0.5), (3, "cat", 1, "ann", 0.7)],
        "post_id_1 long, user_id_1 string, post_id_2 long, user_id_2 string, similarity double")
    got = refine.refine_recommendations(feed, likes, shown, pairs).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [("v", 1, "cat", None, 0.7), ("v", 2, "bob", None, 0.5)]

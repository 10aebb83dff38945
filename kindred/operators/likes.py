"""Likes: cleaning, collapsing repeats, attaching authors, picking each
viewer's seed post.

Like events are dirty: redelivered copies share an ``event_id``, viewers
like a post more than once, some arrive late, and ids may be null or
unknown.  Every job here aggregates before it joins, so the viral post
(about a tenth of all likes) is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_likes(like_events: DataFrame) -> DataFrame:
    """Likes with both a viewer and a post."""
    return like_events.where(F.col("viewer_id").isNotNull() & F.col("post_id").isNotNull())


def dedup_likes(like_events: DataFrame) -> DataFrame:
    """One row per (viewer, post): ``first_liked_at`` is the earliest click and
    ``n_likes`` the number of distinct events, so redelivered copies count once
    and late arrivals count by click time."""
    return (
        valid_likes(like_events)
        .groupBy("viewer_id", "post_id")
        .agg(
            F.min("liked_at").alias("first_liked_at"),
            F.count_distinct("event_id").alias("n_likes"),
        )
    )


def first_likes(like_events: DataFrame, feed: DataFrame) -> DataFrame:
    """Earliest like per (viewer, post), over posts present in ``feed``
    (any frame with a ``post_id`` column, one row per id)."""
    firsts = (
        valid_likes(like_events)
        .groupBy("viewer_id", "post_id")
        .agg(F.min("liked_at").alias("liked_at"))
    )
    return firsts.join(feed.select("post_id"), "post_id", "left_semi")


def latest_like(first: DataFrame) -> DataFrame:
    """Each viewer's seed: the post with the latest first-like time, ties to
    the larger post id.  Input is ``first_likes``."""
    best = first.groupBy("viewer_id").agg(
        F.max_by(F.struct("post_id", "liked_at"), F.struct("liked_at", "post_id")).alias("s")
    )
    return best.select("viewer_id", F.col("s.post_id").alias("post_id"), F.col("s.liked_at").alias("liked_at"))


def resolve_likes(like_events: DataFrame, feed: DataFrame) -> DataFrame:
    """Like events with the liked post's author; likes of posts not in the
    feed are dropped.  Redelivered copies (same ``event_id``) count once."""
    likes = like_events.where(F.col("viewer_id").isNotNull() & F.col("post_id").isNotNull())
    likes = likes.dropDuplicates(["event_id"])
    authors = feed.select("post_id", F.col("user_id").alias("author"))
    return likes.join(authors, "post_id", "inner").select(
        "event_id", "viewer_id", "post_id", "liked_at", "author"
    )

"""Feeds: which posts each viewer may still be shown, and random feeds.

A viewer's candidates are the feed posts they neither wrote nor liked.
Listing candidates for every viewer is viewers x posts, so the feed jobs
never do that: counts come from totals minus per-viewer exclusions, and
feeds are drawn by ranking posts with a seeded hash, which is exact and
needs only a small number of posts per viewer.
"""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .likes import valid_likes
from .ordering import dense_index, rank_within

FEED_SIZE = 5


def list_authors(posts: DataFrame) -> DataFrame:
    """Distinct authors of the feed in code-point order, with their post counts.

    ``posts`` are decoded feed lines (repeats allowed).  Positions come from a
    distributed dense index over the authors' UTF-8 bytes (code-point order),
    never from one global window task.
    """
    authors = posts.groupBy("user_id").agg(F.count_distinct("post_id").alias("n_posts"))
    ranked = dense_index(authors.withColumn("__k", F.col("user_id").cast("binary")), ["__k"], "__i")
    return ranked.select("user_id", (F.col("__i") + 1).cast("int").alias("position"), "n_posts")


def author_timelines(feed: DataFrame) -> DataFrame:
    """Every author's posts in creation (post id) order, numbered from 1.
    A prolific author's posts are numbered in post-id ranges, not in one task."""
    ranked = rank_within(feed.select("user_id", "post_id", "text"), ["user_id"], "post_id", [F.asc("post_id")], "position")
    return ranked.select("user_id", "position", "post_id", "text")


def _viewers(like_events: DataFrame) -> DataFrame:
    return like_events.where(F.col("viewer_id").isNotNull()).select("viewer_id").distinct()


def feed_candidates(feed: DataFrame, like_events: DataFrame) -> DataFrame:
    """Per viewer: feed posts they wrote, liked, and the rest (their candidates).

    ``n_candidates = total - n_own - n_liked + n_own_and_liked`` so no
    viewer x post product is ever built.
    """
    total = feed.agg(F.count(F.lit(1))).scalar()
    viewers = _viewers(like_events)
    own = feed.groupBy(F.col("user_id").alias("viewer_id")).agg(F.count(F.lit(1)).alias("n_own"))
    liked_pairs = (
        like_events.where(F.col("viewer_id").isNotNull() & F.col("post_id").isNotNull())
        .select("viewer_id", "post_id")
        .distinct()
        .join(feed.select("post_id", F.col("user_id").alias("author")), "post_id", "inner")
    )
    liked = liked_pairs.groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("n_liked"),
        F.sum((F.col("author") == F.col("viewer_id")).cast("long")).alias("n_both"),
    )
    j = viewers.join(own, "viewer_id", "left").join(liked, "viewer_id", "left")
    n_own = F.coalesce(F.col("n_own"), F.lit(0)).cast("bigint")
    n_liked = F.coalesce(F.col("n_liked"), F.lit(0)).cast("bigint")
    n_both = F.coalesce(F.col("n_both"), F.lit(0)).cast("bigint")
    return j.select(
        "viewer_id",
        (total - n_own - n_liked + n_both).cast("bigint").alias("n_candidates"),
        n_liked.alias("n_liked"),
        n_own.alias("n_own"),
    )


def build_feeds(feed: DataFrame, like_events: DataFrame, draw_seed: int = 0, size: int = FEED_SIZE) -> DataFrame:
    """Up to ``size`` random candidate posts per viewer: ``viewer_id, slot, post_id``.

    Feed posts are put in one seeded random order (a hash of the draw seed
    and the post id, numbered densely 0..n-1 without a global sort task).
    Each viewer starts at a seeded random offset in that cyclic order, walks it
    in seeded strides that share no divisor with its length, and
    takes the first ``size`` posts they neither wrote nor liked.  A random
    permutation restricted to a viewer's candidates is still uniform, so
    each feed is a uniform draw without replacement; only ``size`` plus the
    viewer's own exclusions positions are ever looked at, so the work is
    linear in viewers and likes, never viewers x posts.  The same draw seed
    gives the same feeds on any partitioning; a new seed is a refresh.
    """
    posts = feed.select("post_id", "user_id")
    likes = like_events.where(F.col("viewer_id").isNotNull() & F.col("post_id").isNotNull())
    liked = likes.select("viewer_id", "post_id").distinct().join(posts.select("post_id"), "post_id", "left_semi")
    n_liked = liked.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("n_liked"))
    steps = _viewers(like_events).join(n_liked, "viewer_id", "left").select(
        "viewer_id", (F.lit(size) + F.coalesce(F.col("n_liked"), F.lit(0))).alias("n_steps"))
    cand = random_walks(feed, steps, draw_seed).join(liked, ["viewer_id", "post_id"], "left_anti")
    w = Window.partitionBy("viewer_id").orderBy("step")
    return (
        cand.withColumn("slot", F.row_number().over(w).cast("int"))
        .where(F.col("slot") <= size)
        .select("viewer_id", "slot", "post_id")
    )


def random_walks(feed: DataFrame, viewers: DataFrame, draw_seed: int) -> DataFrame:
    """The first ``n_steps`` posts of others on each viewer's walk through the feed, or all there are:
    ``viewer_id, step, post_id``, with gaps between steps where the viewer's own posts lie.

    All walks follow one seeded random order of the posts, each from a start
    and in strides of its own.  ``viewers`` has ``viewer_id`` and ``n_steps``.
    """
    posts = feed.select("post_id", "user_id")
    n_posts = posts.count()
    if n_posts == 0:
        return viewers.select("viewer_id", F.lit(0).alias("step"), F.lit(0).cast("bigint").alias("post_id")).limit(0)
    order = posts.withColumn("__h", F.xxhash64(F.lit(draw_seed), F.col("post_id")))
    ranked = dense_index(order, ["__h", "post_id"], "pos").select("pos", "post_id", "user_id")
    n_own = posts.groupBy(F.col("user_id").alias("viewer_id")).agg(F.count(F.lit(1)).alias("n_own"))
    span = F.least(F.lit(n_posts), F.col("n_steps") + F.coalesce(F.col("n_own"), F.lit(0)))
    # Viewers step through the order in strides of their own, so neighbours in it do not always appear together.
    drawn = random.Random(draw_seed)
    strides = [s for s in (drawn.randint(1, n_posts) for _ in range(400)) if math.gcd(s, n_posts) == 1][:64] or [1]
    own_stride = F.pmod(F.xxhash64(F.lit(draw_seed), F.lit("stride"), F.col("viewer_id")), F.lit(len(strides))) + 1
    stride = F.element_at(F.array(*(F.lit(s).cast("bigint") for s in strides)), own_stride.cast("int"))
    start = F.pmod(F.xxhash64(F.lit(draw_seed), F.lit("viewer"), F.col("viewer_id")), F.lit(n_posts))
    walk = viewers.join(n_own, "viewer_id", "left").select(
        "viewer_id", start.alias("__start"), stride.alias("__stride"), F.explode(F.sequence(F.lit(0), span - 1)).alias("step")
    ).select("viewer_id", "step", F.pmod(F.col("__start") + F.col("step") * F.col("__stride"), F.lit(n_posts)).alias("pos"))
    return walk.join(ranked, "pos").where(F.col("user_id") != F.col("viewer_id")).select("viewer_id", "step", "post_id")


def refill_feeds(
    feed: DataFrame, like_events: DataFrame, impressions: DataFrame, draw_seed: int = 0, size: int = FEED_SIZE
) -> DataFrame:
    """The feed after each like: ``viewer_id, liked_at, liked_post_id, added_post_id, feed``.

    ``impressions`` (``viewer_id, slot, post_id, shown_at``) say which posts a
    viewer was shown at each drawing.  A like of a post that is on show removes
    it and puts the next post of the viewer's random walk at the end: one that
    they neither wrote nor liked so far, and that is not on show.  If none
    remains, ``added_post_id`` is null and the feed gets shorter.  Later likes may
    concern posts that came in this way.  Only a post's first like counts, and
    a drawing comes before a like at the same moment.

    One viewer's drawings, likes and walk are replayed together, in time order.
    """
    likes = valid_likes(like_events).groupBy("viewer_id", "post_id").agg(F.min("liked_at").alias("at"))
    drawings = (
        impressions.where(F.col("viewer_id").isNotNull())
        .groupBy("viewer_id", F.col("shown_at").alias("at"))
        .agg(F.sort_array(F.collect_set(F.struct("slot", "post_id")))["post_id"].alias("posts"))
    )
    events = likes.select("viewer_id", "at", F.array("post_id").alias("posts"), F.lit(True).alias("is_like")).unionByName(
        drawings.withColumn("is_like", F.lit(False)))
    # A walk passes over posts that were liked or are on show: at most one more for each like and each slot.
    steps = likes.groupBy("viewer_id").agg((2 * F.count("*") + size).alias("n_steps"))
    walk = random_walks(feed, steps, draw_seed).select(F.col("viewer_id").alias("walker"), "step", "post_id")
    schema = "viewer_id string, liked_at timestamp, liked_post_id bigint, added_post_id bigint, feed array<bigint>"
    return events.groupBy("viewer_id").cogroup(walk.groupBy("walker")).applyInPandas(_replay_likes, schema)


def _replay_likes(events: pd.DataFrame, walk: pd.DataFrame) -> pd.DataFrame:
    """The refills of one viewer."""
    in_order = sorted(zip(events["at"], events["is_like"], events["posts"].map(list), events["viewer_id"]))
    liked_at = {posts[0]: at for at, is_like, posts, _ in in_order if is_like}
    candidates = iter(walk.sort_values("step")["post_id"].tolist())
    shown, refills = [], []
    for at, is_like, posts, viewer in in_order:
        if not is_like:
            shown = posts
        elif posts[0] in shown:
            shown = [p for p in shown if p != posts[0]]
            added = next((c for c in candidates if c not in shown and not (c in liked_at and liked_at[c] <= at)), None)
            shown = shown if added is None else [*shown, added]
            refills.append((viewer, at, posts[0], added, shown))
    found = pd.DataFrame(refills, columns=["viewer_id", "liked_at", "liked_post_id", "added_post_id", "feed"])
    return found.astype({"added_post_id": "Int64"})

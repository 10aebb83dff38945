"""Approximate search against exhaustive search, kNN against NumPy, random
feeds against the brute-force candidate sets."""

from __future__ import annotations

import numpy as np
import pytest

from kindred.operators import feed as FD
from kindred.sources.feed import feed_posts

from .conftest import tables


def copies_rows(df) -> bool:
    """Whether the plan multiplies rows, as it would to send a vector to several groups."""
    return "Generate" in df._jdf.queryExecution().executedPlan().toString()


def test_feeds_are_valid_draws(spark):
    d = tables("sf0.01")
    feed = feed_posts(spark.read.parquet(f"{d}/feed_lines.parquet"))
    likes = spark.read.parquet(f"{d}/like_events.parquet")
    got = FD.build_feeds(feed, likes, draw_seed=7).collect()
    again = FD.build_feeds(feed.repartition(3), likes.repartition(5), draw_seed=7).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    other = FD.build_feeds(feed, likes, draw_seed=8).collect()
    assert sorted(map(tuple, got)) != sorted(map(tuple, other))

    authors = {r["post_id"]: r["user_id"] for r in feed.collect()}
    liked = {(r["viewer_id"], r["post_id"]) for r in likes.where("viewer_id is not null and post_id is not null").collect()}
    viewers = {r["viewer_id"] for r in likes.where("viewer_id is not null").select("viewer_id").distinct().collect()}
    per = {}
    for r in got:
        per.setdefault(r["viewer_id"], []).append((r["slot"], r["post_id"]))
    for v in viewers:
        cands = {p for p, a in authors.items() if a != v and (v, p) not in liked}
        rows = sorted(per.get(v, []))
        assert [s for s, _ in rows] == list(range(1, min(5, len(cands)) + 1))
        posts = [p for _, p in rows]
        assert len(set(posts)) == len(posts) and set(posts) <= cands

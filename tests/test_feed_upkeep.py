"""Feeds refilled after likes, the feed repaired from the topic, and the hourly health of the topic."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from kindred.operators import feed as FD
from kindred.plans import feed_jobs
from kindred.settings import new_work_dir
from kindred.sources.feed import read_feed_files

from .conftest import tables

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
IMPRESSIONS = "viewer_id string, slot int, post_id long, shown_at timestamp"
LIKES = "viewer_id string, post_id long, liked_at timestamp"


def minute(n):
    return START + timedelta(minutes=n)


def test_refills_match_a_replay(spark):
    """Made-up likes and drawings: every like of a post on show is answered, by a post that the viewer could be given."""
    draw = random.Random(4)
    authors = {p: f"v{p % 6}" for p in range(30)}
    viewers = [f"v{i}" for i in range(20)]
    drawings = [(v, t, draw.choices(range(32), k=draw.randint(1, 5))) for v in viewers for t in range(0, 400, 50)]
    likes = [(draw.choice([*viewers, "nobody"]), draw.randrange(32), draw.randrange(400)) for _ in range(1000)]
    shown = [(v, slot, p, minute(t)) for v, t, posts in drawings for slot, p in enumerate(posts)]
    feed = spark.createDataFrame(list(authors.items()), "post_id long, user_id string")
    impressions = spark.createDataFrame([*shown, *shown[:9], (None, 1, 3, minute(1))], IMPRESSIONS)
    events = spark.createDataFrame([*((v, p, minute(t)) for v, p, t in likes), (None, 3, minute(2)), ("v7", None, minute(2))], LIKES)
    refills = defaultdict(list)
    for r in FD.refill_feeds(feed, events, impressions).collect():
        refills[r.viewer_id, r.liked_at.astimezone(timezone.utc), r.liked_post_id].append(r)
    assert all(len(rows) == 1 for rows in refills.values())
    first = {}
    for v, p, t in likes:
        first[v, p] = min(t, first.get((v, p), t))
    answered = 0
    for viewer in (*viewers, "nobody"):
        steps = [(t, 0, posts) for v, t, posts in drawings if v == viewer]
        steps += [(t, 1, p) for (v, p), t in first.items() if v == viewer]
        now, given = [], set()
        for t, is_like, what in sorted(steps, key=lambda s: (s[0], s[1], s[2] if s[1] else 0)):
            if not is_like:
                now = list(what)
            elif what in now:
                row = refills[viewer, minute(t), what][0]
                now = [p for p in now if p != what]
                if row.added_post_id is not None:
                    new = row.added_post_id
                    assert authors[new] != viewer and new not in now and new not in given
                    assert first.get((viewer, new), t + 1) > t
                    given.add(new)
                    now.append(new)
                assert row.feed == now
                answered += 1
    assert answered == len(refills) > 20


def test_refills_of_an_empty_feed_only_remove(spark):
    feed = spark.createDataFrame([], "post_id long, user_id string")
    likes = spark.createDataFrame([("v", 7, minute(3))], LIKES)
    shown = spark.createDataFrame([("v", 1, 7, minute(1)), ("v", 2, 8, minute(1))], IMPRESSIONS)
    row = FD.refill_feeds(feed, likes, shown).first()
    assert (row.added_post_id, row.feed) == (None, [8])


def test_a_second_repair_finds_nothing(spark, tmp_path):
    d = tables("sf0.001")
    feed_dir = f"{new_work_dir(spark, 'repair-test')}/feed"
    first = feed_jobs.repair_feed_mirror(spark, d, feed_dir).collect()
    appended = read_feed_files(spark, feed_dir)
    before = sorted(r.line for r in appended.collect())
    assert sorted(json.loads(line)["tweet_id"] for line in before) == sorted(r.post_id for r in first) != []
    assert feed_jobs.repair_feed_mirror(spark, d, feed_dir).count() == 0
    assert sorted(r.line for r in read_feed_files(spark, feed_dir).collect()) == before

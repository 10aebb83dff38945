"""Jobs over the JSONL feed and the like log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feed as FD
from ..operators import likes as L
from ..settings import new_work_dir
from ..sources import feed as S
from ..sources.messages import accepted_posts
from ..sources.tables import read_if_present, read_table, table_path


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid feed line as a typed post; repeats stay.  A feed that does not exist has no posts."""
    lines = read_if_present(spark, table_path(tables_dir, "feed_lines"))
    return S.empty_feed_posts(spark) if lines is None else S.decode_feed_lines(lines)


def list_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed authors in code-point order with their post counts."""
    return FD.list_authors(S.decode_feed_lines(read_table(spark, tables_dir, "feed_lines")))


def author_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author's feed posts in creation order."""
    return FD.author_timelines(S.feed_posts(read_table(spark, tables_dir, "feed_lines")))


def feed_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many feed posts each viewer could still be shown."""
    feed = S.feed_posts(read_table(spark, tables_dir, "feed_lines"), with_text=False)
    return FD.feed_candidates(feed, read_table(spark, tables_dir, "like_events"))


def dedup_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per viewer and liked post, with the first click time."""
    return L.dedup_likes(read_table(spark, tables_dir, "like_events"))


def resolve_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like events with the liked post's author, feed posts only."""
    feed = S.feed_posts(read_table(spark, tables_dir, "feed_lines"), with_text=False)
    return L.resolve_likes(read_table(spark, tables_dir, "like_events"), feed)


def build_feeds(spark: SparkSession, tables_dir: str, draw_seed: int = 0) -> DataFrame:
    """A feed of up to five random posts per viewer that they neither wrote nor liked."""
    feed = S.feed_posts(read_table(spark, tables_dir, "feed_lines"), with_text=False)
    return FD.build_feeds(feed, read_table(spark, tables_dir, "like_events"), draw_seed)


def refill_feeds(spark: SparkSession, tables_dir: str, draw_seed: int = 0) -> DataFrame:
    """Every viewer's feed after each like of a post it showed, and which post came in for the liked one."""
    feed = S.feed_posts(read_table(spark, tables_dir, "feed_lines"), with_text=False)
    return FD.refill_feeds(
        feed, read_table(spark, tables_dir, "like_events"), read_table(spark, tables_dir, "feed_impressions"), draw_seed)


def repair_feed_mirror(spark: SparkSession, tables_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Posts that reached the topic but not the feed, appended to the feed as JSON lines.

    Repairs go to files of their own under ``feed_dir``, which belong to the feed from then on."""
    feed_dir = feed_dir or f"{new_work_dir(spark, 'feed_repair')}/feed"
    lines = read_table(spark, tables_dir, "feed_lines").unionByName(S.read_feed_files(spark, feed_dir))
    return S.repair_feed(accepted_posts(read_table(spark, tables_dir, "post_messages")), lines, feed_dir)

"""The JSONL feed: one JSON post per line, in hourly files per producer node.

``feed_lines`` frames have one row per line: ``file_name``, ``line_no`` (from
1 within a file) and ``line``.  They come either from a stored table or from
reading a feed directory of ``.jsonl`` files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.posts_json import decode_post_json
from ..schemas import FEED_LINE, FEED_POST
from ..settings import materialize
from .dump import encode_posts
from .messages import first_arrivals


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed directory into ``feed_lines`` rows.

    Each file is read whole (feed files are hourly, so bounded) and split
    into numbered lines.  A missing path gives an empty frame.
    """
    try:
        files = spark.read.text(path, wholetext=True).select(
            F.input_file_name().alias("file_name"), F.col("value")
        )
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], FEED_LINE)
        raise
    lines = files.select(
        "file_name", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line")
    )
    # A trailing newline leaves one empty piece after the last line.
    return lines.where(F.col("line") != "").select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def decode_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Valid feed lines as posts: ``file_name, line_no, post_id, user_id, text``.

    A line counts when it is a JSON object with an integer ``tweet_id`` and
    string ``user_id`` and ``text``; other lines are skipped.  Repeats stay.
    """
    d = feed_lines.select("file_name", "line_no", decode_post_json(F.col("line")).alias("p"))
    return d.where(F.col("p.reason").isNull()).select(
        "file_name", "line_no", "p.post_id", "p.user_id", "p.text"
    )


def empty_feed_posts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FEED_POST)


def feed_posts(feed_lines: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per distinct feed post id, taken from its first line by
    ``(file_name, line_no)``: ``post_id, user_id, text, file_name, line_no``.

    ``min_by`` aggregates partially before the shuffle, so ids repeated in
    many files cost no more than one row per task.  Jobs that only need the
    author pass ``with_text=False``: texts can be kilobytes long, and fields
    of a struct built inside an aggregate are not pruned by the optimizer.
    """
    posts = decode_feed_lines(feed_lines)
    carried = ["user_id", "text", "file_name", "line_no"] if with_text else ["user_id", "file_name", "line_no"]
    first = posts.groupBy("post_id").agg(
        F.min_by(F.struct(*carried), F.struct("file_name", "line_no")).alias("f")
    )
    return first.select("post_id", *[F.col(f"f.{c}").alias(c) for c in carried])


def missing_from_feed(posts: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Topic posts whose id no valid feed line has, from the first message of each: ``post_id, user_id, text``.

    Ids are compared first, so only the texts of missing posts are shuffled.
    """
    present = decode_feed_lines(feed_lines).select("post_id")
    missing = posts.select("post_id").distinct().join(present, "post_id", "left_anti")
    return first_arrivals(posts.join(missing, "post_id", "left_semi")).select("post_id", "user_id", "text")


def repair_feed(posts: DataFrame, feed_lines: DataFrame, feed_dir: str) -> DataFrame:
    """Append the posts that the feed lacks to ``feed_dir``, in files of their own, and return them.

    ``feed_lines`` are the lines of the whole feed, those of earlier repairs
    included.  If a repair breaks off, the next one appends what is still missing.
    """
    missing = materialize(missing_from_feed(posts, feed_lines))
    encode_posts(missing).select(F.col("value").cast("string").alias("value")).write.mode("append").text(feed_dir)
    return missing

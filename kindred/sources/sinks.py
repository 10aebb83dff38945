"""Writing posts to the topic and to the JSONL feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dump import encode_posts


def publish_to_topic(
    messages: DataFrame,
    topic: str = "posts",
    bootstrap_servers: str | None = None,
    topic_dir: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Publish unkeyed message values to the topic.

    With ``bootstrap_servers`` the Spark Kafka sink is used.  Without a
    broker, ``topic_dir`` receives the records in the topic's shape
    (``key, value, topic``), which a file stream can replay.
    """
    records = messages.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))
    if bootstrap_servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
            "topic", topic
        ).save()
        return
    if topic_dir is None:
        raise ValueError("give bootstrap_servers or topic_dir")
    records.write.mode(mode).parquet(topic_dir)


def append_to_feed(messages: DataFrame, feed_dir: str, mode: str = "errorifexists") -> None:
    """Write each message value as one JSON line of the feed, as the file set
    ``feed_dir`` (one ingest or one micro-batch).  An existing file set is
    kept unless ``mode`` says otherwise."""
    messages.select(F.col("value").cast("string").alias("value")).write.mode(mode).text(feed_dir)


def publish_posts(posts: DataFrame, feed_dir: str, topic: str = "posts", bootstrap_servers: str | None = None,
                  topic_dir: str | None = None, mode: str = "errorifexists") -> None:
    """Send every post to both the topic and the feed, encoded once."""
    messages = encode_posts(posts).persist()
    try:
        publish_to_topic(messages, topic, bootstrap_servers, topic_dir, mode)
        append_to_feed(messages, feed_dir, mode)
    finally:
        messages.unpersist()

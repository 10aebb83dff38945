"""Where posts get lost between the topic and a viewer's like, by day of creation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORES = ["topic", "mirrored", "embedded", "paired", "shown", "liked"]
DAY_MILLIS = 86_400_000


def trace_posts(
    topic: DataFrame, feed: DataFrame, vectors: DataFrame, pairs: DataFrame, impressions: DataFrame, likes: DataFrame
) -> DataFrame:
    """Per UTC day, the posts created and how many of them each store has; ``mean_wait_ms`` until first shown.

    A post counts if the topic or the feed has it.  Its id is its creation in
    epoch milliseconds.  Every store is reduced to one row per id and task before
    the single shuffle by id, so a viral post costs no more than any other.
    """
    sides = pairs.where(F.col("post_id_1") != F.col("post_id_2")).select(F.explode(F.array("post_id_1", "post_id_2")).alias("post_id"))
    stores = dict(zip(STORES, (topic, feed, vectors, sides, impressions, likes)))
    seen = None
    for name, rows in stores.items():
        at = F.col("shown_at") if name == "shown" else F.lit(None).cast("timestamp")
        part = rows.select("post_id", F.lit(name).alias("store"), at.alias("shown_at"))
        seen = part if seen is None else seen.unionByName(part)
    posts = seen.groupBy("post_id").agg(F.min("shown_at").alias("first"), *[F.max(F.col("store") == s).alias(s) for s in STORES])
    wait = F.unix_micros("first") / 1000 - F.col("post_id")
    return (
        posts.where(F.col("topic") | F.col("mirrored"))
        .groupBy(F.date_from_unix_date(F.floor(F.col("post_id") / DAY_MILLIS).cast("int")).alias("day"))
        .agg(F.count("*").alias("n_posts"), *[F.count_if(F.col(s)).alias(f"n_{s}") for s in STORES], F.avg(wait).alias("mean_wait_ms"))
    )

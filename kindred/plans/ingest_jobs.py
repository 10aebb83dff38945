"""Ingest jobs: from the post dump to clean posts on the topic and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..settings import new_work_dir
from ..sources import dump as D
from ..sources.sinks import publish_posts
from ..sources.tables import read_if_present, read_table
from ..streaming.exports import csv_export_stream, follow_csv_exports
from ..streaming.sources import run_to_completion


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump texts with surrounding white space stripped; blank rows dropped."""
    dump = read_table(spark, tables_dir, "post_dump")
    return D.clean_dump_text(dump).select("row_no", "text")


def encode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump's clean posts as UTF-8 JSON values for the post topic."""
    return D.encode_posts(D.dump_posts(read_table(spark, tables_dir, "post_dump")))


def ingest_post_dump(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the dump, publish every post to the topic and the feed, and
    return the posts as the feed received them."""
    out = out_dir or new_work_dir(spark, "ingest")
    posts = D.dump_posts(read_table(spark, tables_dir, "post_dump"))
    publish_posts(posts, feed_dir=f"{out}/feed", topic_dir=f"{out}/topic")
    schema = "tweet_id bigint, user_id string, text string"
    fed = spark.read.text(f"{out}/feed").select(F.from_json("value", schema).alias("p"))
    return fed.select(F.col("p.tweet_id").alias("post_id"), "p.user_id", "p.text")


def publish_csv_export(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow a folder of CSV exports, send every clean post to the topic and the feed, and return what both hold."""
    out = out_dir or new_work_dir(spark, "csv_export")
    run_to_completion(follow_csv_exports(spark, csv_export_stream(spark, csv_dir), out))
    schema = "tweet_id bigint, user_id string, text string"
    topic, feed = read_if_present(spark, f"{out}/topic"), f"{out}/feed"
    if topic is None:
        return spark.createDataFrame([], "sink string, post_id bigint, user_id string, text string")
    sent = topic.select(F.lit("topic").alias("sink"), F.col("value").cast("string").alias("value")).unionByName(
        spark.read.text(feed).select(F.lit("feed").alias("sink"), "value"))
    posts = sent.select("sink", F.from_json("value", schema).alias("p"))
    return posts.select("sink", F.col("p.tweet_id").alias("post_id"), "p.user_id", "p.text")

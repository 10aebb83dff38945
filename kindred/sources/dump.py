"""The post dump: a social-post export read once to seed the topic and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.posts_json import ID_FIELD
from ..functions.text import clean_text


def read_dump_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed UTF-8 CSV export.  Quoted fields may hold newlines, commas
    and doubled quotes (multi-line parsing makes each file one split)."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def clean_dump_text(dump: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose text is non-blank, with surrounding white space stripped."""
    return dump.withColumn(text_col, clean_text(text_col)).where(F.col(text_col).isNotNull())


def dump_posts(dump: DataFrame) -> DataFrame:
    """Clean posts of the dump, one per ``row_no``: ``post_id, user_id, text``."""
    clean = clean_dump_text(dump.dropDuplicates(["row_no"]))
    return clean.select(
        F.col("row_no").alias("post_id"), F.col("username").alias("user_id"), F.col("text")
    )


def encode_posts(posts: DataFrame, id_field: str = ID_FIELD) -> DataFrame:
    """Posts as UTF-8 JSON message values with fields ``tweet_id``, ``user_id``
    and ``text`` (a null user id is written as JSON null): ``post_id, value``."""
    obj = F.struct(F.col("post_id").alias(id_field), F.col("user_id"), F.col("text"))
    return posts.select("post_id", F.to_json(obj, {"ignoreNullFields": "false"}).cast("binary").alias("value"))

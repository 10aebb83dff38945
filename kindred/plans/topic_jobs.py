"""Jobs over the post topic's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..settings import new_work_dir
from ..sources import messages as M
from ..sources.tables import read_table


def decode_post_messages(
    spark: SparkSession, tables_dir: str, rejects_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Accepted topic messages as typed posts.  Rejected messages are written
    with their raw value to the rejects table first; ``strict`` fails instead."""
    msgs = read_table(spark, tables_dir, "post_messages")
    if not strict:
        M.rejected_messages(msgs).write.mode("errorifexists").parquet(rejects_dir or new_work_dir(spark, "rejects"))
    return M.accepted_posts(msgs, strict=strict)


def post_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages that cannot become posts, with the first failing test."""
    return M.rejected_messages(read_table(spark, tables_dir, "post_messages"))


def embed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct accepted topic post with a 384-wide text embedding
    (feature-hashing encoder unless another is configured)."""
    from ..operators.embed import embed_posts as _embed

    posts = M.first_arrivals(M.accepted_posts(read_table(spark, tables_dir, "post_messages")))
    return _embed(posts.select("post_id", "user_id", "text"))

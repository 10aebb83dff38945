"""Like streams: distinct likes per viewer and post, and recommendations kept
current as likes arrive (late ones included)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.likes import valid_likes
from ..operators.recommend import recommend_for_seed_edges
from ..sources.snapshots import SnapshotTable
from ..sources.tables import read_if_present


def distinct_like_updates(likes: DataFrame) -> DataFrame:
    """Streaming aggregation, for update mode: per (viewer, post) the first
    click time and the number of distinct events.  Redelivered copies are
    dropped by event id first (state kept for the life of the stream)."""
    return (
        valid_likes(likes.dropDuplicates(["event_id"]))
        .groupBy("viewer_id", "post_id")
        .agg(F.min("liked_at").alias("first_liked_at"), F.count(F.lit(1)).alias("n_likes"))
    )


def upsert_log_writer(out_dir: str):
    """``foreachBatch`` function appending each micro-batch's updated rows to
    an ``epoch=N`` partition (overwritten on replay)."""

    def write(batch: DataFrame, epoch: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(out_dir)
        )

    return write


def latest_rows(spark: SparkSession, log_dir: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current table behind an upsert log: each key's row from its latest epoch."""
    log = spark.read.parquet(log_dir)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*columns), "epoch").alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in columns if c not in keys])


_SEED_SCHEMA = "viewer_id string, post_id long, liked_at timestamp"
_SEED_STATE = "post_ids array<long>, first_micros array<long>, seed long"


def _track_seed(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per viewer: the earliest like per post, and the seed (latest first like,
    ties to the larger post id).  Emits the seed when it changes."""
    if state.exists:
        ids, micros, seed = state.get
        first = dict(zip(ids, micros))
    else:
        first, seed = {}, None
    for pdf in batches:
        t = pdf["liked_at"].astype("int64") // 1000
        for p, m in zip(pdf["post_id"].tolist(), t.tolist()):
            if p not in first or m < first[p]:
                first[p] = m
    best = max(first.items(), key=lambda kv: (kv[1], kv[0])) if first else None
    new_seed = best[0] if best else None
    state.update((list(first.keys()), list(first.values()), new_seed))
    if new_seed is not None and new_seed != seed:
        yield pd.DataFrame(
            {
                "viewer_id": [key[0]],
                "post_id": [best[0]],
                "liked_at": [pd.Timestamp(best[1] * 1000, unit="ns", tz="UTC")],
            }
        )


def seed_changes(likes: DataFrame, feed: DataFrame) -> DataFrame:
    """Streaming seeds: one row per viewer whenever their seed post changes."""
    valid = valid_likes(likes).join(feed.select("post_id"), "post_id", "left_semi")
    return valid.select("viewer_id", "post_id", "liked_at").groupBy("viewer_id").applyInPandasWithState(
        _track_seed, _SEED_SCHEMA, _SEED_STATE, "append", GroupStateTimeout.NoTimeout
    )


def recommendation_writer(pair_table: SnapshotTable, out_dir: str, k: int = 5):
    """``foreachBatch`` function: rank authors for the viewers whose seed
    changed and record their rows under the micro-batch's epoch.  Only the
    pairs of their seeds are looked up in the stored pair table.  The viewer
    list is written too, so a viewer whose new seed yields nothing loses the
    old rows."""

    def write(seeds: DataFrame, epoch: int) -> None:
        seeds = seeds.persist()
        try:
            edges = pair_table.read_keys(seeds.select(F.col("post_id").alias("seed_post_id")))
            recs = recommend_for_seed_edges(seeds, edges, k)
            for name, df in (("viewers", seeds.select("viewer_id", F.col("post_id").alias("seed_post_id"))), ("recs", recs)):
                (
                    df.withColumn("epoch", F.lit(epoch))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("epoch")
                    .parquet(f"{out_dir}/{name}")
                )
        finally:
            seeds.unpersist()

    return write


def current_recommendations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each viewer's rows from the epoch of their latest seed change."""
    viewers, recs = (read_if_present(spark, f"{out_dir}/{name}") for name in ("viewers", "recs"))
    if viewers is None or recs is None:
        return spark.createDataFrame([], "viewer_id string, seed_post_id long, rank int, user_id string, score double")
    last = viewers.groupBy("viewer_id").agg(F.max("epoch").alias("epoch"))
    return recs.join(last, ["viewer_id", "epoch"], "inner").select("viewer_id", "seed_post_id", "rank", "user_id", "score")

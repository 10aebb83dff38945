"""Recommendation jobs over the stored pair table and the like log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import likes as L
from ..operators import recommend as R
from ..operators import refine
from ..settings import materialize
from ..sources.feed import feed_posts
from ..sources.tables import read_table


def _seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = feed_posts(read_table(spark, tables_dir, "feed_lines"), with_text=False)
    firsts = L.first_likes(read_table(spark, tables_dir, "like_events"), feed)
    return L.latest_like(firsts)


def recommend_from_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every viewer, the five authors whose posts are most similar to the
    post the viewer liked last (likes of posts missing from the feed ignored)."""
    seeds = _seeds(spark, tables_dir)
    return R.recommend_for_viewers(seeds, read_table(spark, tables_dir, "pair_log"))


def latest_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each viewer's seed post: the most recent first like of a feed post."""
    return _seeds(spark, tables_dir)


def recommend_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-k authors for each recommendation request."""
    return R.recommend_users(
        read_table(spark, tables_dir, "recommend_requests"), read_table(spark, tables_dir, "pair_log")
    )


def request_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's stored pairs, seen from its seed, viewer excluded."""
    return R.request_candidates(
        read_table(spark, tables_dir, "recommend_requests"), read_table(spark, tables_dir, "pair_log")
    )


def best_score_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's candidate authors with their best similarity, untruncated."""
    return R.best_score_per_user(
        read_table(spark, tables_dir, "recommend_requests"), read_table(spark, tables_dir, "pair_log")
    )


def rank_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested seed's stored pairs, most similar first."""
    return R.rank_pairs(
        read_table(spark, tables_dir, "recommend_requests"), read_table(spark, tables_dir, "pair_log")
    )


def recommend_from_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: pair posts by bucket key from their vectors, then rank
    authors for each viewer's last liked feed post.

    Only pairs with a seed on one side can reach a ranking, so the seed posts
    are paired against their buckets instead of pairing every bucket with
    itself: linear in seeds times bucket size, where all pairs would be
    quadratic in a hot bucket.  The result is the same.
    """
    from ..operators import lsh
    from ..operators.pair_kernel import scored_join_pairs

    # Both feed several branches (seed lookup, pairing, ranking): stored once.
    keyed = materialize(
        lsh.keyed_posts(read_table(spark, tables_dir, "post_embeddings"), read_table(spark, tables_dir, "hash_planes"))
    )
    seeds = materialize(_seeds(spark, tables_dir))
    seed_posts = keyed.join(seeds.select("post_id").distinct(), "post_id", "left_semi")
    pairs = scored_join_pairs(seed_posts, keyed, ["hash_key"], small_keys=True).where(
        F.col("post_id_1") != F.col("post_id_2")
    )
    edges = pairs.select(
        F.col("post_id_1").alias("seed_post_id"),
        F.col("user_id_1").alias("owner_id"),
        F.col("post_id_2").alias("candidate_post_id"),
        F.col("user_id_2").alias("user_id"),
        "similarity",
    )
    return R.recommend_for_seed_edges(seeds, edges)


def _feed_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_posts(read_table(spark, tables_dir, "feed_lines"), with_text=False).select("post_id", "user_id")


def engagement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shown post with the like it led to, if any, and the likes known when it was shown."""
    likes, shown = (read_table(spark, tables_dir, name) for name in ("like_events", "feed_impressions"))
    return H.engagement_history(_feed_authors(spark, tables_dir), likes, shown)


def backtest_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, how many viewers liked an author whom they would have been recommended that morning."""
    likes, pairs = (read_table(spark, tables_dir, name) for name in ("like_events", "pair_log"))
    return H.backtest(_feed_authors(spark, tables_dir), likes, pairs)


def refine_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every viewer's recommended authors in the order of a model learned from past likes and impressions."""
    likes, shown, pairs = (read_table(spark, tables_dir, name) for name in ("like_events", "feed_impressions", "pair_log"))
    return refine.refine_recommendations(_feed_authors(spark, tables_dir), likes, shown, pairs)


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the like-seeded recommendations reach: viewers with a like,
    with a seed in the feed, with at least one recommended author and with a
    full list of five, and the mean best score.  Viewers with an empty list
    point at seeds without stored pairs or seeds they wrote themselves."""
    from pyspark.sql import functions as F

    likes = read_table(spark, tables_dir, "like_events")
    viewers = likes.where(F.col("viewer_id").isNotNull()).select("viewer_id").distinct()
    seeds = _seeds(spark, tables_dir)
    recs = R.recommend_for_viewers(seeds, read_table(spark, tables_dir, "pair_log"))
    per_viewer = recs.groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("n_recs"), F.max("score").alias("best")
    )
    joined = (
        viewers.join(seeds.select("viewer_id", F.lit(True).alias("has_seed")), "viewer_id", "left")
        .join(per_viewer, "viewer_id", "left")
    )
    return joined.agg(
        F.count(F.lit(1)).alias("n_viewers"),
        F.count("has_seed").alias("n_with_seed"),
        F.count("n_recs").alias("n_with_recommendations"),
        F.count(F.when(F.col("n_recs") >= R.DEFAULT_TOP_K, 1)).alias("n_full_lists"),
        F.avg("best").alias("mean_best_score"),
    )

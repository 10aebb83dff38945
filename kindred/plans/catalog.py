"""Every named job, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import feed_jobs, ingest_jobs, pair_jobs, recommend_jobs, store_jobs, stream_jobs, topic_jobs, vector_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "recommend_from_likes": recommend_jobs.recommend_from_likes,
    "latest_like": recommend_jobs.latest_like,
    "recommend_users": recommend_jobs.recommend_users,
    "request_candidates": recommend_jobs.request_candidates,
    "best_score_per_user": recommend_jobs.best_score_per_user,
    "rank_pairs": recommend_jobs.rank_pairs,
    "recommend_from_embeddings": recommend_jobs.recommend_from_embeddings,
    "recommendation_coverage": recommend_jobs.recommendation_coverage,
    "engagement_history": recommend_jobs.engagement_history,
    "backtest_recommendations": recommend_jobs.backtest_recommendations,
    "refine_recommendations": recommend_jobs.refine_recommendations,
    "lsh_bucket": pair_jobs.lsh_bucket,
    "bucket_occupancy": pair_jobs.bucket_occupancy,
    "bucket_pair_profile": pair_jobs.bucket_pair_profile,
    "distinct_buckets": pair_jobs.distinct_buckets,
    "choose_lsh_bits": pair_jobs.choose_lsh_bits,
    "one_shot_pairs": pair_jobs.one_shot_pairs,
    "within_batch_pairs": pair_jobs.within_batch_pairs,
    "touched_history": pair_jobs.touched_history,
    "history_pairs": pair_jobs.history_pairs,
    "history_pairs_touched": pair_jobs.history_pairs_touched,
    "clean_post_text": ingest_jobs.clean_post_text,
    "encode_posts": ingest_jobs.encode_posts,
    "ingest_post_dump": ingest_jobs.ingest_post_dump,
    "decode_post_messages": topic_jobs.decode_post_messages,
    "post_message_rejects": topic_jobs.post_message_rejects,
    "embed_posts": topic_jobs.embed_posts,
    "read_feed": feed_jobs.read_feed,
    "list_authors": feed_jobs.list_authors,
    "author_timelines": feed_jobs.author_timelines,
    "feed_candidates": feed_jobs.feed_candidates,
    "dedup_likes": feed_jobs.dedup_likes,
    "resolve_likes": feed_jobs.resolve_likes,
    "build_feeds": feed_jobs.build_feeds,
    "refill_feeds": feed_jobs.refill_feeds,
    "repair_feed_mirror": feed_jobs.repair_feed_mirror,
    "upsert_posts": store_jobs.upsert_posts,
    "lookup_posts": store_jobs.lookup_posts,
    "compact_pair_log": store_jobs.compact_pair_log,
    "pair_log_quality": store_jobs.pair_log_quality,
    "trace_posts": store_jobs.trace_posts,
    "normalize_vectors": vector_jobs.normalize_vectors,
    "check_vectors": vector_jobs.check_vectors,
    "author_profile_vectors": vector_jobs.author_profile_vectors,
    "vector_table_append": vector_jobs.vector_table_append,
    "knn_l2": vector_jobs.knn_l2,
    "exact_similar_pairs": vector_jobs.exact_similar_pairs,
    "approx_similar_pairs": vector_jobs.approx_similar_pairs,
    "lsh_recall": vector_jobs.lsh_recall,
    "multi_table_lsh_pairs": vector_jobs.multi_table_lsh_pairs,
    "score_pairs": vector_jobs.score_pairs,
    "similar_authors": vector_jobs.similar_authors,
    "raw_message_archive": stream_jobs.raw_message_archive,
    "dedup_post_stream": stream_jobs.dedup_post_stream,
    "enrich_post_stream": stream_jobs.enrich_post_stream,
    "similarity_stream": stream_jobs.similarity_stream,
    "similarity_stream_touched": stream_jobs.similarity_stream_touched,
    "follow_feed": stream_jobs.follow_feed,
    "dedup_like_stream": stream_jobs.dedup_like_stream,
    "like_stream_recommendations": stream_jobs.like_stream_recommendations,
    "recommend_from_stream": stream_jobs.recommend_from_stream,
    "topic_health": stream_jobs.topic_health,
}

"""What was known at a moment: counts of earlier events, outcomes of shown posts,
and whom viewers would have been recommended on past mornings.

A figure for a moment counts only what came before it.  So a model trained on
such figures meets the same kind of figures when it is used.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.messages import utc_date
from .likes import first_likes
from .recommend import DEFAULT_TOP_K, rank_authors, seed_edges

SLICE_MICROS = 60_000_000
DAY_MILLIS = 86_400_000

#: The columns that an event and a question must share to be counted together, by the name of the count.
Figures = dict[str, tuple[str, ...]]


def count_before(questions: DataFrame, id_col: str, asked_at: str, events: DataFrame, happened_at: str, figures: Figures) -> DataFrame:
    """How many ``events`` came strictly before each question: ``id_col`` and one column per figure.

    A question with a null in a figure's columns gets 0.  A key with a huge
    history, such as a viral post, is counted by minutes first: only the rows of
    one key and minute are sorted together.
    """

    def entries(at: str, one: int) -> Column:
        keys = [F.struct(F.lit(f).alias("figure"), F.array(*[F.col(c).cast("string") for c in cols]).alias("key")) for f, cols in figures.items()]
        return F.struct(F.unix_micros(at).alias("at"), F.lit(one).alias("one"), F.array(*keys).alias("keys"))

    asked = questions.select(F.col(id_col).alias("id"), entries(asked_at, 0).alias("e"))
    happened = events.select(F.lit(None).cast(asked.schema["id"].dataType).alias("id"), entries(happened_at, 1).alias("e"))
    rows = asked.unionByName(happened).select("id", "e.at", "e.one", F.inline("e.keys"))
    rows = rows.withColumn("slice", F.floor(F.col("at") / SLICE_MICROS))
    # Questions about nothing stay, to be answered with 0; events without a key answer no question.
    rows = rows.where((F.col("one") == 0) | ~F.exists("key", F.isnull))
    group = ["figure", "key", "slice"]
    earlier = Window.partitionBy("figure", "key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*group).agg(F.sum("one").alias("n")).select(*group, F.sum("n").over(earlier).alias("before"))
    within = Window.partitionBy(*group).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("within", F.sum("one").over(within)).where(F.col("one") == 0).join(slices, group, "left")
    n = F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))
    return counted.groupBy(F.col("id").alias(id_col)).agg(
        *[F.coalesce(F.max(F.when(F.col("figure") == f, n)), F.lit(0)).cast("bigint").alias(f) for f in figures]
    )


def with_author(rows: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``author``, who wrote ``post_id``; null for posts that the feed lacks."""
    return rows.join(feed.select("post_id", F.col("user_id").alias("author")), "post_id", "left")


def shown_posts(impressions: DataFrame) -> DataFrame:
    """Each impression once, without those of unknown viewers."""
    return impressions.where(F.col("viewer_id").isNotNull()).dropDuplicates(["impression_id"])


def engagement_history(feed: DataFrame, like_events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Every shown post with the like it led to, if any, and what was known when it was shown.

    A like belongs to the last impression of the post to the viewer before it.
    ``n_post_likes``, ``n_viewer_likes`` and ``n_author_likes`` count earlier
    likes of the post, by the viewer, and by the viewer for posts of this author.
    """
    likes = with_author(first_likes(like_events, like_events), feed)
    shown = with_author(shown_posts(impressions), feed)
    again = F.lead("shown_at").over(Window.partitionBy("viewer_id", "post_id").orderBy("shown_at", "impression_id"))
    led_to = (F.col("first") >= F.col("shown_at")) & (F.col("again").isNull() | (F.col("again") > F.col("first")))
    outcomes = (
        shown.withColumn("again", again)
        .join(likes.select("viewer_id", "post_id", F.col("liked_at").alias("first")), ["viewer_id", "post_id"], "left")
        .select("impression_id", "viewer_id", "post_id", "shown_at", F.when(led_to, F.col("first")).alias("liked_at"))
    )
    known = count_before(
        shown, "impression_id", "shown_at", likes, "liked_at",
        {"n_post_likes": ("post_id",), "n_viewer_likes": ("viewer_id",), "n_author_likes": ("viewer_id", "author")},
    )
    return outcomes.join(known, "impression_id")


def morning_seeds(likes: DataFrame, today: date | None = None) -> DataFrame:
    """For each viewer and day with a like, their latest like before that day: ``viewer_id, day, post_id``.

    ``likes`` are first likes.  ``today``, later than all of them, is added for every viewer.
    """
    daily = likes.groupBy("viewer_id", utc_date(F.col("liked_at")).alias("day")).agg(F.max(F.struct("liked_at", "post_id")).alias("last"))
    if today is not None:
        daily = daily.unionByName(likes.select("viewer_id", F.lit(today).alias("day")).distinct(), allowMissingColumns=True)
    before = F.lag("last").over(Window.partitionBy("viewer_id").orderBy("day"))
    return daily.select("viewer_id", "day", before["post_id"].alias("post_id")).where(F.col("post_id").isNotNull())


def morning_recommendations(seeds: DataFrame, pairs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` authors each seed of ``morning_seeds`` leads to, from posts that existed by then:
    ``viewer_id, day, rank, user_id, score``.

    The work is done once per seed and day, however many viewers share them.
    """
    seed = F.struct("day", "post_id").alias("seed_post_id")
    start = F.unix_date("day").cast("bigint") * DAY_MILLIS
    edges = seed_edges(pairs).withColumnRenamed("seed_post_id", "post_id").join(seeds.select("day", "post_id").distinct(), "post_id")
    edges = edges.where(F.greatest("post_id", "candidate_post_id") < start).select(seed, "owner_id", "user_id", "similarity")
    seekers = seeds.select(seed, F.col("viewer_id").alias("who"), "viewer_id", "day", F.lit(k).alias("k"))
    ranked = rank_authors(seekers, edges, ["who", "day"], k_bound=k)
    return ranked.select("viewer_id", "day", "rank", "user_id", "score")


def liked_authors(likes: DataFrame) -> DataFrame:
    """Whose posts each viewer liked on each day: ``viewer_id, day, user_id``.  ``likes`` have an ``author``."""
    return likes.select("viewer_id", utc_date(F.col("liked_at")).alias("day"), F.col("author").alias("user_id")).distinct()


def hit_rates(recommended: DataFrame, liked: DataFrame) -> DataFrame:
    """Per day, how many viewers liked an author recommended to them, and the mean reciprocal rank of the best one."""
    hits = recommended.join(liked.withColumn("hit", F.lit(True)), ["viewer_id", "day", "user_id"], "left")
    best = hits.groupBy("day", "viewer_id").agg(F.min(F.when(F.col("hit"), F.col("rank"))).alias("best"))
    return best.groupBy("day").agg(
        F.count("*").alias("n_viewers"),
        F.count("best").alias("n_hits"),
        (F.count("best") / F.count("*")).alias("hit_rate"),
        F.avg(F.coalesce(1 / F.col("best"), F.lit(0.0))).alias("mrr"),
    )


def backtest(feed: DataFrame, like_events: DataFrame, pairs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``hit_rates`` of the recommendations that viewers would have got on each morning."""
    likes = with_author(first_likes(like_events, feed), feed)
    return hit_rates(morning_recommendations(morning_seeds(likes), pairs, k), liked_authors(likes))

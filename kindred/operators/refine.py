"""Recommended authors put in a new order by a model of what viewers went on to like.

The plain order is by similarity to the viewer's last like.  The model also sees
how often the viewer liked the author, how often they were shown the author
without liking, and how popular the author is.  It learns from past mornings: who
would have been recommended, what was known then, and whom the viewer liked that day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import materialize
from ..sources.messages import utc_date
from .history import count_before, liked_authors, morning_recommendations, morning_seeds, shown_posts, with_author
from .likes import first_likes
from .recommend import DEFAULT_TOP_K

#: Authors that are put in a new order, by similarity.
CANDIDATES = 20
FEATURES = ["score", "nearness", "own_likes", "popularity", "passed_over"]


def with_features(candidates: DataFrame, likes: DataFrame, shown: DataFrame) -> DataFrame:
    """Add ``FEATURES`` as they were on the morning of each candidate's day."""
    asked = materialize(candidates.withColumn("id", F.monotonically_increasing_id()).withColumn("author", F.col("user_id")).withColumn(
        "morning", F.timestamp_micros(F.unix_date("day").cast("bigint") * 86_400_000_000)))
    liked = count_before(asked, "id", "morning", likes, "liked_at", {"by_viewer": ("viewer_id", "author"), "by_all": ("author",)})
    seen = count_before(asked, "id", "morning", shown, "shown_at", {"times_shown": ("viewer_id", "author")})
    return asked.join(liked, "id").join(seen, "id").select(
        *candidates.columns,
        (1 / F.col("rank")).alias("nearness"),
        F.log1p("by_viewer").alias("own_likes"),
        F.log1p("by_all").alias("popularity"),
        F.log1p(F.greatest(F.col("times_shown") - F.col("by_viewer"), F.lit(0))).alias("passed_over"),
    )


def fit_ranking(examples: DataFrame) -> PipelineModel | None:
    """A logistic model of ``liked`` (0 or 1), fitted by gradients summed on the executors; None if all labels agree."""
    if examples.select("liked").distinct().count() < 2:
        return None
    model = LogisticRegression(featuresCol="features", labelCol="liked", regParam=1e-4, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), model]).fit(examples)


def rank_again(candidates: DataFrame, model: PipelineModel | None, k: int) -> DataFrame:
    """The ``k`` likeliest authors per viewer and day; without a model, the most similar ones."""
    if model is None:
        scored = candidates.withColumn("chance", F.lit(None).cast("double"))
    else:
        scored = model.transform(candidates).withColumn("chance", vector_to_array("probability")[1])
    order = Window.partitionBy("viewer_id", "day").orderBy(F.desc("chance"), "rank")
    return (
        scored.withColumn("refined", F.row_number().over(order)).where(F.col("refined") <= k)
        .select("viewer_id", "day", F.col("refined").alias("rank"), "user_id", "chance", F.col("score").alias("similarity"))
    )


def mornings(feed: DataFrame, like_events: DataFrame, impressions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Candidates with features for every past morning, with ``liked`` 0 or 1, and for the day after the last like, with null."""
    likes = materialize(with_author(first_likes(like_events, feed), feed))
    shown = with_author(shown_posts(impressions), feed)
    today = likes.agg(F.date_add(F.max(utc_date(F.col("liked_at"))), 1)).first()[0]
    seeds = materialize(morning_seeds(likes, today))
    featured = with_features(morning_recommendations(seeds, pairs, CANDIDATES), likes, shown)
    hits = liked_authors(likes).withColumn("hit", F.lit(1))
    liked = F.when(F.col("day") < F.lit(today), F.coalesce("hit", F.lit(0)))
    return featured.join(hits, ["viewer_id", "day", "user_id"], "left").select(*featured.columns, liked.alias("liked"))


def refine_recommendations(feed: DataFrame, like_events: DataFrame, impressions: DataFrame, pairs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Today's ``k`` authors for every viewer: ``viewer_id, rank, user_id, chance, similarity``.

    ``chance`` is the model's probability of a like on a day; null where the past holds nothing to learn from.
    """
    rows = materialize(mornings(feed, like_events, impressions, pairs))
    model = fit_ranking(rows.where(F.col("liked").isNotNull()))
    return rank_again(rows.where(F.col("liked").isNull()), model, k).drop("day")

"""Following a folder of CSV exports, and sending their posts to the topic and the feed in step.

Each micro-batch stores the posts to send in an outbox first.  Both sinks are
served from there, and a record of each delivery is kept.  After a stop between
the two, the restart sends the same posts to the sink that missed them only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.dump import dump_posts, encode_posts
from ..sources.sinks import append_to_feed, publish_to_topic
from ..sources.tables import read_if_present
from .dedup import span_of, unseen, write_epoch

#: Row numbers whose outbox rows lie together.
ROWS = 1_000_000


def csv_export_stream(spark: SparkSession, csv_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of an export folder as ``row_no, username, text``.

    Files are UTF-8 with a header; quoted fields may hold commas, line breaks
    and doubled quotes, and backslashes are plain characters.
    """
    reader = (
        spark.readStream.schema("row_no long, username string, text string")
        .option("header", True).option("multiLine", True).option("lineSep", "\n")
        .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(csv_dir)
    return rows.withColumn("username", F.when(F.col("username") != "", F.col("username")))


def publishing_writer(spark: SparkSession, out_dir: str, topic: str = "posts", bootstrap_servers: str | None = None):
    """``foreachBatch`` function that sends each clean post of an export to both sinks, once.

    Without a broker the topic's records go to ``out_dir/topic``; feed lines go to
    ``out_dir/feed``.  A broker can receive a batch twice if the stop comes
    after its last record and before the record of the delivery.
    """
    outbox = f"{out_dir}/outbox"

    def send(rows: DataFrame, epoch: int) -> None:
        posts = unseen(spark, dump_posts(rows), "post_id", outbox, epoch, ROWS)
        write_epoch(posts.withColumn("span", span_of("post_id", ROWS)), outbox, epoch, "span", "post_id")
        stored = read_if_present(spark, outbox)
        if stored is None:
            return
        messages = encode_posts(stored.where(F.col("epoch") == epoch))
        topic_dir = None if bootstrap_servers else f"{out_dir}/topic/epoch={epoch}"
        for sink in ("topic", "feed"):
            record = f"{out_dir}/delivered/{sink}/{epoch}"
            if read_if_present(spark, record) is not None:
                continue
            # What a delivery left that was broken off is replaced.
            if sink == "topic":
                publish_to_topic(messages, topic, bootstrap_servers, topic_dir, mode="overwrite")
            else:
                append_to_feed(messages, f"{out_dir}/feed/epoch={epoch}", mode="overwrite")
            spark.range(1).write.mode("overwrite").parquet(record)

    return send


def follow_csv_exports(spark: SparkSession, rows: DataFrame, out_dir: str, available_now: bool = True, **sinks: str):
    """Start sending the posts of ``csv_export_stream``; returns the query.  ``sinks`` as in ``publishing_writer``."""
    writer = rows.writeStream.foreachBatch(publishing_writer(spark, out_dir, **sinks)).option("checkpointLocation", f"{out_dir}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()

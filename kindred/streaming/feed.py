"""Following the feed directory as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feed import decode_feed_lines
from .dedup import emit_once_writer


def feed_file_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """New feed files as ``feed_lines`` rows.  Files are immutable (hourly per
    producer node); each is read whole and split into numbered lines."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(feed_dir).select(F.input_file_name().alias("file_name"), "value")
    lines = files.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    return lines.where(F.col("line") != "").select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def follow_feed(spark: SparkSession, feed_lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start a query emitting each feed post once, from its first line by
    (file_name, line_no) in the micro-batch where it first appears; invalid
    lines are skipped.  Returns the started query."""
    cols = ["post_id", "user_id", "text", "file_name", "line_no"]
    w = decode_feed_lines(feed_lines).writeStream.foreachBatch(
        emit_once_writer(spark, out_dir, "post_id", ["file_name", "line_no"], cols)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()

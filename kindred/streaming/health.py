"""Hourly health of the post topic: throughput, errors and delays, with exact percentiles.

The state is a table of counts: how many messages of an hour had which delay.
Counts of two micro-batches add up, so the order of the messages does not
matter and a percentile stays exact.  Each micro-batch adds its counts under its
own number and writes the hours it touched anew; a replay replaces both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.messages import utc_date, with_decoded
from .dedup import write_epoch
from .likes import latest_rows, upsert_log_writer

HOUR_MICROS = 3_600_000_000
HEALTH = ["hour", "n_messages", "n_rejected", "error_rate", "mean_delay_ms", "p95_delay_ms", "max_delay_ms"]
LONGEST = 2**63 - 1


def delay_counts(messages: DataFrame) -> DataFrame:
    """Messages for each ``hour, delay``; the delay of a rejected message is null.

    A delay is the broker's time less the post's creation, in milliseconds, and
    at most what a long can hold.
    """
    micros = F.unix_micros("timestamp")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))
    delay = F.coalesce(F.try_subtract(F.unix_millis("timestamp"), F.col("p.post_id")), F.lit(LONGEST))
    return (
        with_decoded(messages)
        .select(hour.alias("hour"), F.when(F.col("p.reason").isNull(), delay).alias("delay"))
        .groupBy("hour", "delay")
        .agg(F.count("*").alias("n"))
    )


def hourly_health(counts: DataFrame) -> DataFrame:
    """One row for each hour, from delay counts that may come in several parts."""
    merged = counts.groupBy("hour", "delay").agg(F.sum("n").alias("n"))
    accepted = F.when(F.col("delay").isNotNull(), F.col("n"))
    hour = Window.partitionBy("hour")
    up_to = hour.orderBy(F.asc_nulls_first("delay")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = merged.select("*", F.sum(accepted).over(up_to).alias("so_far"), F.sum(accepted).over(hour).alias("accepted"))
    return ranked.groupBy("hour").agg(
        F.sum("n").alias("n_messages"),
        F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("n"))), F.lit(0)).alias("n_rejected"),
        (F.sum(F.col("delay").cast("double") * F.col("n")) / F.sum(accepted)).alias("mean_delay_ms"),
        F.min(F.when(100 * F.col("so_far") >= 95 * F.col("accepted"), F.col("delay"))).alias("p95_delay_ms"),
        F.max("delay").alias("max_delay_ms"),
    ).withColumn("error_rate", F.col("n_rejected") / F.col("n_messages")).select(*HEALTH)


def health_writer(spark: SparkSession, out_dir: str):
    """``foreachBatch`` function over raw messages that keeps ``out_dir/hours`` current."""
    update = upsert_log_writer(f"{out_dir}/hours")

    def write(messages: DataFrame, epoch: int) -> None:
        counts = delay_counts(messages).withColumn("date", utc_date(F.col("hour"))).persist()
        try:
            if counts.isEmpty():
                return
            write_epoch(counts, f"{out_dir}/counts", epoch, "date", "hour", "delay")
            hours = counts.select("hour").distinct()
            dates = [row.date for row in counts.select("date").distinct().collect()]  # one for each day in the batch
            stored = spark.read.parquet(f"{out_dir}/counts").where(F.col("date").isin(dates) & (F.col("epoch") <= epoch))
            update(hourly_health(stored.join(F.broadcast(hours), "hour", "left_semi")), epoch)
        finally:
            counts.unpersist()

    return write


def watch_topic(spark: SparkSession, messages: DataFrame, out_dir: str, available_now: bool = True):
    """Start keeping the hourly health of a topic; returns the query."""
    writer = messages.writeStream.foreachBatch(health_writer(spark, out_dir)).option("checkpointLocation", f"{out_dir}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest row of each hour."""
    return latest_rows(spark, f"{out_dir}/hours", ["hour"], HEALTH)

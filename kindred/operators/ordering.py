"""Exact row numbers without putting a large group, or the whole table, in one task.

``dense_index`` numbers all rows in a global order; ``rank_within`` numbers
rows inside groups, splitting any group larger than ``block_rows`` into
ranges of its ordering column.  Both give exactly what a ``row_number``
window would, while every task handles a bounded share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..settings import ensure_checkpoint_dir

BLOCK_ROWS = 100_000


def dense_index(df: DataFrame, order_cols: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's position (from 0, no gaps) in ``order_cols`` order.

    Rows are range partitioned and sorted, each row's place in its partition
    comes from ``monotonically_increasing_id``, and partition sizes are
    prefix-summed (one row per partition).  The sorted frame is checkpointed
    so that the sizes and the ids come from the same materialised data.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("__mid"), 33)
    sizes = ranged.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    j = ranged.join(F.broadcast(offsets.select("__pid", "__off")), pid == F.col("__pid"))
    local = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    return j.withColumn(name, (F.col("__off") + local).cast("bigint")).drop("__mid", "__pid", "__off")


def _cut_index(cuts: str, col: str) -> Column:
    return F.coalesce(F.size(F.filter(F.col(cuts), lambda c: c < F.col(col))), F.lit(0))


def _split(df: DataFrame, keys: list[str], col: str, out: str, block_rows: int, only: Column | None = None) -> DataFrame:
    """Add ``out``: the index of ``col``'s quantile range inside each key
    group holding more than ``block_rows`` rows (0 elsewhere)."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    hot = sizes.where(F.col("__n") > block_rows)
    if only is not None:
        hot = hot.where(only)
    largest = hot.agg(F.max("__n")).first()[0]
    if largest is None:
        return df.withColumn(out, F.lit(0))
    pieces = -(-int(largest) // block_rows)
    fractions = [i / pieces for i in range(1, pieces)]
    # One row of cut points per hot group: at most rows / block_rows of them.
    cuts = (
        df.join(hot.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.percentile_approx(F.col(col), F.lit(fractions), 10 * pieces).alias("__cuts"))
    )
    return df.join(cuts, keys, "left").withColumn(out, _cut_index("__cuts", col)).drop("__cuts")


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    split_col: str,
    order: Sequence[Column],
    name: str = "rank",
    block_rows: int = BLOCK_ROWS,
    tie_col: str | None = None,
) -> DataFrame:
    """Add ``name``: ``row_number()`` over ``group_cols`` ordered by ``order``.

    ``order`` must start with ``split_col`` ascending (then ``tie_col``
    ascending, if given).  A group of more than ``block_rows`` rows is cut
    into ranges of ``split_col`` at approximate quantiles (a partially
    aggregated sketch); equal values always fall in one range.  A range that
    is still too large because it holds a single ``split_col`` value is cut
    again on ``tie_col``.  Rows are numbered within their range and shifted
    by the sizes of the ranges before them, so the numbering equals the
    plain window's.
    """
    groups = list(group_cols)
    marked = _split(df, groups, split_col, "__sub", block_rows)
    if tie_col is not None:
        spans = marked.groupBy(*groups, "__sub").agg(
            F.min(split_col).alias("__lo"), F.max(split_col).alias("__hi")
        )
        single = spans.where(F.col("__lo") == F.col("__hi")).select(*groups, "__sub")
        tied = marked.join(single.withColumn("__tied", F.lit(True)), [*groups, "__sub"], "left")
        tied = tied.withColumn("__tied", F.coalesce(F.col("__tied"), F.lit(False)))
        marked = _split(tied, [*groups, "__sub", "__tied"], tie_col, "__sub2", block_rows, only=F.col("__tied"))
        marked = marked.drop("__tied")
    else:
        marked = marked.withColumn("__sub2", F.lit(0))
    w = Window.partitionBy(*groups, "__sub", "__sub2").orderBy(*order)
    local = marked.withColumn("__local", F.row_number().over(w))
    counts = marked.groupBy(*groups, "__sub", "__sub2").agg(F.count(F.lit(1)).alias("__c"))
    wo = Window.partitionBy(*groups).orderBy("__sub", "__sub2").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__c").over(wo), F.lit(0))).drop("__c")
    out = local.join(offsets, [*groups, "__sub", "__sub2"], "inner")
    return out.withColumn(name, (F.col("__off") + F.col("__local")).cast("int")).drop(
        "__sub", "__sub2", "__local", "__off"
    )

"""Row numbers within groups that stay balanced when one group holds most rows.

``row_number().over(Window.partitionBy(g))`` sends a whole group to one task.
Here the rows are range-partitioned on (group, sort keys) instead, so a large
group is cut into contiguous slices across many tasks.  Each slice numbers its
rows by their position, and a small table of slice sizes (one row per task and
group) gives every slice the count of its group's rows in earlier slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallscope.operators.joins import bounded_broadcast
from hallscope.session import materialize


def ordinal_rank(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 rank_col: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free ``rank_col`` within ``group_cols`` following ``order``.

    ``order`` must be a total order within a group (append a key as tie-break),
    otherwise the numbering of tied rows is arbitrary.
    """
    keys = [F.col(c) for c in group_cols] + list(order)
    sliced = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    # Sizes and ranks must see the same slices, so the sliced rows are written once.
    sliced = materialize(sliced, "slices")
    sizes = sliced.groupBy("_slice", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = sliced.join(bounded_broadcast(sizes), ["_slice", *group_cols])
    rank = (F.col("_pos") - F.col("_first") + 1 + F.col("_before")).cast("int")
    return joined.withColumn(rank_col, rank).drop("_slice", "_pos", "_first", "_n", "_before")

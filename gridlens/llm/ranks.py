"""Running totals over groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir

#: Bits of a hash key that name its block: 4096 blocks a group.
BLOCK_BITS = 12


def add_running_total(
    rows: DataFrame, group: Column, order: list[Column], value: Column, name: str,
    per_group: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add `name`: the sum of `value` over the rows before this one in its group.

    Rows stand in the order of a hash of `order`, which is as good as random
    and the same in every run.  The range of hashes is cut into equal blocks:
    the sum of each block is taken first, then the total of the blocks before
    it, and only the rows of one block are sorted together.  So a group with
    most of all rows is still spread over thousands of tasks.

    `per_group` turns the groups' totals (_group, _total) into more columns by
    _group, which the rows get as well; `group` must be a struct, so that
    nulls in it are a group of their own.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    key = F.xxhash64(*order)
    rows = rows.withColumns({"_group": group, "_key": key, "_block": F.shiftright(key, 64 - BLOCK_BITS), "_value": value})
    sums = rows.groupBy("_group", "_block").agg(F.sum("_value").alias("_sum")).checkpoint()
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    if per_group:
        starts = starts.join(per_group(sums.groupBy("_group").agg(F.sum("_sum").alias("_total"))), "_group")
    inside = Window.partitionBy("_group", "_block").orderBy("_key", *order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    rows = rows.join(starts, ["_group", "_block"]).withColumn(name, F.col("_start") + F.col("_inside"))
    return rows.drop("_group", "_block", "_key", "_value", "_start", "_inside")

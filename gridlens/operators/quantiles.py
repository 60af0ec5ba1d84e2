"""Exact quantiles of large groups without holding a group in one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in
one task's memory, so one very large group (a month holding a third of all
rows) can exhaust an executor.  Here the quantiles are found from order
statistics instead:

1. rows are collapsed to (group, value, copies), pre-aggregated in every task;
2. that table is cut into blocks by value, a fixed function of the value, so
   that a large group is split over many tasks;
3. each block's copies are summed, and a prefix sum over the blocks (at most
   some thousands a group) gives every block its starting rank;
4. a running sum inside each block gives every value the ranks it covers;
5. an ordinary grouped aggregate, combined in every task before shuffling,
   picks the values at the ranks each quantile needs.

The result equals Spark's ``percentile`` (linear interpolation between the
two order statistics around ``p * (n - 1)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(freq: DataFrame, key: str, value: str, copies: str,
                    probs: dict[str, float]) -> DataFrame:
    """One row per ``key`` with a column per entry of ``probs``.

    ``freq`` holds one row per distinct (key, value) with its number of
    ``copies``; null values must already be left out.
    """
    # Blocks are value ranges about 1% wide, the same in every run and plan.
    width = F.floor(F.log1p(F.abs(F.col(value).cast("double"))) * 64)
    ranged = freq.select(key, value, copies).withColumn("_block", F.when(F.col(value) < 0, -width).otherwise(width))
    blocks = ranged.groupBy("_block", key).agg(F.sum(copies).alias("_in_block"))
    by_key = Window.partitionBy(key)
    blocks = blocks.select(
        "_block", key,
        F.coalesce(
            F.sum("_in_block").over(by_key.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
        F.sum("_in_block").over(by_key).alias("_n"),
    )
    running = Window.partitionBy("_block", key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(blocks, ["_block", key]).withColumn(
        "_upto", F.col("_before") + F.sum(copies).over(running)
    )
    # A row covers the zero-based ranks [_upto - copies, _upto - 1].
    first = F.col("_upto") - F.col(copies)

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((first <= rank) & (rank < F.col("_upto")), F.col(value)))

    aggs = [F.max("_n").alias("_n")]
    for name, prob in probs.items():
        pos = (F.col("_n") - 1).cast("double") * F.lit(prob)
        aggs += [at(F.floor(pos)).alias(f"_{name}_lo"), at(F.ceil(pos)).alias(f"_{name}_hi")]
    picked = ranked.groupBy(key).agg(*aggs)
    out = [key]
    for name, prob in probs.items():
        pos = (F.col("_n") - 1).cast("double") * F.lit(prob)
        lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        out.append(
            F.when(lo == hi, lo)
            .otherwise((F.ceil(pos) - pos) * lo + (pos - F.floor(pos)) * hi)
            .alias(name)
        )
    return picked.select(*out)

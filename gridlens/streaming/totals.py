"""Monthly generation totals that every load brings up to date without reading the history again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.revisions import known
from ..sources.versions import latest_version, write_version

SCHEMA = "plant_id bigint, year int, month int, rows bigint, energy double, peak double, mark bigint"


def _stored(spark: SparkSession, base: str) -> DataFrame:
    path = latest_version(spark, base)
    return spark.read.schema(SCHEMA).parquet(path) if path else spark.createDataFrame([], SCHEMA)


def running_totals(spark: SparkSession, base: str) -> DataFrame:
    """(plant_id, year, month, rows, energy, peak) after the last finished load into `base`."""
    return _stored(spark, base).where("year is not null").drop("mark")


def add_to_totals(generation: DataFrame, slots: DataFrame, base: str) -> DataFrame:
    """Add the rows of `generation` that no earlier load has seen to the totals at `base`, and return these.

    New are the rows whose generation_id is above the largest one loaded so
    far; ids of 0 or below never are.  A late row counts in the month of its
    slot.  Counts, sums and maxima are merged with those stored, so a load
    reads the new rows and one stored row per plant and month.

    Each stored row carries the largest id in it, so the totals and the mark
    up to which they reach are published in one step: a load that stops before
    it leaves both as they were and is simply run again.  Rows without a known
    slot are kept apart under no month, since they move the mark too.
    """
    spark = generation.sparkSession
    before = _stored(spark, base)
    mark = before.agg(F.max("mark")).first()[0] or 0
    new = generation.where(F.col("generation_id") > mark)
    if not new.isEmpty():
        months = slots.select("slot_id", F.year("ts").alias("year"), F.month("ts").alias("month"))
        energy = known("energy")
        new = new.join(months, "slot_id", "left").groupBy("plant_id", "year", "month").agg(
            F.count("*").alias("rows"), F.sum(energy).alias("energy"), F.max(energy).alias("peak"),
            F.max("generation_id").alias("mark"),
        )
        merged = before.unionByName(new).groupBy("plant_id", "year", "month").agg(
            F.sum("rows").alias("rows"), F.coalesce(F.sum("energy"), F.lit(0.0)).alias("energy"),
            F.max("peak").alias("peak"), F.max("mark").alias("mark"),
        )
        write_version(merged, base)
    return running_totals(spark, base)


# DuckDB text of the totals after all rows were loaded, used to test them.
RUNNING_TOTALS_SQL = """
SELECT plant_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS rows,
       coalesce(sum(energy) FILTER (WHERE NOT isnan(energy)), 0.0) AS energy,
       max(energy) FILTER (WHERE NOT isnan(energy)) AS peak
FROM generation JOIN hour_slots USING (slot_id) WHERE generation_id > 0 GROUP BY 1, 2, 3
"""

"""Hours without a price, as unbroken gaps of every node's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import clock_hour
from ..functions.text import strip_unicode
from ..session import ensure_checkpoint_dir
from ..sources.tables import Tables
from .revisions import known


def price_gaps(t: Tables) -> DataFrame:
    """(node, first_ts, last_ts, hours) of every longest run of hours in which a node has no price.

    Expected are the calendar's hours from the first to the last with a price
    of any node, so hours that the clock change skips are no gap and split
    none.  Codes that differ only in case or surrounding white space are one
    node.  The expected hours are numbered once; a gap lies between two priced
    hours of a node whose numbers don't follow each other, so the missing
    hours themselves are never made into rows.
    """
    ensure_checkpoint_dir(t.spark)
    rows = t.node_prices.select(
        F.upper(strip_unicode("node")).alias("node"), clock_hour("ts").alias("ts"), known("price").isNotNull().alias("priced")
    ).groupBy("node", "ts").agg(F.max("priced").alias("priced"))
    priced = rows.where("priced")
    # One row for each hour of the calendar, whatever the number of prices; kept, since every step below needs it.
    hours = t.hour_slots.select(clock_hour("ts").alias("ts")).distinct().where(
        F.col("ts").between(priced.agg(F.min("ts")).scalar(), priced.agg(F.max("ts")).scalar())
    ).select("ts", F.row_number().over(Window.orderBy("ts")).cast("long").alias("no")).checkpoint()

    # Every series ends with a mark right behind the last expected hour.
    ends = rows.select("node").distinct().withColumn("no", hours.agg(F.count("*") + 1).scalar())
    before = F.lag("no", 1, 0).over(Window.partitionBy("node").orderBy("no"))
    gaps = priced.join(hours, "ts").select("node", "no").union(ends).select(
        "node", (before + 1).alias("first"), (F.col("no") - 1).alias("last")
    ).where("first <= last")
    return gaps.join(hours.toDF("first_ts", "first"), "first").join(hours.toDF("last_ts", "last"), "last").select(
        "node", "first_ts", "last_ts", (F.col("last") - F.col("first") + 1).alias("hours")
    )


# DuckDB text of the same result over the stored tables, used to test it.
PRICE_GAPS_SQL = r"""
WITH p AS (SELECT upper(regexp_replace(node, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS node, date_trunc('hour', ts) AS ts,
             price IS NOT NULL AND NOT isnan(price) AS priced FROM node_prices),
h AS (SELECT DISTINCT date_trunc('hour', ts) AS ts FROM hour_slots),
e AS (SELECT ts, row_number() OVER (ORDER BY ts) AS no FROM h
      WHERE ts BETWEEN (SELECT min(ts) FROM p WHERE priced) AND (SELECT max(ts) FROM p WHERE priced)),
m AS (SELECT n.node, e.ts, e.no FROM (SELECT DISTINCT node FROM p) n CROSS JOIN e
      WHERE (n.node, e.ts) NOT IN (SELECT (node, ts) FROM p WHERE priced)),
r AS (SELECT *, no - row_number() OVER (PARTITION BY node ORDER BY no) AS run FROM m)
SELECT node, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hours FROM r GROUP BY node, run
"""

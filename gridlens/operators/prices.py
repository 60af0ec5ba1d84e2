"""Nodal price results: monthly means, system price, spreads between solar and
other hours, and the figures the report picks from them.

Every result starts from an aggregation over the price extract, so Spark runs
a partial aggregate per task before the shuffle and only per-node, per-month
or per-day rows cross the network.  The later steps (means of means, top-1
picks) work on those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import in_hours, month_label
from ..params import STUDY, ReportParams
from ..sources.tables import Tables
from .extracts import EXTRACT_PRICES_SQL, extract_prices


def _requested_nodes(t: Tables, nodes) -> DataFrame:
    return t.spark.createDataFrame([(n, i) for i, n in enumerate(nodes)], "node string, node_pos int")


def monthly_node_price(t: Tables, p: ReportParams, window: str | None = None) -> DataFrame:
    """Mean of non-null prices per 'yyyy-MM' month and node (both windows by default)."""
    rows = extract_prices(t, p)
    if window is not None:
        rows = rows.where(F.col("window_name") == window)
    return rows.groupBy(month_label("ts").alias("month"), "node").agg(F.avg("price").alias("price"))


def monthly_system_price(t: Tables, p: ReportParams) -> DataFrame:
    """Per study month, the plain mean of the nodes' monthly means."""
    return (
        monthly_node_price(t, p, STUDY)
        .groupBy("month")
        .agg(F.avg("price").alias("price"))
    )


def period_average_price(t: Tables, p: ReportParams) -> DataFrame:
    """One row: mean of the monthly system prices (a mean of means of means)."""
    return monthly_system_price(t, p).agg(F.avg("price").alias("price"))


def peak_price_month(t: Tables, p: ReportParams) -> DataFrame:
    """Study month with the highest system price; ties go to the earliest month."""
    return (
        monthly_system_price(t, p)
        .where(F.col("price").isNotNull())
        .orderBy(F.desc("price"), F.asc("month"))
        .limit(1)
    )


def price_year_over_year(t: Tables, p: ReportParams) -> DataFrame:
    """Each node's study-year monthly mean beside the same month a year earlier.

    Prior-year months are moved one year on (yyyyMM + 100) and full-outer-joined,
    so a month present on either side appears.
    """
    m = monthly_node_price(t, p).withColumn(
        "month_key", F.regexp_replace("month", "-", "").cast("int")
    )
    cur = m.where(F.col("month_key").between(p.year * 100 + 1, p.year * 100 + 12))
    prior = m.where(F.col("month_key").between(p.prior_year * 100 + 1, p.prior_year * 100 + 12))
    cur = cur.select("node", "month_key", "price")
    prior = prior.select(
        "node", (F.col("month_key") + 100).alias("month_key"), F.col("price").alias("price_prior")
    )
    return cur.join(prior, ["node", "month_key"], "full").select(
        "node", F.col("month_key").cast("int").alias("month_key"), "price", "price_prior"
    )


def seasonal_node_price(t: Tables) -> DataFrame:
    """Mean price per calendar month and stored node code, all years pooled."""
    return t.node_prices.groupBy(
        F.month("ts").cast("int").alias("month"), "node"
    ).agg(F.avg("price").alias("price"))


def dominant_year(t: Tables) -> DataFrame:
    """Year with the most price rows (all rows counted); ties to the earliest."""
    return (
        t.node_prices.groupBy(F.year("ts").cast("int").alias("year"))
        .agg(F.count("*").alias("rows"))
        .orderBy(F.desc("rows"), F.asc("year"))
        .limit(1)
    )


def _block_means(rows: DataFrame, keys, hours: tuple[int, int]) -> DataFrame:
    solar = in_hours("ts", *hours)
    return rows.where(F.col("price").isNotNull()).groupBy(*keys).agg(
        F.avg(F.when(solar, F.col("price"))).alias("solar"),
        F.avg(F.when(~solar, F.col("price"))).alias("other"),
    )


def widest_first() -> list[Column]:
    """The order in which spreads are shown: the widest first, a missing one last."""
    return [F.desc_nulls_last("spread_abs"), F.asc("node")]


def solar_spread(t: Tables, p: ReportParams) -> DataFrame:
    """Per node: mean price in solar hours, in other hours, their difference and
    its absolute value over the study window; a block without rows gives null."""
    rows = extract_prices(t, p).where(F.col("window_name") == STUDY)
    return _block_means(rows, ["node"], p.solar_hours).select(
        "node", "solar", "other",
        (F.col("solar") - F.col("other")).alias("spread"),
        F.abs(F.col("solar") - F.col("other")).alias("spread_abs"),
    )


def daily_spread(t: Tables, p: ReportParams) -> DataFrame:
    """Per day and node: solar and other block means (narrower solar hours) and
    their absolute gap."""
    rows = extract_prices(t, p).where(F.col("window_name") == STUDY)
    return _block_means(rows, [F.to_date("ts").alias("date"), "node"], p.daily_solar_hours).select(
        "date", "node", "solar", "other", F.abs(F.col("solar") - F.col("other")).alias("spread")
    )


def widest_spread_node(t: Tables, p: ReportParams) -> DataFrame:
    """Node with the largest absolute spread; ties to the smallest node code."""
    return (
        solar_spread(t, p)
        .where(F.col("spread_abs").isNotNull())
        .orderBy(F.desc("spread_abs"), F.asc("node"))
        .limit(1)
        .select("node", "spread_abs")
    )


def peak_spread_day(t: Tables, p: ReportParams, nodes=None) -> DataFrame:
    """For each requested node, the day of its largest daily spread.

    Null spreads rank last and ties go to the earliest date; the pick is one
    ``min`` over an ordering struct, so it aggregates partially like any sum.
    """
    nodes = list(nodes if nodes is not None else p.nodes)
    order = F.struct(
        F.col("spread").isNull().alias("k0"), (-F.col("spread")).alias("k1"), F.col("date").alias("k2"),
        F.col("spread").alias("spread"),
    )
    best = daily_spread(t, p).where(F.col("node").isin(nodes)).groupBy("node").agg(F.min(order).alias("b"))
    return (
        _requested_nodes(t, nodes)
        .join(best, "node", "left")
        .select("node", F.col("b.k2").alias("date"), F.col("b.spread").alias("spread"))
    )


def node_spread_lookup(t: Tables, p: ReportParams, nodes=None) -> DataFrame:
    """Absolute period spread of named nodes; 0.0 for a node without a spread
    row, null for a node whose spread is null."""
    nodes = list(nodes if nodes is not None else p.nodes)
    spread = solar_spread(t, p).select("node", "spread_abs", F.lit(True).alias("hit"))
    return (
        _requested_nodes(t, nodes)
        .join(spread, "node", "left")
        .select(
            "node",
            F.when(F.col("hit").isNull(), F.lit(0.0)).otherwise(F.col("spread_abs")).alias("spread_abs"),
        )
    )


# DuckDB text of the same results over the stored tables, used to test them.
MONTHLY_NODE_PRICE_SQL = f"""
WITH x AS ({EXTRACT_PRICES_SQL})
SELECT strftime(ts, '%Y-%m') AS month, node, avg(price) AS price FROM x GROUP BY 1, 2
"""

MONTHLY_SYSTEM_PRICE_SQL = f"""
WITH x AS ({EXTRACT_PRICES_SQL}),
m AS (SELECT strftime(ts, '%Y-%m') AS month, node, avg(price) AS price
      FROM x WHERE window_name = 'study' GROUP BY 1, 2)
SELECT month, avg(price) AS price FROM m GROUP BY month
"""

PERIOD_AVERAGE_PRICE_SQL = f"""
WITH s AS ({MONTHLY_SYSTEM_PRICE_SQL})
SELECT avg(price) AS price FROM s
"""

PEAK_PRICE_MONTH_SQL = f"""
WITH s AS ({MONTHLY_SYSTEM_PRICE_SQL})
SELECT month, price FROM s WHERE price IS NOT NULL ORDER BY price DESC, month LIMIT 1
"""

PRICE_YEAR_OVER_YEAR_SQL = f"""
WITH m AS ({MONTHLY_NODE_PRICE_SQL}),
k AS (SELECT node, CAST(replace(month, '-', '') AS INTEGER) AS month_key, price FROM m),
c AS (SELECT node, month_key, price FROM k WHERE month_key BETWEEN {{year}}01 AND {{year}}12),
p AS (SELECT node, month_key + 100 AS month_key, price AS price_prior FROM k
      WHERE month_key BETWEEN {{prior}}01 AND {{prior}}12)
SELECT coalesce(c.node, p.node) AS node, CAST(coalesce(c.month_key, p.month_key) AS INTEGER) AS month_key,
       c.price, p.price_prior
FROM c FULL OUTER JOIN p ON c.node = p.node AND c.month_key = p.month_key
"""

SEASONAL_NODE_PRICE_SQL = """
SELECT CAST(month(ts) AS INTEGER) AS month, node, avg(price) AS price FROM node_prices GROUP BY 1, 2
"""

DOMINANT_YEAR_SQL = """
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS rows FROM node_prices
GROUP BY 1 ORDER BY rows DESC, year LIMIT 1
"""

SOLAR_SPREAD_SQL = f"""
WITH x AS ({EXTRACT_PRICES_SQL}),
b AS (SELECT node,
             avg(CASE WHEN hour(ts) >= {{solar_start}} AND hour(ts) < {{solar_end}} THEN price END) AS solar,
             avg(CASE WHEN NOT (hour(ts) >= {{solar_start}} AND hour(ts) < {{solar_end}}) THEN price END) AS other
      FROM x WHERE window_name = 'study' AND price IS NOT NULL GROUP BY node)
SELECT node, solar, other, solar - other AS spread, abs(solar - other) AS spread_abs FROM b
"""

DAILY_SPREAD_SQL = f"""
WITH x AS ({EXTRACT_PRICES_SQL}),
b AS (SELECT CAST(ts AS DATE) AS date, node,
             avg(CASE WHEN hour(ts) >= {{daily_start}} AND hour(ts) < {{daily_end}} THEN price END) AS solar,
             avg(CASE WHEN NOT (hour(ts) >= {{daily_start}} AND hour(ts) < {{daily_end}}) THEN price END) AS other
      FROM x WHERE window_name = 'study' AND price IS NOT NULL GROUP BY 1, 2)
SELECT date, node, solar, other, abs(solar - other) AS spread FROM b
"""

WIDEST_SPREAD_NODE_SQL = f"""
WITH s AS ({SOLAR_SPREAD_SQL})
SELECT node, spread_abs FROM s WHERE spread_abs IS NOT NULL ORDER BY spread_abs DESC, node LIMIT 1
"""

PEAK_SPREAD_DAY_SQL = f"""
WITH d AS ({DAILY_SPREAD_SQL}),
req AS (SELECT unnest([{{nodes}}]) AS node),
r AS (SELECT node, date, spread,
             row_number() OVER (PARTITION BY node ORDER BY spread DESC NULLS LAST, date) AS rn FROM d)
SELECT req.node, r.date, r.spread FROM req LEFT JOIN r ON r.node = req.node AND r.rn = 1
"""

NODE_SPREAD_LOOKUP_SQL = f"""
WITH s AS ({SOLAR_SPREAD_SQL}),
req AS (SELECT unnest([{{nodes}}]) AS node)
SELECT req.node, CASE WHEN s.node IS NULL THEN 0.0 ELSE s.spread_abs END AS spread_abs
FROM req LEFT JOIN s ON s.node = req.node
"""

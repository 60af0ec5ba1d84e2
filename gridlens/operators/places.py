"""Places: node labels and coordinates, the map table and the region rollup.

The node and commune dimensions are small and bounded (one row per grid node
or administrative area); they are joined after a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_unicode
from ..params import ReportParams
from ..sources.tables import Tables
from .extracts import EXTRACT_PRICES_SQL, extract_prices


def node_labels(t: Tables) -> DataFrame:
    """Display label and zone of every node code found in the prices.

    Codes match exactly; an unknown code, or one without a label, uses the
    code itself as label, and an unknown zone falls back to the label.
    """
    codes = t.node_prices.select("node").distinct()
    nodes = t.grid_nodes.select("node", "label", "zone")
    j = codes.join(nodes, "node", "left")
    label = F.coalesce(F.col("label"), F.col("node"))
    return j.select("node", label.alias("label"), F.coalesce(F.col("zone"), label).alias("zone"))


def node_coordinates(t: Tables, nodes) -> DataFrame:
    """Label and lon/lat of the requested nodes that have all three."""
    return t.grid_nodes.where(
        F.col("node").isin(list(nodes))
        & F.col("label").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    ).select("node", "label", "lon", "lat")


def price_map_table(t: Tables, p: ReportParams) -> DataFrame:
    """Per mapped report node: label, zone, coordinates and the mean price of the
    report month this year and last year, taken from the price extract."""
    pts = node_coordinates(t, p.nodes).join(
        t.grid_nodes.select("node", "zone"), "node"
    )
    rows = extract_prices(t, p).where(F.month("ts") == p.month)
    means = rows.groupBy("node").agg(
        F.avg(F.when(F.year("ts") == p.year, F.col("price"))).alias("price"),
        F.avg(F.when(F.year("ts") == p.prior_year, F.col("price"))).alias("price_prior"),
    )
    return pts.join(means, "node", "left").select(
        "node", "label", "zone", "lon", "lat", "price", "price_prior"
    )


def region_rollup(t: Tables, exclude_areas=(), keep_regions=None) -> DataFrame:
    """Roll communes up to regions after excluding some communes.

    Codes are text holding integers, compared as integers.  Per kept region:
    the number of remaining communes, the non-null name of the commune with
    the smallest area code, and the bounding box of all of them.
    """
    c = t.communes.select(
        F.col("area_code").try_cast("string").alias("raw_area"),
        strip_unicode("area_code").try_cast("int").alias("area"),
        strip_unicode("region_code").try_cast("int").alias("region_code"),
        "name", "xmin", "ymin", "xmax", "ymax",
    )
    if exclude_areas:
        c = c.where(~F.col("area").isin([int(a) for a in exclude_areas]) | F.col("area").isNull())
    if keep_regions is not None:
        c = c.where(F.col("region_code").isin([int(r) for r in keep_regions]))
    return c.where(F.col("region_code").isNotNull()).groupBy("region_code").agg(
        F.count("*").alias("communes"),
        F.min_by("name", F.when(F.col("name").isNotNull(), F.col("area"))).alias("name"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
    )


# DuckDB text of the same results over the stored tables, used to test them.
NODE_LABELS_SQL = """
WITH c AS (SELECT DISTINCT node FROM node_prices)
SELECT c.node, coalesce(g.label, c.node) AS label, coalesce(g.zone, g.label, c.node) AS zone
FROM c LEFT JOIN grid_nodes g ON g.node = c.node
"""

NODE_COORDINATES_SQL = """
SELECT node, label, lon, lat FROM grid_nodes
WHERE node IN ({nodes}) AND label IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
"""

PRICE_MAP_TABLE_SQL = f"""
WITH x AS ({EXTRACT_PRICES_SQL}),
m AS (SELECT node, avg(CASE WHEN year(ts) = {{year}} THEN price END) AS price,
             avg(CASE WHEN year(ts) = {{prior}} THEN price END) AS price_prior
      FROM x WHERE month(ts) = {{month}} GROUP BY node)
SELECT g.node, g.label, g.zone, g.lon, g.lat, m.price, m.price_prior
FROM grid_nodes g LEFT JOIN m ON m.node = g.node
WHERE g.node IN ({{nodes}}) AND g.label IS NOT NULL AND g.lon IS NOT NULL AND g.lat IS NOT NULL
"""

REGION_ROLLUP_SQL = """
WITH c AS (SELECT TRY_CAST(trim(area_code) AS INTEGER) AS area, TRY_CAST(trim(region_code) AS INTEGER) AS region_code,
                  name, xmin, ymin, xmax, ymax FROM communes)
SELECT region_code, count(*) AS communes,
       arg_min(name, area) FILTER (WHERE name IS NOT NULL AND area IS NOT NULL) AS name,
       min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
FROM c WHERE region_code IS NOT NULL GROUP BY region_code
"""

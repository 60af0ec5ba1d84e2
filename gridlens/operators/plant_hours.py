"""Every plant's generation and curtailment side by side, hour by hour, and what follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import clock_hour, month_label
from ..functions.lookups import TECH_ALIASES, lookup
from ..functions.text import strip_unicode
from ..params import ReportParams
from ..sources.tables import Tables
from ..sources.versions import write_version
from .revisions import CURRENT_CURTAILMENT_SQL, known, restated_curtailment

#: An hour with less curtailed energy than this (MWh) has none.
LEAST_CURTAILED = 0.000001


def _total(value) -> F.Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def _by_hour(rows: DataFrame, t: Tables) -> DataFrame:
    """Rows with the clock hour of their slot, dealt by plant and hour.

    Both facts are dealt alike, so that summing them and joining their sums
    moves no row again.  The calendar goes to the rows: it has 35,040 quarter-hours
    a year, however many plants there are.
    """
    slots = t.hour_slots.select("slot_id", clock_hour("ts").alias("ts"))
    return rows.join(F.broadcast(slots), "slot_id").repartition("plant_id", "ts")


def _once(rows: DataFrame, *columns: str) -> DataFrame:
    """One row of those alike in plant, hour and `columns`; one sort takes less memory than the two hash tables of `distinct`."""
    alike = Window.partitionBy("plant_id", "ts", *columns).orderBy("slot_id")
    return rows.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") == 1)


def generated_hours(t: Tables) -> DataFrame:
    """(plant_id, ts, injected, withdrawn) of every plant and hour with generation rows.

    Rows alike in all but their id were sent again and count once; ids of 0 or
    below are adjustments and don't count.
    """
    rows = t.generation.where(F.col("generation_id") > 0).select("plant_id", "slot_id", "energy", "subtech")
    energy = known("energy")
    return _once(_by_hour(rows, t), "slot_id", "energy", "subtech").groupBy("plant_id", "ts").agg(
        _total(F.when(energy > 0, energy)).alias("injected"), _total(F.when(energy < 0, energy)).alias("withdrawn")
    )


def curtailed_hours(t: Tables) -> DataFrame:
    """(plant_id, ts, curtailed) of every plant and hour with curtailment rows that no revision replaced.

    Rows alike in every column count once.
    """
    rows = restated_curtailment(t, _by_hour(t.curtailment, t)).where(~F.col("superseded"))
    once = _once(rows, "slot_id", "version_id", "tech", "curtailed")
    return once.groupBy("plant_id", "ts").agg(_total(known("curtailed")).alias("curtailed"))


def plant_hours(t: Tables) -> DataFrame:
    """(plant_id, ts, injected, withdrawn, curtailed) of every plant and hour with rows on either side.

    Four quarter-hours of curtailment meet one hour of generation.  Neither
    side is repeated for the rows of the other, and an hour known to one side
    only has 0 on the other.
    """
    both = generated_hours(t).join(curtailed_hours(t), ["plant_id", "ts"], "full")
    return both.select("plant_id", "ts", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("injected", "withdrawn", "curtailed")])


def store_plant_hours(t: Tables, base: str) -> DataFrame:
    """`plant_hours`, stored as the newest version of the dataset at `base`, split by year and month."""
    rows = plant_hours(t).withColumns({"year": F.year("ts"), "month": F.month("ts")})
    # Gather each month in files of good size instead of a small one from every task.
    path = write_version(rows.hint("rebalance", F.col("year"), F.col("month")), base, ["year", "month"])
    return t.spark.read.schema(rows.schema).parquet(path).drop("year", "month")


def hour_prices(t: Tables, nodes: tuple[str, ...]) -> DataFrame:
    """(ts, price): the mean over the nodes of each node's mean price in a clock hour."""
    rows = t.node_prices.where(F.col("node").isin(*nodes)).select("node", clock_hour("ts").alias("ts"), known("price").alias("price"))
    means = rows.where(F.col("price").isNotNull()).groupBy("ts", "node").agg(F.avg("price").alias("price"))
    return means.groupBy("ts").agg(F.avg("price").alias("price"))


def market_value(t: Tables, p: ReportParams) -> DataFrame:
    """What each technology's energy was worth per month, at the mean price of the report's nodes.

    `captured_price` weighs the hours by the energy injected, `average_price`
    counts them alike; a technology that produces when prices are low captures
    less than the average.  `lost_value` is what the curtailed energy would
    have earned.  Energy in hours without a price is in `unpriced` only.
    """
    prices = hour_prices(t, p.nodes)
    tech = F.coalesce(lookup(strip_unicode("tech"), TECH_ALIASES), F.lit("Sin clasificar"))
    plants = t.plants.select("plant_id", tech.alias("tech"))
    # One price an hour, however many nodes and plants there are.
    rows = plant_hours(t).join(plants, "plant_id").join(F.broadcast(prices), "ts", "left")
    priced = F.col("price").isNotNull()
    sums = rows.groupBy(month_label("ts").alias("month"), "tech").agg(
        *[_total(F.when(priced, F.col(c))).alias(c) for c in ("injected", "withdrawn", "curtailed")],
        _total((F.col("injected") + F.col("withdrawn")) * F.col("price")).alias("value"),
        _total(F.col("curtailed") * F.col("price")).alias("lost_value"),
        F.sum(F.col("injected") * F.col("price")).alias("earned"),
        _total(F.when(~priced, F.col("injected"))).alias("unpriced"),
    )
    means = prices.groupBy(month_label("ts").alias("month")).agg(F.avg("price").alias("average_price"))
    return sums.join(means, "month", "left").select(
        "month", "tech", "injected", "withdrawn", "curtailed", "value", "lost_value",
        F.when(F.col("injected") != 0, F.col("earned") / F.col("injected")).alias("captured_price"),
        "average_price", "unpriced",
    )


def curtailment_storage(t: Tables, power: float = 50.0, capacity: float = 200.0) -> DataFrame:
    """How much of each plant's curtailed energy a battery on site could have kept for later hours.

    The battery takes in at most `power` MWh an hour while energy is curtailed
    and gives out as much in every other hour; it holds `capacity` MWh, loses
    nothing and is empty at first.  A plant's hours are followed in order in
    one task, which holds one entry for each hour of the calendar at most,
    however many rows the plant has.
    """
    hour = F.unix_date(F.to_date("ts")).cast("long") * 24 + F.hour("ts")
    hours = curtailed_hours(t).where(F.col("curtailed") >= LEAST_CURTAILED).select("plant_id", "curtailed", hour.alias("hour"))

    def follow(battery, now):
        idle = F.greatest(now["hour"] - battery["hour"] - 1, F.lit(0)).cast("double")
        content = F.greatest(battery["content"] - idle * F.lit(float(power)), F.lit(0.0))
        taken = F.least(now["curtailed"], F.lit(float(power)), F.lit(float(capacity)) - content)
        return F.struct(now["hour"].alias("hour"), (content + taken).alias("content"), (battery["stored"] + taken).alias("stored"))

    empty = F.struct(F.lit(0).cast("long").alias("hour"), F.lit(0.0).alias("content"), F.lit(0.0).alias("stored"))
    plants = hours.groupBy("plant_id").agg(
        F.sum("curtailed").alias("curtailed"), F.array_sort(F.collect_list(F.struct("hour", "curtailed"))).alias("hours")
    ).select("plant_id", "curtailed", F.aggregate("hours", empty, follow)["stored"].alias("stored"))
    return plants.withColumns({
        "share": F.col("stored") / F.col("curtailed") * 100, "cycles": F.col("stored") / F.lit(float(capacity)),
    })


# DuckDB text of the same results over the stored tables, used to test them.
PLANT_HOURS_SQL = f"""
WITH current AS ({CURRENT_CURTAILMENT_SQL}),
g AS (SELECT DISTINCT plant_id, slot_id, energy, subtech FROM generation WHERE generation_id > 0),
c AS (SELECT DISTINCT * FROM current),
b AS (SELECT plant_id, slot_id, energy, NULL AS curtailed FROM g
      UNION ALL SELECT plant_id, slot_id, NULL, curtailed FROM c)
SELECT plant_id, date_trunc('hour', ts) AS ts,
       coalesce(sum(energy) FILTER (WHERE energy > 0 AND NOT isnan(energy)), 0.0) AS injected,
       coalesce(sum(energy) FILTER (WHERE energy < 0), 0.0) AS withdrawn,
       coalesce(sum(curtailed) FILTER (WHERE NOT isnan(curtailed)), 0.0) AS curtailed
FROM b JOIN hour_slots USING (slot_id) GROUP BY 1, 2
"""

MARKET_VALUE_SQL = f"""
WITH h AS ({PLANT_HOURS_SQL}),
n AS (SELECT date_trunc('hour', ts) AS ts, node, avg(price) AS price FROM node_prices
      WHERE node IN ({{nodes}}) AND price IS NOT NULL AND NOT isnan(price) GROUP BY 1, 2),
q AS (SELECT ts, avg(price) AS price FROM n GROUP BY 1),
a AS (SELECT strftime(ts, '%Y-%m') AS month, avg(price) AS average_price FROM q GROUP BY 1),
k AS (SELECT unnest({list(TECH_ALIASES)}) AS raw, unnest({list(TECH_ALIASES.values())}) AS name),
p AS (SELECT plant_id, coalesce(name, trim(tech), 'Sin clasificar') AS tech FROM plants LEFT JOIN k ON raw = trim(tech)),
s AS (SELECT strftime(ts, '%Y-%m') AS month, tech,
        coalesce(sum(injected) FILTER (WHERE price IS NOT NULL), 0.0) AS injected,
        coalesce(sum(withdrawn) FILTER (WHERE price IS NOT NULL), 0.0) AS withdrawn,
        coalesce(sum(curtailed) FILTER (WHERE price IS NOT NULL), 0.0) AS curtailed,
        coalesce(sum((injected + withdrawn) * price), 0.0) AS value,
        coalesce(sum(curtailed * price), 0.0) AS lost_value,
        sum(injected * price) AS earned,
        coalesce(sum(injected) FILTER (WHERE price IS NULL), 0.0) AS unpriced
      FROM h JOIN p USING (plant_id) LEFT JOIN q USING (ts) GROUP BY 1, 2)
SELECT month, tech, injected, withdrawn, curtailed, value, lost_value,
       CASE WHEN injected <> 0 THEN earned / injected END AS captured_price, average_price, unpriced
FROM s LEFT JOIN a USING (month)
"""

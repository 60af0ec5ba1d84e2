"""Energy balance: injected against curtailed energy, and battery injection.

The balance matches generation rows with curtailment rows of the same plant
and slot.  A plain left join would repeat a generation row once per matching
curtailment row; instead curtailment is first summed per (plant, slot) with
its row count, so the join has at most one partner per generation row and the
repetition is applied arithmetically (``energy * copies``).  The result is the
same as the row-level join, without emitting any pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import month_label, quarter_label
from ..functions.text import strip_unicode
from ..params import ReportParams
from ..sources.tables import Tables
from .curtailment import quarter_comparison
from .extracts import (
    DROP_ZERO_CURTAILMENT_SQL,
    EXTRACT_GENERATION_SQL,
    curtailment_month_slice,
    drop_zero_curtailment,
    extract_generation,
    generation_month_slice,
)
from .revisions import known


def energy_balance(t: Tables, p: ReportParams, preaggregate: bool = False) -> DataFrame:
    """Injected and curtailed energy per month for the report month and the same
    month a year earlier, with the curtailed share in percent.

    ``preaggregate=False`` counts a generation row once per matching curtailment
    row, as a row-level left join does; ``True`` counts it once.  Curtailment
    without a generation row is not counted, and generation of technology
    exactly 'Bess' is left out.
    """
    gen = generation_month_slice(t, p).select("plant_id", "slot_id", "ts", "energy", "tech")
    cur = (
        curtailment_month_slice(t, p)
        .groupBy("plant_id", "slot_id")
        .agg(F.count("*").alias("copies"), F.sum("curtailed").alias("curtailed"))
    )
    j = gen.join(cur, ["plant_id", "slot_id"], "left").where(~F.col("tech").eqNullSafe("Bess"))
    injected = F.col("energy") if preaggregate else F.col("energy") * F.coalesce("copies", F.lit(1))
    sums = j.groupBy(month_label("ts").alias("month")).agg(
        F.coalesce(F.sum(injected), F.lit(0.0)).alias("injected"),
        F.coalesce(F.sum("curtailed"), F.lit(0.0)).alias("curtailed"),
    )
    total = F.col("injected") + F.col("curtailed")
    return sums.withColumn(
        "share", F.when(total > 0, F.col("curtailed") / total * 100).otherwise(F.lit(0.0))
    )


def curtailment_share_by_quarter(t: Tables, p: ReportParams) -> DataFrame:
    """Injected and curtailed energy and the curtailed share per calendar quarter of both windows.

    Rows are matched and counted as in :func:`energy_balance`.  The quarter of
    the report month holds the months up to it.  Null and NaN are skipped.
    """
    gen = extract_generation(t, p).select("plant_id", "slot_id", "ts", "energy", "tech")
    cur = drop_zero_curtailment(t, p).groupBy("plant_id", "slot_id").agg(
        F.count("*").alias("copies"), F.sum(known("curtailed")).alias("curtailed")
    )
    j = gen.where(~F.col("tech").eqNullSafe("Bess")).join(cur, ["plant_id", "slot_id"], "left")
    sums = j.groupBy(F.year("ts").cast("int").alias("year"), quarter_label(F.month("ts")).alias("quarter")).agg(
        F.coalesce(F.sum(known("energy") * F.coalesce("copies", F.lit(1))), F.lit(0.0)).alias("injected"),
        F.coalesce(F.sum("curtailed"), F.lit(0.0)).alias("curtailed"),
    )
    total = F.col("injected") + F.col("curtailed")
    return sums.withColumn("share", F.when(total > 0, F.col("curtailed") / total * 100).otherwise(F.lit(0.0)))


def storage_injection_rows(gen: DataFrame) -> DataFrame:
    """Battery rows that inject: technology 'bess' in any case once stripped,
    subtype containing 'inye' in any case."""
    return gen.where(
        (F.lower(strip_unicode("tech")) == "bess") & F.lower(F.col("subtech")).contains("inye")
    )


def quarterly_storage_injection(t: Tables, p: ReportParams) -> DataFrame:
    """Battery injection of both windows summed by year and quarter of the timestamp."""
    return storage_injection_rows(extract_generation(t, p)).groupBy(
        F.year("ts").cast("int").alias("year"), quarter_label(F.month("ts")).alias("quarter")
    ).agg(F.coalesce(F.sum("energy"), F.lit(0.0)).alias("energy"))


def quarter_comparison_storage(t: Tables, p: ReportParams) -> DataFrame:
    return quarter_comparison(t.spark, quarterly_storage_injection(t, p), "energy", p)


# DuckDB text of the same results over the stored tables, used to test them.
_BALANCE_SQL = f"""
WITH g AS (SELECT * FROM ({EXTRACT_GENERATION_SQL}) WHERE month = {{month}}),
c AS (SELECT plant_id, slot_id, curtailed FROM ({DROP_ZERO_CURTAILMENT_SQL})),
j AS (SELECT g.ts, g.energy, c.curtailed FROM g LEFT JOIN {{curtail}} c
      ON c.plant_id = g.plant_id AND c.slot_id = g.slot_id
      WHERE g.tech IS DISTINCT FROM 'Bess'),
s AS (SELECT strftime(ts, '%Y-%m') AS month, coalesce(sum(energy), 0.0) AS injected,
             coalesce(sum(curtailed), 0.0) AS curtailed FROM j GROUP BY 1)
SELECT month, injected, curtailed,
       CASE WHEN injected + curtailed > 0 THEN curtailed / (injected + curtailed) * 100 ELSE 0.0 END AS share
FROM s
"""

ENERGY_BALANCE_SQL = _BALANCE_SQL.replace("{curtail}", "c")
ENERGY_BALANCE_PREAGGREGATED_SQL = _BALANCE_SQL.replace(
    "{curtail}", "(SELECT plant_id, slot_id, sum(curtailed) AS curtailed FROM c GROUP BY 1, 2)"
)

CURTAILMENT_SHARE_BY_QUARTER_SQL = f"""
WITH j AS (SELECT g.ts, g.energy, c.curtailed
      FROM ({EXTRACT_GENERATION_SQL}) g LEFT JOIN ({DROP_ZERO_CURTAILMENT_SQL}) c
      ON c.plant_id = g.plant_id AND c.slot_id = g.slot_id
      WHERE g.tech IS DISTINCT FROM 'Bess'),
s AS (SELECT CAST(year(ts) AS INTEGER) AS year, 'Q' || CAST(quarter(ts) AS VARCHAR) AS quarter,
             coalesce(sum(energy) FILTER (WHERE NOT isnan(energy)), 0.0) AS injected,
             coalesce(sum(curtailed) FILTER (WHERE NOT isnan(curtailed)), 0.0) AS curtailed FROM j GROUP BY 1, 2)
SELECT year, quarter, injected, curtailed,
       CASE WHEN injected + curtailed > 0 THEN curtailed / (injected + curtailed) * 100 ELSE 0.0 END AS share
FROM s
"""

QUARTERLY_STORAGE_INJECTION_SQL = f"""
SELECT CAST(year(ts) AS INTEGER) AS year, 'Q' || CAST(quarter(ts) AS VARCHAR) AS quarter,
       coalesce(sum(energy), 0.0) AS energy
FROM ({EXTRACT_GENERATION_SQL})
WHERE lower(trim(tech)) = 'bess' AND lower(subtech) LIKE '%inye%'
GROUP BY 1, 2
"""

QUARTER_COMPARISON_STORAGE_SQL = f"""
WITH q AS ({QUARTERLY_STORAGE_INJECTION_SQL}),
k AS (SELECT CAST(range AS INTEGER) AS quarter FROM range(1, 5))
SELECT k.quarter, p.energy AS prior,
       CASE WHEN (k.quarter - 1) * 3 >= {{month}} THEN NULL ELSE c.energy END AS current,
       CASE WHEN k.quarter * 3 < {{month}} THEN 'closed'
            WHEN (k.quarter - 1) * 3 >= {{month}} THEN 'future' ELSE 'partial' END AS status
FROM k
LEFT JOIN q p ON p.year = {{prior}} AND p.quarter = 'Q' || CAST(k.quarter AS VARCHAR)
LEFT JOIN q c ON c.year = {{year}} AND c.quarter = 'Q' || CAST(k.quarter AS VARCHAR)
"""

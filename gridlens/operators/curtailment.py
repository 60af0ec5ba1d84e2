"""Curtailment results: totals, rankings, monthly and quarterly sums and the
per-period distribution of individual curtailment values.

All of them read the *clean rows*: the curtailment extract without exact
zeros and with tidied labels.  Sums treat an all-null group as 0, and rows
with a null group key are left out, as the report's tables do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import quarter_label
from ..functions.text import headline_name, title_case
from ..params import STUDY, ReportParams
from ..sources.tables import Tables
from .extracts import DROP_ZERO_CURTAILMENT_SQL, drop_zero_curtailment
from .quantiles import exact_quantiles


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def clean_study(t: Tables, p: ReportParams) -> DataFrame:
    return drop_zero_curtailment(t, p).where(F.col("window_name") == STUDY)


def plant_curtailment(t: Tables, p: ReportParams) -> DataFrame:
    """Total per (plant name, technology) over the study window, names compared
    as exact text; rows without technology are left out."""
    return (
        clean_study(t, p)
        .where(F.col("tech").isNotNull())
        .groupBy("plant_name", "tech")
        .agg(_sum0("curtailed").alias("curtailed"))
    )


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    """First ``n`` rows of ``df`` by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k; the rank is then
    numbered over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_curtailed_plants(t: Tables, p: ReportParams, n: int | None = None) -> DataFrame:
    """The N most curtailed plants of the study window, title-cased for display."""
    n = p.top_n if n is None else n
    order = [F.desc("curtailed"), F.asc("plant_name"), F.asc("tech")]
    return _ranked(plant_curtailment(t, p), order, n).select(
        "rank", title_case("plant_name").alias("plant_name"), "tech", "curtailed"
    )


def top_plant_periods(t: Tables, p: ReportParams, n: int | None = None) -> DataFrame:
    """The N largest (period, plant, technology) totals ranked over all periods."""
    n = p.top_n if n is None else n
    totals = (
        clean_study(t, p)
        .where(F.col("tech").isNotNull() & F.col("period").isNotNull())
        .groupBy("period", "plant_name", "tech")
        .agg(_sum0("curtailed").alias("curtailed"))
    )
    order = [F.desc("curtailed"), F.asc("period"), F.asc("plant_name"), F.asc("tech")]
    return _ranked(totals, order, n).select(
        "rank", "period", title_case("plant_name").alias("plant_name"), "tech", "curtailed"
    )


def top_plant_kpi(t: Tables, p: ReportParams) -> DataFrame:
    """Most curtailed plant with its headline name (park prefixes removed,
    stripped, title-cased) and its total."""
    order = [F.desc("curtailed"), F.asc("plant_name"), F.asc("tech")]
    return (
        plant_curtailment(t, p)
        .orderBy(*order)
        .limit(1)
        .select(headline_name("plant_name").alias("name"), "curtailed")
    )


def total_curtailment(t: Tables, p: ReportParams) -> DataFrame:
    """One row: curtailed energy of the study window, every version counted."""
    return clean_study(t, p).agg(_sum0("curtailed").alias("curtailed"))


def _period_label() -> F.Column:
    return F.coalesce(F.date_format("period", "yyyy-MM"), F.lit("nan"))


def monthly_curtailment(t: Tables, p: ReportParams) -> DataFrame:
    """Total per version period ('nan' for a missing period) with the label's
    zero-based position in ascending order."""
    sums = clean_study(t, p).groupBy(_period_label().alias("period")).agg(_sum0("curtailed").alias("curtailed"))
    w = Window.orderBy("period")
    return sums.select("period", (F.row_number().over(w) - 1).cast("int").alias("position"), "curtailed")


def curtailment_distribution(t: Tables, p: ReportParams) -> DataFrame:
    """Box-plot statistics of individual non-zero values per version period.

    Quartiles interpolate linearly between order statistics; whiskers are the
    most extreme values inside the 1.5 IQR fences (never inside the box) and
    values beyond them count as outliers.  Rows are first collapsed to
    (period, value, copies), which Spark pre-aggregates in every task; the
    quartiles come from order statistics found without gathering a period in
    one task, so one period holding most rows still spreads over the cluster.
    """
    vals = (
        clean_study(t, p)
        .where(F.col("curtailed").isNotNull())
        .select(_period_label().alias("period"), F.col("curtailed").alias("v"))
    )
    freq = vals.groupBy("period", "v").agg(F.count("*").alias("n"))
    quart = exact_quantiles(freq, "period", "v", "n", {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    fenced = freq.join(F.broadcast(quart), "period").withColumns(
        {"lo": F.col("q1") - 1.5 * F.col("iqr"), "hi": F.col("q3") + 1.5 * F.col("iqr")}
    )
    inside = (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    stats = fenced.groupBy("period", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("wl"),
        F.max(F.when(inside, F.col("v"))).alias("wh"),
        F.sum(F.when(~inside, F.col("n")).otherwise(0)).alias("outliers"),
        F.sum("n").alias("values"),
        F.sum(F.col("v") * F.col("n")).alias("total"),
    )
    return stats.select(
        "period", "q1", "median", "q3",
        F.least(F.col("wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("wh"), F.col("q3")).alias("whisker_high"),
        F.col("outliers").cast("bigint").alias("outliers"),
        F.col("values").cast("bigint").alias("values"),
        "total",
    )


def quarterly_curtailment(t: Tables, p: ReportParams) -> DataFrame:
    """Clean curtailment of both windows summed by calendar year and quarter."""
    return drop_zero_curtailment(t, p).groupBy(
        F.col("year").cast("int").alias("year"), quarter_label("month").alias("quarter")
    ).agg(_sum0("curtailed").alias("curtailed"))


def quarter_comparison(spark, quarterly: DataFrame, value: str, p: ReportParams) -> DataFrame:
    """Four quarters, prior year against the report year.

    A quarter is 'closed' when it ends before the report month, 'future' when
    it starts at or after it, else 'partial' (the report's own quarter, even in
    its last month).  Future quarters carry no current value.
    """
    q = quarterly.withColumn("quarter", F.substring("quarter", 2, 1).cast("int"))
    prior = q.where(F.col("year") == p.prior_year).select("quarter", F.col(value).alias("prior"))
    cur = q.where(F.col("year") == p.year).select("quarter", F.col(value).alias("cur"))
    status = (
        F.when(F.col("quarter") * 3 < p.month, F.lit("closed"))
        .when((F.col("quarter") - 1) * 3 >= p.month, F.lit("future"))
        .otherwise(F.lit("partial"))
    )
    return (
        spark.range(1, 5).select(F.col("id").cast("int").alias("quarter"))
        .join(prior, "quarter", "left")
        .join(cur, "quarter", "left")
        .withColumn("status", status)
        .select(
            "quarter", "prior",
            F.when(F.col("status") == "future", F.lit(None).cast("double")).otherwise(F.col("cur")).alias("current"),
            "status",
        )
    )


def quarter_comparison_curtailment(t: Tables, p: ReportParams) -> DataFrame:
    return quarter_comparison(t.spark, quarterly_curtailment(t, p), "curtailed", p)


# DuckDB text of the same results over the stored tables, used to test them.
_CLEAN_STUDY = f"SELECT * FROM ({DROP_ZERO_CURTAILMENT_SQL}) WHERE window_name = 'study'"

PLANT_CURTAILMENT_SQL = f"""
SELECT plant_name, tech, coalesce(sum(curtailed), 0.0) AS curtailed
FROM ({_CLEAN_STUDY}) WHERE tech IS NOT NULL GROUP BY plant_name, tech
"""

TOTAL_CURTAILMENT_SQL = f"""
SELECT coalesce(sum(curtailed), 0.0) AS curtailed FROM ({_CLEAN_STUDY})
"""

MONTHLY_CURTAILMENT_SQL = f"""
WITH s AS (SELECT coalesce(strftime(period, '%Y-%m'), 'nan') AS period, coalesce(sum(curtailed), 0.0) AS curtailed
           FROM ({_CLEAN_STUDY}) GROUP BY 1)
SELECT period, CAST(row_number() OVER (ORDER BY period) - 1 AS INTEGER) AS position, curtailed FROM s
"""

CURTAILMENT_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT coalesce(strftime(period, '%Y-%m'), 'nan') AS period, curtailed AS v
           FROM ({_CLEAN_STUDY}) WHERE curtailed IS NOT NULL),
q AS (SELECT period, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY period),
f AS (SELECT v.period, v.v, q.q1, q.median, q.q3,
             q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi
      FROM v JOIN q USING (period))
SELECT period, q1, median, q3,
       least(min(CASE WHEN v >= lo AND v <= hi THEN v END), q1) AS whisker_low,
       greatest(max(CASE WHEN v >= lo AND v <= hi THEN v END), q3) AS whisker_high,
       CAST(count(*) FILTER (WHERE v < lo OR v > hi) AS BIGINT) AS outliers,
       CAST(count(*) AS BIGINT) AS "values", sum(v) AS total
FROM f GROUP BY period, q1, median, q3
"""

QUARTERLY_CURTAILMENT_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, 'Q' || CAST((month - 1) // 3 + 1 AS VARCHAR) AS quarter,
       coalesce(sum(curtailed), 0.0) AS curtailed
FROM ({DROP_ZERO_CURTAILMENT_SQL}) GROUP BY 1, 2
"""

QUARTER_COMPARISON_CURTAILMENT_SQL = f"""
WITH q AS ({QUARTERLY_CURTAILMENT_SQL}),
k AS (SELECT CAST(range AS INTEGER) AS quarter FROM range(1, 5))
SELECT k.quarter, p.curtailed AS prior,
       CASE WHEN (k.quarter - 1) * 3 >= {{month}} THEN NULL ELSE c.curtailed END AS current,
       CASE WHEN k.quarter * 3 < {{month}} THEN 'closed'
            WHEN (k.quarter - 1) * 3 >= {{month}} THEN 'future' ELSE 'partial' END AS status
FROM k
LEFT JOIN q p ON p.year = {{prior}} AND p.quarter = 'Q' || CAST(k.quarter AS VARCHAR)
LEFT JOIN q c ON c.year = {{year}} AND c.quarter = 'Q' || CAST(k.quarter AS VARCHAR)
"""

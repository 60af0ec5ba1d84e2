"""The data behind the report's figures, as points that any plotting tool can draw."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import MONTH_ABBREVIATIONS, spanish_month
from ..operators import balance as B
from ..operators import curtailment as C
from ..operators import places as PL
from ..operators import prices as P
from ..operators import typical_day as T
from ..params import ReportParams
from ..sources.tables import Tables

#: The drawn columns of the box-plot statistics.
BOX_SERIES = ("q1", "median", "q3", "whisker_low", "whisker_high", "total")


def place_on_axis(*order: Column | str) -> Column:
    """Zero-based position of each row's axis point; rows that are equal in ``order`` share one.

    The results behind the figures are small: months, quarters, hours or the report's nodes.
    """
    return (F.dense_rank().over(Window.orderBy(*order)) - 1).cast("int")


def chart_points(result: DataFrame, figure: str, label: Column, series: dict[str, Column | str], note: Column | None = None) -> DataFrame:
    """A point for each row of ``result`` (with position) and series that has a value.

    ``series`` maps the result's value columns to the series' names.
    """
    note = F.lit(None).cast("string") if note is None else note
    points = F.array(*[
        F.struct((F.lit(name) if isinstance(name, str) else name).alias("series"), F.col(value).cast("double").alias("value"))
        for value, name in series.items()
    ])
    rows = result.select("position", label.alias("label"), note.alias("note"), F.inline(points)).where("value is not null")
    return rows.select(F.lit(figure).alias("figure"), "series", "position", "label", "value", "note")


def quarter_points(comparison: DataFrame, figure: str, p: ReportParams) -> DataFrame:
    """Quarters of both years; the report year's running quarter has a note that says up to which month it counts."""
    rows = comparison.withColumn("position", F.col("quarter") - 1)
    label = F.concat("quarter", F.lit("T"))
    note = f"* Valor acumulado a {MONTH_ABBREVIATIONS[p.month - 1].lower()} {p.year}"
    return chart_points(rows, figure, label, {"prior": str(p.prior_year)}).union(
        chart_points(rows, figure, label, {"current": str(p.year)}, F.when(F.col("status") == "partial", note)))


def typical_day_points(profile: DataFrame) -> DataFrame:
    """Both typical days' energy by hour and category; a day with a single hour or no energy in all isn't drawn."""
    day = Window.partitionBy("which")
    rows = profile.withColumn("position", (F.dense_rank().over(day.orderBy("hour_decimal")) - 1).cast("int"))
    drawn = (F.max("position").over(day) > 0) & (F.abs(F.sum("energy").over(day)) > 1e-8)
    rows = rows.withColumn("drawn", drawn).where("drawn")
    label = F.format_string("%02d:00", F.floor("hour_decimal").cast("int"))
    return reduce(DataFrame.union, [
        chart_points(rows.where(F.col("which") == which), f"typical_{which}", label, {"energy": F.col("category")})
        for which in ("report", "baseline")
    ])


def points_by_figure(t: Tables, p: ReportParams) -> list[DataFrame]:
    """The rows of :func:`report_chart_data`, one frame for each result that is drawn."""
    months = P.price_year_over_year(t, p).where("price is not null or price_prior is not null")
    months = months.withColumn("position", place_on_axis("month_key"))
    years = {"price": F.concat("node", F.lit(f" {p.year}")), "price_prior": F.concat("node", F.lit(f" {p.prior_year}"))}
    spread = P.solar_spread(t, p).withColumn("position", place_on_axis(*P.widest_first()))
    balance = B.energy_balance(t, p).withColumn("position", place_on_axis("month"))
    boxes = C.curtailment_distribution(t, p).withColumn("position", place_on_axis("period"))
    top = C.top_curtailed_plants(t, p).withColumn("position", F.col("rank") - 1)
    return [
        chart_points(months, "prices", spanish_month(F.col("month_key") % 100), years),
        chart_points(spread.join(PL.node_labels(t), "node"), "spread", F.col("zone"), {"solar": "solar", "other": "other"}),
        chart_points(balance, "balance", F.col("month"), {"injected": "injected", "curtailed": "curtailed"}),
        chart_points(boxes, "distribution", F.col("period"), {c: c for c in BOX_SERIES}),
        quarter_points(B.quarter_comparison_storage(t, p), "storage", p),
        quarter_points(C.quarter_comparison_curtailment(t, p), "curtailment", p),
        typical_day_points(T.technology_profile(t, p)),
        chart_points(top, "top", F.replace("plant_name", F.lit("Pfv"), F.lit("")), {"curtailed": "curtailed"}),
    ]


def report_chart_data(t: Tables, p: ReportParams) -> DataFrame:
    """(figure, series, position, label, value, note) of every figure of the report.

    position counts the points of a figure's axis from 0.  A point without a
    value gives no row but keeps its position, so gaps stay visible.
    """
    return reduce(DataFrame.union, points_by_figure(t, p))


def store_chart_data(t: Tables, p: ReportParams, path: str) -> DataFrame:
    """The rows of :func:`report_chart_data`, written to ``path``.

    The figures are computed one after the other, so that the driver never
    holds the plans and broadcast tables of all of them at once.
    """
    points = points_by_figure(t, p)
    for figure in points:
        figure.write.mode("append").parquet(path)
    return t.spark.read.schema(points[0].schema).parquet(path)

"""The monthly report: headline values, their display text, text templates and
every result table, computed from one shared set of stored window extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_key, quarter_short, spanish_month
from ..functions.formats import MISSING, format_decimal, format_integer
from ..functions.text import clean_name, extract_name, headline_name, title_case
from ..operators import balance as B
from ..operators import curtailment as C
from ..operators import extracts as E
from ..operators import places as PL
from ..operators import prices as P
from ..operators import quality as Q
from ..operators import typical_day as T
from ..params import STUDY, ReportParams
from ..sources.snapshots import export_results
from ..sources.tables import Tables
from .charts import report_chart_data

# Headline value -> Spark type, in report order.
KPI_VALUE_TYPES = [
    ("total_curtailed", "double"), ("top_plant", "string"), ("top_plant_curtailed", "double"),
    ("avg_price", "double"), ("peak_month", "string"), ("peak_price", "double"),
    ("spread_a", "double"), ("spread_b", "double"), ("peak_day_a", "date"), ("peak_day_b", "date"),
    ("widest_node", "string"), ("typical_report", "date"), ("typical_baseline", "date"),
]


def _part(df: DataFrame, **cols) -> DataFrame:
    """Long-form rows (key, num, txt, day) of some headline values of ``df``."""
    parts = []
    for key, c in cols.items():
        kind = dict(KPI_VALUE_TYPES)[key]
        parts.append(df.select(
            F.lit(key).alias("key"),
            (c if kind == "double" else F.lit(None)).cast("double").alias("num"),
            (c if kind == "string" else F.lit(None)).cast("string").alias("txt"),
            (c if kind == "date" else F.lit(None)).cast("date").alias("day"),
        ))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def report_kpi_values(t: Tables, p: ReportParams) -> DataFrame:
    """The report's headline numbers and dates as one typed row.

    Each part is a small aggregate of its own; the parts are stacked as
    (key, value) rows and folded into one row by a single aggregation, so no
    part is ever paired with another.  A part without a value stays null.
    """
    top = C.top_plant_kpi(t, p)
    peak = P.peak_price_month(t, p)
    spreads = P.node_spread_lookup(t, p, [p.node_a, p.node_b])
    days = P.peak_spread_day(t, p, [p.node_a, p.node_b])
    typ = T.typical_date(t, p)
    long = (
        _part(C.total_curtailment(t, p), total_curtailed=F.col("curtailed"))
        .unionByName(_part(top, top_plant=F.col("name"), top_plant_curtailed=F.col("curtailed")))
        .unionByName(_part(P.period_average_price(t, p), avg_price=F.col("price")))
        .unionByName(_part(peak, peak_month=F.col("month"), peak_price=F.col("price")))
        .unionByName(_part(spreads.where(F.col("node") == p.node_a), spread_a=F.col("spread_abs")))
        .unionByName(_part(spreads.where(F.col("node") == p.node_b), spread_b=F.col("spread_abs")))
        .unionByName(_part(days.where(F.col("node") == p.node_a), peak_day_a=F.col("date")))
        .unionByName(_part(days.where(F.col("node") == p.node_b), peak_day_b=F.col("date")))
        .unionByName(_part(P.widest_spread_node(t, p), widest_node=F.col("node")))
        .unionByName(_part(typ.where(F.col("which") == "report"), typical_report=F.col("date")))
        .unionByName(_part(typ.where(F.col("which") == "baseline"), typical_baseline=F.col("date")))
    )
    src = {"double": "num", "string": "txt", "date": "day"}
    return long.agg(*[
        F.max(F.when(F.col("key") == k, F.col(src[kind]))).cast(kind).alias(k)
        for k, kind in KPI_VALUE_TYPES
    ])


# Placeholder keys of the report text, in report order; each is written
# {{kpis.<key>}} in a template.
KPI_KEYS = [
    "vert_total_mwh", "vert_total_mwh_clave", "empresa_vert_max", "vert_empresa_vert_max",
    "cmg_promedio", "cmg_promedio_clave", "cmg_max", "cmg_max_mensual_periodo",
    "cmg_spread_max_crucero", "cmg_spread_max_p_montt", "dia_cmg_spread_max_periodo_charrua",
    "dia_cmg_spread_max_periodo_p_montt", "barra_cmg_spread_min", "fecha_perfil_1", "fecha_perfil_2",
    "fecha_referencia_1", "fecha_referencia_2",
]


def _text_or_missing(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit(MISSING))


def report_kpis(t: Tables, p: ReportParams) -> DataFrame:
    """The seventeen headline values as display text, one (key, value) row each.

    Integers use '.' between thousands, decimals a decimal comma; a missing
    value reads '—'.  The spread keys carry the period spread of the report's
    first and third nodes, and the two day keys carry those nodes' peak
    spread days.
    """
    v = report_kpi_values(t, p)
    total = format_integer("total_curtailed")
    price_unit = " " + p.unit_price
    energy_unit = " " + p.unit_energy
    texts = {
        "vert_total_mwh": total,
        "vert_total_mwh_clave": F.concat(total, F.lit(energy_unit)),
        "empresa_vert_max": _text_or_missing(F.col("top_plant")),
        "vert_empresa_vert_max": F.concat(format_integer("top_plant_curtailed"), F.lit(energy_unit)),
        "cmg_promedio": format_decimal("avg_price"),
        "cmg_promedio_clave": F.concat(format_decimal("avg_price"), F.lit(price_unit)),
        "cmg_max": format_decimal("peak_price"),
        "cmg_max_mensual_periodo": _text_or_missing(F.col("peak_month")),
        "cmg_spread_max_crucero": F.concat(format_decimal("spread_a"), F.lit(price_unit)),
        "cmg_spread_max_p_montt": F.concat(format_decimal("spread_b"), F.lit(price_unit)),
        "dia_cmg_spread_max_periodo_charrua": _text_or_missing(F.col("peak_day_a")),
        "dia_cmg_spread_max_periodo_p_montt": _text_or_missing(F.col("peak_day_b")),
        "barra_cmg_spread_min": _text_or_missing(F.col("widest_node")),
        "fecha_perfil_1": _text_or_missing(F.col("typical_report")),
        "fecha_perfil_2": _text_or_missing(F.col("typical_baseline")),
        "fecha_referencia_1": _text_or_missing(F.col("typical_report")),
        "fecha_referencia_2": _text_or_missing(F.col("typical_baseline")),
    }
    pairs = F.array(*[
        F.struct(F.lit(k).alias("key"), F.lit(i + 1).alias("position"), texts[k].alias("value"))
        for i, k in enumerate(KPI_KEYS)
    ])
    return v.select(F.inline(pairs)).select("key", "position", "value")


def fill_templates(templates: DataFrame, kpis: dict[str, str], text_col: str = "text") -> DataFrame:
    """Replace each ``{{kpis.<key>}}`` in ``text_col`` by its value, key by key
    in the given order; unknown placeholders stay as written."""
    out = F.col(text_col)
    for key, value in kpis.items():
        out = F.replace(out, F.lit("{{kpis." + key + "}}"), F.lit("" if value is None else str(value)))
    return templates.withColumn(text_col, out)


def kpi_map(kpis: DataFrame) -> dict[str, str]:
    """The (at most seventeen) display values as a dict, in report order."""
    rows = kpis.orderBy("position").select("key", "value").collect()
    return {r["key"]: r["value"] for r in rows}


def clean_plant_names(t: Tables) -> DataFrame:
    """Every form of each plant name the report uses."""
    extracted = extract_name("plant_name")
    cleaned = clean_name(extracted)
    return t.plants.select(
        "plant_id",
        extracted.alias("extracted"),
        cleaned.alias("cleaned"),
        title_case(cleaned).alias("titled"),
        headline_name(cleaned).alias("headline"),
    )


def number_formats(t: Tables) -> DataFrame:
    """Integer and decimal display text of every generation value."""
    return t.generation.select(
        "generation_id",
        format_integer("energy").alias("as_integer"),
        format_decimal("energy").alias("as_decimal"),
    )


def period_labels(t: Tables) -> DataFrame:
    """Display labels of every calendar month: Spanish abbreviation and quarter."""
    return t.hour_slots.select("year", "month").distinct().select(
        "year", "month",
        month_key(F.make_date("year", "month", F.lit(1))).alias("month_key"),
        spanish_month("month").alias("month_label"),
        quarter_short("month").alias("quarter_label"),
    )


def period_ordinal(t: Tables, p: ReportParams) -> DataFrame:
    """Zero-based position of each month on the time axes of the price and the curtailment results."""
    priced = P.price_year_over_year(t, p).where("price is not null or price_prior is not null")
    key = F.col("month_key").cast("string")
    months = priced.select(F.concat_ws("-", F.substring(key, 1, 4), F.substring(key, 5, 2)).alias("month")).distinct()
    position = F.row_number().over(Window.orderBy("month")) - 1  # a year has at most twelve months
    return months.select(F.lit("prices").alias("result"), "month", position.cast("int").alias("position")).union(
        C.monthly_curtailment(t, p).select(F.lit("curtailment"), "period", "position")
    )


def in_order(result: DataFrame) -> DataFrame:
    """A small result as one sorted partition.

    Spreads come by their size, other results by their position column, if
    they have one, and then from left to right.
    """
    if "spread_abs" in result.columns:
        return result.repartition(1).sortWithinPartitions(*P.widest_first())
    columns = [c for c, kind in result.dtypes if not kind.startswith("map")]
    return result.repartition(1).sortWithinPartitions(*sorted(columns, key=lambda c: c != "position"))


def result_tables(t: Tables, p: ReportParams) -> dict[str, DataFrame]:
    """Every result table behind the report, by name."""
    return {
        "monthly_node_price": P.monthly_node_price(t, p),
        "monthly_system_price": P.monthly_system_price(t, p),
        "price_year_over_year": P.price_year_over_year(t, p),
        "solar_spread": P.solar_spread(t, p),
        "daily_spread": P.daily_spread(t, p),
        "price_map_table": PL.price_map_table(t, p),
        "node_labels": PL.node_labels(t),
        "region_rollup": PL.region_rollup(t),
        "energy_balance": B.energy_balance(t, p),
        "quarter_comparison_storage": B.quarter_comparison_storage(t, p),
        "top_curtailed_plants": C.top_curtailed_plants(t, p),
        "monthly_curtailment": C.monthly_curtailment(t, p),
        "curtailment_distribution": C.curtailment_distribution(t, p),
        "quarter_comparison_curtailment": C.quarter_comparison_curtailment(t, p),
        "typical_date": T.typical_date(t, p),
        "technology_profile": T.technology_profile(t, p),
        "signed_profile_stack": T.signed_profile_stack(t, p),
        "profile_sufficiency": T.profile_sufficiency(t, p),
        "report_kpis": report_kpis(t, p),
        "report_chart_data": report_chart_data(t, p),
    }


def report_tables(t: Tables, p: ReportParams, out_dir: str) -> DataFrame:
    """Write every result table of the report month under ``out_dir``.

    The three window extracts are written once (``out_dir/_extracts``) and all
    results are computed from them, so each fact is scanned once per report.
    The input tables are checked first, and every result is written in order.
    Returns the rows written per dataset.
    """
    Q.quality_counts(t)
    stored = E.store_extracts(t, p, f"{out_dir.rstrip('/')}/_extracts")
    return export_results({name: in_order(df) for name, df in result_tables(stored, p).items()}, out_dir)


def result_export(t: Tables, p: ReportParams, out_dir: str) -> DataFrame:
    """Save the study window's monthly node prices, the solar spread and the
    daily spread as datasets, replacing earlier ones."""
    return export_results(
        {
            "monthly_node_price": P.monthly_node_price(t, p, STUDY),
            "solar_spread": P.solar_spread(t, p),
            "daily_spread": P.daily_spread(t, p),
        },
        out_dir,
    )

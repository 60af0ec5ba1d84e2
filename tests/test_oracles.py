"""Every query that SQL can state is compared with its DuckDB text over the
stored tables, at the 0.01 scale and on the small table set with nulls,
repeated rows and repeated keys."""

import os

import pytest

from gridlens.operators import balance as B
from gridlens.operators import curtailment as C
from gridlens.operators import extracts as E
from gridlens.operators import places as PL
from gridlens.operators import plant_hours as H
from gridlens.operators import price_gaps as G
from gridlens.operators import prices as P
from gridlens.operators import quality as Q
from gridlens.operators import revisions as V
from gridlens.operators import typical_day as T
from gridlens.params import ReportParams, render_sql
from gridlens.session import scratch_path
from gridlens.sources.tables import load_tables
from gridlens.streaming import totals as RT

from oracle import assert_same

p = ReportParams()
M = dict(year=p.year, month=p.month)

CASES = {
    "extract_curtailment": (lambda t: E.extract_curtailment(t, p), render_sql(E.EXTRACT_CURTAILMENT_SQL, p)),
    "extract_prices": (lambda t: E.extract_prices(t, p), render_sql(E.EXTRACT_PRICES_SQL, p)),
    "extract_generation": (lambda t: E.extract_generation(t, p), render_sql(E.EXTRACT_GENERATION_SQL, p)),
    "extract_baseline": (lambda t: E.extract_baseline(t, p.baseline_year, p.month),
                         render_sql(E.EXTRACT_BASELINE_SQL, p)),
    "drop_zero_curtailment": (lambda t: E.drop_zero_curtailment(t, p), render_sql(E.DROP_ZERO_CURTAILMENT_SQL, p)),
    "window_row_counts": (lambda t: E.window_row_counts(t, p), render_sql(E.WINDOW_ROW_COUNTS_SQL, p)),
    "union_keys": (lambda t: E.union_keys(t, p), render_sql(E.UNION_KEYS_SQL, p)),
    "input_validation": (lambda t: Q.quality_counts(t), Q.INPUT_VALIDATION_SQL),
    "monthly_node_price": (lambda t: P.monthly_node_price(t, p), render_sql(P.MONTHLY_NODE_PRICE_SQL, p)),
    "monthly_system_price": (lambda t: P.monthly_system_price(t, p), render_sql(P.MONTHLY_SYSTEM_PRICE_SQL, p)),
    "period_average_price": (lambda t: P.period_average_price(t, p), render_sql(P.PERIOD_AVERAGE_PRICE_SQL, p)),
    "peak_price_month": (lambda t: P.peak_price_month(t, p), render_sql(P.PEAK_PRICE_MONTH_SQL, p)),
    "price_year_over_year": (lambda t: P.price_year_over_year(t, p), render_sql(P.PRICE_YEAR_OVER_YEAR_SQL, p)),
    "seasonal_node_price": (lambda t: P.seasonal_node_price(t), P.SEASONAL_NODE_PRICE_SQL),
    "dominant_year": (lambda t: P.dominant_year(t), P.DOMINANT_YEAR_SQL),
    "solar_spread": (lambda t: P.solar_spread(t, p), render_sql(P.SOLAR_SPREAD_SQL, p)),
    "daily_spread": (lambda t: P.daily_spread(t, p), render_sql(P.DAILY_SPREAD_SQL, p)),
    "widest_spread_node": (lambda t: P.widest_spread_node(t, p), render_sql(P.WIDEST_SPREAD_NODE_SQL, p)),
    "peak_spread_day": (lambda t: P.peak_spread_day(t, p), render_sql(P.PEAK_SPREAD_DAY_SQL, p)),
    "node_spread_lookup": (lambda t: P.node_spread_lookup(t, p), render_sql(P.NODE_SPREAD_LOOKUP_SQL, p)),
    "node_labels": (lambda t: PL.node_labels(t), PL.NODE_LABELS_SQL),
    "node_coordinates": (lambda t: PL.node_coordinates(t, p.nodes), render_sql(PL.NODE_COORDINATES_SQL, p)),
    "price_map_table": (lambda t: PL.price_map_table(t, p), render_sql(PL.PRICE_MAP_TABLE_SQL, p)),
    "region_rollup": (lambda t: PL.region_rollup(t), PL.REGION_ROLLUP_SQL),
    "plant_curtailment": (lambda t: C.plant_curtailment(t, p), render_sql(C.PLANT_CURTAILMENT_SQL, p)),
    "total_curtailment": (lambda t: C.total_curtailment(t, p), render_sql(C.TOTAL_CURTAILMENT_SQL, p)),
    "monthly_curtailment": (lambda t: C.monthly_curtailment(t, p), render_sql(C.MONTHLY_CURTAILMENT_SQL, p)),
    "curtailment_distribution": (lambda t: C.curtailment_distribution(t, p),
                                 render_sql(C.CURTAILMENT_DISTRIBUTION_SQL, p)),
    "quarterly_curtailment": (lambda t: C.quarterly_curtailment(t, p), render_sql(C.QUARTERLY_CURTAILMENT_SQL, p)),
    "quarter_comparison_curtailment": (lambda t: C.quarter_comparison_curtailment(t, p),
                                       render_sql(C.QUARTER_COMPARISON_CURTAILMENT_SQL, p)),
    "energy_balance": (lambda t: B.energy_balance(t, p), render_sql(B.ENERGY_BALANCE_SQL, p)),
    "energy_balance_preaggregated": (lambda t: B.energy_balance(t, p, preaggregate=True),
                                     render_sql(B.ENERGY_BALANCE_PREAGGREGATED_SQL, p)),
    "quarterly_storage_injection": (lambda t: B.quarterly_storage_injection(t, p),
                                    render_sql(B.QUARTERLY_STORAGE_INJECTION_SQL, p)),
    "quarter_comparison_storage": (lambda t: B.quarter_comparison_storage(t, p),
                                   render_sql(B.QUARTER_COMPARISON_STORAGE_SQL, p)),
    "curtailment_share_by_quarter": (lambda t: B.curtailment_share_by_quarter(t, p),
                                     render_sql(B.CURTAILMENT_SHARE_BY_QUARTER_SQL, p)),
    "curtailment_restatement": (lambda t: V.curtailment_restatement(t, scratch_path(t.spark, "restated")),
                                V.CURTAILMENT_RESTATEMENT_SQL),
    "curtailment_reconciliation": (lambda t: V.curtailment_reconciliation(t, p),
                                   render_sql(V.CURTAILMENT_RECONCILIATION_SQL, p)),
    "plant_hours": (lambda t: H.store_plant_hours(t, scratch_path(t.spark, "plant-hours")), H.PLANT_HOURS_SQL),
    "price_gaps": (lambda t: G.price_gaps(t), G.PRICE_GAPS_SQL),
    "running_totals": (lambda t: RT.add_to_totals(t.generation, t.hour_slots, scratch_path(t.spark, "totals")),
                       RT.RUNNING_TOTALS_SQL),
    "daily_curves": (lambda t: T.daily_curves(t, p.year, p.month), T.DAILY_CURVES_SQL.format(**M)),
    "daily_matrix": (lambda t: T.daily_matrix(t, p.year, p.month), T.DAILY_MATRIX_SQL.format(**M)),
    "mean_curve": (lambda t: T.mean_curve(t, p.year, p.month), T.MEAN_CURVE_SQL.format(**M)),
    "feature_zscores": (lambda t: T.feature_zscores(t, p.year, p.month), T.FEATURE_ZSCORES_SQL.format(**M)),
    "day_typicality": (lambda t: T.day_typicality(t, p.year, p.month), T.DAY_TYPICALITY_SQL.format(**M)),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    build, sql = CASES[name]
    assert_same(build(load_tables(spark, data_dir)), data_dir, sql)


def test_typical_day_baseline_month_matches_sql(spark, sf001):
    t = load_tables(spark, sf001)
    sql = T.DAY_TYPICALITY_SQL.format(year=p.baseline_year, month=p.month)
    assert_same(T.day_typicality(t, p.baseline_year, p.month), sf001, sql)

"""Points of the report's figures, from hand-worked rows and against the results that the figures show."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gridlens.operators import curtailment as C
from gridlens.operators import prices as P
from gridlens.operators import typical_day as T
from gridlens.params import ReportParams
from gridlens.plans import charts as R
from gridlens.sources.tables import load_tables

from table_rows import calendar_rows, make_tables

D = dt.datetime


def test_points_of_hand_worked_rows(spark):
    # Prices of two nodes: N2 only in January of the year before, none of either in February.
    p = ReportParams(year=2025, month=5, nodes=("N1", "N2", "N3"))
    prices = [(D(2025, 1, 2, 12), "N1", 10.0), (D(2024, 3, 2, 12), "N1", 30.0), (D(2024, 1, 2, 12), "N2", 5.0),
              (D(2025, 1, 2, 2), "N1", 15.0), (D(2025, 1, 2, 12), "N2", 1.0), (D(2025, 1, 2, 2), "N2", 90.0), (D(2025, 3, 2, 2), "N3", None),
              (D(2025, 3, 2, 2), "N3", 8.0)]
    slots = calendar_rows(D(2024, 2, 1, 0), 1) + calendar_rows(D(2025, 5, 1, 0), 2, first_id=10)
    versions = [(1, dt.date(2024, 2, 1), D(2024, 3, 1)), (2, dt.date(2025, 5, 1), D(2025, 6, 1))]
    curtailed = [(1, 1, 1, "SOLAR", 3.0), (1, 10, 2, "SOLAR", 4.0)]
    generation = [(1, 1, 10, 50.0, "-"), (2, 1, 11, 20.0, "-")]
    t = make_tables(spark, node_prices=prices, grid_nodes=[("N1", "One", "Norte", None, None)], hour_slots=slots, plants=[(1, "PFV SOL", "Solar")],
                    curtail_versions=versions, curtailment=curtailed, generation=generation)
    out = R.report_chart_data(t, p)
    assert out.columns == ["figure", "series", "position", "label", "value", "note"]
    got = {}
    for figure, *point in out.collect():
        got.setdefault(figure, set()).add(tuple(point))
    assert got["prices"] == {("N1 2025", 0, "Ene", 12.5, None), ("N2 2025", 0, "Ene", 45.5, None), ("N2 2024", 0, "Ene", 5.0, None),
                             ("N1 2024", 1, "Mar", 30.0, None), ("N3 2025", 1, "Mar", 8.0, None)}
    # N3 has no solar hour and so no spread: it comes last, with a gap.
    assert got["spread"] == {("solar", 0, "N2", 1.0, None), ("other", 0, "N2", 90.0, None), ("solar", 1, "Norte", 10.0, None),
                             ("other", 1, "Norte", 15.0, None), ("other", 2, "N3", 8.0, None)}
    assert got["balance"] == {("injected", 0, "2025-05", 70.0, None), ("curtailed", 0, "2025-05", 4.0, None)}
    note = "* Valor acumulado a may 2025"
    assert got["curtailment"] == {("2024", 0, "1T", 3.0, None), ("2025", 1, "2T", 4.0, note)}
    assert got["distribution"] == {(c, 0, "2025-05", 4.0, None) for c in R.BOX_SERIES}
    assert got["typical_report"] == {("Solar", 0, "00:00", 50.0, None), ("Solar", 1, "01:00", 20.0, None)}
    assert got["top"] == {("curtailed", 0, " Sol", 4.0, None)}
    assert "typical_baseline" not in got and "storage" not in got


def test_points_cover_the_results(spark, data_root, tmp_path):
    p = ReportParams()
    for scale in ("sf0.01", "odd"):
        t = load_tables(spark, os.path.join(data_root, scale))
        points = R.store_chart_data(t, p, str(tmp_path / scale))
        n = {r["figure"]: r["count"] for r in points.groupBy("figure").count().collect()}
        priced = P.price_year_over_year(t, p).agg(F.count("price") + F.count("price_prior")).first()[0]
        hours = {r["which"]: r["count"] for r in T.technology_profile(t, p).groupBy("which").count().collect()}
        assert n["prices"] == priced and n["distribution"] == len(R.BOX_SERIES) * C.curtailment_distribution(t, p).count()
        assert (n["typical_report"], n["typical_baseline"]) == (hours["report"], hours["baseline"])
        assert points.groupBy("figure", "series", "position").count().where("count > 1").isEmpty()

"""Small hand-worked cases built in memory, each with odd rows."""

import datetime as dt

import pytest

from gridlens.operators import balance as B
from gridlens.operators import curtailment as C
from gridlens.operators import extracts as E
from gridlens.operators import prices as P
from gridlens.params import ReportParams
from gridlens.plans import report as R

from table_rows import calendar_rows, make_tables

D = dt.datetime


def test_solar_and_daily_spread_use_their_own_hours(spark):
    # One node and day; hour -> price 7:100, 8:10, 18:20, 19:60, 20:80, plus a null price.
    rows = [(D(2025, 1, 15, h), "N1", v) for h, v in [(7, 100.0), (8, 10.0), (18, 20.0), (19, 60.0), (20, 80.0)]]
    rows.append((D(2025, 1, 15, 9), "N1", None))
    t = make_tables(spark, node_prices=rows)
    p = ReportParams(year=2025, month=1, nodes=("N1",))
    s = P.solar_spread(t, p).first()
    assert (s.solar, s.other, s.spread, s.spread_abs) == (30.0, 90.0, -60.0, 60.0)
    d = P.daily_spread(t, p).first()
    assert (d.solar, d.other, d.spread) == (15.0, 80.0, 65.0)


def test_price_window_ends_at_midnight_of_last_day(spark):
    rows = [(D(2025, 1, 31, 0), "N1", 1.0), (D(2025, 1, 31, 1), "N1", 2.0)]
    t = make_tables(spark, node_prices=rows)
    assert E.extract_prices(t, ReportParams(year=2025, month=1, nodes=("N1",))).count() == 1
    full = ReportParams(year=2025, month=1, nodes=("N1",), full_last_day=True)
    assert E.extract_prices(t, full).count() == 2


def test_mean_of_means_of_means(spark):
    rows = [(D(2025, 1, 2, 3), "A", 10.0), (D(2025, 1, 3, 3), "A", 20.0), (D(2025, 1, 4, 3), "A", 30.0),
            (D(2025, 1, 5, 3), "B", 100.0), (D(2025, 2, 5, 3), "A", 30.0),
            (D(2025, 2, 5, 3), "A", 30.0)]  # a repeated row counts each time
    t = make_tables(spark, node_prices=rows)
    p = ReportParams(year=2025, month=2, nodes=("A", "B"))
    months = {r.month: r.price for r in P.monthly_system_price(t, p).collect()}
    assert months == {"2025-01": 60.0, "2025-02": 30.0}
    assert P.period_average_price(t, p).first().price == 45.0
    peak = P.peak_price_month(t, p).first()
    assert (peak.month, peak.price) == ("2025-01", 60.0)


def _balance_tables(spark):
    slots = calendar_rows(D(2025, 6, 10, 12), 1)
    plants = [(1, "Sol", "Solar"), (2, "Bat", "Bess"), (3, "Bat2", "BESS"), (4, "Other", None), (9, "X", "Solar")]
    gen = [(1, 1, 1, 100.0, "-"), (2, 2, 1, 50.0, "Inyección"), (3, 3, 1, 20.0, "Inyección"),
           (4, 4, 1, 10.0, "-"), (-5, 1, 1, 999.0, "-")]  # a negative id is an adjustment and is skipped
    versions = [(7, dt.date(2025, 6, 1), D(2025, 7, 1))]
    cur = [(1, 1, 7, "SOLAR", 5.0), (1, 1, 7, "SOLAR", 15.0), (9, 1, 7, "SOLAR", 7.0), (1, 1, 7, "SOLAR", 0.0)]
    return make_tables(spark, hour_slots=slots, plants=plants, generation=gen, curtail_versions=versions,
                       curtailment=cur)


def test_energy_balance_repeats_generation_per_curtailment_row(spark):
    t = _balance_tables(spark)
    p = ReportParams(year=2025, month=6)
    r = B.energy_balance(t, p).first()
    assert (r.month, r.injected, r.curtailed, r.share) == ("2025-06", 230.0, 20.0, 8.0)
    r = B.energy_balance(t, p, preaggregate=True).first()
    assert (r.injected, r.curtailed) == (130.0, 20.0)
    assert C.total_curtailment(t, p).first().curtailed == 27.0


def test_energy_balance_without_curtailment_has_zero_share(spark):
    slots = calendar_rows(D(2025, 6, 10, 12), 1)
    t = make_tables(spark, hour_slots=slots, plants=[(1, "Sol", "Solar")], generation=[(1, 1, 1, 40.0, "-")])
    r = B.energy_balance(t, ReportParams(year=2025, month=6)).first()
    assert (r.injected, r.curtailed, r.share) == (40.0, 0.0, 0.0)


def test_drop_zero_keeps_nulls_and_negatives(spark, tmp_path):
    slots = calendar_rows(D(2025, 3, 1, 12), 4)
    versions = [(1, dt.date(2025, 3, 1), D(2025, 4, 1))]
    plants = [(1, None, "Solar")]
    cur = [(1, 1, 1, "solar\r\n", 0.0), (1, 2, 1, " solar ", 5.0), (1, 3, 1, None, -1.0), (1, 4, 1, "x", None)]
    t = make_tables(spark, hour_slots=slots, plants=plants, curtail_versions=versions, curtailment=cur)
    rows = E.drop_zero_curtailment(t, ReportParams(year=2025, month=3)).orderBy("slot_id").collect()
    assert [r.curtailed for r in rows] == [5.0, -1.0, None]
    assert [r.tech for r in rows] == ["solar", None, "x"]
    assert {r.plant_name for r in rows} == {"nan"}
    stored = E.store_clean_curtailment(t, ReportParams(year=2025, month=3), str(tmp_path))
    assert stored.orderBy("slot_id").collect() == rows
    dropped = spark.read.parquet(str(tmp_path / "dropped")).collect()
    assert sorted(map(tuple, dropped)) == [("comparison", 0), ("study", 1)]


def test_extract_name_keeps_two_spaces_for_crlf(spark):
    slots = calendar_rows(D(2025, 3, 1, 12), 1)
    versions = [(1, dt.date(2025, 3, 1), D(2025, 4, 1))]
    t = make_tables(spark, hour_slots=slots, plants=[(1, " A\r\nB ", "Solar")], curtail_versions=versions,
                    curtailment=[(1, 1, 1, "SOLAR", 1.0)])
    assert E.extract_curtailment(t, ReportParams(year=2025, month=3)).first().plant_name == "A  B"


def test_box_statistics(spark):
    slots = calendar_rows(D(2025, 2, 1, 0), 6)
    versions = [(1, dt.date(2025, 2, 1), D(2025, 3, 1))]
    cur = [(1, i + 1, 1, "SOLAR", v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 5.0, 100.0])]
    t = make_tables(spark, hour_slots=slots, plants=[(1, "P", "Solar")], curtail_versions=versions,
                    curtailment=cur)
    r = C.curtailment_distribution(t, ReportParams(year=2025, month=2)).first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high) == (2.25, 3.5, 4.75, 1.0, 5.0)
    assert (r.outliers, r.values, r.total) == (1, 6, 115.0)


def test_quarter_status_for_june(spark):
    slots = calendar_rows(D(2024, 2, 1, 0), 1) + calendar_rows(D(2025, 5, 1, 0), 1, first_id=10)
    versions = [(1, dt.date(2024, 2, 1), D(2024, 3, 1)), (2, dt.date(2025, 5, 1), D(2025, 6, 1))]
    cur = [(1, 1, 1, "SOLAR", 3.0), (1, 10, 2, "SOLAR", 4.0)]
    t = make_tables(spark, hour_slots=slots, plants=[(1, "P", "Solar")], curtail_versions=versions,
                    curtailment=cur)
    rows = C.quarter_comparison_curtailment(t, ReportParams(year=2025, month=6)).orderBy("quarter").collect()
    assert [r.status for r in rows] == ["closed", "partial", "future", "future"]
    assert [r.prior for r in rows] == [3.0, None, None, None]
    assert [r.current for r in rows] == [None, 4.0, None, None]


def test_top_plants_rank_raw_names_and_title_case(spark):
    slots = calendar_rows(D(2025, 1, 1, 0), 4)
    versions = [(1, dt.date(2025, 1, 1), D(2025, 2, 1))]
    plants = [(1, "PFV SOL-NORTE II", "Solar"), (2, "pfv sol-norte ii", "Solar"), (3, "o'higgins p.alto", "Hidro")]
    cur = [(1, 1, 1, "SOLAR", 10.0), (2, 2, 1, "SOLAR", 10.0), (3, 3, 1, "HIDRO", 3.0), (3, 4, 1, "HIDRO", None)]
    t = make_tables(spark, hour_slots=slots, plants=plants, curtail_versions=versions, curtailment=cur)
    p = ReportParams(year=2025, month=1, top_n=2)
    rows = C.top_curtailed_plants(t, p).orderBy("rank").collect()
    assert [(r.rank, r.plant_name, r.curtailed) for r in rows] == [
        (1, "Pfv Sol-Norte Ii", 10.0), (2, "Pfv Sol-Norte Ii", 10.0)]
    kpi = C.top_plant_kpi(t, p).first()
    assert (kpi.name, kpi.curtailed) == ("Sol-Norte Ii", 10.0)


def test_top_plant_periods_ranks_over_all_periods(spark):
    slots = calendar_rows(D(2025, 1, 1, 0), 6)
    versions = [(1, dt.date(2025, 1, 1), D(2025, 2, 1)), (2, dt.date(2025, 2, 1), D(2025, 3, 1))]
    cur = [(1, 1, 1, "SOLAR", 6.0), (1, 2, 1, "SOLAR", 1.0), (1, 3, 2, "SOLAR", 9.0), (2, 4, 1, "EOLICA", 7.0), (2, 5, 2, None, 99.0), (2, 6, 2, "EOLICA", 2.0)]
    t = make_tables(spark, hour_slots=slots, plants=[(1, "SOL", "Solar"), (2, "VIENTO", "Eólicas")], curtail_versions=versions, curtailment=cur)
    rows = C.top_plant_periods(t, ReportParams(year=2025, month=2, top_n=3)).orderBy("rank").collect()
    assert [(r.rank, str(r.period)[:7], r.plant_name, r.tech, r.curtailed) for r in rows] == [
        (1, "2025-02", "Sol", "SOLAR", 9.0), (2, "2025-01", "Sol", "SOLAR", 7.0), (3, "2025-01", "Viento", "EOLICA", 7.0)]


def test_data_coverage(spark):
    # Generation in two quarters of the study window; a zero and a clean curtailment row; no prices.
    slots = calendar_rows(D(2025, 3, 31, 23), 2) + calendar_rows(D(2024, 12, 31, 5), 1, first_id=10)
    t = make_tables(spark, hour_slots=slots, plants=[(1, "P", "Solar")], generation=[(1, 1, 1, 5.0, "-"), (2, 1, 2, None, "-"), (-3, 1, 10, 1.0, "-")],
                    curtail_versions=[(1, dt.date(2025, 3, 1), D(2025, 4, 1))], curtailment=[(1, 1, 1, "SOLAR", 0.0), (1, 10, 1, "SOLAR", 2.0)])
    got = {(r.extract, r.window_name): tuple(r)[2:] for r in E.data_coverage(t, ReportParams(year=2025, month=4)).collect()}
    none = (0, None, None, [], [])
    assert got == {
        ("generation", "study"): (2, D(2025, 3, 31, 23), D(2025, 4, 1, 0), [2025], ["Q1", "Q2"]), ("generation", "comparison"): none,
        ("curtailment", "study"): none, ("curtailment", "comparison"): (1, D(2024, 12, 31, 5), D(2024, 12, 31, 5), [2024], ["Q4"]),
        ("prices", "study"): none, ("prices", "comparison"): none,
    }


def test_headline_values(spark):
    # Two nodes over two months; two plants, one of them a solar park; three days of generation, the second in the middle.
    prices = [(D(2025, 1, 5, 12), "A", 10.0), (D(2025, 1, 5, 2), "A", 30.0), (D(2025, 1, 6, 12), "A", 20.0), (D(2025, 1, 6, 2), "A", 60.0),
              (D(2025, 2, 5, 12), "A", 90.0), (D(2025, 1, 5, 12), "B", 40.0), (D(2025, 1, 5, 2), "B", 44.0), (D(2025, 2, 5, 12), "B", 10.0)]
    slots = calendar_rows(D(2025, 2, 1, 0), 72) + calendar_rows(D(2022, 2, 7, 0), 2, first_id=200)
    generation = [(24 * d + h + 1, 1, 24 * d + h + 1, 100.0 + 10 * d + h, "-") for d in range(3) for h in (1, 2)] + [(99, 1, 200, 5.0, "-")]
    cur = [(1, 1, 1, "SOLAR", 4.0), (1, 2, 1, "SOLAR", 2.5), (2, 3, 1, "HIDRO", 5.0), (2, 4, 1, "HIDRO", None)]
    t = make_tables(spark, node_prices=prices, hour_slots=slots, plants=[(1, "PFV SOL DEL SUR", "Solar"), (2, "RIO", "Hidro")], generation=generation,
                    curtail_versions=[(1, dt.date(2025, 2, 1), D(2025, 3, 1))], curtailment=cur)
    got = R.report_kpi_values(t, ReportParams(year=2025, month=2, nodes=("A", "B"), node_a="A", node_b="B")).first().asDict()
    # Monthly means: A 30 and 90, B 42 and 10, so 36 and 50 for the system.
    assert got == {
        "total_curtailed": 11.5, "top_plant": "Sol Del Sur", "top_plant_curtailed": 6.5, "avg_price": 43.0, "peak_month": "2025-02",
        "peak_price": 50.0, "spread_a": 5.0, "spread_b": 19.0, "peak_day_a": dt.date(2025, 1, 6), "peak_day_b": dt.date(2025, 1, 5),
        "widest_node": "B", "typical_report": dt.date(2025, 2, 2), "typical_baseline": dt.date(2022, 2, 7),
    }


@pytest.mark.parametrize("month,expected", [(6, 2), (1, 1)])
def test_window_counts_show_empty_windows(spark, month, expected):
    # The second row falls after 00:00 of 31 January, outside a January study window.
    t = make_tables(spark, node_prices=[(D(2025, 1, 2, 3), "N1", 1.0), (D(2025, 1, 31, 3), "N1", 1.0)])
    p = ReportParams(year=2025, month=month, nodes=("N1",))
    counts = {(r.extract, r.window_name): r.rows for r in E.window_row_counts(t, p).collect()}
    assert counts[("prices", "study")] == expected
    assert counts[("prices", "comparison")] == 0
    assert len(counts) == 6

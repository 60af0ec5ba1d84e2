"""Typical day: a hand-worked month, properties of the distance, and the
profile built from the chosen days."""

import datetime as dt

import pytest

from gridlens.operators import typical_day as T
from gridlens.params import ReportParams
from gridlens.sources.tables import load_tables

from table_rows import calendar_rows, make_tables

D = dt.datetime


def _three_days(spark, scale=1.0, extra=()):
    slots = calendar_rows(D(2025, 6, 1, 0), 72)
    ids = {(s[1].day, s[1].hour): s[0] for s in slots}
    plants = [(1, "Sol", " Solares "), (2, "Agua", "Hidroeléctricas"), (3, "Viento", "Eólicas")]
    gen = []
    gid = 1
    for day, v in [(1, 10.0), (2, 20.0), (3, 30.0)]:
        gen.append((gid, 1, ids[(day, 12)], v * scale, "-")); gid += 1
        gen.append((gid, 2, ids[(day, 12)], 5.0 * scale, "-")); gid += 1
    gen.append((gid, 3, ids[(1, 0)], 6.0 * scale, "-")); gid += 1
    gen.append((gid, 3, ids[(2, 0)], None, "-")); gid += 1  # no energy: not a valid row
    gen.extend(extra)
    return make_tables(spark, hour_slots=slots, plants=plants, generation=gen)


def test_hand_worked_distances(spark):
    t = _three_days(spark)
    rows = T.day_typicality(t, 2025, 6).orderBy("date").collect()
    got = [round(r.distance, 12) for r in rows]
    assert got == [round(7 / 6, 12), round(1 / 6, 12), round(2 / 3, 12)]
    assert [r.rank for r in rows] == [3, 1, 2]
    means = {(r.tech, r.hour_decimal): r.mean for r in T.mean_curve(t, 2025, 6).collect()}
    assert means == {("Solares", 12.0): 20.0, ("Hidroeléctricas", 12.0): 5.0, ("Eólicas", 0.0): 2.0}
    stds = {r.tech: r.std for r in T.mean_curve(t, 2025, 6).collect()}
    assert stds["Hidroeléctricas"] == 0.0


def test_distances_ignore_positive_scaling(spark):
    a = {r.date: round(r.distance, 9) for r in T.day_typicality(_three_days(spark), 2025, 6).collect()}
    b = {r.date: round(r.distance, 9) for r in T.day_typicality(_three_days(spark, 4.0), 2025, 6).collect()}
    assert a == b


def test_mean_distance_is_share_of_varying_features(spark):
    rows = T.day_typicality(_three_days(spark), 2025, 6).collect()
    mean = sum(r.distance for r in rows) / len(rows)
    assert abs(mean - 2 / 3) < 1e-12  # two of the three features vary


def test_matrix_is_days_times_features(spark):
    t = _three_days(spark)
    m = T.daily_matrix(t, 2025, 6)
    assert m.count() == 3 * 3
    assert m.where("energy = 0").count() == 2


def test_typical_date_and_rows(spark):
    t = _three_days(spark)
    p = ReportParams(year=2025, month=6, baseline_year=2022)
    dates = {r.which: r.date for r in T.typical_date(t, p).collect()}
    assert dates == {"report": dt.date(2025, 6, 2), "baseline": None}
    rows = T.typical_day(t, p).collect()
    assert sorted((r.which, r.tech, r.energy) for r in rows) == [
        ("report", "Hidroeléctricas", 5.0), ("report", "Solares", 20.0)]


def test_profile_categories_order_and_stack(spark):
    slots = calendar_rows(D(2025, 6, 1, 0), 24)
    ids = {s[1].hour: s[0] for s in slots}
    plants = [(1, "Sol", "Solar"), (2, "Bat", "Bess"), (3, "Bio", "Biomasa"), (4, "Geo", "Geotermia")]
    gen = [(1, 1, ids[12], 10.0, "-"), (2, 2, ids[12], -4.0, "Retiro"), (3, 2, ids[20], 3.0, "inyección"),
           (4, 3, ids[12], 2.0, "-"), (5, 4, ids[20], 1.0, "-")]
    t = make_tables(spark, hour_slots=slots, plants=plants, generation=gen)
    p = ReportParams(year=2025, month=6, baseline_year=2022)
    prof = T.technology_profile(t, p).collect()
    order = {r.category: r.category_order for r in prof}
    assert order == {"Solar": 1, "Geotérmica": 4, "BESS Inyección": 6, "BESS Retiro": 7, "Biomasa": 8}
    assert len(prof) == 2 * 5
    suff = {r.which: (r.hours, r.total, r.usable) for r in T.profile_sufficiency(t, p).collect()}
    assert suff == {"report": (2, 12.0, True), "baseline": (0, 0.0, False)}
    stack = {(r.hour_decimal, r.side, r.category): (r.base, r.top) for r in T.signed_profile_stack(t, p).collect()}
    assert stack[(12.0, "positive", "Solar")] == (0.0, 10.0)
    assert stack[(12.0, "positive", "Biomasa")] == (10.0, 12.0)
    assert stack[(12.0, "negative", "BESS Retiro")] == (0.0, -4.0)
    assert (20.0, "negative", "Solar") not in stack


def test_technology_category_rules(spark):
    plants = [(1, "a", "Bess"), (2, "b", "BESS"), (3, "c", "Bess"), (4, "d", "Bess"), (5, "e", "bess"),
              (6, "f", "Termicas")]
    gen = [(1, 1, 1, 1.0, "Retiro"), (2, 2, 1, 1.0, "inyección"), (3, 3, 1, 1.0, "retiro e inyección"),
           (4, 4, 1, 1.0, "-"), (5, 5, 1, 1.0, "Retiro"), (6, 6, 1, 1.0, "-")]
    t = make_tables(spark, plants=plants, generation=gen)
    got = {(r.tech, r.subtech): r.category for r in T.technology_category(t).collect()}
    assert got == {("Bess", "Retiro"): "BESS Retiro", ("BESS", "inyección"): "BESS Inyección",
                   ("Bess", "retiro e inyección"): "BESS Inyección", ("Bess", "-"): "BESS",
                   ("bess", "Retiro"): "bess", ("Termicas", "-"): "Térmica"}


def test_every_month_has_the_best_day_of_its_own_ranking(spark, sf001):
    t = load_tables(spark, sf001)
    p = ReportParams(2025, 4)  # the repeated hour of April has slot ids far from the rest
    got = {r["which"]: (r["date"], r["distance"]) for r in T.typical_date(t, p).collect()}
    for which, year in (("report", p.year), ("baseline", p.baseline_year)):
        best = T.day_typicality(t, year, p.month).where("rank = 1").first()
        assert got[which] == (best["date"], pytest.approx(best["distance"], rel=1e-12))

"""Plants hour by hour, on rows written down here and against plain versions."""

import datetime as dt
import os
import random

import pytest

from gridlens.operators import plant_hours as H
from gridlens.operators.price_gaps import price_gaps
from gridlens.params import ReportParams, render_sql
from gridlens.session import scratch_path
from gridlens.sources.tables import load_tables
from gridlens.sources.versions import latest_version, write_version

from oracle import duck_rows
from table_rows import calendar_rows, make_tables

NOON = dt.datetime(2024, 5, 1, 12)
VERSION = (1, dt.date(2024, 5, 1), dt.datetime(2024, 6, 5))
NAN = float("nan")


def test_quarter_hours_meet_their_hour(spark):
    t = make_tables(
        spark, hour_slots=calendar_rows(NOON, 2, 15), curtail_versions=[VERSION, (2, VERSION[1], dt.datetime(2024, 7, 5))],
        generation=[(1, 7, 1, 10.0, "-"), (2, 7, 1, 10.0, "-"), (3, 7, 5, -4.0, "-"), (4, 7, 5, NAN, "-"),
                    (5, 7, 99, 1.0, "-"), (-6, 7, 1, 5.0, "-"), (8, 9, 1, None, None)],
        curtailment=[(7, 1, 1, "Solar", 1.0), (7, 1, 1, "Solar", 1.0), (7, 2, 1, "Solar", 2.0), (8, 8, 1, "Solar", 3.0),
                     (8, 8, 2, "Solar", 4.0), (8, 8, 3, "Solar", 50.0)],
    )
    one = NOON + dt.timedelta(hours=1)
    assert sorted(tuple(r) for r in H.plant_hours(t).collect()) == [
        (7, NOON, 10.0, 0.0, 3.0), (7, one, 0.0, -4.0, 0.0), (8, one, 0.0, 0.0, 4.0), (9, NOON, 0.0, 0.0, 0.0),
    ]


def test_sides_meet_without_another_exchange(spark, sf001):
    t = load_tables(spark, sf001)
    plan = H.plant_hours(t)._jdf.queryExecution().executedPlan().toString()
    last = plan.index("SortMergeJoin") if "SortMergeJoin" in plan else plan.index("HashJoin")
    # Each side is dealt by plant and hour once, on request, and by nothing else afterwards.
    dealt = [line for line in plan[last:].splitlines() if "Exchange hashpartitioning(plant_id" in line and "ts" in line]
    assert len(dealt) == 2 and all("REPARTITION_BY_COL" in line for line in dealt)


def test_each_fact_is_dealt_once(spark, sf001):
    plan = H.plant_hours(load_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    # Revisions are looked for where a plant's hour is summed.
    assert "Window" in plan and plan.count("Exchange hashpartitioning") == 2


def test_revisions_with_missing_keys_and_repeated_slots(spark):
    may, later = VERSION[1], dt.datetime(2024, 7, 5)
    slots = calendar_rows(NOON, 1, 15)
    t = make_tables(
        spark, hour_slots=[*slots, slots[0]], curtail_versions=[VERSION, (2, may, later), (3, may, later), (4, None, later),
                                                  (5, may, later), (5, dt.date(2024, 6, 1), later)],
        generation=[(1, None, 1, 10.0, "-"), (2, 6, 1, 1.0, None), (3, 6, 1, 1.0, None), (4, 6, 1, 1.0, "-"), (5, 6, 1, NAN, "-")],
        curtailment=[
            (7, 1, 1, "Solar", 1.0), (7, 1, 2, "Solar", 2.0), (7, 1, 3, "Solar", 4.0), (7, 1, 3, "Solar", 4.0),
            (7, 2, 1, None, 8.0), (7, 2, 4, None, 16.0), (7, None, 3, "Solar", 32.0), (7, 3, None, "Solar", 64.0),
            (None, 1, 1, "Solar", 1.0), (None, 1, 2, "Solar", 2.0), (9, 1, 5, "Solar", 3.0),
        ],
    )
    # Rows without a plant replace nothing and don't meet those of the other side.
    assert sorted((tuple(r) for r in H.plant_hours(t).collect()), key=str) == [
        (6, NOON, 2.0, 0.0, 0.0), (7, NOON, 0.0, 0.0, 28.0), (9, NOON, 0.0, 0.0, 3.0), (None, NOON, 0.0, 0.0, 3.0), (None, NOON, 10.0, 0.0, 0.0),
    ]


def test_calendar_and_hourly_prices_go_to_the_rows(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = H.market_value(load_tables(spark, sf001), ReportParams())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Neither fact is dealt by slot, nor the plants' hours by hour, even if Spark broadcasts nothing by itself.
    assert "hashpartitioning(slot_id" not in plan
    assert "BroadcastHashJoin [ts#" in plan


def test_price_captured_by_hours(spark):
    node = ReportParams().nodes[0]
    t = make_tables(
        spark, hour_slots=calendar_rows(NOON, 3), plants=[(7, "A", " Solares "), (8, "B", None)], curtail_versions=[VERSION],
        generation=[(1, 7, 1, 10.0, "-"), (2, 7, 2, 30.0, "-"), (3, 7, 3, 5.0, "-"), (4, 6, 1, 1.0, "-")],
        curtailment=[(8, 2, 1, "Solar", 2.0)],
        node_prices=[(NOON, node, 20.0), (NOON + dt.timedelta(hours=1), node, 40.0), (NOON, node, NAN),
                     (NOON + dt.timedelta(hours=2), "elsewhere", 90.0)],
    )
    assert sorted(tuple(r) for r in H.market_value(t, ReportParams()).collect()) == [
        ("2024-05", "Sin clasificar", 0.0, 0.0, 2.0, 0.0, 80.0, None, 30.0, 0.0),
        ("2024-05", "Solar", 40.0, 0.0, 0.0, 1400.0, 0.0, 35.0, 30.0, 5.0),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_market_value_matches_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    found = H.market_value(load_tables(spark, data_dir), ReportParams())
    columns, expected = duck_rows(data_dir, render_sql(H.MARKET_VALUE_SQL, ReportParams()))
    assert found.columns == columns
    found = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
    assert len(found) == len(expected) and found.keys() == {r[:2] for r in expected}
    for row in expected:
        assert found[row[:2]] == pytest.approx(row[2:], rel=1e-9, abs=1e-6)


def test_storage_follows_the_hours(spark):
    """Each plant's battery against a loop over all hours, also those without rows."""
    pick = random.Random(3)
    slots = calendar_rows(NOON, 200)
    rows = [(plant, slot, 1, "Solar", pick.choice([0.0, 1e-7, 3.0, 8.0, 12.0]))
            for plant in (1, 2, 3) for slot in range(1, 201) if pick.random() < 0.3 * plant]
    rows += [(4, s, 1, "Solar", x) for s, x in ((1, 12.0), (2, 8.0), (4, 9.0))] + [(5, 1, 1, "Solar", 0.0)]
    t = make_tables(spark, hour_slots=slots, curtail_versions=[VERSION], curtailment=rows)
    found = {r["plant_id"]: tuple(r)[1:] for r in H.curtailment_storage(t, 10, 15).collect()}

    expected = {}
    for plant in (1, 2, 3, 4):
        by_slot = {r[1]: r[4] for r in rows if r[0] == plant}
        content = stored = total = 0.0
        for slot in range(1, 201):
            energy = by_slot.get(slot, 0.0)
            if energy < H.LEAST_CURTAILED:
                content -= min(content, 10)
                continue
            taken = min(energy, 10, 15 - content)
            content, stored, total = content + taken, stored + taken, total + energy
        expected[plant] = (total, stored, stored / total * 100, stored / 15)
    assert expected[4][:2] == (29.0, 24.0)
    assert found.keys() == expected.keys()
    for plant, values in expected.items():
        assert found[plant] == pytest.approx(values)


def test_gaps_skip_hours_that_the_calendar_lacks(spark):
    def at(h):
        return NOON + dt.timedelta(hours=h)

    slots = [s for s in calendar_rows(NOON, 12) if s[1] != at(4)]
    prices = [(at(h), "a_220", 1.0) for h in (1, 2, 6, 7)] + [(at(3), "A_220 ", 1.0), (at(6), "A_220", NAN)]
    prices += [(at(9), "B_220", 5.0), (at(5), "C_220", None)]
    t = make_tables(spark, hour_slots=slots, node_prices=prices)
    assert sorted(tuple(r) for r in price_gaps(t).collect()) == [
        ("A_220", at(5), at(5), 1), ("A_220", at(8), at(9), 2), ("B_220", at(1), at(8), 7), ("C_220", at(1), at(9), 8),
    ]
    assert price_gaps(make_tables(spark, hour_slots=slots)).isEmpty()
    assert price_gaps(make_tables(spark, hour_slots=slots, node_prices=[(at(1), "A", None)])).isEmpty()


def test_a_stopped_write_is_never_the_latest_version(spark):
    base = scratch_path(spark, "versions")
    assert latest_version(spark, base) is None
    first = write_version(spark.range(3), base)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{base}/v00000002")
    assert latest_version(spark, base) == first
    third = write_version(spark.range(4), base)
    assert third.endswith("v00000003") and latest_version(spark, base) == third
    assert spark.read.parquet(first).count() == 3

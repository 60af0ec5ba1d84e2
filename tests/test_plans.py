"""Plan shape: filters reach the Parquet scan, scans read only the needed
columns, dimensions are broadcast, and no Python function runs per row."""

import re

import pytest

from gridlens.operators import balance as B
from gridlens.operators import curtailment as C
from gridlens.operators import extracts as E
from gridlens.operators import prices as P
from gridlens.operators import typical_day as T
from gridlens.params import ReportParams
from gridlens.plans import report as R
from gridlens.sources.tables import load_tables

p = ReportParams()


@pytest.fixture(autouse=True)
def long_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_filters_reach_the_scan(spark, sf001):
    text = plan(E.extract_prices(load_tables(spark, sf001), p))
    assert "PushedFilters: [IsNotNull(node), In(node" in text or "In(node" in text
    assert "GreaterThanOrEqual(ts" in text


def test_fact_scans_get_slot_range_and_prune_columns(spark, sf001):
    text = plan(E.extract_generation(load_tables(spark, sf001), p))
    assert "GreaterThanOrEqual(slot_id" in text and "LessThanOrEqual(slot_id" in text
    text = plan(C.total_curtailment(load_tables(spark, sf001), p))
    scan = [line for line in text.splitlines() if "curtailment.parquet" in line or "ReadSchema" in line]
    # The total needs no technology, so the scan leaves that column out.
    assert any("ReadSchema: struct<plant_id:bigint,slot_id:bigint,version_id:bigint,curtailed:double>"
               in line for line in scan)


def test_dimensions_are_broadcast(spark, sf001):
    text = plan(E.extract_curtailment(load_tables(spark, sf001), p))
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


def test_balance_joins_once_per_key_without_pairs(spark, sf001):
    text = plan(B.energy_balance(load_tables(spark, sf001), p))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("schema", ["struct<plant_id:bigint,slot_id:bigint,version_id",
                                    "struct<generation_id:bigint,plant_id:bigint,slot_id:bigint"])
def test_balance_reads_two_months_of_each_fact(spark, sf001, schema):
    t = load_tables(spark, sf001)
    text = plan(B.energy_balance(t, p))
    scans = [line for line in text.splitlines() if "FileScan" in line and "ReadSchema: " + schema in line]
    assert len(scans) == 2
    # Each scan's slot range covers one month, well short of a whole window.
    month_slots = t.hour_slots.where(f"year = {p.year} and month = {p.month}").count()
    for line in scans:
        lo = int(re.search(r"GreaterThanOrEqual\(slot_id,(\d+)\)", line).group(1))
        hi = int(re.search(r"LessThanOrEqual\(slot_id,(\d+)\)", line).group(1))
        assert hi - lo < 2 * month_slots


@pytest.mark.parametrize("build", [
    lambda t: P.solar_spread(t, p), lambda t: B.energy_balance(t, p), lambda t: C.curtailment_distribution(t, p),
    lambda t: T.typical_date(t, p), lambda t: T.typical_day_by_month(t), lambda t: R.report_kpi_values(t, p),
    lambda t: R.number_formats(t),
])
def test_no_python_functions_or_cartesian_products(spark, sf001, build):
    text = plan(build(load_tables(spark, sf001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_number_texts_stay_small_enough_to_be_compiled(spark, sf001):
    code = R.number_formats(load_tables(spark, sf001))._jdf.queryExecution().debug().codegenToSeq()
    sizes = [code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())]
    assert 0 < max(sizes) < 8000  # the JVM interprets longer methods, row by row

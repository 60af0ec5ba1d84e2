"""Table reading: missing columns, calendar ranges and stored extracts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlens.operators import balance as B
from gridlens.operators import curtailment as C
from gridlens.operators import extracts as E
from gridlens.params import ReportParams
from gridlens.sources import jdbc
from gridlens.sources.tables import load_tables


def test_missing_column_is_named(spark, tmp_path):
    spark.createDataFrame([(1, 1, 1, "x")], "plant_id long, slot_id long, version_id long, tech string").write.parquet(
        str(tmp_path / "curtailment.parquet"))
    with pytest.raises(ValueError, match="curtailment lacks curtailed"):
        load_tables(spark, str(tmp_path)).curtailment


def test_a_calendar_replaced_in_place_loses_no_row(spark, sf001, tmp_path):
    p = ReportParams()
    for name in ("generation", "plants", "hour_slots"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    want = E.extract_generation(load_tables(spark, str(tmp_path)), p).count()
    slots = load_tables(spark, sf001).hour_slots
    kept = slots.where("year < 2025").toPandas()
    kept.to_parquet(tmp_path / "hour_slots.parquet", coerce_timestamps="us")
    spark.catalog.refreshByPath(str(tmp_path / "hour_slots.parquet"))
    assert 0 < E.extract_generation(load_tables(spark, str(tmp_path)), p).count() < want
    shutil.copyfile(os.path.join(sf001, "hour_slots.parquet"), tmp_path / "hour_slots.parquet")
    spark.catalog.refreshByPath(str(tmp_path / "hour_slots.parquet"))
    assert E.extract_generation(load_tables(spark, str(tmp_path)), p).count() == want


def test_planning_over_known_files_starts_no_job(spark, sf001):
    p, tracker = ReportParams(), spark.sparkContext.statusTracker()
    for build in (C.total_curtailment, B.energy_balance):
        build(load_tables(spark, sf001), p)
    spark.sparkContext.setJobGroup("planning", "planning")
    try:
        for build in (C.total_curtailment, B.energy_balance):
            build(load_tables(spark, sf001), p)._jdf.queryExecution().executedPlan()
        assert list(tracker.getJobIdsForGroup("planning")) == []
        assert C.total_curtailment(load_tables(spark, sf001), p).count() == 1
        assert list(tracker.getJobIdsForGroup("planning")) != []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_slot_ranges_follow_runs_of_ids(spark):
    ids = [*range(10, 50), *range(90, 130), 1000]
    slots = spark.createDataFrame([(i,) for i in ids], "slot_id long")
    assert E.slot_ranges(slots) == [(10, 49), (90, 129), (1000, 1000)]
    scattered = spark.createDataFrame([(i * 10,) for i in range(100)], "slot_id long")
    assert E.slot_ranges(scattered) == [(0, 990)]


def test_jdbc_query_reads_both_windows_in_slot_slices():
    p = ReportParams()
    q = jdbc.CURTAILMENT_WINDOW_QUERY.format(y=p.year, m=p.month, prior=p.prior_year)
    assert f"(s.year = {p.year} AND s.month <= {p.month}) OR s.year = {p.prior_year}" in q
    for table in ("curtailment c", "curtail_versions v", "hour_slots s", "plants p"):
        assert table in q
    b = jdbc.slot_bounds_query(p)
    assert b.startswith("SELECT MIN(slot_id) AS lo, MAX(slot_id) AS hi FROM hour_slots")
    assert f"year = {p.prior_year}" in b


def test_stored_extracts_match_direct_extracts(spark, sf001):
    p = ReportParams()
    t = load_tables(spark, sf001)
    stored = E.store_extracts(t, p, tempfile.mkdtemp(prefix="gl-store-"))
    for name, direct in (("prices", E.extract_prices(t, p)), ("generation", E.extract_generation(t, p))):
        got = stored.stored_extract(name, p)
        assert sorted(got.collect()) == sorted(direct.select(*got.columns).collect())
    assert stored.stored_extract("prices", p).where(F.col("window_name").isNull()).count() == 0

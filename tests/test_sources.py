"""Sources and sinks: cached extract files, text and Parquet snapshots,
exported results and incremental loads."""

import collections
import csv
import datetime as dt
import functools
import io
import os
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators import extracts as E
from gridlens.operators import quality as Q
from gridlens.params import ReportParams
from gridlens.plans import report as R
from gridlens.sources import snapshots as S
from gridlens.sources.tables import load_tables
from gridlens.streaming import incremental as I


def _python_parse(lines, prefix, n_fields):
    """Records of each file by Python's csv reader, header and empty records dropped."""
    files = collections.defaultdict(list)
    for r in sorted(lines, key=lambda r: (r.file_name, r.line_no)):
        if r.file_name.startswith(prefix):
            files[r.file_name].append(r.line)
    good, bad = [], 0
    for name, ls in files.items():
        recs = list(csv.reader(io.StringIO("\n".join(ls), newline=""), delimiter=";"))[1:]
        for rec in recs:
            if not rec or rec == [""]:
                continue
            if len(rec) == n_fields:
                good.append((name, rec[0]))
            else:
                bad += 1
    return sorted(good), bad


def _lines(spark, rows, name="vertimientos_1.csv"):
    return spark.createDataFrame([(i, name, i + 1, l) for i, l in enumerate(rows)],
                                 "line_id long, file_name string, line_no int, line string")


def test_csv_snapshots_round_trip(spark, sf001):
    t = load_tables(spark, sf001)
    p = ReportParams()
    base = tempfile.mkdtemp(prefix="gl-csv-")
    counts = {(r.extract, r.window_name): r.rows for r in S.write_csv_snapshots(t, p, base).collect()}
    for name, df in [("curtailment", E.extract_curtailment(t, p)), ("prices", E.extract_prices(t, p)),
                     ("generation", E.extract_generation(t, p))]:
        back = S.read_snapshot(spark, base, name).select(*df.columns)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        for w in ("study", "comparison"):
            assert counts[(name, w)] == df.where(F.col("window_name") == w).count()
    # A second write replaces the first.
    S.write_csv_snapshots(t, p, base)
    assert S.read_snapshot(spark, base, "prices").count() == E.extract_prices(t, p).count()


def test_generation_snapshot_reuse(spark, sf001):
    t = load_tables(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="gl-snap-"), "gen")
    p = ReportParams()
    first = S.generation_snapshot(t, p, path, reuse=False)
    want = E.extract_generation(t, p)
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    # A snapshot taken for a later month serves an earlier one with its windows reapplied.
    again = S.generation_snapshot(t, ReportParams(year=2025, month=3), path, reuse=True)
    want3 = E.extract_generation(t, ReportParams(year=2025, month=3))
    assert again.exceptAll(want3).count() == 0 and want3.exceptAll(again).count() == 0
    assert os.path.isdir(os.path.join(path, "year=2025", "month=6"))


def test_result_export_writes_three_datasets(spark, sf001):
    out = tempfile.mkdtemp(prefix="gl-res-")
    t = load_tables(spark, sf001)
    rows = {r.dataset: r.rows for r in R.result_export(t, ReportParams(), out).collect()}
    assert set(rows) == {"monthly_node_price", "solar_spread", "daily_spread"}
    assert rows["solar_spread"] == 3
    assert spark.read.parquet(os.path.join(out, "daily_spread")).columns == [
        "date", "node", "solar", "other", "spread"]


def test_incremental_load_survives_a_stop(spark):
    schema = "generation_id bigint, plant_id bigint, slot_id bigint, energy double, subtech string"
    target = I.new_target(tempfile.mkdtemp(prefix="gl-inc-"))
    batch1 = [(1, 1, 1, 1.0, "-"), (2, 1, 2, 2.0, "-"), (-3, 1, 3, 3.0, "-")]
    src = spark.createDataFrame(batch1, schema)
    r1 = I.load_increment(src, target)
    assert (r1.from_mark, r1.to_mark, r1.rows.count()) == (0, 2, 2)
    # New rows arrive, including a late one for an early slot; the next run stops before committing.
    batch2 = batch1 + [(5, 2, 1, 5.0, "-"), (4, 1, 9, 4.0, None)]
    src2 = spark.createDataFrame(batch2, schema)
    stopped = I.load_increment(src2, target, stop_before_commit=True)
    assert stopped.rows.count() == 2
    assert I.stored_mark(spark, target) == 2
    assert I.committed_rows(spark, target, schema).count() == 2
    # Restart from the stored mark: every row above 0 exactly once.
    r3 = I.load_increment(src2, target)
    assert (r3.from_mark, r3.to_mark) == (2, 5)
    ids = sorted(r.generation_id for r in I.committed_rows(spark, target, schema).collect())
    assert ids == [1, 2, 4, 5]
    r4 = I.load_increment(src2, target)
    assert (r4.to_mark, r4.rows.count()) == (5, 0)


def test_input_validation_fails_on_unusable_tables(spark, sf001):
    rows = {r.table_name: (r.rows, r.valid_rows) for r in Q.quality_counts(load_tables(spark, sf001)).collect()}
    assert set(rows) == set(Q.REQUIRED)
    base = tempfile.mkdtemp(prefix="gl-bad-")
    for name in Q.REQUIRED:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(base, f"{name}.parquet"))
    empty = os.path.join(tempfile.mkdtemp(prefix="gl-bad2-"))
    for name in Q.REQUIRED:
        src = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "plants":
            src = src.limit(0)
        src.write.parquet(os.path.join(empty, f"{name}.parquet"))
    with pytest.raises(Q.InputError, match="plants"):
        Q.quality_counts(load_tables(spark, empty))
    nulls = tempfile.mkdtemp(prefix="gl-bad3-")
    for name in Q.REQUIRED:
        src = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "node_prices":
            src = src.withColumn("price", F.lit(float("nan")))
        src.write.parquet(os.path.join(nulls, f"{name}.parquet"))
    with pytest.raises(Q.InputError, match="node_prices"):
        Q.quality_counts(load_tables(spark, nulls))
    missing = tempfile.mkdtemp(prefix="gl-bad4-")
    for name in Q.REQUIRED:
        src = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "generation":
            src = src.drop("energy")
        src.write.parquet(os.path.join(missing, f"{name}.parquet"))
    with pytest.raises(Q.InputError, match="generation"):
        Q.quality_counts(load_tables(spark, missing))


def test_month_range_rejects_reversed(spark, sf001):
    t = load_tables(spark, sf001)
    with pytest.raises(ValueError):
        E.generation_month_range(t, (2025, 3), (2025, 2))
    one = E.generation_month_range(t, (2025, 2), (2025, 2))
    assert one.where("month != 2 or year != 2025").count() == 0
    assert one.count() == E.extract_generation(t, ReportParams(year=2025, month=2)).where(
        "year = 2025 and month = 2").count()

"""The report's written tables and the results over all months, against the plainer results they build on."""

import os

from pyspark.sql import functions as F

from gridlens.operators import curtailment as C
from gridlens.operators import prices as P
from gridlens.operators import typical_day as T
from gridlens.params import ReportParams
from gridlens.plans import report as R
from gridlens.session import scratch_path
from gridlens.sources.tables import load_tables

p = ReportParams()


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_tables_are_complete_and_in_order(spark, sf001):
    t = load_tables(spark, sf001)
    out = scratch_path(spark, "report")
    written = {r["dataset"]: r["rows"] for r in R.report_tables(t, p, out).collect()}
    assert {"solar_spread", "report_kpis", "typical_date", "signed_profile_stack"} <= set(written)
    months = [r["position"] for r in spark.read.parquet(f"{out}/monthly_curtailment").collect()]
    assert months == list(range(written["monthly_curtailment"])) and months
    kpis = spark.read.parquet(f"{out}/report_kpis")
    assert rows(kpis) == rows(R.report_kpis(t, p)) and written["report_kpis"] == len(R.KPI_KEYS)
    assert [r["position"] for r in kpis.collect()] == list(range(1, len(R.KPI_KEYS) + 1))


def test_rows_of_every_typical_date(spark, data_root):
    for scale in ("sf0.01", "odd"):
        t = load_tables(spark, os.path.join(data_root, scale))
        dates = {(r["year"], r["month"]): r["date"] for r in T.typical_day_by_month(t).collect()}
        valid = [r for r in T.valid_rows(t).collect() if dates[r["year"], r["month"]] == r["date"]]
        found = T.typical_day_rows_by_month(t)
        assert sorted(r["generation_id"] for r in valid) == sorted(r["generation_id"] for r in found.collect())
        assert {(r["year"], r["month"]) for r in found.collect()} == set(dates)


def test_series_labels(spark, sf001):
    t = load_tables(spark, sf001)
    pairs = {(r["tech"], r["subtech"]) for r in T.valid_rows(t).collect()}
    assert rows(T.series_label(t)) == sorted(((a, b, f"{a} | {b}") for a, b in pairs), key=repr)


def test_months_are_numbered_without_gaps(spark, sf001):
    t = load_tables(spark, sf001)
    priced = P.price_year_over_year(t, p).where(F.coalesce("price", "price_prior").isNotNull())
    months = sorted({f"{r['month_key'] // 100}-{r['month_key'] % 100:02}" for r in priced.collect()})
    want = [("prices", m, i) for i, m in enumerate(months)]
    want += [("curtailment", r["period"], r["position"]) for r in C.monthly_curtailment(t, p).collect()]
    assert rows(R.period_ordinal(t, p)) == sorted(want, key=repr)

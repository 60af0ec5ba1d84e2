"""Ready-to-run jobs: each takes a Spark session and the folder holding the
market tables (``<data_dir>/<table>.parquet``) and returns a DataFrame.

They run the report's default month (see :class:`ReportParams`); call the
operators directly to choose another month, node list or option.  Jobs that
write datasets put them in a new folder under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import balance as B
from .operators import cached_check as CC
from .operators import curtailment as C
from .operators import extracts as E
from .operators import places as PL
from .operators import plant_hours as H
from .operators import prices as P
from .operators import quality as Q
from .operators import representative_days as D
from .operators import revisions as V
from .operators import typical_day as T
from .operators.price_gaps import price_gaps as find_price_gaps
from .params import ReportParams
from .plans import report as R
from .plans.charts import store_chart_data
from .session import scratch_path
from .sources import csv_extracts as X
from .sources import snapshots as S
from .sources.tables import load_tables
from .streaming import incremental as I
from .streaming.totals import add_to_totals

DEFAULT = ReportParams()


def _t(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir)


# Extracts and input checks.
def extract_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curtailment rows of the study and comparison windows with plant, period and calendar."""
    return E.extract_curtailment(_t(spark, data_dir), DEFAULT)


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of the report nodes in both windows, with the month-end cut-off."""
    return E.extract_prices(_t(spark, data_dir), DEFAULT)


def extract_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation rows of both windows with plant technology and calendar."""
    return E.extract_generation(_t(spark, data_dir), DEFAULT)


def extract_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation rows of the report month in the baseline year."""
    return E.extract_baseline(_t(spark, data_dir), DEFAULT.baseline_year, DEFAULT.month)


def generation_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation rows from January of the prior year through the report month."""
    return E.generation_month_range(_t(spark, data_dir), (DEFAULT.prior_year, 1), (DEFAULT.year, DEFAULT.month))


def window_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each extract per window."""
    return E.window_row_counts(_t(spark, data_dir), DEFAULT)


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, time range, years and quarters of each extract window."""
    return E.data_coverage(_t(spark, data_dir), DEFAULT)


def union_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nodes and months of the price extract with their positions."""
    return E.union_keys(_t(spark, data_dir), DEFAULT)


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and valid rows per input table; fails on an unusable table."""
    return Q.quality_counts(_t(spark, data_dir))


# Prices.
def monthly_node_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per month and node over both windows."""
    return P.monthly_node_price(_t(spark, data_dir), DEFAULT)


def monthly_system_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study month, the mean of the nodes' monthly means."""
    return P.monthly_system_price(_t(spark, data_dir), DEFAULT)


def period_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average study price as a mean of monthly system prices."""
    return P.period_average_price(_t(spark, data_dir), DEFAULT)


def peak_price_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study month with the highest system price."""
    return P.peak_price_month(_t(spark, data_dir), DEFAULT)


def price_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly node prices of the report year beside the previous year."""
    return P.price_year_over_year(_t(spark, data_dir), DEFAULT)


def seasonal_node_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per calendar month and node, all years pooled."""
    return P.seasonal_node_price(_t(spark, data_dir))


def dominant_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year with the most price rows."""
    return P.dominant_year(_t(spark, data_dir))


def solar_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node, solar-hour against other-hour mean price over the study window."""
    return P.solar_spread(_t(spark, data_dir), DEFAULT)


def daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and node, solar and other block means and their gap."""
    return P.daily_spread(_t(spark, data_dir), DEFAULT)


def widest_spread_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node with the largest absolute solar spread."""
    return P.widest_spread_node(_t(spark, data_dir), DEFAULT)


def peak_spread_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of the largest daily spread of each report node."""
    return P.peak_spread_day(_t(spark, data_dir), DEFAULT)


def node_spread_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute period spread of each report node, 0 when absent."""
    return P.node_spread_lookup(_t(spark, data_dir), DEFAULT)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of hours without a price, per node."""
    return find_price_gaps(_t(spark, data_dir))


# Places.
def node_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label and zone of every node code in the prices."""
    return PL.node_labels(_t(spark, data_dir))


def node_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points of the report nodes."""
    return PL.node_coordinates(_t(spark, data_dir), DEFAULT.nodes)


def price_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nodes with coordinates and this and last year's report-month price."""
    return PL.price_map_table(_t(spark, data_dir), DEFAULT)


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communes rolled up to regions with name and bounding box."""
    return PL.region_rollup(_t(spark, data_dir))


# Curtailment.
def drop_zero_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean curtailment rows: exact zeros dropped, labels tidied.

    They are stored under the checkpoint folder beside the number of zeros dropped per window.
    """
    return E.store_clean_curtailment(_t(spark, data_dir), DEFAULT, scratch_path(spark, "clean-curtailment"))


def curtailment_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curtailment per period as published and after revisions; the current rows are written too."""
    return V.curtailment_restatement(_t(spark, data_dir), scratch_path(spark, "restated-curtailment"))


def curtailment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each curtailment row ends up on its way into the energy balance."""
    return V.curtailment_reconciliation(_t(spark, data_dir), DEFAULT)


def curtailment_share_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curtailed share of injected plus curtailed energy per calendar quarter."""
    return B.curtailment_share_by_quarter(_t(spark, data_dir), DEFAULT)


def plant_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-window curtailment per plant name and technology."""
    return C.plant_curtailment(_t(spark, data_dir), DEFAULT)


def top_curtailed_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The N most curtailed plants, title-cased."""
    return C.top_curtailed_plants(_t(spark, data_dir), DEFAULT)


def top_plant_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The N largest plant totals per version period, ranked together."""
    return C.top_plant_periods(_t(spark, data_dir), DEFAULT)


def top_plant_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most curtailed plant with its headline name."""
    return C.top_plant_kpi(_t(spark, data_dir), DEFAULT)


def total_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total curtailment of the study window."""
    return C.total_curtailment(_t(spark, data_dir), DEFAULT)


def monthly_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-window curtailment per version period."""
    return C.monthly_curtailment(_t(spark, data_dir), DEFAULT)


def curtailment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of curtailment values per version period."""
    return C.curtailment_distribution(_t(spark, data_dir), DEFAULT)


def quarterly_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curtailment by calendar year and quarter over both windows."""
    return C.quarterly_curtailment(_t(spark, data_dir), DEFAULT)


def quarter_comparison_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four quarters of curtailment, prior year against report year."""
    return C.quarter_comparison_curtailment(_t(spark, data_dir), DEFAULT)


# Balance and storage.
def energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injected against curtailed energy of the report month and a year earlier."""
    return B.energy_balance(_t(spark, data_dir), DEFAULT)


def energy_balance_preaggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The energy balance counting each generation row once."""
    return B.energy_balance(_t(spark, data_dir), DEFAULT, preaggregate=True)


def quarterly_storage_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery injection by year and quarter over both windows."""
    return B.quarterly_storage_injection(_t(spark, data_dir), DEFAULT)


def quarter_comparison_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four quarters of battery injection, prior year against report year."""
    return B.quarter_comparison_storage(_t(spark, data_dir), DEFAULT)


# Plants hour by hour.
def plant_hour_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injected, withdrawn and curtailed energy per plant and hour, stored under the checkpoint folder."""
    return H.store_plant_hours(_t(spark, data_dir), scratch_path(spark, "plant-hours"))


def market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worth and captured price of each technology's energy per month."""
    return H.market_value(_t(spark, data_dir), DEFAULT)


def curtailment_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curtailed energy that a battery at each plant could have stored."""
    return H.curtailment_storage(_t(spark, data_dir))


# Typical day.
def daily_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the report month's day by feature matrix."""
    return T.daily_curves(_t(spark, data_dir), DEFAULT.year, DEFAULT.month)


def daily_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled day by feature matrix of the report month."""
    return T.daily_matrix(_t(spark, data_dir), DEFAULT.year, DEFAULT.month)


def mean_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of each feature of the report month."""
    return T.mean_curve(_t(spark, data_dir), DEFAULT.year, DEFAULT.month)


def feature_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised matrix of the report month."""
    return T.feature_zscores(_t(spark, data_dir), DEFAULT.year, DEFAULT.month)


def day_typicality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and rank of each day of the report month."""
    return T.day_typicality(_t(spark, data_dir), DEFAULT.year, DEFAULT.month)


def typical_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical date of the report month and of the baseline month."""
    return T.typical_date(_t(spark, data_dir), DEFAULT)


def typical_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation rows of both typical dates."""
    return T.typical_day(_t(spark, data_dir), DEFAULT)


def typical_day_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical date of every month of the history."""
    return T.typical_day_by_month(_t(spark, data_dir))


def typical_day_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation rows of every month's typical date."""
    return T.typical_day_rows_by_month(_t(spark, data_dir))


def representative_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve real days that stand for the whole history, with the days each represents."""
    return D.representative_days(_t(spark, data_dir))


def series_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of each technology and subtype."""
    return T.series_label(_t(spark, data_dir))


def technology_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile category of every technology and subtype spelling."""
    return T.technology_category(_t(spark, data_dir))


def technology_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy by time of day and category on the typical dates."""
    return T.technology_profile(_t(spark, data_dir), DEFAULT)


def profile_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each typical-day profile can be drawn."""
    return T.profile_sufficiency(_t(spark, data_dir), DEFAULT)


def signed_profile_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked positive and negative bands of the typical-day profiles."""
    return T.signed_profile_stack(_t(spark, data_dir), DEFAULT)


# Text and labels.
def clean_plant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted, cleaned, title-cased and headline forms of plant names."""
    return R.clean_plant_names(_t(spark, data_dir))


def number_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer and decimal display text of every generation value."""
    return R.number_formats(_t(spark, data_dir))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and quarter labels of the calendar."""
    return R.period_labels(_t(spark, data_dir))


# Report.
def period_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each month on the axes of the price and curtailment results."""
    return R.period_ordinal(_t(spark, data_dir), DEFAULT)


def report_kpi_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers and dates as one typed row."""
    return R.report_kpi_values(_t(spark, data_dir), DEFAULT)


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline values as display text under their placeholder keys."""
    return R.report_kpis(_t(spark, data_dir), DEFAULT)


def report_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of every figure of the report, stored under the checkpoint folder."""
    return store_chart_data(_t(spark, data_dir), DEFAULT, scratch_path(spark, "chart-data"))


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every result table of the report; rows written per dataset."""
    return R.report_tables(_t(spark, data_dir), DEFAULT, scratch_path(spark, "report"))


def result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly price, spread and daily spread datasets."""
    return R.result_export(_t(spark, data_dir), DEFAULT, scratch_path(spark, "results"))


# Sources and sinks.
def csv_raw_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per raw field count of each cached extract file."""
    return X.csv_raw_audit(_t(spark, data_dir).extract_lines)


def csv_curtailment_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the cached curtailment files, stored beside the malformed records under the checkpoint folder."""
    return X.parse_curtailment(_t(spark, data_dir).extract_lines).store(scratch_path(spark, "parsed-curtailment")).rows


def csv_generation_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the cached generation files, stored beside the malformed records under the checkpoint folder."""
    return X.parse_generation(_t(spark, data_dir).extract_lines).store(scratch_path(spark, "parsed-generation")).rows


def csv_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the cached price files, stored beside the malformed records under the checkpoint folder."""
    return X.parse_prices(_t(spark, data_dir).extract_lines).store(scratch_path(spark, "parsed-prices")).rows


def cached_extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly injected and curtailed energy and system price from the cached files."""
    return X.cached_extract_summary(_t(spark, data_dir).extract_lines, scratch_path(spark, "cached-extracts"))


def cached_generation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the cached generation files match the table; ids that differ are stored under the checkpoint folder."""
    return CC.cached_generation_check(_t(spark, data_dir), scratch_path(spark, "cached-check"))


def csv_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six ';'-separated window snapshots; rows per snapshot."""
    return S.write_csv_snapshots(_t(spark, data_dir), DEFAULT, scratch_path(spark, "csv-snapshots"))


def snapshot_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation extract taken once as a snapshot, then served from it."""
    t = _t(spark, data_dir)
    path = scratch_path(spark, "generation-snapshot")
    S.generation_snapshot(t, DEFAULT, path, reuse=False)
    return S.generation_snapshot(t, DEFAULT, path, reuse=True)


def incremental_generation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First incremental load of generation into a new target: every row with id above 0."""
    target = I.new_target(scratch_path(spark, "incremental"))
    return I.load_increment(_t(spark, data_dir).generation, target).rows


def generation_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per plant after a first load of all generation into a new dataset."""
    t = _t(spark, data_dir)
    return add_to_totals(t.generation, t.hour_slots, scratch_path(spark, "running-totals"))

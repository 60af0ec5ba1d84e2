"""Reading the curtailment windows straight from a relational database.

The joined and window-filtered query runs inside the database (so only the
window's rows travel) and Spark reads it in parallel slices of the slot id:
``numPartitions`` connections, each reading one slot-id range.  The slot-id
bounds come from the calendar table, which is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..params import ReportParams

# SQL run by the database for the curtailment windows; {y}, {m}, {prior} are the
# report year, month and prior year.
CURTAILMENT_WINDOW_QUERY = """
SELECT TRIM(REPLACE(REPLACE(p.plant_name, CHAR(13), ' '), CHAR(10), ' ')) AS plant_name,
       c.plant_id, c.slot_id,
       TRIM(REPLACE(REPLACE(c.tech, CHAR(13), ''), CHAR(10), '')) AS tech,
       v.period, s.quarter_hour, s.day, s.hour, s.minute, s.year, s.month, c.curtailed,
       CASE WHEN s.year = {y} THEN 'study' ELSE 'comparison' END AS window_name
FROM curtailment c
JOIN curtail_versions v ON v.version_id = c.version_id
JOIN hour_slots s ON s.slot_id = c.slot_id
JOIN plants p ON p.plant_id = c.plant_id
WHERE (s.year = {y} AND s.month <= {m}) OR s.year = {prior}
"""


def slot_bounds_query(p: ReportParams) -> str:
    return (
        "SELECT MIN(slot_id) AS lo, MAX(slot_id) AS hi FROM hour_slots "
        f"WHERE (year = {p.year} AND month <= {p.month}) OR year = {p.prior_year}"
    )


def read_curtailment_windows(spark: SparkSession, url: str, p: ReportParams, num_partitions: int = 64,
                             properties: dict | None = None) -> DataFrame:
    """Curtailment rows of both windows of ``p``, read from ``url`` in slices.

    ``properties`` carries the driver class, user and password as Spark's
    JDBC source expects them.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"({slot_bounds_query(p)}) b", properties=props).first()
    table = f"({CURTAILMENT_WINDOW_QUERY.format(y=p.year, m=p.month, prior=p.prior_year)}) w"
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props).limit(0)
    return spark.read.jdbc(
        url, table, column="slot_id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions, properties=props,
    )

"""Snapshots of the window extracts and exported result datasets.

Extracts are stored once per report run, as Parquet partitioned by calendar
year and month (so a rerun reads only the months it needs) or as
';'-separated text for exchange with spreadsheet users.  Result datasets are
written with Spark's own writers; every write replaces the previous contents
of its target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extracts as E
from ..params import ReportParams
from ..session import run_concurrently
from ..sources.tables import Tables
from .csv_extracts import read_csv, write_csv


def snapshot_exists(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was finished, even one without rows."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def generation_snapshot(t: Tables, p: ReportParams, path: str, reuse: bool = False) -> DataFrame:
    """Generation extract of a report month, persisted once and reused.

    Without ``reuse`` (or with no snapshot at ``path``) the extract is
    computed, written partitioned by year and month (replacing an earlier
    snapshot) and read back.  With ``reuse`` the snapshot is read and the
    study and comparison windows are applied again, so a snapshot taken for
    another month still yields the right rows.
    """
    if not (reuse and snapshot_exists(t.spark, path)):
        E.extract_generation(t, p).drop("window_name").write.mode("overwrite").partitionBy(
            "year", "month"
        ).parquet(path)
    snap = t.spark.read.schema(", ".join(f"{c} {k}" for c, k in _GEN_TYPES)).parquet(path)
    tagged = snap.withColumn("window_name", E.window_tag(p, F.col("year"), F.col("month")))
    return tagged.where(F.col("window_name").isNotNull()).select(
        *[F.col(c).cast(k).alias(c) for c, k in _GEN_TYPES], "window_name"
    )


_GEN_TYPES = [
    ("generation_id", "bigint"), ("plant_id", "bigint"), ("slot_id", "bigint"), ("ts", "timestamp_ntz"),
    ("year", "int"), ("month", "int"), ("energy", "double"), ("tech", "string"), ("subtech", "string"),
]

# Spark schemas of the three extracts as stored in text snapshots.
CSV_SCHEMAS = {
    "curtailment": (
        "plant_name string, plant_id bigint, slot_id bigint, tech string, period date, quarter_hour int, "
        "day int, hour int, minute int, year int, month int, curtailed double"
    ),
    "prices": "ts timestamp_ntz, node string, price double",
    "generation": (
        "generation_id bigint, plant_id bigint, slot_id bigint, ts timestamp_ntz, year int, month int, "
        "energy double, tech string, subtech string"
    ),
}


def write_csv_snapshots(t: Tables, p: ReportParams, base: str) -> DataFrame:
    """Write each extract as ';'-separated text, one snapshot per window.

    Snapshots go to ``<base>/<extract>/window_name=<window>``; earlier ones are
    replaced.  Returns the data rows read back per extract and window.
    """
    extracts = {
        "curtailment": E.extract_curtailment(t, p),
        "prices": E.extract_prices(t, p),
        "generation": E.extract_generation(t, p),
    }
    counts = None
    for name, df in extracts.items():
        path = f"{base.rstrip('/')}/{name}"
        write_csv(df, path, partition_by=["window_name"])
        back = read_snapshot(t.spark, base, name)
        c = back.groupBy("window_name").count().withColumn("extract", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    keys = t.spark.createDataFrame(
        [(e, w) for e in E.EXTRACT_NAMES for w in E.WINDOW_NAMES], "extract string, window_name string"
    )
    return keys.join(counts, ["extract", "window_name"], "left").select(
        "extract", "window_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows")
    )


def read_snapshot(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Rows of one text snapshot, typed, with their window."""
    schema = CSV_SCHEMAS[name] + ", window_name string"
    return read_csv(spark, f"{base.rstrip('/')}/{name}", schema)


def export_results(results: dict[str, DataFrame], base: str, max_parallel: int = 8) -> DataFrame:
    """Write named result datasets as Parquet under ``base`` (no row index),
    replacing earlier ones, and return the rows written per dataset.

    The datasets are independent, so up to ``max_parallel`` writes run at once.
    """
    paths = {name: f"{base.rstrip('/')}/{name}" for name in results}

    def writer(name: str) -> Callable[[], None]:
        return lambda: results[name].write.mode("overwrite").parquet(paths[name])

    run_concurrently({name: writer(name) for name in results}, max_parallel)
    spark = next(iter(results.values())).sparkSession
    counts = [
        spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("dataset"), F.col("count").cast("bigint").alias("rows")
        )
        for name, path in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

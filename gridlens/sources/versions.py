"""Datasets that are replaced as a whole, without deleting anything.

Every write goes to a new numbered folder under the dataset's own, and readers
take the newest one whose write was finished.  A stopped write is therefore
never seen, and a job that still reads the earlier version is not disturbed.
Old versions can be removed by a retention job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _numbers(spark: SparkSession, base: str) -> dict[int, bool]:
    """Number of every version under `base`, and whether its write was finished."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(base)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(folder):
        return {}
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    return {int(n[1:]): files.exists(path(f"{base}/{n}", "_SUCCESS")) for n in names if n[:1] == "v" and n[1:].isdigit()}


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest finished version of the dataset at `base`; None before the first."""
    done = [n for n, finished in _numbers(spark, base).items() if finished]
    return f"{base}/v{max(done):08d}" if done else None


def write_version(rows: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write `rows` as the next version of the dataset at `base` and return its folder."""
    path = f"{base}/v{max(_numbers(rows.sparkSession, base), default=0) + 1:08d}"
    rows.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(path)
    return path

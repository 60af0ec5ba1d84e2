"""Incremental loads of generation rows with a high-water mark.

Each run loads the rows whose id is above the stored mark and appends them to
a target table.  The target keeps a small commit log next to the data:

* every run writes its rows to a new folder ``runs/attempt=<id>``;
* only after that write has succeeded does it append one log row
  (attempt, mark it started from, new mark, rows) under ``commits/``.

Readers and the next run look only at attempts named in the log, so a run
stopped at any point leaves nothing visible; restarting from the stored mark
loads the same rows again under a new attempt.  Nothing is deleted, so the
loader needs no cleanup rights on the target; abandoned attempt folders can be
removed by a retention job.  Late rows with high ids are picked up by the first
run after they arrive, whatever their time slot.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "attempt string, from_mark bigint, to_mark bigint, rows bigint, committed_at timestamp"


@dataclass
class LoadResult:
    attempt: str
    from_mark: int
    to_mark: int
    rows: DataFrame


def _commits(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{target}/commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def stored_mark(spark: SparkSession, target: str) -> int:
    """The mark of the last committed run, 0 before the first."""
    row = _commits(spark, target).agg(F.max("to_mark").alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def committed_rows(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """All rows of committed runs; rows of stopped runs stay invisible."""
    done = _commits(spark, target).select("attempt")
    if done.isEmpty():
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema + ", attempt string").parquet(f"{target}/runs")
    return rows.join(done, "attempt", "left_semi").drop("attempt")


def load_increment(source: DataFrame, target: str, id_col: str = "generation_id",
                   stop_before_commit: bool = False) -> LoadResult:
    """Load the rows of ``source`` above the stored mark into ``target``.

    Rows with an id at or below 0 are never loaded.  The new mark is the
    largest id loaded (unchanged when nothing is new) and is stored only after
    the rows are written.  ``stop_before_commit`` ends the run between the two
    steps, as a crash there would.
    """
    spark = source.sparkSession
    mark = stored_mark(spark, target)
    attempt = uuid.uuid4().hex
    new = source.where((F.col(id_col) > F.lit(mark)) & (F.col(id_col) > 0))
    new.write.mode("errorifexists").parquet(f"{target}/runs/attempt={attempt}")
    written = spark.read.schema(new.schema).parquet(f"{target}/runs/attempt={attempt}")
    stats = written.agg(F.max(id_col).alias("hi"), F.count("*").alias("n")).first()
    to_mark = int(stats["hi"]) if stats["hi"] is not None else mark
    if not stop_before_commit:
        spark.createDataFrame(
            [(attempt, mark, to_mark, int(stats["n"]))], "attempt string, from_mark bigint, to_mark bigint, rows bigint"
        ).withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            f"{target}/commits"
        )
    return LoadResult(attempt, mark, to_mark, written)


def new_target(base: str) -> str:
    return f"{base.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"

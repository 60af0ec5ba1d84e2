"""Spark session settings the report jobs are written for."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every session running the jobs should carry.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """A session for local runs and tests; a cluster passes its own settings."""
    b = SparkSession.builder.master(master).appName("gridlens")
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(conf or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, which all executors must share.

    It is the one the Spark context already has, or else the one named in
    ``spark.checkpoint.dir``.  A local run with neither gets a fresh folder
    under the system's temporary directory; on a cluster that folder would be
    seen by one machine only, so there a missing setting is an error.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="gridlens-ckpt-")
    context.setCheckpointDir(folder)
    return context._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/gridlens/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: dict[str, Callable[[], object]], max_parallel: int = 8) -> dict[str, object]:
    """Run independent Spark actions from several threads at once.

    Each task submits its own jobs; the scheduler interleaves their stages, so
    many small result writes keep every executor busy instead of waiting for
    one another.  Results come back by name; the first failure is raised.
    """
    if len(tasks) <= 1 or max_parallel <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


__all__ = ["build_session", "ensure_checkpoint_dir", "scratch_path", "RECOMMENDED_CONF", "run_concurrently"]

"""Typed access to the market tables stored as Parquet.

Each table is read lazily from ``<data_dir>/<name>.parquet`` and projected to
the columns and types the operators expect, so Catalyst can prune columns and
push filters into the scan.  Which side of a join is small enough to be
broadcast is left to Spark, which knows the sizes in bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column name -> Spark SQL type of every table the report reads.
SCHEMAS: dict[str, dict[str, str]] = {
    "generation": {
        "generation_id": "bigint", "plant_id": "bigint", "slot_id": "bigint",
        "energy": "double", "subtech": "string",
    },
    "curtailment": {
        "plant_id": "bigint", "slot_id": "bigint", "version_id": "bigint",
        "tech": "string", "curtailed": "double",
    },
    "node_prices": {"ts": "timestamp_ntz", "node": "string", "price": "double"},
    "plants": {"plant_id": "bigint", "plant_name": "string", "tech": "string"},
    "hour_slots": {
        "slot_id": "bigint", "ts": "timestamp_ntz", "year": "int", "month": "int",
        "day": "int", "hour": "int", "minute": "int", "quarter_hour": "int",
    },
    "curtail_versions": {"version_id": "bigint", "period": "date", "published_at": "timestamp_ntz"},
    "grid_nodes": {"node": "string", "label": "string", "zone": "string", "lon": "double", "lat": "double"},
    "communes": {
        "area_code": "string", "region_code": "string", "name": "string",
        "xmin": "double", "ymin": "double", "xmax": "double", "ymax": "double",
    },
    "extract_lines": {"line_id": "bigint", "file_name": "string", "line_no": "int", "line": "string"},
}

#: Tables with more files are looked at anew each time, since listing them would take longer.
MOST_FILES = 200
# What is known of a path's files: (path, what) -> (their names, sizes and times, value).
_known: dict[tuple[str, Any], tuple[tuple, Any]] = {}


def files_of(spark: SparkSession, path: str) -> tuple | None:
    """Name, size and modification time of every file under ``path``; None if there are more than MOST_FILES."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listFiles(folder, True)
    found = []
    while listed.hasNext():
        if len(found) == MOST_FILES:
            return None
        f = listed.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def known_of_files(spark: SparkSession, path: str, what: Any, find: Callable[[], Any]) -> Any:
    """``find()``, or what it found before if no file under ``path`` has changed since.

    So planning a query over unchanged files starts no Spark job, and files
    replaced in place are noticed.
    """
    files = files_of(spark, path)
    before = _known.get((path, what))
    if files and before and before[0] == files:
        return before[1]
    value = find()
    if files:
        _known[path, what] = (files, value)
        while len(_known) > 10_000:
            del _known[next(islice(_known, 1))]
    return value


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table as it is stored."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = known_of_files(spark, path, "schema", lambda: spark.read.parquet(path).schema)
    return spark.read.schema(schema).parquet(path)


def typed(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Project ``df`` to ``schema``, casting columns stored with another type."""
    cols = []
    for name, kind in schema.items():
        c = F.col(name)
        if df.schema[name].dataType.simpleString() != kind:
            c = c.cast(kind)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table, cast to its declared types; a missing column is an error that names it."""
    df = open_table(spark, data_dir, name)
    missing = sorted(set(SCHEMAS[name]) - set(df.columns))
    if missing:
        raise ValueError(f"table {name} lacks {', '.join(missing)}")
    return typed(df, SCHEMAS[name])


@dataclass
class Tables:
    """Lazy, typed frames of one data directory."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)
    # Stored window extracts of one report month: name -> (params, frame).
    extracts: dict = field(default_factory=dict, repr=False)

    def stored_extract(self, name: str, params) -> DataFrame | None:
        hit = self.extracts.get(name)
        return hit[1] if hit is not None and hit[0] == params else None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def known(self, name: str, what: Any, find: Callable[[], Any]) -> Any:
        """``find()`` about the table ``name``, remembered as long as its files stay the same."""
        if not self.data_dir:
            return self.memo((name, what), find)
        return known_of_files(self.spark, f"{self.data_dir.rstrip('/')}/{name}.parquet", what, find)

    def memo(self, key, compute):
        """Value of ``compute()`` kept for the life of this object."""
        if key not in self._cache:
            self._cache[key] = compute()
        return self._cache[key]


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """Tables backed by given frames (for example rows built in memory)."""
    t = Tables(spark, "")
    for name, df in frames.items():
        t._cache[name] = typed(df, SCHEMAS[name])
    return t

"""Input checks run before a report: required columns, row counts, valid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_concurrently
from ..sources.tables import Tables, open_table

# Fields a row must have for each input table to be of use.
REQUIRED = {
    "generation": ["energy", "plant_id", "slot_id"],
    "curtailment": ["plant_id", "slot_id", "version_id"],
    "node_prices": ["ts", "node", "price"],
    "plants": ["plant_id", "tech"],
    "hour_slots": ["slot_id", "ts"],
}


class InputError(ValueError):
    """An input table cannot feed the report."""


def _present(df: DataFrame, name: str):
    c = F.col(name)
    kind = df.schema[name].dataType.typeName()
    ok = c.isNotNull()
    if kind in ("double", "float"):
        ok = ok & ~F.isnan(c)
    return ok


def quality_counts(t: Tables, required: dict[str, list[str]] = REQUIRED) -> DataFrame:
    """Rows and valid rows of each input table; raises :class:`InputError`
    naming the table when a required column is missing, the table is empty or
    no row is valid.  A NaN counts as missing.

    Each table is scanned once by a single aggregate that reads only its
    required columns.
    """
    counts = {}
    for name, cols in required.items():
        raw = open_table(t.spark, t.data_dir, name)
        missing = [c for c in cols if c not in raw.columns]
        if missing:
            raise InputError(f"table {name} lacks required columns {missing}")
        valid = F.lit(True)
        for c in cols:
            valid = valid & _present(raw, c)
        counts[name] = raw.agg(F.count("*").alias("rows"), F.count_if(valid).alias("valid_rows"))
    # The tables are independent, so their scans run at the same time.
    rows = run_concurrently({name: df.first for name, df in counts.items()})
    out = []
    for name in required:
        row = rows[name]
        if row["rows"] == 0:
            raise InputError(f"table {name} is empty")
        if row["valid_rows"] == 0:
            raise InputError(f"table {name} has no valid row")
        out.append((name, int(row["rows"]), int(row["valid_rows"])))
    return t.spark.createDataFrame(out, "table_name string, rows bigint, valid_rows bigint")


# DuckDB text of the same counts over the stored tables, used to test them.
INPUT_VALIDATION_SQL = """
SELECT 'generation' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE energy IS NOT NULL AND NOT isnan(energy) AND plant_id IS NOT NULL AND slot_id IS NOT NULL) AS valid_rows
FROM generation
UNION ALL SELECT 'curtailment', count(*),
       count(*) FILTER (WHERE plant_id IS NOT NULL AND slot_id IS NOT NULL AND version_id IS NOT NULL) FROM curtailment
UNION ALL SELECT 'node_prices', count(*),
       count(*) FILTER (WHERE ts IS NOT NULL AND node IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)) FROM node_prices
UNION ALL SELECT 'plants', count(*), count(*) FILTER (WHERE plant_id IS NOT NULL AND tech IS NOT NULL) FROM plants
UNION ALL SELECT 'hour_slots', count(*), count(*) FILTER (WHERE slot_id IS NOT NULL AND ts IS NOT NULL) FROM hour_slots
"""

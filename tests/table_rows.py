"""Small tables made of rows that a test writes down."""

import datetime as dt

from gridlens.sources.tables import SCHEMAS, tables_from_frames


def frame(spark, name, rows):
    """A frame of table ``name`` from tuples in the table's column order."""
    schema = ", ".join(f"{c} {k}" for c, k in SCHEMAS[name].items())
    return spark.createDataFrame(rows, schema)


def make_tables(spark, **rows):
    """Tables built from in-memory rows; tables not given are empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return tables_from_frames(spark, frames)


def calendar_rows(start: dt.datetime, hours: int, step_minutes: int = 60, first_id: int = 1):
    """Calendar slots every ``step_minutes`` from ``start``."""
    out = []
    for i in range(hours * 60 // step_minutes):
        ts = start + dt.timedelta(minutes=i * step_minutes)
        out.append((first_id + i, ts, ts.year, ts.month, ts.day, ts.hour, ts.minute,
                    ts.hour * 4 + ts.minute // 15 + 1))
    return out

"""Cached generation rows against the table, on made-up files."""

import datetime as dt

from gridlens.operators.cached_check import cached_generation_check
from gridlens.session import scratch_path

from table_rows import calendar_rows, make_tables

HEADER = "id_generacion;id_central;id_hora;fecha_hora;anio;mes;inyeccion_retiro;tipo;subtipo"


def line(i, plant, slot, energy, subtype="-", month=5):
    return f"{i};{plant};{slot};2024-05-01 00:00:00;2024;{month};{energy};Solar;{subtype}"


def test_every_id_has_one_outcome(spark):
    lines = [HEADER, line(1, 7, 1, 2.5), line(1, 7, 1, 2.5), line(2, 7, 1, 3.0), line(2, 7, 1, 4.0), line(3, 7, 2, "NaN", ""),
             line(4, 7, 2, 1.0), line(0, 7, 1, 1.0, month=6), line(6, 7, 2, 8.0)]
    t = make_tables(
        spark, hour_slots=calendar_rows(dt.datetime(2024, 5, 1), 900),
        extract_lines=[(i, "gx_real_1.csv", i, text) for i, text in enumerate(lines, 1)],
        # 5 isn't cached though its month is; 7 lies in another month, 8 in no month.
        generation=[(1, 7, 1, 2.5, "-"), (2, 7, 1, 3.0, "-"), (3, 7, 2, None, None), (5, 7, 3, 6.0, "-"), (6, 8, 2, 8.0, "-"),
                    (7, 7, 800, 9.0, "-"), (8, 7, 9999, 9.0, "-"), (-1, 7, 1, 9.0, "-")],
    )
    path = scratch_path(spark, "cached-check")
    found = cached_generation_check(t, path)
    assert [tuple(r) for r in found.collect()] == [("same", 2, 2.5), ("changed", 2, 11.0), ("only_cached", 1, 0.0), ("only_table", 1, 6.0)]
    written = spark.read.parquet(f"{path}/differences").select("generation_id", "outcome", "inyeccion_retiro", "energy")
    assert sorted((tuple(r) for r in written.collect()), key=str) == [
        (2, "changed", 3.0, 3.0), (2, "changed", 4.0, 3.0), (4, "only_cached", 1.0, None), (5, "only_table", None, 6.0),
        (6, "changed", 8.0, 8.0),
    ]


def test_nothing_cached(spark):
    found = cached_generation_check(make_tables(spark), scratch_path(spark, "cached-check"))
    assert [tuple(r)[1:] for r in found.collect()] == [(0, 0.0)] * 4

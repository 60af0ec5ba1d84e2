"""Totals kept up to date by loads equal those of one load of everything."""

import datetime as dt

import pytest

from gridlens.session import scratch_path
from gridlens.streaming import totals
from gridlens.streaming.totals import add_to_totals, running_totals

from table_rows import calendar_rows, frame

NAN = float("nan")
ROWS = [
    (1, 7, 1, 5.0, "-"), (2, 7, 2, -2.0, "-"), (3, 8, 1, None, "-"), (-4, 7, 1, 100.0, "-"),
    (5, 7, 800, 4.0, "-"), (6, 7, 1, 5.0, "-"), (7, 8, 1, NAN, "-"),
    (8, 7, 3, 9.0, "-"), (9, 9, 99999, 1.0, "-"),
]


@pytest.fixture(scope="module")
def slots(spark):
    return frame(spark, "hour_slots", calendar_rows(dt.datetime(2024, 5, 1), 900))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_any_series_of_loads_gives_the_same_totals(spark, slots, monkeypatch):
    expected = [(7, 2024, 5, 4, 17.0, 9.0), (7, 2024, 6, 1, 4.0, 4.0), (8, 2024, 5, 2, 0.0, None)]
    at_once = add_to_totals(frame(spark, "generation", ROWS), slots, scratch_path(spark, "totals"))
    assert rows_of(at_once) == expected

    base = scratch_path(spark, "totals")
    add_to_totals(frame(spark, "generation", ROWS[:4]), slots, base)

    def stop(rows, base):
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{base}/v00000002")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(totals, "write_version", stop)
        with pytest.raises(InterruptedError):
            add_to_totals(frame(spark, "generation", ROWS[:7]), slots, base)
    assert rows_of(running_totals(spark, base)) == [(7, 2024, 5, 2, 3.0, 5.0), (8, 2024, 5, 1, 0.0, None)]
    add_to_totals(frame(spark, "generation", ROWS[:7]), slots, base)
    # The last row has no slot, but moves the mark.
    assert rows_of(add_to_totals(frame(spark, "generation", ROWS), slots, base)) == expected
    assert rows_of(add_to_totals(frame(spark, "generation", ROWS), slots, base)) == expected


def test_no_rows(spark, slots):
    base = scratch_path(spark, "totals")
    assert add_to_totals(frame(spark, "generation", []), slots, base).isEmpty()

"""Name and number display forms, checked against plain Python versions of
the same rules on hand-picked and generated values."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.functions.formats import format_decimal, format_integer
from gridlens.functions.text import headline_name, strip_unicode, title_case
from gridlens.plans import report as R

from table_rows import make_tables


def py_title(s):
    out, prev_letter = [], False
    for ch in s:
        out.append(ch.upper() if ch.isalpha() and not prev_letter else ch.lower() if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def py_int(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return "—"
    return f"{int(round(x)):,}".replace(",", ".")


def py_dec(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return "—"
    return f"{x:.2f}".replace(".", ",")


def _apply(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.o for r in df.select("i", fn("v").alias("o")).orderBy("i").collect()]


def test_title_case_examples(spark):
    vals = ["PFV SOL-NORTE II", "o'higgins p.alto", "3er ÑANDÚ_b", "", None]
    assert _apply(spark, vals, title_case) == ["Pfv Sol-Norte Ii", "O'Higgins P.Alto", "3Er Ñandú_B", "", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ ñÑáÉ-'._3\t", max_size=12), min_size=1, max_size=8))
def test_title_case_matches_rule(spark, values):
    assert _apply(spark, values, title_case) == [py_title(v) for v in values]


def test_strip_and_headline(spark):
    vals = ["  PFV Lomas  ", "\tPfv  Sur\r\n", "Central PFVX"]
    assert _apply(spark, vals, strip_unicode) == ["PFV Lomas", "Pfv  Sur", "Central PFVX"]
    assert _apply(spark, vals, headline_name) == ["Lomas", "Sur", "Central X"]


def test_number_format_examples(spark):
    ints = [2.5, 3.5, -0.4, 1234567.5, None, -2.5, 0.5, -1234.6]
    assert _apply(spark, ints, format_integer, "double") == [py_int(x) for x in ints]
    assert _apply(spark, [2.5, 3.5, -0.4, 1234567.5, None], format_integer, "double") == [
        "2", "4", "0", "1.234.568", "—"]
    decs = [0.125, 2.675, 1234567.5, -0.001, 1.005, 0.375, None, -12.345]
    assert _apply(spark, decs, format_decimal, "double") == [py_dec(x) for x in decs]
    assert _apply(spark, [0.125, 2.675, 1234567.5], format_decimal, "double") == ["0,12", "2,67", "1234567,50"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
    st.integers(min_value=-10 ** 6, max_value=10 ** 6).map(lambda k: k / 8),
    st.integers(min_value=-10 ** 6, max_value=10 ** 6).map(lambda k: k / 1000),
), min_size=1, max_size=10))
def test_number_formats_match_python(spark, values):
    assert _apply(spark, values, format_integer, "double") == [py_int(x) for x in values]
    assert _apply(spark, values, format_decimal, "double") == [py_dec(x) for x in values]


def test_very_large_and_infinite_numbers(spark):
    large = [9.2e18, 9.3e18, -2.0**70, 1e30, 2.0**62, -(2.0**62 - 512)]
    assert _apply(spark, large, format_integer, "double") == [py_int(x) for x in large]
    assert _apply(spark, large, format_decimal, "double") == [py_dec(x) for x in large]
    beyond = [float("inf"), float("-inf"), float("nan"), 1e300]
    assert _apply(spark, beyond, format_integer, "double") == _apply(spark, beyond, format_decimal, "double") == ["—"] * 4


def test_number_formats_around_thousands_zero_and_missing(spark):
    nan = float("nan")
    values = [999.5, 1000.0, -999.5, 998.5, 0.0, -0.0, -0.4, 1.995, 1.999, -1.999, None, nan, 1000.0]
    t = make_tables(spark, generation=[(i, 1, 1, v, None) for i, v in enumerate(values)])
    rows = sorted(R.number_formats(t).collect())
    assert [r.as_integer for r in rows] == [
        "1.000", "1.000", "-1.000", "998", "0", "0", "0", "2", "2", "-2", "—", "—", "1.000"]
    assert [r.as_decimal for r in rows] == [
        "999,50", "1000,00", "-999,50", "998,50", "0,00", "-0,00", "-0,40", "2,00", "2,00", "-2,00", "—", "—", "1000,00"]


def test_clean_plant_names(spark):
    t = make_tables(spark, plants=[(1, " PFV SOL\r\nNORTE ", "Solar"), (2, None, "Solar"),
                                   (3, "o'higgins p.alto", "Hidro")])
    rows = {r.plant_id: r for r in R.clean_plant_names(t).collect()}
    assert rows[1].extracted == "PFV SOL  NORTE"
    assert rows[1].titled == "Pfv Sol  Norte"
    assert rows[1].headline == "Sol  Norte"
    assert (rows[2].extracted, rows[2].cleaned) == (None, "nan")
    assert rows[3].titled == "O'Higgins P.Alto"


def test_period_labels(spark):
    import datetime as dt
    t = make_tables(spark, hour_slots=[(1, dt.datetime(2024, 8, 1), 2024, 8, 1, 0, 0, 1),
                                       (2, dt.datetime(2025, 1, 1), 2025, 1, 1, 0, 0, 1)])
    rows = {(r.year, r.month): (r.month_key, r.month_label, r.quarter_label) for r in R.period_labels(t).collect()}
    assert rows == {(2024, 8): (202408, "Ago", "3T"), (2025, 1): (202501, "Ene", "1T")}


def test_fill_templates_keeps_unknown_placeholders(spark):
    # Made-up template text for the test.
    df = spark.createDataFrame([(1, "A {{kpis.a}} B {{kpis.b}} C {{kpis.zz}}")], "id int, text string")
    out = R.fill_templates(df, {"a": "1.234", "b": "—"}).first().text
    assert out == "A 1.234 B — C {{kpis.zz}}"

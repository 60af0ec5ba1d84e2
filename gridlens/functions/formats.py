"""Display formats of report numbers, computed as Column expressions.

Integers round exact halves to even and group thousands with '.'.  Decimals
are written with two places and a decimal comma, rounded from the double's
exact binary value (so 2.675, stored as 2.67499..., gives '2,67').  Spark's
``bround`` and ``format_number`` round the shortest decimal form instead, so
the exact product ``x * 100`` is recovered with Dekker's two-product split and
used to settle ties.

Values that read as missing become null first and are filled in last.  Spark
computes an intermediate result once only if every row needs it; inside a
condition each mention is computed again, and the generated method grows until
the JVM no longer compiles it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "—"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Whole numbers from here on are not written out.
_LIMIT = 2.0**103
#: Whole numbers below this one fit a long.
_LONG = 2.0**62


def _whole_number(size: Column) -> Column:
    """A whole double of a size below _LIMIT as an exact decimal; a cast would use its shortest form."""
    high = F.floor(size / F.lit(2.0**40))
    low = (size - high.cast("double") * F.lit(2.0**40)).cast("long")
    return high.cast("decimal(25,0)") * F.lit(2**40).cast("decimal(13,0)") + low


def _written_out(v: Column) -> Column:
    """The value, or null if it reads as missing."""
    return F.when(F.abs(v) < _LIMIT, v)


def format_integer(x, missing: str = MISSING) -> Column:
    """Round half to even and write with '.' between thousands; never '-0'.

    Infinite values and those from 2**103 on read as missing.
    """
    r = F.rint(_written_out(_c(x).cast("double")))
    size = F.abs(r)
    text = (
        F.when(size < 1000, r.cast("long").cast("string"))
        .when(size < _LONG, F.format_number(r.cast("long"), 0))
        .otherwise(F.format_number(_whole_number(r), 0))
    )
    return F.coalesce(F.replace(text, F.lit(","), F.lit(".")), F.lit(missing))


def _exact_scaled_round(v: Column, scale: float) -> Column:
    """round-half-even of the exact value of ``v * scale`` (``scale`` < 2**26)."""
    p = v * F.lit(scale)
    big = v * F.lit(134217729.0)
    hi = big - (big - v)
    lo = v - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    fl = F.floor(p).cast("double")
    tie = (p - fl) == F.lit(0.5)
    return (
        F.when(tie & (err > 0), fl + 1)
        .when(tie & (err < 0), fl)
        .otherwise(F.rint(p))
    )


def format_decimal(x, places: int = 2, sep: str = ",", missing: str = MISSING) -> Column:
    """Fixed ``places`` decimals, no grouping, decimal separator ``sep``.

    Negative values, including those rounding to zero, keep their '-' sign.
    Infinite values and those from 2**103 on read as missing.
    """
    v = _written_out(_c(x).cast("double"))
    scale = 10 ** places
    size = F.abs(v)
    # The part below 2 is rounded; the rest is an even whole number.
    rest = size % 2
    cents = _exact_scaled_round(rest, float(scale)).cast("long")
    whole = F.when(size < _LONG, ((size - rest).cast("long") + F.floor(cents / scale)).cast("string")).otherwise(
        _whole_number(size).cast("string")
    )
    neg = (v < 0) | ((v == 0) & F.startswith(v.cast("string"), F.lit("-")))
    text = F.concat(
        F.when(neg, F.lit("-")).otherwise(F.lit("")),
        whole,
        F.lit(sep) if places else F.lit(""),
        F.lpad((cents % scale).cast("string"), places, "0") if places else F.lit(""),
    )
    return F.coalesce(text, F.lit(missing))

"""String column expressions for plant names and technology labels.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (Java's White_Space property) plus the ASCII information
# separators, which Python's str.strip() also removes.
_WS = r"[\s\x1c-\x1f]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` removes spaces only)."""
    return F.regexp_replace(_c(c), _EDGE_WS, "")


def extract_name(c) -> Column:
    """Plant name as the extract query writes it: each CR and LF becomes one
    space, then spaces are trimmed at both ends (a CR LF pair leaves two)."""
    return F.trim(F.translate(_c(c), "\r\n", "  "))


def extract_tech(c) -> Column:
    """Technology as the extract query writes it: CR and LF removed, then trimmed."""
    return F.trim(F.translate(_c(c), "\r\n", ""))


def clean_name(c) -> Column:
    """Cleaned plant name: stripped of Unicode whitespace; a missing name reads 'nan'."""
    return F.coalesce(strip_unicode(c), F.lit("nan"))


def title_case(c) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter and
    lower-case all other letters ('o'higgins p.alto' -> 'O'Higgins P.Alto').

    The text is split right before each letter preceded by a non-letter; each
    piece then gets an upper-case first character and a lower-case rest.
    """
    pieces = F.split(_c(c), r"(?<=\P{L})(?=\p{L})")
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ),
        "",
    )


def strip_plant_prefix(c) -> Column:
    """Remove every 'Pfv' and 'PFV' (photovoltaic park prefixes) from a name."""
    return F.replace(F.replace(_c(c), F.lit("PFV"), F.lit("")), F.lit("Pfv"), F.lit(""))


def headline_name(c) -> Column:
    """Name form used in the headline: prefixes removed, stripped, title-cased."""
    return title_case(strip_unicode(strip_plant_prefix(c)))

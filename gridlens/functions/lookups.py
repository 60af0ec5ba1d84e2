"""Fixed lookup values of the report: technology aliases and category order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw technology spelling -> technology of the generation profile (exact, case-sensitive).
TECH_ALIASES = {
    "Eólicas": "Eólica",
    "Solar": "Solar",
    "Solares": "Solar",
    "Hidroeléctrica": "Hidro",
    "Hidroeléctricas": "Hidro",
    "Hidro": "Hidro",
    "Térmica": "Térmica",
    "Térmicas": "Térmica",
    "Termica": "Térmica",
    "Termicas": "Térmica",
    "Geotérmica": "Geotérmica",
    "Geotermia": "Geotérmica",
    "Bess": "BESS",
    "BESS": "BESS",
}

# Profile categories in the order the report stacks and lists them.
CATEGORY_ORDER = ["Solar", "Eólica", "Hidro", "Geotérmica", "Térmica", "BESS Inyección", "BESS Retiro"]


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def lookup(c: Column, mapping: dict) -> Column:
    """Mapped value of ``c``, or ``c`` itself when it is not a key."""
    return F.coalesce(F.try_element_at(literal_map(mapping), c), c)


def category_order(category: Column) -> Column:
    """1-based position of a known category; null for others."""
    return F.try_element_at(literal_map({k: i + 1 for i, k in enumerate(CATEGORY_ORDER)}), category)

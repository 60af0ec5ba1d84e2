"""Report parameters and the study / comparison windows they imply.

A monthly report is defined by its report month ``Y-M``.  The *study* window
runs from January of year ``Y`` to month ``M``; the *comparison* window is the
whole previous year.  Typical-day work also compares the report month with the
same month of a fixed *baseline* year.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, field

# The three grid nodes the report follows, in report order (north, centre, south).
DEFAULT_NODES = ("QUIQUIQUI_____220", "RIMMONNAU_____500", "OCHLIQTOR_____220")

STUDY = "study"
COMPARISON = "comparison"


@dataclass(frozen=True)
class ReportParams:
    """Everything one monthly report run depends on."""

    year: int = 2025
    month: int = 6
    baseline_year: int = 2022
    nodes: tuple[str, ...] = DEFAULT_NODES
    # Nodes whose spread figures appear in the headline values.
    node_a: str = DEFAULT_NODES[0]
    node_b: str = DEFAULT_NODES[2]
    # Solar hours as half-open [start, end) ranges of the hour of day.
    solar_hours: tuple[int, int] = (8, 20)
    daily_solar_hours: tuple[int, int] = (8, 19)
    top_n: int = 10
    # Price windows end at 00:00 of the month's last day unless this is set.
    full_last_day: bool = False
    unit_price: str = "$/kWh"
    unit_energy: str = "MWh"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"report month must be 1-12, got {self.month}")

    @classmethod
    def from_label(cls, label: str, **kwargs) -> "ReportParams":
        """Build from a ``YYYY-MM`` label."""
        year, month = label.split("-")
        return cls(year=int(year), month=int(month), **kwargs)

    @property
    def label(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def prior_year(self) -> int:
        return self.year - 1

    def price_bounds(self) -> dict[str, tuple[dt.datetime, dt.datetime, bool]]:
        """Timestamp bounds of each price window as (start, end, end_inclusive).

        The study window ends at 00:00 of the last day of the report month
        (inclusive), which leaves out the rest of that day.  With
        ``full_last_day`` it ends right before the next month starts.
        """
        last = calendar.monthrange(self.year, self.month)[1]
        study_start = dt.datetime(self.year, 1, 1)
        comp_start = dt.datetime(self.prior_year, 1, 1)
        if self.full_last_day:
            nxt = dt.datetime(self.year + (self.month == 12), self.month % 12 + 1, 1)
            return {
                STUDY: (study_start, nxt, False),
                COMPARISON: (comp_start, dt.datetime(self.year, 1, 1), False),
            }
        return {
            STUDY: (study_start, dt.datetime(self.year, self.month, last), True),
            COMPARISON: (comp_start, dt.datetime(self.prior_year, 12, 31), True),
        }


def month_range_check(start: tuple[int, int], end: tuple[int, int]) -> None:
    """Reject a reversed (year, month) range; equal bounds select one month."""
    s = start[0] * 100 + start[1]
    e = end[0] * 100 + end[1]
    if s > e:
        raise ValueError(f"month range is reversed: {start} after {end}")


def sql_values(p: ReportParams) -> dict[str, str]:
    """Values that SQL text templates of the queries refer to as ``{name}``."""
    b = p.price_bounds()
    study, comp = b[STUDY], b[COMPARISON]
    return {
        "year": str(p.year),
        "month": str(p.month),
        "prior": str(p.prior_year),
        "baseline": str(p.baseline_year),
        "nodes": ", ".join("'" + n.replace("'", "''") + "'" for n in p.nodes),
        "study_start": study[0].isoformat(sep=" "),
        "study_end": study[1].isoformat(sep=" "),
        "study_le": "<=" if study[2] else "<",
        "comp_start": comp[0].isoformat(sep=" "),
        "comp_end": comp[1].isoformat(sep=" "),
        "comp_le": "<=" if comp[2] else "<",
        "solar_start": str(p.solar_hours[0]),
        "solar_end": str(p.solar_hours[1]),
        "daily_start": str(p.daily_solar_hours[0]),
        "daily_end": str(p.daily_solar_hours[1]),
        "top_n": str(p.top_n),
        "node_a": "'" + p.node_a + "'",
        "node_b": "'" + p.node_b + "'",
    }


def render_sql(template: str, p: ReportParams) -> str:
    return template.format(**sql_values(p))

"""gridlens: monthly wholesale electricity-market reporting on Spark.

From tables of plant generation, renewable curtailment and nodal prices it
builds the tables and headline figures of a monthly market report: monthly
and year-over-year prices, solar-hour price spreads, injected against
curtailed energy, curtailment rankings and distributions, quarterly battery
trends and the most representative generation day of a month.
"""

from .params import ReportParams
from .sources.tables import Tables, load_tables

__all__ = ["ReportParams", "Tables", "load_tables"]

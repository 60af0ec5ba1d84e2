"""Typical day: the real day that best represents a month's generation.

For a month, a *cell* is the energy of one day and *feature* (technology,
subtype, time of day), summed over plants.  Days and features are those
observed in the month; a missing cell counts as 0.  Each feature is
standardised with its mean and population deviation over the month's days (a
deviation of 0 becomes 1), and a day's distance is the mean squared z-score
over all features.  The typical day has the smallest distance, the earliest
on a tie.

The dense day-by-feature matrix is never needed for the distance.  A missing
cell contributes ``(mean / s)**2``, so with ``A`` = the sum of that term over
features missing on at least one day, a day's distance is::

    (A + sum over its observed cells of (z**2 - missing_term)) / features

which only touches observed cells.  Every step is a grouped aggregate or an
equi-join keyed by month, so many months are scored in one pass.  Cell sums
are taken in decimal so they do not depend on summation order, and a feature
is constant exactly when its observed values are all equal (and all days are
observed) or all 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import hour_decimal
from ..functions.lookups import CATEGORY_ORDER, category_order, lookup, TECH_ALIASES
from ..functions.text import strip_unicode
from ..params import ReportParams
from ..sources.tables import Tables
from .extracts import restrict_to_slots

MONTH = ["year", "month"]
FEATURE = ["tech", "subtech", "hour_decimal"]
# Decimal type of summed cells, so that sums don't depend on the order of rows.
CELL_DECIMAL = "decimal(38,18)"
# Decimals beyond which a distance holds only the noise of its own computation.
RANK_DECIMALS = 12


def valid_rows(t: Tables, months: list[tuple[int, int]] | None = None,
               slots: DataFrame | None = None, key=None) -> DataFrame:
    """Generation rows usable for the typical day, with calendar and time of day.

    Positive ids, joined to plants and calendar, with energy, technology and
    subtype present; labels are stripped of surrounding Unicode whitespace.
    ``months`` limits the rows to some (year, month) pairs; None keeps all.
    ``slots`` narrows the calendar further (``key`` names it for reuse).
    """
    slots = t.hour_slots if slots is None else slots
    if months is not None:
        cond = F.lit(False)
        for y, m in months:
            cond = cond | ((F.col("year") == y) & (F.col("month") == m))
        slots = slots.where(cond)
    slots = slots.select("slot_id", "ts", "year", "month", "hour", "minute")
    plants = t.plants.select("plant_id", "tech")
    fact = t.generation.where(F.col("generation_id") > 0)
    if months is not None:
        fact = restrict_to_slots(fact, slots, t, (key or "months", *sorted(set(months))))
    rows = fact.join(plants, "plant_id").join(slots, "slot_id")
    return rows.where(
        F.col("energy").isNotNull() & F.col("tech").isNotNull() & F.col("subtech").isNotNull()
    ).select(
        "generation_id", "plant_id", "ts", "year", "month",
        F.to_date("ts").alias("date"),
        strip_unicode("tech").alias("tech"),
        strip_unicode("subtech").alias("subtech"),
        hour_decimal("hour", "minute").alias("hour_decimal"),
        "energy",
    )


def cells(rows: DataFrame) -> DataFrame:
    """Energy per month, day and feature; ``x`` is the exact decimal sum."""
    return rows.groupBy(*MONTH, "date", *FEATURE).agg(
        F.sum(F.col("energy").cast(CELL_DECIMAL)).alias("x")
    )


def by_month(c: DataFrame) -> DataFrame:
    """Cells gathered by month.

    A month's cells are bounded by its days (at most 31) times its observed
    features, whatever the size of the fact table, so one task holds them
    easily.  Every later window and aggregate is keyed by month plus other
    columns, which this partitioning already satisfies, so no further shuffle
    is planned.
    """
    n = int(c.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return c.repartition(n, *MONTH)


def _with_feature_stats(c: DataFrame) -> DataFrame:
    """Cells (partitioned by month) with their feature's statistics attached."""
    wm = Window.partitionBy(*MONTH)
    wf = Window.partitionBy(*MONTH, *FEATURE)
    x = F.col("x").cast("double")
    c = c.withColumns({
        "day_no": F.dense_rank().over(wm.orderBy("date")),
        "feature_no": F.dense_rank().over(wm.orderBy(*FEATURE)),
        "n": F.count("*").over(wf),
        "s1": F.sum("x").over(wf),
        "lo": F.min("x").over(wf),
        "hi": F.max("x").over(wf),
        "first_of_feature": F.row_number().over(wf.orderBy("date")) == 1,
    })
    c = c.withColumns({"days": F.max("day_no").over(wm), "features": F.max("feature_no").over(wm)})
    c = c.withColumn("mean", F.col("s1").cast("double") / F.col("days"))
    c = c.withColumn("ss", F.sum((x - F.col("mean")) ** 2).over(wf))
    full = F.col("n") == F.col("days")
    constant = (full & (F.col("lo") == F.col("hi"))) | (~full & (F.col("lo") == 0) & (F.col("hi") == 0))
    var = (F.col("ss") + (F.col("days") - F.col("n")) * F.col("mean") ** 2) / F.col("days")
    c = c.withColumn("std", F.when(constant, F.lit(0.0)).otherwise(F.sqrt(var)))
    c = c.withColumn("s", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))
    return c.withColumn(
        "missing_term", F.when(full, F.lit(0.0)).otherwise((F.col("mean") / F.col("s")) ** 2)
    )


def feature_stats(c: DataFrame) -> DataFrame:
    """Mean, population deviation and standardising divisor of every feature.

    Columns: month, feature, ``mean``, ``std``, ``s`` (std, or 1 when 0),
    ``missing_term`` ((mean/s)**2 for features missing on some day, else 0),
    ``days`` and ``features`` of the month.
    """
    return _with_feature_stats(by_month(c)).where("first_of_feature").select(
        *MONTH, *FEATURE, "mean", "std", "s", "missing_term", "days", "features"
    )


def day_distances(c: DataFrame) -> DataFrame:
    """Distance of every observed day from its month's mean curve, with rank."""
    st = _with_feature_stats(by_month(c))
    z = (F.col("x").cast("double") - F.col("mean")) / F.col("s")
    st = st.withColumn("absent", F.sum(F.when(F.col("first_of_feature"), F.col("missing_term"))).over(
        Window.partitionBy(*MONTH)
    ))
    d = st.groupBy(*MONTH, "date").agg(
        F.sum(z * z - F.col("missing_term")).alias("corr"),
        F.max("absent").alias("absent"), F.max("features").alias("features"), F.max("days").alias("days"),
    ).withColumn("distance", (F.col("absent") + F.col("corr")) / F.col("features"))
    w = Window.partitionBy(*MONTH).orderBy(F.round("distance", RANK_DECIMALS), "date")
    return d.withColumn("rank", F.row_number().over(w).cast("int")).select(
        *MONTH, "date", "distance", "rank", "days", "features"
    )


def _month_cells(t: Tables, year: int, month: int) -> DataFrame:
    return cells(valid_rows(t, [(year, month)]))


def daily_curves(t: Tables, year: int, month: int) -> DataFrame:
    """Cells of one month: energy per date, technology, subtype and time of day."""
    return _month_cells(t, year, month).select(
        "date", *FEATURE, F.col("x").cast("double").alias("energy")
    )


def _dense(c: DataFrame) -> DataFrame:
    """Every (day, feature) pair of each month with its energy, 0 when absent.

    The pairs are the matrix itself; days of a month (at most 31) are gathered
    per month and exploded against that month's features.
    """
    days = c.groupBy(*MONTH).agg(F.collect_set("date").alias("days"))
    feats = c.select(*MONTH, *FEATURE).distinct()
    grid = feats.join(days, MONTH).select(*MONTH, F.explode("days").alias("date"), *FEATURE)
    return grid.join(c, [*MONTH, "date", *FEATURE], "left").withColumn(
        "x", F.coalesce(F.col("x"), F.lit(0).cast(CELL_DECIMAL))
    )


def daily_matrix(t: Tables, year: int, month: int) -> DataFrame:
    """Zero-filled day by feature matrix of one month, in long form."""
    return _dense(_month_cells(t, year, month)).select(
        "date", *FEATURE, F.col("x").cast("double").alias("energy")
    )


def mean_curve(t: Tables, year: int, month: int) -> DataFrame:
    """Mean and population deviation of each feature over the month's days."""
    return feature_stats(_month_cells(t, year, month)).select(*FEATURE, "mean", "std")


def feature_zscores(t: Tables, year: int, month: int) -> DataFrame:
    """Standardised value of every matrix cell of one month."""
    c = _month_cells(t, year, month)
    st = feature_stats(c)
    return _dense(c).join(st, [*MONTH, *FEATURE]).select(
        "date", *FEATURE, ((F.col("x").cast("double") - F.col("mean")) / F.col("s")).alias("z")
    )


def day_typicality(t: Tables, year: int, month: int) -> DataFrame:
    """Distance of each day of one month and its rank (1 = typical)."""
    return day_distances(_month_cells(t, year, month)).select("date", "distance", "rank")


def _which_months(t: Tables, p: ReportParams) -> DataFrame:
    return t.memo(("which_months", p.year, p.month, p.baseline_year), lambda: t.spark.createDataFrame(
        [("report", p.year, p.month), ("baseline", p.baseline_year, p.month)],
        "which string, year int, month int",
    ))


def typical_date(t: Tables, p: ReportParams) -> DataFrame:
    """Typical date and distance of the report month and of the baseline month,
    both scored in one pass; a month without valid rows gets nulls.

    The plan is built once for these tables, so every result that uses it
    shares one plan (and, within one query, one computation)."""
    stored = t.stored_extract("typical_date", p)
    if stored is not None:
        return stored

    def build() -> DataFrame:
        months = [(p.year, p.month), (p.baseline_year, p.month)]
        best = day_distances(cells(valid_rows(t, months))).where(F.col("rank") == 1)
        return _which_months(t, p).join(best, MONTH, "left").select("which", "date", "distance")

    return t.memo(("typical_date", p.year, p.month, p.baseline_year), build)


def typical_day(t: Tables, p: ReportParams) -> DataFrame:
    """All valid generation rows of each month's typical date.

    The (at most two) typical dates are looked up first; the rows are then
    read from the calendar slots of those dates only, so the second pass over
    generation touches two days instead of two months.
    """
    stored = t.stored_extract("typical_day", p)
    if stored is not None:
        return stored
    # The (at most two) picked dates are found once for these tables; every
    # profile built from them reuses the same pick.
    picked = t.memo(
        ("typical_dates", p.year, p.month, p.baseline_year),
        lambda: typical_date(t, p).where(F.col("date").isNotNull()).collect(),
    )
    if not picked:
        return t.spark.createDataFrame([], TYPICAL_DAY_SCHEMA)
    days = [(r["date"].year, r["date"].month) for r in picked]
    dates = t.spark.createDataFrame([(r["which"], r["date"]) for r in picked], "which string, date date")
    slots = t.hour_slots.where(F.to_date("ts").isin([r["date"] for r in picked]))
    rows = valid_rows(t, sorted(set(days)), slots=slots, key=("dates", tuple(r["date"] for r in picked)))
    return rows.join(F.broadcast(dates), "date").select(
        "which", "generation_id", "plant_id", "ts", "hour_decimal", "tech", "subtech", "energy"
    )


TYPICAL_DAY_SCHEMA = (
    "which string, generation_id bigint, plant_id bigint, ts timestamp_ntz, hour_decimal double, "
    "tech string, subtech string, energy double"
)


def typical_day_by_month(t: Tables) -> DataFrame:
    """Typical date of every month of the generation history, in one pass."""
    d = day_distances(cells(valid_rows(t)))
    return d.where(F.col("rank") == 1).select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "date", "distance", F.col("days").cast("int").alias("days"),
        F.col("features").cast("int").alias("features"),
    )


def typical_day_rows_by_month(t: Tables) -> DataFrame:
    """All valid generation rows of every month's typical date."""
    dates = typical_day_by_month(t).select("year", "month", "date")
    return valid_rows(t).join(dates, ["year", "month", "date"]).select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "generation_id", "plant_id", "ts", "hour_decimal", "tech", "subtech", "energy",
    )


def series_label(t: Tables) -> DataFrame:
    """The display label of every technology and subtype that has generation."""
    pairs = valid_rows(t).select("tech", "subtech").distinct()
    return pairs.withColumn("label", F.concat_ws(" | ", "tech", "subtech"))


def category(tech, subtech) -> F.Column:
    """Profile category of a stripped technology and subtype.

    Aliases map spellings to a technology (exact and case-sensitive); a battery
    becomes 'BESS Inyección' if its subtype mentions injection ('inye', any
    case), else 'BESS Retiro' if it mentions withdrawal ('retiro').
    """
    tech = F.col(tech) if isinstance(tech, str) else tech
    sub = F.lower(F.col(subtech) if isinstance(subtech, str) else subtech)
    base = lookup(tech, TECH_ALIASES)
    return (
        F.when((base == "BESS") & sub.contains("inye"), F.lit("BESS Inyección"))
        .when((base == "BESS") & sub.contains("retiro"), F.lit("BESS Retiro"))
        .otherwise(base)
    )


def technology_category(t: Tables) -> DataFrame:
    """Category of every distinct stripped (technology, subtype) pair in generation."""
    pairs = (
        t.generation.select("plant_id", "subtech")
        .join(t.plants.select("plant_id", "tech"), "plant_id")
        .select(strip_unicode("tech").alias("tech"), strip_unicode("subtech").alias("subtech"))
        .where(F.col("tech").isNotNull() & F.col("subtech").isNotNull())
        .distinct()
    )
    return pairs.withColumn("category", category("tech", "subtech"))


def profile_from_rows(rows: DataFrame) -> DataFrame:
    """Energy by (which, time of day, category), zero-filled over the times and
    categories present for each ``which``, with the report's category order:
    known categories 1-7, then the others from 8 in text order."""
    sums = rows.withColumn("category", category("tech", "subtech")).groupBy(
        "which", "hour_decimal", "category"
    ).agg(F.sum("energy").alias("energy"))
    known = F.array(*[F.lit(c) for c in CATEGORY_ORDER])
    meta = sums.groupBy("which").agg(
        F.collect_set("hour_decimal").alias("hours"), F.collect_set("category").alias("cats")
    ).withColumn("others", F.array_sort(F.array_except("cats", known)))
    grid = meta.select(
        "which", F.explode("hours").alias("hour_decimal"), "cats", "others"
    ).select("which", "hour_decimal", F.explode("cats").alias("category"), "others")
    order = F.coalesce(
        category_order(F.col("category")),
        F.array_position("others", F.col("category")).cast("int") + len(CATEGORY_ORDER),
    )
    return grid.join(sums, ["which", "hour_decimal", "category"], "left").select(
        "which", "hour_decimal", "category", order.cast("int").alias("category_order"),
        F.coalesce("energy", F.lit(0.0)).alias("energy"),
    )


def technology_profile(t: Tables, p: ReportParams) -> DataFrame:
    """Energy by time of day and category on each typical date."""
    return profile_from_rows(typical_day(t, p))


def profile_sufficiency(t: Tables, p: ReportParams) -> DataFrame:
    """Whether each typical-day profile has more than one time point and a
    signed total away from 0."""
    agg = typical_day(t, p).groupBy("which").agg(
        F.countDistinct("hour_decimal").alias("hours"), F.sum("energy").alias("total")
    )
    return _which_months(t, p).select("which").join(agg, "which", "left").select(
        "which",
        F.coalesce("hours", F.lit(0)).cast("int").alias("hours"),
        F.coalesce("total", F.lit(0.0)).alias("total"),
    ).withColumn("usable", (F.col("hours") > 1) & (F.abs("total") > 1e-8))


def signed_profile_stack(t: Tables, p: ReportParams) -> DataFrame:
    """Stacked positive and negative bands of each typical-day profile.

    A category sits on the positive side if it is above 0 at some hour and on
    the negative side if below 0 at some hour.  Within an hour and side,
    categories stack in report order: ``base`` sums the earlier parts.
    """
    prof = technology_profile(t, p)
    per_cat = Window.partitionBy("which", "category")
    j = prof.withColumns({
        "pos": F.max("energy").over(per_cat) > 0,
        "neg": F.min("energy").over(per_cat) < 0,
    })
    sides = F.array(
        F.when(F.col("pos"), F.struct(F.lit("positive").alias("side"), F.greatest("energy", F.lit(0.0)).alias("part"))),
        F.when(F.col("neg"), F.struct(F.lit("negative").alias("side"), F.least("energy", F.lit(0.0)).alias("part"))),
    )
    bands = j.select(
        "which", "hour_decimal", "category", "category_order", F.explode(sides).alias("b")
    ).where(F.col("b").isNotNull()).select(
        "which", "hour_decimal", "category", "category_order", "b.side", "b.part"
    )
    w = (
        Window.partitionBy("which", "hour_decimal", "side")
        .orderBy("category_order", "category")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stacked = bands.withColumn("base", F.coalesce(F.sum("part").over(w), F.lit(0.0)))
    return stacked.select(
        "which", "hour_decimal", "side", "category", "base", (F.col("base") + F.col("part")).alias("top")
    )


# DuckDB text of the same results, computed the direct way over the dense
# matrix of one month, used to test the sparse computation above.
_MATRIX_SQL = """
WITH r AS (
  SELECT CAST(s.ts AS DATE) AS date, trim(p.tech) AS tech, trim(g.subtech) AS subtech,
         s.hour + s.minute / CAST(60 AS DOUBLE) AS hour_decimal, g.energy
  FROM generation g JOIN plants p ON p.plant_id = g.plant_id JOIN hour_slots s ON s.slot_id = g.slot_id
  WHERE g.generation_id > 0 AND s.year = {year} AND s.month = {month}
    AND g.energy IS NOT NULL AND p.tech IS NOT NULL AND g.subtech IS NOT NULL),
c AS (SELECT date, tech, subtech, hour_decimal, fsum(energy) AS x
      FROM r GROUP BY date, tech, subtech, hour_decimal),
d AS (SELECT DISTINCT date FROM c),
f AS (SELECT DISTINCT tech, subtech, hour_decimal FROM c),
m AS (SELECT d.date, f.tech, f.subtech, f.hour_decimal, CAST(coalesce(c.x, 0) AS DOUBLE) AS energy
      FROM d CROSS JOIN f
      LEFT JOIN c ON c.date = d.date AND c.tech = f.tech AND c.subtech = f.subtech
                 AND c.hour_decimal = f.hour_decimal),
st AS (SELECT tech, subtech, hour_decimal, avg(energy) AS mean, stddev_pop(energy) AS std
       FROM m GROUP BY tech, subtech, hour_decimal),
z AS (SELECT m.date, m.tech, m.subtech, m.hour_decimal,
             (m.energy - st.mean) / CASE WHEN st.std = 0 THEN 1 ELSE st.std END AS z
      FROM m JOIN st ON st.tech = m.tech AND st.subtech = m.subtech AND st.hour_decimal = m.hour_decimal),
dist AS (SELECT date, avg(z * z) AS distance FROM z GROUP BY date)
"""

DAILY_CURVES_SQL = _MATRIX_SQL + """
SELECT date, tech, subtech, hour_decimal, CAST(x AS DOUBLE) AS energy FROM c
"""

DAILY_MATRIX_SQL = _MATRIX_SQL + """
SELECT date, tech, subtech, hour_decimal, energy FROM m
"""

MEAN_CURVE_SQL = _MATRIX_SQL + """
SELECT tech, subtech, hour_decimal, mean, std FROM st
"""

FEATURE_ZSCORES_SQL = _MATRIX_SQL + """
SELECT date, tech, subtech, hour_decimal, z FROM z
"""

DAY_TYPICALITY_SQL = _MATRIX_SQL + """
SELECT date, distance, CAST(row_number() OVER (ORDER BY round(distance, 12), date) AS INTEGER) AS rank
FROM dist
"""

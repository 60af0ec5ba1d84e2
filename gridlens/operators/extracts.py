"""Window extracts: the fact rows a monthly report works from.

Each extract joins a fact table to its dimensions and tags every row with the
window it belongs to (``study``: January to the report month of year Y;
``comparison``: all of year Y-1).  The window filter is applied to the small
calendar first; its slot-id range is then pushed to the fact scan as a plain
range predicate, so Parquet row groups outside the window are skipped while
the join itself still decides membership.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_label, quarter_label
from ..functions.text import clean_name, extract_name, extract_tech, strip_unicode
from ..params import COMPARISON, STUDY, ReportParams, month_range_check
from ..session import run_concurrently
from ..sources.tables import Tables

EXTRACT_NAMES = ("curtailment", "prices", "generation")
WINDOW_NAMES = (STUDY, COMPARISON)


def window_tag(p: ReportParams, year: Column, month: Column) -> Column:
    """'study', 'comparison' or null for a calendar (year, month)."""
    return (
        F.when((year == p.year) & (month <= p.month), F.lit(STUDY))
        .when(year == p.prior_year, F.lit(COMPARISON))
    )


#: Ranges of slot ids that a scan filter lists at most; more are covered by one range from end to end.
MOST_RANGES = 40


def slot_ranges(slots: DataFrame) -> list[tuple[int, int]]:
    """First and last id of every run of consecutive slot ids in a part of the calendar."""
    before = F.lag("slot_id").over(Window.orderBy("slot_id"))
    runs = slots.select("slot_id").distinct().withColumn("new", F.coalesce(F.col("slot_id") - before, F.lit(0)))
    # The calendar's usual step: 1, or 4 where only full hours are kept.
    starts = runs.withColumn("run", F.sum(F.when(F.col("new").between(1, 4), 0).otherwise(1)).over(Window.orderBy("slot_id")))
    ranges = starts.groupBy("run").agg(F.min("slot_id").alias("lo"), F.max("slot_id").alias("hi"))
    found = sorted((r["lo"], r["hi"]) for r in ranges.select("lo", "hi").limit(MOST_RANGES + 1).collect())
    if len(found) <= MOST_RANGES:
        return found
    whole = slots.agg(F.min("slot_id"), F.max("slot_id")).first()
    return [(whole[0], whole[1])]


def restrict_to_slots(fact: DataFrame, slots: DataFrame, t: Tables, key) -> DataFrame:
    """Filter ``fact`` by the calendar's slot-id ranges, so that the scan can skip the rest.

    One filter holds all ranges, so no row can be read twice.  It may let
    other slots through; the join with the calendar decides.  The ranges are
    looked up once per calendar and ``key``.
    """
    within = F.lit(False)
    for lo, hi in t.known("hour_slots", ("ranges", key), lambda: slot_ranges(slots)):
        within |= F.col("slot_id").between(lo, hi)
    return fact.where(within)


def window_slots(t: Tables, p: ReportParams) -> DataFrame:
    """Calendar slots of both windows, tagged with their window."""
    s = t.hour_slots
    return s.withColumn("window_name", window_tag(p, F.col("year"), F.col("month"))).where(
        F.col("window_name").isNotNull()
    )


def _joined_curtailment(t: Tables, slots: DataFrame, key) -> DataFrame:
    versions = t.curtail_versions.select("version_id", "period")
    plants = t.plants.select("plant_id", "plant_name")
    cal = slots
    fact = restrict_to_slots(t.curtailment, slots, t, key)
    return fact.join(versions, "version_id").join(cal, "slot_id").join(plants, "plant_id")


CURTAILMENT_COLUMNS = [
    "plant_name", "plant_id", "slot_id", "tech", "period", "quarter_hour", "day", "hour",
    "minute", "year", "month", "curtailed", "window_name",
]


def curtailment_rows(t: Tables, p: ReportParams, keep_ts: bool = False) -> DataFrame:
    stored = t.stored_extract("curtailment", p)
    if stored is not None:
        return stored if keep_ts else stored.drop("ts")
    j = _joined_curtailment(t, window_slots(t, p), ("windows", p.year, p.month))
    return _curtailment_columns(j, keep_ts)


def _curtailment_columns(j: DataFrame, keep_ts: bool = False) -> DataFrame:
    return j.select(
        extract_name("plant_name").alias("plant_name"),
        "plant_id", "slot_id",
        extract_tech("tech").alias("tech"),
        "period", "quarter_hour", "day", "hour", "minute", "year", "month", "curtailed",
        "window_name", *(["ts"] if keep_ts else []),
    )


def curtailment_month_slice(t: Tables, p: ReportParams) -> DataFrame:
    """Cleaned curtailment rows of the report month and of the same month a
    year earlier: the rows of :func:`drop_zero_curtailment` in those months.

    Each month is read with its own slot-id range pushed to the curtailment
    scan, so two months are read instead of both whole windows.
    """
    in_slice = (F.col("month") == p.month) & F.col("year").isin(p.year, p.prior_year)
    stored = t.stored_extract("curtailment", p)
    if stored is not None:
        return clean_curtailment(stored.drop("ts")).where(in_slice)
    parts = []
    for year in (p.prior_year, p.year):
        slots = window_slots(t, p).where((F.col("year") == year) & (F.col("month") == p.month))
        parts.append(_curtailment_columns(_joined_curtailment(t, slots, ("month", year, p.month))))
    return clean_curtailment(parts[0].unionByName(parts[1]))


def extract_curtailment(t: Tables, p: ReportParams) -> DataFrame:
    """Curtailment rows of both windows with plant name, version period and calendar.

    Every version of a period is kept and repeated rows stay repeated.  Names
    have CR and LF turned into spaces and technologies lose them; both are
    then trimmed of spaces.
    """
    return curtailment_rows(t, p)


def clean_curtailment(rows: DataFrame) -> DataFrame:
    """Drop exact zeros (nulls and negatives stay) and tidy labels.

    The plant name is stripped of Unicode whitespace and a missing name reads
    'nan'; the technology is stripped and stays null when missing.
    """
    return rows.where(~F.col("curtailed").eqNullSafe(0)).withColumns(
        {"plant_name": clean_name("plant_name"), "tech": strip_unicode("tech")}
    )


def drop_zero_curtailment(t: Tables, p: ReportParams) -> DataFrame:
    return clean_curtailment(extract_curtailment(t, p))


def store_clean_curtailment(t: Tables, p: ReportParams, path: str) -> DataFrame:
    """The rows of :func:`drop_zero_curtailment`, written to ``path``/rows, and how many zeros were dropped.

    The zeros are counted per window while the rows are written, so the
    extract is read once.  The counts go to ``path``/dropped (window_name, dropped).
    """
    zero, seen = F.col("curtailed").eqNullSafe(0), Observation()
    counts = [F.count_if(zero & (F.col("window_name") == w)).alias(w) for w in WINDOW_NAMES]
    clean = clean_curtailment(extract_curtailment(t, p).observe(seen, *counts))
    clean.write.parquet(f"{path}/rows")
    dropped = [(w, seen.get[w]) for w in WINDOW_NAMES]
    t.spark.createDataFrame(dropped, "window_name string, dropped long").write.parquet(f"{path}/dropped")
    return t.spark.read.schema(clean.schema).parquet(f"{path}/rows")


def extract_prices(t: Tables, p: ReportParams) -> DataFrame:
    """Prices of the chosen nodes (exact match) in both windows.

    The study window ends at 00:00 of the report month's last day, inclusive;
    ``full_last_day`` moves the end to the start of the next month.
    """
    stored = t.stored_extract("prices", p)
    if stored is not None:
        return stored
    conds = []
    for name, (start, end, inclusive) in p.price_bounds().items():
        ts = F.col("ts")
        upper = ts <= F.lit(end) if inclusive else ts < F.lit(end)
        conds.append((name, (ts >= F.lit(start)) & upper))
    tag = F.when(conds[0][1], F.lit(conds[0][0])).when(conds[1][1], F.lit(conds[1][0]))
    prices = t.node_prices.where(F.col("node").isin(list(p.nodes)))
    # Bounds as a separate conjunct so the scan can push them down.
    lo = min(b[0] for b in p.price_bounds().values())
    hi = max(b[1] for b in p.price_bounds().values())
    prices = prices.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") <= F.lit(hi)))
    return prices.withColumn("window_name", tag).where(F.col("window_name").isNotNull()).select(
        "ts", "node", "price", "window_name"
    )


GENERATION_COLUMNS = [
    "generation_id", "plant_id", "slot_id", "ts", "year", "month", "energy", "tech", "subtech",
]


def _generation_for_slots(t: Tables, slots: DataFrame, key) -> DataFrame:
    plants = t.plants.select("plant_id", "tech")
    cal = slots
    fact = restrict_to_slots(t.generation.where(F.col("generation_id") > 0), slots, t, key)
    return fact.join(plants, "plant_id").join(cal, "slot_id")


def extract_generation(t: Tables, p: ReportParams) -> DataFrame:
    """Generation rows (positive ids only) of both windows with plant technology
    and calendar; energy and subtype are copied unchanged."""
    stored = t.stored_extract("generation", p)
    if stored is not None:
        return stored
    slots = window_slots(t, p).select("slot_id", "ts", "year", "month", "window_name")
    return _generation_for_slots(t, slots, ("windows", p.year, p.month)).select(
        *GENERATION_COLUMNS, "window_name"
    )


def extract_baseline(t: Tables, year: int = 2022, month: int | None = None) -> DataFrame:
    """Generation rows of one month of the baseline year, or the whole year."""
    cond = F.col("year") == year
    if month is not None:
        cond = cond & (F.col("month") == month)
    slots = t.hour_slots.where(cond).select("slot_id", "ts", "year", "month")
    return _generation_for_slots(t, slots, ("baseline", year, month)).select(*GENERATION_COLUMNS)


def generation_month_range(t: Tables, start: tuple[int, int], end: tuple[int, int]) -> DataFrame:
    """Generation rows of an inclusive (year, month) range; a reversed range raises.

    The range is written as comparisons on year and month, which a database
    or Parquet scan can use directly.
    """
    month_range_check(start, end)
    y, m = F.col("year"), F.col("month")
    after_start = (y > start[0]) | ((y == start[0]) & (m >= start[1]))
    before_end = (y < end[0]) | ((y == end[0]) & (m <= end[1]))
    slots = t.hour_slots.where(after_start & before_end).select("slot_id", "ts", "year", "month")
    return _generation_for_slots(t, slots, ("range", start, end)).select(*GENERATION_COLUMNS)


def generation_month_slice(t: Tables, p: ReportParams) -> DataFrame:
    """Generation of the report month and of the same month a year earlier.

    Each month is read with its own slot-id range pushed to the generation
    scan, so the eleven months between them are not read.
    """
    stored = t.stored_extract("generation", p)
    if stored is not None:
        return stored.where(F.col("month") == p.month).select(*GENERATION_COLUMNS)
    parts = []
    for year in (p.prior_year, p.year):
        slots = t.hour_slots.where((F.col("month") == p.month) & (F.col("year") == year)).select(
            "slot_id", "ts", "year", "month"
        )
        parts.append(_generation_for_slots(t, slots, ("month", year, p.month)).select(*GENERATION_COLUMNS))
    return parts[0].unionByName(parts[1])


def store_extracts(t: Tables, p: ReportParams, base: str) -> Tables:
    """Write the three window extracts of ``p`` once under ``base`` and return
    tables whose extracts read those files.

    Results built from the returned tables share one scan of each fact and no
    longer carry the extraction lineage; on a cluster ``base`` should be the
    shared checkpoint folder or another durable location.
    """
    frames = {
        "curtailment": curtailment_rows(t, p, keep_ts=True),
        "prices": extract_prices(t, p),
        "generation": extract_generation(t, p),
    }
    paths = {name: f"{base.rstrip('/')}/{name}" for name in frames}

    def writer(name: str):
        return lambda: frames[name].write.mode("overwrite").parquet(paths[name])

    run_concurrently({name: writer(name) for name in frames})
    out = Tables(t.spark, t.data_dir)
    for name, df in frames.items():
        out.extracts[name] = (p, t.spark.read.parquet(paths[name]).select(*df.columns))
    return out


def _window_keys(spark) -> DataFrame:
    return spark.createDataFrame(
        [(e, w) for e in EXTRACT_NAMES for w in WINDOW_NAMES], "extract string, window_name string"
    )


def window_row_counts(t: Tables, p: ReportParams) -> DataFrame:
    """Rows each extract returns per window; an empty window shows 0."""
    counts = (
        extract_curtailment(t, p).groupBy("window_name").count().withColumn("extract", F.lit("curtailment"))
        .unionByName(extract_prices(t, p).groupBy("window_name").count().withColumn("extract", F.lit("prices")))
        .unionByName(
            extract_generation(t, p).groupBy("window_name").count().withColumn("extract", F.lit("generation"))
        )
    )
    return (
        _window_keys(t.spark)
        .join(counts, ["extract", "window_name"], "left")
        .select("extract", "window_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows"))
    )


def data_coverage(t: Tables, p: ReportParams) -> DataFrame:
    """Row count, time range and distinct years and quarters of each extract window.

    Curtailment uses its clean rows and the calendar time of their slots.
    """
    gen = extract_generation(t, p).select("window_name", "ts").withColumn("extract", F.lit("generation"))
    cur = (
        clean_curtailment(curtailment_rows(t, p, keep_ts=True))
        .select("window_name", "ts")
        .withColumn("extract", F.lit("curtailment"))
    )
    pri = extract_prices(t, p).select("window_name", "ts").withColumn("extract", F.lit("prices"))
    stats = (
        gen.unionByName(cur).unionByName(pri)
        .groupBy("extract", "window_name")
        .agg(
            F.count("*").alias("rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sort_array(F.collect_set(F.year("ts").cast("int"))).alias("years"),
            F.sort_array(F.collect_set(quarter_label(F.month("ts")))).alias("quarters"),
        )
    )
    return _window_keys(t.spark).join(stats, ["extract", "window_name"], "left").select(
        "extract", "window_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "first_ts", "last_ts",
        F.coalesce("years", F.array().cast("array<int>")).alias("years"),
        F.coalesce("quarters", F.array().cast("array<string>")).alias("quarters"),
    )


def union_keys(t: Tables, p: ReportParams) -> DataFrame:
    """Distinct nodes and 'yyyy-MM' months of the price extract, with their
    zero-based position in ascending text order within each kind."""
    rows = extract_prices(t, p)
    keys = (
        rows.select(F.lit("node").alias("kind"), F.col("node").alias("value"))
        .union(rows.select(F.lit("month").alias("kind"), month_label("ts").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("kind").orderBy("value")
    return keys.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


# DuckDB text of the same extracts over the stored tables, used to test them.
EXTRACT_PRICES_SQL = """
SELECT ts, node, price,
       CASE WHEN ts >= TIMESTAMP '{study_start}' AND ts {study_le} TIMESTAMP '{study_end}' THEN 'study'
            WHEN ts >= TIMESTAMP '{comp_start}' AND ts {comp_le} TIMESTAMP '{comp_end}' THEN 'comparison'
       END AS window_name
FROM node_prices
WHERE node IN ({nodes})
  AND ((ts >= TIMESTAMP '{study_start}' AND ts {study_le} TIMESTAMP '{study_end}')
    OR (ts >= TIMESTAMP '{comp_start}' AND ts {comp_le} TIMESTAMP '{comp_end}'))
"""


WINDOW_TAG_SQL = (
    "CASE WHEN s.year = {year} AND s.month <= {month} THEN 'study' "
    "WHEN s.year = {prior} THEN 'comparison' END"
)

EXTRACT_CURTAILMENT_SQL = f"""
SELECT trim(replace(replace(p.plant_name, chr(13), ' '), chr(10), ' '), ' ') AS plant_name,
       c.plant_id, c.slot_id,
       trim(replace(replace(c.tech, chr(13), ''), chr(10), ''), ' ') AS tech,
       v.period, s.quarter_hour, s.day, s.hour, s.minute, s.year, s.month, c.curtailed,
       {WINDOW_TAG_SQL} AS window_name
FROM curtailment c
JOIN curtail_versions v ON v.version_id = c.version_id
JOIN hour_slots s ON s.slot_id = c.slot_id
JOIN plants p ON p.plant_id = c.plant_id
WHERE (s.year = {{year}} AND s.month <= {{month}}) OR s.year = {{prior}}
"""

EXTRACT_GENERATION_SQL = f"""
SELECT g.generation_id, g.plant_id, g.slot_id, s.ts, s.year, s.month, g.energy, p.tech, g.subtech,
       {WINDOW_TAG_SQL} AS window_name
FROM generation g
JOIN plants p ON p.plant_id = g.plant_id
JOIN hour_slots s ON s.slot_id = g.slot_id
WHERE g.generation_id > 0 AND ((s.year = {{year}} AND s.month <= {{month}}) OR s.year = {{prior}})
"""

EXTRACT_BASELINE_SQL = """
SELECT g.generation_id, g.plant_id, g.slot_id, s.ts, s.year, s.month, g.energy, p.tech, g.subtech
FROM generation g
JOIN plants p ON p.plant_id = g.plant_id
JOIN hour_slots s ON s.slot_id = g.slot_id
WHERE g.generation_id > 0 AND s.year = {baseline} AND s.month = {month}
"""

DROP_ZERO_CURTAILMENT_SQL = f"""
WITH x AS ({EXTRACT_CURTAILMENT_SQL})
SELECT coalesce(regexp_replace(plant_name, '^\\s+|\\s+$', '', 'g'), 'nan') AS plant_name,
       plant_id, slot_id, regexp_replace(tech, '^\\s+|\\s+$', '', 'g') AS tech,
       period, quarter_hour, day, hour, minute, year, month, curtailed, window_name
FROM x WHERE curtailed IS DISTINCT FROM 0
"""

WINDOW_ROW_COUNTS_SQL = f"""
WITH k AS (SELECT * FROM (VALUES ('curtailment'), ('prices'), ('generation')) e(extract)
           CROSS JOIN (VALUES ('study'), ('comparison')) w(window_name)),
c AS (SELECT 'curtailment' AS extract, window_name, count(*) AS n FROM ({EXTRACT_CURTAILMENT_SQL}) GROUP BY 2
      UNION ALL
      SELECT 'generation', window_name, count(*) FROM ({EXTRACT_GENERATION_SQL}) GROUP BY 2
      UNION ALL
      SELECT 'prices', window_name, count(*) FROM ({EXTRACT_PRICES_SQL}) GROUP BY 2)
SELECT k.extract, k.window_name, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM k LEFT JOIN c ON c.extract = k.extract AND c.window_name = k.window_name
"""

UNION_KEYS_SQL = f"""
WITH x AS ({EXTRACT_PRICES_SQL}),
k AS (SELECT DISTINCT 'node' AS kind, node AS value FROM x
      UNION SELECT DISTINCT 'month', strftime(ts, '%Y-%m') FROM x)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) - 1 AS INTEGER) AS position
FROM k WHERE value IS NOT NULL
"""

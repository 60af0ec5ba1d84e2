"""What becomes of curtailment rows: replaced by later publications, or lost on the way to the energy balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..params import ReportParams
from ..sources.tables import SCHEMAS, Tables
from .extracts import EXTRACT_GENERATION_SQL, extract_generation, window_tag

#: Outcomes of a curtailment row; the first that applies counts.
OUTCOMES = ["no_version", "no_slot", "no_plant", "outside", "zero", "storage", "no_generation", "balanced"]


def known(column: str) -> Column:
    """A measure with NaN turned into null, so that sums skip it."""
    return F.nanvl(column, F.lit(None).cast("double"))


def restated_curtailment(t: Tables, timed: DataFrame | None = None) -> DataFrame:
    """Curtailment rows of known versions, with their period and whether a later version supersedes them.

    A row is superseded if a version published later (of two published at the
    same time, the one with the greater id) has a row for the same plant, slot
    and period.  A row that lacks one of the three is never superseded.

    `timed` are the curtailment rows with the `ts` of their slot, which they
    keep.  If they are dealt by plant and `ts`, they stay where they are: the one
    or two versions a month go to them.
    """
    versions = t.curtail_versions.select("version_id", "period", "published_at")
    time = [] if timed is None else ["ts"]
    rows = (t.curtailment if timed is None else timed).join(F.broadcast(versions), "version_id")
    rows = rows.withColumn("published", F.struct("published_at", "version_id"))
    latest = F.max("published").over(Window.partitionBy("plant_id", "slot_id", "period", *time))
    complete = F.col("plant_id").isNotNull() & F.col("slot_id").isNotNull() & F.col("period").isNotNull()
    return rows.withColumn("superseded", complete & (F.col("published") < latest)).select(
        *SCHEMAS["curtailment"], *time, "period", "superseded"
    )


def curtailment_restatement(t: Tables, out_dir: str) -> DataFrame:
    """Totals per period as published and after revisions; the rows are written to ``out_dir``.

    ``out_dir/superseded=false`` holds the current rows with the columns of the
    curtailment table, ``superseded=true`` those that a revision replaced.
    The totals are taken from what was written, so revisions are found once.
    """
    restated_curtailment(t).drop("period").write.partitionBy("superseded").parquet(out_dir)
    schema = ", ".join(f"{c} {kind}" for c, kind in SCHEMAS["curtailment"].items()) + ", superseded boolean"
    rows = t.spark.read.schema(schema).parquet(out_dir)
    current = F.when(~F.col("superseded"), known("curtailed"))
    return rows.join(t.curtail_versions.select("version_id", "period"), "version_id").groupBy("period").agg(
        F.count_distinct("version_id").cast("int").alias("versions"),
        F.count_if("superseded").alias("superseded"),
        F.coalesce(F.sum(known("curtailed")), F.lit(0.0)).alias("published"),
        F.coalesce(F.sum(current), F.lit(0.0)).alias("current"),
    )


def curtailment_reconciliation(t: Tables, p: ReportParams) -> DataFrame:
    """Rows and energy of the whole curtailment table by what becomes of them in the energy balance.

    Every row has one outcome, so the rows add up to those of the table.
    """
    versions = t.curtail_versions.select("version_id").distinct().withColumn("has_version", F.lit(True))
    slots = t.hour_slots.groupBy("slot_id").agg(F.max(window_tag(p, F.col("year"), F.col("month"))).alias("window_name"))
    plants = t.plants.groupBy("plant_id").agg(F.max(F.col("tech").eqNullSafe("Bess")).alias("stores"))
    produced = extract_generation(t, p).select("plant_id", "slot_id").distinct().withColumn("produced", F.lit(True))
    rows = (
        t.curtailment.select("plant_id", "slot_id", "version_id", "curtailed")
        .join(versions, "version_id", "left")
        .join(slots.withColumn("has_slot", F.lit(True)), "slot_id", "left")
        .join(plants, "plant_id", "left")
        .join(produced, ["plant_id", "slot_id"], "left")
    )
    outcome = (
        F.when(F.col("has_version").isNull(), "no_version")
        .when(F.col("has_slot").isNull(), "no_slot")
        .when(F.col("stores").isNull(), "no_plant")
        .when(F.col("window_name").isNull(), "outside")
        .when(F.col("curtailed") == 0, "zero")
        .when(F.col("stores"), "storage")
        .when(F.col("produced").isNull(), "no_generation")
        .otherwise("balanced")
    )
    sums = rows.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("n"), F.sum(known("curtailed")).alias("total"))
    return t.spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string").join(sums, "outcome", "left").select(
        "outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("total", F.lit(0.0)).alias("curtailed"),
    )


# DuckDB text of the same results over the stored tables, used to test them.
CURRENT_CURTAILMENT_SQL = """
SELECT c.* FROM curtailment c JOIN curtail_versions v USING (version_id)
WHERE NOT EXISTS (SELECT 1 FROM curtailment d JOIN curtail_versions l USING (version_id)
  WHERE d.plant_id = c.plant_id AND d.slot_id = c.slot_id AND l.period = v.period
    AND (l.published_at > v.published_at OR (l.published_at = v.published_at AND l.version_id > v.version_id)))
"""

CURTAILMENT_RESTATEMENT_SQL = """
WITH r AS (SELECT c.*, v.period, v.published_at FROM curtailment c JOIN curtail_versions v USING (version_id)),
m AS (SELECT r.*, EXISTS (SELECT 1 FROM r l WHERE l.plant_id = r.plant_id AND l.slot_id = r.slot_id
        AND l.period = r.period AND (l.published_at > r.published_at
          OR (l.published_at = r.published_at AND l.version_id > r.version_id))) AS superseded FROM r)
SELECT period, CAST(count(DISTINCT version_id) AS INTEGER) AS versions,
       count(*) FILTER (WHERE superseded) AS superseded,
       coalesce(sum(curtailed) FILTER (WHERE NOT isnan(curtailed)), 0.0) AS published,
       coalesce(sum(curtailed) FILTER (WHERE NOT isnan(curtailed) AND NOT superseded), 0.0) AS current
FROM m GROUP BY period
"""

CURTAILMENT_RECONCILIATION_SQL = f"""
WITH g AS (SELECT DISTINCT plant_id, slot_id FROM ({EXTRACT_GENERATION_SQL})),
o AS (SELECT c.curtailed, CASE
  WHEN NOT EXISTS (SELECT 1 FROM curtail_versions v WHERE v.version_id = c.version_id) THEN 'no_version'
  WHEN NOT EXISTS (SELECT 1 FROM hour_slots s WHERE s.slot_id = c.slot_id) THEN 'no_slot'
  WHEN NOT EXISTS (SELECT 1 FROM plants p WHERE p.plant_id = c.plant_id) THEN 'no_plant'
  WHEN NOT EXISTS (SELECT 1 FROM hour_slots s WHERE s.slot_id = c.slot_id
    AND ((s.year = {{year}} AND s.month <= {{month}}) OR s.year = {{prior}})) THEN 'outside'
  WHEN c.curtailed = 0 THEN 'zero'
  WHEN EXISTS (SELECT 1 FROM plants p WHERE p.plant_id = c.plant_id AND p.tech = 'Bess') THEN 'storage'
  WHEN NOT EXISTS (SELECT 1 FROM g WHERE g.plant_id = c.plant_id AND g.slot_id = c.slot_id) THEN 'no_generation'
  ELSE 'balanced' END AS outcome FROM curtailment c),
k AS (SELECT unnest({OUTCOMES}) AS outcome)
SELECT k.outcome, count(o.outcome) AS rows,
       coalesce(sum(o.curtailed) FILTER (WHERE NOT isnan(o.curtailed)), 0.0) AS curtailed
FROM k LEFT JOIN o USING (outcome) GROUP BY 1
"""

"""Whether cached generation extracts still match the generation table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..sources.csv_extracts import parse_generation
from ..sources.tables import Tables

OUTCOMES = ["same", "changed", "only_cached", "only_table"]

#: Column of the cached files -> column of the table.
PAIRS = {"id_central": "plant_id", "id_hora": "slot_id", "inyeccion_retiro": "energy", "subtipo": "subtech"}


def _plain(column: str, kind: str) -> Column:
    """A value with null in place of NaN and empty text, which cached files can't tell apart."""
    if kind == "string":
        return F.nullif(F.col(column), F.lit("")).alias(column)
    return (F.nanvl(column, F.lit(None).cast("double")) if kind == "double" else F.col(column)).alias(column)


def cached_generation_check(t: Tables, path: str) -> DataFrame:
    """(outcome, ids, energy): how many ids of the cached generation files match the table, and their energy there.

    An id is 'same' if all its cached rows equal the table's row, 'changed' if
    one differs, 'only_cached' if the table lacks it, and 'only_table' if it is
    not cached although its month is.  All other ids of the table are left
    out.  `path`/differences holds every id that is not 'same' with the values
    of both sides, one row for each different cached row; `path`/parsed holds
    the files' rows and malformed records.

    Both sides meet once, by id; the totals are counted while the differences
    are written.
    """
    parsed = parse_generation(t.extract_lines).store(f"{path}/parsed").rows.where("id_generacion > 0")
    months = parsed.select(F.col("anio").alias("year"), F.col("mes").alias("month")).distinct()
    slots = t.hour_slots.select("slot_id", F.year("ts").alias("year"), F.month("ts").alias("month"))
    covered = slots.join(months, ["year", "month"]).select("slot_id", F.lit(True).alias("month_cached"))

    kinds = dict(parsed.dtypes)
    cached = parsed.select(
        F.col("id_generacion").alias("generation_id"), *[_plain(c, kinds[c]) for c in PAIRS], F.lit(True).alias("is_cached")
    ).distinct()
    kinds = dict(t.generation.dtypes)
    stored = t.generation.where(F.col("generation_id") > 0).select(
        "generation_id", *[_plain(c, kinds[c]) for c in PAIRS.values()], F.lit(True).alias("is_stored")
    ).join(covered, "slot_id", "left")

    differs = F.lit(False)
    for ours, theirs in PAIRS.items():
        differs |= ~F.col(ours).eqNullSafe(F.col(theirs))
    same_id = Window.partitionBy("generation_id")
    outcome = (
        F.when(F.col("is_stored").isNull(), "only_cached").when(F.col("is_cached").isNull(), "only_table")
        .when(F.max(differs).over(same_id), "changed").otherwise("same")
    )
    rows = cached.join(stored, "generation_id", "full").where("is_cached or month_cached").withColumns({
        "outcome": outcome, "counts": F.row_number().over(same_id.orderBy(*PAIRS)) == 1,
    })

    seen = Observation()
    figures = []
    for o in OUTCOMES:
        own = F.col("counts") & (F.col("outcome") == o)
        figures += [F.count_if(own).alias(f"{o}_ids"), F.sum(F.when(own, F.col("energy"))).alias(f"{o}_energy")]
    rows.observe(seen, *figures).where("outcome != 'same'").select(
        "generation_id", "outcome", *PAIRS, *PAIRS.values()
    ).write.parquet(f"{path}/differences")
    found = seen.get
    return t.spark.createDataFrame(
        [(o, found[f"{o}_ids"], found[f"{o}_energy"] or 0.0) for o in OUTCOMES], "outcome string, ids bigint, energy double"
    )

"""Mix sources of documents to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .ranks import add_running_total
from .words import WORD


def source_targets(totals: DataFrame, weights: tuple[float, ...], most: float, amount: float | None) -> DataFrame:
    """(_group, _source_size, _target) from the sources' sizes (_group, _total).

    Sources in code-point order, the missing one last, take the weights in
    turn.  Each gets its weight's share of `amount` (the sum of all sizes if
    not given), but at most `most` times its own size; what is cut off goes to
    the others by weight.  With one level L for all, that is
    min(most * size, L * weight), and L is found by fixing the capped sources
    until none exceeds its cap.
    """
    # One short row a source; its row number is its place.
    source = F.col("_group.source")
    place = F.row_number().over(Window.orderBy(source.isNull(), source.cast("binary"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    sources = totals.withColumns({"weight": weight, "most": F.col("_total") * float(most)}).checkpoint()
    if amount is None:
        amount = sources.agg(F.sum("_total")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        n, fixed, free = sources.agg(
            F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == capped or not free:
            break
        capped, level = n, (amount - (fixed or 0)) / free
    target = F.least("most", F.lit(level) * F.col("weight")) if free else F.col("most")
    return sources.select("_group", F.col("_total").alias("_source_size"), target.alias("_target"))


def mix_sources(
    docs: DataFrame, size: Column, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, amount: float | None = None
) -> DataFrame:
    """`docs` with _size, _source_size, _target and _taken, the amount that the mix takes of each document.

    A source smaller than its target is repeated in whole epochs; the last
    epoch goes through its documents in the order of a hash of their doc_id
    and text and is cut exactly where the target, rounded down, is reached.
    Only the document at the cut is taken in part.  A null source is a source
    of its own, an empty document takes nothing, and an empty table gives an
    empty result.  Extra columns stay; names that start with an underscore are
    kept for this operator.
    """
    docs = docs.withColumn("_size", F.coalesce(size.cast("long"), F.lit(0)))
    docs = add_running_total(
        docs, F.struct("source"), [F.col("doc_id"), F.xxhash64("text")], F.col("_size"), "_before",
        lambda totals: source_targets(totals, weights, most, amount),
    )
    budget, whole = F.floor("_target"), F.col("_source_size")
    epochs = F.when(whole > 0, F.floor(budget / whole)).otherwise(0)
    rest = budget - epochs * whole - F.col("_before")
    taken = epochs * F.col("_size") + F.greatest(F.lit(0), F.least(rest, F.col("_size")))
    return docs.withColumn("_taken", taken.cast("long")).drop("_before")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def documents_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by the weights 1, 2, 3 takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    # The text is needed for its size and its hash only, so it doesn't travel.
    docs = docs.select("doc_id", "source", word_count(F.col("text")).alias("n"), F.xxhash64("text").alias("text"))
    return mix_sources(docs, F.col("n")).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), F.col("_taken").alias("taken"),
    )


def stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; the one at a source's cut keeps its first words."""
    mixed = mix_sources(docs, word_count(F.col("text")))
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size"))))
    mixed = mixed.where("_taken > 0").select("*", copies.alias("_copy"))
    words = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    first = F.regexp_extract("text", r"^[\x20\x09-\x0D]*", 0)
    cut = F.concat(first, F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, words.cast("int")), " "))
    text = F.when(words < F.col("_size"), cut).otherwise(F.col("text"))
    return mixed.withColumns({"text": text, "n_chars": F.when(words < F.col("_size"), F.length(cut)).otherwise(F.col("n_chars"))}).select(docs.columns)

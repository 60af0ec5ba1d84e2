"""Audit how quality filters overlap: what each removes first, last, alone, and on average over all orders."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import text_bytes, word_hashes

#: The filters in the order of their bits, and what makes a text fail each.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80% of the words are different",
    "C": "more than 10% of the characters are A-Z",
    "D": "a character of #$%&*|",
    "E": "the same text as a document with a smaller doc_id",
}
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))


def failed_alone(text: str | None) -> int:
    """The bits of the filters A to D that a text fails."""
    seen = np.bincount(text_bytes(text), minlength=256)
    words = word_hashes(text)
    failed = (
        len(words) < 100, 100 * len(np.unique(words)) < 80 * len(words),
        100 * int(seen[_CAPITAL].sum()) > 10 * len(text or ""), seen[_SYMBOL].any(),
    )
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def failed_filters(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """(part, failed, n, good, toxic): documents by the bits of the filters they fail, and those labelled good or toxic.

    Texts are read once and travel as a 128-bit hash.  Copies of one text
    differ in E only, so they are counted by part and label before the first
    of them is told from the rest; a text with very many copies costs few rows.
    A null text is an empty one, and a row without doc_id counts as a repeat.
    Other columns of `docs` are ignored; of repeated labels any 1 counts.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            failed = np.array([failed_alone(x.as_py()) for x in texts], np.int32)
            marks = b"".join(hashlib.blake2b(text_bytes(x.as_py()), digest_size=16).digest() for x in texts)
            marks = np.frombuffer(marks, np.int64).reshape(-1, 2).T.copy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), *map(pa.array, (failed, *marks))], ["doc_id", "part", "failed", "m1", "m2"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.cast("string").alias("part"), "text")
    judged = slim.mapInArrow(judge, "doc_id long, part string, failed int, m1 long, m2 long")
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    judged = judged.join(flags, "doc_id", "left").fillna(0, ["good", "toxic"])
    copies = judged.groupBy("m1", "m2", "failed", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    ids = copies.groupBy("m1", "m2").agg(F.min("first").alias("keeper"))
    copies = copies.join(ids, ["m1", "m2"])
    # The first document passes E.
    passes = F.when(F.col("first") == F.col("keeper"), 1).otherwise(0)
    repeated = F.struct((F.col("failed") + (1 << 4)).alias("failed"), (F.col("n") - passes).alias("n"))
    once = F.struct("failed", passes.cast("long").alias("n"))
    counts = copies.select("part", "good", "toxic", F.inline(F.array(once, repeated)))
    return counts.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def shapley_factors(n: int) -> list[list[int]]:
    """n! times the weight of each coalition's value in each player's Shapley value.

    The Shapley values are the additive game closest to the given one: the
    least squares over all coalitions S that are neither empty nor full,
    weighted by (n - 1) / (C(n, |S|) |S| (n - |S|)), under the constraint that
    the values add up to that of the full coalition.  The normal equations
    with their multiplier are solved for every coalition at once, in fractions.
    """
    rows = [[Fraction(0)] * (n + 1 + 2**n) for _ in range(n + 1)]
    for s in range(1, 2**n - 1):
        size = s.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if s >> i & 1]
        for i in members:
            rows[i][n + 1 + s] = weight
            for j in members:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 2**n] = Fraction(1)
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(n)) for x in row[n + 1 :]] for row in rows[:n]]


def filter_interactions(failed: DataFrame, names: str) -> DataFrame:
    """What each filter does at each step of each order, by part.

    `failed` (part, failed, n, good, toxic) has the documents by the bits of
    the filters they fail; `names` has a letter for each bit.  First, how many
    documents each of the 2**k coalitions of filters removes is tabulated for
    each part.  Everything else is a difference between two coalitions:

    - removed, good_lost, toxic_lost: with this filter, less without it;
    - redundant: this filter alone, less what it removes here;
    - unique_fails: all filters, less all others;
    - shapley: the Shapley value of the filter's removals times the number of
      orders, so the sum of its `removed` over all orders (see shapley_factors).

    Every part gives a row for each order and step, zeros included; an empty
    table gives none.
    """
    k = len(names)
    full = 2**k - 1
    measures = ("n", "good", "toxic")
    each = failed.select("*", F.explode(F.sequence(F.lit(0), F.lit(full))).alias("coalition"))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    table = each.groupBy("part", "coalition").agg(*[F.sum(F.when(hit, F.col(m)).otherwise(0)).alias(m) for m in measures], F.sum("n").alias("whole"))
    parts = table.groupBy("part").agg(F.max("whole").alias("whole"), F.array_sort(F.collect_list(F.struct("coalition", *measures))).alias("by"))

    def removed(coalition: Column, measure: str = "n") -> Column:
        return F.element_at("by", (coalition + 1).cast("int"))[measure]

    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(names)])).alias("filter_order")
    rows = parts.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("step"))
    bits = F.transform(F.split("filter_order", ""), lambda x: F.lit(1) * F.pow(F.lit(2), F.instr(F.lit(names), x) - 1).cast("int"))
    rows = rows.withColumn("bits", bits).withColumn("bit", F.element_at("bits", F.col("step")))
    before = F.aggregate(F.slice("bits", F.lit(1), F.col("step") - 1), F.lit(0), lambda a, b: a + b)
    rows = rows.withColumns({"before": before, "after": before + F.col("bit")})

    values = []
    for factors in shapley_factors(k):
        values.append(sum((F.lit(x) * removed(F.lit(s)) for s, x in enumerate(factors) if x), F.lit(0)))
    player = F.instr(F.lit(names), F.substr("filter_order", F.col("step"), F.lit(1)))
    here = removed(F.col("after")) - removed(F.col("before"))
    columns = {
        "kept": F.col("whole") - removed(F.col("after")), "removed": here, "redundant": removed(F.col("bit")) - here,
        "unique_fails": removed(F.lit(full)) - removed(full - F.col("bit")),
        "good_lost": removed(F.col("after"), "good") - removed(F.col("before"), "good"),
        "toxic_lost": removed(F.col("after"), "toxic") - removed(F.col("before"), "toxic"),
        "shapley": F.element_at(F.array(*values), player),
    }
    return rows.select("part", "filter_order", "step", *[c.cast("long").alias(name) for name, c in columns.items()])


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactions of FILTERS on all documents, by language."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    failed = failed_filters(docs, labels, F.coalesce("lang", F.lit("")))
    return filter_interactions(failed, "".join(FILTERS))

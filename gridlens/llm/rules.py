"""Quality rules: measure once, keep which rules fail as bits, and apply policies to the bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import SPACES, window_hashes, word_hashes

#: Rules by bit; a text fails a rule if the condition on its measurements holds.  Never reorder, only append.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "n_words >= 50 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
}
#: Which rules reject a text, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "repeated_lines"),
    "v2": tuple(RULES),
}

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Bytes that start a character and are no space; in UTF-8 the others of a character are 0x80 to 0xBF.
_VISIBLE = ~np.isin(np.arange(256), [*SPACES, *range(0x80, 0xC0)])


def mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of a text, in the order of _MEASURES."""
    text = text or ""
    seen = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    words = word_hashes(text)
    _, which, count = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 3, np.int64)
    again = np.flatnonzero(count[which] > 1)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + 3, -1)
    lines = [line for line in text.split("\n") if line.strip(SPACES.decode())]
    return (
        len(words), int(seen[_VISIBLE].sum()), int(seen[_SYMBOLS].sum()), len(lines) - len(set(lines)),
        int((np.cumsum(edge) > 0).sum()), len(lines),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and `failed`, the bits of the rules that each text of `docs` fails.

    A null text is measured as an empty one, and every row gives one row.
    Store the ledger, and policies can change without reading a text again.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(x.as_py()) for x in batch.column(1)], np.int64).reshape(-1, len(_MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["doc_id", *_MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ledger = docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in _MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return ledger.withColumn("failed", failed.cast("long"))


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, n_failed, n_only): for each rule of a policy, the texts that fail it, and those that fail no other."""
    applied = F.col("failed").bitwiseAND(mask(policy))
    counts = ledger.groupBy(applied.alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of(r)).cast("long").alias("bit")) for r in POLICIES[policy]]))
    counts = counts.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return counts.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only"),
    )


def mask_of(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, whether it fails a base rule, and whether policy v2 keeps it."""
    ledger = rule_ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", *_MEASURES[:5], (F.col("failed").bitwiseAND(mask("base")) != 0).alias("base_failed"),
        (F.col("failed").bitwiseAND(mask("v2")) == 0).alias("kept"), "failed",
    )

"""Pack documents into batches of a token budget with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .mixing import word_count
from .ranks import add_running_total


def best_lengths(count: dict[int, int], buckets: int) -> list[int]:
    """The padded lengths, at most `buckets` of them, that cost the least padding.

    `count` says how many sequences have each length.  cost[j] is the least
    total of padded tokens for all sequences up to the j-th length, with one
    more bucket allowed in each round; the last bucket then reaches from some
    i to j and pads all in between to length j.
    """
    if not count:
        return []
    lengths = np.array(sorted(count))
    upto = np.concatenate([[0], np.cumsum([count[x] for x in lengths])]).astype(float)
    cost, cuts = upto[1:] * lengths, []
    for _ in range(min(buckets, len(lengths)) - 1):
        before, best, cut = np.concatenate([[0.0], cost[:-1]]), [], []
        for low in range(0, len(lengths), 256):  # last lengths, in blocks that keep the table small
            ends = np.arange(low, min(low + 256, len(lengths)))
            # total[i, j]: all before length i as cheap as can be, and lengths i to j padded to length j.
            total = before[: ends[-1] + 1, None] + (upto[ends + 1] - upto[: ends[-1] + 1, None]) * lengths[ends]
            total[np.arange(ends[-1] + 1)[:, None] > ends] = np.inf
            best.append(total.min(0))
            cut.append(total.argmin(0))
        cost = np.concatenate(best)
        cuts.append(np.concatenate(cut))
    ends = [len(lengths) - 1]
    for cut in reversed(cuts):
        if cut[ends[-1]] == 0:
            break
        ends.append(int(cut[ends[-1]]) - 1)
    return [int(lengths[j]) for j in reversed(ends)]


def pack(
    docs: DataFrame, size: Column, max_length: int = 2048, buckets: int = 16, batch_tokens: int = 65536, keep: tuple[str, ...] = ()
) -> DataFrame:
    """(doc_id, start, n_tokens, bucket_length, batch) of every sequence, and the columns in `keep`.

    A document longer than `max_length` tokens is cut into sequences of that
    length and a rest, so the histogram of lengths has at most `max_length`
    entries, however many documents there are.  From it the bucket lengths
    with the least padding are found exactly.  A batch holds sequences of one
    bucket, as many as fit into `batch_tokens` when padded, in hash order;
    only the last batch of a bucket may be smaller.  An empty document is one
    sequence without tokens, bucket and batch.  Rows that repeat are packed as
    often as they stand there; columns of `docs` that are not kept are ignored.
    """
    n = F.coalesce(size.cast("long"), F.lit(0))
    docs = docs.select("doc_id", n.alias("n"), *keep)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(max_length).cast("long"))
    parts = docs.select("doc_id", "n", *keep, F.explode(starts).alias("start"))
    parts = parts.select("doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(max_length)).cast("int").alias("n_tokens"), *keep)
    parts = parts.checkpoint()
    count = {r["n_tokens"]: r["count"] for r in parts.where("n_tokens > 0").groupBy("n_tokens").count().collect()}
    lengths = F.array(*map(F.lit, best_lengths(count, buckets))).cast("array<int>")
    bucket = F.element_at(F.filter(lengths, lambda x: x >= F.col("n_tokens")), 1)
    parts = parts.withColumn("bucket_length", F.when(F.col("n_tokens") > 0, bucket))
    parts = add_running_total(
        parts, F.struct("bucket_length"), [F.col("doc_id"), F.col("start"), *map(F.col, keep)], F.lit(1), "_place"
    )
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    return parts.select(
        "doc_id", "start", "n_tokens", "bucket_length", F.floor(F.col("_place") / room).cast("long").alias("batch"), *keep
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, counted in words, in batches of 65,536 words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, word_count(F.col("text")))


def stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed documents as sequences in batches.

    The mix may hold a document several times, once cut short, so text_hash
    (xxhash64) tells which of its texts a sequence is from.
    """
    return pack(docs.withColumn("text_hash", F.xxhash64("text")), word_count(F.col("text")), keep=("text_hash",))

"""Find near copies of texts by SuperMinHash signatures, banding and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir

from .graph import connected_components, merge_labels, smallest_ids
from .words import mix, shingles

#: Places of a signature, a power of two.
PLACES = 128
#: Most shingles of one side of a comparison; larger groups are cut into parts of about this size.
PART_SHINGLES = 1_000_000


def signature(items: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of distinct hashed items, at least one.

    Each item visits all places in an order of its own and offers rank + a
    random fraction at its rank-th place; a place keeps the smallest offer.
    As an item's ranks are a permutation, the places are negatively
    correlated, and the share of equal places of two signatures estimates the
    Jaccard similarity with less variance than with independent hashes.  Once
    every place has an offer below the next rank, later ranks can't win.
    """
    least = np.full(PLACES, np.iinfo(np.uint32).max, np.uint32)
    first = (items >> np.uint64(40)).astype(np.int64)
    step = (items >> np.uint64(20)).astype(np.int64) | 1  # odd, so that all places are visited
    for rank in range(PLACES):
        fraction = mix(items + np.uint64(0x9E3779B97F4A7C15 * (rank + 1) % 2**64)) >> np.uint64(40)
        np.minimum.at(least, (first + step * rank) & (PLACES - 1), fraction.astype(np.uint32) | np.uint32(rank << 24))
        if int(least.max()) >> 24 <= rank:
            break
    return least


def set_hash(items: np.ndarray) -> bytes:
    return hashlib.blake2b(items.tobytes(), digest_size=16).digest()


def band_rows(threshold: float, miss: float = 1e-4) -> int:
    """The longest band with which pairs at the threshold share none with a chance below `miss`."""
    return max([1, *(r for r in range(1, PLACES) if (1 - threshold**r) ** (PLACES // r) < miss)])


def sketches(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """(doc_id, mark, n_shingles, shape, bands): a hash of each text, and the size, a hash and the band hashes of its shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1):
                items = shingles(text.as_py(), words)
                if not len(items):
                    out.append((0, None, None))
                    continue
                bands = signature(items)[: PLACES // rows * rows].reshape(-1, rows).astype(np.uint64)
                key = np.arange(len(bands), dtype=np.uint64)
                for column in bands.T:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                out.append((len(items), set_hash(items), key.view(np.int64)))
            n, shape, bands = zip(*out) if out else ((), (), ())
            columns = [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(shape, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "n_shingles", "shape", "bands"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("mark"))
    return slim.mapInArrow(sketch, "doc_id long, mark long, n_shingles long, shape binary, bands array<long>")


def common_items(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many items each set of `a` shares with each set of `b`, by products of 0/1 matrices."""
    row_a, row_b = (np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (a, b))
    item_a, item_b = np.concatenate(a), np.concatenate(b)
    both = np.intersect1d(item_a, item_b)
    out = np.zeros((len(a), len(b)), np.float32)
    # Columns go in slabs that keep both matrices small.
    slab = max(64, 8_000_000 // (len(a) + len(b)))
    where_a, where_b = np.searchsorted(both, item_a), np.searchsorted(both, item_b)
    has_a = both[np.minimum(where_a, len(both) - 1)] == item_a if len(both) else np.zeros(len(item_a), bool)
    has_b = both[np.minimum(where_b, len(both) - 1)] == item_b if len(both) else np.zeros(len(item_b), bool)
    for low in range(0, len(both), slab):
        side = []
        for row, where, has, n in ((row_a, where_a, has_a, len(a)), (row_b, where_b, has_b, len(b))):
            own = has & (where >= low) & (where < low + slab)
            cells = np.zeros((n, min(slab, len(both) - low)), np.float32)
            cells[row[own], where[own] - low] = 1
            side.append(cells)
        out += side[0] @ side[1].T
    return out


def linked(group: pa.Table, words: int, percent: int) -> pa.Table:
    """A forest of the links between the sets of two parts of a group, confirmed on full shingle sets.

    Rows that only share the doc_id of a set's first text are left out: their own set differs.
    """
    sets = [shingles(x.as_py(), words) for x in group.column("text")]
    own = [k for k, shape in enumerate(group.column("shape").to_pylist()) if set_hash(sets[k]) == shape]
    sets, keys, side = [sets[k] for k in own], group.column("key").to_numpy()[own], group.column("side").to_numpy()[own]
    label = np.arange(len(keys))
    one = np.flatnonzero(side <= 0)
    two = np.flatnonzero(side >= 0)
    for low in range(0, len(one), 256):
        for start in range(0, len(two), 2048):
            a, b = one[low : low + 256], two[start : start + 2048]
            common = common_items([sets[i] for i in a], [sets[i] for i in b]).astype(np.int64)
            size_a, size_b = np.array([len(sets[i]) for i in a]), np.array([len(sets[i]) for i in b])
            x, y = np.nonzero(100 * common >= percent * (size_a[:, None] + size_b - common))
            label = merge_labels(label, a[x], b[y])
    up = label != np.arange(len(keys))
    return pa.table({"a": keys[up], "b": keys[label[up]]})


def judged_texts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of near_copies with `mark`, the hash of the text that each is about."""
    ensure_checkpoint_dir(docs.sparkSession)
    sketch = sketches(docs, words, band_rows(percent / 100)).checkpoint()
    sets = sketch.where("doc_id is not null and shape is not null").groupBy("shape").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n")
    ).withColumn("key", F.monotonically_increasing_id()).checkpoint()

    bands = sets.select("key", F.explode("bands").alias("band"))
    least = bands.groupBy("band").agg(F.min("key").alias("b"), F.count("*").alias("n")).where("n > 1")
    ties = bands.join(least.select("band", "b"), "band").select(F.col("key").alias("a"), "b")
    groups = connected_components(ties).toDF("key", "group")

    members = groups.join(sets.select("key", "first_id", "shape", "n"), "key")
    parts = members.groupBy("group").agg(F.ceil(F.sum("n") / PART_SHINGLES).cast("int").alias("parts"))
    members = members.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), "text")
    members = texts.join(members, "first_id")
    # A part meets every other one and itself; side tells the two apart.
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = [F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    side = F.signum(F.col("part") - F.col("other")).cast("int").alias("side")
    members = members.select("group", *pair, side, "key", "shape", "text")
    links = members.groupBy("group", "low", "high").applyInArrow(lambda t: linked(t, words, percent), "a long, b long")

    found = sets.select("key", "shape", "first_id").join(smallest_ids(links, sets), "key", "left")
    found = found.select("shape", F.coalesce("component_id", "first_id").alias("component_id"))
    out = sketch.join(found, "shape", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    )
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return out.select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "mark")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document of `docs` (doc_id, text).

    Two texts are linked if 100 * |A & B| >= percent * |A | B| holds for their
    sets of `words`-word shingles, A-Z lower-cased; component_id is the
    smallest doc_id that links reach, and kept marks the document that has it.
    1. Texts with equal sets become one, so groups of exact copies cost a row.
    2. SuperMinHash signatures are cut into bands; the texts that share a band
       are tied to one of them, and ties are merged into groups.
    3. Within a group all sets are compared in full, by parts: a group with
       more shingles than PART_SHINGLES is dealt out to a task for each pair
       of its parts.  Tasks return a forest of links, never all of them.
    4. The links' connected components are the result.

    A pair exactly at the threshold is missed with a chance below 1 in 10,000.
    A text without words (or null) has no shingles and is linked with nothing,
    nor is a row without doc_id; both are kept.  Rows that share a doc_id are
    judged by their own texts.  Other columns of `docs` are ignored.
    """
    return judged_texts(docs, words, percent).drop("mark")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_copies(docs, words=3, percent=85)


def stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, 80% in common.

    Rows that share a doc_id stay or go by their own texts.
    """
    gone = judged_texts(docs, words=5, percent=80).where("not kept").select(F.col("doc_id").alias("_id"), "mark").distinct()
    return docs.join(gone, (F.col("doc_id") == F.col("_id")) & F.xxhash64("text").eqNullSafe(F.col("mark")), "left_anti")

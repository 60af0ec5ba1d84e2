"""Remove passages that an earlier document already holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir

from .batches import slices
from .words import joined_words, text_bytes, window_hashes, word_bounds, word_hashes

#: Words of a run whose hash is a candidate for a window's minimiser.
SEED = 8
#: Windows with one minimiser that a single task may sort together.
MOST_TOGETHER = 500_000


def sliding_least(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every `size` consecutive values."""
    n = len(x) - size + 1
    blocks = np.full((-(-len(x) // size), size), np.iinfo(x.dtype).max, x.dtype)
    blocks.ravel()[: len(x)] = x
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[size - 1 : size - 1 + n])


def minimiser_runs(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The minimiser and the first window of each run of consecutive windows that share one."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    seed = min(SEED, window)
    least = sliding_least(window_hashes(words, seed), window - seed + 1).view(np.int64)
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[start], start.astype(np.int32)


def string_windows(packed: pa.Table | pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, the place within its row and the hash of every window of packed strings."""
    hashes = [window_hashes(word_hashes(x.as_py()), window) for x in packed.column("words")]
    n = np.array([len(x) for x in hashes], np.int64)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(np.arange(len(n)), n), place, np.concatenate([np.zeros(0, np.uint64), *hashes])


def held_earlier(packed: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, first and last window of the runs of windows that a smaller doc_id holds too.

    `packed` has all strings of its minimisers.  Sorting the windows' hashes
    brings equal windows together, the one of the smallest doc_id first.
    """
    start, least, doc = (packed.column(c).to_numpy() for c in ("start", "least", "doc_id"))
    row, place, hashes = string_windows(packed, window)
    order = np.lexsort((doc[row], hashes, least[row]))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order].view(np.int64)) != 0) | (np.diff(least[row][order]) != 0)
    owner = np.empty(len(order), doc.dtype)
    owner[order] = doc[row][order][np.flatnonzero(new)][np.cumsum(new) - 1]
    hit = np.flatnonzero(owner < doc[row])
    apart = np.ones(len(hit) + 1, bool)
    apart[1:-1] = (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)
    low, high = hit[apart[:-1]], hit[apart[1:]]
    return row[low], start[row[low]] + place[low], start[row[high]] + place[high]


def drop_repeated_passages(docs: DataFrame, window: int = 50, most_together: int = MOST_TOGETHER) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_words, kept_sha256) of every document of `docs` (doc_id, text).

    A word goes if a window of `window` words around it also stands in a
    document with a smaller doc_id.  kept_words is the text that is left, its
    words joined by one space, or null where nothing was removed.
    1. Documents with the same words throughout are found by a hash; all but
       the first lose everything and take no further part.
    2. Consecutive windows with the same minimiser, the least hash of the
       SEED-word runs in them, form one run.  Equal windows have equal
       minimisers, so only runs whose minimiser two documents have go on.
    3. Those travel to their minimiser's task as one packed string each, where
       sorting finds the first document of every window.  For a minimiser with
       more than `most_together` windows their hashes are aggregated
       instead, which no single task has to hold.
    Windows are compared by a 64-bit hash together with their minimiser's.

    A null text has no words.  A row without doc_id comes after all others and
    is only compared as a whole.  Rows that share a doc_id don't affect each
    other.  Other columns of `docs` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("mark"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, sha, least, start = [], [], [], []
            for text in batch.column("text"):
                words = word_hashes(text.as_py())
                runs = minimiser_runs(words, window)
                n.append(len(words))
                sha.append(hashlib.sha256(joined_words(text_bytes(text.as_py()))).hexdigest())
                least.append(runs[0])
                start.append(runs[1])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("mark"), pa.array(n, pa.int64()), pa.array(sha, pa.string()),
                pa.array(least, pa.list_(pa.int64())), pa.array(start, pa.list_(pa.int32())),
            ], ["doc_id", "mark", "n_words", "sha", "least", "start"])

    scanned = texts.mapInArrow(
        scan, "doc_id long, mark long, n_words long, sha string, least array<long>, start array<int>"
    ).checkpoint()

    first = scanned.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= window)).groupBy("sha")
    first = first.agg(F.min(F.struct("doc_id", "mark", "n_words", "least", "start")).alias("d")).select("sha", "d.*")
    ends = F.concat(F.slice("start", 2, F.size("start")), F.array((F.col("n_words") - window + 1).cast("int")))
    runs = first.select("doc_id", "mark", F.explode(F.arrays_zip("least", "start", ends.alias("end"))).alias("r"))
    runs = runs.select("doc_id", "mark", "r.*")
    shared = runs.groupBy("least").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum(F.col("end") - F.col("start")).alias("n"))
    shared = shared.where("low < high").select("least", (F.col("n") > most_together).alias("many"))
    wanted = runs.join(shared, "least").groupBy("doc_id", "mark").agg(F.collect_list(F.struct("least", "start", "end", "many")).alias("runs"))
    touched = texts.join(wanted, ["doc_id", "mark"]).select("doc_id", "mark", "text", "runs").checkpoint()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            return pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], ["least", "many", "doc_id", "start", "words"])

        out, size = [], 0
        for batch in slices(batches):
            for doc, text, runs in zip(*(batch.column(c) for c in ("doc_id", "text", "runs"))):
                data = text_bytes(text.as_py())
                first, last = word_bounds(data)
                least, start, end, many = (runs.values.field(c).to_pylist() for c in ("least", "start", "end", "many"))
                for r in zip(least, many, start, end):
                    out.append((r[0], r[1], doc.as_py(), r[2], data[first[r[2]] : last[r[3] + window - 2]].tobytes()))
                    size += len(out[-1][-1])
                    if size > 4_000_000:
                        yield batch_of(out)
                        out, size = [], 0
        if out:
            yield batch_of(out)

    packed = touched.mapInArrow(pack, "least long, many boolean, doc_id long, start int, words string")

    def found(table: pa.Table) -> pa.RecordBatch:
        row, low, high = held_earlier(table, window)
        columns = [pa.array(table.column("doc_id").to_numpy()[row]), pa.array(low, pa.int32()), pa.array(high, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "low", "high"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # rows of the last minimiser, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            least = table.column("least").to_numpy()
            last = int(np.searchsorted(least, least[-1]))
            if last:
                yield found(table.slice(0, last))
            rest = table.slice(last)
        if rest is not None:
            yield found(rest)

    few = packed.where("not many").drop("many").repartition("least").sortWithinPartitions("least")
    hits = few.mapInArrow(sort, "doc_id long, low int, high int")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, place, hashes = string_windows(batch, window)
            columns = [batch.column(c).to_numpy()[row] for c in ("least", "doc_id", "start")]
            columns = [*columns[:2], hashes.view(np.int64), (columns[2] + place).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["least", "doc_id", "hash", "low"])

    many = packed.where("many").drop("many").mapInArrow(windows, "least long, doc_id long, hash long, low int")
    owners = many.groupBy("least", "hash").agg(F.min("doc_id").alias("owner"))
    many = many.join(owners, ["least", "hash"]).where("owner < doc_id").select("doc_id", "low", F.col("low").alias("high"))
    hits = hits.union(many).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("hits"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, kept = [], []
            for text, hits in zip(batch.column("text"), batch.column("hits")):
                data = text_bytes(text.as_py()).copy()
                first, last = word_bounds(data)
                change = np.zeros(len(first) + 1, np.int64)
                np.add.at(change, hits.values.field("low").to_numpy(), 1)
                np.add.at(change, hits.values.field("high").to_numpy() + window, -1)
                gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                edges = np.flatnonzero(gone[1:] != gone[:-1])
                for low, high in edges.reshape(-1, 2):
                    data[first[low] : last[high - 1]] = 32
                removed.append(int(gone.sum()))
                kept.append(joined_words(data))
            sha = [hashlib.sha256(k).hexdigest() for k in kept]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("mark"), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sha, pa.string()),
            ], ["doc_id", "mark", "removed", "kept_words", "kept_sha"])

    parts = touched.drop("runs").join(hits, "doc_id").mapInArrow(
        cut, "doc_id long, mark long, removed long, kept_words string, kept_sha string"
    ).distinct()
    out = scanned.drop("least", "start").join(first.select("sha", F.col("doc_id").alias("first_id")), "sha", "left")
    copy = F.coalesce(F.col("first_id") < F.coalesce("doc_id", F.lit(2**63 - 1)), F.lit(False))
    out = out.join(parts, ["doc_id", "mark"], "left")
    return out.select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.lit("")).otherwise(F.col("kept_words")).alias("kept_words"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha", "sha")).alias("kept_sha256"),
    )


def repeated_passages_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in 50-word passages of earlier documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_passages(docs).drop("kept_words")

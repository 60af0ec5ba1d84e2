"""Find near copies of embeddings by cosine, comparing leading principal components first."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir

from .graph import merge_labels, smallest_ids

#: Vectors on one side of a comparison task, in tables of up to 16 times as many.
PART_VECTORS = 8192
#: Numbers that the vectors on one side hold at most; larger tables have larger parts up to here, so that fewer copies travel.
PART_NUMBERS = 8_000_000


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, scaled to length 1."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The orthonormal axes along which the unit vectors reach farthest, the longest first.

    Tasks send the sums of outer products of whatever they read, `size` rows
    of `size` numbers, and as many reach the driver.
    """

    def rows_of(total: np.ndarray, first: int = 0) -> pa.RecordBatch:
        numbers = pa.FixedSizeListArray.from_arrays(total.ravel(), total.shape[1]).cast(pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(range(first, first + len(total))), numbers], ["row", "products"])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = unit_rows(batch.column(0))
                total += rows.T @ rows
        yield rows_of(total)

    def add(parts: pa.Table) -> pa.Table:
        numbers = parts.column("products").combine_chunks().flatten().to_numpy().reshape(-1, size)
        return pa.Table.from_batches([rows_of(numbers.sum(0, keepdims=True), parts.column("row")[0].as_py())])

    shape = "row long, products array<double>"
    sums = vectors.select("vector").mapInArrow(products, shape).groupBy("row").applyInArrow(add, shape).toArrow().sort_by("row")
    total = sums.column("products").combine_chunks().flatten().to_numpy().reshape(size, size)
    return np.linalg.eigh(total)[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rotated unit vectors with a cosine of at least `threshold`.

    The product over the leading coordinates is taken first.  What the other
    coordinates can add is at most the product of their norms, and a pair goes
    as soon as even that can't lift it to the threshold.
    """
    size = a.shape[1]
    stops = [s for s in (size // 4, size // 2) if s] + [size]
    done = stops[0]
    product = a[:, :done] @ b[:, :done].T
    rest = np.linalg.norm(a[:, done:], axis=1)[:, None] * np.linalg.norm(b[:, done:], axis=1)
    alive = product + rest >= threshold - 1e-9
    if alive.mean() > 0.05:  # so many pairs are cheaper as one matrix
        return np.nonzero(a @ b.T >= threshold)
    x, y = np.nonzero(alive)
    product = product[x, y]
    for stop in stops[1:]:
        product += np.einsum("ij,ij->i", a[x, done:stop], b[y, done:stop])
        rest = np.linalg.norm(a[:, stop:], axis=1)[x] * np.linalg.norm(b[:, stop:], axis=1)[y]
        alive = product + rest >= threshold - 1e-9 * (stop < size)
        x, y, product, done = x[alive], y[alive], product[alive], stop
    return x, y


def compare_parts(group: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Rows (a, b, n): n vectors linked with a, or with b set a tree edge of the links' components."""
    ids, copies, side = (group.column(c).to_numpy() for c in ("key", "copies", "side"))
    rows = unit_rows(group.column("vector")) @ axes
    label, found = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    one, two = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    for low in range(0, len(one), 512):
        for start in range(0, len(two), 8192):
            a, b = one[low : low + 512], two[start : start + 8192]
            x, y = close_pairs(rows[a], rows[b], threshold)
            x, y = a[x], b[y]
            x, y = x[x != y], y[x != y]
            np.add.at(found, x, copies[y])
            if side.any():  # two different parts meet once, a part meets itself in both orders
                np.add.at(found, y, copies[x])
            label = merge_labels(label, x, y)
    up, some = label != np.arange(len(ids)), found > 0
    return pa.table({
        "a": np.concatenate([ids[up], ids[some]]),
        "b": pa.array(np.concatenate([ids[label[up]], ids[some]]), mask=np.arange(up.sum() + some.sum()) >= up.sum()),
        "n": np.concatenate([np.zeros(up.sum(), np.int64), found[some]]),
    })


def linked_vectors(distinct: DataFrame, size: int, threshold: float) -> DataFrame:
    """The rows of compare_parts for all of `distinct` (vector, key, copies), different vectors of length `size`.

    Vectors are cut into slices along the first principal axis, as wide as two
    linked vectors can be apart, so that only a slice and the next one have to
    meet; slices are dealt out in parts, and one task compares two parts (see
    close_pairs).
    """
    axes = principal_axes(distinct, size)
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-6

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    lead = F.aggregate(
        F.zip_with("vector", F.array(*map(F.lit, axes[:, 0].tolist())), lambda x, w: x * w), F.lit(0.0), lambda s, x: s + x
    )
    parts = distinct.withColumn("slice", F.floor(lead / norm / reach).cast("int"))
    # At most 2 / reach + 2 slices, whatever the number of vectors.
    n = {r["slice"]: r["count"] for r in parts.groupBy("slice").count().collect()}
    most = max(PART_VECTORS, min(sum(n.values()) // 16, PART_NUMBERS // size))
    n = {s: -(-count // most) for s, count in n.items()}
    pairs = F.create_map(*[F.lit(x) for s in n for x in (s, n[s])])
    parts = parts.withColumn("part", F.pmod(F.xxhash64("key"), pairs[F.col("slice")]).cast("int"))

    def meets(step: int) -> Column:
        """The parts of the slice `step` farther, with the order of the two."""
        others = F.coalesce(F.try_element_at(pairs, F.col("slice") + step), F.lit(0))
        each = F.when(others > 0, F.sequence(F.lit(0), others - 1)).otherwise(F.array().cast("array<int>"))
        own = F.col("part")
        if step == 0:
            return F.transform(each, lambda p: F.struct(
                F.col("slice").alias("slice"), F.lit(0).alias("step"), F.least(own, p).alias("low"),
                F.greatest(own, p).alias("high"), F.signum(own - p).cast("int").alias("side")))
        low, high = (lambda p: own, lambda p: p) if step > 0 else (lambda p: p, lambda p: own)
        return F.transform(each, lambda p: F.struct(
            F.least(F.col("slice"), F.col("slice") + step).alias("slice"), F.lit(1).alias("step"), low(p).alias("low"),
            high(p).alias("high"), F.lit(-step).alias("side")))

    met = parts.select("key", "copies", "vector", F.explode(F.concat(meets(0), meets(1), meets(-1))).alias("m"))
    met = met.select("key", "copies", "vector", "m.*").groupBy("slice", "step", "low", "high")
    return met.applyInArrow(lambda t: compare_parts(t, axes, threshold), "a long, b long, n long")


def close_vectors(table: DataFrame, vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of `table` (vec_id and a vector column).

    Vectors are linked if their cosine in double precision is at least
    `threshold`; n_links counts the other rows linked directly, component_id
    is the smallest vec_id that links reach, kept marks the row that has it.
    Equal vectors become one first.  The vectors of each length are then
    compared with each other (see linked_vectors).

    Vectors that are null, zero, or hold null or non-finite numbers are linked
    with nothing and kept, as is a row without vec_id.  Rows that share a
    vec_id are judged by their own vectors.  Other columns are ignored.
    """
    ensure_checkpoint_dir(table.sparkSession)
    v = F.col(vector)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, v).alias("vector"))
    usable = rows.where("vec_id is not null and vector is not null")
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("key", F.monotonically_increasing_id()).checkpoint()
    sizes = {r["size"]: r["count"] for r in distinct.groupBy(F.size("vector").alias("size")).count().collect()}
    links_of = [linked_vectors(distinct.where(F.size("vector") == n), n, threshold) for n in sorted(sizes) if sizes[n] > 1]
    none = distinct.where("false").select(F.col("key").alias("a"), F.col("key").alias("b"), F.col("copies").alias("n"))
    found = reduce(DataFrame.union, links_of, none).checkpoint()

    links = found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("links"))
    whole = smallest_ids(found.where("b is not null").select("a", "b"), distinct)
    groups = distinct.join(links, "key", "left").join(whole, "key", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    out = rows.join(groups, "vector", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.when(F.col("vec_id").isNotNull(), F.col("component_id")).alias("component_id"), kept.alias("kept"))


def close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return close_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

"""Group the spelling variants of words: each rare form points to a frequent one that is a single edit away."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir

#: A run of letters, as words are taken from texts.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words that a task compares with each other, about.
TILE_WORDS = 16_384


def letter_runs(text: Column) -> Column:
    """Every run of letters in a text, in order; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)), F.array().cast("array<string>"))


def lower_ascii(word: Column) -> Column:
    """A word with only A-Z lower-cased."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def common_starts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading code points each row of `a` has in common with each row of `b`."""
    total, alive = np.zeros((len(a), len(b)), np.int32), np.ones((len(a), len(b)), bool)
    for x, y in zip(a.T, b.T):
        alive &= x[:, None] == y
        if not alive.any():
            break
        total += alive
    return total


def near_words(tile: pa.Table) -> pa.Table:
    """(word, n_near, best): the number of near words that each word meets in a tile, and the most frequent of them.

    The words, as rows of code points padded with zeros, are compared in pairs
    of blocks.  Two words are a single edit apart if their common start and
    end together reach the longer length less one.  A pair counts in the
    bucket of its start; in the bucket of its end only if the start is too
    short to have met there.
    """
    tile = tile.sort_by([("size", "ascending"), ("bucket", "ascending")])
    bucket, size, by_end, side, n = (tile.column(c).to_numpy() for c in ("bucket", "size", "by_end", "side", "n"))
    words = tile.column("word").to_pylist()
    length = np.array([len(w) for w in words])
    rows = max(1, min(256, 4_000_000 // int(length.max())))

    def points(low: int, width: int, step: int) -> np.ndarray:
        return np.array([w[::step] for w in words[low : low + rows]], f"U{width}").view(np.uint32).reshape(-1, width)

    pairs = []
    for i in range(0, len(words), rows):
        for j in range(i, len(words), rows):
            last = min(i + rows, len(words)) - 1
            if (size[j], bucket[j]) > (size[last], bucket[last]):
                break
            a, b = slice(i, i + rows), slice(j, j + rows)
            width = int(max(length[a].max(), length[b].max()))
            start = common_starts(points(i, width, 1), points(j, width, 1))
            end = common_starts(points(i, width, -1), points(j, width, -1))
            longer, shorter = (f(length[a, None], length[b]) for f in (np.maximum, np.minimum))
            near = (start + end >= longer - 1) & (longer - shorter <= 1) & (shorter == size[a, None]) & (bucket[a, None] == bucket[b])
            near &= (side[a, None] * side[b] <= 0) & ((start >= shorter // 2) != by_end[a, None])
            x, y = np.nonzero(np.triu(near, 1) if i == j else near)
            pairs.append((x + i, y + j))
    x, y = (np.concatenate(p) for p in zip(*pairs))
    x, y = np.concatenate([x, y]), np.concatenate([y, x])
    # The most frequent near word comes first, of equal ones the smallest in code-point order.
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[y], -n[y], x))
    one, first, count = np.unique(x[order], return_index=True, return_counts=True)
    best = y[order][first]
    return pa.table({"word": tile.column("word").take(pa.array(one)), "n_near": count, "less": -n[best], "best": tile.column("word").take(pa.array(best))})


def met_words(counts: DataFrame, min_length: int) -> DataFrame:
    """The rows of near_words for all of `counts` (word, n).

    Of two words a single edit apart, the shorter one m long, either the first
    m // 2 code points or the last m - m // 2 are the same, so each word only
    meets those with the same start or end: in the buckets of its own length,
    where longer words visit, and of the length below.  Small buckets share a
    task; a large one is cut into parts, and a task compares two of them.
    """
    length = F.length("word")
    sizes = F.filter(F.array(length, length - 1), lambda m: m >= min_length)
    rows = counts.select("word", "n", F.explode(sizes).alias("size")).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
    half = F.floor(F.col("size") / 2).cast("int")
    shared = F.when(F.col("by_end"), F.expr("right(word, size - floor(size / 2))")).otherwise(F.substr("word", F.lit(1), half))
    rows = rows.withColumn("bucket", F.xxhash64("size", "by_end", shared))
    buckets = rows.groupBy("bucket").agg(F.count("*").alias("m")).where("m > 1").checkpoint()
    tasks = 1 + (buckets.agg(F.sum("m")).first()[0] or 0) // TILE_WORDS

    rows = rows.join(buckets, "bucket").withColumn("parts", F.ceil(F.col("m") / TILE_WORDS).cast("int"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    tile = F.when(F.col("parts") > 1, pair).otherwise(F.pmod("bucket", F.lit(tasks)))
    side = F.signum(F.col("part") - F.col("other")).cast("int")
    rows = rows.select(tile.alias("tile"), "bucket", "size", "by_end", side.alias("side"), "word", "n")
    return rows.groupBy("tile").applyInArrow(near_words, "word string, n_near long, less long, best string")


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word ends.

    `forms` (word, form) has no circles.  Each round doubles the part of the
    chains that is behind, so rounds grow with the logarithm of the longest.
    """
    roots = forms.toDF("word", "root").checkpoint()
    while True:
        ahead = roots.toDF("root", "next")
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every different word in `words` (word), a row for each occurrence.

    Words shorter than `min_length` code points or with fewer than `min_count`
    occurrences are left out.  Two words are near if one inserted, deleted or
    replaced code point tells them apart, and n_near counts a word's near
    words.  Its form is the most frequent of them (of equal ones the smallest
    in code-point order) if that is at least `ratio` times as frequent, else
    null; root is where following the forms ends, at the word itself if it has
    none.  Null words are ignored, as are other columns; `ratio` must be 2 or
    more, so that forms never lead in a circle.
    """
    ensure_checkpoint_dir(words.sparkSession)
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") >= min_count).checkpoint()
    near = met_words(counts, min_length).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "best")).alias("near"))
    found = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("near.less") >= ratio * F.col("n"), F.struct(F.col("near.best").alias("form"), (-F.col("near.less")).alias("form_n"))).alias("f"),
    ).select("word", "n", "n_near", "f.*").checkpoint()
    roots = follow(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

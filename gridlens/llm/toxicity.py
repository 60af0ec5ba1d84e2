"""Find toxic texts with a chain of linear classifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Labelled documents that the chain is fitted on at most, chosen by a hash of doc_id.
TRAINING_DOCS = 20_000
#: Words per category that the classifiers look at.
WORDS = 256
FOLDS = 3

_LETTERS = re.compile(r"[^\W\d_]+")


def text_words(text: str | None) -> set[str]:
    """The different words of a whole text, lower-cased and without digits and marks."""
    return set(_LETTERS.findall((text or "").lower()))


def fit_linear(x: np.ndarray, y: np.ndarray, use: np.ndarray, penalty: float = 5.0, steps: int = 12) -> np.ndarray:
    """Weights of a penalised logistic regression on the rows in `use`, the last one for the constant.

    Newton steps, summed over slices of rows so that little more than `x` is in memory.
    """
    ridge = np.full(x.shape[1] + 1, penalty)
    ridge[-1] = 1e-6
    w = np.zeros(len(ridge))
    for _ in range(steps):
        slope, bend = ridge * w, np.diag(ridge)
        for low in range(0, len(x), 2000):
            rows = slice(low, low + 2000)
            part = np.column_stack([x[rows][use[rows]], np.ones(use[rows].sum())])
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            slope = slope + part.T @ (p - y[rows][use[rows]])
            bend = bend + (part * (p * (1 - p) + 1e-9)[:, None]).T @ part
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def predict_linear(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1].astype(x.dtype) + w[-1], -30, 30)))


def fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of each category's classifier, and the probabilities that texts get when left out of the fit.

    A classifier also sees the probabilities of the categories before it.
    While fitting, these come from classifiers that have not seen the text, so
    that later ones don't trust earlier ones more than they will deserve.
    """
    weights, held_out = [], np.zeros(labels.shape)
    for k in range(labels.shape[1]):
        seen = np.column_stack([x, held_out[:, :k].astype(x.dtype)])
        for f in np.unique(fold):
            out = fold == f
            held_out[out, k] = predict_linear(seen[out], fit_linear(seen, labels[:, k], ~out)) if (~out).any() else 0
        weights.append(fit_linear(seen, labels[:, k], np.ones(len(x), bool)))
    return weights, held_out


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which calling a text positive gives the best F1 score."""
    order = np.argsort(-p)
    hits = np.cumsum(y[order])
    score = 2 * hits / (np.arange(1, len(y) + 1) + max(1, y.sum()))
    best = int(score.argmax())
    after = p[order][best + 1] if best + 1 < len(p) else 0.0
    return float((p[order][best] + after) / 2)


class ToxicityChain:
    """Classifiers for `categories`, each a name and a 0/1 column of the labels, in the order of the chain."""

    def __init__(self, docs: DataFrame, labels: DataFrame, categories: dict[str, Column], training_docs: int = TRAINING_DOCS):
        """Fit on labelled rows of `docs`.

        At most `training_docs` of them, that sample being the only part of
        the data that reaches the driver, as 0/1 features.  The words are those
        whose presence tells most about one of the categories in the sample.
        """
        self.names = list(categories)
        flags = [c.cast("int").alias(f"_y{i}") for i, c in enumerate(categories.values())]
        sample = labels.select(F.col("doc_id").alias("_id"), *flags).dropna()
        sample = sample.orderBy(F.xxhash64("_id"), "_id", *sample.columns[1:]).limit(training_docs)
        ys = sample.columns[1:]

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = pa.array([sorted(text_words(x.as_py())) for x in batch.column(0)], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([words, *batch.columns[1:]], ["words", *batch.schema.names[1:]])

        texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "_id", *ys)
        texts = texts.mapInArrow(split, "words array<string>, _id long, " + ", ".join(f"{y} int" for y in ys)).checkpoint()
        total = texts.agg(F.count("*"), *[F.sum(y) for y in ys]).first()
        self.words: dict[str, int] = {}
        self.weights, self.thresholds = [], [1.1] * len(ys)
        if not total[0]:
            return
        seen = texts.select(F.explode("words").alias("word"), *ys).groupBy("word")
        seen = seen.agg(F.count("*").alias("n"), *[F.sum(y).alias(y) for y in ys]).where("n >= 3")
        for i, y in enumerate(ys):
            share = total[i + 1] / total[0]
            # Deviation of the category's share among texts with the word, in standard errors.
            gain = (F.col(y) - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
            for row in seen.orderBy(F.desc(F.abs(gain)), "word").limit(WORDS).collect():
                self.words.setdefault(row["word"], len(self.words))

        known = F.array(*map(F.lit, self.words)) if self.words else F.array().cast("array<string>")
        # Folds by a hash of the id, so that no order of the labels can fall in step with them.
        fold = F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(FOLDS)).cast("int")
        rows = texts.select(fold, F.array_intersect("words", known).alias("words"), *ys).orderBy("_id", *ys)
        x, y = np.zeros((total[0], len(self.words)), np.float32), np.zeros((total[0], len(ys)))
        folds = np.zeros(total[0], int)
        # Row by row, so that the words themselves are never all in memory.
        for i, row in enumerate(rows.toLocalIterator()):
            x[i, [self.words[w] for w in row["words"]]] = 1
            folds[i], y[i] = row[0], row[2:]
        self.weights, held_out = fit_chain(x, y, folds)
        self.thresholds = [best_threshold(p, t) if t.any() else 1.1 for p, t in zip(held_out.T, y.T)]

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words)))
        for i, text in enumerate(texts):
            x[i, [self.words[w] for w in self.words.keys() & text_words(text)]] = 1
        for w in self.weights:
            x = np.column_stack([x, predict_linear(x, w)])
        return x[:, len(self.words) :] if self.weights else np.zeros((len(texts), len(self.names)))

    def score(self, docs: DataFrame) -> DataFrame:
        """`docs` with the probability p_<name> and the boolean is_<name> of each category.

        The whole text counts; a null text is an empty one.  Without any
        labelled text nothing is in a category.  Columns of `docs` with the
        names of the added ones are replaced.
        """

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                    p = self.probabilities(part.column("text").to_pylist())
                    columns = [a for k in range(len(self.names)) for a in (pa.array(p[:, k]), pa.array(p[:, k] >= self.thresholds[k]))]
                    yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

        added = [f"{kind}_{name}" for name in self.names for kind in ("p", "is")]
        docs = docs.drop(*added)
        schema = StructType(list(docs.schema.fields))
        for name in added:
            schema = schema.add(name, "double" if name.startswith("p_") else "boolean")
        return docs.mapInArrow(scored, schema)


def toxicity_chain(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityChain:
    """The chain for the categories that `labels` knows: poor quality first, then toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return ToxicityChain(docs, labels, {"poor": F.col("quality") == 0, "toxic": F.col("toxic") == 1})


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each category and the verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return toxicity_chain(spark, docs, data_dir).score(docs).drop("text")


def stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not toxic."""
    chain = toxicity_chain(spark, docs, data_dir)
    # Names of their own for the time being, since the documents may have a column is_toxic.
    names = {f"c{i}": c for i, c in enumerate(docs.columns) if c != "text"}
    scored = chain.score(docs.select("text", *[F.col(c).alias(k) for k, c in names.items()])).where("not is_toxic")
    return scored.select("text", *[F.col(k).alias(c) for k, c in names.items()]).select(docs.columns)

"""Drop lines that many documents share, keeping each in its last document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import scratch_path

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without blanks at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


class LineRuns:
    """Sorted runs of line hashes on shared storage, in levels.

    A run is a Parquet table (line, n_docs, keeper), sorted by the line's
    hash: in how many documents of its batches the line stands, and the
    largest doc_id among them.  Each batch adds one run at level 0; once a
    level has `fanout` runs they are merged into one of the next level.  So n
    batches leave about fanout * log(n) runs, and a line is rewritten log(n)
    times at most.  `fanout` is a matter of speed only.
    """

    SCHEMA = "line long, n_docs long, keeper long"

    def __init__(self, spark: SparkSession, min_length: int = 40, fanout: int = 4):
        self.spark, self.min_length, self.fanout = spark, min_length, fanout
        self.levels: list[list[str]] = [[]]

    def is_long(self, key: Column) -> Column:
        return F.length(key) >= self.min_length

    def hashes(self, docs: DataFrame, *columns: Column | str) -> DataFrame:
        """The given columns with `line`, a row for each different long line of a document."""
        keys = F.filter(F.transform(text_lines(F.col("text")), line_key), self.is_long)
        return docs.select(*columns, F.explode(F.array_distinct(F.transform(keys, lambda x: F.xxhash64(x)))).alias("line"))

    def add(self, batch: DataFrame) -> None:
        """Add the lines of a batch of documents that no earlier batch held."""
        lines = self.hashes(batch, "doc_id").groupBy("line")
        self._write(lines.agg(F.count("*").alias("n_docs"), F.max("doc_id").cast("long").alias("keeper")), 0)

    def drop_shared(self, batch: DataFrame, min_docs: int) -> DataFrame:
        """The documents with _kept, their text without shared lines, and _n_lines and _n_dropped.

        A line that the runs hold for `min_docs` documents or more goes from
        all but the one with the largest doc_id.  The documents' lines are
        merged with the runs by hash, and each document then loses the lines
        found there; its own text moves once.
        """
        shared = self._merged([p for level in self.levels for p in level]).where(F.col("n_docs") >= min_docs)
        lines = self.hashes(batch, F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
        lines = lines.join(shared, "line").where("keeper is not null and not (_id <=> keeper)")
        lost = lines.groupBy("_id", "_hash").agg(F.collect_set("line").alias("_lost"))
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
        lines, key = text_lines(F.col("text")), lambda x: line_key(x)
        kept = F.filter(lines, lambda x: ~(self.is_long(key(x)) & F.array_contains("_lost", F.xxhash64(key(x)))))
        kept = F.when(F.col("_lost").isNull(), lines).otherwise(kept)
        batch = batch.join(lost, same, "left").withColumns({"_n_lines": F.size(lines).cast("long"), "_lines": kept})
        dropped = F.col("_n_lines") - F.size("_lines")
        batch = batch.withColumns({"_n_dropped": dropped, "_kept": F.array_join("_lines", "\n")})
        return batch.drop("_id", "_hash", "_lost", "_lines")

    def _write(self, run: DataFrame, level: int) -> None:
        path = scratch_path(self.spark, "line-run")
        run.sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._write(merged, level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema(self.SCHEMA).parquet(*paths)
        return runs.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_length: int = 40, batches: int = 4) -> DataFrame:
    """`docs` with _kept, _n_lines and _n_dropped: see LineRuns.drop_shared.

    The documents join the runs in batches by ranges of doc_id, as they would
    when they arrive over time.  How often a line occurs is known only after
    the last batch, so the lines are dropped then, for all documents alike.
    A null text counts as empty, an empty text as one empty line.  A row
    without doc_id never keeps a line that a numbered document holds too.
    Rows that share a doc_id count as several documents but have the same
    fate.  Names that start with an underscore are kept for this operator.
    """
    runs = LineRuns(docs.sparkSession, min_length)
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = low or 0, high or 0
    ends = [low + (high - low) * k // batches for k in range(1, batches)]
    for start, end in zip([None, *ends], [*ends, None]):
        inside = F.lit(True) if end is None else F.col("doc_id") <= end
        inside &= F.lit(True) if start is None else F.col("doc_id") > start
        runs.add(docs.where(inside if start is not None else inside | F.col("doc_id").isNull()))
    return runs.drop_shared(docs, min_docs)


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its lines go because at least 5 documents share them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").cast("long").alias("n_dropped"),
        F.sha2("_kept", 256).alias("kept_sha256"),
    )


def stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the lines that at least 5 of them share."""
    kept = drop_shared_lines(docs)
    changed = F.col("_n_dropped") > 0
    kept = kept.withColumns({
        "text": F.when(changed, F.col("_kept")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.length("_kept")).otherwise(F.col("n_chars")),
    })
    return kept.select(docs.columns)

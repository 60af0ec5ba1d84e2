"""From raw documents to training batches: the corpus pipeline.

Each stage takes (spark, documents, data folder) and returns a DataFrame; all
but the last return the columns of the documents.  `run` writes every stage's
result as Parquet and reads it again for the next one, so a stopped run loses
one stage at most and no stage recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import lines, mixing, near_copies, packing, toxicity
from gridlens.session import scratch_path

STAGES = [
    ("drop toxic documents", toxicity.stage),
    ("drop shared lines", lines.stage),
    ("keep one of near copies", near_copies.stage),
    ("mix sources to target weights", mixing.stage),
    ("pack into batches", packing.stage),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batches made from the documents of a data folder.

    Each stage's result goes to a folder of its own under `out_dir`, or under
    the checkpoint folder if none is given.  The texts that the batches name by
    doc_id and text_hash are in that of the mixing stage.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = name.replace(" ", "-")
        path = f"{out_dir}/{folder}" if out_dir else scratch_path(spark, folder)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

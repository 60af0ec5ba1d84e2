"""Interactions of filters against a document-by-document count of every order."""

import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

from gridlens.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_audit(docs, labels):
    """The same rows from sets of documents, one order after the other."""
    held, fails, parts = {}, {}, {}
    for i, text, lang in sorted(docs):
        text = text or ""
        words = WORD.findall(text)
        fails[i] = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in held,
        }
        held.setdefault(text, i)
        parts.setdefault(lang or "", []).append(i)
    out = {}
    for part, ids in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                failing = {i for i in ids if fails[i][f]}
                gone = failing & left
                left -= gone
                total[f] += len(gone)
                alone = sum(sum(fails[i].values()) == 1 for i in failing)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                out[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), alone, good, toxic)
        for key in [k for k in out if k[0] == part]:
            out[key] += (total[key[1][key[2] - 1]],)
    return out


def rows_by_key(df):
    return {tuple(r[:3]): tuple(r[3:]) for r in df.collect()}


def test_shapley_factors_are_those_of_the_marginal_form():
    from math import factorial

    for n in (2, 3, 5):
        for i, row in enumerate(filter_audit.shapley_factors(n)):
            for s, x in enumerate(row):
                size = s.bit_count()
                want = factorial(size - 1) * factorial(n - size) if s >> i & 1 else -factorial(size) * factorial(n - size - 1)
                assert x == (want if s else 0)


def test_documents_with_odd_values(spark):
    # Made-up texts that fail different filters.
    long = " ".join(f"w{k}" for k in range(120))
    texts = [None, "", long, long, long + " #", "a " * 150, "ABC " * 150, "A B # " * 3, long.upper(), "é " * 120, long, None, "x" * 200_000]
    docs = [(i * 7 % 23, text, [None, "en", "", "de"][i % 4]) for i, text in enumerate(texts)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 20, 2)}
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, failed int").repartition(4)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    failed = filter_audit.failed_filters(df, marks, F.coalesce("lang", F.lit("")))
    assert rows_by_key(filter_audit.filter_interactions(failed, "ABCDE")) == plain_audit(docs, labels)
    assert filter_audit.filter_interactions(failed.where("false"), "ABCDE").count() == 0
    assert filter_audit.failed_filters(df.where("false"), marks, F.lit("")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_documents_of_the_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = {r[0]: (r[1], r[2]) for r in spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "quality", "toxic").collect()}
    got = filter_audit.audited_filters(spark, path)
    assert got.columns[:3] == ["part", "filter_order", "step"]
    assert rows_by_key(got) == plain_audit([tuple(r) for r in docs], labels)

"""Spelling variants against a comparison of every pair of words."""

import collections
import random

import pytest

from gridlens.llm import spelling

random.seed(11)


def single_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(words):
    n = {w: c for w, c in collections.Counter(words).items() if w and len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if single_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None)
    return out


def made_up_words():
    """Words of few letters, so that many are near, with chains of forms and long and odd ones."""
    words = [None, "", "ab", "aaaaa"] + ["x" * 3000] * 9 + ["x" * 3001] * 3 + ["x" * 1500 + "y" + "x" * 1499] * 4
    for _ in range(500):
        word = "".join(random.choices("abé", k=random.randint(4, 8)))
        words += [word] * int(random.paretovariate(0.7) + 1)
    for k in range(7):
        words += ["chain" + "a" * k + "b" * (7 - k)] * (3 * 2**k)
    return [w for w in words if w is None or len(w) < 9 or words.count(w) < 500]


@pytest.mark.parametrize("tile_words", [16_384, 40])
def test_spelling_variants(spark, monkeypatch, tile_words):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)
    words = made_up_words()
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    want = plain_variants(words)
    got = spelling.spelling_variants(df)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert sum(root != form for form, root, *_ in want.values() if form) > 5


def test_no_words(spark):
    df = spark.createDataFrame([("few",), (None,)], "word string")
    assert spelling.spelling_variants(df).count() == 0
    assert spelling.spelling_variants(df.where("false")).count() == 0


def test_letter_runs(spark):
    df = spark.createDataFrame([("Ünï-Code, ABC1d×",), (None,), ("",)], "text string")
    got = [r[0] for r in df.select(spelling.letter_runs(df.text)).collect()]
    assert got == [["Ünï", "Code", "ABC", "d×"], [], []]
    assert df.select(spelling.lower_ascii(df.text)).first()[0] == "Ünï-code, abc1d×"

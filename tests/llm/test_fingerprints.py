"""Fingerprints against phrase sets parsed in the plainest way, and on odd texts."""

import random

import numpy as np

from gridlens.llm import fingerprints

random.seed(3)
WORDS = ["".join(random.choices("abcdefgh", k=random.randint(2, 9))) for _ in range(300)]


def plain_phrases(text):
    data, found, start = text.encode(), set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in found:
            found.add(data[start:end])
            start = end
    return found | ({data[start:]} if start < len(data) else set())


def made_up(n):
    return " ".join(random.choices(WORDS, k=n))


def test_phrases():
    parser, base = fingerprints.PhraseParser(), made_up(500)
    for text in ("", "a", "aaaa", "aaaaa", "aaaa", "abababab", "é ü", base, base[:2000] + made_up(99), base[:900], base, "x" * 50_000, None):
        found = parser.phrases(text)
        assert len(np.unique(found)) == len(plain_phrases(text or ""))
        assert (found == fingerprints.PhraseParser().phrases(text)).all()


def test_a_full_dictionary_starts_anew(monkeypatch):
    monkeypatch.setattr(fingerprints, "DICTIONARY", 6)
    parser, base = fingerprints.PhraseParser(), made_up(50)
    assert len(set(parser.phrases("abcabc" * 5))) == len({"a", "b", "c", "ab"})
    for text in (base, base[:150] + "x", base[:151], base):
        assert (parser.phrases(text) == fingerprints.PhraseParser().phrases(text)).all()


def test_likeness_estimates_the_share_of_common_phrases(spark):
    base = [made_up(400) for _ in range(30)]
    rows = [(i, t, t[: len(t) * 3 // 4] + random.choice(base)[: len(t) // 4], base[i - 1], "x") for i, t in enumerate(base)]
    odd = [(100, None, "", "a", "x"), (101, "", None, None, "x"), (102, "same", "same", "other", None), (102, "same", "same", "other", None)]
    df = spark.createDataFrame(rows + odd, "i int, text string, edited string, next string, near_next string").repartition(3)
    out = fingerprints.fingerprint_texts(df, "text", "edited", "next")
    assert out.columns == ["i", "text_fingerprint", "edited_fingerprint", "next_fingerprint", "near_edited", "near_next"]
    got = {r["i"]: r for r in out.collect()}
    errors = []
    for i, text, edited, other, _ in rows:
        for near, second in ((got[i]["near_edited"], edited), (got[i]["near_next"], other)):
            a, b = plain_phrases(text), plain_phrases(second)
            errors.append(near - len(a & b) / len(a | b))
        assert got[i]["near_edited"] > got[i]["near_next"]
        assert got[i]["next_fingerprint"] == got[(i - 1) % 30]["text_fingerprint"]
    assert np.abs(errors).max() < 0.2 and abs(np.mean(errors)) < 0.02
    assert [got[i]["near_edited"] for i in (100, 101, 102)] == [1, 1, 1]
    assert [got[i]["near_next"] for i in (100, 101)] == [0, 1]
    assert out.count() == 34 and fingerprints.fingerprint_texts(df.where("false"), "text").count() == 0

"""The corpus operators against plain versions, on generated tables and on rows with odd values."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

import plain

from gridlens.llm import graph, lines, mixing, near_copies, packing, passages, personal_data, rules, toxicity, urls, vectors

random.seed(7)
WORDS = [f"w{i}" for i in range(400)]
BASE = [" ".join(random.choices(WORDS, k=90)) for _ in range(4)]
LINE = "This LINE stands in many documents of the table. "


def edited(text, n):
    words = text.split()
    for _ in range(n):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return " ".join(words)


# Made-up texts: copies, edited copies, shared lines and passages, and odd ones.
TEXTS = [None, "", " \n\t ", "one", "two words", "\n".join([LINE] * 3), BASE[0], BASE[0], BASE[0].upper(), BASE[1]]
TEXTS += [edited(random.choice(BASE), n % 7) for n in range(40)]
TEXTS += [LINE.lower() + "\n" + random.choice(BASE) + "\n  " + LINE for _ in range(8)]
TEXTS += [" ".join(random.choices(WORDS, k=30)) + " " + BASE[2][:330] + " é ü x" for _ in range(6)]
TEXTS += ["a " * 3000, BASE[3] + " " + " ".join(random.choices(WORDS, k=20000))]
DOCS = [(i * 3 % 101, text) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts in several partitions, with extra columns named like those that operators add."""
    rows = [(i, t, "x", 1) for i, t in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, n int").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_copies(docs, words, percent):
    assert by_id(near_copies.near_copies(docs, words, percent), "*") == plain.near_copies(DOCS, words, percent)


def test_near_copies_in_many_parts(docs, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_SHINGLES", 300)
    assert by_id(near_copies.near_copies(docs, 3, 85), "*") == plain.near_copies(DOCS, 3, 85)


def test_signatures_estimate_similarity():
    import numpy as np

    items = near_copies.mix(np.arange(1500, dtype=np.uint64))
    a, b = near_copies.signature(items[:1000]), near_copies.signature(items[500:])
    assert abs((a == b).mean() - 1 / 3) < 0.15
    assert (near_copies.signature(items[:1]) == near_copies.signature(items[:1])).all()


def test_shared_lines(docs):
    got = lines.drop_shared_lines(docs).select("doc_id", "_n_lines", "_n_dropped", F.sha2("_kept", 256))
    assert by_id(got, "*") == plain.shared_lines(DOCS)


@pytest.mark.parametrize("most_together", [500_000, 0])
def test_repeated_passages(docs, most_together):
    got = passages.drop_repeated_passages(docs, most_together=most_together)
    assert by_id(got, "doc_id", "n_words", "n_removed", "kept_sha256") == plain.repeated_passages(DOCS)


def test_quality_rules(docs):
    ledger = rules.rule_ledger(docs).checkpoint()
    assert by_id(ledger, "doc_id", *rules._MEASURES[:5]) == {i: plain.measures(t) for i, t in DOCS}
    failed = {r["doc_id"]: r["failed"] for r in ledger.collect()}
    report = {r["rule"]: (r["n_failed"], r["n_only"]) for r in rules.ablation(ledger, "v2").collect()}
    for rule in rules.RULES:
        bit = rules.mask_of(rule)
        assert report[rule] == (sum(bool(f & bit) for f in failed.values()), sum(f == bit for f in failed.values()))


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = [
        None, "", "write to a.b@c.com_d@e.org or x@y@z.example.com!", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.2.3.4",
        "card 4111 1111 1111 1111, 4111-1111-1111-1112; 5500005555555559 4111111111111111", "é +1 (803) 555-5351 ñ +12 3",
        "+1+1 (803) 555-5351-", "9" * 9000, "a" * 20000 + "@b", "ünï@x.de. 1.1.1.1",
        "ñ a.b@c.com, 10.0.0.1; 4111 1111 1111 1111 x" * 3000,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(df).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i]["valid"]] == plain.personal_data(text)
        assert set(got[i]["valid"]) <= set(got[i]["spans"])


def test_personal_data_beyond_the_strict_patterns(spark):
    # Made-up addresses and numbers.
    def card(sep):
        digits = "4" + "".join(random.choices("0123456789", k=14))
        digits = next(digits + c for c in "0123456789" if any(k == 2 for k, *_ in plain.personal_data(digits + c)))
        return sep.join(digits[k : k + 4] for k in range(0, 16, 4))

    texts = [f"call +1 (286) 555-{random.randrange(1000, 9999)} or pay {card(' ')} from 10.20.30.{i % 250} to a{i}@b.org" for i in range(300)]
    texts += [f"ask {card('.')} for it" for _ in range(30)]
    odd = {
        "so (803) 555-5351 it is": [(3, 3, 17)], f"so {card('.')} it is": [(2, 3, 22)],
        "so ann [at] example [dot] org": [(0, 3, 29)], "so 4111.1111.1111.1112 it is": [], "so 300.400.500.600 it is": [],
        "so he (at) home. Then": [],
    }
    df = spark.createDataFrame(list(enumerate([*texts, *odd])), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(df).collect()}
    assert {text: got[i] for i, text in enumerate(odd, len(texts))} == odd
    assert all(got[i] == plain.personal_data(text) for i, text in enumerate(texts[:300]))


def test_boosted_trees_agree_with_their_sql(spark):
    import numpy as np

    x = np.array([[k % 4, k % 3, k % 7, k % 2, 0, k % 2, 1] for k in range(60)])
    trees = personal_data.BoostedTrees(x, np.full(60, 10), np.where(x[:, 2] > 3, 9, 1))
    rows = spark.createDataFrame([tuple(map(int, r)) for r in x], ", ".join(f"{f} int" for f in personal_data.FEATURES))
    got = rows.select(F.struct("*").alias("s")).selectExpr(trees.sql()).collect()
    assert np.allclose([r[0] for r in got], trees.score(x))
    assert trees.score(x)[x[:, 2] > 3].min() > trees.score(x)[x[:, 2] <= 3].max()


def test_close_vectors(spark, monkeypatch):
    base = [[random.gauss(0, 1) for _ in range(12)] for _ in range(5)]
    rows = [[x + random.gauss(0, 0.12) for x in random.choice(base)] for _ in range(120)]
    rows += [None, [0.0] * 12, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [1.0], rows[3], rows[3]]
    rows += [[1e-30 * x for x in rows[5]], [1e30 * x for x in rows[5]]]
    table = list(enumerate(rows, 10))
    df = spark.createDataFrame([(i, v, 1) for i, v in table], "vec_id long, embedding array<double>, copies int")
    want = plain.close_vectors([(i, v if v and len(v) == 12 else None) for i, v in table])
    assert by_id(vectors.close_vectors(df), "*") == want
    monkeypatch.setattr(vectors, "PART_VECTORS", 9)
    assert by_id(vectors.close_vectors(df), "*") == want
    assert vectors.close_vectors(df.where("false")).count() == 0


def test_vectors_that_share_an_id(spark):
    a, b, c = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 1.0, 0.1]
    df = spark.createDataFrame([(4, a), (4, b), (2, c), (7, a)], "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in vectors.close_vectors(df).collect())
    assert got == [(2, 1, 2, True), (4, 1, 2, False), (4, 1, 4, True), (7, 1, 4, False)]


def test_close_vectors_of_several_lengths(spark):
    rows, base = [], {n: [random.gauss(0, 1) for _ in range(n)] for n in (1, 3, 8, 12)}
    for n, copies in {12: 20, 8: 15, 3: 6, 1: 2}.items():
        rows += [[x + random.gauss(0, 0.15) for x in base[n]] for _ in range(copies)]
    rows += [base[8], base[8], base[3], base[3], [1.0] * 5, [2.0] * 6, [2.0] * 6]
    table = list(enumerate(rows))
    random.shuffle(table)
    want = {}
    for n in {len(v) for v in rows}:
        want |= plain.close_vectors([(i, v) for i, v in table if len(v) == n])
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    assert by_id(vectors.close_vectors(df), "*") == want
    few = [(i, v) for i, v in table if len(v) in (5, 6)]
    assert by_id(vectors.close_vectors(df.where("size(embedding) in (5, 6)")), "*") == {i: want[i] for i, _ in few}


def test_mixing(spark):
    sizes = [(i, s, random.randrange(50)) for i, s in enumerate(random.choices(["a", "b", None, "ü", "Z"], [70, 5, 5, 3, 1], k=600))]
    df = spark.createDataFrame([(i, s, f"t{i}", n) for i, s, n in sizes], "doc_id long, source string, text string, n int")
    got = mixing.mix_sources(df, F.col("n")).collect()
    again = mixing.mix_sources(df.repartition(5), F.col("n")).collect()
    assert {r["doc_id"]: r["_taken"] for r in got} == {r["doc_id"]: r["_taken"] for r in again}
    order = ["Z", "a", "b", "ü", None]
    whole = {s: sum(n for _, t, n in sizes if t == s) for s in order}
    target, free, left = {}, dict(zip(order, [1, 2, 3, 1, 2])), sum(whole.values())
    while over := [s for s in free if left * free[s] / sum(free.values()) > 3 * whole[s]]:
        for s in over:
            target[s] = 3 * whole[s]
        free = {s: w for s, w in free.items() if s not in over}
        left = sum(whole.values()) - sum(target.values())
    target |= {s: left * w / sum(free.values()) for s, w in free.items()}
    for s in order:
        own = [r for r in got if r["source"] == s]
        assert all(abs(r["_target"] - target[s]) < 1e-6 and r["_source_size"] == whole[s] for r in own)
        assert abs(sum(r["_taken"] for r in own) - target[s]) <= 1
        assert all(0 <= r["_taken"] <= 3 * r["n"] for r in own)


def test_packing(docs):
    assert packing.best_lengths({1: 5, 2: 1, 9: 1, 10: 4}, 2) == [2, 10]
    assert packing.best_lengths({4: 1}, 3) == [4]
    for _ in range(60):
        count, buckets = {random.randrange(1, 40): random.randrange(1, 9) for _ in range(random.randrange(1, 9))}, random.randrange(1, 5)

        def padded(ends):
            return sum(n * min(e for e in ends if e >= length) for length, n in count.items())

        choices = [c for k in range(buckets) for c in itertools.combinations(sorted(count), k + 1) if c[-1] == max(count)]
        found = packing.best_lengths(count, buckets)
        assert len(found) <= buckets and padded(found) == min(map(padded, choices))
    many = {k: 1 + k % 7 for k in range(1, 700)}
    assert len(packing.best_lengths(many, 16)) == 16
    rows = packing.pack(docs, mixing.word_count(F.col("text")), max_length=100, buckets=4, batch_tokens=300).collect()
    for i, text in DOCS:
        parts = sorted((r["start"], r["n_tokens"]) for r in rows if r["doc_id"] == i)
        n = len(plain.WORD.findall(text or ""))
        assert parts == [(k, min(100, n - k)) for k in range(0, max(n, 1), 100)]
    full = {}
    for r in rows:
        if r["n_tokens"]:
            assert r["n_tokens"] <= r["bucket_length"]
            full.setdefault((r["bucket_length"], r["batch"]), []).append(r)
    assert all(len(rows) * length <= 300 for (length, _), rows in full.items())


def test_toxicity_on_texts_left_out(spark):
    # Made-up insults mark the toxic texts.
    texts = []
    for i in range(600):
        words, toxic = random.choices(WORDS, k=60), i % 5 == 0
        for _ in range(3 * toxic):
            words[random.randrange(60)] = random.choice(["grobble", "snark", "blurgh"])
        texts.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    chain = toxicity.ToxicityChain(df, df.where("doc_id < 400"), {"rude": F.col("toxic") == 1, "toxic": F.col("toxic") == 1})
    got = chain.score(df.select("doc_id", "text", "toxic")).where("doc_id >= 400").collect()
    assert sum(r["is_toxic"] == bool(r["toxic"]) for r in got) >= 196
    none = toxicity.ToxicityChain(df, df.where("false"), {"toxic": F.col("toxic") == 1})
    assert none.score(df.select("doc_id", "text")).where("is_toxic").count() == 0


def test_toxicity_when_labels_follow_the_order_of_ids(spark, tmp_path):
    # A made-up insult marks every third text.
    texts = [(i, " ".join(random.choices(WORDS, k=50) + ["grobble"] * (i % 3 == 0)), i % 3 == 0) for i in range(900)]
    texts += [(1000, None, False), (1001, "", False), (1002, "w1 " * 50_000, False), (1003, texts[0][1], True), (1003, texts[0][1], True)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t, _ in texts], "doc_id long, text string, is_toxic string")
    labels = spark.createDataFrame([(i, 1, int(toxic)) for i, _, toxic in texts[:900]], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = toxicity.stage(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r["is_toxic"] for r in kept.collect()} == {"mine"}
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _, toxic in texts if not toxic]
    assert toxicity.stage(spark, docs.where("false"), str(tmp_path)).count() == 0


def test_urls(spark):
    link = '<link rel="canonical" href="https://{}">'
    pages = [
        (1, "http://Shop.Example.com/en/1?q=1", None), (2, "https://www.example.com/en/2", ""), (3, "ftp://x.org/en/", link.format("a.net/es/1")),
        (4, "http://a.net/es/1", None), (5, None, None), (6, "example.com/en/", None), (7, "http://b.org/1", link.format("x.org/en")),
        (8, "http://c.org#a/b", None), (9, "http://m.d.org/x.html", link.format("a.com/")), (10, "http://a.com/", link.format("a.net/fr/")),
        (11, "http://a.net/fr/", None), (11, "http://a.net/fr/", None),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules_table = urls.rules_table(spark)
    rows = urls.judge_pages(df, rules_table).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == len(pages)
    assert got == {
        1: ("shop.example.com", "/en/1", "example.com/en/", "block"), 2: ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        3: ("x.org", "/en/", None, "block"), 4: ("a.net", "/es/1", "net/es/", "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("b.org", "/1", None, "block"), 8: ("c.org", "", None, "allow"),
        9: ("m.d.org", "/x.html", None, "allow"), 10: ("a.com", "/", "com/", "allow"), 11: ("a.net", "/fr/", "net/fr/", "block"),
    }


def test_urls_whose_links_lead_out_of_the_table(spark):
    link = '<link rel="canonical" href="https://{}">'
    pages = [
        (1, "http://x.org/a", link.format("a.net/es/1")), (2, "http://y.org/a", link.format("a.net/es/2") + link.format("b.com/")),
        (3, "http://z.org/a", link.format("w.org/a")), (4, "http://m.z.org/a.html", None), (5, None, link.format("w.net/es/")),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = urls.judge_pages(df, urls.rules_table(spark)).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in rows) == [(1, "block"), (2, "allow"), (3, "allow"), (4, "allow"), (5, "allow")]


def test_urls_against_a_plain_version(spark):
    """Random pages whose addresses, queries and links often name the same page."""
    hosts = ["a.net", "www.a.net", "m.b.org", "b.org", "c.org", "shop.example.com", "www.example.com", "d.com", "e.org"]
    addresses = [f"http{s}://{h}{p}{q}" for s in ("", "s") for h in hosts for p in ("/en/1", "/es/1.html", "/es/1/", "/x/index.html", "/x") for q in ("", "?id=1", "?id=2#top")]
    pages = [(i, random.choice(addresses), random.choice([None, random.choice(addresses)])) for i in range(60)]

    def split(url):
        rest = url.split("://", 1)[1].split("#")[0]
        address, _, query = rest.partition("?")
        host, _, path = address.partition("/")
        return host.lower(), "/" + path, query

    def key(url):
        host, path, query = split(url)
        for start in ("www.", "m."):
            host = host.removeprefix(start)
        path = path.removesuffix("/").removesuffix(".html").removesuffix("/index")
        return host, path, query

    def explicit(url):
        host, path, _ = split(url)
        fits = [(len(h + p), v) for h, p, v in urls.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        return max(fits)[1] if fits else None

    keys = sorted({key(u) for _, *both in pages for u in both if u})
    name = plain.components(keys, [(key(url), key(link)) for _, url, link in pages if link])
    ruled = {}
    for u in {u for _, *both in pages for u in both if u}:
        ruled.setdefault(name[key(u)], set()).add(explicit(u))
    want = {i: explicit(u) or ("block" if ruled[name[key(u)]] - {None} == {"block"} else "allow") for i, u, _ in pages}
    rows = [(i, url, link and f'<link rel="canonical" href="{link}">') for i, url, link in pages]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge_pages(df, urls.rules_table(spark)).collect()}
    assert got == want and set(want.values()) == {"allow", "block"}
    assert urls.judge_pages(df.where("false"), urls.rules_table(spark)).count() == 0


def test_links_of_pages(spark):
    page, canonical = "https://A.net/es/b/c.html?q=/x/", '<link rel="canonical" href="{}">'
    cases = [
        (page, canonical.format(link), want) for link, want in {
            "/es/1": "https://A.net/es/1", "//b.net/fr/?x": "https://b.net/fr/?x", "d?u=http://e.org": "https://A.net/es/b/d?u=http://e.org",
            "../d/./e": "https://A.net/es/d/e", "../../../..": "https://A.net/", "..": "https://A.net/es/", "?q=2": "https://A.net/es/b/c.html?q=2",
            "http://c.org/a": "http://c.org/a", "mailto:a@b.org": None, "": None, " /f ": "https://A.net/f",
        }.items()
    ]
    cases += [
        (page, """<meta http-equiv="refresh" content="0; url='http://d.org/1'">""", "http://d.org/1"),
        (page, """<META content='5;URL="/g"' http-equiv=refresh>""", "https://A.net/g"), ("http://e.org", canonical.format("h"), "http://e.org/h"),
        (None, canonical.format("/h"), None), ("e.org/a", canonical.format("/h"), None), (page, '<a href="/i">', None),
    ]
    df = spark.createDataFrame([(i, *case[:2]) for i, case in enumerate(cases)], "i int, url string, html string")
    got = by_id(df, "i", urls.page_links(F.col("html"), F.col("url")))
    assert [got[i][0] or [] for i in range(len(cases))] == [[want] if want else [] for *_, want in cases]

    pages = [(1, "http://a.net/es/1", None), (2, "http://x.a.net/en/", canonical.format("//a.net/es/1")), (3, "http://a.net/b/c", canonical.format("../es/1"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = urls.judge_pages(df, urls.rules_table(spark))
    assert by_id(rows, "page_id", "verdict") == {1: ("block",), 2: ("block",), 3: ("block",)}


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = by_id(graph.connected_components(spark.createDataFrame(edges, "a long, b long")), "*")
    assert got == {**{i: (0,) for i in range(61)}, **{i: (100,) for i in range(100, 140)}}


def test_empty_tables(no_docs):
    mixed = no_docs.withColumn("source", F.lit("a"))
    for df in (
        near_copies.near_copies(no_docs), lines.drop_shared_lines(no_docs), passages.drop_repeated_passages(no_docs),
        rules.rule_ledger(no_docs), personal_data.find_personal_data(no_docs), mixing.mix_sources(mixed, F.lit(1)),
        packing.pack(no_docs, F.lit(1)),
    ):
        assert df.count() == 0


def test_rows_without_or_with_the_same_id(spark):
    rows = [(None, BASE[0]), (None, None), (4, BASE[0]), (4, BASE[0]), (4, BASE[1]), (2, BASE[1])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    near = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_copies.near_copies(df).collect())
    assert near == [(0, 0), (0, 0), (2, 2), (4, 2), (4, 4), (4, 4)]
    staged = near_copies.stage(spark, df, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in staged) == sorted((i or 0, t or "") for i, t in rows if (i, t) != (4, BASE[1]))
    # The first of two texts with one doc_id stays when the second goes.
    df2 = spark.createDataFrame([(4, BASE[0]), (4, BASE[1]), (2, edited(BASE[1], 1))], "doc_id long, text string")
    near = sorted((r["doc_id"], r["component_id"]) for r in near_copies.near_copies(df2, 3, 85).collect())
    assert near == [(2, 2), (4, 2), (4, 4)]
    assert sorted(r["text"] for r in near_copies.stage(spark, df2, "").collect()) == sorted(t for i, t in df2.collect() if t != BASE[1])
    gone = sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.drop_repeated_passages(df).collect())
    assert gone == [(0, 0), (0, 90), (2, 0), (4, 0), (4, 0), (4, 90)]
    for out in (lines.drop_shared_lines(df), personal_data.find_personal_data(df), rules.rule_ledger(df)):
        assert out.count() == 6


def test_stages_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for operator in (toxicity, lines, near_copies, mixing):
        docs = operator.stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.count() > 100
    packed = packing.stage(spark, docs, folder).where("n_tokens > 0")
    assert packed.count() >= docs.count()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    assert packed.join(texts, ["doc_id", "text_hash"], "left_anti").isEmpty()

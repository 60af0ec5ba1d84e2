"""Find e-mail and IP addresses, card and phone numbers in whole texts, with SQL functions only."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir

_NAME = "[A-Za-z0-9._%+-]"
#: Kind, pattern, and what a text must hold to be searched at all.  Possessive
#: quantifiers find the same matches without trying a long run again from each
#: of its characters; \G lets a match follow the last one directly.
STRICT = {
    "email": (rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
#: Wider patterns for what the strict ones leave: spelled-out addresses, bare card and phone numbers.
WIDE = {
    "email": (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]++)++", "at"),
    "card": (r"(?<![0-9A-Za-z])[0-9]{4}[ .-][0-9]{4}[ .-][0-9]{4}[ .-][0-9]{1,7}(?![0-9A-Za-z])", ""),
    "phone": (r"(?<![0-9A-Za-z+.])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z])", ""),
}
KINDS = list(STRICT)
#: Words that announce a number or an address.
_CONTEXT = r"(?i)(mail|phone|tel|call|fax|mobile|card|visa|contact|fono|iban|account)[^\n]{0,12}$"

FEATURES = ("kind", "groups", "digits", "marks", "announced", "glued", "long")

_DIGITS = "regexp_replace(s.found, '[^0-9]', '')"
_IP_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: Whether a strict match s is personal data beyond its form; for cards, whether the check digit is right.
VALID = {
    "email": "true",
    "ip": rf"s.found rlike r'^{_IP_PART}(\.{_IP_PART}){{3}}$'",
    "card": f"""length({_DIGITS}) between 13 and 19 and aggregate(
        transform(split(reverse({_DIGITS}), ''), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(int(d) > 4, 9, 0))),
        0, (total, value) -> total + value) % 10 = 0""",
    "phone": f"length({_DIGITS}) between 9 and 15",
}
_SPELLED_OUT = r"regexp_replace(regexp_replace(s.found, r'(?i) ?[\[(]at[\])] ?', '@'), r'(?i) ?[\[(]dot[\])] ?', '.')"
#: Whether a wide match s is known to be personal data by itself.  Nine digits
#: or fewer in threes may as well be a large number, and digits that go on are
#: a piece of something longer, so neither is known to be a phone number.
KNOWN = {
    "email": rf"{_SPELLED_OUT} rlike r'^{_NAME}+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$'",
    "card": VALID["card"],
    "phone": rf"""{VALID["phone"]} and not s.after rlike r'^[\x20.-]?[0-9]'
        and not s.found rlike r'^[0-9]{{2,3}}([\x20.])[0-9]{{3}}\1[0-9]{{3}}$'""",
}
#: Whether a wide match s can be personal data at all; phone numbers have no check that speaks against them.
POSSIBLE = KNOWN | {"phone": "not s.after rlike '^[.-]?[0-9]'"}

#: Matches that are counted through together; a matter of speed only.
_BLOCK = 64

#: All leftmost matches @found of a pattern that do not overlap, in blocks, each
#: with the length of the text since the match before and its surroundings,
#: which end at the neighbouring matches.  @gaps is the text split at the matches.
_HERE = f"b * {_BLOCK}, least({_BLOCK}, size(@found) - b * {_BLOCK})"
_BLOCKS = f"""
    transform(sequence(0, (size(@found) - 1) div {_BLOCK}), b -> zip_with(
        zip_with(slice(@gaps, 1 + {_HERE}), slice(@found, 1 + {_HERE}), (gap, hit) -> struct(gap, hit)),
        slice(@gaps, 2 + {_HERE}),
        (piece, next) -> struct(
            length(piece.gap) as gap, length(piece.gap) + length(piece.hit) as length, piece.hit as found,
            right(piece.gap, 30) as before, left(next, 2) as after)))"""

#: Where each block starts in the text; the last entry is the end of the last match.
_STARTS = """
    aggregate(@blocks, array(0), (starts, block) -> concat(starts, array(
        element_at(starts, -1) + aggregate(block, 0, (n, piece) -> n + piece.length))))"""

#: The matches with their places.  Lengths are added up within a block only, so
#: the work for a text with very many matches stays near their number.
_SPANS = """
    flatten(zip_with(@blocks, slice(@starts, 1, size(@blocks)), (block, at) -> transform(block, (piece, i) -> struct(
        at + aggregate(slice(block, 1, i), 0, (n, p) -> n + p.length) + piece.gap as start,
        at + aggregate(slice(block, 1, i + 1), 0, (n, p) -> n + p.length) as end,
        piece.found as found, piece.before as before, piece.after as after))))"""

#: A span with its features, small whole numbers: the form (groups and number
#: of digits, marks between them) and the context (announced by a word, glued
#: to a letter), but not the check digit that makes a card number valid.
_CANDIDATE = rf"""
    s -> struct(
        @kind as kind, s.start as start, s.end as end, @valid as valid, @known as known, @possible as possible,
        least(7, regexp_count(s.found, '[0-9]+')) as groups,
        least(20, length({_DIGITS})) as digits,
        least(7, regexp_count(s.found, '[().+-]')) as marks,
        int(s.before rlike r'{_CONTEXT}') as announced,
        int(s.before rlike r'[\p{{L}}="_]$' or s.after rlike r'^[\p{{L}}"_]') as glued,
        int(least(7, length(s.found) div 8)) as long)"""


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) with every span of the strict and the wide patterns.

    `valid` are the strict ones that pass their checks, `known` also the wide
    ones that pass theirs, and only `possible` ones may be selected.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    searches = [(kind, *find, VALID[kind], VALID[kind], "false") for kind, find in STRICT.items()]
    searches += [(kind, *find, "false", KNOWN[kind], POSSIBLE[kind]) for kind, find in WIDE.items()]
    steps: list[list[str]] = [[], [], [], [], []]
    for i, (kind, pattern, needs, valid, known, possible) in enumerate(searches):
        holds = f"contains(text, '{needs}')" if needs else "text rlike '[0-9]'"
        describe = _CANDIDATE.replace("@kind", str(KINDS.index(kind))).replace("@valid", valid)
        describe = describe.replace("@known", known).replace("@possible", possible)
        some = f"if(size(found{i}) > 0, @value, array())"
        for step, value in zip(steps, (
            f"if({holds}, regexp_extract_all(text, r'{pattern}', 0), array()) as found{i}",
            some.replace("@value", f"split(text, r'{pattern}', -1)") + f" as gaps{i}",
            some.replace("@value", _BLOCKS) + f" as blocks{i}",
            some.replace("@value", _STARTS) + f" as starts{i}",
            some.replace("@value", f"transform({_SPANS}, {describe})"),
        )):
            step.append(re.sub("@([a-z]+)", rf"\g<1>{i}", value))
    for step in steps[:-1]:
        docs = docs.selectExpr("*", *step)
    return docs.selectExpr("doc_id", f"concat({', '.join(steps[-1])}) as spans")


#: The valid matches in blocks with their reach, so that a span is compared with those near it only.
_VALID_BLOCKS = f"""
    transform(
        transform(if(size(valid) = 0, array(), sequence(0, (size(valid) - 1) div {_BLOCK})), b -> slice(valid, b * {_BLOCK} + 1, {_BLOCK})),
        block -> struct(
            array_min(transform(block, v -> v.start)) as start, array_max(transform(block, v -> v.end)) as end, block as spans))"""


def _meets_valid(how: str) -> str:
    """Whether a valid match v stands to the span s as `how` says, which must imply that they overlap."""
    return f"exists(blocks, b -> b.start < s.end and s.start < b.end and exists(b.spans, v -> {how}))"


class BoostedTrees:
    """Gradient-boosted trees of depth two over small whole-number features.

    They are fitted on counts, one row for each combination of features, so
    every candidate of all texts takes part while the number of rows is
    bounded by the number of combinations.
    """

    def __init__(self, x: np.ndarray, n: np.ndarray, hits: np.ndarray, rounds: int = 30, rate: float = 0.3):
        self.base = float(np.log((hits.sum() + 1) / (n.sum() - hits.sum() + 1)))
        self.trees = []
        score = np.full(len(n), self.base)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-score))
            slope, bend = hits - n * p, n * p * (1 - p)
            tree = self._grow(x, slope, bend, np.ones(len(n), bool), 2, rate)
            self.trees.append(tree)
            score = score + self._walk(tree, x)

    def _grow(self, x, slope, bend, here, depth, rate):
        def gain(s, b):
            return s * s / (b + 1)

        best = (1e-6, None)
        whole = gain(slope[here].sum(), bend[here].sum())
        for f in range(x.shape[1]) if depth else ():
            for cut in np.unique(x[here, f])[1:]:
                low, high = here & (x[:, f] < cut), here & (x[:, f] >= cut)
                better = gain(slope[low].sum(), bend[low].sum()) + gain(slope[high].sum(), bend[high].sum()) - whole
                best = max(best, (better, (f, int(cut))), key=lambda b: b[0])
        if best[1] is None:
            return float(rate * slope[here].sum() / (bend[here].sum() + 1))
        f, cut = best[1]
        sides = here & (x[:, f] < cut), here & (x[:, f] >= cut)
        return f, cut, *(self._grow(x, slope, bend, side, depth - 1, rate) for side in sides)

    def _walk(self, tree, x):
        if isinstance(tree, float):
            return np.full(len(x), tree)
        f, cut, low, high = tree
        return np.where(x[:, f] < cut, self._walk(low, x), self._walk(high, x))

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum(self._walk(t, x) for t in self.trees)

    def sql(self) -> str:
        """The score of a span s as a SQL expression."""
        def walk(tree) -> str:
            if isinstance(tree, float):
                return f"{tree!r}D"
            f, cut, low, high = tree
            return f"if(s.{FEATURES[f]} < {cut}, {walk(low)}, {walk(high)})"

        return " + ".join([f"{self.base!r}D", *map(walk, self.trees)])


def fit_selector(found: DataFrame, precision: float) -> tuple[BoostedTrees, list[float]] | None:
    """Trees that tell personal data from other spans by form and context, and each kind's least score.

    They learn from the spans known to be personal data by their own checks or
    because they lie in a valid match of their kind, such as a phone number
    without its country code.  A fifth of the documents is left out of the fit.  On them, a kind's limit
    is the lowest score from which at least `precision` of the candidates are
    such data; a kind without such a score adds nothing.
    """
    inside = _meets_valid("v.kind = s.kind and v.start <= s.start and s.end <= v.end")
    labelled = F.expr(f"transform(spans, s -> struct(s, s.known or {inside} as hit))")
    rows = found.select((F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("out"), F.explode(labelled).alias("c"))
    rows = rows.groupBy("out", *[F.col(f"c.s.{f}").alias(f) for f in FEATURES]).agg(
        F.count("*").alias("n"), F.count_if("c.hit").alias("hits")
    ).orderBy("out", *FEATURES).collect()
    table = np.array([tuple(map(int, r)) for r in rows], float).reshape(-1, len(FEATURES) + 3)
    out, x, n, hits = table[:, 0] == 1, table[:, 1:-2], table[:, -2], table[:, -1]
    if not (~out).any() or not hits[~out].sum():
        return None
    trees = BoostedTrees(x[~out], n[~out], hits[~out])
    score, limits = trees.score(x), []
    for kind in range(len(KINDS)):
        own = out & (x[:, 0] == kind)
        levels = [s for s in np.unique(score[own]) if hits[own & (score >= s)].sum() >= precision * n[own & (score >= s)].sum()]
        limits.append(float(min(levels, default=np.inf)))
    return trees, limits


def find_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """(doc_id, valid, spans) of every document of `docs` (doc_id, text).

    `valid` has the strict matches that pass their checks, `spans` these and
    the candidates that the boosted trees select; both are arrays of
    (kind, start, end), ordered by kind as in KINDS and start, in code points
    with the end exclusive.  A selected candidate never replaces or overlaps a
    valid match.  A null text has no spans.  Rows that share a doc_id are
    treated one by one, and other columns of `docs` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = candidates(docs).checkpoint()
    place = "s -> struct(s.kind as kind, s.start as start, s.end as end)"
    found = found.withColumn("valid", F.expr(f"array_sort(transform(filter(spans, s -> s.valid), {place}))"))
    found = found.withColumn("blocks", F.expr(_VALID_BLOCKS))
    fitted = fit_selector(found, precision)
    if fitted is None:
        return found.select("doc_id", "valid", F.col("valid").alias("spans"))
    trees, limits = fitted
    limit = " ".join(f"when {k} then {x!r}D" for k, x in enumerate(limits) if x < np.inf)
    chosen = f"{trees.sql()} >= case s.kind {limit} end" if limit else "false"
    free = f"not {_meets_valid('v.start < s.end and s.start < v.end')}"
    more = f"array_sort(transform(filter(spans, s -> s.possible and {chosen} and {free}), {place}))"
    found = found.select("doc_id", "valid", F.expr(more).alias("more"))
    # Two patterns may select the same span.
    new = "filter(more, (s, i) -> i = 0 or s != more[i - 1])"
    return found.select("doc_id", "valid", F.expr(f"if(size(more) = 0, valid, array_sort(concat(valid, {new})))").alias("spans"))


def as_text(spans: str) -> Column:
    """kind:start:end of each span in a column, comma-joined."""
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    counts = [F.expr(f"size(filter(valid, s -> s.kind = {k}))").cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(as_text("valid"), 256).alias("base_sha256"), as_text("spans").alias("spans"))

"""Plain single-process versions of the corpus operators, for comparison on small tables."""

import collections
import hashlib
import itertools
import re

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def components(nodes, links):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(name[a], name[b])
            changed |= name[a] != least or name[b] != least
            name[a] = name[b] = least
    return name


def near_copies(docs, words, percent):
    sets = {}
    for i, text in docs:
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    name = components(sets, links)
    return {i: (len(sets[i]), name[i], name[i] == i) for i in sets}


def shared_lines(docs, min_docs=5, min_length=40):
    keys = {i: [(x, lower(x.strip(" \t\n\x0b\x0c\r"))) for x in (text or "").split("\n")] for i, text in docs}
    held = collections.defaultdict(set)
    for i, lines in keys.items():
        for _, key in lines:
            held[key].add(i)
    out = {}
    for i, lines in keys.items():
        kept = [x for x, key in lines if len(key) < min_length or len(held[key]) < min_docs or max(held[key]) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def repeated_passages(docs, window=50):
    words = {i: WORD.findall(text or "") for i, text in docs}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][j : j + window]), i)
    out = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - window + 1) if first[tuple(w[j : j + window])] < i for k in range(j, j + window)}
        out[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def close_vectors(rows, threshold=0.95):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    links = [(a, b) for a, b in itertools.combinations(good, 2)
             if good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= threshold]
    name, n = components([i for i, _ in rows], links), collections.Counter(itertools.chain(*links))
    return {i: (n[i], name[i], name[i] == i) for i, _ in rows}


def measures(text):
    w = WORD.findall(text or "")
    count = collections.Counter(zip(w, w[1:], w[2:]))
    again = {k for j in range(len(w) - 2) if count[tuple(w[j : j + 3])] > 1 for k in (j, j + 1, j + 2)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))


_STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def personal_data(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            luhn = sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(list(_STRICT).index(kind), m.start(), m.end())
            for kind, pattern in _STRICT.items() for m in re.finditer(pattern, text or "") if valid(kind, m[0])]

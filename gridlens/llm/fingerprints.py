"""Fingerprints of texts by the phrases that a Lempel-Ziv parser finds in them."""

from __future__ import annotations

import base64
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .batches import slices
from .near_copies import signature
from .words import run_hashes, text_bytes

#: Bytes after which the parser starts with an empty dictionary, as compressors do, so that its memory is bounded.
DICTIONARY = 1 << 20


class PhraseParser:
    """Finds the phrases of one text after the other.

    Each phrase is the shortest run of bytes from where the last one ended
    that is not in the dictionary yet, to which it is then added.  Texts that
    compress each other well have many phrases in common.  What a text shares
    with the start of the last one is not parsed again.
    """

    def __init__(self) -> None:
        self.data, self.ends = b"", []
        self.root, self.nodes = {}, []  # the dictionary as a tree of bytes, and where each phrase was added

    def block_ends(self, data: bytes) -> list[int]:
        """The end of each phrase of a text with one dictionary."""
        n = min(len(data), len(self.data))
        differ = np.frombuffer(data, np.uint8, n) != np.frombuffer(self.data, np.uint8, n)
        keep = bisect_right(self.ends, int(differ.argmax()) if differ.any() else n)
        if keep:
            for node, end in zip(self.nodes[keep:], self.ends[keep:]):
                del node[self.data[end - 1]]
        else:
            self.root = {}
        del self.nodes[keep:], self.ends[keep:]
        self.data, ends, nodes = data, self.ends, self.nodes
        node = root = self.root
        start = ends[-1] if ends else 0
        for place, byte in enumerate(data[start:], start + 1):
            if byte in node:
                node = node[byte]
            else:
                node[byte] = {}
                nodes.append(node)
                ends.append(place)
                node = root
        return ends if node is root else [*ends, len(data)]  # the text may end inside a known phrase

    def phrases(self, text: str | None) -> np.ndarray:
        """A hash of each phrase of a text, in order."""
        data = text_bytes(text)
        blocks = range(0, len(data), DICTIONARY)
        ends = [np.array(self.block_ends(data[low : low + DICTIONARY].tobytes()), np.int64) + low for low in blocks]
        bounds = np.concatenate([np.zeros(1, np.int64), *ends])
        return run_hashes(data, bounds[:-1], bounds[1:])

    def fingerprint(self, text: str | None) -> bytes:
        """The minimum-hash signature of a text's phrases, two bytes a place; an empty text has an empty one."""
        found = self.phrases(text)
        return signature(found).astype("<u2").tobytes() if len(found) else b""


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal places of two fingerprints, which estimates the share of phrases that the texts have in common.

    Two empty texts are alike, an empty one and another are not.
    """
    if not a or not b:
        return float(a == b)
    return float((np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")).mean())


def fingerprint_texts(rows: DataFrame, text: str, *others: str) -> DataFrame:
    """`rows` with fingerprints in place of their texts.

    Each of the named columns turns into <name>_fingerprint, as base64, and
    near_<name> tells for each of `others` how like `text` it is, from 0 to 1.
    Whole texts count, a null text is an empty one, equal texts have equal
    fingerprints.  Other columns stay, unless they have the name of an added one.
    """
    names = [text, *others]
    added = {**{f"{c}_fingerprint": "string" for c in names}, **{f"near_{c}": "double" for c in others}}
    kept = [c for c in rows.columns if c not in names and c not in added]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, known = PhraseParser(), {}
        for batch in slices(batches):
            out = []
            for row in zip(*(batch.column(c) for c in names)):
                texts = [x.as_py() or "" for x in row]
                known = {x: known[x] if x in known else parser.fingerprint(x) for x in texts}  # rows often share a text with the last
                marks = [known[x] for x in texts]
                out.append((*(base64.b64encode(m).decode() for m in marks), *(likeness(marks[0], m) for m in marks[1:])))
            columns = [pa.array(c, pa.string() if kind == "string" else pa.float64()) for c, kind in zip(zip(*out), added.values())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *added])

    schema = StructType([rows.schema[c] for c in kept])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return rows.select(*kept, *[F.col(c) for c in names]).mapInArrow(mark, schema)

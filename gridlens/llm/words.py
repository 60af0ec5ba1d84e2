"""Words of a text and their hashes, computed over whole byte arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  These helpers run inside Spark tasks on one
text at a time; the work is a fixed number of numpy passes over its bytes.
"""

from __future__ import annotations

import numpy as np

#: The same words as a regular expression, for SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Bytes or words that are hashed at once, so that memory stays small beside a very long text.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP, _STEP_BACK = pow(_BASE, BLOCK, 1 << 64), pow(_BASE_INVERSE, BLOCK, 1 << 64)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64, kept for the next call; n is little more than BLOCK at most."""
    known = _powers[base]
    if len(known) < n:
        known = np.full(max(n, 2 * len(known)), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in the bytes of a text."""
    edge = np.ones(len(data) + 1, bool)
    inside = ~_IS_SPACE[data]
    if len(data):
        edge[0], edge[-1] = inside[0], inside[-1]
        np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edges = np.flatnonzero(edge) if len(data) else np.zeros(0, np.int64)
    return edges[::2], edges[1::2]


def joined_words(data: np.ndarray) -> bytes:
    """The words in the bytes of a text, joined by one space."""
    space = _IS_SPACE[data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    return np.where(space, np.uint8(32), data)[keep].tobytes().strip(b" ")


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word, in order; equal words have equal hashes."""
    data = text_bytes(text)
    return run_hashes(data, *word_bounds(data), lower)


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each of the runs of bytes, ascending and not overlapping, that start and end at the given places."""
    if len(data) <= BLOCK:
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[data] if lower else data] * powers(_BASE, len(data)), out=total[1:])
        return mix((total[end] - total[start]) * powers(_BASE_INVERSE, len(data) + 1)[start])
    # The same running sums block by block, kept at the runs' starts and ends only.
    first, last = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
    back = np.zeros(len(start), np.uint64)
    sofar, scale, inverse = 0, 1, 1
    for low in range(0, len(data), BLOCK):
        part = data[low : low + BLOCK]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[part] if lower else part] * powers(_BASE, len(part)), out=total[1:])
        total = total * np.uint64(scale) + np.uint64(sofar)
        own = slice(*np.searchsorted(start, [low, low + len(part)]))
        first[own] = total[start[own] - low]
        back[own] = powers(_BASE_INVERSE, len(part))[start[own] - low] * np.uint64(inverse)
        own = slice(*np.searchsorted(end, [low + 1, low + len(part) + 1]))
        last[own] = total[end[own] - low]
        sofar, scale, inverse = int(total[-1]), scale * _STEP % (1 << 64), inverse * _STEP_BACK % (1 << 64)
    return mix((last - first) * back)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` consecutive words, by its start."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for low in range(0, n, BLOCK):
        part = words[low : low + BLOCK + size - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers(_BASE, len(part)), out=total[1:])
        m = len(part) - size + 1
        out[low : low + m] = mix((total[size:] - total[:m]) * powers(_BASE_INVERSE, m))
    return out


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of `size` lower-cased words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text, lower=True)
    return np.unique(window_hashes(words, min(size, len(words)) or 1))

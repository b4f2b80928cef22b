"""Word and shingle hashes of Arrow text columns, computed with numpy inside tasks.

A word is a run of bytes other than the six ASCII white-space characters; A-Z
count as a-z. Every word gets a 64-bit hash from one running sum over the bytes
of a whole slice of documents, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_DOWN = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers so that close inputs get unrelated outputs."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=_U)
    codes[ord("A"):ord("Z") + 1] += _U(32)
    return mix(codes * _U(_BASE) + _U(1))


_BYTE = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power(base: int, name: str, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2**64."""
    known = _powers.get(name)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=_U)
        steps[0] = 1
        known = _powers[name] = np.multiply.accumulate(steps)
    return known[:n]


@dataclass
class Words:
    """The words of some documents, in order: hashes, byte ranges and the document of each."""

    data: np.ndarray      # all bytes
    hashes: np.ndarray    # one uint64 for each word
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray     # for each document, the index of its first word; one more entry at the end
    sums: np.ndarray      # running sums from which any byte range can be hashed

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hash_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges; the range of a whole word gives the word's own hash."""
        return mix((self.sums[end] - self.sums[start]) * _power(_DOWN, "down", len(self.sums))[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its document bounds; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, to bound a task's memory."""
    lengths = np.diff(text_bytes(batch.column(text))[1]) if len(batch) else np.zeros(0)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    n = len(data)
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = bounds[1:-1]
    edge = edge[(edge > 0) & (edge < n)]
    begins[edge] = inside[edge]          # a word never spans two documents
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, dtype=_U)
    np.cumsum(_BYTE[data] * _power(_BASE, "up", n), out=total[1:])
    words = Words(data, total, start, end, np.searchsorted(start, bounds), total)
    words.hashes = words.hash_of(start, end)
    return words


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that these words have in a text."""
    return split_words(pa.array([" ".join(words)])).hashes


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of n neighbouring entries (across documents too)."""
    m = max(0, len(hashes) - n + 1)
    out = np.full(m, n, dtype=_U)
    for k in range(n):
        out = out * _U(0xD6E8FEB86659FD93) + hashes[k:k + m]
    return mix(out)


def shingles(words: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each document, and the documents' bounds.

    A document with fewer than n words has its whole word sequence as one
    shingle; one without words has none.
    """
    counts = words.counts
    runs, doc = chain(words.hashes, n), words.doc
    keep = doc[:len(runs)] == doc[n - 1:] if len(runs) else np.zeros(0, dtype=bool)
    found, owner = runs[keep], doc[:len(runs)][keep]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.concatenate([chain(words.hashes[words.first[d]:words.first[d + 1]], int(counts[d])) for d in short])
        found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of bigint arrays from hashes and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))

"""A draw of documents that resemble a target table, by hashed counts of word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.words import slices
from zoneflow.operators.ranking import with_global_position
from zoneflow.session import stored

#: Words of the dictionary, and bytes of its longest word. Other words are hashed one by one, with the same result.
DICTIONARY, LONGEST = 50_000, 64

#: Bytes of a text as the scan sees them: a-z for A-Z, and a space for every other ASCII sign that is no digit.
_SEEN = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 or chr(b).isdigit() else 32 for b in range(256))
_automata: dict[int, ahocorasick.Automaton] = {}


def frequent_words(docs: DataFrame, n: int = DICTIONARY) -> list[bytes]:
    """Up to ``n`` words of all texts, as the scan sees them: those over the lowest frequency that so many have.

    The frequency comes from a short table of logarithmic steps, so the driver gets the chosen words and no others.
    """
    step = F.floor(8 * F.log2("n"))
    found = stored(docs.select(F.explode(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).alias("word"))
                   .where(F.octet_length("word").between(1, LONGEST)).groupBy("word").agg(F.count("*").alias("n"))
                   .where("n > 1").withColumn("step", step), "word-counts")
    left, lowest = n, None
    for row in found.groupBy("step").agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        left -= row.words
        if left < 0:
            break
        lowest = row.step
    return sorted({r.word.encode().translate(_SEEN) for r in found.where(F.col("step") >= lowest).select("word").collect()})


def automaton(words: list[bytes]) -> ahocorasick.Automaton:
    """An Aho-Corasick automaton that finds these words between spaces; each carries its length and its CRC."""
    key = hash(tuple(words))
    if key not in _automata:
        found = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        found.add_word("\n", 0)  # no text holds it here; an automaton needs an entry
        for word in words:
            found.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
        found.make_automaton()
        _automata.clear()
        _automata[key] = found
    return _automata[key]


def _shifts() -> np.ndarray:
    """For each power of two of zero bytes, what each bit of a CRC becomes when they follow."""
    one = np.array([(b >> 1) ^ (0xEDB88320 if b & 1 else 0) for b in (1 << k for k in range(32))], dtype=np.uint32)
    rows = []
    for _ in range(3 + 32):
        rows.append(one)
        one = _apply(one, one)
    return np.array(rows[3:])


def _apply(matrix: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = np.zeros_like(crc)
    for k in range(32):
        out ^= matrix[k] * (crc >> np.uint32(k) & np.uint32(1))
    return out


_SHIFTS = _shifts()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC of two strings end to end, from theirs and the length of the right one."""
    for k in range(int(length.max(initial=0)).bit_length()):
        left = np.where(length >> k & 1, _apply(_SHIFTS[k], left), left)
    return left ^ right


def word_payloads(texts: pa.Array, words: ahocorasick.Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document, CRC and length of every word, in order."""
    parts = [(t or "").encode().translate(_SEEN) for t in texts.to_pylist()]
    data = b"".join([b" ", *(x for p in parts for x in (p, b" "))])
    bounds = np.cumsum([1, *(len(p) + 1 for p in parts)])
    inside = np.frombuffer(data, np.uint8) != 32
    start, end = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    crc = np.full(len(start), -1, dtype=np.int64)
    found = np.fromiter(chain.from_iterable(words.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
    crc[np.searchsorted(end, found[:, 0])] = found[:, 1] & 0xFFFFFFFF
    for i in np.flatnonzero(crc < 0).tolist():
        crc[i] = zlib.crc32(data[start[i]:end[i]])
    return np.searchsorted(bounds, start, side="right") - 1, crc.astype(np.uint32), end - start


def features(texts: pa.Array, words: ahocorasick.Automaton, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The document and the CRC of every run of 1 to ``longest`` words, joined by single spaces."""
    doc, crc, length = word_payloads(texts, words)
    run = crc
    space = np.full(1, zlib.crc32(b" "), dtype=np.uint32)
    for n in range(longest):
        if n:
            run = joined_crc(run[:-1], space, np.ones(1, np.int64))
            run = joined_crc(run, crc[n:], length[n:])
        same = doc[:len(run)] == doc[n:]
        yield doc[:len(run)][same], run[same]


def bucket_counts(docs: DataFrame, words: list[bytes], buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                for _, crc in features(part.column("text"), automaton(words), longest):
                    total += np.bincount(crc % buckets, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    rows = docs.select("text").mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # at most one for each bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down. Each counts once more than seen."""
    t, s, n = int(target.sum()) + len(target), int(source.sum()) + len(source), len(target)
    return np.array([math.floor(1000 * math.log((int(target[b]) + 1) * s / ((int(source[b]) + 1) * t))) for b in range(n)])


def draw_like(docs: DataFrame, target: DataFrame, percent: int, buckets: int = 10_000, longest: int = 1,
              min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, as if from the distribution of ``target``.

    Both tables need ``text``, and ``docs`` a ``doc_id``; other columns are ignored. A word is a run of letters, digits
    and non-ASCII characters, in lower case for A-Z. Features are the runs of up to ``longest`` words; the CRC of a run
    comes from those of its words. A document's weight is the mean gain of its features' buckets, rounded down.
    Weight and Gumbel noise, which depends on seed and id alone, give its score, and the highest scores are drawn.

    Returns a row for each row: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, the place in the draw, null for
    those not drawn. Equal scores are ordered by id. A null or empty text has no features and weight 0. A row without an id
    takes the noise of an empty one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    words = frequent_words(docs)
    gains = bucket_gains(bucket_counts(target, words, buckets, longest), bucket_counts(docs, words, buckets, longest))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                n, total, n_words = (np.zeros(len(part), dtype=np.int64) for _ in range(3))
                for k, (doc, crc) in enumerate(features(part.column("text"), automaton(words), longest)):
                    found = np.bincount(doc, minlength=len(part))
                    n_words = found if k == 0 else n_words
                    n += found
                    np.add.at(total, doc, gains[crc % buckets])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(n_words), pa.array(total // np.maximum(n, 1))],
                                                 names=["doc_id", "n_features", "n_words", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(docs.mapInArrow(weighed, f"doc_id {kind}, n_features bigint, n_words bigint, weight bigint")
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "bucket-scores")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    placed = with_global_position(scored, [enough.desc(), F.desc("score"), F.col("doc_id"), F.col("weight"), F.col("n_features")])
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))

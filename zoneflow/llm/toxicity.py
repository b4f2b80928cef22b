"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.samples import labelled_sample
from zoneflow.llm.words import slices, split_words
from zoneflow.session import stored

TERM_BITS = 20
#: A term is a whole word or the first bytes of a longer one, so that new word forms are known by their stem.
STEM_BYTES = (4, 5, 6)
MAX_TERMS = 4096
#: Least log-likelihood gain of a term, so that chance finds of a small sample stay out.
MIN_GAIN = 8.0
#: So many of the other terms, the most frequent, are tried in pairs with each other and with as many as PARTNERS chosen ones.
FREQUENT, PARTNERS = 1536, 512
#: Least log-likelihood gain of a pair. It is higher, as there are millions of pairs.
MIN_PAIR_GAIN = 24.0
SAMPLE = 20_000

_U = np.uint64
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, term) pairs, sorted. With ``known``, an index for each term, unknown terms (-1) are left out."""
    words = split_words(texts)
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):  # outer punctuation
        start += ~_LETTER[words.data[start]] & (end - start > 1)
        end -= ~_LETTER[words.data[end - 1]] & (end - start > 1)
    doc, found = words.doc, []
    for size in (None, *STEM_BYTES):
        use = slice(None) if size is None else end - start > size
        stop = end if size is None else (start + size)[use]
        term = ((words.hash_of(start[use], stop) + _U(size or 0)) >> _U(64 - TERM_BITS)).astype(np.int64)
        owner = doc[use]
        if known is not None:
            term = known[term]
            owner, term = owner[term >= 0], term[term >= 0]
        found.append(owner << TERM_BITS | term)
    pairs = np.unique(np.concatenate(found))
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            doc, term = _terms(part.column("text"))
            bounds = np.searchsorted(doc, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(term.astype(np.int32)))],
                names=["label", "terms"])


@dataclass
class FactorizationMachine:
    """Log-odds from single terms and from products of their factors, which weigh every pair of terms."""

    known: np.ndarray    # index of each hashed term, or -1
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, doc: np.ndarray, term: np.ndarray, n_docs: int) -> np.ndarray:
        total = np.bincount(doc, self.weights[term], n_docs) + self.bias
        for f in self.factors.T:
            v = f[term]
            total += 0.5 * (np.bincount(doc, v, n_docs) ** 2 - np.bincount(doc, v * v, n_docs))
        return total


def _fit(labels: np.ndarray, doc: np.ndarray, term: np.ndarray, known: np.ndarray, n_terms: int,
         factors: int = 4, epochs: int = 30, batch: int = 256, rate: float = 0.1, decay: float = 1e-4) -> FactorizationMachine:
    """Fit by AdaGrad on mini-batches; ``doc`` is sorted."""
    random = np.random.default_rng(7)
    fm = FactorizationMachine(known, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
                              np.zeros(n_terms), random.normal(0, 0.05, (n_terms, factors)))
    seen_w, seen_v, seen_b = np.full(n_terms, 1e-6), np.full((n_terms, factors), 1e-6), 1e-6
    first = np.searchsorted(doc, np.arange(len(labels) + 1))
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            sizes = first[rows + 1] - first[rows]
            row = np.repeat(np.arange(len(rows)), sizes)
            t = term[np.repeat(first[rows] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(len(row))]
            error = 1 / (1 + np.exp(-np.clip(fm.log_odds(row, t, len(rows)), -30, 30))) - labels[rows]
            g = np.bincount(t, error[row], n_terms) + decay * fm.weights
            seen_w += g * g
            v = fm.factors[t]
            sums = np.stack([np.bincount(row, v[:, f], len(rows)) for f in range(factors)], 1)
            pull = error[row, None] * (sums[row] - v)
            gv = np.stack([np.bincount(t, pull[:, f], n_terms) for f in range(factors)], 1) + decay * fm.factors
            seen_v += gv * gv
            seen_b += error.sum() ** 2
            fm.weights -= rate * g / np.sqrt(seen_w)
            fm.factors -= rate * gv / np.sqrt(seen_v)
            fm.bias -= rate * error.sum() / np.sqrt(seen_b)
    return fm


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on at most about ``sample`` documents that have a ``toxic`` label.

    Spark counts the sample's terms by label. The model knows the MAX_TERMS terms that tell most about the
    label, and those of the FREQUENT most frequent others that tell something beside another term. Only the
    sample reduced to these comes to the driver. Without any labels the model
    gives every text the same score.
    """
    lists = stored(labelled_sample(docs, labels, "toxic", sample).select("label", "text")
                   .mapInArrow(_term_lists, "label int, terms array<int>"), "terms")
    n, positive = lists.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = (lists.select("label", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).where("all >= 5"))
    base = (positive + 0.5) / (n + 1)
    odds = (F.col("toxic") + base) / (F.col("all") + 1)
    gain = F.col("all") * (odds * F.log(odds / base) + (1 - odds) * F.log((1 - odds) / (1 - base)))
    chosen = [r.term for r in counts.where(gain >= MIN_GAIN).orderBy(gain.desc(), "term").limit(MAX_TERMS).select("term").collect()]
    others = [r.term for r in counts.where(gain < MIN_GAIN).orderBy(F.desc("all"), "term").limit(FREQUENT).select("term").collect()]
    chosen += _telling_in_pairs(lists, others, chosen[:PARTNERS])
    known = np.full(1 << TERM_BITS, -1, dtype=np.int64)
    known[np.array(chosen, dtype=np.int64)] = np.arange(len(chosen))
    few = _reduced(lists, chosen).toPandas()
    sizes = few["terms"].map(len).to_numpy(dtype=np.int64) if len(few) else np.zeros(0, np.int64)
    term = known[np.concatenate([*few["terms"], np.zeros(0, np.int64)]).astype(np.int64)]
    return _fit(few["label"].to_numpy(dtype=float), np.repeat(np.arange(len(few)), sizes), term, known, max(1, len(chosen)))


def _telling_in_pairs(lists: DataFrame, terms: list[int], partners: list[int]) -> list[int]:
    """The terms beside which another one of ``terms`` or ``partners`` says something else about the label than alone.

    Each document of the sample comes to the driver as one bit a term.
    """
    pool = np.array(terms + partners, dtype=np.int64)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << TERM_BITS, -1)
        place[pool] = np.arange(len(pool))
        for batch in batches:
            found = batch.column("terms")
            at, row = place[found.flatten().to_numpy()], np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy())
            bits = np.zeros((len(batch), len(pool)), dtype=bool)
            bits[row[at >= 0], at[at >= 0]] = True
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([x.tobytes() for x in np.packbits(bits, 1)], pa.binary())],
                                             names=["label", "bits"])

    docs = lists.mapInArrow(marked, "label int, bits binary").toPandas()
    if not len(terms) or not len(docs):
        return []
    label = docs["label"].to_numpy() > 0
    count, toxic = np.zeros((2, len(pool)))
    both, bad = np.zeros((2, len(terms), len(pool)), dtype=np.float32)
    for at in range(0, len(docs), 2048):  # a few documents at a time, to keep the memory small
        has = np.unpackbits(np.frombuffer(b"".join(docs["bits"][at:at + 2048]), np.uint8).reshape(-1, (len(pool) + 7) // 8), 1, len(pool))
        for rows, alone, pairs in ((has, count, both), (has[label[at:at + 2048]], toxic, bad)):
            rows = rows.astype(np.float32)
            alone += rows.sum(0)
            pairs += rows[:, :len(terms)].T @ rows
    base = (label.sum() + 0.5) / (len(docs) + 1)
    alone = ((toxic + base) / (count + 1)).astype(np.float32)
    odds = np.log(alone / (1 - alone))
    expected = np.clip(1 / (1 + np.exp(np.log(base / (1 - base)) - odds[:len(terms), None] - odds)), 1e-6, 1 - 1e-6)
    seen = (bad + expected) / (both + 1)
    gain = both * (seen * np.log(seen / expected) + (1 - seen) * np.log((1 - seen) / (1 - expected)))
    np.fill_diagonal(gain, 0)
    return [t for t, g in zip(terms, gain.max(1)) if g >= MIN_PAIR_GAIN]


def _reduced(lists: DataFrame, chosen: list[int]) -> DataFrame:
    """Reduce each list to the chosen terms."""
    return lists.select("label", F.array_intersect("terms", F.lit(chosen).cast("array<int>")).alias("terms"))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Probability that each text is toxic, from 0 to 1, as ``doc_id`` and ``score``.

    Only the text counts. A null or empty text gets the score of a text without known terms.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                odds = model.log_odds(*_terms(part.column("text"), model.known), len(part))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))],
                                                 names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def remove_toxic(docs: DataFrame, model: FactorizationMachine, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``limit``, with all their columns.

    The texts are scored where they are read, so documents aren't shuffled.
    """
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                odds = model.log_odds(*_terms(part.column("text"), model.known), len(part))
                yield part.filter(pa.array(odds < np.log(limit / (1 - limit))))

    return docs.mapInArrow(kept, docs.schema)

"""Log-likelihood of whole documents under a recurrent language model with word classes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.recurrent import Gru, neighbour_cells, train, word_classes
from zoneflow.llm.words import Words, slices, split_words
from zoneflow.session import stored

#: The most frequent words, which every task knows; the others are looked up by a join.
FREQUENT = 1 << 15
#: Classes of frequent words, and of the others by their last letters.
CLASSES, ENDINGS = 96, 32
#: Words are classed by how often each of so many frequent ones stands before and after them.
NEIGHBOURS = 256
#: Documents that the network sees first, on the driver, so that all tasks train it on from one state.
FIRST = 3_000
_U = np.uint64
_MERGE = 1 << 20


def _endings(words: Words) -> np.ndarray:
    """A number from 0 to ENDINGS - 1 for the last two bytes of each word."""
    return (words.hash_of(np.maximum(words.end - 2, words.start), words.end) >> _U(59)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts; those of several slices are added up before they leave the task."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merged() -> pa.RecordBatch:
        word, ending, n = (np.concatenate(x) for x in zip(*held))
        found, first, group = np.unique(word, return_index=True, return_inverse=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ending[first].astype(np.int32)),
                                           pa.array(np.bincount(group, n).astype(np.int64))], names=["word", "ending", "n"])

    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            held.append((found, _endings(words)[first], n))
            if sum(len(x[0]) for x in held) > _MERGE:
                yield merged()
    if held:
        yield merged()


@dataclass
class LanguageModel:
    """The probability of a word is that of its class after the text so far, times its share of the class."""

    counts: DataFrame        # word, ending, n: over all training documents
    tokens: int              # all training tokens, with one end for each document
    kinds: int               # different ones
    ends: int
    words: np.ndarray        # hashes of the frequent words, sorted
    word_counts: np.ndarray
    word_class: np.ndarray
    word_share: np.ndarray   # log10 of the share of the class
    ending_share: np.ndarray # log10 of the share of a word that was never seen
    network: Gru | None


def _places(words: Words, known: np.ndarray) -> np.ndarray:
    """The index of each word among the known ones, or -1."""
    if not len(known):
        return np.full(len(words.hashes), -1)
    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    return np.where(known[at] == words.hashes, at, -1)


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end`` to each document's values."""
    return np.insert(values, first[1:], end), first + np.arange(len(first))


def _trained_on_all(docs: DataFrame, network: Gru, classes_of: Callable[[pa.Array], np.ndarray]) -> Gru:
    """Go on training in every task, on the texts that it reads, and average the results by their words.

    A task holds the classes of a few million words at a time and returns one set of parameters, so neither a task nor the driver needs more for
    a larger corpus.
    """
    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, words = network, [], 0

        def more() -> None:
            nonlocal own, words
            stream = np.concatenate(held)
            own, words = train(stream, len(network.bias), epochs=1, rate=0.002, start=own), words + len(stream)
            held.clear()

        for batch in batches:
            for part in slices(batch):
                held.append(classes_of(part.column("text")))
                if sum(map(len, held)) > 1 << 22:
                    more()
        if held:
            more()
            flat = np.concatenate([p.ravel() for p in own.parts]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * words), pa.array(np.full(len(flat), words))],
                                             names=["place", "value", "words"])

    found = (docs.select("text").mapInArrow(trained, "place bigint, value double, words bigint").groupBy("place")
             .agg((F.sum("value") / F.sum("words")).alias("value")).orderBy("place").toPandas())
    return network.with_parameters(found["value"].to_numpy()) if len(found) else network


def _neighbour_counts(docs: DataFrame, numbers: Callable[[pa.Array], np.ndarray], n_words: int) -> np.ndarray:
    """How often each frequent word stands beside the most frequent ones, in all texts.

    However large the corpus, the table has FREQUENT * 2 * NEIGHBOURS cells at most. Tasks send those that aren't zero.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            cells, group = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
            return cells, np.bincount(group, np.concatenate([n for _, n in held])).astype(np.int64)

        for batch in batches:
            for part in slices(batch):
                held.append(np.unique(neighbour_cells(numbers(part.column("text")), n_words, NEIGHBOURS), return_counts=True))
                if sum(len(c) for c, _ in held) > 2 * _MERGE + 2 * len(held[0][0]):
                    held[:] = [merged()]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], names=["cell", "n"])

    found = (docs.select("text").mapInArrow(counted, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
             .select(F.col("cell").cast("int"), F.col("n").cast("float")).toArrow())
    table = np.zeros(n_words * 2 * NEIGHBOURS, np.float32)
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(n_words, 2 * NEIGHBOURS)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the words of all ``docs`` and their neighbours, and train the network on all of them.

    The counts stay in a table that grows with the corpus. The driver gets the FREQUENT most frequent
    words, totals by ending, the neighbours of frequent words, from which it makes classes, and about FIRST documents as
    numbers. These only give the network a common start; every document then trains it where it is read.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    counts = stored(texts.select("text").mapInArrow(_counted, "word bigint, ending int, n bigint")
                    .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    ends = docs.count()
    top = counts.orderBy(F.col("n").desc(), "word").limit(FREQUENT).select("word", "n", "ending").collect()
    hashes = np.array([r.word for r in top], dtype=np.int64).view(_U)
    n = np.array([r.n for r in top], dtype=np.float64)
    sums = {r.ending: (r.n, r.kinds) for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    left = np.array([sums.get(e, (0, 0)) for e in range(ENDINGS)], dtype=np.float64)
    ending = np.array([r.ending for r in top], dtype=np.int64)
    rare = left - np.stack([np.bincount(ending, n, ENDINGS), np.bincount(ending, minlength=ENDINGS)], 1)
    order = np.argsort(hashes)

    share = min(1.0, FIRST / max(1, ends))
    drawn = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("network")), F.lit(1 << 30)) < int(share * (1 << 30)))
    sorted_words, rank = hashes[order], order
    end = len(top) + ENDINGS

    def numbers(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(text)
        at = _places(words, sorted_words)
        return _with_ends(np.where(at >= 0, rank[at] if len(rank) else 0, len(rank) + _endings(words)), words.first, end)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first = numbers(part.column("text"))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))],
                                                 names=["words"])

    rows = drawn.select("text").mapInArrow(numbered, "words array<int>").toPandas()["words"]
    stream = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
    group = word_classes(_neighbour_counts(texts, lambda text: numbers(text)[0], len(top)), CLASSES)
    class_of = np.concatenate([group, CLASSES + np.arange(ENDINGS + 1)])
    network = train(class_of[stream], CLASSES + ENDINGS + 1) if ends else None
    if network:
        network = _trained_on_all(texts, network, lambda text: class_of[numbers(text)[0]])
    return LanguageModel(counts, int(left[:, 0].sum()) + ends, int(left[:, 1].sum()) + (ends > 0), ends, sorted_words, n[order], group[order],
                         np.log10(n / np.maximum(np.bincount(group, n, CLASSES), 1)[group])[order], -np.log10(rare.sum(1) + 1), network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of each whole text under the model and under its word counts alone.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` and ``score``. A null text is an empty one: its end alone. Without training documents the
    network is left out, and both scores are those of the counts.

    The network runs where the texts are read and keeps its state over a whole document. Words that
    aren't among the frequent ones are looked up in the table of counts by a join.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    model_counts, n_tokens, spread = model.counts, model.tokens, float(np.log10(model.tokens + model.kinds + 1))
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.words, model.word_counts, model.word_class, model.word_share, model.ending_share, model.network, model.ends))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, group, word_share, ending_share, network, ends = shared.value
        row = TaskContext.get().partitionId() << 40
        log_counts = np.log10(counts + 1)
        for batch in batches:
            classes, sizes, parts = [], [], []
            for part in slices(batch):
                words = split_words(part.column("text"))
                at, ending, doc, n = _places(words, known), _endings(words), words.doc, len(part)
                rare = at < 0
                classes.append(_with_ends(np.where(rare, CLASSES + ending, group[at] if len(group) else 0), words.first, CLASSES + ENDINGS)[0].astype(np.int16))
                sizes.append(words.counts + 1)
                base = np.bincount(doc[~rare], log_counts[at[~rare]], n) + np.log10(ends + 1)
                inside = np.bincount(doc[~rare], word_share[at[~rare]], n) + np.bincount(doc[rare], ending_share[ending[rare]], n)
                bounds = np.concatenate([[0], np.cumsum(np.bincount(doc[rare], minlength=n))])
                parts.append((part.column("doc_id"), words.counts + 1, np.bincount(doc[~rare], minlength=n) + (ends > 0), base, inside,
                              pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words.hashes[rare].view(np.int64)))))
            first = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))]).astype(np.int64)
            found = (network.log_likelihood(np.concatenate(classes), first) / np.log(10)) if network and classes else np.zeros(len(first) - 1)
            done = 0
            for doc_id, tokens, seen, base, inside, others in parts:
                n = len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), doc_id, pa.array(tokens.astype(np.int64)), pa.array(seen.astype(np.int64)), pa.array(base),
                     pa.array(found[done:done + n] + inside if network else base - tokens * spread), others],
                    names=["row", "doc_id", "n_tokens", "seen", "base", "inside", "others"])
                row, done = row + n, done + n

    parts = stored(docs.select("doc_id", "text").mapInArrow(
        scored, f"row bigint, doc_id {kind}, n_tokens bigint, seen bigint, base double, inside double, others array<bigint>"), "scored-parts")
    others = (parts.select("row", F.explode("others").alias("word")).join(model_counts.select("word", "n"), "word")
              .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return (parts.drop("others").join(others, "row", "left")
            .select("doc_id", "n_tokens", (F.col("seen") + F.coalesce("found", F.lit(0))).alias("n_known"),
                    F.lit(n_tokens).cast("bigint").alias("train_tokens"),
                    (F.col("base") + more - F.col("n_tokens") * spread).alias("base_score"), (F.col("inside") + more).alias("score")))

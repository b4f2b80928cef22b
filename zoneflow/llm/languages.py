"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.words import slices, text_bytes

#: About as many documents of each language are read for its statistics.
SAMPLE = 500
#: A byte is predicted from up to as many bytes before it.
DEPTH = 4
#: A language's tree keeps its most frequent strings of 1 to DEPTH + 1 bytes, which take 12 bytes each.
TREE_SIZE = 1 << 16
UNKNOWN = "und"

_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _strings(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte with the DEPTH before it as one number, the byte itself on top and the farthest one lowest.

    A text begins as if after spaces. Without its lowest bytes, the number stands for a shorter context.
    """
    symbols = _LOWER[data]
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    out = symbols.copy()
    for k in range(1, DEPTH + 1):
        out = out << 8 | np.where(place >= k, np.roll(symbols, k), 0x20)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number is in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ContextTree:
    """Code lengths of bytes after the contexts that a language was seen to have.

    A context that saw t bytes, u of them different, gives one that it saw n times (n + u * p) / (t + u), where p is
    the probability after the context without its farthest byte, and any other byte u * p / (t + u).
    Below the empty context, all 256 bytes are equally likely. So the probabilities after any context add up to 1.
    """

    #: For contexts of 0, 1, 2... bytes: sorted strings with their bits, sorted contexts with the bits of leaving them.
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def add_level(self, strings: np.ndarray, counts: np.ndarray) -> None:
        """Learn contexts one byte longer than so far, from distinct strings and how often they occur."""
        k = len(self.levels)
        order = np.argsort(strings)
        strings, counts = strings[order], counts[order]
        contexts, owner, kinds = np.unique(strings & (1 << 8 * k) - 1, return_inverse=True, return_counts=True)
        total = np.bincount(owner, counts, len(contexts)) + kinds
        shorter = np.exp2(-self.bits(strings << 8 * (DEPTH - k)))
        bits = np.log2(total[owner] / (counts + kinds[owner] * shorter))
        self.levels.append((strings, bits.astype(np.float32), contexts, np.log2(total / kinds).astype(np.float32)))

    def bits(self, strings: np.ndarray) -> np.ndarray:
        """Bits that the top byte of each string needs after the others."""
        out = np.full(len(strings), 8.0)
        for k, (seen, bits, contexts, leave) in enumerate(self.levels):
            string = strings >> 8 * (DEPTH - k)
            at, known = _find(contexts, string & (1 << 8 * k) - 1)
            out[known] += leave[at[known]]
            at, known = _find(seen, string)
            out[known] = bits[at[known]]
        return out


@dataclass
class LanguageTrees:
    """One context tree for each language."""

    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language's tree needs for each text (documents x languages)."""
        data, bounds = text_bytes(texts)
        coded = pa.array(_strings(data, bounds)).dictionary_encode()  # texts repeat most of their strings
        strings, place = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        out = np.zeros((len(texts), len(self.trees)))
        for k, tree in enumerate(self.trees):
            total = np.concatenate([[0.0], np.cumsum(tree.bits(strings)[place])])
            out[:, k] = total[bounds[1:]] - total[bounds[:-1]]
        return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            langs = part.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                strings = _strings(*text_bytes(part.filter(pa.array([x == lang for x in langs])).column("text")))
                for k in range(DEPTH + 1):
                    found, counts = np.unique(strings >> 8 * (DEPTH - k), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(np.full(len(found), k, np.int32)), pa.array(found), pa.array(counts)],
                        names=["lang", "level", "string", "n"])


def fit_languages(docs: DataFrame, sample: int = SAMPLE, tree_size: int = TREE_SIZE) -> LanguageTrees:
    """Learn a context tree of each ``lang`` from about ``sample`` of its documents, drawn by the hash of their id.

    Rows with a null ``lang`` or text are left out. Only the ``tree_size`` most frequent strings of each language
    come to the driver. A string is never more frequent than a part of it, so no context lacks its shorter ones.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = docs.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("_share"))
    drawn = (docs.select("doc_id", "lang", "text").join(F.broadcast(share), "lang")
             .where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) < F.col("_share") * (1 << 30)))
    often = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "level", "string"))
    found = (drawn.select("lang", "text").mapInArrow(_counted, "lang string, level int, string bigint, n bigint")
             .groupBy("lang", "level", "string").agg(F.sum("n").alias("n"))
             .withColumn("place", often).where(F.col("place") <= tree_size).drop("place").toPandas())
    languages = sorted(found["lang"].unique())
    trees = []
    for lang in languages:
        own, tree = found[found["lang"] == lang], ContextTree()
        for k in range(DEPTH + 1):
            level = own[own["level"] == k]
            tree.add_level(level["string"].to_numpy(dtype=np.int64), level["n"].to_numpy(dtype=np.int64))
        trees.append(tree)
    return LanguageTrees(languages, trees)


def identify_languages(docs: DataFrame, model: LanguageTrees) -> DataFrame:
    """The language whose tree needs the fewest bits for each whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the language's probability among those learned.
    A null text, one without a letter, and any text if no language was learned, is ``und`` with score 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = np.array([*trees.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in slices(batch):
                bits = trees.code_lengths(part.column("text"))
                known = np.array([any(map(str.isalpha, t or "")) for t in part.column("text").to_pylist()]) & (bits.shape[1] > 0)
                best = np.full(len(part), len(trees.languages))
                score = np.zeros(len(part))
                if bits.shape[1]:
                    best = np.where(known, bits.argmin(1), best)
                    score = np.where(known, 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1), 0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identified, f"doc_id {kind}, lang_pred string, score double")

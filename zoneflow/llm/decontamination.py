"""Benchmark questions found in documents, also with other numbers, names and units."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.words import SHINGLE_WORDS, chain, hash_words, long_lists, slices, split_words
from zoneflow.session import stored

#: Words that are a unit when they follow a number.
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "ft", "feet", "yards", "mile", "miles", "metres", "meters",
         "mg", "g", "kg", "oz", "lb", "lbs", "pounds", "tons", "tonnes", "ml", "l", "litres", "liters", "gallons",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "cents", "dollars", "euros", "percent",
         "%", "degrees", "mph", "km/h", "watts", "volts", "hz"]
#: A window with fewer plain words than this says too little as a template, and has to match word for word.
PLAIN_WORDS = 2
#: Size of the filter over benchmark windows that every task gets: 2**22 bits.
FILTER_BITS = 22

_U = np.uint64
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) != "%"]] = True
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[list(b".!?:;")] = True
_NUMBER, _UNIT, _NAME = 1, 2, 3


def _templates(texts: pa.Array, short: list[int] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of canonical words: their document, place and hash, the hashes that fill their slots, and if they are literal.

    A number, a unit after a number, and a capitalised word inside a sentence
    each become a placeholder of their type. The slots are a windows x words
    array that holds 0 for plain words. A window with too few plain words is literal: it
    has the hash of its actual words, and no slots. So have all runs of ``short`` numbers of words; if that is None,
    each text with too few words for a window is such a run itself.
    """
    words = split_words(texts)
    n, data = len(words.start), words.data
    if not n:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, _U), np.zeros((0, SHINGLE_WORDS), _U), np.zeros(0, bool))
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):  # outer quotes, brackets and stops
        start += _PUNCTUATION[data[start]] & (end - start > 1)
        end -= _PUNCTUATION[data[end - 1]] & (end - start > 1)
    core = words.hash_of(start, end)
    doc, head = words.doc, data[start]
    runs = []
    for size in range(1, SHINGLE_WORDS) if short is None else short:
        hashes = chain(core, size)
        at = np.flatnonzero((doc[:len(hashes)] == doc[size - 1:]) & ((words.counts[doc[:len(hashes)]] == size) | (short is not None)))
        runs.append((doc[at], at - words.first[doc[at]], hashes[at], np.zeros((len(at), SHINGLE_WORDS), _U), np.ones(len(at), bool)))
    if n < SHINGLE_WORDS:
        return tuple(map(np.concatenate, zip(*runs))) if runs else _templates(texts[:0], None)
    following = np.zeros(n, dtype=bool)
    following[1:] = (doc[1:] == doc[:-1]) & ~_ENDS_SENTENCE[data[words.end[:-1] - 1]]
    second = data[np.minimum(start + 1, len(data) - 1)]
    capital = ((head >= 65) & (head <= 90)) | ((head == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    kind = np.zeros(n, dtype=_U)
    kind[capital & following] = _NAME
    number = (head >= 48) & (head <= 57)
    kind[number] = _NUMBER
    unit = np.isin(core, hash_words(UNITS))
    unit[1:] &= number[:-1] & (doc[1:] == doc[:-1])
    unit[0] = False
    kind[unit] = _UNIT
    hashes = chain(np.where(kind > 0, kind, core), SHINGLE_WORDS)
    filled = np.lib.stride_tricks.sliding_window_view(np.where(kind > 0, core, _U(0)), SHINGLE_WORDS)
    literal = (filled == 0).sum(axis=1) < PLAIN_WORDS
    hashes[literal] = chain(core, SHINGLE_WORDS)[literal]
    at = np.flatnonzero(doc[:len(hashes)] == doc[SHINGLE_WORDS - 1:])
    filled, literal = filled[at], literal[at]
    filled[literal] = 0
    return tuple(map(np.concatenate, zip((doc[at], at - words.first[doc[at]], hashes[at], filled, literal), *runs)))


def _windows(key: str, wanted: np.ndarray | None, short: list[int] | None = None):
    """A task function that returns the template windows of ``text`` that may be ``wanted``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                doc, at, hashes, filled, literal = _templates(part.column("text"), short)
                if wanted is not None:
                    place = hashes & _U((1 << FILTER_BITS) - 1)
                    hit = (wanted[(place >> _U(6)).astype(np.int64)] >> (place & _U(63))) & _U(1) == 1
                    doc, at, hashes, filled, literal = doc[hit], at[hit], hashes[hit], filled[hit], literal[hit]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(doc)), pa.array(at), pa.array(hashes.view(np.int64)),
                     long_lists(filled.reshape(-1), np.arange(len(at) + 1) * SHINGLE_WORDS), pa.array(literal)],
                    names=[key, "at", "window", "slots", "literal"])
    return found


def _filter(windows: DataFrame) -> np.ndarray:
    """A bit for each benchmark window by the end of its hash: at most 2**16 rows, however many windows there are."""
    place = F.col("window").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = (windows.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, CAST(window & 63 AS INT))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).collect())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for row in rows:
        bits[row.word] = row.bits
    return bits.view(_U)


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """Pairs of a document and a benchmark item whose text, or a re-parameterised form of it, is in the document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``. Both are
    cut into windows of five words in which numbers, names and units are typed placeholders, and
    the windows are joined by their hash. Matches at one distance between the document's and the item's
    place form a copy. A copy counts if its slots are consistent: the same value of the
    item always stands for the same value of the document. A pair is returned if such copies cover
    ``percent`` of the item's windows. Windows of little but numbers, names and units match only word for word; they
    count where the others alone do not show a copy. Returns ``doc_id``, ``item_id``, ``matched``, ``windows``.

    An item of under five words matches word for word. Empty and null texts and null ids match nothing. Items that repeat an
    id are one item with several texts, and the best one counts.
    """
    doc_kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    rest = "at bigint, window bigint, slots array<bigint>, literal boolean"
    texts = (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
             .select(F.struct("item_id", F.xxhash64("text").alias("version")).alias("item"), "text"))
    items = texts.mapInArrow(_windows("item", None), f"item struct<item_id: {item_kind}, version: bigint>, {rest}")
    # A window that an item repeats counts once; else each copy would match each copy in a document.
    items = stored(items.groupBy("item", "window").agg(F.min(F.struct("literal", "at", "slots")).alias("place")).select("item", "window", "place.*"),
                   "benchmark-windows")
    sizes = texts.select(F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).alias("words")).distinct()
    short = [r.words for r in sizes.where(F.col("words").between(1, SHINGLE_WORDS - 1)).collect()]
    sizes = items.groupBy("item").agg(F.count("*").alias("_all"), F.count_if(~F.col("literal")).alias("_templates"))
    places = (docs.where("doc_id IS NOT NULL").select("doc_id", "text")
              .mapInArrow(_windows("doc_id", _filter(items), short), f"doc_id {doc_kind}, {rest}"))
    pairs = F.filter(F.arrays_zip(F.col("slots").alias("theirs"), F.col("item_slots").alias("ours")), lambda x: x["ours"] != 0)
    matches = (places.join(items.select("item", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"),
                                        F.col("literal").alias("item_literal")), "window")
               .select("doc_id", "item", F.struct("item_at", "item_literal").alias("item_at"), (F.col("at") - F.col("item_at")).alias("distance"), pairs.alias("pairs")))
    copies = matches.groupBy("doc_id", "item", "distance").agg(
        F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda x: x["ours"])))
    return (copies.where(consistent).select("doc_id", "item", F.explode("places").alias("place")).distinct()
            .groupBy("doc_id", "item").agg(F.count("*").alias("_found"), F.count_if(~F.col("place.item_literal")).alias("_alike"))
            .join(sizes, "item")
            .withColumn("_by_template", (F.col("_alike") > 0) & (F.col("_alike") * 100 >= F.col("_templates") * percent))
            .where(F.col("_by_template") | (F.col("_found") * 100 >= F.col("_all") * percent))
            .withColumn("matched", F.when(F.col("_by_template"), F.col("_alike")).otherwise(F.col("_found")))
            .withColumn("windows", F.when(F.col("_by_template"), F.col("_templates")).otherwise(F.col("_all")))
            .groupBy("doc_id", F.col("item.item_id").alias("item_id"))
            .agg(F.max(F.struct("matched", "windows")).alias("best")).select("doc_id", "item_id", "best.*"))

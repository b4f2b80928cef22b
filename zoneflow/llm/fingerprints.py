"""Bottom-k sketches of documents' shingles, built from SQL functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.ranking import with_global_position
from zoneflow.session import stored

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_RANGE = float(1 << 63)


def bottom_k(df: DataFrame, text: str, out: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Add ``out``: the k smallest distinct hashes of the text's five-word shingles, in order.

    Words are split at ASCII white space, and A-Z count as a-z. A text with fewer than five words
    has its whole word sequence as one shingle; a null or empty one has an empty sketch.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(lower, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    shingle = F.transform("_words", lambda w, i: F.shiftrightunsigned(
        F.xxhash64(w, *(F.get("_words", i + n) for n in range(1, SHINGLE_WORDS))), 1))
    count = F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.least(F.size("_words"), F.lit(1)))
    return (df.withColumn("_shingles", F.slice(shingle, F.lit(1), count))
            .withColumn(out, F.slice(F.sort_array(F.array_distinct("_shingles")), 1, k)).drop("_words", "_shingles"))


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together, from the parts' sketches."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity: the share of the merged sketch that is in both (1 if both are empty)."""
    both = merged(a, b, k)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact under k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(
        F.lit((k - 1) * _RANGE) / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too (1 if a is empty)."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(sketch: Column) -> Column:
    """A sketch as hexadecimal numbers joined by dots."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ".")


def with_next_document(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Each document with the sketch and the start of the next one by ``doc_id``; after the last comes the first.

    Returns ``doc_id``, ``text`` (null as empty), ``n_chars``, ``next_start`` (a quarter as many characters as the
    document has, or all of the next one) and ``next_sketch``. Only ids and lengths are
    sorted; texts move once, to their id. Rows without an id are left out. If an id repeats, the
    longest of its rows sets the length of the part before it, and the smallest start is used.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))
    placed = stored(with_global_position(sizes, [F.col("doc_id")]), "document-order")
    total = placed.count()
    after = placed.select(F.col("doc_id").alias("_before"), F.floor(F.col("n") / 4).cast("int").alias("_quarter"),
                          (F.col("position") % max(1, total) + 1).alias("position"))
    after = after.join(placed.select("doc_id", "position"), "position").drop("position")
    starts = bottom_k(docs.join(after, "doc_id"), "text", "next_sketch", k).select(
        F.col("_before").alias("doc_id"), F.expr("substring(text, 1, _quarter)").alias("next_start"), "next_sketch")
    if total < docs.count():
        starts = starts.groupBy("doc_id").agg(F.min(F.struct("next_start", "next_sketch")).alias("s")).select("doc_id", "s.*")
    return docs.join(starts, "doc_id").withColumn("n_chars", F.length("text").cast("bigint"))

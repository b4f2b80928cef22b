"""Selection of documents that resemble good text, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.words import chain, slices, split_words
from zoneflow.operators.ranking import with_global_position

BUCKET_BITS = 14
_U = np.uint64


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The document and the bucket of each word and each pair of neighbouring words."""
    words = split_words(texts)
    doc, pairs = words.doc, chain(words.hashes, 2)
    inside = doc[:len(pairs)] == doc[1:]
    hashes = np.concatenate([words.hashes, pairs[inside]])
    return np.concatenate([doc, doc[:len(pairs)][inside]]), (hashes >> _U(64 - BUCKET_BITS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for batch in batches:
        for part in slices(batch):
            total += np.bincount(_ngrams(part.column("text"))[1], minlength=len(total))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["bucket", "n"])


def ngram_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each n-gram bucket over all texts of ``docs``; every bucket counts once more than seen."""
    rows = (docs.select("text").mapInArrow(_counted, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.ones(1 << BUCKET_BITS)
    for row in rows:
        counts[row.bucket] += row.n
    return np.log(counts / counts.sum())


def resample(docs: DataFrame, target: DataFrame, share: float) -> DataFrame:
    """Draw ``share`` of ``docs``, without replacement, as if from the distribution of ``target``.

    Both are modelled as bags of hashed words and word pairs. A document's weight is its probability under
    the target model over that under the model of all ``docs``. The largest sums of log-weight and Gumbel noise
    are a sample in proportion to the weights. The noise comes from the id, so a run can be repeated.

    Returns for each row with an id: ``doc_id``, ``log_weight`` (0 for a null or empty text), ``position`` in the draw
    and ``selected``. Equal sums are ordered by id.
    """
    ratio = ngram_model(target) - ngram_model(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                doc, bucket = _ngrams(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.bincount(doc, ratio[bucket], len(part)))],
                                                 names=["doc_id", "log_weight"])

    weights = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(weighed, f"doc_id {kind}, log_weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = with_global_position(weights.withColumn("_key", F.col("log_weight") - F.log(-F.log(uniform))),
                                 [F.col("_key").desc(), F.col("doc_id"), F.col("log_weight")])
    return drawn.withColumn("selected", F.col("position") <= round(share * drawn.count())).drop("_key")

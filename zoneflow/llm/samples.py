"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` of the documents that have a ``label``, with it as ``label``.

    Ids are drawn by their hash, so the same ones come back on every run. ``size`` bounds the
    broadcast: the chance of a few percent more is negligible. Null labels and ids are
    left out, and an id that occurs twice counts with its larger label.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    share = min(1.0, size / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) < int(share * (1 << 40)))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

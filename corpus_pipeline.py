"""Cleaning and packing of a text corpus for training, in five stages.

Each stage takes (spark, docs, data_dir), where docs has the columns of the
documents table, and returns a DataFrame that is written as Parquet and read again for
the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.decontamination import find_leaks
from zoneflow.llm.line_runs import remove_repeated_runs
from zoneflow.llm.near_duplicates import near_duplicates
from zoneflow.llm.packing import pack
from zoneflow.llm.queries import tokenizer_text
from zoneflow.llm.toxicity import fit_toxicity, remove_toxic
from zoneflow.session import stored
from zoneflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labels finds toxic."""
    return remove_toxic(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of long line runs, and documents of which nothing else is left."""
    cleaned = remove_repeated_runs(docs)
    return (cleaned.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(F.size("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text")))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return pack(docs, tokenizer_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

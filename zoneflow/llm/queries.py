"""One query for each corpus operator: ``(spark, data_dir) -> DataFrame`` over the folder's Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm import (bucket_sampling, decontamination, fingerprints, language_model, languages, line_runs,
                          middle_filling, near_duplicates, packing, personal_data, resampling, token_counts, toxicity)
from zoneflow.llm.samples import labelled_sample
from zoneflow.sources.tables import read_table


def _fold(folds: int) -> Column:
    """The fold of a document: its id's checksum modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the text and ``lang`` of four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    found = languages.identify_languages(docs, languages.fit_languages(docs.where(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels of two of three folds."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(3) != 1))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as byte-level BPE tokens, packed into sequences of up to 1,024 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_text())


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer's definition, read from ``folder`` or else from $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without runs of lines that an earlier one has, and the removed line numbers."""
    return line_runs.remove_repeated_runs(read_table(spark, data_dir, "documents")).select("doc_id", "removed_lines", "text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sketch of each document and of an edited form of it that ends like the next document begins."""
    docs = fingerprints.with_next_document(read_table(spark, data_dir, "documents"))
    edited = F.concat(F.expr("substring(text, 1, CAST(n_chars - floor(n_chars / 4) AS INT))"), F.col("next_start"))
    docs = fingerprints.bottom_k(docs.withColumn("edited", edited), "text", "sketch")
    docs = fingerprints.bottom_k(docs, "edited", "edited_sketch")
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
                       fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def quality_sample(spark: SparkSession, data_dir: str, sample: int = 20_000) -> DataFrame:
    """A draw of documents that resemble those labelled good, as many as the labels suggest.

    The target model is fitted on about ``sample`` labelled documents, the raw one on all.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    good = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    target = labelled_sample(docs, labels, "quality", sample).where("label = 1")
    return resampling.resample(docs, target, 1.0 if good is None else good)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    base = F.concat(*map(named, personal_data.KINDS))
    added = F.transform("added", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS),
                        F.sha2(personal_data.as_text(base), 256).alias("base_sha256"),
                        personal_data.as_text(F.concat(base, added)).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-likelihood of each document under a model of six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score_documents(docs, language_model.fit_language_model(docs.where(_fold(7) != 2)))
    return scores.withColumn("held_out", _fold(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document cut at two line ends, with its middle moved to the end; texts as checksums, with that of the way back."""
    moved = middle_filling.move_middle(read_table(spark, data_dir, "documents"), seed=7)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(middle_filling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """The size of each document in bytes and in byte-level BPE tokens, and whether it has more than ``limit``."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_text())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents with 20 words or more, drawn for their likeness to the benchmark's texts."""
    return bucket_sampling.draw_like(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10)

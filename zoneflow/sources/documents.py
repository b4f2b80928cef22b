"""Landed bestseller documents: one JSON file per fetch, named by its fetch id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import books

FETCH_ID_IN_NAME = r"([0-9]+)[^/]*$"


def with_fetch_id(docs: DataFrame) -> DataFrame:
    """fetch_id from the digits of the file name; NULL if it has none."""
    name = F.regexp_extract(F.col("_metadata.file_path"), FETCH_ID_IN_NAME, 1)
    return docs.withColumn("fetch_id", name.try_cast("bigint"))


def read_documents(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All landed documents in one pass with the declared nested schema.

    Each file is one (multi-line) document, read by one task; parallelism
    comes from the number of files. Fields missing in a document read as NULL.
    """
    df = (spark.read.schema(schemas.LIST_DOCUMENT).option("multiLine", "true")
          .option("mode", "PERMISSIVE").option("recursiveFileLookup", "true").json(path))
    return with_fetch_id(df).select("fetch_id", "results")


def read_list_overview(spark: SparkSession, path: str | list[str],
                       quarantine: str | None = None) -> DataFrame:
    """Valid documents' bodies: fetch_id, published_date (text) and the lists array.

    Documents without results, date or lists are written to ``quarantine``
    (fetch_id and reason) when a folder is given.
    """
    docs = read_documents(spark, path)
    if quarantine:
        books.invalid_documents(docs).write.mode("append").parquet(quarantine)
    return books.valid_documents(docs).select(
        "fetch_id", F.col("results.published_date").alias("published_date"),
        F.col("results.lists").alias("lists"))

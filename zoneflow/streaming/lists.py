"""Incremental cleaning of bestseller documents as they land.

Documents land as one JSON file per fetch, named by its fetch id. The file
stream remembers every processed file in its checkpoint, so each landed file
is cleaned once across runs, stops and restarts; a file rewritten under a
processed name is not taken again, while a repeated fetch in a new file is.
Deduplication stays in the batch curation job, so the stream keeps no state
beyond the list of seen files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow import schemas
from zoneflow.operators import books
from zoneflow.sources.documents import with_fetch_id
from zoneflow.streaming.sinks import insert_batch, read_table_fresh, write_batch


def run_incremental_list_ingest(spark: SparkSession, landing: str, catalog: DataFrame,
                                table: str, path: str, quarantine: str, checkpoint: str,
                                files_per_trigger: int | None = None) -> None:
    """Clean whatever documents have landed since the last run, then stop.

    Valid documents are flattened (one row per list entry, as the snapshot
    job does), joined and typed against the static catalogue and appended to
    the cleaned ``table`` (at ``path``), where the curation job finds them by
    name; documents without results, date or lists go to ``quarantine``.
    """
    reader = (spark.readStream.schema(schemas.LIST_DOCUMENT).option("multiLine", "true")
              .option("recursiveFileLookup", "true"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = with_fetch_id(reader.json(landing)).select("fetch_id", "results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(books.invalid_documents(batch), quarantine, batch_id)
        snapshot = books.list_snapshot(batch)
        cleaned = books.raw_to_cleaned(catalog, snapshot)
        insert_batch(cleaned, table, path, batch_id, "published_date")

    query = (stream.writeStream.queryName("incremental_list_ingest").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_cleaned(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned rows of full builds and increments."""
    return read_table_fresh(spark, table).select(*schemas.CLEANED.names)

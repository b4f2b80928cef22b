"""The weekly book jobs: ingest, raw to cleaned, cleaned to curated, the pick.

Each job reads its inputs, writes its zone and keeps the catalog table in step.
A job raises before writing when its input is unusable, so a weekly run stops
before later stages when an earlier stage fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import books
from zoneflow.plans.workspace import Workspace
from zoneflow.session import session_conf
from zoneflow.sinks.csv_snapshot import write_csv_snapshot
from zoneflow.sinks.zones import publish_table
from zoneflow.sources.archives import land_archives, read_landed_catalog
from zoneflow.sources.csv_zone import read_list_snapshots, read_raw_catalog
from zoneflow.sources.tables import read_catalog_table
from zoneflow.streaming.sinks import insert_batch

CLEANED_TABLE = "list_books_cleaned"
CURATED_TABLE = "list_books_curated"
#: Batch number of the cleaned rows of full builds; those of the incremental job start at 0.
FULL_BUILD = -1
#: Stands for NULL in raw CSV files.
NULL_TEXT = "\\N"


class NoEditionError(RuntimeError):
    """No landed edition is due on or after the run date."""


def default_run_date(docs: DataFrame) -> str:
    """The latest request date among valid documents: the most recent run.

    Without a valid document it is the last possible date, on which no edition is due.
    """
    return books.valid_documents(docs).agg(F.max("request_date")).first()[0] or "9999-12-31"


def run_ingest_lists(ws: Workspace, docs: DataFrame, run_date: str,
                     snapshot_path: str | None = None) -> str:
    """Land the flat snapshot of the edition due for ``run_date`` as one CSV file.

    Invalid documents are written to ``quarantine/list-documents``. Raises
    :class:`NoEditionError` without writing when no edition qualifies.
    Returns the snapshot folder, which replaces the previous snapshot.
    """
    snapshot_path = snapshot_path or ws.path("raw", "list-books", "snapshot")
    bad = books.invalid_documents(docs)
    bad.write.mode("append").parquet(ws.path("quarantine", "list-documents"))
    fetch_id = books.chosen_fetch_id(docs, run_date)
    if fetch_id is None:
        raise NoEditionError(f"no edition on or after {run_date}")
    # The chosen fetch is a literal, so the filter reaches the scan; one
    # edition is bounded by one document, so a single file is safe here.
    snapshot = books.list_snapshot(docs.where(F.col("fetch_id") == F.lit(fetch_id)))
    write_csv_snapshot(snapshot, snapshot_path, index_column="row_index", single_file=True)
    return snapshot_path


def run_ingest_catalog_archives(ws: Workspace, archives: DataFrame,
                                zone: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Unpack catalogue drops into the raw catalogue zone.

    Returns (records, quarantine): the landed CSV records with archive_id and
    member, and the archives that could not be read (archive_id, file_name,
    error), which are also written to ``quarantine/catalog-archives``.
    """
    zone = zone or ws.path("raw", "catalog-archives")
    report_path = ws.path("raw", "catalog-archives-report")
    # One archive per Arrow batch: a Python worker holds one archive at a time.
    with session_conf(ws.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        land_archives(archives, zone).write.mode("overwrite").parquet(report_path)
    report = ws.spark.read.parquet(report_path)
    quarantine = report.where(F.col("error").isNotNull()).select("archive_id", "file_name", "error")
    quarantine.write.mode("overwrite").parquet(ws.path("quarantine", "catalog-archives"))
    landed = [r[0] for r in report.where(F.col("landed_path").isNotNull()).select("landed_path").collect()]
    if not landed:
        records = ws.spark.createDataFrame(
            [], "archive_id bigint, member string, "
            + ", ".join(f"{c} string" for c in schemas.CATALOG_COLUMNS))
    else:
        records = read_landed_catalog(ws.spark, landed)
    return records, ws.spark.read.parquet(ws.path("quarantine", "catalog-archives"))


def run_raw_to_cleaned(ws: Workspace, catalog: DataFrame, lists: DataFrame,
                       table: str | None = None, path: str | None = None) -> str:
    """Build the cleaned zone; a rerun replaces only the dates it writes.

    The incremental job adds to the same table. Its rows belong to the batches of its stream, and
    stay when the zone is built again. Read the table with :func:`zoneflow.streaming.lists.read_cleaned`.
    """
    table = table or ws.table(CLEANED_TABLE)
    insert_batch(books.raw_to_cleaned(catalog, lists), table, path or ws.path("cleaned"), FULL_BUILD, "published_date")
    return table


def run_raw_zones_to_cleaned(ws: Workspace, catalog_path: str, lists_path: str,
                             table: str | None = None, path: str | None = None) -> str:
    """Build the cleaned zone from the two raw folders of CSV files.

    A file whose header differs from the expected columns stops the job before anything
    is replaced. Empty fields are '', and \\N is NULL.
    """
    return run_raw_to_cleaned(ws, read_raw_catalog(ws.spark, catalog_path, null_text=NULL_TEXT),
                              read_list_snapshots(ws.spark, lists_path, null_text=NULL_TEXT), table, path)


def run_cleaned_to_curated(ws: Workspace, cleaned_table: str | None = None,
                           table: str | None = None, path: str | None = None,
                           max_price: float = books.MAX_PRICE,
                           min_reviews: int = books.MIN_REVIEWS) -> str:
    """Build the curated zone from the cleaned table, replacing it whole.

    Deduplication can move a book to another date, so replacing only the
    written dates would leave stale partitions behind.
    """
    cleaned_table = cleaned_table or ws.table(CLEANED_TABLE)
    table = table or ws.table(CURATED_TABLE)
    path = path or ws.path("curated")
    curated = books.cleaned_to_curated(read_catalog_table(ws.spark, cleaned_table), max_price,
                                       min_reviews)
    publish_table(ws.spark, curated, table, path, ["published_date"])
    return table


def run_weekly_pick(ws: Workspace, docs: DataFrame, list_rows: DataFrame, catalog: DataFrame,
                    archives: DataFrame, run_date: str,
                    max_price: float = books.MAX_PRICE,
                    min_reviews: int = books.MIN_REVIEWS) -> DataFrame:
    """One week end to end: ingest, unpack, clean, curate, pick.

    ``list_rows`` and ``catalog`` are the raw zones as already landed; this
    run's snapshot and unpacked records are added to them. Stages run in
    dependency order and an error stops the later ones. When no edition is
    due the ingest stage writes nothing and the week has no pick.
    """
    try:
        snapshot_path = run_ingest_lists(ws, docs, run_date)
    except NoEditionError:
        return ws.spark.createDataFrame([], schemas.CURATED)
    records, _ = run_ingest_catalog_archives(ws, archives)
    all_lists = list_rows.select(*schemas.RAW_LIST_COLUMNS).unionByName(
        read_list_snapshots(ws.spark, snapshot_path))
    all_catalog = catalog.select(*schemas.CATALOG_COLUMNS).unionByName(
        records.select(*schemas.CATALOG_COLUMNS))
    cleaned = run_raw_to_cleaned(ws, all_catalog, all_lists)
    curated = run_cleaned_to_curated(ws, cleaned, max_price=max_price, min_reviews=min_reviews)
    return books.best_book(ws.spark.table(curated))

"""The weekly job as separate commands, which meet in the named tables of one database.

Each stage can be scheduled, inspected and repeated alone. All take a workspace with a lasting folder and
database. A stage that is started before those it needs raises :class:`MissingStageError` and writes nothing.
Each returns a row: ``stage``, ``rows`` and ``isbn10`` (of the picked book).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import books
from zoneflow.plans import books as book_jobs
from zoneflow.plans.star import point_table
from zoneflow.plans.workspace import Workspace
from zoneflow.session import new_run_dir
from zoneflow.sources.csv_zone import read_list_snapshots
from zoneflow.sources.tables import read_table
from zoneflow.streaming.lists import read_cleaned

SNAPSHOT_TABLE, OFFERS_TABLE = "landed_list_snapshot", "landed_catalog_offers"


class MissingStageError(RuntimeError):
    """A stage was started before another one that it needs."""


def _needed(ws: Workspace, table: str, stage: str) -> str:
    if not ws.spark.catalog.tableExists(ws.table(table)):
        raise MissingStageError(f"run the stage {stage} first: there is no table {ws.table(table)}")
    return ws.table(table)


def _keep(ws: Workspace, df: DataFrame, table: str) -> None:
    """Write ``df`` to new files and let the table refer to them."""
    path = ws.path("stages", new_run_dir(ws.spark, table).rpartition("/")[2])
    df.write.parquet(path)
    point_table(ws.spark, ws.table(table), df.schema, path)


def _done(stage: str, df: DataFrame, isbn10=None) -> DataFrame:
    return df.agg(F.lit(stage).alias("stage"), F.count("*").alias("rows"),
                  (F.max(isbn10) if isbn10 else F.lit(None).cast("string")).alias("isbn10"))


def ingest(ws: Workspace, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Take the list entries of the edition that is due; raises if none is."""
    docs = read_table(ws.spark, data_dir, "list_editions")
    path = book_jobs.run_ingest_lists(ws, docs, run_date or book_jobs.default_run_date(docs))
    _keep(ws, read_list_snapshots(ws.spark, path), SNAPSHOT_TABLE)
    return _done("ingest", ws.spark.table(ws.table(SNAPSHOT_TABLE)))


def unpack(ws: Workspace, data_dir: str) -> DataFrame:
    """Unpack the zipped catalogue drops."""
    records, _ = book_jobs.run_ingest_catalog_archives(ws, read_table(ws.spark, data_dir, "catalog_archives"))
    _keep(ws, records.select(*schemas.CATALOG_COLUMNS), OFFERS_TABLE)
    return _done("unpack", ws.spark.table(ws.table(OFFERS_TABLE)))


def clean(ws: Workspace, data_dir: str) -> DataFrame:
    """Join and type all list entries and offers, those of the stages before included."""
    entries, offers = _needed(ws, SNAPSHOT_TABLE, "ingest"), _needed(ws, OFFERS_TABLE, "unpack")
    lists = read_table(ws.spark, data_dir, "list_rows").select(*schemas.RAW_LIST_COLUMNS)
    catalog = read_table(ws.spark, data_dir, "retail_catalog").select(*schemas.CATALOG_COLUMNS)
    table = book_jobs.run_raw_to_cleaned(ws, catalog.unionByName(ws.spark.table(offers)), lists.unionByName(ws.spark.table(entries)))
    return _done("clean", read_cleaned(ws.spark, table))


def curate(ws: Workspace, data_dir: str | None = None) -> DataFrame:
    """Keep one row for each affordable, popular book."""
    _needed(ws, book_jobs.CLEANED_TABLE, "clean")
    return _done("curate", ws.spark.table(book_jobs.run_cleaned_to_curated(ws)))


def pick(ws: Workspace, data_dir: str | None = None) -> DataFrame:
    """The best-rated of the curated books."""
    return _done("pick", books.best_book(ws.spark.table(_needed(ws, book_jobs.CURATED_TABLE, "curate"))), "isbn10")


STAGES = {"ingest": ingest, "unpack": unpack, "clean": clean, "curate": curate, "pick": pick}

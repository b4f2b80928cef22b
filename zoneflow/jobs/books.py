"""Book-list entry points over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.jobs import stages
from zoneflow.operators import book_identity, books, catalog, list_stats, near_titles
from zoneflow.plans import books as book_jobs
from zoneflow.plans.backfill import run_backfill_weekly_picks
from zoneflow.plans.catalog_merge import run_upsert_catalog
from zoneflow.plans.workspace import Workspace
from zoneflow.session import materialize
from zoneflow.sinks.csv_snapshot import write_csv_snapshot
from zoneflow.sinks.zones import REPLACE_ALL, REPLACE_PARTITIONS, create_external_table, \
    sync_catalog, write_partitioned_parquet
from zoneflow.sources.csv_zone import read_list_snapshots
from zoneflow.sources.tables import read_table
from zoneflow.streaming.lists import read_cleaned


def _editions(spark, data_dir):
    return read_table(spark, data_dir, "list_editions")


def _lists(spark, data_dir):
    return read_table(spark, data_dir, "list_rows")


def _catalog(spark, data_dir):
    return read_table(spark, data_dir, "retail_catalog")


def _archives(spark, data_dir):
    return read_table(spark, data_dir, "catalog_archives")


def _cleaned(spark, data_dir) -> DataFrame:
    return books.raw_to_cleaned(_catalog(spark, data_dir), _lists(spark, data_dir))


def _curated(spark, data_dir) -> DataFrame:
    return books.curate(dedup_by_isbn(spark, data_dir))


# ------------------------------------------------------------ documents

def flatten_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book entry of every landed document with results."""
    return books.flatten_lists(_editions(spark, data_dir)).drop("row_index")


def snapshot_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries numbered from 0 in document order, per document."""
    return books.snapshot_row_index(_editions(spark, data_dir))


def select_edition(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """The fetches of the edition due for the run date (default: the latest run)."""
    docs = _editions(spark, data_dir)
    return books.select_edition(docs, run_date or book_jobs.default_run_date(docs))


def ingest_lists(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Land the due edition's snapshot as one CSV file and read it back.

    When no edition is due nothing is written and there are no rows.
    """
    docs = _editions(spark, data_dir)
    ws = Workspace.create(spark, "ingest_lists")
    try:
        path = book_jobs.run_ingest_lists(ws, docs, run_date or book_jobs.default_run_date(docs))
    except book_jobs.NoEditionError:
        return spark.createDataFrame([], schemas.RAW_LISTS).withColumn(
            "row_index", F.col("row_index").cast("bigint"))
    snap = read_list_snapshots(spark, path)
    return snap.withColumn("row_index", F.col("row_index").cast("bigint"))


def write_csv_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all list rows as a CSV snapshot over an older one, then read it back."""
    ws = Workspace.create(spark, "write_csv_snapshot")
    target = ws.path("raw", "list-books", "snapshot")
    lists = _lists(spark, data_dir).select(*schemas.RAW_LIST_COLUMNS)
    write_csv_snapshot(lists, target)   # the previous snapshot ...
    write_csv_snapshot(lists, target)   # ... is replaced, not appended to
    return read_list_snapshots(spark, target)


# ------------------------------------------------------------ raw to cleaned

def join_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows paired with list rows of the identical ISBN text."""
    return books.join_isbn(_catalog(spark, data_dir), _lists(spark, data_dir))


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue price and review text with their parsed numbers."""
    return catalog.lenient_cast(_catalog(spark, data_dir))


def regex_extract_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's rating phrase and its leading number text."""
    return catalog.regex_extract_rating(_catalog(spark, data_dir))


def raw_to_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the cleaned zone, then read it by name."""
    ws = Workspace.create(spark, "raw_to_cleaned")
    return read_cleaned(spark, book_jobs.run_raw_to_cleaned(ws, _catalog(spark, data_dir), _lists(spark, data_dir)))


def write_partitioned_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rows by date, rewrite the latest date alone, read back."""
    ws = Workspace.create(spark, "write_partitioned_parquet")
    path = ws.path("cleaned")
    write_partitioned_parquet(_cleaned(spark, data_dir), path, "published_date", mode=REPLACE_PARTITIONS)
    written = spark.read.schema(schemas.CLEANED).parquet(path)
    latest = written.agg(F.max("published_date")).first()[0]
    again = materialize(written.where(F.col("published_date") == F.lit(latest)))  # one date, read before it is replaced
    write_partitioned_parquet(again, path, "published_date", mode=REPLACE_PARTITIONS)
    return spark.read.schema(schemas.CLEANED).parquet(path)


def sync_catalog_late_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned table, then append the latest date with a new column."""
    ws = Workspace.create(spark, "sync_catalog")
    table, path = ws.table(book_jobs.CLEANED_TABLE), ws.path("cleaned")
    cleaned = _cleaned(spark, data_dir)
    latest = cleaned.agg(F.max("published_date")).first()[0]
    is_latest = F.coalesce(F.col("published_date") == F.lit(latest), F.lit(False))
    older = cleaned.where(~is_latest)
    newest = cleaned.where(is_latest).withColumn("load_tag", F.lit("late"))
    sync_catalog(spark, older, table, path, ["published_date"])
    sync_catalog(spark, newest, table, path, ["published_date"])
    return spark.table(table).select(*[f.name for f in schemas.CLEANED.fields], "load_tag")


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four catalogue columns the ISBN join uses, key renamed isbn10_left."""
    return books.project_catalog(_catalog(spark, data_dir))


# ------------------------------------------------------------ cleaned to curated

def dedup_by_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per ISBN by the fixed preference order."""
    return books.best_cleaned(_catalog(spark, data_dir), _lists(spark, data_dir))


def map_curated_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated cleaned rows in the nine curated columns, before the budget filter."""
    return books.map_curated_schema(dedup_by_isbn(spark, data_dir))


def filter_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows under the price limit with enough reviews."""
    return books.filter_budget(_cleaned(spark, data_dir))


def cleaned_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned zone, curate it into the curated zone, read it by name."""
    ws = Workspace.create(spark, "cleaned_to_curated")
    book_jobs.run_raw_to_cleaned(ws, _catalog(spark, data_dir), _lists(spark, data_dir))
    return spark.table(book_jobs.run_cleaned_to_curated(ws))


def create_zone_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare both zone tables over folders written by path, read the curated one."""
    ws = Workspace.create(spark, "create_zone_tables")
    cleaned_path, curated_path = ws.path("cleaned"), ws.path("curated")
    write_partitioned_parquet(_cleaned(spark, data_dir), cleaned_path, mode=REPLACE_PARTITIONS)
    write_partitioned_parquet(books.cleaned_to_curated(spark.read.parquet(cleaned_path)),
                              curated_path, mode=REPLACE_ALL)
    create_external_table(spark, ws.table(book_jobs.CLEANED_TABLE), schemas.CLEANED,
                          ["published_date"], cleaned_path)
    create_external_table(spark, ws.table(book_jobs.CURATED_TABLE), schemas.CURATED,
                          ["published_date"], curated_path)
    return spark.table(ws.table(book_jobs.CURATED_TABLE)).select(
        *[f.name for f in schemas.CURATED.fields])


def order_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated books numbered by rating."""
    return books.order_by_rating(_curated(spark, data_dir))


def pick_best_book(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k best-rated curated books."""
    return books.pick_best_book(_curated(spark, data_dir), k)


def weekly_pick_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition and list, the best-rated book within budget."""
    return books.weekly_pick_per_list(_cleaned(spark, data_dir))


def weekly_pick(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """One week end to end, from landed inputs to the pick."""
    docs = _editions(spark, data_dir)
    ws = Workspace.create(spark, "weekly_pick")
    return book_jobs.run_weekly_pick(ws, docs, _lists(spark, data_dir), _catalog(spark, data_dir),
                                     _archives(spark, data_dir),
                                     run_date or book_jobs.default_run_date(docs))


def weekly_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly job as its five separate stages; no rows if no edition is due."""
    ws = Workspace.create(spark, "weekly_stages")
    done = spark.createDataFrame([], "stage string, rows bigint, isbn10 string")
    try:
        for stage in stages.STAGES.values():
            done = done.unionByName(stage(ws, data_dir))
    except book_jobs.NoEditionError:
        pass
    return done


def backfill_weekly_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weekly run for every landed edition in date order."""
    ws = Workspace.create(spark, "backfill_weekly_picks")
    return run_backfill_weekly_picks(ws, _editions(spark, data_dir), _lists(spark, data_dir),
                                     _catalog(spark, data_dir), _archives(spark, data_dir))


# ------------------------------------------------------------ catalogue

def ingest_catalog_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack catalogue drops into the raw zone; unreadable archives set aside."""
    ws = Workspace.create(spark, "ingest_catalog_archives")
    records, _ = book_jobs.run_ingest_catalog_archives(ws, _archives(spark, data_dir))
    return records


def upsert_catalog_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge unpacked drops into the current catalogue, latest scrape per listing."""
    ws = Workspace.create(spark, "upsert_catalog_offers")
    records, _ = book_jobs.run_ingest_catalog_archives(ws, _archives(spark, data_dir))
    table = ws.table("retail_catalog_current")
    run_upsert_catalog(ws, table, _catalog(spark, data_dir))
    run_upsert_catalog(ws, table, records.select(*schemas.CATALOG_COLUMNS))
    return spark.table(table).select(*schemas.CATALOG_COLUMNS)


def quarantine_bad_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unusable catalogue rows apart from the usable ones; return the former.

    The flags are cheap column expressions, so each output is one pass over
    the catalogue rather than a staged copy split twice.
    """
    ws = Workspace.create(spark, "quarantine_bad_catalog_rows")
    raw = _catalog(spark, data_dir)
    catalog.usable_rows(raw).write.mode("overwrite").parquet(ws.path("raw", "catalog-usable"))
    catalog.quarantine_bad_rows(raw).write.mode("overwrite").parquet(
        ws.path("quarantine", "catalog-rows"))
    return spark.read.parquet(ws.path("quarantine", "catalog-rows"))


def catalog_duplicate_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISBNs with several catalogue rows and their price spread."""
    return catalog.duplicate_isbns(_catalog(spark, data_dir))


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty and distinct values of every raw catalogue column."""
    return catalog.column_profile(_catalog(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue price percentiles with bounded rank error."""
    return catalog.approx_price_quantiles(_catalog(spark, data_dir))


# ------------------------------------------------------------ list statistics

def weeks_on_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each book stays on each list."""
    return list_stats.weeks_on_list(_lists(spark, data_dir))


def list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books entering, leaving and staying per list and edition."""
    return list_stats.list_churn(_lists(spark, data_dir))


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors by distinct books, list weeks and first appearance."""
    return list_stats.author_leaderboard(_lists(spark, data_dir))


def edition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, lists, books and catalogue matches per landed edition."""
    return list_stats.edition_summary(_lists(spark, data_dir), _catalog(spark, data_dir))


def cross_list_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books on two or more lists of one edition."""
    return list_stats.cross_list_books(_lists(spark, data_dir))


def unmatched_list_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ISBNs without a catalogue row."""
    return list_stats.unmatched_list_books(_lists(spark, data_dir), _catalog(spark, data_dir))


def zone_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per edition date in the raw, cleaned and curated zones."""
    return list_stats.zone_row_counts(_lists(spark, data_dir), _catalog(spark, data_dir), _curated(spark, data_dir))


def list_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each book on each list per edition, and its move since the previous edition."""
    return list_stats.rank_moves(_editions(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes of each listing over scrape time, across the catalogue and its drops."""
    ws = Workspace.create(spark, "price_changes")
    records, _ = book_jobs.run_ingest_catalog_archives(ws, _archives(spark, data_dir))
    landed = _catalog(spark, data_dir).select(*schemas.CATALOG_COLUMNS).unionByName(
        records.select(*schemas.CATALOG_COLUMNS))
    return catalog.price_changes(landed)


# ------------------------------------------------------------ matching without exact ISBNs

def resolve_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with all their ISBNs, list entries and offers, also where ISBNs are misspelt, missing or differ."""
    return book_identity.resolve_books(_lists(spark, data_dir), _catalog(spark, data_dir))


def near_title_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers with the same or nearly the same title for listed books whose ISBN the catalogue lacks."""
    return near_titles.near_title_offers(_lists(spark, data_dir), _catalog(spark, data_dir))

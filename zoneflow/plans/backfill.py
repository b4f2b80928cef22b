"""Replaying the weekly book run for every landed edition, in date order.

Week E curates all history up to E. Because deduplication keeps the best row
per ISBN under a fixed order, best(history up to E) equals
best(best(history up to the previous week) + the rows new in week E). So each
week reads the previous week's deduplicated state (one row per ISBN), adds the
week's snapshot, and writes the new state and its curated table.

States and curated tables are partitions (``run_date``) of two catalog tables.
A week counts as finished once its curated partition is committed, so a
restarted backfill resumes after the last finished week. The picks of all
weeks come from one top-1-per-week query over the curated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions.parsing import lenient_date
from zoneflow.operators import books
from zoneflow.plans.books import run_ingest_catalog_archives
from zoneflow.plans.workspace import Workspace
from zoneflow.sinks.zones import REPLACE_PARTITIONS, create_external_table, write_partitioned_parquet

PICK_COLUMNS = ["run_date", "isbn10", "title", "rating2", "final_price", "reviews_count",
                "published_date"]
BASE = "0000-00-00"  # the state before the first edition: the raw zones alone


def edition_dates(docs: DataFrame) -> list[str]:
    """Distinct edition dates of valid documents, ascending (one per week)."""
    rows = (books.valid_documents(docs)
            .select(lenient_date(F.col("results.published_date")).alias("d"))
            .where(F.col("d").isNotNull()).distinct().orderBy("d").collect())
    return [r["d"].isoformat() for r in rows]


def _partitions(spark, table: str) -> set[str]:
    if not spark.catalog.tableExists(table):
        return set()
    return {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def _write_week(ws: Workspace, table: str, folder: str, df: DataFrame, week: str) -> None:
    """Replace the ``run_date = week`` partition of ``table`` with ``df``."""
    spark = ws.spark
    rows = df.withColumn("run_date", F.lit(week))
    write_partitioned_parquet(rows, ws.path("backfill", folder), "run_date", mode=REPLACE_PARTITIONS)
    if not spark.catalog.tableExists(table):
        create_external_table(spark, table, rows.schema, ["run_date"], ws.path("backfill", folder))
    else:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (run_date = '{week}')")


def run_backfill_weekly_picks(ws: Workspace, docs: DataFrame, list_rows: DataFrame,
                              catalog: DataFrame, archives: DataFrame,
                              max_price: float = books.MAX_PRICE,
                              min_reviews: int = books.MIN_REVIEWS) -> DataFrame:
    """Run every week not yet finished and return all weeks' picks."""
    spark = ws.spark
    state_table, curated_table = ws.table("backfill_state"), ws.table("weekly_curated")

    # The catalogue side is the same every week: land its best row per ISBN once.
    catalog_table = ws.table("backfill_catalog")
    if not spark.catalog.tableExists(catalog_table):
        records, _ = run_ingest_catalog_archives(ws, archives)
        landed = catalog.select(*schemas.CATALOG_COLUMNS).unionByName(records.select(*schemas.CATALOG_COLUMNS))
        books.best_offers(landed).write.mode("overwrite") \
            .option("path", ws.path("backfill", "catalog")).saveAsTable(catalog_table)
    offers = spark.table(catalog_table)

    if BASE not in _partitions(spark, state_table):
        base = books.raw_to_cleaned(offers, books.best_entries(list_rows))
        _write_week(ws, state_table, "state", base, BASE)

    weeks = edition_dates(docs)
    finished = _partitions(spark, curated_table)
    previous = BASE
    for week in weeks:
        if week in finished:
            previous = week
            continue
        state = spark.table(state_table).where(F.col("run_date") == previous).drop("run_date")
        fetch_id = books.chosen_fetch_id(docs, week)
        snapshot = books.list_snapshot(docs.where(F.col("fetch_id") == F.lit(fetch_id)))
        new_rows = books.raw_to_cleaned(offers, books.best_entries(snapshot))
        _write_week(ws, state_table, "state", books.dedup_by_isbn(state.unionByName(new_rows)), week)
        state = spark.table(state_table).where(F.col("run_date") == week).drop("run_date")
        _write_week(ws, curated_table, "curated", books.curate(state, max_price, min_reviews), week)
        previous = week

    if not weeks:
        return spark.createDataFrame([], "run_date date, isbn10 string, title string, "
                                         "rating2 double, final_price double, "
                                         "reviews_count bigint, published_date string")
    # One best row per week; partial top-1 before the shuffle.
    w = Window.partitionBy("run_date").orderBy(*books.rating_order())
    curated = spark.table(curated_table).where(F.col("run_date").isin(weeks))
    picks = curated.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return picks.select(F.col("run_date").cast("date").alias("run_date"), *PICK_COLUMNS[1:])

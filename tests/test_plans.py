"""Job-level checks: the weekly backfill and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.jobs import books as book_jobs
from zoneflow.jobs import star as star_jobs
from zoneflow.operators import books
from zoneflow.plans.backfill import PICK_COLUMNS, edition_dates, run_backfill_weekly_picks
from zoneflow.plans.books import run_ingest_catalog_archives
from zoneflow.plans.workspace import Workspace
from zoneflow.session import session_conf
from zoneflow.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_equals_recomputing_every_week(spark, test_data_dir, tmp_path, scale):
    data = os.path.join(test_data_dir, scale)
    docs, lists = read_table(spark, data, "list_editions"), read_table(spark, data, "list_rows")
    catalog, archives = read_table(spark, data, "retail_catalog"), read_table(spark, data, "catalog_archives")
    ws = Workspace.create(spark, "backfill", root=str(tmp_path / "ws"))
    got = {r.run_date.isoformat(): tuple(r) for r in
           run_backfill_weekly_picks(ws, docs, lists, catalog, archives).collect()}

    records, _ = run_ingest_catalog_archives(Workspace.create(spark, "x", root=str(tmp_path / "x")),
                                             archives)
    full_catalog = catalog.select(*schemas.CATALOG_COLUMNS).unionByName(
        records.select(*schemas.CATALOG_COLUMNS))
    expected = {}
    weeks = edition_dates(docs)
    for i, week in enumerate(weeks):
        history = lists.select(*schemas.RAW_LIST_COLUMNS)
        for earlier in weeks[: i + 1]:
            history = history.unionByName(books.ingest_lists(docs, earlier).withColumn(
                "row_index", F.col("row_index").cast("string")))
        pick = books.best_book(books.cleaned_to_curated(books.raw_to_cleaned(full_catalog, history)))
        for r in pick.collect():
            expected[week] = (r.isbn10, r.title, r.rating2, r.final_price, r.reviews_count,
                              r.published_date)
    assert {k: v[1:] for k, v in got.items()} == expected
    assert list(run_backfill_weekly_picks(ws, docs, lists, catalog, archives).columns) == PICK_COLUMNS


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_dedup_keeps_one_row_per_isbn_on_both_sides_of_the_join(spark, sf001):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tree = _plan(book_jobs.dedup_by_isbn(spark, sf001)).split("\n\n")[0]
    above, below = tree.split("SortMergeJoin")
    assert "Window" not in above
    assert below.count("WindowGroupLimit") == 4  # before and after the shuffle of each side


def test_no_cartesian_products_or_python_in_core_queries(spark, sf001):
    for fn in (book_jobs.cleaned_to_curated, book_jobs.weekly_pick_per_list, book_jobs.list_churn,
               book_jobs.weeks_on_list, star_jobs.fact_songplays, star_jobs.quality_gate,
               star_jobs.user_level_changes, star_jobs.session_summary):
        plan = _plan(fn(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, fn.__name__
        assert "Python" not in plan and "ArrowEval" not in plan, fn.__name__


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = _plan(book_jobs.filter_budget(spark, sf001))
    assert "PushedFilters: [IsNotNull(isbn10), Not(EqualTo(isbn10,))]" in text
    assert "ReadSchema: struct<isbn10:string,final_price:string,reviews_count:string>" in text


def test_order_by_rating_has_no_single_partition_window_over_rows(spark, sf001):
    plan = _plan(book_jobs.order_by_rating(spark, sf001))
    assert "row_number()" not in plan

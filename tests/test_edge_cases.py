"""Restarts, empty inputs and odd values of the weekly jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow import schemas
from zoneflow.operators import catalog
from zoneflow.plans.books import default_run_date
from zoneflow.sinks.zones import REPLACE_PARTITIONS, create_external_table, publish_table, sync_catalog


@pytest.mark.parametrize("declared", ["by hand", "by an append"])
def test_replacing_one_date_keeps_the_others(spark, ws, declared):
    name, path = ws.table("cleaned"), ws.path("cleaned")
    rows = spark.createDataFrame([("a", "2024-01-07"), ("b", "2024-01-14")], "isbn10 string, published_date string")
    if declared == "by hand":
        rows.write.partitionBy("published_date").parquet(path)
        create_external_table(spark, name, rows.schema, ["published_date"], path)
    else:
        sync_catalog(spark, rows, name, path, ["published_date"])
    sync_catalog(spark, rows.where("isbn10 = 'b'").withColumn("isbn10", F.lit("c")), name, path, ["published_date"], REPLACE_PARTITIONS)
    assert sorted(map(tuple, spark.table(name).collect())) == [("a", "2024-01-07"), ("c", "2024-01-14")]


@pytest.mark.parametrize("statement", ["CREATE TABLE", "INSERT INTO", "CREATE OR REPLACE VIEW"])
def test_stopped_publication_leaves_the_version_before(spark, ws, monkeypatch, statement):
    name, path, sql = ws.table("curated"), ws.path("curated"), type(spark).sql
    rows = spark.createDataFrame([("a", "2024-01-07"), ("b", "2024-01-14")], "isbn10 string, published_date string")

    def publish(isbn):
        publish_table(spark, rows.where(F.col("isbn10") == isbn), name, path, ["published_date"])
        return [r.isbn10 for r in spark.table(name).collect()]

    def stopped(self, query, *args, **named):
        if query.startswith(statement):
            raise KeyboardInterrupt
        return sql(self, query, *args, **named)

    assert publish("a") == ["a"]
    monkeypatch.setattr(type(spark), "sql", stopped)
    with pytest.raises(KeyboardInterrupt):
        publish("b")
    monkeypatch.undo()
    assert [r.isbn10 for r in spark.table(name).collect()] == ["a"]
    assert [publish(x) for x in "bab"] == [["b"], ["a"], ["b"]]


def test_no_valid_document_means_no_run(spark):
    schema = T.StructType().add("fetch_id", "long").add("request_date", "string").add("results", schemas.RESULTS)
    assert default_run_date(spark.createDataFrame([(1, "2024-01-01", None)], schema)) == "9999-12-31"


def test_isbn_with_a_line_break_is_bad(spark):
    row = spark.createDataFrame([("123456789X",), ("123456789X\n",)], "isbn string")
    assert [r[0] for r in row.select(F.col("isbn").rlike(catalog.ISBN10_SHAPE)).collect()] == [True, False]


def test_price_changes_leave_out_empty_scrape_times(spark):
    values = [{"asin": "B1", "isbn10": "1", "final_price": p, "scraped_at": t} for p, t in (("5", ""), ("6", "2024-01-01T00:00:00"))]
    rows = spark.createDataFrame([tuple(v.get(c, "") for c in schemas.CATALOG_COLUMNS) for v in values], schemas.RAW_CATALOG)
    assert [(r.price, r.previous_price) for r in catalog.price_changes(rows).collect()] == [(6.0, None)]

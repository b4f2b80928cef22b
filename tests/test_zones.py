"""Sources and sinks: CSV snapshots, Parquet zones, catalog tables, archives, documents."""

from __future__ import annotations

import csv
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import books
from zoneflow.plans import books as book_jobs
from zoneflow.plans.catalog_merge import run_upsert_catalog
from zoneflow.sinks.csv_snapshot import write_csv_snapshot
from zoneflow.sinks.zones import REPLACE_PARTITIONS, create_external_table, sync_catalog, \
    write_partitioned_parquet
from zoneflow.sources.csv_zone import read_list_snapshots, read_raw_catalog
from zoneflow.sources.documents import read_list_overview

# Made-up snapshot rows with the awkward text the landed files hold.
ODD_TEXT = ['a "q", b', "line one\nline two", "", "  padded  ", "Ünïcødé 書名", "x,y", '""', "\r\n"]


def _snapshot(spark):
    rows = [(str(i), "17", "List", "WEEKLY", "T", "A", t, "u", "000000001X", "2023-10-01")
            for i, t in enumerate(ODD_TEXT)]
    return spark.createDataFrame(rows, schemas.RAW_LISTS)


def test_csv_snapshot_round_trip_keeps_text(spark, tmp_path):
    target = str(tmp_path / "snap")
    df = _snapshot(spark)
    write_csv_snapshot(df.limit(1), target)
    write_csv_snapshot(df, target, single_file=True)
    back = read_list_snapshots(spark, target)
    assert sorted(back.collect()) == sorted(df.collect())
    with open(next((tmp_path / "snap").glob("*.csv")), encoding="utf-8") as fh:
        header = fh.readline().rstrip("\n").split(",")
    assert header[0] == "" and header[1:] == schemas.RAW_LIST_COLUMNS[1:]


def test_csv_zone_reads_nested_folders_and_pandas_quoting(spark, tmp_path):
    for i, folder in enumerate(["2023/09", "2023/10/late"]):
        p = tmp_path / "zone" / folder
        p.mkdir(parents=True)
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        w.writerow([""] + schemas.RAW_LIST_COLUMNS[1:])
        w.writerow([0, "1", "L", "WEEKLY", "T", "A", ODD_TEXT[i], "u", "0000000001", "2023-10-01"])
        (p / f"f{i}.csv").write_text(buf.getvalue(), encoding="utf-8")
    got = read_list_snapshots(spark, str(tmp_path / "zone")).collect()
    assert sorted(r.description for r in got) == sorted(ODD_TEXT[:2])


def test_csv_zone_rejects_reordered_header(spark, tmp_path):
    p = tmp_path / "zone"
    p.mkdir()
    cols = [""] + schemas.RAW_LIST_COLUMNS[1:]
    swapped = cols[:1] + [cols[2], cols[1]] + cols[3:]
    (p / "a.csv").write_text(",".join(cols) + "\n" + ",".join(["0"] + ["v"] * 9) + "\n")
    (p / "b.csv").write_text(",".join(swapped) + "\n" + ",".join(["0"] + ["w"] * 9) + "\n")
    with pytest.raises(Exception):
        read_list_snapshots(spark, str(p)).collect()


def _cleaned_rows(spark):
    data = [("0000000001", 5.0, "4.5 out of 5 stars", 20000, "1", "L", "WEEKLY", "T", "A", "",
             "u", "0000000001", "4.5", f"2023-10-0{d}") for d in (1, 2, 3)]
    return spark.createDataFrame(data, schemas.CLEANED.simpleString().replace(
        "published_date:date", "published_date:string")).withColumn(
        "published_date", F.to_date("published_date")).withColumn(
        "final_price", F.col("final_price").cast("float"))


def test_replace_one_partition_keeps_others(spark, tmp_path):
    path = str(tmp_path / "cleaned")
    df = _cleaned_rows(spark)
    write_partitioned_parquet(df, path)
    again = df.where(F.col("published_date") == "2023-10-03").withColumn("title", F.lit("NEW"))
    write_partitioned_parquet(again, path, mode=REPLACE_PARTITIONS)
    back = spark.read.parquet(path)
    assert back.count() == 3
    assert {r.published_date.day: r.title for r in back.collect()} == {1: "T", 2: "T", 3: "NEW"}
    assert sorted(p.name for p in (tmp_path / "cleaned").iterdir() if p.is_dir()) == [
        "published_date=2023-10-01", "published_date=2023-10-02", "published_date=2023-10-03"]


def test_sync_catalog_adds_column_and_partition(spark, ws):
    table, path = ws.table("cleaned"), ws.path("cleaned")
    df = _cleaned_rows(spark)
    sync_catalog(spark, df.where("published_date < '2023-10-03'"), table, path, ["published_date"])
    sync_catalog(spark, df.where("published_date = '2023-10-03'").withColumn("load_tag", F.lit("late")),
                 table, path, ["published_date"])
    rows = spark.table(table).collect()
    assert len(rows) == 3
    assert {r.published_date.day: r.load_tag for r in rows} == {1: None, 2: None, 3: "late"}


def test_external_tables_see_existing_partitions(spark, ws):
    path = ws.path("cleaned")
    write_partitioned_parquet(_cleaned_rows(spark), path)
    create_external_table(spark, ws.table("list_books_cleaned"), schemas.CLEANED,
                          ["published_date"], path)
    assert spark.table(ws.table("list_books_cleaned")).count() == 3


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_archives_land_readable_csv_and_quarantine_the_rest(spark, ws):
    # Made-up catalogue rows, written the way a CSV export quotes them.
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(schemas.CATALOG_COLUMNS)
    rows = [["B0001", "000000001X", 'Say "hi", twice', "Brand", "9.99", "", "USD",
             "4.6 out of 5 stars", "16000", "", '["Books", "Poetry"]', "two\nlines", "u", "2024-01-01T00:00:00Z"],
            ["B0002", "", "T", "", "", "", "", "", "", "", "", "", "", ""]]
    for r in rows:
        w.writerow(r)
    good = _zip({"drop/Catalog.CSV": buf.getvalue().encode("utf-8"), "README.txt": b"read me"})
    broken = good[: len(good) // 2]
    archives = spark.createDataFrame([(1, "a.zip", bytearray(good)), (2, "b.zip", bytearray(broken))],
                                     "archive_id bigint, file_name string, content binary")
    records, quarantine = book_jobs.run_ingest_catalog_archives(ws, archives)
    got = sorted(tuple(r) for r in records.collect())
    assert got == sorted((1, "drop/Catalog.CSV", *r) for r in rows)
    assert [(r.archive_id, r.file_name) for r in quarantine.collect()] == [(2, "b.zip")]


def test_upsert_keeps_latest_and_is_idempotent(spark, ws):
    def rec(asin, scraped, price):
        return tuple({"asin": asin, "scraped_at": scraped, "final_price": price}.get(c, "")
                     for c in schemas.CATALOG_COLUMNS)
    first = spark.createDataFrame([rec("A", "2024-01-01T00:00:00Z", "1"), rec("B", None, "2")],
                                  schemas.RAW_CATALOG)
    later = spark.createDataFrame([rec("A", "2024-02-01T00:00:00Z", "3"), rec("A", "2023-01-01T00:00:00Z", "4"),
                                   rec("C", "2024-01-01T00:00:00Z", "5"), rec(None, "2025", "6")],
                                  schemas.RAW_CATALOG)
    table = ws.table("catalog_current")
    run_upsert_catalog(ws, table, first)
    run_upsert_catalog(ws, table, later)
    once = sorted((r.asin, r.final_price) for r in spark.table(table).collect())
    assert once == [("A", "3"), ("B", "2"), ("C", "5")]
    run_upsert_catalog(ws, table, later)
    assert sorted((r.asin, r.final_price) for r in spark.table(table).collect()) == once


def test_list_overview_quarantines_bad_documents(spark, tmp_path):
    land = tmp_path / "docs"
    land.mkdir()
    good = {"results": {"published_date": "2023-10-01", "lists": [
        {"list_id": 1, "list_name": "Fiction", "updated": "WEEKLY", "books": [
            {"title": "SALT", "description": "", "amazon_product_url": "u", "primary_isbn10": "000000010X"}]}]}}
    (land / "101.json").write_text(json.dumps(good, indent=2))
    (land / "102.json").write_text(json.dumps({"status": "ERROR"}))
    (land / "103.json").write_text(json.dumps({"results": {"lists": []}}))
    (land / "104.json").write_text("<html>gateway timeout</html>")  # made up: a broken fetch
    quarantine = str(tmp_path / "bad")
    got = read_list_overview(spark, str(land), quarantine).collect()
    assert [r.fetch_id for r in got] == [101]
    assert got[0].lists[0].books[0].author is None
    assert sorted(r.fetch_id for r in spark.read.parquet(quarantine).collect()) == [102, 103, 104]
    flat = books.flatten_lists(spark.createDataFrame(
        [(101, None, None, (got[0].published_date, got[0].lists))],
        "fetch_id bigint, fetched_at timestamp_ntz, request_date string, results "
        + schemas.RESULTS.simpleString()))
    assert flat.count() == 1


def test_raw_catalog_reader_keeps_empty_text(spark, tmp_path):
    p = tmp_path / "cat"
    p.mkdir()
    (p / "c.csv").write_text(",".join(schemas.CATALOG_COLUMNS) + "\n" + "A" + "," * 13 + "\n")
    row = read_raw_catalog(spark, str(p)).first()
    assert row.asin == "A" and row.isbn10 == "" and row.scraped_at == ""


def test_csv_zone_takes_expected_header_from_first_file(spark, tmp_path):
    from zoneflow.sources.csv_zone import read_csv_zone
    p = tmp_path / "zone"
    (p / "b").mkdir(parents=True)
    (p / "a.csv").write_text(",x,y\n0,1,2\n")
    (p / "b" / "c.csv").write_text(",x,y\n0,3,4\n")
    got = read_csv_zone(spark, str(p), index_column="row_index")
    assert got.columns == ["row_index", "x", "y"] and got.count() == 2
    (p / "b" / "d.csv").write_text(",y,x\n0,5,6\n")
    with pytest.raises(Exception):
        read_csv_zone(spark, str(p), index_column="row_index").collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_records_equal_python_unzip(spark, test_data_dir, scale):
    import os
    from collections import Counter

    import pandas as pd

    from zoneflow.jobs import books as book_queries

    data = os.path.join(test_data_dir, scale)
    archives = pd.read_parquet(os.path.join(data, "catalog_archives.parquet"))
    expected = []
    for archive_id, content in zip(archives.archive_id, archives.content):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                if zf.testzip() is not None:
                    continue
                for info in zf.infolist():
                    if info.filename.lower().endswith(".csv"):
                        records = list(csv.reader(io.StringIO(zf.read(info).decode("utf-8"), newline="")))
                        expected += [(int(archive_id), info.filename,
                                      *[r[i] if i < len(r) else None for i in range(14)])
                                     for r in records[1:]]
        except zipfile.BadZipFile:
            continue
    got = [tuple(r) for r in book_queries.ingest_catalog_archives(spark, data).collect()]
    assert Counter(got) == Counter(expected) and expected


def test_archives_landed_as_files(spark, ws, tmp_path):
    from zoneflow.sources.archives import read_binary_archives
    folder = tmp_path / "drops" / "2024"
    folder.mkdir(parents=True)
    header = ",".join(schemas.CATALOG_COLUMNS) + "\n"
    (folder / "drop-1.zip").write_bytes(_zip({"a.csv": (header + "A1" + "," * 13 + "\n").encode()}))
    (folder / "notes.txt").write_text("not an archive")
    archives = read_binary_archives(spark, str(tmp_path / "drops"))
    assert [r.file_name for r in archives.collect()] == ["drop-1.zip"]
    records, quarantine = book_jobs.run_ingest_catalog_archives(ws, archives)
    assert [(r.member, r.asin) for r in records.collect()] == [("a.csv", "A1")]
    assert quarantine.count() == 0


def test_landed_members_keep_negative_archive_ids(spark, ws):
    good = _zip({"a.csv": (",".join(schemas.CATALOG_COLUMNS) + "\nA1" + "," * 13 + "\n").encode()})
    archives = spark.createDataFrame([(-42, "neg.zip", bytearray(good))],
                                     "archive_id bigint, file_name string, content binary")
    records, _ = book_jobs.run_ingest_catalog_archives(ws, archives)
    assert [(r.archive_id, r.member, r.asin) for r in records.collect()] == [(-42, "a.csv", "A1")]


def test_sync_catalog_replaces_only_written_dates(spark, ws):
    from zoneflow.sinks.zones import REPLACE_PARTITIONS as REPLACE
    table, path = ws.table("cleaned_replace"), ws.path("cleaned_replace")
    df = _cleaned_rows(spark)
    sync_catalog(spark, df, table, path, ["published_date"], mode=REPLACE)
    again = df.where(F.col("published_date") == "2023-10-03").withColumn("title", F.lit("NEW"))
    sync_catalog(spark, again, table, path, ["published_date"], mode=REPLACE)
    rows = spark.table(table).collect()
    assert {r.published_date.day: r.title for r in rows} == {1: "T", 2: "T", 3: "NEW"} and len(rows) == 3
    assert len(spark.sql(f"SHOW PARTITIONS {table}").collect()) == 3


def test_cleaning_reads_raw_csv_folders(spark, ws, tmp_path):
    """A short catalogue record is kept; a file with reordered columns stops the job."""
    raw, lists = tmp_path / "catalog", tmp_path / "lists"
    raw.mkdir(), lists.mkdir()
    values = {"asin": "A1", "isbn10": "000000001X", "final_price": "9.5", "rating": "4.5 out of 5"}
    header = ",".join(schemas.CATALOG_COLUMNS)
    full = ",".join(values.get(c, "") for c in schemas.CATALOG_COLUMNS)
    last = max(schemas.CATALOG_COLUMNS.index(c) for c in values)
    short = ",".join(full.split(",")[:last + 1])
    (raw / "a.csv").write_text(f"{header}\n{full}\n{short}\n")
    entry = {"isbn10": "000000001X", "title": 'Two\n""lines""', "published_date": "2024-01-07"}
    (lists / "2024.csv").write_text("," + ",".join(schemas.RAW_LIST_COLUMNS[1:]) + "\n0,"
                                    + ",".join(f'"{entry.get(c, "")}"' for c in schemas.RAW_LIST_COLUMNS[1:]) + "\n")
    table = book_jobs.run_raw_zones_to_cleaned(ws, str(raw), str(lists))
    got = spark.table(table).collect()
    assert [(r.title, r.final_price, r.rating2) for r in got] == [('Two\n"lines"', 9.5, "4.5")] * 2
    (raw / "b.csv").write_text(",".join(reversed(schemas.CATALOG_COLUMNS)) + "\n" + full + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        book_jobs.run_raw_zones_to_cleaned(ws, str(raw), str(lists))
    assert spark.table(table).count() == 2

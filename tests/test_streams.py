"""Streams over small made-up landed files: restarts, replays, late and repeated events."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.plans import books as book_jobs
from zoneflow.streaming import lists as list_streams

DAY = 86_400_000
T0 = 1704067200000  # 2024-01-01 00:00:00 UTC


def ev(ts, session, item, page="NextSong", artist="Band", length=200.5, day="2024-01-01"):
    return {"ts": ts, "userId": session % 3 + 1, "firstName": "F", "lastName": "L", "gender": "M",
            "level": "free", "sessionId": session, "itemInSession": item, "location": "Town, AA",
            "userAgent": "Agent", "artist": artist, "song": "Tune", "length": length, "page": page,
            "auth": "Logged In", "method": "PUT", "status": 200, "registration": 1,
            "source_file": f"log_data/2024/01/{day}-events.json"}


def write_day(root, day, records):
    path = os.path.join(root, "log_data", "2024", "01", f"{day}-events.json")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records) + "\n")


def days():
    d1 = [ev(T0 + 1000 * i, 1, i, day="2024-01-01") for i in range(4)]
    d2 = [ev(T0 + DAY + 1000 * i, 2, i, day="2024-01-02") for i in range(3)]
    d2.append(dict(d1[0], source_file="log_data/2024/01/2024-01-02-events.json"))  # copy, next file
    d4 = [ev(T0 + 3 * DAY + 5000, 4, 0, day="2024-01-04"),
          ev(T0 + 3600_000, 1, 9, day="2024-01-04"),  # three days late
          ev(T0 + 3 * DAY + 6000, 4, 1, page="Home", day="2024-01-04")]
    d4.append(dict(d4[0]))  # an exact repeat inside one file
    return [("2024-01-01", d1), ("2024-01-02", d2), ("2024-01-04", d4)]


def all_rows(spark):
    rows = [r for _, recs in days() for r in recs]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.PLAY_EVENTS.fields) for r in rows],
                                 schemas.PLAY_EVENTS)


def test_incremental_lists_process_each_file_once(spark, ws, tmp_path):
    land, table = tmp_path / "land", ws.table("list_books_cleaned")
    land.mkdir()
    catalog = spark.createDataFrame(
        [tuple({"asin": "B1", "isbn10": "000000001X", "final_price": "9.5"}.get(c, "")
               for c in schemas.CATALOG_COLUMNS)], schemas.RAW_CATALOG)

    def document(title):
        return {"results": {"published_date": "2024-01-07", "lists": [
            {"list_id": 3, "list_name": "Fiction", "updated": "WEEKLY",
             "books": [{"title": title, "primary_isbn10": "000000001X"}]}]}}

    def run():
        list_streams.run_incremental_list_ingest(spark, str(land), catalog, table, ws.path("cleaned"),
                                                 str(tmp_path / "bad"), str(tmp_path / "ckpt"))

    (land / "1001.json").write_text(json.dumps(document("FIRST")))
    (land / "1002.json").write_text(json.dumps({"results": None}))
    run()
    (land / "1001.json").write_text(json.dumps(document("REWRITTEN")))  # same name: not again
    (land / "1003.json").write_text(json.dumps(document("FIRST")))      # a repeated fetch: again
    run()
    run()
    got = list_streams.read_cleaned(spark, table).collect()
    assert sorted(r.title for r in got) == ["FIRST", "FIRST"]
    assert got[0].list_id == "3" and got[0].author == "" and got[0].final_price == 9.5
    assert [r.fetch_id for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [1002]


def test_full_and_incremental_cleaning_share_one_table(spark, ws, tmp_path):
    """Built, added to, built again and added to: the curated books are those of one batch over everything."""
    land = tmp_path / "land"
    land.mkdir()
    offers = [{"asin": f"B{i}", "isbn10": f"00000000{i}X", "final_price": "9.5", "rating": "4 of 5", "reviews_count": "20000"} for i in range(4)]
    catalog = spark.createDataFrame([tuple(r.get(c, "") for c in schemas.CATALOG_COLUMNS) for r in offers], schemas.RAW_CATALOG)
    entry = {"isbn10": "000000000X", "title": "OLD", "published_date": "2024-01-07"}
    lists = spark.createDataFrame([tuple(entry.get(c, "") for c in schemas.RAW_LIST_COLUMNS)], ", ".join(f"{c} string" for c in schemas.RAW_LIST_COLUMNS))
    table, documents = ws.table(book_jobs.CLEANED_TABLE), []

    def build():
        assert book_jobs.run_raw_to_cleaned(ws, catalog, lists) == table

    def add(number):
        books = [{"title": f"NEW{number}", "primary_isbn10": f"00000000{number}X"}]
        documents.append((number, {"published_date": "2024-01-07", "lists": [{"list_id": 3, "books": books}]}))
        (land / f"{number}.json").write_text(json.dumps({"results": documents[-1][1]}))
        list_streams.run_incremental_list_ingest(spark, str(land), catalog, table, ws.path("cleaned"), str(tmp_path / "bad"), str(tmp_path / "ckpt"))

    build(), add(1), build(), add(2), build()
    assert sorted(r.title for r in list_streams.read_cleaned(spark, table).collect()) == ["NEW1", "NEW2", "OLD"]
    curated = spark.table(book_jobs.run_cleaned_to_curated(ws))
    assert sorted(r.title for r in curated.collect()) == ["NEW1", "NEW2", "OLD"]
    add(3)
    assert spark.table(book_jobs.run_cleaned_to_curated(ws)).count() == 4

"""Book operators on small rows built here (all names and numbers are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import books
from zoneflow.plans import books as book_jobs

LIST_COLS = schemas.RAW_LIST_COLUMNS
CAT_COLS = schemas.CATALOG_COLUMNS


def lists_df(spark, rows):
    """rows: dicts over the raw list columns; unspecified text is ''."""
    full = [tuple(r.get(c, "") for c in LIST_COLS) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_LISTS)


def catalog_df(spark, rows):
    full = [tuple(r.get(c, "") for c in CAT_COLS) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_CATALOG)


def doc(fetch_id, published_date, lists, fetched_at=dt.datetime(2024, 1, 1), request_date="2024-01-01"):
    return (fetch_id, fetched_at, request_date,
            None if published_date is None and lists is None else (published_date, lists))


DOC_SCHEMA = ("fetch_id bigint, fetched_at timestamp_ntz, request_date string, results struct<"
              "published_date:string,lists:array<struct<list_id:bigint,list_name:string,"
              "updated:string,books:array<struct<rank:bigint,title:string,author:string,"
              "description:string,amazon_product_url:string,primary_isbn10:string>>>>>")


def book(title, isbn, author="A. Writer", description=""):
    return (1, title, author, description, f"https://example.org/dp/{isbn}", isbn)


def test_flatten_counts_books_and_numbers_them(spark):
    docs = spark.createDataFrame([
        doc(1, "2024-01-07", [(10, "Fiction", "WEEKLY", [book("A", "000000001X"), book("B", "0000000028")]),
                              (11, "Essays", "MONTHLY", []),
                              (12, "Poems", "WEEKLY", None),
                              (13, "Kids", "WEEKLY", [book("C", None, author=None)])]),
        doc(2, None, None),
    ], DOC_SCHEMA)
    flat = books.flatten_lists(docs).orderBy("row_index").collect()
    assert [(r.list_pos, r.book_pos, r.row_index, r.title) for r in flat] == [
        (0, 0, 0, "A"), (0, 1, 1, "B"), (3, 0, 2, "C")]
    assert flat[2].author is None and flat[2].isbn10 is None


def test_select_edition_takes_earliest_on_or_after(spark):
    docs = spark.createDataFrame([
        doc(1, "2023-09-24", []), doc(2, "2023-10-01", []), doc(3, "2023-10-08", []),
        doc(4, "2023-10-01", [], fetched_at=dt.datetime(2023, 10, 2)), doc(5, None, None),
    ], DOC_SCHEMA)
    got = books.select_edition(docs, "2023-09-25").orderBy("fetch_id").collect()
    assert [(r.fetch_id, r.published_date) for r in got] == [(2, dt.date(2023, 10, 1)),
                                                            (4, dt.date(2023, 10, 1))]
    assert books.select_edition(docs, "2023-10-09").count() == 0


def test_ingest_lists_uses_latest_fetch_and_blanks_nulls(spark):
    docs = spark.createDataFrame([
        doc(1, "2023-10-01", [(7, "Fiction", "WEEKLY", [book("OLD", "0000000001")])],
            fetched_at=dt.datetime(2023, 10, 1)),
        doc(2, "2023-10-01", [(7, "Fiction", "WEEKLY", [book("NEW", "0000000002", author=None)])],
            fetched_at=dt.datetime(2023, 10, 2)),
    ], DOC_SCHEMA)
    rows = books.ingest_lists(docs, "2023-09-30").collect()
    assert len(rows) == 1 and rows[0].title == "NEW" and rows[0].author == ""
    assert rows[0].list_id == "7" and rows[0].row_index == 0


def test_ingest_job_fails_without_edition(spark, ws):
    docs = spark.createDataFrame([doc(1, "2023-10-01", [])], DOC_SCHEMA)
    with pytest.raises(book_jobs.NoEditionError):
        book_jobs.run_ingest_lists(ws, docs, "2023-12-01")


def test_join_multiplies_and_ignores_empty_keys(spark):
    cat = catalog_df(spark, [{"isbn10": "0000000001", "final_price": "1"},
                             {"isbn10": "0000000001", "final_price": "2"},
                             {"isbn10": ""}, {"isbn10": None},
                             {"isbn10": "000000001x"}])
    lst = lists_df(spark, [{"isbn10": "0000000001", "list_id": str(i)} for i in range(3)]
                   + [{"isbn10": ""}, {"isbn10": "0000000001 "}, {"isbn10": "000000001X"}])
    joined = books.join_isbn(cat, lst)
    assert joined.count() == 6
    assert joined.columns == ["isbn10_left", "final_price", "rating", "reviews_count"] + LIST_COLS[1:]


def _cleaned(spark, rows):
    """Cleaned rows from (isbn, date, price, reviews, rating, description, list_id) tuples."""
    data = [(isbn, price, f"{rating} out of 5 stars", reviews, list_id, "L", "WEEKLY", "T", "A",
             desc, "u", isbn, rating, date)
            for isbn, date, price, reviews, rating, desc, list_id in rows]
    schema = ("isbn10_left string, final_price string, rating string, reviews_count string, "
              "list_id string, list_name string, list_updated string, title string, author string, "
              "description string, url string, isbn10 string, rating2 string, published_date string")
    raw = spark.createDataFrame(data, schema)
    return books.map_cleaned_schema(raw.drop("rating2"))


def test_budget_boundaries(spark):
    rows = [("a", "2023-10-01", p, r, "4.5", "", "1")
            for p, r in [("9.99", "15001"), ("9.99", "15000"), ("10.00", "15001"),
                         ("9.9999999", "15001"), (None, "15001"), ("9.99", None)]]
    kept = books.filter_budget(_cleaned(spark, rows)).collect()
    assert len(kept) == 1 and kept[0].reviews_count == 15001


def test_dedup_prefers_newest_then_filters(spark):
    rows = [("x", "2023-09-24", "4.60", "20000", "4.9", "old cheap", "1"),
            ("x", "2023-10-01", "12.00", "20000", "4.9", "new dear", "1"),
            ("y", "2023-10-01", "5.00", "20000", "4.1", "short", "9"),
            ("y", "2023-10-01", "5.00", "20000", "4.1", "a longer text", "8"),
            ("z", "2023-10-01", "5.00", "20001", "4.2", "", "2"),
            ("z", "2023-10-01", "5.00", "20002", "4.2", "", "3")]
    cleaned = _cleaned(spark, rows)
    dedup = {r.isbn10: r for r in books.dedup_by_isbn(cleaned).collect()}
    assert dedup["x"].description == "new dear"
    assert dedup["y"].description == "a longer text"
    assert dedup["z"].reviews_count == 20002
    curated = {r.isbn10 for r in books.cleaned_to_curated(cleaned).collect()}
    assert curated == {"y", "z"}


def test_dedup_ignores_input_order(spark):
    rows = [("x", f"2023-10-0{d}", f"{p}.00", "20000", "4.5", "", str(l))
            for d in (1, 8) for p in (5, 6) for l in (1, 2)]
    cleaned = _cleaned(spark, rows)
    a = books.dedup_by_isbn(cleaned).collect()
    b = books.dedup_by_isbn(cleaned.repartition(7).orderBy(F.rand(3))).collect()
    assert a == b and a[0].published_date == dt.date(2023, 10, 8) and a[0].list_id == "1"


def test_curated_widens_floats_exactly(spark):
    rows = [("0385376715", "2023-10-01", "8.55", "18752", "4.9", "", "7")]
    r = books.cleaned_to_curated(_cleaned(spark, rows)).first()
    assert r.rating2 == 4.900000095367432 and r.final_price == 8.550000190734863
    assert r.published_date == "2023-10-01"
    assert books.cleaned_to_curated(_cleaned(spark, rows)).columns == \
        [f.name for f in schemas.CURATED.fields]


def test_order_and_pick_ties_nulls_and_empty(spark):
    rows = [("b", "2023-10-01", "5", "20000", "4.5", "", "1"),
            ("a", "2023-10-01", "5", "20000", "4.5", "", "1"),
            ("c", "2023-10-01", "5", "20000", "n/a", "", "1"),
            ("d", "2023-10-01", "5", "20000", "4.7", "", "1")]
    curated = books.cleaned_to_curated(_cleaned(spark, rows))
    ordered = [(r.position, r.isbn10) for r in books.order_by_rating(curated).orderBy("position").collect()]
    assert ordered == [(1, "d"), (2, "a"), (3, "b"), (4, "c")]
    assert [r.isbn10 for r in books.pick_best_book(curated, 2).orderBy("position").collect()] == ["d", "a"]
    assert books.pick_best_book(curated.where("false"), 1).count() == 0


def test_weekly_pick_per_list(spark):
    rows = [("a", "2023-10-01", "5", "20000", "4.5", "", "1"),
            ("b", "2023-10-01", "5", "20000", "4.8", "", "1"),
            ("c", "2023-10-01", "50", "20000", "5.0", "", "1"),
            ("d", "2023-10-01", "5", "20000", "4.1", "", "2")]
    got = {(r.list_id, r.isbn10) for r in books.weekly_pick_per_list(_cleaned(spark, rows)).collect()}
    assert got == {("1", "b"), ("2", "d")}


def test_global_position_is_gapless(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(6)
    from zoneflow.operators.ranking import with_global_position
    got = with_global_position(df, [F.col("k").desc()]).select("position", "k").collect()
    assert sorted(r.position for r in got) == list(range(1, 5001))
    assert all(r.position == 5000 - r.k for r in got)


def test_weekly_pick_without_due_edition_has_no_row(spark, ws):
    docs = spark.createDataFrame([doc(1, "2023-10-01", [])], DOC_SCHEMA)
    lists = lists_df(spark, [])
    cat = catalog_df(spark, [])
    archives = spark.createDataFrame([], "archive_id bigint, file_name string, content binary")
    assert book_jobs.run_weekly_pick(ws, docs, lists, cat, archives, "2024-01-01").count() == 0


def test_hot_isbn_with_a_third_of_rows(spark):
    # Made-up rows: one ISBN carries a third of all list rows and two catalogue offers.
    n = 30000
    lst = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("000000001X"))
        .otherwise(F.format_string("%010d", F.col("id"))).alias("isbn10"),
        (F.col("id") % 40).cast("string").alias("list_id"),
        F.format_string("2023-%02d-01", (F.col("id") % 12 + 1).cast("int")).alias("published_date"),
        F.col("id").cast("string").alias("row_index"))
    for c in ["list_name", "list_updated", "title", "author", "description", "url"]:
        lst = lst.withColumn(c, F.lit(c))
    cat = catalog_df(spark, [{"isbn10": "000000001X", "final_price": "5.00", "reviews_count": "20000",
                              "rating": "4.5 out of 5 stars"},
                             {"isbn10": "000000001X", "final_price": "6.00", "reviews_count": "20000",
                              "rating": "4.9 out of 5 stars"},
                             {"isbn10": "0000000001", "final_price": "7.00", "reviews_count": "9"}])
    cleaned = books.raw_to_cleaned(cat, lst)
    assert cleaned.count() == 2 * (n // 3) + 1
    hot = books.dedup_by_isbn(cleaned).where(F.col("isbn10") == "000000001X").collect()
    assert len(hot) == 1
    # Hot rows fall in months 1, 4, 7 and 10; their list ids in October are 1, 5, 9, ..., 37.
    assert hot[0].published_date == dt.date(2023, 10, 1) and hot[0].final_price == 5.0
    assert hot[0].list_id == "1"  # smallest list_id text among the newest, cheapest rows


def test_sample_edition_golden_values(spark):
    # Ten rows of one published edition: isbn, list_id, price, reviews, rating, description.
    sample = [("074324754X", "4", "13.15", "16213", "4.6", "d"),
              ("125030170X", "17", "13.32", "92537", "4.5", "d"),
              ("1501110365", "17", "9.47", "45404", "4.7", "d"),
              ("1501161938", "17", "9.42", "39573", "4.6", "d"),
              ("1250144051", "10015", "4.41", "10216", "4.7", "d"),
              ("0547577311", "10015", "7.64", "13442", "4.8", "d"),
              ("0374533555", "4", "11.29", "22138", "4.6", "a longer description"),
              ("0385376715", "7", "8.55", "18752", "4.9", "d"),
              ("0374533555", "532", "11.29", "22138", "4.6", ""),
              ("1538724731", "17", "13.08", "42924", "4.6", "d")]
    cleaned = _cleaned(spark, [(i, "2023-10-01", p, r, rt, desc, lid)
                               for i, lid, p, r, rt, desc in sample])
    assert books.dedup_by_isbn(cleaned).count() == 9
    assert books.dedup_by_isbn(cleaned).where("isbn10 = '0374533555'").first().list_id == "4"
    curated = books.cleaned_to_curated(cleaned)
    got = {r.isbn10: (r.rating2, r.final_price, r.reviews_count) for r in curated.collect()}
    assert got == {"1501110365": (4.699999809265137, 9.470000267028809, 45404),
                   "1501161938": (4.599999904632568, 9.420000076293945, 39573),
                   "0385376715": (4.900000095367432, 8.550000190734863, 18752)}
    assert books.pick_best_book(curated).first().isbn10 == "0385376715"

"""Queries without oracle SQL, checked against plain pandas over the test tables."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from zoneflow import schemas
from zoneflow.jobs import books as book_jobs
from zoneflow.jobs import star as star_jobs


def _pd(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, test_data_dir):
    return os.path.join(test_data_dir, request.param)


def _bag(rows):
    return Counter(tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in r) for r in rows)


def _valid_docs(data):
    ed = _pd(data, "list_editions")
    ok = ed.results.map(lambda r: r is not None and r["published_date"] is not None
                        and r["lists"] is not None)
    return ed[ok]


def _due_fetch(data):
    """(run date, chosen fetch) as the weekly run picks them: latest request date, then the
    earliest edition on or after it, then its latest fetch and highest fetch id."""
    ed = _valid_docs(data)
    run_date = max(ed.request_date)
    ed = ed.assign(d=ed.results.map(lambda r: r["published_date"]))
    due = ed[ed.d >= run_date]
    edition = min(due.d)
    chosen = due[due.d == edition].sort_values(["fetched_at", "fetch_id"]).iloc[-1]
    return run_date, edition, due[due.d == edition], chosen


def test_select_edition(spark, data):
    _, edition, fetches, _ = _due_fetch(data)
    got = sorted((r.fetch_id, r.published_date.isoformat()) for r in
                 book_jobs.select_edition(spark, data).collect())
    assert got == sorted((int(f), edition) for f in fetches.fetch_id)


def test_ingest_lists_and_row_index(spark, data):
    _, _, _, chosen = _due_fetch(data)
    expected, raw_isbns = [], {}
    for lst in chosen.results["lists"]:
        for b in (lst["books"] if lst["books"] is not None else []):
            i = len(expected)
            raw_isbns[i] = b["primary_isbn10"]
            text = [str(lst["list_id"]) if lst["list_id"] is not None else "", lst["list_name"],
                    lst["updated"], b["title"], b["author"], b["description"],
                    b["amazon_product_url"], b["primary_isbn10"], chosen.results["published_date"]]
            expected.append((i, *["" if v is None else v for v in text]))
    got = [tuple(r) for r in book_jobs.ingest_lists(spark, data).collect()]
    assert sorted(got) == sorted(expected)
    numbered = {r.row_index: r.isbn10 for r in book_jobs.snapshot_row_index(spark, data).collect()
                if r.fetch_id == chosen.fetch_id}
    assert numbered == raw_isbns


def test_csv_snapshot_round_trip_equals_table(spark, data):
    got = [tuple(r) for r in book_jobs.write_csv_snapshot_roundtrip(spark, data).collect()]
    assert _bag(got) == _bag(_pd(data, "list_rows")[schemas.RAW_LIST_COLUMNS].itertuples(index=False))


def test_sync_catalog_tags_only_the_latest_date(spark, data):
    got = book_jobs.sync_catalog_late_column(spark, data)
    cleaned = book_jobs.raw_to_cleaned(spark, data)
    latest = max(r[0] for r in cleaned.select("published_date").collect() if r[0] is not None)
    rows = got.collect()
    assert len(rows) == cleaned.count()
    assert all((r.load_tag == "late") == (r.published_date == latest) for r in rows)


def test_upsert_keeps_latest_scrape_per_asin(spark, data):
    records = pd.concat([
        _pd(data, "retail_catalog")[schemas.CATALOG_COLUMNS],
        book_jobs.ingest_catalog_archives(spark, data).toPandas()[schemas.CATALOG_COLUMNS]])
    records = records[records.asin.notna()]
    expected = {}
    for asin, g in records.groupby("asin"):
        rows = [tuple(r) for r in g.itertuples(index=False)]
        best_time = max((r[13] for r in rows if r[13] is not None), default=None)
        cands = [r for r in rows if r[13] == best_time]
        # ties: smallest columns in table order, NULL last
        expected[asin] = min(cands, key=lambda r: [(v is None, v or "") for v in r])
    got = {r.asin: tuple(r) for r in book_jobs.upsert_catalog_offers(spark, data).collect()}
    assert got == expected


def test_quarantine_flags(spark, data):
    rc = _pd(data, "retail_catalog")
    num = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")

    def trimmed(v):
        return None if v is None else v.strip(" \t\n\r\f\x0b")

    expected = []
    for r in rc.itertuples(index=False):
        price, reviews = trimmed(r.final_price), trimmed(r.reviews_count)
        rating2 = None if r.rating is None else re.match(r"[^ \t\n\x0b\f\r]*", r.rating).group(0)
        flags = (r.isbn10 is None or not re.fullmatch(r"[0-9]{9}[0-9X]", r.isbn10),
                 price is None or not num.fullmatch(price),
                 reviews is None or not re.fullmatch(r"[+-]?[0-9]+", reviews)
                 or not -(2 ** 63) <= int(reviews) < 2 ** 63,
                 rating2 is None or not num.fullmatch(rating2))
        if any(flags):
            expected.append((r.asin, r.isbn10, *flags))
    got = [tuple(r) for r in book_jobs.quarantine_bad_catalog_rows(spark, data).collect()]
    assert _bag(got) == _bag(expected)


def test_fact_load_keys_and_column_list_insert(spark, data):
    loaded = star_jobs.load_fact_songplays(spark, data)
    rows = loaded.collect()
    assert len(rows) == len({r.songplay_id for r in rows}) == star_jobs.fact_songplays(spark, data).count()
    pe = _pd(data, "play_events")
    pairs = pe[pe.page == "NextSong"][["level", "userId"]].drop_duplicates()
    got = [(r.user_id, r.first_name, r.last_name, r.gender, r.level)
           for r in star_jobs.insert_by_column_list(spark, data).collect()]
    expected = [(None if np.isnan(u) else int(u), None, None, None, lv)
                for lv, u in pairs.itertuples(index=False)]
    assert _bag(got) == _bag(expected)


def test_gate_null_counts(spark, data):
    pe = _pd(data, "play_events")
    ns = pe[pe.page == "NextSong"]
    users = ns[["userId", "firstName", "lastName", "gender", "level"]].drop_duplicates()
    report = {r.table_name: r for r in star_jobs.quality_gate(spark, data).collect()}
    assert report["users"].null_rows == int(users.userId.isna().sum())
    assert report["users"].passed == (users.userId.isna().sum() == 0)
    assert report["songs"].null_rows == 0 and report["time"].null_rows == 0


def test_price_changes_brute_force(spark, data):
    num = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")

    def price(v):
        t = None if v is None else v.strip(" \t\n\r\f\x0b")
        return float(np.float32(t)) if t is not None and num.fullmatch(t) else None

    records = pd.concat([
        _pd(data, "retail_catalog")[schemas.CATALOG_COLUMNS],
        book_jobs.ingest_catalog_archives(spark, data).toPandas()[schemas.CATALOG_COLUMNS]])
    states = {}
    for r in records.itertuples(index=False):
        p = price(r.final_price)
        if r.asin is None or r.scraped_at is None or p is None:
            continue
        key = (r.asin, r.scraped_at, p)
        states[key] = min(states.get(key, r.isbn10), r.isbn10, key=lambda v: (v is None, v or ""))
    expected = []
    for asin in {k[0] for k in states}:
        prev = None
        for (_, scraped, p) in sorted(k for k in states if k[0] == asin):
            if prev is None or prev != p:
                expected.append((asin, states[(asin, scraped, p)], scraped, p, prev))
            prev = p
    got = [tuple(r) for r in book_jobs.price_changes(spark, data).collect()]
    assert _bag(got) == _bag(expected) and expected

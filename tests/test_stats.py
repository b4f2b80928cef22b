"""Statistics checked against brute-force pandas over the test tables."""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pandas as pd
import pytest

from zoneflow.jobs import books as book_jobs
from zoneflow.jobs import star as star_jobs


def _pd(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, test_data_dir):
    return os.path.join(test_data_dir, request.param)


def test_author_leaderboard_brute_force(spark, data):
    lr = _pd(data, "list_rows")
    lr["name"] = lr["author"].map(lambda a: unicodedata.normalize("NFC", a).strip())
    lr = lr[lr["name"] != ""]
    exp = {}
    for name, g in lr.groupby("name"):
        exp[name] = (g.loc[g.isbn10 != "", "isbn10"].nunique(),
                     len(set(zip(g.published_date, g.list_id))), min(g.published_date))
    got = {r.author: (r.books, r.list_weeks, r.first_date.isoformat())
           for r in book_jobs.author_leaderboard(spark, data).collect()}
    assert got == exp


def test_user_level_changes_brute_force(spark, data):
    pe = _pd(data, "play_events")
    pe = pe[pe.userId.notna()].drop_duplicates(["sessionId", "itemInSession"])
    pe = pe.sort_values(["userId", "ts", "sessionId", "itemInSession"])
    exp = {}
    for uid, g in pe.groupby("userId"):
        levels = g.level.tolist()
        if len(set(levels)) < 2:
            continue
        changed = [i for i in range(1, len(levels)) if levels[i] != levels[i - 1]]
        ts = int(g.ts.iloc[changed[0]])
        exp[int(uid)] = (levels[0], levels[-1], len(changed), int(np.trunc(ts / 1000)))
    got = {r.user_id: (r.first_level, r.last_level, r.changes,
                       int((r.first_change - pd.Timestamp("1970-01-01").to_pydatetime()).total_seconds()))
           for r in star_jobs.user_level_changes(spark, data).collect()}
    assert got == exp


def test_catalog_profile_brute_force(spark, data):
    rc = _pd(data, "retail_catalog")
    got = {r.column_name: (r.rows, r.nulls, r.empties, r.distinct_values)
           for r in book_jobs.catalog_column_profile(spark, data).collect()}
    exp = {c: (len(rc), int(rc[c].isna().sum()), int((rc[c] == "").sum()), int(rc[c].dropna().nunique()))
           for c in rc.columns}
    assert got == exp


def test_price_quantiles_within_rank_bound(spark, data):
    rc = _pd(data, "retail_catalog")
    prices = book_jobs.lenient_cast(spark, data).where("price is not null").toPandas()["price"]
    values = np.sort(prices.to_numpy(dtype=np.float32))
    n = len(values)
    for r in book_jobs.approx_price_quantiles(spark, data).collect():
        lo = np.searchsorted(values, np.float32(r.price), "left") + 1
        hi = np.searchsorted(values, np.float32(r.price), "right")
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.q, r.price)
    assert len(rc) > 0


def test_distinct_listeners_within_five_percent(spark, data):
    ns = _pd(data, "play_events")
    ns = ns[ns.page == "NextSong"]
    day = (pd.to_datetime(np.trunc(ns.ts / 1000), unit="s")).dt.date
    exact = ns.assign(day=day).groupby("day").userId.nunique().to_dict()
    got = {r.day: r.listeners for r in star_jobs.approx_distinct_listeners(spark, data).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_cover_the_share(spark, data):
    ns = _pd(data, "play_events")
    ns = ns[ns.page == "NextSong"]
    counts = ns.artist.dropna().value_counts()
    n = len(ns)
    got = {r.artist: r.plays for r in star_jobs.approx_top_artists(spark, data).collect()}
    must = set(counts[counts >= 0.01 * n].index)
    assert must <= set(got)
    assert all(counts[a] >= 0.005 * n for a in got)
    assert all(abs(got[a] - counts[a]) <= 0.05 * counts[a] for a in got)


def test_user_agent_breakdown_covers_every_play(spark, data):
    ns = _pd(data, "play_events")
    ns = ns[ns.page == "NextSong"].drop_duplicates(["sessionId", "itemInSession"])
    rows = star_jobs.user_agent_families(spark, data).collect()
    assert sum(r.plays for r in rows) == len(ns)
    assert {r.browser for r in rows} - {"App", "Edge", "Opera", "Internet Explorer", "Firefox",
                                        "Chrome", "Safari", "Other", "Unknown"} == set()


def test_weeks_on_list_runs_brute_force(spark, data):
    lr = _pd(data, "list_rows")
    lr = lr[lr.isbn10 != ""]
    exp = {}
    for (lid, isbn), g in lr.groupby(["list_id", "isbn10"]):
        ds = sorted(set(pd.to_datetime(g.published_date).dt.date))
        s = set(ds)
        best = max(next(k for k in range(1, len(ds) + 2)
                        if d + pd.Timedelta(days=7 * k).to_pytimedelta() not in s) for d in ds)
        exp[(lid, isbn)] = (len(ds), ds[0], ds[-1], best)
    got = {(r.list_id, r.isbn10): (r.editions, r.first_date, r.last_date, r.longest_run)
           for r in book_jobs.weeks_on_list(spark, data).collect()}
    assert got == exp


def test_gap_sessions_brute_force(spark, data):
    pe = _pd(data, "play_events")
    pe = pe[(pe.page == "NextSong") & pe.userId.notna()].drop_duplicates(["sessionId", "itemInSession"])
    pe = pe.sort_values(["userId", "ts", "sessionId", "itemInSession"])
    exp = {}
    for uid, g in pe.groupby("userId"):
        n, start, prev, members = 0, None, None, []
        rows = list(zip(g.ts, g.sessionId))
        for ts, sid in rows + [(None, None)]:
            if ts is None or prev is None or ts - prev > 30 * 60_000:
                if members:
                    exp[(int(uid), n)] = (int(np.trunc(start / 1000)), int(np.trunc(prev / 1000)),
                                          len(members), len({m for m in members}))
                if ts is None:
                    break
                n, start, members = n + 1, ts, []
            members.append(sid)
            prev = ts
    epoch = pd.Timestamp("1970-01-01").to_pydatetime()
    got = {(r.user_id, r.session_number): (int((r.session_start - epoch).total_seconds()),
                                           int((r.session_end - epoch).total_seconds()),
                                           r.plays, r.logged_sessions)
           for r in star_jobs.gap_sessions(spark, data).collect()}
    assert got == exp


def test_rank_moves_brute_force(spark, data):
    ed = _pd(data, "list_editions")
    ed = ed[ed.results.map(lambda r: r is not None and r["published_date"] is not None
                           and r["lists"] is not None)]
    ed = ed.assign(d=ed.results.map(lambda r: r["published_date"]))
    ed = ed.sort_values(["fetched_at", "fetch_id"]).groupby("d").tail(1)
    ranks = {}
    for d, res in zip(ed.d, ed.results):
        for lst in res["lists"]:
            for b in (lst["books"] if lst["books"] is not None else []):
                isbn = b["primary_isbn10"]
                if isbn is None or isbn == "":
                    continue
                key = (str(lst["list_id"]), d, isbn)
                ranks[key] = min(ranks.get(key, b["rank"]), b["rank"])
    dates_by_list = {}
    for lid, d, _ in ranks:
        dates_by_list.setdefault(lid, set()).add(d)
    exp = {}
    for (lid, d, isbn), r in ranks.items():
        earlier = sorted(x for x in dates_by_list[lid] if x < d)
        prev = earlier[-1] if earlier else None
        pr = ranks.get((lid, prev, isbn)) if prev else None
        exp[(lid, d, isbn)] = (r, prev, pr, None if pr is None else pr - r)
    got = {(str(r.list_id), r.published_date.isoformat(), r.isbn10):
           (r.rank, r.previous_date.isoformat() if r.previous_date else None, r.previous_rank, r.move)
           for r in book_jobs.list_rank_moves(spark, data).collect()}
    assert got == exp and exp

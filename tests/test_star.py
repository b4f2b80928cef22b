"""Star schema: fact and dimensions, loads, staging and the quality gate (made-up events)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import star

EV_COLS = [f.name for f in schemas.PLAY_EVENTS.fields]


def events_df(spark, rows):
    full = [tuple(r.get(c) for c in EV_COLS) for r in rows]
    return spark.createDataFrame(full, schemas.PLAY_EVENTS)


def songs_df(spark, rows):
    cols = [f.name for f in schemas.SONG_CATALOG.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.SONG_CATALOG)


def play(ts, user=1, level="free", session=1, item=0, artist="Band", length=200.5, page="NextSong"):
    return {"ts": ts, "userId": user, "firstName": "F", "lastName": "L", "gender": "F",
            "level": level, "sessionId": session, "itemInSession": item, "location": "Town, AA",
            "userAgent": "Agent", "artist": artist, "song": "Tune", "length": length, "page": page,
            "auth": "Logged In", "method": "PUT", "status": 200, "registration": 1,
            "source_file": "log_data/2024/01/2024-01-01-events.json"}


def song(song_id, artist="Band", duration=200.5, artist_id="AR1", title="Tune"):
    return {"song_id": song_id, "num_songs": 1, "title": title, "artist_id": artist_id,
            "artist_name": artist, "artist_location": "", "artist_latitude": None,
            "artist_longitude": None, "year": 0, "duration": duration}


def test_one_event_two_songs_gives_two_facts(spark):
    ev = events_df(spark, [play(1609459200999), play(1609459200999)])  # a repeated event
    sg = songs_df(spark, [song("S1"), song("S2"), song("S2"), song("S3", duration=200.50001)])
    fact = star.fact_songplays(ev, sg).collect()
    assert sorted(r.song_id for r in fact) == ["S1", "S2"]
    assert str(fact[0].start_time) == "2021-01-01 00:00:00"
    assert star.join_events_songs(ev, sg).count() == 6


def test_join_never_matches_null_and_respects_case(spark):
    ev = events_df(spark, [play(1, artist=None), play(2, artist="band"), play(3, length=None)])
    assert star.fact_songplays(ev, songs_df(spark, [song("S1")])).count() == 0


def test_users_two_levels_two_rows_and_plays_only(spark):
    ev = events_df(spark, [play(1, level="free"), play(2, level="paid"),
                           play(3, user=2, page="Home"), play(4, user=3, page="nextsong")])
    assert sorted(r.level for r in star.dim_users(ev).collect()) == ["free", "paid"]


def test_time_dimension_includes_unmatched_plays(spark):
    ev = events_df(spark, [play(1609459200999, artist="Nobody"), play(1609459200000, item=1)])
    rows = star.dim_time(ev).collect()
    assert len(rows) == 1 and rows[0].week == 53 and rows[0].weekday == 53 and rows[0].year == 2021

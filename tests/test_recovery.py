"""Recovered plays and loads through target column lists, on small rows made up for the tests."""

from __future__ import annotations

import pytest

from zoneflow import schemas
from zoneflow.operators.recovery import recover_plays


@pytest.fixture
def events(spark):
    rows = [  # item, artist, song, length
        (1, "Bj\u00f6rk", "Joga", 300.0),            # exact: already in the fact table
        (2, "bjo\u0308rk ", "JOGA", 300.004),        # other spelling, close length
        (3, "Bj\u00f6rk", "Joga", 300.02),           # too far
        (4, "Bj\u00f6rk", None, 300.004),            # no title
        (5, "The  Band", "Tie", 100.005),             # two songs equally close
        (5, "The  Band", "Tie", 100.005),             # a copy
        (6, "The Band", "Tie", float("nan")),
    ]
    base = dict.fromkeys(schemas.PLAY_EVENTS.names)
    return spark.createDataFrame(
        [tuple((base | {"page": "NextSong", "ts": i * 1_000_000, "userId": 7, "sessionId": 9, "itemInSession": i, "level": "free",
                        "artist": a, "song": s, "length": d}).values()) for i, a, s, d in rows], schemas.PLAY_EVENTS)


@pytest.fixture
def songs(spark):
    rows = [("S1", "A1", "Bj\u00f6rk", "Joga", 300.0), ("S3", "A2", "The Band", "Tie", 100.0),
            ("S2", "A2", "The Band", "Tie", 100.01), ("S2", "A2", "The Band", "Tie", 100.01)]
    base = dict.fromkeys(schemas.SONG_CATALOG.names)
    return spark.createDataFrame(
        [tuple((base | {"song_id": i, "artist_id": a, "artist_name": n, "title": t, "duration": d}).values())
         for i, a, n, t, d in rows], schemas.SONG_CATALOG)


def test_close_spellings_and_lengths_are_recovered(events, songs):
    got = {r.item_in_session: (r.song_id, r.artist_id) for r in recover_plays(events, songs).collect()}
    assert got == {2: ("S1", "A1"), 5: ("S2", "A2")}

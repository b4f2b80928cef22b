"""Merging a stream's files and keeping user histories, over small made-up log files."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from test_streams import DAY, T0, ev, write_day
from zoneflow import schemas
from zoneflow.operators import profiles, star

SONGS = [("S1", 1, "Tune", "A1", "Band", None, None, None, 2000, 200.5)]


def log(day: int, plays: int, late: int = 0) -> list[dict]:
    own = [ev(T0 + day * DAY + 1000 * i, 10 * day + i % 3, i) for i in range(plays)]
    return own + [ev(T0 + 1000 * i, 500 + day, i) for i in range(late)]


def land(root, day: int, records: list[dict]) -> None:
    write_day(root, f"2024-01-{day + 1:02d}", records)


def bag(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def user_log(rng: random.Random, day: int) -> list[dict]:
    records = []
    for i in range(12):
        late = rng.choice([0, 0, 0, 1, 2]) if day else 0
        record = ev(T0 + max(0, day - late) * DAY + 1000 * rng.randrange(4) + 300 * i, day, i, page=rng.choice(["NextSong", "NextSong", "Home"]))
        records.append(record | {"userId": rng.choice([1, 2, None]), "level": rng.choice(["free", "paid"]), "gender": rng.choice(["F", None])})
    return records + records[:2]


def brute_versions(records: list[dict]) -> list[tuple]:
    out = []
    plays = {(r["sessionId"], r["itemInSession"]): r for r in records if r["page"] == "NextSong" and r["userId"]}
    for user in (1, 2):
        own = sorted((r for r in plays.values() if r["userId"] == user), key=lambda r: (r["ts"], r["sessionId"], r["itemInSession"]))
        shown = [(r["firstName"], r["lastName"], r["gender"], r["level"]) for r in own]
        starts = [i for i in range(len(own)) if i == 0 or shown[i] != shown[i - 1]]
        for n, i in enumerate(starts):
            end = own[starts[n + 1]]["ts"] // 1000 if n + 1 < len(starts) else None
            out.append((user, n + 1, *shown[i], own[i]["ts"] // 1000, end, end is None))
    return out


def in_seconds(rows) -> list[tuple]:
    return sorted([tuple(int((x - datetime(1970, 1, 1)).total_seconds()) if isinstance(x, datetime) else x for x in r) for r in rows],
                  key=lambda r: [(x is None, x) for x in r])


def test_plays_get_the_profile_of_their_time(spark):
    rng = random.Random(7)
    records = [r for day in range(4) for r in user_log(rng, day)]
    events = spark.createDataFrame([tuple(r[f.name] for f in schemas.PLAY_EVENTS.fields) for r in records], schemas.PLAY_EVENTS)
    songs = spark.createDataFrame(SONGS, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SONG_CATALOG.fields))
    fact = star.fact_songplays(events, songs)
    versions = brute_versions(records)
    got = in_seconds(profiles.with_profiles(fact, profiles.user_versions(profiles.daily_profiles(profiles.profile_plays(events)))).collect())
    assert [r[:8] for r in got] == in_seconds(fact.collect())
    for at, user, *_, version, first, last, gender, level in got:
        known = [v for v in versions if v[0] == user and v[6] <= at]
        assert (version, first, last, gender, level) == (known[-1][1:6] if user else (None,) * 5)

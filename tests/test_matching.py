"""Books, titles, artists and listeners that belong together, against plain versions over made-up rows."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import book_identity, near_titles, similar_artists, upgrades

LISTS, CATALOG = "isbn10 string, title string, author string", "isbn10 string, title string, brand string, final_price string"


def plain(text):
    return " ".join(unicodedata.normalize("NFC", text or "").upper().split())


def plain_isbn(text):
    text = "".join((text or "").split()).replace("-", "").replace("x", "X")
    if len(text) == 10 and text[:9].isascii() and text[:9].isdigit() and (text[9] == "X" or text[9].isdigit()):
        return text
    if len(text) == 13 and text.isdigit() and text.startswith("978"):
        check = -sum((10 - i) * int(c) for i, c in enumerate(text[3:12])) % 11
        return text[3:12] + ("X" if check == 10 else str(check))


@pytest.mark.parametrize("text, key", [
    ("0306406152", "0306406152"), (" 0-306-40615-2\t", "0306406152"), ("978-0-306-40615-7", "0306406152"), ("080442957x", "080442957X"),
    ("9780804429573", "080442957X"), ("9790804429573", None), ("12345", None), ("", None), (None, None), ("٠306406152", None), ("0306406152\n", "0306406152")])
def test_isbn_keys(spark, text, key):
    assert spark.createDataFrame([(text,)], "isbn string").select(book_identity.isbn_key("isbn")).first()[0] == key


def books(rng, n):
    isbns = [f"{i:09d}{rng.choice('0123456789X')}" for i in range(n // 2)]
    titles = ["Café Noir", "Café NOIR", " café  noir ", *(f"Book {i}" for i in range(n // 2)), "", None]
    return [(rng.choice([*isbns, "", None, "bad", isbns[0][:5] + "-" + isbns[0][5:]]), rng.choice(titles), rng.choice(["Ann", "ANN ", "Bob", "", None]),
             rng.choice(["9.5", "$3", "12", "", None])) for _ in range(n)]


def test_books_are_the_components_of_shared_keys(spark):
    rng = random.Random(3)
    chain = [(f"{i:09d}1", f"Part {i}", "Zoe", "7") for i in range(500, 530)] + [(f"{i + 1:09d}1", f"Part {i}", "Zoe", "5") for i in range(500, 530)]
    hot = [("0000007771", f"Edition {i}", "Max", None) for i in range(3000)]
    offers = [*books(rng, 120), *chain, *hot]
    lists = [r[:3] for r in books(rng, 120)]
    found, members = {}, defaultdict(list)

    def root(x):
        while found.setdefault(x, x) != x:
            x = found[x]
        return x

    rows = [(plain_isbn(i), (plain(t), plain(a)) if plain(t) and plain(a) else None, None, 1) for i, t, a in lists]
    rows += [(plain_isbn(i), (plain(t), plain(a)) if plain(t) and plain(a) else None, p, 0) for i, t, a, p in offers]
    for isbn, title, *_ in rows:
        if isbn and title:
            found[root(isbn)] = root(title)
    for row in rows:
        if row[0] or row[1]:
            members[root(row[0] or row[1])].append(row)
    expected = sorted((sorted({r[0] for r in m if r[0]}), sum(r[3] for r in m), sum(1 - r[3] for r in m),
                       min((float(r[2]) for r in m if r[2] and r[2][0] != "$"), default=-1)) for m in members.values())
    got = book_identity.resolve_books(spark.createDataFrame(lists, LISTS), spark.createDataFrame(offers, CATALOG)).collect()
    assert sorted((r.isbns, r.entries, r.offers, -1 if r.min_price is None else r.min_price) for r in got) == expected


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [last := i, *(last := min(last + 1, row[j] + 1, row[j - 1] + (x != y)) for j, y in enumerate(b, 1))]
    return row[-1]


def test_near_titles_are_all_pairs_within_the_distance(spark):
    rng = random.Random(5)
    titles = ["".join(rng.choices("ab é漢", k=rng.randint(1, 9))) for _ in range(250)] + ["The Little House", "the litle  house", "A House", None, ""]
    lists = [(rng.choice(["", "1", "2", None]), rng.choice(titles), rng.choice(["Ann", "Bob", "", None])) for _ in range(300)]
    offers = [(rng.choice(["1", "3", ""]), t, rng.choice(["ann", "Cid", "", None]), "1") for t in titles + titles[:40]]
    expected = []
    wanted, offered = defaultdict(set), defaultdict(list)
    for isbn, t, a in lists:
        if isbn != "1" and plain(t):
            wanted[plain(t)].add(plain(a))
    for _, t, a, _ in offers:
        if plain(t):
            offered[plain(t)].append(plain(a))
    for t, authors in wanted.items():
        for o, others in offered.items():
            if (d := distance(t, o)) <= 2:
                expected.append((t, o, d, len(others), bool((authors & set(others)) - {""})))
    got = near_titles.near_title_offers(spark.createDataFrame(lists, LISTS), spark.createDataFrame(offers, CATALOG))
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 1000


@pytest.mark.parametrize("many", [1000, 8])
def test_similar_artists_equal_all_pairs(spark, many):
    rng = random.Random(2)
    plays = [(rng.choice([None, *range(1, 30)]), f"A{int(rng.paretovariate(0.7)) % 60}") for _ in range(400)]
    plays += [(user, f"A{i}") for user, step in ((101, 1), (102, 2), (103, 3)) for i in range(0, 75, step)]  # three who play nearly everything
    users = defaultdict(set)
    for user, artist in plays:
        if user:
            users[artist].add(user)
    expected = []
    for a in users:
        near = sorted((-len(users[a] & users[b]) / len(users[a] | users[b]), b) for b in users if a != b and users[a] & users[b])
        expected += [(a, i + 1, b, len(users[a] & users[b]), -s) for i, (s, b) in enumerate(near[:10])]
    fact = spark.createDataFrame(plays, "user_id long, artist_id string")
    got = similar_artists.similar_artists(fact, many_artists=many, many_listeners=3)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_similar_artists_count_pairs_where_they_are_made(spark):
    fact = spark.createDataFrame([(user, f"A{i}") for user in range(3) for i in range(20)], "user_id long, artist_id string")
    plan = similar_artists.similar_artists(fact)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and not re.search(r"hashpartitioning\(a#\w+, b#\w+", plan)


def listeners(spark, n, change=None):
    """Users who visit the upgrade page are likelier to pay in the month after."""
    rng, day, rows = random.Random(1), 86_400_000, []
    for user in range(n):
        keen = rng.random() < 0.4
        paid = rng.choice([*range(31, 91)]) if rng.random() < (0.7 if keen else 0.1) else 999
        for i in range(45):
            at = 2 * i + (i == 44)
            rows.append((at * day + user, user, "paid" if at >= paid else "free", user, i, "Upgrade" if keen and i % 4 == 0 else "NextSong"))
    rows.append((89 * day, None, "free", 9999, 0, "Home"))
    events = spark.createDataFrame(rows, "ts long, userId long, level string, sessionId long, itemInSession int, page string")
    return events.withColumn("level", F.when(F.col("ts") >= 60 * day, F.lit(change)).otherwise(F.col("level"))) if change else events


def test_upgrades_are_predicted_from_earlier_events_alone(spark):
    events = listeners(spark, 300)
    got = {r.user_id: r for r in upgrades.predict_upgrades(events.unionByName(events.limit(50))).collect()}
    share = sum(r.upgraded for r in got.values()) / len(got)
    loss = -sum(math.log(r.probability if r.upgraded else 1 - r.probability) for r in got.values()) / len(got)
    assert 0 < share < 1 and loss < -share * math.log(share) - (1 - share) * math.log(1 - share)
    for level in ("free", "paid"):
        other = {r.user_id: r for r in upgrades.predict_upgrades(listeners(spark, 300, level)).collect()}
        assert {u: r.probability for u, r in other.items()} == pytest.approx({u: r.probability for u, r in got.items()})
        assert {r.upgraded for r in other.values()} == {level == "paid"}


def test_upgrades_without_anything_to_learn_from(spark):
    few = listeners(spark, 3).where("ts < 3456000000")
    assert all(0 < r.probability < 1 for r in upgrades.predict_upgrades(few).collect())
    none = spark.createDataFrame([], schemas.PLAY_EVENTS)
    assert upgrades.predict_upgrades(none).count() == 0

"""Peak load of the play log against counting every second, over made-up plays."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter

from zoneflow.operators.listening import peak_concurrent_plays

EVENTS = "sessionId long, itemInSession long, ts long, length double, page string"
EPOCH, DAY = datetime.datetime(1970, 1, 1), 86_400


def test_peaks_equal_counting_every_second(spark):
    rng = random.Random(2)
    lengths = [2.5, 3.0, 200.0, 4000.2, 0.0, -5.0, None, math.nan, math.inf]
    rows = [(i, 0, (DAY * rng.choice([1, 2, 5]) + rng.choice([rng.randrange(300), DAY - 1 - rng.randrange(300)])) * 1000 + rng.randrange(1000),
             rng.choice(lengths), rng.choice(["NextSong", "NextSong", "NextSong", "Home", None])) for i in range(400)]
    rows.append((1000, 0, DAY * 2500, 3.0 * DAY, "NextSong"))  # plays on through a day and more
    playing, days = Counter(), set()
    for _, _, ts, length, page in rows:
        if page == "NextSong" and length and 0 < length < math.inf:
            days.add(ts // 1000 // DAY)
            playing.update(range(ts // 1000, ts // 1000 + math.ceil(length)))
    expected = []
    for day in sorted(days):
        n, at = max((playing[s], -s) for s in range(day * DAY, (day + 1) * DAY))
        at = EPOCH + datetime.timedelta(seconds=-at)
        expected.append((at.date(), n, at))
    got = peak_concurrent_plays(spark.createDataFrame(rows + rows[:50], EVENTS))
    assert sorted(map(tuple, got.collect())) == expected
    assert dict(got.dtypes) == {"day": "date", "peak_plays": "bigint", "peak_at": "timestamp_ntz"}


def test_no_plays_have_no_peak(spark):
    rows = [(1, 1, 1000, 5.0, "Home"), (1, 2, 1000, 1e300, "NextSong")]
    assert [r.peak_plays for r in peak_concurrent_plays(spark.createDataFrame(rows, EVENTS)).collect()] == [1]
    assert peak_concurrent_plays(spark.createDataFrame(rows[:1], EVENTS)).count() == 0

"""Which free listeners will turn to the paid level."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.timeparts import epoch_ms_to_timestamp
from zoneflow.operators.play_stats import unique_events

#: Visited pages whose share tells something about a listener's mood.
PAGES = ["NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Roll Advert", "Upgrade", "Help"]
_NUMBERS = ["was_paid", "events", "days", "silence", *(f"page_{i}" for i in range(len(PAGES)))]


def free_listeners(events: DataFrame, until: datetime.date, days: int) -> DataFrame:
    """Users whose last event before ``until`` is at the free level, with numbers from the ``days`` before it.

    ``events`` needs one row per event, with its ``day``. ``was_paid`` looks back to the first event.
    """
    end = F.lit(until)
    recent = F.col("day") >= F.date_sub(end, days)
    last = F.max(F.struct("ts", "sessionId", "itemInSession", "level", "day"))
    seen = F.greatest(F.count_if(recent), F.lit(1))
    return events.where(F.col("day") < end).groupBy("userId").agg(
        last.alias("last"), F.max((F.col("level") == "paid").cast("double")).alias("was_paid"),
        F.log1p(F.count_if(recent)).alias("events"), F.log1p(F.count_distinct(F.when(recent, F.col("day")))).alias("days"),
        *((F.count_if(recent & (F.col("page") == p)) / seen).alias(f"page_{i}") for i, p in enumerate(PAGES)),
    ).where("last.level = 'free'").withColumn("silence", F.log1p(F.datediff(end, "last.day"))).drop("last")


def with_outcome(listeners: DataFrame, events: DataFrame, start: datetime.date, days: int) -> DataFrame:
    """Whether each listener has an event at the paid level in the ``days`` from ``start`` on."""
    paid = events.where((F.col("level") == "paid") & (F.col("day") >= F.lit(start)) & (F.col("day") < F.date_add(F.lit(start), days)))
    return listeners.join(paid.select("userId", F.lit(True).alias("upgraded")).distinct(), "userId", "left").fillna(False, ["upgraded"])


def predict_upgrades(events: DataFrame, days: int = 30) -> DataFrame:
    """Estimate for each free listener the chance of an event at the paid level in the last ``days`` days of the log.

    The model learns from the same question asked ``days`` earlier, so it sees no event of the period that it
    predicts. A logistic regression with strong regularisation keeps close to the share of upgrades where users tell
    little. If the earlier period has no upgrade, or nothing else, every user gets its smoothed share.

    Returns ``user_id``, ``upgraded`` (what happened) and ``probability``, which is over 0 and under 1.
    """
    events = (unique_events(events.where("userId IS NOT NULL"), ["userId", "ts", "level", "page"])
              .withColumn("day", F.to_date(epoch_ms_to_timestamp("ts"))))
    latest = events.agg(F.max("day")).first()[0] or datetime.date(1970, 1, 1)
    start = latest - datetime.timedelta(days=days - 1)
    before = start - datetime.timedelta(days=days)

    numbers = VectorAssembler(inputCols=_NUMBERS, outputCol="numbers")
    past = with_outcome(free_listeners(events, before, days), events, before, days)
    past = numbers.transform(past).select("numbers", F.col("upgraded").cast("double").alias("label")).cache()
    n, upgraded = past.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    asked = with_outcome(free_listeners(events, start, days), events, start, days)
    if 0 < upgraded < n:
        model = LogisticRegression(featuresCol="numbers", regParam=0.1, maxIter=50).fit(past)
        asked = model.transform(numbers.transform(asked)).withColumn("probability", vector_to_array("probability")[1])
    else:
        asked = asked.withColumn("probability", F.lit((upgraded + 1) / (n + 2)))
    past.unpersist()
    return asked.select(F.col("userId").alias("user_id"), "upgraded",
                        F.greatest(F.least("probability", F.lit(1 - 1e-6)), F.lit(1e-6)).alias("probability"))

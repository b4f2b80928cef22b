"""Plays whose song is in the catalogue under a slightly different spelling or length."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.timeparts import epoch_ms_to_timestamp
from zoneflow.operators.play_stats import unique_events
from zoneflow.operators.star import filter_next_song

MAX_SECONDS_APART = 0.01


@F.pandas_udf(T.StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """Unicode NFC form in upper case, with single spaces inside and none outside."""
    return names.map(lambda v: None if v is None else " ".join(unicodedata.normalize("NFC", v).upper().split()))


def recover_plays(events: DataFrame, songs: DataFrame, seconds: float = MAX_SECONDS_APART) -> DataFrame:
    """Plays without an exact match, with the closest song of the same comparable artist and title.

    Lengths may differ by ``seconds``; of equally close songs the smallest song_id is taken.
    Names are compared once per distinct (artist, title, length), not per play.
    """
    keys = ["artist", "song", "length"]
    plays = unique_events(filter_next_song(events), ["ts", "userId", "level", "location", "userAgent", *keys])
    exact = songs.select(F.col("artist_name").alias("artist"), F.col("duration").alias("length")).distinct()
    lost = plays.join(exact, ["artist", "length"], "left_anti")

    wanted = (lost.select(*keys).dropna().distinct()
              .withColumn("_artist", comparable_name("artist")).withColumn("_title", comparable_name("song")))
    offered = (songs.select("song_id", "artist_id", "artist_name", "title", "duration").distinct()
               .select("song_id", "artist_id", "duration", comparable_name("artist_name").alias("_artist"),
                       comparable_name("title").alias("_title"))
               .where("_artist != '' AND _title != ''"))
    apart = F.round(F.abs(F.col("length") - F.col("duration")), 5)
    found = (wanted.join(offered, ["_artist", "_title"]).withColumn("_apart", apart).where(F.col("_apart") <= seconds)
             .groupBy(*keys).agg(F.min(F.struct("_apart", "song_id", "artist_id")).alias("_best")))
    return lost.join(found, keys).select(
        F.col("itemInSession").alias("item_in_session"), epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"), "level", "_best.song_id", "_best.artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))

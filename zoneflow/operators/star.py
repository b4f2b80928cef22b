"""The song-play star schema: plays, the event-song match, the fact and four dimensions.

Inputs are the staged event log (:data:`zoneflow.schemas.PLAY_EVENTS`) and
staged song metadata (:data:`zoneflow.schemas.SONG_CATALOG`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions.keys import content_key
from zoneflow.functions.timeparts import epoch_ms_to_timestamp, time_parts

PLAY_PAGE = "NextSong"


def filter_next_song(events: DataFrame) -> DataFrame:
    """Song plays only: page exactly 'NextSong' (NULL pages dropped)."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def event_times(events: DataFrame) -> DataFrame:
    """Every event's epoch milliseconds and whole-second start time."""
    return events.select("ts", epoch_ms_to_timestamp("ts").alias("start_time"))


def _match_condition(e: DataFrame, s: DataFrame, extra_keys: list[tuple[str, str]] | None):
    cond = (e["artist"] == s["artist_name"]) & (e["length"] == s["duration"])
    for ecol, scol in extra_keys or []:
        cond = cond & (e[ecol] == s[scol])
    return cond


def join_events_songs(events: DataFrame, songs: DataFrame,
                      extra_keys: list[tuple[str, str]] | None = None) -> DataFrame:
    """Events paired with songs of the same artist name and exact duration.

    The title is not compared unless ``extra_keys`` adds ("song", "title").
    Repeated rows multiply; NULL never matches.
    """
    e = events.select("ts", "userId", "sessionId", "itemInSession", "artist", "length", "song")
    s = songs.select("song_id", "artist_id", "title", "artist_name", "duration")
    joined = e.join(s, _match_condition(e, s, extra_keys), "inner")
    return joined.select("ts", "userId", "sessionId", "itemInSession", "artist", "length", "song",
                         "song_id", "artist_id", "title")


def fact_songplays(events: DataFrame, songs: DataFrame,
                   extra_keys: list[tuple[str, str]] | None = None) -> DataFrame:
    """Distinct song-play fact rows (without the generated key).

    Each side is narrowed to what the fact needs before the shuffle, and the
    song side keeps one row per (artist, duration, song, artist id), so
    repeated song files never multiply plays.
    """
    e = filter_next_song(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time"), F.col("userId").alias("user_id"),
        "level", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "artist", "length",
        *[c for c, _ in (extra_keys or [])])
    s = songs.select("song_id", "artist_id", "artist_name", "duration",
                     *[c for _, c in (extra_keys or [])]).distinct()
    joined = e.join(s, _match_condition(e, s, extra_keys), "inner")
    return joined.select(*schemas.SONGPLAY_COLUMNS).distinct()


def with_songplay_id(fact: DataFrame) -> DataFrame:
    """Prefix a content-derived songplay_id, stable under task retries."""
    return fact.select(content_key(*schemas.SONGPLAY_COLUMNS).alias("songplay_id"),
                       *schemas.SONGPLAY_COLUMNS)


def dim_users(events: DataFrame) -> DataFrame:
    """Distinct user profiles and levels seen in plays (two levels, two rows)."""
    return filter_next_song(events).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level").distinct()


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct songs; year 0 (unknown) is kept."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist rows; two artists sharing a name stay two rows."""
    return songs.select("artist_id", F.col("artist_name").alias("name"),
                        F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"),
                        F.col("artist_longitude").alias("longitude")).distinct()


def dim_time(events: DataFrame, weekday_is_week: bool = True) -> DataFrame:
    """Distinct play times with calendar parts, matched to a song or not.

    ``weekday`` repeats the ISO week number, as the published dimension has it;
    pass ``weekday_is_week=False`` for the day of the week (0 = Sunday).
    """
    times = filter_next_song(events).select(epoch_ms_to_timestamp("ts").alias("start_time")) \
        .distinct()
    return times.select("start_time", *time_parts("start_time", weekday_is_week))


FACT_QUERIES = {"songplay_table_insert": fact_songplays}
DIMENSION_QUERIES = {
    "users": lambda events, songs: dim_users(events),
    "songs": lambda events, songs: dim_songs(songs),
    "artists": lambda events, songs: dim_artists(songs),
    "time": lambda events, songs: dim_time(events),
}

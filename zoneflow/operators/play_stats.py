"""Statistics over the play log and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.timeparts import epoch_ms_to_timestamp
from zoneflow.operators.star import filter_next_song

EVENT_KEY = ["sessionId", "itemInSession"]


def unique_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event, keeping the event key and ``columns`` (default: all).

    Copies of an event share (sessionId, itemInSession) and every other
    value, so a plain ``distinct`` over the kept columns removes them; unlike
    a key-only ``dropDuplicates`` it plans as a hash aggregate.
    """
    if columns is None:
        return events.distinct()
    return events.select(*EVENT_KEY, *[c for c in columns if c not in EVENT_KEY]).distinct()


def plays_per_hour(fact: DataFrame) -> DataFrame:
    """Fact rows per hour of day and level."""
    return fact.groupBy(F.hour("start_time").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"))


def _top(fact: DataFrame, key: str, names: DataFrame, name_col: str, out_name: str,
         k: int) -> DataFrame:
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col(key).asc()]
    head = counts.orderBy(*order).limit(k)
    # At most k rows: a proven bound for the broadcasts below.
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    labels = (names.join(F.broadcast(ranked.select(key)), key, "left_semi")
              .groupBy(key).agg(F.min(name_col).alias(out_name)))
    return ranked.join(F.broadcast(labels), key, "left").select("rank", key, out_name, "plays")


def top_songs(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k most played songs, ties by song_id, with their smallest title."""
    return _top(fact, "song_id", songs, "title", "title", k)


def top_artists(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k most played artists, ties by artist_id, with their smallest name."""
    return _top(fact, "artist_id", songs, "artist_name", "artist_name", k)


def user_level_changes(events: DataFrame) -> DataFrame:
    """Users seen at both levels: first and last level, changes, first change time.

    A very active user is split into daily chunks: level changes are found
    inside each (user, day) chunk, then the chunk boundaries are compared, so
    no single task has to order one user's whole history.
    """
    rows = (unique_events(events.where(F.col("userId").isNotNull()), ["userId", "ts", "level"])
            .withColumn("chunk", F.call_function("div", F.col("ts"), F.lit(86_400_000))))
    order = ["ts", "sessionId", "itemInSession"]
    w = Window.partitionBy("userId", "chunk").orderBy(*order)
    flagged = rows.withColumn("_changed", (F.lag("level").over(w) != F.col("level"))
                              .eqNullSafe(True))
    key = F.struct(*order)
    chunks = flagged.groupBy("userId", "chunk").agg(
        F.min_by("level", key).alias("first_level"), F.max_by("level", key).alias("last_level"),
        F.min_by("ts", key).alias("first_ts"),
        F.sum(F.col("_changed").cast("int")).alias("inner_changes"),
        F.min(F.when(F.col("_changed"), F.struct(*order))).alias("_first_inner"))
    wc = Window.partitionBy("userId").orderBy("chunk")
    chunks = chunks.withColumn("_boundary",
                               (F.lag("last_level").over(wc) != F.col("first_level")).eqNullSafe(True))
    per_user = chunks.groupBy("userId").agg(
        F.min_by("first_level", "chunk").alias("first_level"),
        F.max_by("last_level", "chunk").alias("last_level"),
        (F.sum("inner_changes") + F.sum(F.col("_boundary").cast("int"))).cast("bigint")
        .alias("changes"),
        F.min(F.least(F.when(F.col("_boundary"), F.col("first_ts")),
                      F.col("_first_inner.ts"))).alias("_first_change_ts"))
    return per_user.where(F.col("changes") > 0).select(
        F.col("userId").alias("user_id"), "first_level", "last_level", "changes",
        epoch_ms_to_timestamp("_first_change_ts").alias("first_change"))


def session_summary(events: DataFrame) -> DataFrame:
    """Per session: user, distinct events, plays, start, end and length in seconds.

    Events are de-duplicated first (copies are whole-row copies), so plain
    counts with a map-side combine replace distinct counts.
    """
    s = unique_events(events, ["userId", "ts", "page"]).groupBy("sessionId").agg(
        F.min("userId").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    start, end = epoch_ms_to_timestamp("_first"), epoch_ms_to_timestamp("_last")
    return s.select(F.col("sessionId").alias("session_id"), "user_id",
                    F.col("events").cast("bigint"), F.col("plays").cast("bigint"),
                    start.alias("start_time"), end.alias("end_time"),
                    F.timestamp_diff("SECOND", start, end).cast("bigint").alias("length_seconds"))


def _play_day(events: DataFrame) -> DataFrame:
    return filter_next_song(events).withColumn("day", F.to_date(epoch_ms_to_timestamp("ts")))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct listening users per day and level."""
    return _play_day(events).groupBy("day", "level").agg(
        F.countDistinct("userId").cast("bigint").alias("users"))


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per day: distinct plays, those with a song of equal artist and duration, the rest."""
    plays = unique_events(_play_day(events), ["day", "artist", "length"])
    keys = songs.select(F.col("artist_name").alias("artist"), F.col("duration").alias("length")) \
        .distinct().withColumn("_hit", F.lit(1))
    per_day = plays.join(keys, ["artist", "length"], "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"), F.count("_hit").alias("matched"))
    return per_day.select("day", F.col("plays").cast("bigint"), F.col("matched").cast("bigint"),
                          (F.col("plays") - F.col("matched")).cast("bigint").alias("unmatched"))


def late_events_report(events: DataFrame) -> DataFrame:
    """Per landed file: rows, rows from before the file's own day, and how late."""
    file_date = F.to_date(F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
    e = events.select("source_file", file_date.alias("file_date"),
                      F.to_date(epoch_ms_to_timestamp("ts")).alias("event_date"))
    lag_days = F.datediff("file_date", "event_date")
    return e.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("event_date") < F.col("file_date")).cast("bigint").alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("event_date") < F.col("file_date"), lag_days)), F.lit(0))
        .cast("bigint").alias("max_days_late"))


def duplicate_events_report(events: DataFrame) -> DataFrame:
    """Events present more than once, with their number of copies."""
    return events.groupBy("sessionId", "itemInSession").agg(
        F.count(F.lit(1)).alias("copies"), F.min("source_file").alias("source_file")
    ).where(F.col("copies") > 1).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        F.col("copies").cast("bigint"), "source_file")


def plays_by_location_level(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct listeners per location and level."""
    return fact.groupBy("location", "level").agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"),
        F.countDistinct("user_id").cast("bigint").alias("users"))


def approx_distinct_listeners(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listeners per day (HyperLogLog++, relative error ~rsd)."""
    return _play_day(events).groupBy("day").agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("listeners"))


def approx_top_artists(events: DataFrame, share: float = 0.01, max_tracked: int = 100_000) -> DataFrame:
    """Heavy-hitter artists (at least ``share`` of plays) in one bounded-memory pass.

    A frequent-items sketch per task (``approx_top_k``) is merged across
    tasks; at most 1/share artists can hold that share, so asking for that many
    never misses one. The output cut sits at three quarters of the share,
    which keeps every artist at the share and none below half of it, given
    the sketch's small estimation error.
    """
    k = int(round(1 / share))
    plays = filter_next_song(events)
    summary = plays.agg(F.count(F.lit(1)).alias("n"),
                        F.expr(f"approx_top_k(artist, {k}, {max_tracked})").alias("top"))
    top = summary.select("n", F.explode("top").alias("t"))
    return top.where(F.col("t.item").isNotNull() & (F.col("t.count") >= F.col("n") * share * 0.75)) \
        .select(F.col("t.item").alias("artist"), F.col("t.count").cast("double").alias("plays"))

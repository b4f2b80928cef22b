"""Listening patterns: weekly artist trends and sessions split by inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.timeparts import epoch_ms_to_timestamp
from zoneflow.operators.play_stats import unique_events
from zoneflow.operators.star import filter_next_song

DAY_MS = 86_400_000
DEFAULT_GAP_MINUTES = 30
#: Seconds after which a play counts as over at the latest, so that absurd lengths stay within the calendar (about 30 years).
LONGEST_PLAY = 1_000_000_000


def weekly_artist_plays(fact: DataFrame) -> DataFrame:
    """Fact rows per artist and ISO week (weeks start on Monday), with the change
    from the artist's previous week that had plays (NULL for its first week)."""
    weekly = fact.groupBy("artist_id", F.to_date(F.date_trunc("week", "start_time")).alias("week_start")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("plays"))
    w = Window.partitionBy("artist_id").orderBy("week_start")
    return weekly.select("artist_id", "week_start", "plays",
                         F.lag("week_start").over(w).alias("previous_week"),
                         (F.col("plays") - F.lag("plays").over(w)).alias("change"))


def gap_sessions(events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Listening sessions per user: plays more than ``gap_minutes`` apart start a new one.

    One row per session: user_id, session_start, session_end (whole-second
    times as the fact table has them), plays (distinct play events) and
    logged_sessions (distinct sessionId values it spans).

    A very active user is never ordered in one task: plays are grouped in
    (user, day) chunks, gaps are found inside each chunk, each chunk's first
    play is compared with the previous chunk's last play, and session numbers
    are the running count of session starts, offset per chunk.
    """
    gap_ms = gap_minutes * 60_000
    plays = (unique_events(filter_next_song(events).where(F.col("userId").isNotNull()),
                           ["userId", "ts"])
             .withColumn("chunk", F.call_function("div", F.col("ts"), F.lit(DAY_MS))))
    order = ["ts", "sessionId", "itemInSession"]
    w = Window.partitionBy("userId", "chunk").orderBy(*order)
    rows = plays.withColumn("_prev_ts", F.lag("ts").over(w))
    chunk_stats = rows.groupBy("userId", "chunk").agg(
        F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"),
        F.count_if(F.col("_prev_ts").isNotNull() & (F.col("ts") - F.col("_prev_ts") > gap_ms))
        .alias("_inner_starts"))
    wc = Window.partitionBy("userId").orderBy("chunk")
    chunk_stats = chunk_stats.withColumn("_prev_last", F.lag("_last_ts").over(wc)).withColumn(
        "_first_starts", F.when(F.col("_prev_last").isNull()
                                | (F.col("_first_ts") - F.col("_prev_last") > gap_ms), 1).otherwise(0))
    chunk_stats = chunk_stats.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_first_starts") + F.col("_inner_starts")).over(
            wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    starts = rows.join(chunk_stats.select("userId", "chunk", "_offset", "_first_starts"),
                       ["userId", "chunk"])
    is_start = F.when(F.col("_prev_ts").isNull(), F.col("_first_starts")) \
        .otherwise(F.when(F.col("ts") - F.col("_prev_ts") > gap_ms, 1).otherwise(0))
    numbered = starts.withColumn(
        "session_number", F.col("_offset") + F.sum(is_start).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = numbered.groupBy("userId", "session_number").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"),
        F.count(F.lit(1)).cast("bigint").alias("plays"),
        F.countDistinct("sessionId").cast("bigint").alias("logged_sessions"))
    return sessions.select(F.col("userId").alias("user_id"), F.col("session_number").cast("bigint"),
                           epoch_ms_to_timestamp("_start").alias("session_start"),
                           epoch_ms_to_timestamp("_end").alias("session_end"),
                           "plays", "logged_sessions")


def listener_retention(events: DataFrame) -> DataFrame:
    """How many listeners of each starting week play again in the weeks after it.

    Weeks start on Monday. A user's weeks are one small set (one entry per calendar
    week), so a single shuffle of the plays finds the first week and all later ones.
    """
    week = F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts")))
    users = (filter_next_song(events).where(F.col("userId").isNotNull())
             .groupBy("userId").agg(F.collect_set(week).alias("weeks")))
    active = (users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", F.expr("datediff(week, cohort_week) DIV 7").cast("int").alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max("active_users").over(Window.partitionBy("cohort_week"))  # all of them play in week 0
    return active.select("cohort_week", "weeks_since", size.alias("cohort_users"), "active_users",
                         (F.col("active_users") / size).alias("retention"))


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """The largest number of songs playing in one second of each day, and the first second with that number.

    A play covers its ``length``, rounded up to whole seconds, from its start on. Plays without a positive, finite
    length are left out, as are days on which no play starts. Plays that began on an earlier day count.

    Starts and ends are summed by second first. So a day is a window over at most 86,400 rows however many plays it
    has, and days are tied together by one number each: the plays in progress at midnight.
    """
    plays = unique_events(filter_next_song(events).where("ts IS NOT NULL AND length > 0 AND length < double('infinity')"), ["ts", "length"])
    start = F.call_function("div", F.col("ts"), F.lit(1000))
    end = start + F.least(F.ceil("length"), F.lit(LONGEST_PLAY))
    changes = plays.select(F.explode(F.array(*(
        F.struct(second.alias("second"), F.lit(n).cast("bigint").alias("n"), F.lit(starts).alias("starts"))
        for second, n, starts in ((start, 1, True), (end, -1, False), (start - F.pmod(start, F.lit(DAY_MS // 1000)), 0, False))))).alias("c"))
    seconds = (changes.groupBy("c.second").agg(F.sum("c.n").alias("n"), F.max("c.starts").alias("starts"))
               .withColumn("day", F.floor(F.col("second") / (DAY_MS // 1000))))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    midnight = (seconds.groupBy("day").agg(F.sum("n").alias("n"))
                .select("day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    playing = F.sum("n").over(Window.partitionBy("day").orderBy("second"))
    peaks = (seconds.withColumn("playing", playing).groupBy("day")
             .agg(F.max(F.struct("playing", (-F.col("second")).alias("at"))).alias("peak"), F.max("starts").alias("starts"))
             .where("starts").join(midnight, "day"))
    at = epoch_ms_to_timestamp(F.col("peak.at") * -1000)
    return peaks.select(F.to_date(at).alias("day"), (F.col("peak.playing") + F.col("before")).alias("peak_plays"), at.alias("peak_at"))

"""Users as they were: versions of their profile and level over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions.timeparts import epoch_ms_to_timestamp
from zoneflow.operators.star import filter_next_song

PROFILE = ["first_name", "last_name", "gender", "level"]
_ORDER = ["ts", "session_id", "item"]


def profile_plays(events: DataFrame) -> DataFrame:
    """The plays of known users, with the profile that each was logged with and its day."""
    return filter_next_song(events).where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
        F.to_date(epoch_ms_to_timestamp("ts")).alias("play_day"))


def _changes(rows: DataFrame, *chunk: str) -> DataFrame:
    """The rows at which a user's profile differs from the row before in the same chunk, and the first of each chunk."""
    before = F.lag(F.struct(*PROFILE)).over(Window.partitionBy(*chunk).orderBy(*_ORDER))
    return rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*PROFILE))).drop("_before")


def daily_profiles(plays: DataFrame) -> DataFrame:
    """The first play of each day and those that change the profile within the day.

    A repeated event counts once. All that a later version depends on is kept, so days can be
    rebuilt one by one, and a very active user is split by day.
    """
    return _changes(plays.distinct(), "user_id", "play_day")


def user_versions(daily: DataFrame) -> DataFrame:
    """Number each user's runs of plays with the same profile, and say from when to when each is valid.

    ``valid_to`` is the start of the next version, NULL for the current one. A user who returns to an earlier
    profile gets a new version.
    """
    order = Window.partitionBy("user_id").orderBy(*_ORDER)
    start = epoch_ms_to_timestamp("ts")
    return _changes(daily, "user_id").select(
        "user_id", F.row_number().over(order).cast("bigint").alias("version"), *PROFILE, start.alias("valid_from"),
        F.lead(start).over(order).alias("valid_to"), F.lead("ts").over(order).isNull().alias("is_current"))


def with_profiles(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Give each fact row the profile that its user had at its ``start_time``.

    Of several versions that start within that second, the last one counts. A row without a user, or from before the first version,
    has NULLs. Plays and versions are lined up by user and day; each day begins with the version of the days before,
    so no task has to order all plays of one user.
    """
    names = ["version", *PROFILE[:3], "profile_level"]
    known = (versions.withColumnRenamed("level", "profile_level")
             .select("user_id", F.col("valid_from").alias("_at"), F.struct(*names).alias("_profile")))
    known = known.withColumn("_day", F.to_date("_at"))
    plays = fact.where("user_id IS NOT NULL").withColumn("_day", F.to_date("start_time"))

    days = (known.select("user_id", "_day", "_profile")
            .unionByName(plays.select("user_id", "_day").distinct(), allowMissingColumns=True)
            .groupBy("user_id", "_day").agg(F.max("_profile").alias("_profile")))  # the highest version of the day
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    begins = days.select("user_id", "_day", F.col("_day").cast("timestamp_ntz").alias("_at"),
                         F.last("_profile", ignorenulls=True).over(earlier).alias("_profile")).where("_profile IS NOT NULL")

    lined_up = (plays.withColumn("_at", F.col("start_time")).withColumn("_play", F.lit(True))
                .unionByName(known.unionByName(begins), allowMissingColumns=True))
    until = Window.partitionBy("user_id", "_day").orderBy("_at", F.col("_play").asc_nulls_first(), "_profile.version")
    found = lined_up.withColumn("_profile", F.last("_profile", ignorenulls=True).over(until)).where("_play")
    return (found.select(*fact.columns, "_profile.*")
            .unionByName(fact.where("user_id IS NULL"), allowMissingColumns=True)
            .select(*schemas.SONGPLAY_COLUMNS, *names))

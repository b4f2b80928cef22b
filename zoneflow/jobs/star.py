"""Song-play entry points over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators import listening, play_stats, profiles, quality, star, upgrades, user_agents
from zoneflow.operators import similar_artists as similar
from zoneflow.plans import star as star_jobs
from zoneflow.plans.workspace import Workspace
from zoneflow.sources.tables import read_table


def _events(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "play_events")


def _songs(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def _fact(spark, data_dir) -> DataFrame:
    return star.fact_songplays(_events(spark, data_dir), _songs(spark, data_dir))


def _star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five star tables, built (lazily) from the staged inputs."""
    events, songs = _events(spark, data_dir), _songs(spark, data_dir)
    return {"songplays": star.with_songplay_id(star.fact_songplays(events, songs)),
            "users": star.dim_users(events), "songs": star.dim_songs(songs),
            "artists": star.dim_artists(songs), "time": star.dim_time(events)}


# ------------------------------------------------------------ transforms

def filter_next_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-play events only."""
    return star.filter_next_song(_events(spark, data_dir))


def join_events_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events matched to songs by artist name and exact duration."""
    return star.join_events_songs(_events(spark, data_dir), _songs(spark, data_dir))


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's epoch milliseconds with its whole-second timestamp."""
    return star.event_times(_events(spark, data_dir))


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct song-play fact rows."""
    return _fact(spark, data_dir)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user profiles and levels seen in plays."""
    return star.dim_users(_events(spark, data_dir))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songs from the staged song metadata."""
    return star.dim_songs(_songs(spark, data_dir))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists from the staged song metadata."""
    return star.dim_artists(_songs(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct play times with their calendar parts."""
    return star.dim_time(_events(spark, data_dir))


# ------------------------------------------------------------ loads and checks

def load_fact_songplays(spark: SparkSession, data_dir: str, insert_mode: str = "append") -> DataFrame:
    """Load the fact rows with generated keys into an empty songplays table."""
    ws = Workspace.create(spark, "load_fact_songplays")
    table = ws.table("songplays")
    star_jobs.load_fact(ws, table, _events(spark, data_dir), _songs(spark, data_dir),
                        insert_mode=insert_mode)
    return spark.table(table)


def load_dimension(spark: SparkSession, data_dir: str, dimension: str = "users",
                   insert_mode: str = "append") -> DataFrame:
    """Load one dimension by name into an empty table."""
    ws = Workspace.create(spark, "load_dimension")
    table = ws.table(dimension)
    star_jobs.load_dimension(ws, table, dimension, _events(spark, data_dir),
                             _songs(spark, data_dir), insert_mode)
    return spark.table(table)


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users dimension twice in truncate mode; one copy remains."""
    ws = Workspace.create(spark, "truncate_reload")
    table = ws.table("users")
    for _ in range(2):
        star_jobs.load_dimension(ws, table, "users", _events(spark, data_dir),
                                 _songs(spark, data_dir), star_jobs.TRUNCATE)
    return spark.table(table)


def insert_by_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert distinct (level, user) pairs into users through 'level, user_id'."""
    ws = Workspace.create(spark, "insert_by_column_list")
    table = ws.table("users")
    star_jobs.create_table(spark, table, schemas.USERS, ws.path("star", "users"))
    pairs = star.filter_next_song(_events(spark, data_dir)).select("level", "userId").distinct()
    star_jobs.insert_append(spark, table, pairs, ["level", "user_id"])
    return spark.table(table)


def quality_gate(spark: SparkSession, data_dir: str, tables: str = "songplays, users, songs, artists, time",
                 raise_on_failure: bool = False) -> DataFrame:
    """Null-key and row-count report for the named star tables.

    With ``raise_on_failure`` the report is enforced and a table with NULL
    keys raises; the report is returned either way.
    """
    report = quality.quality_report(_star_tables(spark, data_dir), tables)
    if raise_on_failure:
        quality.enforce(report)
    return report


def null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing key in each star table."""
    return quality.quality_report(_star_tables(spark, data_dir)).select("table_name", "null_rows")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each star table."""
    return quality.quality_report(_star_tables(spark, data_dir)).select("table_name", "row_count")


def _table_check(spark: SparkSession, data_dir: str, table: str, column: str) -> DataFrame:
    report = quality.table_report(table, _star_tables(spark, data_dir)[table])
    return report.select(F.col(column).alias("count"))


def nulls_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with any of songplay_id, start_time, user_id NULL (one count)."""
    return _table_check(spark, data_dir, "songplays", "null_rows")


def nulls_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users rows with a NULL user_id (one count)."""
    return _table_check(spark, data_dir, "users", "null_rows")


def nulls_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs rows with a NULL song_id (one count)."""
    return _table_check(spark, data_dir, "songs", "null_rows")


def nulls_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists rows with a NULL artist_id (one count)."""
    return _table_check(spark, data_dir, "artists", "null_rows")


def nulls_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time rows with a NULL start_time (one count)."""
    return _table_check(spark, data_dir, "time", "null_rows")


def count_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the fact table (one count)."""
    return _table_check(spark, data_dir, "songplays", "row_count")


def count_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the users dimension (one count)."""
    return _table_check(spark, data_dir, "users", "row_count")


def count_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the songs dimension (one count)."""
    return _table_check(spark, data_dir, "songs", "row_count")


def count_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the artists dimension (one count)."""
    return _table_check(spark, data_dir, "artists", "row_count")


def count_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the time dimension (one count)."""
    return _table_check(spark, data_dir, "time", "row_count")


# ------------------------------------------------------------ statistics

def plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per hour of day and level."""
    return play_stats.plays_per_hour(_fact(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs with their titles."""
    return play_stats.top_songs(_fact(spark, data_dir), _songs(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played artists with their names."""
    return play_stats.top_artists(_fact(spark, data_dir), _songs(spark, data_dir))


def user_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who moved between free and paid, with their changes."""
    return play_stats.user_level_changes(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged session: user, events, plays, start, end and length."""
    return play_stats.session_summary(_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listening users per day and level."""
    return play_stats.daily_active_users(_events(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: plays, those matching a song, and the rest."""
    return play_stats.unmatched_plays(_events(spark, data_dir), _songs(spark, data_dir))


def late_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed log file: rows from before its own day and how late."""
    return play_stats.late_events_report(_events(spark, data_dir))


def duplicate_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events logged more than once, with their copies."""
    return play_stats.duplicate_events_report(_events(spark, data_dir))


def plays_by_location_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and distinct listeners per location and level."""
    return play_stats.plays_by_location_level(_fact(spark, data_dir))


def approx_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per day (HyperLogLog++)."""
    return play_stats.approx_distinct_listeners(_events(spark, data_dir))


def approx_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter artists with estimated plays (frequent-items sketch)."""
    return play_stats.approx_top_artists(_events(spark, data_dir))


def user_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per browser, operating system and device."""
    return user_agents.user_agent_families(_events(spark, data_dir))


def weekly_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per artist and week, with the change from the artist's previous week."""
    return listening.weekly_artist_plays(_fact(spark, data_dir))


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sessions split by 30 minutes without a play."""
    return listening.gap_sessions(_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most songs playing at one moment of each day."""
    return listening.peak_concurrent_plays(_events(spark, data_dir))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners of each starting week who play again in later weeks."""
    return listening.listener_retention(_events(spark, data_dir))


def recover_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, then add the plays that miss a song by spelling or length; return those."""
    ws = Workspace.create(spark, "recover_unmatched_plays")
    table, events, songs = ws.table("songplays"), _events(spark, data_dir), _songs(spark, data_dir)
    star_jobs.load_fact(ws, table, events, songs)
    return star_jobs.add_recovered_plays(ws, table, events, songs)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each played artist the ten others whose listeners overlap most."""
    return similar.similar_artists(_fact(spark, data_dir))


def predict_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each free listener turns to the paid level in the last 30 days of the log."""
    return upgrades.predict_upgrades(_events(spark, data_dir))


def plays_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the name, gender and level that their user had at that time."""
    plays = profiles.profile_plays(_events(spark, data_dir))
    return profiles.with_profiles(_fact(spark, data_dir), profiles.user_versions(profiles.daily_profiles(plays)))

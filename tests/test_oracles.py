"""Each query with oracle SQL equals DuckDB's answer over the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_bag
from zoneflow.jobs import books as book_jobs
from zoneflow.jobs import star as star_jobs
from zoneflow.operators import books_sql, listening_sql, star_sql

CASES = {
    "lenient_cast": (book_jobs.lenient_cast, books_sql.LENIENT_CAST_SQL),
    "regex_extract_rating": (book_jobs.regex_extract_rating, books_sql.REGEX_EXTRACT_RATING_SQL),
    "join_isbn": (book_jobs.join_isbn, books_sql.JOIN_ISBN_SQL),
    "raw_to_cleaned": (book_jobs.raw_to_cleaned, books_sql.RAW_TO_CLEANED_SQL),
    "dedup_by_isbn": (book_jobs.dedup_by_isbn, books_sql.DEDUP_BY_ISBN_SQL),
    "filter_budget": (book_jobs.filter_budget, books_sql.FILTER_BUDGET_SQL),
    "cleaned_to_curated": (book_jobs.cleaned_to_curated, books_sql.CLEANED_TO_CURATED_SQL),
    "create_zone_tables": (book_jobs.create_zone_tables, books_sql.CLEANED_TO_CURATED_SQL),
    "order_by_rating": (book_jobs.order_by_rating, books_sql.ORDER_BY_RATING_SQL),
    "pick_best_book": (book_jobs.pick_best_book, books_sql.PICK_BEST_BOOK_SQL),
    "weekly_pick_per_list": (book_jobs.weekly_pick_per_list, books_sql.WEEKLY_PICK_PER_LIST_SQL),
    "edition_summary": (book_jobs.edition_summary, books_sql.EDITION_SUMMARY_SQL),
    "cross_list_books": (book_jobs.cross_list_books, books_sql.CROSS_LIST_BOOKS_SQL),
    "unmatched_list_books": (book_jobs.unmatched_list_books, books_sql.UNMATCHED_LIST_BOOKS_SQL),
    "catalog_duplicate_isbns": (book_jobs.catalog_duplicate_isbns, books_sql.CATALOG_DUPLICATE_ISBNS_SQL),
    "weeks_on_list": (book_jobs.weeks_on_list, books_sql.WEEKS_ON_LIST_SQL),
    "list_churn": (book_jobs.list_churn, books_sql.LIST_CHURN_SQL),
    "zone_row_counts": (book_jobs.zone_row_counts, books_sql.ZONE_ROW_COUNTS_SQL),
    "flatten_lists": (book_jobs.flatten_lists, books_sql.FLATTEN_LISTS_SQL),
    "author_leaderboard": (book_jobs.author_leaderboard, books_sql.AUTHOR_LEADERBOARD_SQL),
    "catalog_column_profile": (book_jobs.catalog_column_profile, books_sql.CATALOG_COLUMN_PROFILE_SQL),
    "write_partitioned_parquet": (book_jobs.write_partitioned_parquet_roundtrip,
                                  books_sql.RAW_TO_CLEANED_SQL),
    "filter_next_song": (star_jobs.filter_next_song, star_sql.FILTER_NEXT_SONG_SQL),
    "epoch_ms_to_timestamp": (star_jobs.epoch_ms_to_timestamp, star_sql.EPOCH_MS_TO_TIMESTAMP_SQL),
    "join_events_songs": (star_jobs.join_events_songs, star_sql.JOIN_EVENTS_SONGS_SQL),
    "fact_songplays": (star_jobs.fact_songplays, star_sql.FACT_SONGPLAYS_SQL),
    "dim_users": (star_jobs.dim_users, star_sql.DIM_USERS_SQL),
    "dim_songs": (star_jobs.dim_songs, star_sql.DIM_SONGS_SQL),
    "dim_artists": (star_jobs.dim_artists, star_sql.DIM_ARTISTS_SQL),
    "dim_time": (star_jobs.dim_time, star_sql.DIM_TIME_SQL),
    "load_dimension": (star_jobs.load_dimension, star_sql.DIM_USERS_SQL),
    "truncate_reload": (star_jobs.truncate_reload, star_sql.DIM_USERS_SQL),
    "plays_per_hour": (star_jobs.plays_per_hour, star_sql.PLAYS_PER_HOUR_SQL),
    "top_songs": (star_jobs.top_songs, star_sql.TOP_SONGS_SQL),
    "top_artists": (star_jobs.top_artists, star_sql.TOP_ARTISTS_SQL),
    "daily_active_users": (star_jobs.daily_active_users, star_sql.DAILY_ACTIVE_USERS_SQL),
    "unmatched_plays": (star_jobs.unmatched_plays, star_sql.UNMATCHED_PLAYS_SQL),
    "late_events_report": (star_jobs.late_events_report, star_sql.LATE_EVENTS_REPORT_SQL),
    "duplicate_events_report": (star_jobs.duplicate_events_report, star_sql.DUPLICATE_EVENTS_REPORT_SQL),
    "plays_by_location_level": (star_jobs.plays_by_location_level, star_sql.PLAYS_BY_LOCATION_LEVEL_SQL),
    "session_summary": (star_jobs.session_summary, star_sql.SESSION_SUMMARY_SQL),
    "row_counts": (star_jobs.row_counts, star_sql.ROW_COUNTS_SQL),
    "listener_retention": (star_jobs.listener_retention, listening_sql.LISTENER_RETENTION_SQL),
    "weekly_artist_plays": (star_jobs.weekly_artist_plays, listening_sql.WEEKLY_ARTIST_PLAYS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_oracle_sql(spark, test_data_dir, scale, name):
    fn, sql = CASES[name]
    data = os.path.join(test_data_dir, scale)
    assert_same_bag(fn(spark, data), data, sql)

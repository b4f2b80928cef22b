"""Plain SQL (DuckDB dialect) for the star-schema queries, used as test oracles.

Each constant states in plain SQL what the DataFrame code in
:mod:`zoneflow.operators.star` and :mod:`zoneflow.operators.play_stats`
computes, over views named like the input tables (``play_events``,
``song_catalog``). Whole seconds come from integer division of ``ts``.
"""

# start_time: the epoch plus ts // 1000 seconds, truncated toward zero.
_START = ("(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(ts / 1000) AS BIGINT)))")

FILTER_NEXT_SONG_SQL = "SELECT * FROM play_events WHERE page = 'NextSong'"

EPOCH_MS_TO_TIMESTAMP_SQL = f"SELECT ts, {_START} AS start_time FROM play_events"

JOIN_EVENTS_SONGS_SQL = """
SELECT e.ts, e.userId, e.sessionId, e.itemInSession, e.artist, e.length, e.song,
       s.song_id, s.artist_id, s.title
FROM play_events e JOIN song_catalog s ON e.artist = s.artist_name AND e.length = s.duration
"""

FACT_SONGPLAYS_SQL = f"""
SELECT DISTINCT {_START.replace('ts', 'e.ts')} AS start_time, e.userId AS user_id, e.level,
       s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM play_events e JOIN song_catalog s ON e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong'
"""

DIM_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_events WHERE page = 'NextSong'
"""

DIM_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

DIM_TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(weekofyear(start_time) AS INT) AS weekday
FROM (SELECT DISTINCT {_START} AS start_time FROM play_events WHERE page = 'NextSong')
"""

PLAYS_PER_HOUR_SQL = f"""
SELECT CAST(hour(start_time) AS INT) AS hour, level, count(*) AS plays
FROM ({FACT_SONGPLAYS_SQL}) GROUP BY 1, 2
"""

TOP_SONGS_SQL = f"""
WITH counts AS (SELECT song_id, count(*) AS plays FROM ({FACT_SONGPLAYS_SQL}) GROUP BY song_id),
     ranked AS (SELECT *, row_number() OVER (ORDER BY plays DESC, song_id) AS rank FROM counts)
SELECT r.rank, r.song_id, (SELECT min(title) FROM song_catalog s WHERE s.song_id = r.song_id) AS title,
       r.plays
FROM ranked r WHERE r.rank <= 10
"""

TOP_ARTISTS_SQL = f"""
WITH counts AS (SELECT artist_id, count(*) AS plays FROM ({FACT_SONGPLAYS_SQL}) GROUP BY artist_id),
     ranked AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist_id) AS rank FROM counts)
SELECT r.rank, r.artist_id,
       (SELECT min(artist_name) FROM song_catalog s WHERE s.artist_id = r.artist_id) AS artist_name,
       r.plays
FROM ranked r WHERE r.rank <= 10
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({_START} AS DATE) AS day, level, count(DISTINCT userId) AS users
FROM play_events WHERE page = 'NextSong' GROUP BY 1, 2
"""

UNMATCHED_PLAYS_SQL = f"""
WITH plays AS (SELECT DISTINCT * FROM play_events WHERE page = 'NextSong'),
     flagged AS (
       SELECT CAST({_START} AS DATE) AS day,
              EXISTS (SELECT 1 FROM song_catalog s
                      WHERE s.artist_name = p.artist AND s.duration = p.length) AS hit
       FROM plays p)
SELECT day, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE NOT hit) AS unmatched
FROM flagged GROUP BY day
"""

LATE_EVENTS_REPORT_SQL = f"""
WITH e AS (
  SELECT source_file, CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)
         AS file_date, CAST({_START} AS DATE) AS event_date FROM play_events)
SELECT source_file, file_date, count(*) AS rows,
       count(*) FILTER (WHERE event_date < file_date) AS late_rows,
       coalesce(max(CASE WHEN event_date < file_date THEN date_diff('day', event_date, file_date) END), 0)
         AS max_days_late
FROM e GROUP BY source_file, file_date
"""

DUPLICATE_EVENTS_REPORT_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session, count(*) AS copies,
       min(source_file) AS source_file
FROM play_events GROUP BY sessionId, itemInSession HAVING count(*) > 1
"""

PLAYS_BY_LOCATION_LEVEL_SQL = f"""
SELECT location, level, count(*) AS plays, count(DISTINCT user_id) AS users
FROM ({FACT_SONGPLAYS_SQL}) GROUP BY location, level
"""

SESSION_SUMMARY_SQL = """
WITH s AS (
  SELECT sessionId, min(userId) AS user_id, count(DISTINCT itemInSession) AS events,
         count(DISTINCT CASE WHEN page = 'NextSong' THEN itemInSession END) AS plays,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM play_events GROUP BY sessionId)
SELECT sessionId AS session_id, user_id, events, plays,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(first_ts / 1000) AS BIGINT)) AS start_time,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(trunc(last_ts / 1000) AS BIGINT)) AS end_time,
       CAST(trunc(last_ts / 1000) AS BIGINT) - CAST(trunc(first_ts / 1000) AS BIGINT) AS length_seconds
FROM s
"""

ROW_COUNTS_SQL = f"""
SELECT 'songplays' AS table_name, (SELECT count(*) FROM ({FACT_SONGPLAYS_SQL})) AS row_count
UNION ALL SELECT 'users', (SELECT count(*) FROM ({DIM_USERS_SQL}))
UNION ALL SELECT 'songs', (SELECT count(*) FROM ({DIM_SONGS_SQL}))
UNION ALL SELECT 'artists', (SELECT count(*) FROM ({DIM_ARTISTS_SQL}))
UNION ALL SELECT 'time', (SELECT count(*) FROM ({DIM_TIME_SQL}))
"""

"""Plain SQL (DuckDB dialect) for the listening-pattern queries, used as test oracles."""

from zoneflow.operators.star_sql import FACT_SONGPLAYS_SQL

WEEKLY_ARTIST_PLAYS_SQL = f"""
WITH weekly AS (
  SELECT artist_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS plays
  FROM ({FACT_SONGPLAYS_SQL}) GROUP BY 1, 2)
SELECT artist_id, week_start, plays,
       lag(week_start) OVER (PARTITION BY artist_id ORDER BY week_start) AS previous_week,
       plays - lag(plays) OVER (PARTITION BY artist_id ORDER BY week_start) AS change
FROM weekly
"""

LISTENER_RETENTION_SQL = """
WITH weekly AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', TIMESTAMP '1970-01-01 00:00:00'
                               + to_seconds(CAST(trunc(ts / 1000) AS BIGINT))) AS DATE) AS week
  FROM play_events WHERE page = 'NextSong' AND userId IS NOT NULL),
     cohorts AS (SELECT userId, min(week) AS cohort_week FROM weekly GROUP BY userId),
     sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_since, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM weekly JOIN cohorts USING (userId) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
"""

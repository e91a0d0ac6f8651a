"""DuckDB statements stating what the streaming jobs hold once the whole stream is consumed."""

USER_DEVICES_STREAM_SQL = """
WITH act AS (
    SELECT DISTINCT CAST(e.user_id AS VARCHAR) AS user_id, d.browser_type,
           CAST(e.event_time AS DATE) AS date_active
    FROM web_events e JOIN devices d ON e.device_id = d.device_id
    WHERE e.user_id IS NOT NULL AND d.browser_type IS NOT NULL)
SELECT user_id, browser_type, list(date_active ORDER BY date_active) AS device_activity_datelist
FROM act GROUP BY user_id, browser_type"""

HOST_HITS_STREAM_SQL = """
SELECT host, CAST(event_time AS DATE) AS day, count(*)::BIGINT AS hits
FROM web_events WHERE host IS NOT NULL GROUP BY 1, 2"""

WEB_EVENTS_DEDUP_STREAM_SQL = """
SELECT DISTINCT user_id, device_id, referrer, host, url, event_time FROM web_events"""

WEB_SESSIONS_STREAM_SQL = """
WITH e AS (
    SELECT user_id, event_time, url, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
    FROM web_events WHERE user_id IS NOT NULL),
n AS (
    SELECT *, count(*) FILTER (before IS NULL OR event_time > before + INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY event_time) AS number
    FROM e)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS hits,
       (list(url ORDER BY event_time, url))[1] AS entry_url
FROM n GROUP BY user_id, number"""

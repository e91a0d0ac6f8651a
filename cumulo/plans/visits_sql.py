"""DuckDB statements stating the results of the visit jobs directly from the raw events."""

HOST_ROLLING_VISITORS_SQL = """
WITH v AS (
    SELECT host, user_id, CAST(event_time AS DATE) AS day FROM web_events
    WHERE host IS NOT NULL AND event_time >= '2023-01-01' AND event_time < '2023-04-01'),
spine AS (
    SELECT host, CAST(unnest(generate_series(min(day), DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS day FROM v GROUP BY host),
d AS (SELECT DISTINCT * FROM v WHERE user_id IS NOT NULL)
SELECT s.host, s.day, count(DISTINCT user_id) FILTER (d.day > s.day - 7) AS visitors_7d,
       count(DISTINCT user_id) FILTER (d.day > s.day - 30) AS visitors_30d,
       count(DISTINCT user_id) FILTER (d.day >= date_trunc('month', s.day)) AS visitors_month
FROM spine s LEFT JOIN d ON d.host = s.host AND d.day <= s.day AND d.day > s.day - 31
GROUP BY 1, 2"""

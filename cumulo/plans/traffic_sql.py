"""DuckDB statements stating what the web-traffic jobs return, computed directly from the events.

Each expands keys over calendar days with ``generate_series`` and uses plain
grouping, independent of the incremental and mask logic of the Spark jobs.
"""

_ACT = """act AS (
    SELECT DISTINCT CAST(e.user_id AS VARCHAR) AS user_id, d.browser_type,
           CAST(e.event_time AS DATE) AS date_active
    FROM web_events e JOIN devices d ON e.device_id = d.device_id
    WHERE e.user_id IS NOT NULL AND d.browser_type IS NOT NULL)"""

_HITS = """hits AS (
    SELECT host, CAST(event_time AS DATE) AS day, count(*)::BIGINT AS hits,
           count(DISTINCT user_id)::BIGINT AS visitors
    FROM web_events WHERE host IS NOT NULL GROUP BY host, CAST(event_time AS DATE))"""

_USER_DAYS = """ud AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM web_events
    WHERE user_id IS NOT NULL AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-04-01')"""


def _days(first: str, last: str) -> str:
    return f"CAST(unnest(generate_series({first}, {last}, INTERVAL 1 DAY)) AS DATE)"


DAILY_ACTIVE_DEVICES_SQL = f"WITH {_ACT} SELECT user_id, browser_type, date_active FROM act"


def _datelist_state(day: str) -> str:
    return f"""
WITH {_ACT}
SELECT user_id, browser_type, list(date_active ORDER BY date_active) AS device_activity_datelist,
       DATE '{day}' AS date
FROM act WHERE date_active <= DATE '{day}' GROUP BY user_id, browser_type"""


USER_DEVICES_STATE_2023_01_31_SQL = _datelist_state("2023-01-31")

USER_DEVICES_STATES_SQL = f"""
WITH {_ACT},
keys AS (SELECT user_id, browser_type, min(date_active) AS first_day FROM act GROUP BY user_id, browser_type),
spine AS (SELECT user_id, browser_type, {_days("first_day", "DATE '2023-03-31'")} AS date FROM keys)
SELECT s.user_id, s.browser_type,
       (SELECT list(a.date_active ORDER BY a.date_active) FROM act a
        WHERE a.user_id = s.user_id AND a.browser_type = s.browser_type AND a.date_active <= s.date)
           AS device_activity_datelist,
       s.date
FROM spine s"""


def _mask(as_of: str, days: int) -> str:
    return f"""
WITH {_ACT},
ud AS (SELECT DISTINCT user_id, date_active FROM act WHERE date_active <= DATE '{as_of}'),
m AS (
    SELECT user_id,
           sum(CASE WHEN date_active > DATE '{as_of}' - {days}
                    THEN (1::BIGINT << (31 - (DATE '{as_of}' - date_active))::INTEGER) ELSE 0 END)::BIGINT AS v
    FROM ud GROUP BY user_id)
SELECT user_id, v AS datelist_int,
       (SELECT string_agg(CASE WHEN ((v >> (31 - i)::INTEGER) & 1) = 1 THEN '1' ELSE '0' END, '' ORDER BY i)
        FROM range(32) t(i)) AS datelist_bits,
       bit_count(v)::INTEGER AS active_days, bit_count(v) > 0 AS is_monthly_active
FROM m"""


USER_ACTIVITY_MASK_SQL = _mask("2023-01-31", 30)

USER_WEEKLY_ACTIVITY_MASK_SQL = _mask("2023-01-31", 7)

USER_ACTIVITY_MASK_AS_WRITTEN_SQL = f"""
WITH {_ACT},
m AS (
    SELECT user_id,
           (sum(CASE WHEN date_active > DATE '2023-01-31' - 30
                     THEN (1::BIGINT << (32 - (DATE '2023-01-31' - date_active))::INTEGER) ELSE 0 END)
            % 4294967296)::BIGINT AS v
    FROM act WHERE date_active <= DATE '2023-01-31' GROUP BY user_id)
SELECT user_id, v AS datelist_int,
       (SELECT string_agg(CASE WHEN ((v >> (31 - i)::INTEGER) & 1) = 1 THEN '1' ELSE '0' END, '' ORDER BY i)
        FROM range(32) t(i)) AS datelist_bits,
       bit_count(v)::INTEGER AS active_days
FROM m"""

ACTIVITY_CALENDAR_SQL = f"""
WITH {_ACT},
users AS (SELECT DISTINCT user_id FROM act WHERE date_active <= DATE '2023-01-31'),
series AS (SELECT {_days("DATE '2023-01-02'", "DATE '2023-01-31'")} AS series_date)
SELECT u.user_id, s.series_date,
       EXISTS (SELECT 1 FROM act a WHERE a.user_id = u.user_id AND a.date_active = s.series_date) AS is_active
FROM users u CROSS JOIN series s"""

DAILY_HOST_TRAFFIC_SQL = f"WITH {_HITS} SELECT host, day, hits, visitors AS unique_visitors FROM hits"


def _host_dense(first: str | None, last: str) -> str:
    lo = f"AND day >= DATE '{first}'" if first else ""
    anchor = f"DATE '{first}'" if first else "min(day)"
    return f"""{_HITS},
h AS (SELECT * FROM hits WHERE day <= DATE '{last}' {lo}),
keys AS (SELECT host, {anchor} AS anchor FROM h GROUP BY host),
grid AS (SELECT host, anchor, {_days("anchor", f"DATE '{last}'")} AS day FROM keys),
dense AS (SELECT g.host, g.anchor, g.day, COALESCE(h.hits, 0)::BIGINT AS hits
          FROM grid g LEFT JOIN h ON h.host = g.host AND h.day = g.day)"""


def _host_state(last: str, first: str | None = None) -> str:
    return f"""
WITH {_host_dense(first, last)}
SELECT host, anchor AS anchor_date, 'host_activity' AS metric_name, list(hits ORDER BY day) AS metric_array,
       DATE '{last}' AS date
FROM dense GROUP BY host, anchor"""


HOST_METRIC_STATE_2023_01_03_SQL = _host_state("2023-01-03")

HOST_METRIC_ALIGNED_SQL = _host_state("2023-03-31", first="2023-01-01")

HOST_METRIC_STATES_SQL = f"""
WITH {_host_dense(None, "2023-03-31")}
SELECT s.host, s.anchor AS anchor_date, 'host_activity' AS metric_name,
       (SELECT list(d.hits ORDER BY d.day) FROM dense d WHERE d.host = s.host AND d.day <= s.day) AS metric_array,
       s.day AS date
FROM dense s"""

HOST_METRIC_UNPACK_SQL = f"WITH {_host_dense(None, '2023-03-31')} SELECT host, day, hits FROM dense"


def monthly_reduced_sql(last: str) -> str:
    """The month-by-host table after loading every day up to ``last``."""
    return _monthly(last)


def _monthly(last: str) -> str:
    return f"""
WITH {_HITS}
SELECT date_trunc('month', day)::DATE AS month_start, host,
       list(hits ORDER BY day) AS daily_hits_array, list(visitors ORDER BY day) AS daily_unique_visitors,
       least(DATE '{last}', last_day(min(day)))::DATE AS date
FROM hits WHERE day <= DATE '{last}' GROUP BY date_trunc('month', day), host"""


HOST_MONTHLY_REDUCED_2023_01_03_SQL = _monthly("2023-01-03")

HOST_MONTHLY_REDUCED_2023_03_31_SQL = _monthly("2023-03-31")

HOST_MONTHLY_REDUCED_DENSE_SQL = f"""
WITH {_HITS},
months AS (
    SELECT date_trunc('month', day)::DATE AS month_start, host FROM hits WHERE day <= DATE '2023-03-31'
    GROUP BY 1, 2),
grid AS (
    SELECT month_start, host, least(DATE '2023-03-31', last_day(month_start))::DATE AS last,
           {_days("month_start", "least(DATE '2023-03-31', last_day(month_start))")} AS day
    FROM months)
SELECT g.month_start, g.host, list(COALESCE(h.hits, 0)::BIGINT ORDER BY g.day) AS daily_hits_array,
       list(COALESCE(h.visitors, 0)::BIGINT ORDER BY g.day) AS daily_unique_visitors, g.last AS date
FROM grid g LEFT JOIN hits h ON h.host = g.host AND h.day = g.day
GROUP BY g.month_start, g.host, g.last"""

ACTIVE_USER_COUNTS_DAILY_SQL = f"""
WITH {_USER_DAYS},
days AS (SELECT {_days("DATE '2023-01-01'", "DATE '2023-03-31'")} AS day)
SELECT d.day,
       (SELECT count(DISTINCT user_id) FROM ud WHERE ud.day = d.day)::BIGINT AS dau,
       (SELECT count(DISTINCT user_id) FROM ud WHERE ud.day BETWEEN d.day - 6 AND d.day)::BIGINT AS wau,
       (SELECT count(DISTINCT user_id) FROM ud WHERE ud.day BETWEEN d.day - 29 AND d.day)::BIGINT AS mau
FROM days d"""

USER_RETENTION_BY_COHORT_SQL = f"""
WITH {_USER_DAYS},
c AS (SELECT user_id, min(day) AS cohort FROM ud GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort),
grid AS (SELECT cohort, n, unnest(range(0, least(29, DATE '2023-03-31' - cohort) + 1)) AS off FROM sizes),
active AS (SELECT c.cohort, (ud.day - c.cohort) AS off, count(*) AS a
           FROM c JOIN ud ON ud.user_id = c.user_id GROUP BY 1, 2)
SELECT g.cohort AS cohort_date, g.off::INTEGER AS day_offset, g.n::BIGINT AS cohort_size,
       COALESCE(a.a, 0)::BIGINT AS active_users, (COALESCE(a.a, 0) / g.n)::DOUBLE AS retention
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND a.off = g.off"""

BROWSER_DAILY_USERS_SQL = f"""
WITH {_ACT}
SELECT browser_type, date_active AS day, count(DISTINCT user_id)::BIGINT AS users
FROM act GROUP BY browser_type, date_active"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH b AS (
    SELECT e.user_id, count(DISTINCT d.browser_type) AS browsers
    FROM (SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id IS NOT NULL) e
    JOIN devices d ON d.device_id = e.device_id GROUP BY e.user_id)
SELECT e.user_id, min(CAST(e.event_time AS DATE)) AS first_active, max(CAST(e.event_time AS DATE)) AS last_active,
       count(DISTINCT CAST(e.event_time AS DATE))::INTEGER AS active_days, count(*)::BIGINT AS events,
       COALESCE(any_value(b.browsers), 0)::INTEGER AS browsers
FROM web_events e LEFT JOIN b ON b.user_id = e.user_id
WHERE e.user_id IS NOT NULL GROUP BY e.user_id"""

DEVICE_KEY_VIOLATIONS_SQL = """
SELECT device_id, count(*)::BIGINT AS copies, count(DISTINCT browser_type)::INTEGER AS browser_types,
       count(DISTINCT (browser_type, os_type, device_type,
                       browser_type IS NULL, os_type IS NULL, device_type IS NULL)) > 1 AS conflicting
FROM devices GROUP BY device_id HAVING count(*) > 1"""

TOP_HOSTS_MONTHLY_SQL = """
WITH m AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, host, count(*)::BIGINT AS hits
    FROM web_events WHERE host IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY hits DESC, host) AS host_rank FROM m)
SELECT month_start, host_rank::INTEGER AS host_rank, host, hits FROM r WHERE host_rank <= 10"""

HOST_ACTIVITY_SUMMARY_SQL = """
SELECT host, min(CAST(event_time AS DATE)) AS first_day, max(CAST(event_time AS DATE)) AS last_day,
       count(DISTINCT CAST(event_time AS DATE))::INTEGER AS active_days, count(*)::BIGINT AS hits,
       count(DISTINCT user_id)::BIGINT AS visitors
FROM web_events WHERE host IS NOT NULL GROUP BY host"""

HOST_MONTHLY_TOTALS_SQL = f"""
WITH {_HITS},
v AS (SELECT date_trunc('month', event_time)::DATE AS month_start, host, count(DISTINCT user_id) AS visitors
      FROM web_events WHERE host IS NOT NULL GROUP BY 1, 2)
SELECT date_trunc('month', h.day)::DATE AS month_start, h.host, sum(h.hits)::BIGINT AS hits,
       count(*)::INTEGER AS active_days, max(h.hits)::BIGINT AS peak_day_hits, any_value(v.visitors)::BIGINT AS visitors
FROM hits h JOIN v ON v.host = h.host AND v.month_start = date_trunc('month', h.day)::DATE
GROUP BY 1, 2"""

WEB_EVENTS_DAILY_QUALITY_SQL = """
WITH g AS (
    SELECT user_id, device_id, referrer, host, url, event_time, count(*) AS n
    FROM web_events GROUP BY user_id, device_id, referrer, host, url, event_time)
SELECT CAST(event_time AS DATE) AS day, sum(n)::BIGINT AS events, (sum(n) - count(*))::BIGINT AS repeated_rows,
       sum(CASE WHEN user_id IS NULL THEN n ELSE 0 END)::BIGINT AS anonymous,
       sum(CASE WHEN host IS NULL THEN n ELSE 0 END)::BIGINT AS no_host,
       sum(CASE WHEN device_id IS NULL
                  OR device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
                THEN n ELSE 0 END)::BIGINT AS unknown_device
FROM g GROUP BY CAST(event_time AS DATE)"""

MONTHLY_ACTIVE_USERS_EXACT_SQL = """
SELECT date_trunc('month', event_time)::DATE AS month_start, count(DISTINCT user_id)::DOUBLE AS approx_users
FROM web_events GROUP BY 1"""

DAILY_UNIQUE_VISITORS_EXACT_SQL = f"WITH {_HITS} SELECT host, day, visitors::DOUBLE AS approx_visitors FROM hits"

USER_GROWTH_ACCOUNTING_SQL = f"""
WITH {_USER_DAYS},
days AS (SELECT {_days("DATE '2023-01-01'", "DATE '2023-03-31'")} AS day),
firsts AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY user_id),
seen AS (
    SELECT d.day, f.first_day, EXISTS (SELECT 1 FROM ud WHERE ud.user_id = f.user_id AND ud.day = d.day) AS today,
           EXISTS (SELECT 1 FROM ud WHERE ud.user_id = f.user_id AND ud.day = d.day - 1) AS yesterday
    FROM days d JOIN firsts f ON f.first_day <= d.day)
SELECT d.day, count(*) FILTER (first_day = d.day) AS new_users,
       count(*) FILTER (today AND yesterday) AS retained,
       count(*) FILTER (today AND NOT yesterday AND first_day < d.day) AS resurrected,
       count(*) FILTER (yesterday AND NOT today) AS churned,
       count(*) FILTER (NOT today AND NOT yesterday AND first_day < d.day) AS stale
FROM days d LEFT JOIN seen s ON s.day = d.day GROUP BY d.day"""

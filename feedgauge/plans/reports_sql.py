"""DuckDB SQL reference queries for the ``reports`` plans."""

from feedgauge.plans.shared_sql import CTR, LIKES, LOGS, NEW_USER_COUNTS, VIEWS

FEED_KPIS_DAILY = f"""
WITH {LOGS}
SELECT event_date, count(DISTINCT user_id) AS dau_feed, {LIKES} AS likes, {VIEWS} AS views,
       likes + views AS events, count(DISTINCT post_id) AS posts, likes / dau_feed AS lpu, {CTR} AS ctr
FROM feed WHERE event_date < '2023-06-14' GROUP BY event_date
"""

MESSAGE_KPIS_DAILY = f"""
WITH {LOGS}
SELECT event_date, count(DISTINCT user_id) AS dau_msg, count(*) AS msgs, count(*) / dau_msg AS mpu
FROM msgs WHERE event_date < '2023-06-14' GROUP BY event_date
"""

ACTIVE_USERS_DAILY = f"""
WITH {LOGS}
SELECT event_date, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (os = 'iOS') AS users_ios,
       count(DISTINCT user_id) FILTER (os = 'Android') AS users_android
FROM logs WHERE event_date < '2023-06-14' GROUP BY ALL
"""

_LOOKBACK = f"""
WITH {LOGS},
recent AS (FROM logs WHERE event_time BETWEEN '2023-03-06 00:00:00' AND '2023-06-14 00:00:00'),
starts AS (SELECT user_id, min(event_date) AS start_date FROM recent GROUP BY ALL)
"""

FIRST_SEEN = f"{_LOOKBACK} FROM starts"

NEW_USERS_DAILY = f"""
{_LOOKBACK}
SELECT event_date, {NEW_USER_COUNTS}
FROM (
    SELECT DISTINCT event_date, user_id, source FROM recent JOIN starts USING (user_id)
    WHERE event_date = start_date AND event_date >= '2023-06-06'
)
GROUP BY ALL
"""

FEED_REPORT_JOB = f"""
SELECT event_date, dau_feed AS dau, likes, views, ctr, round_even(ctr, 6) * 100 AS ctr_percent,
       event_date = max(event_date) OVER () AS is_digest
FROM ({FEED_KPIS_DAILY}) WHERE event_date >= '2023-06-07'
"""

FEED_TREND_SERIES = f"""
SELECT unnest(['dau', 'likes', 'views', 'ctr']) AS panel, unnest(['dau', 'likes', 'views', 'ctr']) AS metric,
       event_date, unnest([dau_feed, likes, views, ctr]) AS value
FROM ({FEED_KPIS_DAILY})
"""


def _app_series_sql(join_type: str) -> str:
    return f"""
    SELECT *, events + msgs AS events_all
    FROM ({FEED_KPIS_DAILY})
    {join_type} JOIN ({MESSAGE_KPIS_DAILY}) USING (event_date)
    {join_type} JOIN ({NEW_USERS_DAILY}) USING (event_date)
    {join_type} JOIN ({ACTIVE_USERS_DAILY}) USING (event_date)
    """


APP_OVERVIEW_DAILY = _app_series_sql("INNER")

APP_TREND_SERIES = f"""
SELECT CASE metric[1] WHEN 'e' THEN 'Events' WHEN 'u' THEN 'DAU' ELSE 'New users' END AS panel,
       metric, event_date, value
FROM ({APP_OVERVIEW_DAILY})
UNPIVOT (value FOR metric IN (
    events_all, users, users_ios, users_android, new_users, new_users_ads, new_users_organic
))
"""

APP_REPORT_JOB = f"""
WITH figures AS (
    FROM (SELECT * REPLACE (events_all AS events) FROM ({_app_series_sql("FULL")}))
    UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE event_date)))
),
digest AS (
    SELECT metric, max(value) FILTER (event_date = '2023-06-13') AS today,
           max(value) FILTER (event_date = '2023-06-12' AND metric <> 'events') AS day_ago,
           max(value) FILTER (event_date = '2023-06-06' AND metric <> 'events') AS week_ago
    FROM unnest(['events', 'likes', 'views', 'mpu', 'users', 'users_ios', 'users_android',
                 'new_users', 'new_users_ads', 'new_users_organic']) AS wanted(metric)
    LEFT JOIN figures USING (metric) GROUP BY ALL
)
SELECT DATE '2023-06-13' AS report_date, metric, today AS value,
       (today - day_ago) / nullif(day_ago, 0) AS change_day,
       (today - week_ago) / nullif(week_ago, 0) AS change_week
FROM digest
"""

KPI_PERIOD_CHANGE = f"""
WITH {LOGS},
figures AS (
    SELECT source, event_date, unnest(['dau_feed', 'likes', 'views', 'ctr']) AS metric,
           unnest([count(DISTINCT user_id), {LIKES}, {VIEWS}, {CTR}]) AS value
    FROM feed GROUP BY source, event_date
    UNION ALL
    SELECT source, event_date, unnest(['dau_msg', 'msgs', 'mpu']),
           unnest([count(DISTINCT user_id), count(*), count(*) / count(DISTINCT user_id)])
    FROM msgs GROUP BY source, event_date
)
SELECT f.*, (f.value - d.value) / nullif(d.value, 0) AS change_day,
       (f.value - w.value) / nullif(w.value, 0) AS change_week
FROM figures f
LEFT JOIN figures d
  ON d.source IS NOT DISTINCT FROM f.source AND d.metric = f.metric AND d.event_date = f.event_date - 1
LEFT JOIN figures w
  ON w.source IS NOT DISTINCT FROM f.source AND w.metric = f.metric AND w.event_date = f.event_date - 7
WHERE f.event_date < '2023-06-14'
"""

LATEST_SNAPSHOT_BY_SEGMENT = f"""
WITH {LOGS}
SELECT os, source, event_date, count(DISTINCT user_id) AS dau, {LIKES} AS likes, {VIEWS} AS views,
       {CTR} AS ctr, (DATE '2023-06-13' - event_date)::INT AS days_stale
FROM feed WHERE event_date < '2023-06-14' GROUP BY os, source, event_date
QUALIFY event_date = max(event_date) OVER (PARTITION BY os, source)
"""

ADHOC_LOG_SQL = f"""
WITH {LOGS},
audiences AS (
    SELECT event_date, count(DISTINCT user_id) AS everyone,
           count(DISTINCT user_id) FILTER (log_name = 'feed') AS readers,
           count(DISTINCT user_id) FILTER (log_name = 'messages') AS writers
    FROM logs WHERE event_date BETWEEN '2023-05-15' AND '2023-06-13' GROUP BY ALL
)
SELECT event_date, everyone - writers AS feed_only, everyone - readers AS messages_only,
       readers + writers - everyone AS both_products
FROM audiences
"""

"""DuckDB SQL reference queries for the exact results of the ``audience`` plans."""

from feedgauge.plans.shared_sql import (
    CTR,
    GENDER,
    LIKES,
    LOGS,
    MESSAGES,
    NEW_USER_COUNTS,
    VIEWS,
)

_USER_DAYS_CTES = (
    f"{LOGS}, user_days AS (SELECT DISTINCT user_id, event_date FROM logs)"
)

NEW_USERS_BACKFILL = f"""
WITH {_USER_DAYS_CTES},
arrivals AS (
    SELECT DISTINCT event_date, user_id, source,
           EXISTS (FROM user_days u WHERE u.user_id = l.user_id AND u.event_date < l.event_date) AS known
    FROM logs l
    WHERE event_date < '2023-06-14' AND NOT EXISTS (
        FROM user_days u WHERE u.user_id = l.user_id AND l.event_date - u.event_date BETWEEN 1 AND 99
    )
)
SELECT event_date, {NEW_USER_COUNTS}, count(DISTINCT user_id) FILTER (known) AS returning_users
FROM arrivals GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH {_USER_DAYS_CTES},
members AS (
    SELECT user_id, min(event_date) AS cohort_date,
           first(source ORDER BY event_time, source NULLS LAST) AS source
    FROM logs GROUP BY user_id
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_date, source) AS cohort_users FROM members)
SELECT cohort_date, source, (event_date - cohort_date)::INT AS day_number, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM sized JOIN user_days USING (user_id) GROUP BY 1, 2, 3, 4
"""

WEEKLY_GROWTH = f"""
WITH {LOGS},
user_weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM logs),
weeks AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM user_weeks
),
states AS (
    SELECT week_start, user_id, bool_or(week = week_start) AS active, bool_or(week < week_start) AS known,
           bool_or(week = week_start - 7) AS recent
    FROM weeks JOIN user_weeks ON week <= week_start GROUP BY ALL
)
SELECT week_start, count(*) FILTER (active) AS active_users, count(*) FILTER (NOT known) AS new_users,
       count(*) FILTER (active AND recent) AS retained,
       count(*) FILTER (active AND known AND NOT recent) AS returned,
       count(*) FILTER (recent AND NOT active) AS churned
FROM states GROUP BY ALL
"""

ROLLING_ACTIVE_USERS = f"""
WITH {_USER_DAYS_CTES},
days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
    FROM user_days
)
SELECT day AS event_date, count(DISTINCT user_id) FILTER (day = u.event_date) AS dau,
       count(DISTINCT user_id) FILTER (day - u.event_date < 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM days LEFT JOIN user_days u ON u.event_date BETWEEN day - 29 AND day GROUP BY day
"""

AUDIENCE_CUBE = f"""
WITH {LOGS}
SELECT event_date,
       ['gender+os+source', 'gender+os', 'gender+source', 'gender', 'os+source', 'os', 'source', 'all']
           [grouping(gender, os, source) + 1] AS dimensions,
       gender, os, source, count(DISTINCT user_id) AS users,
       {LIKES} AS likes, {VIEWS} AS views, {MESSAGES} AS messages
FROM (SELECT * REPLACE ({GENDER} AS gender) FROM logs)
GROUP BY event_date, CUBE (gender, os, source)
"""

TOP_POSTS_DAILY = f"""
WITH {LOGS},
posts AS (
    SELECT event_date, post_id, {VIEWS} AS views, count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
           {LIKES} AS likes, {CTR} AS ctr
    FROM feed WHERE post_id IS NOT NULL GROUP BY ALL
)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY views DESC, likes DESC, post_id))::INT AS post_rank,
       * EXCLUDE event_date
FROM posts WHERE views > 0 QUALIFY post_rank <= 10
"""

USER_SESSIONS = f"""
WITH {LOGS},
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap FROM logs
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS row_count,
       {VIEWS} AS views, {LIKES} AS likes, {MESSAGES} AS messages
FROM numbered GROUP BY user_id, visit
"""

LIKE_ATTRIBUTION = f"""
WITH {LOGS},
waits AS (
    SELECT l.event_date, epoch(l.event_time - v.event_time) AS wait
    FROM (FROM feed WHERE action = 'like') l ASOF LEFT JOIN (FROM feed WHERE action = 'view') v
      ON l.user_id = v.user_id AND l.post_id = v.post_id AND l.event_time >= v.event_time
)
SELECT event_date, count(*) AS likes, count(wait) AS matched, count(*) - count(wait) AS unmatched,
       avg(wait) AS mean_seconds, median(wait) AS median_seconds
FROM waits GROUP BY ALL
"""

MESSAGE_REPLY_DAILY = f"""
WITH {LOGS},
waits AS (
    SELECT m.*, if(r.event_time <= m.event_time + INTERVAL 1 DAY, epoch(r.event_time - m.event_time), NULL) AS wait
    FROM (FROM msgs WHERE user_id <> receiver_id) m ASOF LEFT JOIN msgs r
      ON m.user_id = r.receiver_id AND m.receiver_id = r.user_id AND m.event_time < r.event_time
)
SELECT event_date, count(*) AS messages, count(DISTINCT list_sort([user_id, receiver_id])) AS conversations,
       count(wait) AS answered, count(wait) / count(*) AS reply_rate,
       avg(wait) AS mean_seconds, median(wait) AS median_seconds
FROM waits GROUP BY ALL
"""

_IN_FIRST_WEEK = (
    "user_id = users.user_id AND event_time < users.started + INTERVAL 168 HOUR"
)

ACTIVATION_FUNNEL = f"""
WITH {LOGS},
starts AS (
    SELECT user_id, min(event_time) AS started, first(source ORDER BY event_time, source NULLS LAST) AS source
    FROM logs GROUP BY user_id
),
viewers AS (
    SELECT *, (SELECT min(event_time) FROM feed WHERE {_IN_FIRST_WEEK} AND action = 'view') AS view_time
    FROM starts users
),
likers AS (
    SELECT *, (
        SELECT min(event_time) FROM feed WHERE {_IN_FIRST_WEEK} AND action = 'like' AND event_time >= view_time
    ) AS like_time
    FROM viewers users
),
writers AS (
    SELECT *, (SELECT min(event_time) FROM msgs WHERE {_IN_FIRST_WEEK} AND event_time >= like_time) AS message_time
    FROM likers users
)
SELECT started::DATE AS cohort_date, source, count(*) AS users, count(view_time) AS viewed, count(like_time) AS liked,
       count(message_time) AS messaged, avg(epoch_us(message_time) - epoch_us(started)) / 1e6 AS mean_seconds
FROM writers GROUP BY ALL
"""

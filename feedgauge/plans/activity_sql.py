"""DuckDB SQL reference queries for the ``activity`` plans."""

from feedgauge.plans.shared_sql import GENDER, LIKES, LOGS, VIEWS

_COUNTERS = "views, likes, messages_received, messages_sent, users_received, users_sent"
_COUNTER_SELECTOR = "COLUMNS('^(views|likes|messages_.*|users_.*)$')"

_PROFILE_CTES = f"""
WITH {LOGS},
feed_users AS (
    SELECT event_date, user_id, os, {GENDER} AS gender, age, {VIEWS} AS views, {LIKES} AS likes
    FROM feed GROUP BY ALL
),
sent AS (
    SELECT event_date, user_id, os, {GENDER} AS gender, age,
           count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_received
    FROM msgs GROUP BY ALL
),
received AS (
    SELECT event_date, receiver_id AS user_id,
           count(*) AS messages_received, count(DISTINCT msgs.user_id) AS users_sent
    FROM msgs WHERE receiver_id IS NOT NULL GROUP BY ALL
)
"""


def _activity_ctes(join_type: str) -> str:
    return f"""
    {_PROFILE_CTES},
    message_users AS (SELECT * FROM sent {join_type} JOIN received USING (event_date, user_id)),
    activity AS (
        SELECT coalesce(f.event_date, m.event_date) AS event_date, coalesce(f.user_id, m.user_id) AS user_id,
               coalesce(f.os, m.os) AS os, coalesce(f.gender, m.gender) AS gender,
               coalesce(f.age, m.age) AS age, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
               coalesce(messages_received, 0) AS messages_received,
               coalesce(messages_sent, 0) AS messages_sent,
               coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
        FROM feed_users f FULL JOIN message_users m
          ON f.event_date = m.event_date AND f.user_id = m.user_id AND f.gender = m.gender
         AND f.os IS NOT DISTINCT FROM m.os AND f.age IS NOT DISTINCT FROM m.age
    )
    """


def _slice_sql(dimension: str) -> str:
    return f"""
    SELECT event_date, '{dimension}' AS dimensions, {dimension}::VARCHAR AS dimensions_value,
           sum({_COUNTER_SELECTOR})::BIGINT
    FROM activity GROUP BY ALL
    """


FEED_USER_DAILY = f"{_PROFILE_CTES} FROM feed_users WHERE event_date < '2023-06-14'"
MESSAGES_SENT_DAILY = f"{_PROFILE_CTES} FROM sent WHERE event_date < '2023-06-14'"
MESSAGES_RECEIVED_DAILY = (
    f"{_PROFILE_CTES} FROM received WHERE event_date < '2023-06-14'"
)
USER_ACTIVITY_DAILY = (
    f"{_activity_ctes('INNER')} FROM activity WHERE event_date < '2023-06-14'"
)
PLATFORM_SLICES = f"{_activity_ctes('LEFT')} FROM ({_slice_sql('os')}) WHERE event_date < '2023-06-14'"

ALL_SLICES = f"{_activity_ctes('INNER')} {_slice_sql('gender')} UNION ALL {_slice_sql('age')} UNION ALL {_slice_sql('os')}"
DAILY_SLICES_JOB = f"SELECT * FROM ({ALL_SLICES}) WHERE event_date = '2023-06-13'"
DAILY_SLICES_BACKFILL = f"SELECT * FROM ({ALL_SLICES}) WHERE event_date < '2023-06-14'"

SLICE_CATALOG_JOB = f"""
SELECT date_trunc('week', event_date)::DATE AS week_start, dimensions, dimensions_value, count(*) AS days,
       sum({_COUNTER_SELECTOR})::BIGINT
FROM ({DAILY_SLICES_BACKFILL}) GROUP BY ALL
"""

SLICE_TABLE_UPSERT = f"""
SELECT * FROM ({ALL_SLICES}) WHERE event_date BETWEEN '2023-06-07' AND '2023-06-13'
UNION ALL
SELECT * FROM slice_history WHERE event_date NOT BETWEEN '2023-06-07' AND '2023-06-13'
"""

SLICE_TABLE_REPAIR = f"""
WITH kept AS (
    SELECT *, count(*) OVER same_slice AS copies
    FROM slice_history
    WINDOW same_slice AS (PARTITION BY event_date, dimensions, dimensions_value)
    QUALIFY row_number() OVER (same_slice ORDER BY [{_COUNTERS}] DESC) = 1
),
totals AS (
    SELECT event_date, dimensions, sum({_COUNTER_SELECTOR})
    FROM kept WHERE dimensions IN ('gender', 'age', 'os') GROUP BY ALL
),
complete AS (
    SELECT event_date FROM totals GROUP BY event_date HAVING count(*) = 3 AND count(DISTINCT [{_COUNTERS}]) = 1
)
SELECT *, event_date IN (FROM complete) AS day_complete FROM kept
"""

MESSAGE_USER_DAILY = f"""
{_PROFILE_CTES},
senders AS (
    SELECT event_date, user_id, count(*) AS sent, count(DISTINCT receiver_id) AS receivers
    FROM msgs GROUP BY ALL
)
SELECT event_date, user_id, coalesce(sent, 0) AS messages_sent, coalesce(receivers, 0) AS users_received,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_sent, 0) AS users_sent
FROM senders FULL JOIN received USING (event_date, user_id)
"""

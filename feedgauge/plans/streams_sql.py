"""DuckDB SQL reference queries for the final output of the ``streams`` plans that count every row."""

from feedgauge.plans.activity_sql import ALL_SLICES
from feedgauge.plans.experiments_sql import EXPERIMENT_INPUT_CTES
from feedgauge.plans.loading_sql import MESSAGE_FILE_LOAD, MESSAGE_HEADER
from feedgauge.plans.monitoring_sql import scored_buckets_ctes
from feedgauge.plans.shared_sql import LIKES, LOGS, VIEWS

STREAM_DAILY_SLICES = ALL_SLICES

STREAM_ALERTS = f"""
{scored_buckets_ctes(open_bucket="(SELECT max(bucket_ts) FROM bucketed)")}
SELECT bucket_ts, metric, current_value, diff_day, diff_week, direction FROM scores WHERE is_alert
"""

STREAM_NEW_USERS = f"""
WITH {LOGS},
arrivals AS (SELECT DISTINCT ON (user_id) event_time, log_name FROM logs ORDER BY event_time, log_name)
SELECT date_trunc('hour', event_time) AS hour_ts, count(*) AS new_users,
       count(*) FILTER (log_name = 'feed') AS via_feed, count(*) FILTER (log_name = 'messages') AS via_messages
FROM arrivals GROUP BY ALL
"""

STREAM_EXPERIMENT_READOUT = f"""
{EXPERIMENT_INPUT_CTES}
SELECT experiment_id, arm, count(*) AS users, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(likes) / nullif(sum(views), 0) AS pooled_ctr
FROM plan_units GROUP BY ALL
"""

STREAM_FEED_DEDUP = f"""
WITH {LOGS}
SELECT event_date, count(*) AS row_count, count(DISTINCT user_id) AS users, {LIKES} AS likes, {VIEWS} AS views
FROM (SELECT DISTINCT * EXCLUDE loaded_at FROM feed WHERE loaded_at <= event_time + INTERVAL 7 DAY)
GROUP BY ALL
"""

STREAM_MESSAGE_FILE_LOAD = f"""
WITH lines AS (
    SELECT file_name, verdict, event_time FROM ({MESSAGE_FILE_LOAD})
    UNION ALL
    SELECT file_name, 'header', NULL FROM message_export_lines WHERE line_text = {MESSAGE_HEADER}
)
SELECT file_name, count(*) FILTER (verdict = 'header') AS header_lines,
       count(*) FILTER (verdict = 'ok') AS good_lines,
       count(*) FILTER (verdict NOT IN ('header', 'ok')) AS bad_lines,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM lines GROUP BY ALL
"""

"""DuckDB SQL reference queries for the ``monitoring`` plans."""

from feedgauge.plans.shared_sql import (
    CTR,
    UNPIVOT_DIMENSIONS,
    LIKES,
    LOGS,
    MESSAGES,
    VIEWS,
)

_METRICS = "users_feed, users_messages, likes, views, ctr, messages"
_METRIC_NAMES = f"string_split('{_METRICS}', ', ')"
_BUCKETED_CTES = f"{LOGS}, bucketed AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS bucket_ts FROM logs)"


def scored_buckets_ctes(
    open_bucket: str = "'2023-06-14 19:45:00'",
    segments: str = "'' AS dimension, '' AS dimension_value",
) -> str:
    """Build a WITH clause that aggregates the logs into ``buckets`` and computes anomaly ``scores``."""
    return f"""
    WITH {_BUCKETED_CTES},
    any_buckets AS (
        SELECT dimension, dimension_value, event_date, bucket_ts, strftime(bucket_ts, '%H:%M') AS hm,
               count(DISTINCT user_id) FILTER (log_name = 'feed') AS users_feed,
               count(DISTINCT user_id) FILTER (log_name = 'messages') AS users_messages,
               {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr, {MESSAGES} AS messages
        FROM (SELECT *, {segments} FROM bucketed) WHERE bucket_ts < {open_bucket} GROUP BY ALL
    ),
    buckets AS (FROM any_buckets WHERE users_feed > 0 AND users_messages > 0),
    points AS (SELECT *, unnest({_METRIC_NAMES}) AS metric, unnest([{_METRICS}]) AS value FROM buckets),
    baselines AS (
        SELECT dimension, dimension_value, bucket_ts, metric,
               p.value AS current_value, d.value AS day_value, w.value AS week_value
        FROM points p
        LEFT JOIN (SELECT * REPLACE (bucket_ts + INTERVAL 1 DAY AS bucket_ts) FROM points) d
            USING (dimension, dimension_value, bucket_ts, metric)
        LEFT JOIN (SELECT * REPLACE (bucket_ts + INTERVAL 7 DAY AS bucket_ts) FROM points) w
            USING (dimension, dimension_value, bucket_ts, metric)
    ),
    scores AS (
        SELECT *,
               if(current_value > day_value, day_value / current_value,
                  current_value / nullif(day_value, 0)) - 1 AS diff_day,
               if(current_value > week_value, week_value / current_value,
                  current_value / nullif(week_value, 0)) - 1 AS diff_week,
               if((current_value - day_value) * (current_value - week_value) > 0,
                  least(-diff_day, -diff_week), 0) AS severity,
               severity >= 0.25 AS is_alert,
               if(is_alert, if(current_value > day_value, 'up', 'down'), NULL) AS direction
        FROM baselines
    )
    """


MONITOR_METRICS = f"""
{scored_buckets_ctes()} SELECT event_date, bucket_ts, hm, {_METRICS} FROM buckets WHERE event_date >= '2023-06-07'
"""

GAPLESS_MONITOR_METRICS = f"""
{scored_buckets_ctes()}
SELECT bucket_ts::DATE AS event_date, bucket_ts, strftime(bucket_ts, '%H:%M') AS hm,
       coalesce(users_feed, 0) AS users_feed, coalesce(users_messages, 0) AS users_messages,
       coalesce(likes, 0) AS likes, coalesce(views, 0) AS views, ctr, coalesce(messages, 0) AS messages
FROM range(TIMESTAMP '2023-06-07', TIMESTAMP '2023-06-14 19:45:00', INTERVAL 15 MINUTE) AS calendar(bucket_ts)
LEFT JOIN any_buckets USING (bucket_ts)
"""

FEED_BUCKETS = f"""
{scored_buckets_ctes()}
SELECT event_date, bucket_ts, hm, users_feed, likes, views, ctr FROM any_buckets WHERE users_feed > 0
"""

MESSAGE_BUCKETS = f"""
{scored_buckets_ctes()}
SELECT event_date, bucket_ts, hm, users_messages, messages FROM any_buckets WHERE messages > 0
"""

ANOMALY_BACKTEST = f"{scored_buckets_ctes()} SELECT * EXCLUDE (dimension, dimension_value, severity) FROM scores"

ANOMALY_ALERTS_JOB = f"""
{scored_buckets_ctes()}
SELECT * EXCLUDE (dimension, dimension_value, severity, is_alert)
FROM scores WHERE is_alert AND bucket_ts = (SELECT max(bucket_ts) FROM buckets)
"""

SEGMENT_ALERTS = f"""
{scored_buckets_ctes(segments=UNPIVOT_DIMENSIONS)}
SELECT * EXCLUDE (day_value, week_value, severity, is_alert)
FROM scores WHERE is_alert AND dimension IN ('os', 'source')
"""

ALERT_DAY_OVERLAY = f"""
{scored_buckets_ctes()}
SELECT metric, hm, max(value) FILTER (event_date = '2023-06-14') AS today_value,
       max(value) FILTER (event_date = '2023-06-13') AS day_value,
       max(value) FILTER (event_date = '2023-06-07') AS week_value
FROM points WHERE event_date IN ('2023-06-14', '2023-06-13', '2023-06-07') GROUP BY ALL
"""

ALERT_THRESHOLD_SWEEP = f"""
{scored_buckets_ctes()},
trials AS (
    SELECT metric, unnest([10, 15, 20, 25, 30, 40, 50]) AS threshold_pct
    FROM unnest({_METRIC_NAMES}) AS metrics(metric)
)
SELECT metric, threshold_pct, count(current_value + day_value + week_value) AS scored,
       count(*) FILTER (severity >= threshold_pct / 100) AS alerts,
       count(DISTINCT bucket_ts::DATE) FILTER (severity >= threshold_pct / 100) AS alert_days
FROM trials LEFT JOIN scores USING (metric) GROUP BY metric, threshold_pct
"""

ALERT_EPISODES = f"""
{scored_buckets_ctes()},
alerts AS (FROM scores WHERE is_alert),
starts AS (
    SELECT metric, bucket_ts AS start_ts FROM alerts a
    WHERE NOT EXISTS (
        FROM alerts b
        WHERE b.metric = a.metric AND b.direction = a.direction AND b.bucket_ts = a.bucket_ts - INTERVAL 15 MINUTE
    )
)
SELECT a.metric, start_ts, max(bucket_ts) + INTERVAL 15 MINUTE AS end_ts, direction,
       count(*) AS buckets, max(severity) AS peak_severity
FROM alerts a ASOF JOIN starts s ON a.metric = s.metric AND bucket_ts >= start_ts GROUP BY ALL
"""

OUTAGE_ALERTS = f"""
WITH {_BUCKETED_CTES},
counts AS (SELECT log_name AS name, bucket_ts AS ts, count(*) AS n FROM bucketed GROUP BY ALL),
calendar AS (
    SELECT unnest(['feed', 'messages']) AS log_name, range AS bucket_ts
    FROM range(TIMESTAMP '2023-06-07', TIMESTAMP '2023-06-14 19:45:00', INTERVAL 15 MINUTE)
),
silent AS (
    SELECT *,
           coalesce((SELECT n FROM counts WHERE name = log_name AND ts = bucket_ts - INTERVAL 1 DAY), 0)
               AS day_rows,
           coalesce((SELECT n FROM counts WHERE name = log_name AND ts = bucket_ts - INTERVAL 7 DAY), 0)
               AS week_rows,
           (SELECT max(ts) FROM counts WHERE name = log_name AND ts < bucket_ts) AS last_active
    FROM calendar ANTI JOIN counts ON name = log_name AND ts = bucket_ts
)
SELECT * EXCLUDE last_active, day_rows > 0 AND week_rows > 0 AS is_alert,
       greatest(last_active + INTERVAL 15 MINUTE, TIMESTAMP '2023-06-07') AS gap_start
FROM silent
"""

ALERT_DRILLDOWN = f"""
WITH {_BUCKETED_CTES},
counts AS (
    SELECT if(log_name = 'feed', action || 's', 'messages') AS metric, dimension, dimension_value,
           count(*) FILTER (bucket_ts = '2023-06-14 19:30:00') AS current_count,
           count(*) FILTER (bucket_ts = '2023-06-13 19:30:00') AS day_count,
           count(*) FILTER (bucket_ts = '2023-06-07 19:30:00') AS week_count,
           current_count - (day_count + week_count) / 2 AS excess
    FROM (SELECT *, {UNPIVOT_DIMENSIONS} FROM bucketed WHERE log_name = 'messages' OR action IN ('like', 'view'))
    GROUP BY 1, 2, 3 HAVING current_count + day_count + week_count > 0
)
SELECT *, excess / nullif(sum(excess) OVER (PARTITION BY metric, dimension), 0) AS excess_share FROM counts
"""

BUCKET_COMPLETENESS = f"""
WITH {_BUCKETED_CTES}
SELECT log_name, bucket_ts, count(*) AS row_count,
       count(*) FILTER (loaded_at <= bucket_ts + INTERVAL 15 MINUTE) AS at_close,
       count(*) FILTER (loaded_at <= bucket_ts + INTERVAL 30 MINUTE) AS after_15m,
       count(*) FILTER (loaded_at <= bucket_ts + INTERVAL 75 MINUTE) AS after_1h,
       count(*) FILTER (loaded_at <= bucket_ts + INTERVAL '1 day 15 minutes') AS after_1d,
       max(epoch(loaded_at - event_time)) AS max_delay_seconds
FROM bucketed GROUP BY ALL
"""

"""DuckDB SQL reference queries for the ``loading`` plans."""

from feedgauge.plans.shared_sql import LIKES, LOGS, MESSAGES, VIEWS


def _parse_integer_sql(expr: str, sql_type: str) -> str:
    return f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


def _parse_timestamp_sql(expr: str) -> str:
    parsed = f"try_cast({expr} AS TIMESTAMP)"
    return f"if(strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0, {parsed}, NULL)"


def _extract_json_sql(key: str) -> str:
    return f"nullif(json_extract(doc, '$.{key}')::VARCHAR, 'null')"


_VALIDATION_STATUS = """
CASE WHEN malformed THEN 'malformed' WHEN user_id IS NULL THEN 'bad_user'
     WHEN event_time IS NULL THEN 'bad_time' WHEN bad_field THEN 'bad_field' ELSE 'ok' END AS verdict
"""

_FEED_EVENT_COLUMNS = (
    "user_id, post_id, action, event_time, os, gender, age, source, exp_group"
)

FEED_FILE_LOAD = f"""
WITH documents AS (SELECT file_name, try_cast(line_text AS JSON) AS doc FROM feed_export_lines),
decoded AS (
    SELECT file_name, json_type(doc) IS DISTINCT FROM 'OBJECT' AS malformed,
           {_parse_integer_sql(_extract_json_sql("user_id"), "BIGINT")} AS user_id, {_parse_integer_sql(_extract_json_sql("post_id"), "BIGINT")} AS post_id,
           doc ->> 'action' AS action, {_parse_timestamp_sql("(doc ->> 'time')")} AS event_time, doc ->> 'os' AS os,
           {_parse_integer_sql(_extract_json_sql("gender"), "INT")} AS gender, {_parse_integer_sql(_extract_json_sql("age"), "INT")} AS age,
           doc ->> 'source' AS source, {_parse_integer_sql(_extract_json_sql("exp_group"), "INT")} AS exp_group,
           list_count([{_extract_json_sql("post_id")}, {_extract_json_sql("gender")}, {_extract_json_sql("age")}, {_extract_json_sql("exp_group")}])
               > list_count([post_id, gender, age, exp_group]) AS bad_field
    FROM documents
)
SELECT file_name, verdict, if(verdict = 'ok', COLUMNS(* EXCLUDE (file_name, verdict, malformed, bad_field)), NULL)
FROM (SELECT *, {_VALIDATION_STATUS} FROM decoded)
"""

MESSAGE_HEADER = "replace('user_id reciever_id time os gender age source', ' ', chr(9))"

MESSAGE_FILE_LOAD = rf"""
WITH split AS (
    SELECT file_name, [nullif(field, '\N') FOR field IN string_split(coalesce(line_text, ''), chr(9))] AS f
    FROM message_export_lines WHERE line_text IS DISTINCT FROM {MESSAGE_HEADER}
),
decoded AS (
    SELECT file_name, len(f) <> 7 AS malformed,
           {_parse_integer_sql("f[1]", "BIGINT")} AS user_id, {_parse_integer_sql("f[2]", "BIGINT")} AS receiver_id,
           {_parse_timestamp_sql("f[3]")} AS event_time, f[4] AS os, {_parse_integer_sql("f[5]", "INT")} AS gender,
           {_parse_integer_sql("f[6]", "INT")} AS age, f[7] AS source,
           list_count([f[2], f[5], f[6]]) > list_count([receiver_id, gender, age]) AS bad_field
    FROM split
)
SELECT file_name, verdict, if(verdict = 'ok', COLUMNS(* EXCLUDE (file_name, verdict, malformed, bad_field)), NULL)
FROM (SELECT *, {_VALIDATION_STATUS} FROM decoded)
"""

FEED_DELIVERY_MERGE = f"""
WITH delivered AS (SELECT {_FEED_EVENT_COLUMNS} FROM ({FEED_FILE_LOAD}) WHERE verdict = 'ok'),
origins AS (
    SELECT event_time, 'stored' AS origin FROM feed_actions
    UNION ALL SELECT event_time, 'delivered' FROM delivered
    UNION ALL SELECT event_time, 'inserted' FROM (FROM delivered EXCEPT SELECT {_FEED_EVENT_COLUMNS} FROM feed_actions)
)
SELECT event_time::DATE AS event_date, count(*) FILTER (origin = 'stored') AS rows_before,
       count(*) FILTER (origin = 'delivered') AS lines_valid,
       count(*) FILTER (origin = 'inserted') AS rows_inserted,
       count(*) FILTER (origin <> 'delivered') AS rows_after
FROM origins GROUP BY ALL
"""

LOG_QUALITY_AUDIT = f"""
WITH {LOGS}
SELECT log_name, event_date, count(*) AS row_count,
       count(*) - count(DISTINCT ({_FEED_EVENT_COLUMNS}, receiver_id)) AS repeated_rows,
       count(*) FILTER (coalesce(post_id, receiver_id) IS NULL) AS null_target,
       count(*) FILTER (log_name = 'feed' AND (action IN ('view', 'like')) IS NOT TRUE) AS bad_action,
       count(*) FILTER ((os IN ('iOS', 'Android')) IS NOT TRUE) AS bad_os,
       count(*) FILTER ((source IN ('organic', 'ads')) IS NOT TRUE) AS bad_source,
       count(*) FILTER ((gender IN (0, 1)) IS NOT TRUE) AS bad_gender,
       count(*) FILTER ((age BETWEEN 1 AND 120) IS NOT TRUE) AS bad_age,
       count(*) FILTER (log_name = 'feed' AND (exp_group BETWEEN 0 AND 4) IS NOT TRUE) AS bad_group
FROM logs GROUP BY log_name, event_date
"""

_DAILY_METRICS = f"""
event_date, unnest(['dau_feed', 'dau_msg', 'likes', 'views', 'msgs']) AS metric,
unnest([count(DISTINCT user_id) FILTER (log_name = 'feed'),
        count(DISTINCT user_id) FILTER (log_name = 'messages'), {LIKES}, {VIEWS}, {MESSAGES}]) AS value
"""

LATE_ROWS_RESTATEMENT = f"""
WITH {LOGS},
early AS (SELECT {_DAILY_METRICS} FROM logs WHERE loaded_at < event_date + INTERVAL 35 HOUR GROUP BY event_date),
whole AS (SELECT {_DAILY_METRICS} FROM logs WHERE event_date < '2023-06-14' GROUP BY event_date)
SELECT event_date, metric, coalesce(early.value, 0) AS published, whole.value AS restated
FROM whole LEFT JOIN early USING (event_date, metric) WHERE published <> restated
"""

USER_REGISTRY_UPSERT = f"""
WITH {LOGS}
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time,
       first(source ORDER BY event_time, source NULLS LAST) AS first_source,
       first(os ORDER BY event_time DESC, os NULLS LAST) AS last_os,
       count(*) FILTER (log_name = 'feed') AS feed_rows, {MESSAGES} AS message_rows
FROM logs GROUP BY user_id
"""

USER_ATTRIBUTE_HISTORY = f"""
WITH {LOGS},
states AS (
    SELECT user_id, event_time, os, gender, age, source FROM logs
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_time
        ORDER BY loaded_at DESC, os NULLS LAST, gender NULLS LAST, age NULLS LAST, source NULLS LAST
    ) = 1
),
starts AS (
    FROM states
    QUALIFY (os, gender, age, source) IS DISTINCT FROM
        lag((os, gender, age, source)) OVER (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, (row_number() OVER in_time)::INT AS version, event_time AS valid_from,
       lead(event_time) OVER in_time AS valid_to, os, gender, age, source
FROM starts WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time)
"""

"""Shared DuckDB SQL fragments. The inputs are views named after their tables."""

LOGS = """
feed AS (SELECT *, event_time::DATE AS event_date FROM feed_actions),
msgs AS (SELECT *, event_time::DATE AS event_date FROM message_actions),
logs AS (SELECT *, 'feed' AS log_name FROM feed UNION ALL BY NAME SELECT *, 'messages' AS log_name FROM msgs)
"""

LIKES = "count(*) FILTER (action = 'like')"
VIEWS = "count(*) FILTER (action = 'view')"
MESSAGES = "count(*) FILTER (log_name = 'messages')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"
GENDER = "if(gender = 0, 'male', 'female')"

UNPIVOT_DIMENSIONS = f"""
unnest(['os', 'source', 'gender', 'age']) AS dimension,
unnest([os, source, {GENDER}, age::VARCHAR]) AS dimension_value
"""

NEW_USER_COUNTS = """
count(*) AS new_users,
count(*) FILTER (source = 'organic') AS new_users_organic,
count(*) FILTER (source = 'ads') AS new_users_ads
"""

"""DuckDB SQL reference queries for the ``models`` plans with exact, deterministic results."""

SIMILAR_POSTS = """
WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY post_id) AS likers
    FROM (SELECT DISTINCT user_id, post_id FROM feed_actions WHERE action = 'like' AND post_id IS NOT NULL)
),
pairs AS (
    SELECT a.post_id, b.post_id AS similar_post_id, count(*) AS common_likers,
           sqrt(count(*) * count(*) / max(a.likers * b.likers)) AS similarity
    FROM likes a JOIN likes b USING (user_id) WHERE a.post_id <> b.post_id GROUP BY ALL
)
SELECT post_id,
       (row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, similar_post_id))::INT AS post_rank,
       * EXCLUDE post_id
FROM pairs WHERE common_likers >= 2 QUALIFY post_rank <= 10
"""

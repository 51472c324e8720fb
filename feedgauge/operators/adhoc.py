"""Ad hoc SQL queries over the feed and message logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedgauge.session import isolated_session


def query_logs(
    feed: DataFrame,
    messages: DataFrame,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run any Spark SQL statement, unchanged, with the logs as the views ``feed_actions`` and ``message_actions``.

    ``:name`` markers are bound to ``parameters`` as typed values, so a value is never parsed as SQL. The statement
    runs in an isolated copy of the session, so the caller's views and settings are not affected.
    """
    session = isolated_session(
        feed.sparkSession, feed_actions=feed, message_actions=messages
    )
    return session.sql(sql, dict(parameters or {}))

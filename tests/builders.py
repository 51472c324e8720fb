"""Builders for test events and small DataFrames."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgauge.sources import schemas
from feedgauge.sources.logs import read_feed, read_messages

_ATTRIBUTES = {"os": "iOS", "gender": 0, "age": 20, "source": "organic"}


def at(value):
    """Parse a timestamp in 2023, such as ``at("06-13 12:00")``. Datetimes are returned unchanged."""
    return (
        value
        if isinstance(value, datetime)
        else datetime.fromisoformat(f"2023-{value}")
    )


def day(value):
    return at(value).date()


def view(user, time="06-13 12:00", **changes):
    event = {"user_id": user, "post_id": 1, "action": "view", "exp_group": 0}
    return {
        **event,
        "event_time": at(time),
        "loaded_at": at(time),
        **_ATTRIBUTES,
        **changes,
    }


def like(user, time="06-13 12:00", **changes):
    return view(user, time, action="like", **changes)


def message(sender, receiver, time="06-13 12:00", **changes):
    event = {"user_id": sender, "receiver_id": receiver}
    return {
        **event,
        "event_time": at(time),
        "loaded_at": at(time),
        **_ATTRIBUTES,
        **changes,
    }


def arrow_table(rows, schema):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schema, timestamp_utc=False)
    )


def feed_log(spark, rows):
    return read_feed(spark, spark.createDataFrame(arrow_table(rows, schemas.FEED)))


def message_log(spark, rows):
    return read_messages(
        spark, spark.createDataFrame(arrow_table(rows, schemas.MESSAGES))
    )


def logs(spark, rows):
    """Split mixed event rows into a feed DataFrame and a message DataFrame."""
    feed_rows = [row for row in rows if "action" in row]
    return feed_log(spark, feed_rows), message_log(
        spark, [row for row in rows if "action" not in row]
    )


def units(spark, counts_by_group):
    """Build a DataFrame of experiment units from each group's list of (likes, views)."""
    rows = [
        (group, user_id, likes, views, likes / views if views else None)
        for group, counts in counts_by_group.items()
        for user_id, (likes, views) in enumerate(counts)
    ]
    return frame(
        spark, rows, "exp_group int, user_id long, likes long, views long, ctr double"
    )


def frame(spark, rows, ddl):
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        arrow_table((dict(zip(schema.names, row)) for row in rows), schema), schema
    )

"""Tests for readers, writers, scratch storage and raw line parsing."""

import json
import random
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from feedgauge import scratch
from feedgauge.functions.periods import in_time_range
from feedgauge.sources import deliveries, tables
from feedgauge.sources.logs import Source, read_feed, read_messages, stream_feed
from feedgauge.sources.schemas import SchemaError
from tests.builders import at, day, feed_log, frame, message, message_log, view
from tests.compare import assert_rows, list_data_files, collect_rows

GOOD_JSON = '{"user_id": 1, "time": "2023-06-13 12:00:00"}'


def json_with(**overrides):
    return json.dumps({**json.loads(GOOD_JSON), **overrides})


def tsv_line(user="1", receiver="2", time="2023-06-13 12:00:00", age="20"):
    return "\t".join([user, receiver, time, ' "iOS', r"\N", age, ""])


# The invalid lines below are synthetic test data.
JSON_VERDICTS = {
    "ok": [
        GOOD_JSON,
        f" {GOOD_JSON}\r",
        json_with(user_id=-(2**63), age=None, extra={"age": "x"}, AGE="x", seal=[1]),
    ],
    "malformed": [
        *(
            None,
            "",
            "null",
            "7",
            '"text"',
            f"[{GOOD_JSON}]",
            GOOD_JSON[:-1],
            GOOD_JSON.replace('"', "'"),
        ),
        *(
            GOOD_JSON + suffix
            for suffix in (
                " x",
                "]",
                "}",
                ",",
                ',"a":1',
                ",{}]}",
                f",{GOOD_JSON}",
                GOOD_JSON,
            )
        ),
        *(
            GOOD_JSON[:-1] + suffix
            for suffix in (",}", ',"x":NaN}', ',"x":01}', ',"os":"\\q"}', ',"x":"\t"}')
        ),
    ],
    "bad_user": [
        "{}",
        *(
            json_with(user_id=user, time="")
            for user in (None, "1", 1.0, True, 2**63, [1])
        ),
    ],
    "bad_time": [
        json_with(time=time, age="x")
        for time in (
            None,
            1686650000,
            "2023-02-29 00:00:00",
            "2023-06-13 24:00:00",
            "2023-06-13T12:00:00",
        )
        + (
            "2023-06-13 12:00:60",
            "2023-6-13 12:00:00",
            "2023-06-13 12:00:00\n",
            "0000-01-01 00:00:00",
        )
    ],
    "bad_field": [
        json_with(age=2**31),
        json_with(post_id=1.5),
        json_with(gender="0"),
        json_with(os=7),
    ],
}
TSV_VERDICTS = {
    "header": ["user_id\treciever_id\ttime\tos\tgender\tage\tsource"],
    "ok": [tsv_line(), tsv_line(user="-007", receiver=r"\N", age=str(2**31 - 1))],
    "malformed": [None, "", "1\t2", tsv_line() + "\t"],
    "bad_user": [
        tsv_line(user=user, time="")
        for user in (r"\N", "", "+1", " 1", "1.0", "１", str(2**63))
    ],
    "bad_time": [
        tsv_line(time=time, age="")
        for time in (r"\N", "2023-06-13", "2023-06-31 00:00:00")
    ],
    "bad_field": [
        tsv_line(age=""),
        tsv_line(age="20 "),
        tsv_line(age=str(2**31)),
        tsv_line(receiver="x"),
    ],
}


@pytest.mark.parametrize(
    ("parse", "verdicts"),
    [
        (deliveries.parse_feed_lines, JSON_VERDICTS),
        (deliveries.parse_message_lines, TSV_VERDICTS),
    ],
)
def test_parser_assigns_first_matching_verdict(spark, parse, verdicts):
    expected = [
        (line, verdict) for verdict, lines in verdicts.items() for line in lines
    ]
    assert_rows(
        parse(frame(spark, expected, "line_text string")).select(
            "line_text", "verdict"
        ),
        expected,
    )


def reference_verdict(line):
    def reject_constant(constant):
        raise ValueError(constant)

    def fits_int(value, bits):
        return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)

    try:
        event = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(event, dict):
        return "malformed"
    if not fits_int(event.get("user_id"), 64):
        return "bad_user"
    try:
        if (
            datetime.strptime(event.get("time"), "%Y-%m-%d %H:%M:%S").isoformat(" ")
            != event["time"]
        ):
            return "bad_time"
    except (TypeError, ValueError):
        return "bad_time"
    ints_valid = all(
        event.get(key) is None or fits_int(event[key], bits)
        for key, bits in (("post_id", 64), ("age", 32))
    )
    return (
        "ok" if ints_valid and isinstance(event.get("os"), str | None) else "bad_field"
    )


def test_verdicts_on_fuzzed_lines_match_python_parser(spark):
    # Each line is a randomly mutated copy of a synthetic event.
    rng = random.Random(8)
    valid_line = '{"post_id":12,"os":"iOS","x":[1,{"y":null}],"user_id":34,"age":5,"time":"2023-06-13 12:00:00"}'
    tokens = [
        *'{}[]",:\\ -.e09\t',
        "",
        "null",
        "true",
        "[]",
        "{}",
        '"7"',
        "1e2",
        "9" * 10,
        "\\u0041",
        "é",
    ]
    lines = set()
    for _ in range(6000):
        line = valid_line
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(tokens)
                + line[position + rng.choice([0, 1, 2, 5]) :]
            )
        lines.add(line)
    expected = [(line, reference_verdict(line)) for line in lines]
    parsed_df = deliveries.parse_feed_lines(
        frame(spark, expected, "line_text string").repartition(4)
    )
    assert_rows(parsed_df.select("line_text", "verdict"), expected)


def test_parser_preserves_text_fields_verbatim(spark):
    parsed_df = deliveries.parse_message_lines(
        frame(spark, [(tsv_line(),)], "line_text string")
    )
    assert_rows(
        parsed_df.drop("line_text"),
        [("ok", 1, 2, at("06-13 12:00"), ' "iOS', None, 20, "")],
    )


def test_schema_validation_reports_all_errors(spark):
    invalid_df = (
        feed_log(spark, [view(1)]).drop("os").withColumn("age", col("age").cast("long"))
    )
    with pytest.raises(
        SchemaError, match="os is missing; column age is bigint, expected int"
    ):
        read_feed(spark, invalid_df)


def test_json_source_rejects_missing_column_but_detects_sparse_column(spark, target):
    rows = [
        *(view(user, post_id=None, action=None) for user in range(2000)),
        view(1, action=None),
    ]
    feed_log(spark, rows).coalesce(1).write.json(target)
    with pytest.raises(SchemaError, match="^column action is missing$"):
        read_feed(spark, Source(target, "json"))


@pytest.mark.parametrize("kind", ["parquet", "json", "csv"])
def test_loaded_at_is_required_only_when_requested(spark, target, kind):
    feed_df = feed_log(spark, [view(1)]).drop("loaded_at")
    feed_df.drop("event_date").write.format(kind).save(target)
    assert_rows(read_feed(spark, Source(target, kind)), collect_rows(feed_df))
    with pytest.raises(SchemaError, match="loaded_at is missing"):
        read_feed(spark, Source(target, kind), arrivals=True)


def test_stream_accepts_empty_directory_but_rejects_invalid_schema(spark, tmp_path):
    assert stream_feed(spark, str(tmp_path)).isStreaming
    feed_log(spark, [view(1)]).drop("action").write.parquet(str(tmp_path / "first"))
    with pytest.raises(SchemaError, match="action is missing"):
        stream_feed(spark, str(tmp_path))


@pytest.mark.parametrize("kind", ["parquet", "orc", "json", "csv", "table"])
def test_source_applies_column_mapping_for_each_format(spark, target, kind):
    log_df = message_log(spark, [message(1, 2), message(3, None, os=None)])
    raw_df = log_df.drop("event_date", "loaded_at").withColumnsRenamed(
        {"event_time": "time", "receiver_id": "to.id"}
    )
    if kind == "table":
        raw_df.createOrReplaceTempView(target := "their_messages")
    else:
        raw_df.write.format(kind).option("header", True).save(target)
    column_mapping = {"event_time": "time", "loaded_at": "time", "receiver_id": "to.id"}
    assert_rows(
        read_messages(spark, Source(target, kind, column_mapping, {"header": "true"})),
        collect_rows(log_df),
    )


def test_event_dates_use_utc_regardless_of_session_time_zone(spark, awkward_dir):
    non_utc_spark = spark.newSession()
    non_utc_spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    expected, actual = (
        read_feed(session, f"{awkward_dir}/feed_actions.parquet")
        for session in (spark, non_utc_spark)
    )
    assert_rows(actual, collect_rows(expected))


def test_time_range_filter_prunes_date_partitions(spark, target):
    tables.overwrite_partitions(
        feed_log(spark, [view(1, "06-12 10:00"), view(2)]), target, ["event_date"]
    )
    for out_of_range_file in Path(target).glob("event_date=2023-06-13/*.parquet"):
        out_of_range_file.write_text("made unreadable for the test")
    assert collect_rows(
        read_feed(spark, target).where(in_time_range(None, at("06-13 00:00"))),
        "user_id",
    ) == [(1,)]


def test_replace_days_clears_stale_partitions_and_preserves_those_out_of_range(
    spark, tmp_path
):
    table_path = str(tmp_path / "a table")
    schema = "value int, event_date date"
    existing_df = frame(
        spark, [(1, day("06-10")), (2, day("06-11")), (3, day("06-12"))], schema
    )
    tables.overwrite_partitions(existing_df, table_path, ["event_date"])
    out_of_range_files = list_data_files(f"{table_path}/event_date=2023-06-10")
    tables.replace_days(
        frame(spark, [(4, day("06-12"))], schema),
        table_path,
        day("06-11"),
        day("06-13"),
    )
    assert_rows(spark.read.parquet(table_path), [(1, day("06-10")), (4, day("06-12"))])
    assert list_data_files(f"{table_path}/event_date=2023-06-10") == out_of_range_files


def test_failed_write_preserves_existing_partition(spark, target):
    df = spark.range(100).withColumn("event_date", lit(day("06-13")))
    tables.replace_days(df, target, None, day("06-13"))
    original_files = list_data_files(target)
    with pytest.raises(PySparkException):
        tables.replace_days(
            df.withColumn("id", expr("1 div (id - 99)")), target, None, day("06-13")
        )
    assert list_data_files(target) == original_files


def test_scratch_tables_use_session_checkpoint_dir(spark):
    (file_uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_uri


def test_release_deletes_only_scratch_tables(spark, target):
    spark.range(1).write.parquet(target)
    scratch_df = scratch.materialize(spark.range(1, numPartitions=1))
    (file_uri,) = scratch_df.inputFiles()
    scratch.release(scratch_df, spark.read.parquet(target))
    assert (
        list_data_files(target) and not Path(file_uri.removeprefix("file://")).exists()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "table")

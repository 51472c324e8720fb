"""Generate a small, fully synthetic test dataset of edge cases.

It covers nulls in every optional column, extreme and negative ids, tied and sub-second timestamps on day and bucket
boundaries, a hot user with a third of the rows, duplicates, long inactivity gaps, and event times after load times.
"""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from feedgauge.sources import schemas
from tests.builders import arrow_table, at, day

_USERS = [*range(-3, 37), 2**63 - 1, -(2**63), 2**32 + 1]
_DAYS = [
    "02-20",
    "02-21",
    "03-05",
    "03-06",
    "05-23",
    "05-24",
    "05-30",
    "05-31",
    "06-03",
    "06-06",
    "06-07",
]
_DAYS += ["06-12", "06-13", "06-14"]
_TIMES = [
    "00:00",
    "00:00:00.000001",
    "00:30",
    "01:00:00.000001",
    "19:15",
    "19:30",
    "19:44:59.999999",
    "19:45",
]
_TIMES += ["23:59:59.999999"]
_DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 0, 0.25, 1, 35, 168, 168.001, -72)
]
_FILES = [
    "plain.txt",
    "two words+more.txt",
    "100%=all.txt",
    "_hidden",
    "007",
    "café.txt",
    "a/b",
    "",
]
_PLANS = [
    (1, "ordinary", "one", 5, 1, 2, day("05-31"), day("06-06")),
    (2, None, "sél", 2, 0, 3, day("03-06"), None),
    (3, "against itself", "one", 10, 1, 1, day("05-24"), day("06-13")),
    (-4, "no treatment", "two", 1, 0, 9, day("05-24"), day("06-13")),
    (2**40, "dates swapped", "", 2**31 - 1, 2, 3, day("06-06"), day("05-31")),
]


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    table_schemas = {
        "feed_actions": schemas.FEED,
        "message_actions": schemas.MESSAGES,
        "feed_export_lines": schemas.EXPORT_LINES,
        "message_export_lines": schemas.EXPORT_LINES,
        "experiment_plans": schemas.EXPERIMENT_PLANS,
        "slice_history": schemas.SLICES,
    }
    for table, schema in table_schemas.items():
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(arrow_table(records, schema), f"{data_dir}/{table}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir, seed=1, n_rows=1500):
    rng = random.Random(seed)
    feed = _generate_log(
        rng,
        n_rows,
        post_id=[None, -1, *range(14), 2**63 - 1],
        action=["view", "view", "view", "like", "like", "Like", "", None],
        exp_group=[0, 1, 1, 2, 2, 3, 4, -1, None],
    )
    messages = _generate_log(
        rng, n_rows // 2, receiver_id=[None, 999, 7, 7, 7, *_USERS]
    )
    slices = [
        (day(date), dimension, rng.choice("ab"), *rng.choices([1, 2], k=6))
        for date in ("01-01", "01-03", "06-07", "06-10", "06-14")
        for dimension in rng.choices(["gender", "age", "os", "OS"], k=9)
    ]
    slices += [
        (day("01-04"), dimension, "a", 1, 2, 3, 4, 5, 6)
        for dimension in ("gender", "age", "os", "os")
    ]
    return write_tables(
        data_dir,
        feed_actions=feed,
        message_actions=messages,
        feed_export_lines=_assign_to_files(
            rng, [_random_json_line(rng, row) for row in feed[:200]]
        ),
        message_export_lines=_assign_to_files(
            rng, [_random_tsv_line(rng, row) for row in messages[:200]]
        ),
        experiment_plans=_PLANS,
        slice_history=slices,
    )


def _generate_log(rng, n_rows, **extra_choices):
    choices_by_column = {
        "os": ["iOS", "iOS", "Android", "Android", "ios", "", None],
        "gender": [0, 1, 2, None],
        "age": [20, 20, 35, -1, 500, None],
        "source": ["organic", "organic", "ads", "ａds", "\U0001f600", None],
        **extra_choices,
    }
    rows = []
    for _ in range(n_rows):
        event_time = at(f"{rng.choice(_DAYS)} {rng.choice(_TIMES)}")
        user_id = rng.choice(
            [7, rng.choice(_USERS), rng.choice([*_USERS, *range(100, 250)])]
        )
        values = {
            name: rng.choice(choices) for name, choices in choices_by_column.items()
        }
        rows.append(
            {
                "user_id": user_id,
                "event_time": event_time,
                "loaded_at": event_time + rng.choice(_DELAYS),
                **values,
            }
        )
    duplicates = rng.sample(rows, n_rows // 10)
    return rows + [
        {**row, "loaded_at": row["event_time"] + rng.choice(_DELAYS)}
        for row in duplicates
    ]


def _random_json_line(rng, row):
    fields = {
        name: row[name] for name in schemas.FEED_EVENT_COLUMNS if name != "event_time"
    }
    corruptions = [
        {"user_id": "7"},
        {"age": 2**31},
        {"post_id": 1.0},
        {"time": "2023-02-30 00:00:00"},
        {"age": 99},
    ]
    timestamp = f"{row['event_time']:%Y-%m-%d %H:%M:%S}"
    line = json.dumps(
        {**fields, "time": timestamp, **rng.choice([{}] * 8 + corruptions)}
    )
    return rng.choice([line] * 12 + [line[:-1], f"{line} x", f"[{line}]", "", None])


def _random_tsv_line(rng, row):
    fields = {**row, "event_time": f"{row['event_time']:%Y-%m-%d %H:%M:%S}"}
    corruptions = [
        {"user_id": "+7"},
        {"age": ""},
        {"receiver_id": 2**63},
        {"event_time": "2023-06-13"},
        {"os": '"'},
    ]
    fields.update(rng.choice([{}] * 8 + corruptions))
    line = "\t".join(
        r"\N" if fields[name] is None else str(fields[name])
        for name in schemas.MESSAGE_EVENT_COLUMNS
    )
    header = "user_id\treciever_id\ttime\tos\tgender\tage\tsource"
    return rng.choice([line] * 12 + [header, f"{line}\t", f"{line}\r", "", None])


def _assign_to_files(rng, lines):
    return [
        (line_number, rng.choice(_FILES), line)
        for line_number, line in enumerate(lines + lines[:20])
    ]

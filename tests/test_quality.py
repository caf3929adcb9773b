import math

import pytest
from hearthmart.history.runs import build_run_calendar
from hearthmart.quality.queries import describe_models, discover_payload_schema
from hearthmart.quality.run_reports import replayed_runs
from hearthmart.quality.topic_reports import payload_fields
from hearthmart.sources.tables import TOPIC_MESSAGES
from tests.support import (
    make_arrow_table,
    bronze_listings,
    make_listing,
    message,
    collect_rows,
    write_table,
)


def test_replay_requires_same_records_with_same_counts(spark):
    a = {"bed": "1", "bath": None}
    b = {"bed": "", "bath": None}
    swapped = {"bed": None, "bath": "1"}
    runs = {
        "r1": [a, a, b],
        "r2": [a, b, b],
        "r3": [swapped, swapped, b],
        "r4": [b, a, a],
        "r5": [a, b, a],
    }
    bronze_df = bronze_listings(
        spark,
        [
            make_listing(run_id=run_id, **fields)
            for run_id, rows in runs.items()
            for fields in rows
        ],
    )
    assert sorted(
        collect_rows(
            replayed_runs(bronze_df, build_run_calendar(bronze_df)),
            "run_id",
            "shared_rows",
            "replay_of",
        )
    ) == [
        ("r1", 0, None),
        ("r2", 2, None),
        ("r3", 1, None),
        ("r4", 1, "r1"),
        ("r5", 3, "r1"),
    ]


def test_payload_fields_distinguishes_json_types_from_quoted_values(spark):
    value = rb'{"a":"1", "b":"true", "c":"{\"x\": 1}", "d\":":-1e3, "e":{"inner":""}, "f":1, "f":null, "g" :false}'
    fields_df = payload_fields(
        spark.createDataFrame(make_arrow_table(TOPIC_MESSAGES, [message(0, value)]))
    )
    types = {
        row[2]: fields_df.columns[row.index(1, 4)].removeprefix("as_")
        for row in collect_rows(fields_df)
    }
    assert types == dict.fromkeys("abc", "string") | {
        'd":': "number",
        "e": "nested",
        "f": "null",
        "g": "boolean",
    }


def test_schema_discovery_covers_every_ingestible_message(spark, tmp_path):
    # Synthetic test data: valid messages that exceed Spark's parser limits or have duplicate payload keys.
    long_key = "k" * 60_000
    values = [
        '{"source":"dataset","payload":{"price":1,"deep":'
        + "[" * 1100
        + "]" * 1100
        + "}}",
        '{"price":"2","' + long_key + '":true}',
        '{"source":"dataset","payload":{"price":' + "9" * 1200 + "}}",
        '{"source":"dataset","payload":{"replaced":1},"payload":7}',
        '{"source":"api","series_id":5,"payload":7,"payload":{"date":null,"series_id":"inner"}}',
        '{"source":"api"}',
    ]
    write_table(
        tmp_path,
        TOPIC_MESSAGES,
        [message(offset, value.encode()) for offset, value in enumerate(values)],
    )
    assert sorted(
        collect_rows(discover_payload_schema(spark, str(tmp_path)).drop("sent_day"))
    ) == [
        ("indicators", "date", 1, 0, 0, 0, 1, 0),
        ("indicators", "series_id", 2, 0, 1, 0, 1, 0),
        ("listings", "deep", 1, 0, 0, 0, 0, 1),
        ("listings", long_key, 1, 0, 0, 1, 0, 0),
        ("listings", "price", 3, 1, 2, 0, 0, 0),
    ]

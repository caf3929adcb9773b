"""Test message decoding against Python's JSON parser. The malformed messages are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import isnotnull, when

from hearthmart.sources import envelopes
from hearthmart.sources.queries import repair_rejected_messages
from hearthmart.sources.repair import repair_messages
from hearthmart.sources.tables import LISTING_FIELDS, TOPIC_MESSAGES
from tests.odd_tables import MALFORMED_MESSAGES
from tests.support import (
    make_arrow_table,
    bronze_listings,
    make_dataframe,
    make_listing,
    message,
    get_physical_plan,
    collect_rows,
    write_table,
)

EDGE_CASE_MESSAGES = [
    b'{"source":"dataset","payload":{"city":"A","zip_code":601.0,"price":105000.0,"tags":["x"],"sub":{"city":"B"}}}',
    b'{"source":"api","series_id":"RATE","payload":{"date":"2024-01-04","value":"6.62","series_id":"own"}}',
    b' {"payload" : {"ci\\u0074y":"\\u00e9\\n", "bed": null}, "sourc\\u0065":"dataset"}\n',
    b'{"price":5,"city":"bare","price":6}',
    b'{"source":"dataset","payload":{"city":"first","city":null,"x":1,"x":2}}',
    b'{"source":"api","source":"dataset","payload":{"city":"first"},"payload":{"state":"last"}}',
    b'{"source":"api","payload":[],"payload":{"date":"last"}}',
    b'{"source":"api","payload":{"date":"first"},"payload":5}',
    b'{"source":"api","payload":{"date":"first"},"payload":null}',
    b'{"source":"api","payload":{"date":"first"},"payload":"{x"}',
    b'{"source":"dataset","payload":{"price":1e400,"bath":6.50,"bed":-0,"city":12500000.0,"acre_lot":0.0001}}',
    b'{"source":"api","series_id":1.10,"payload":{"value":0.1234567890123456789,"date":10.001}}',
    b'{"source":"api","series_id":7,"payload":{}}',
    b'{"source":"api","payload":"{\\"date\\":\\"in a string\\"}"}',
    b'{"source":"api","payload":""}',
    b'{"source":"dataset","payload":"{\\"city\\":\\"in a string\\"}"}',
    b'{"source":["dataset"],"payload":3,"city":"bare"}',
    b'{"damage":"x","seal":1,"content":[]}',
    b'{"price":NaN}',
    b'{"price":01}',
    b'{"price":1,}',
    b'{"city":"raw\ttab"}',
    b'\xef\xbb\xbf{"price":1}',
    b'{"city":"\xed\xa0\x80"}',
    b'{"price":1},{"price":2}',
    b'{"price":1}],"seal":0}',
    b'{"price":1}],"other":[{}',
    b'{"price":1}],"content":[{"price":2}',
    b'"{\\"price\\":1}"',
    b'""',
    b"  ",
    b"-1.5e3",
    b"true",
]


class _JsonObject(dict):
    """A JSON object that returns the last value of a duplicate key on lookup but serializes all pairs."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs

    def items(self):
        return self.pairs


class _RawJsonNumber(str):
    """A JSON number that preserves its original text."""


def _reject_json_constant(constant):
    raise ValueError(constant)


def _serialize_json(value):
    if isinstance(value, dict):
        return f"{{{','.join(f'{_serialize_json(name)}:{_serialize_json(member)}' for name, member in value.items())}}}"
    if isinstance(value, list):
        return f"[{','.join(map(_serialize_json, value))}]"
    return (
        value
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _to_string(value):
    return value if value is None or isinstance(value, str) else _serialize_json(value)


def get_expected_routing(value):
    """Return the rejection reason for an invalid message, or (dataset, series_id, fields) for a valid one."""
    if value is None:
        return "no_value"
    try:
        document = json.loads(
            value.decode(),
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=_reject_json_constant,
            object_pairs_hook=_JsonObject,
        )
    except UnicodeDecodeError:
        return "not_utf8"
    except ValueError:
        return "not_json"
    if not isinstance(document, dict):
        return "not_object"
    if not document:
        return "empty_object"
    is_api = document.get("source") == "api"
    record = (
        document.get("payload", {})
        if is_api or document.get("source") == "dataset"
        else document
    )
    if is_api and not isinstance(record, dict):
        return "bad_api_payload"
    fields = (
        {name: _to_string(field) for name, field in record.items()}
        if isinstance(record, dict)
        else {}
    )
    return (
        ("indicators", _to_string(document.get("series_id")), fields)
        if is_api
        else ("listings", None, fields)
    )


def _generate_mutated_messages(count):
    rng = random.Random(5)
    for _ in range(count):
        value = bytearray(rng.choice(EDGE_CASE_MESSAGES))
        position = rng.randrange(len(value))
        value[position : position + rng.randrange(3)] = rng.choice(
            [b"", b'"', b"}", b"]", b",", b"{", b" ", b"\\"]
        )
        yield bytes(value)


def _make_messages_df(spark, values):
    messages = make_arrow_table(
        TOPIC_MESSAGES, (message(offset, value) for offset, value in enumerate(values))
    )
    return spark.createDataFrame(messages).repartition(2)


def _decode(spark, values):
    return envelopes.decode_messages(_make_messages_df(spark, values))


def test_routing_matches_strict_json_parser(spark):
    values = [
        *MALFORMED_MESSAGES,
        *EDGE_CASE_MESSAGES,
        *_generate_mutated_messages(3000),
    ]
    decoded_rows = collect_rows(
        _decode(spark, values), "value", "reason", "dataset", "series_id", "record"
    )
    assert len(decoded_rows) == len(values)
    for value, reason, dataset, series_id, record in decoded_rows:
        assert (reason is None) != (dataset is None), value
        routing = reason or (
            dataset,
            series_id if dataset == "indicators" else None,
            dict(record or []),
        )
        assert routing == get_expected_routing(value), value


@pytest.mark.parametrize("fields", [(), ("city", "price", "date", "value")], ids=len)
def test_field_projection_does_not_change_routing(spark, fields):
    values = [
        *MALFORMED_MESSAGES,
        *EDGE_CASE_MESSAGES,
        *_generate_mutated_messages(3000),
    ]
    routed_df = envelopes.route_messages(_make_messages_df(spark, values), *fields)
    rows = sorted(collect_rows(routed_df, "msg_offset", "reason", "dataset", *fields))
    for value, (_, reason, dataset, *field_values) in zip(values, rows, strict=True):
        expected = get_expected_routing(value)
        if reason:
            assert reason == expected, value
        else:
            assert (dataset, field_values) == (
                expected[0],
                [expected[2].get(name) for name in fields],
            ), value


def test_regular_messages_decode_in_jvm_and_preserve_number_format(spark, monkeypatch):
    read_exactly = envelopes._read_exactly
    monkeypatch.setattr(
        envelopes,
        "_read_exactly",
        lambda value: read_exactly(when(value.isNotNull(), b"withheld")),
    )
    rng = random.Random(7)
    numbers = [
        repr(round(10 ** rng.uniform(-2.9, 6.9), rng.randrange(9))) for _ in range(5000)
    ] + ["12" * 20, "-7"]
    decoded_df = _decode(
        spark,
        [
            f'{{"source": "dataset", "payload": {{"price": {n}}}}}'.encode()
            for n in numbers
        ],
    )
    assert collect_rows(decoded_df.orderBy("msg_offset"), "record.price") == [
        (number,) for number in numbers
    ]


def test_records_preserve_extra_fields(spark):
    decoded_df = _decode(spark, EDGE_CASE_MESSAGES[:2])
    extra_fields = [("tags", '["x"]'), ("sub", '{"city":"B"}')]
    assert collect_rows(
        envelopes.listing_records(decoded_df), "city", "zip_code", "extra_fields"
    ) == [("A", "601.0", extra_fields)]
    assert collect_rows(
        envelopes.indicator_records(decoded_df), "series_id", "value", "extra_fields"
    ) == [("RATE", "6.62", [])]


def test_encode_decode_round_trip(spark):
    listings = [
        make_listing(remarks='a "b" \\ é \U0001f3e0\x01', zip_code="00601", city=" "),
        {"run_id": "r1"},
    ]
    observations_df = make_dataframe(
        spark,
        "series_id string, observation string",
        [('A "}', '{"date":null,"value":"."}')],
    )
    encoded_df = envelopes.encode_listings(
        bronze_listings(spark, listings).drop("run_id")
    ).union(envelopes.encode_observations(observations_df))
    payload = {
        name: listings[0][name] for name in LISTING_FIELDS if name in listings[0]
    }
    assert [json.loads(value) for (value,) in collect_rows(encoded_df)] == [
        {"source": "dataset", "payload": payload},
        {"source": "dataset", "payload": {}},
        {"source": "api", "series_id": 'A "}', "payload": {"date": None, "value": "."}},
    ]
    records = [
        dict(record)
        for (record,) in collect_rows(envelopes.decode_messages(encoded_df), "record")
    ]
    assert records == [payload, {}, {"date": None, "value": "."}]


def test_filters_do_not_duplicate_json_parsing(spark):
    decoded_df = _decode(spark, EDGE_CASE_MESSAGES)
    filtered_df = envelopes.listing_records(decoded_df).filter(
        isnotnull("price") & isnotnull("state")
    )
    assert get_physical_plan(filtered_df).count("from_json") <= get_physical_plan(
        decoded_df
    ).count("from_json")


def test_repair_fixes_recoverable_encoding_and_syntax_errors(spark):
    envelope = {
        "source": "dataset",
        "payload": {"price": 5.5, "city": "Cañada", "remarks": "a\tb"},
    }
    text = json.dumps(envelope, ensure_ascii=False)
    recoverable = [
        text.encode("latin-1"),
        text.encode("utf-8-sig"),
        repr(envelope).encode(),
        text.replace("\\t", "\t").encode(),
        f"{text}}}".encode(),
    ]
    unrecoverable = [
        None,
        b"",
        b"{}",
        b"[1]",
        b"heartbeat",
        text[:-1].encode(),
        b"{'source': 'api', 'payload': 5}",
    ]
    routed_df = envelopes.route_messages(
        _make_messages_df(spark, [*recoverable, *unrecoverable, text.encode()])
    )
    repaired_rows = collect_rows(
        repair_messages(envelopes.rejected_messages(routed_df)),
        "msg_offset",
        "dataset",
        "value",
    )
    actual = {
        offset: (dataset, json.loads(value)) for offset, dataset, value in repaired_rows
    }
    assert actual == dict.fromkeys(range(len(recoverable)), ("listings", envelope))


def test_repair_does_not_drop_records_or_characters(spark, tmp_path):
    values = [
        b'{"price":6.50,"city":"}{"}\n{"price":2}',
        '{"city":"Mayagüez","street":"Ca'.encode() + b'\xf1ada"}',
        rb"""{'city': 'O\'Fallon', 'remarks': 'a "gem"'}""",
        b'{"price":1}{"price":2',
        b'{"price":1} and a note',
    ]
    write_table(
        tmp_path,
        TOPIC_MESSAGES,
        [message(offset, value) for offset, value in enumerate(values)],
    )
    assert sorted(
        collect_rows(
            repair_rejected_messages(spark, str(tmp_path)),
            "msg_offset",
            "part_no",
            "message",
        )
    ) == [
        (0, 1, '{"price":6.50,"city":"}{"}'),
        (0, 2, '{"price":2}'),
        (1, 1, '{"city":"Mayagüez","street":"Cañada"}'),
        (2, 1, r"""{"city": "O'Fallon", "remarks": "a \"gem\""}"""),
    ]

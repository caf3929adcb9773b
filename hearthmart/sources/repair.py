"""Repair rejected messages whose content is intact but has encoding or JSON syntax errors."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

from hearthmart.functions import exact_json
from hearthmart.sources.envelopes import route_messages

_STRING = r"""(?P<quote>["'])(?P<content>(?:\\.|(?!(?P=quote)).)*+)(?P=quote)"""
_TOKEN = re.compile(rf"""{_STRING}|[^{{}}"']++|.""", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r'\\.|["\x00-\x1f]')
# Characters ignored around top-level objects: whitespace, a byte order mark and stray punctuation.
_PADDING = " \t\r\n\0\ufeff,;]}"
# Decoding with surrogateescape turns invalid UTF-8 bytes into surrogates; reinterpret those as Latin-1.
_SURROGATE_TO_LATIN1 = {0xDC00 + byte: byte for byte in range(0x80, 0x100)}


def _repair_json_objects(value: Column) -> Column:
    """Return a message's objects as strict JSON strings, or an empty array if it has any other content."""

    def normalize_escape(match: re.Match[str]) -> str:
        return (
            "'"
            if match[0] == "\\'"
            else match[0] if len(match[0]) == 2 else json.dumps(match[0])[1:-1]
        )

    def repair_payload(payload: bytes) -> list[str]:
        objects, depth = [], 0
        for token in _TOKEN.finditer(
            payload.decode(errors="surrogateescape").translate(_SURROGATE_TO_LATIN1)
        ):
            if token[0] in ("'", '"'):
                return []
            if not depth and token[0] != "{":
                if token[0].strip(_PADDING):
                    return []
                continue
            if not depth:
                objects.append([])
            depth += (token[0] == "{") - (token[0] == "}")
            objects[-1].append(
                f'"{_ESCAPE_PATTERN.sub(normalize_escape, token["content"])}"'
                if token["quote"]
                else token[0]
            )
        json_strings = list(map("".join, objects))
        return json_strings if all(map(exact_json.parse, json_strings)) else []

    @arrow_udf("array<string>")
    def repair_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [repair_payload(payload or b"") for payload in payloads.to_pylist()],
            pa.list_(pa.string()),
        )

    return repair_batch(value)


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Rewrite each object in rejected messages as a strict UTF-8 JSON `value`, keeping those the drain job accepts.

    Handles Latin-1 bytes, a byte order mark, single quotes, unescaped control characters, stray brackets and
    multiple objects per message, which are numbered by `part_no` from 1. Repair never infers or discards content:
    a message that is truncated or has text outside its objects stays rejected in full. The result keeps the
    original reason in `rejected_as` and includes the `dataset` that the object would now be routed to.
    """
    parts = rejected.select(
        "*", posexplode(_repair_json_objects(col("value"))).alias("position", "object")
    )
    candidates = parts.selectExpr(
        "msg_offset",
        "sent_at",
        "position + 1 AS part_no",
        "binary(object) AS value",
        "reason AS rejected_as",
    )
    return (
        route_messages(candidates)
        .filter("dataset IS NOT NULL")
        .select(*candidates.columns, "dataset")
    )

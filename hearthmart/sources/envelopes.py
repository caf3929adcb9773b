"""Encode and decode the JSON envelopes that let listings and observations share one topic.

    {"source": "dataset", "payload": {<the listing's non-null fields>}}
    {"source": "api", "series_id": "...", "payload": {<the observation>}}

Legacy publishers sent listings as bare objects, so any object without a known source is treated as a listing.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    rtrim,
    struct,
    to_json,
    when,
)

from hearthmart.functions import exact_json
from hearthmart.functions.strict_json import (
    JSON_MAP_TYPE,
    deduplicate_map_keys,
    may_reformat_numbers,
    parse_strict,
)
from hearthmart.operators.frames import filter_barrier
from hearthmart.sources.tables import LISTING_FIELDS, OBSERVATION_FIELDS

LISTING_SOURCE = "dataset"
INDICATOR_SOURCE = "api"
LISTINGS = "listings"
INDICATORS = "indicators"


def _envelope_type(payload_type: str) -> str:
    """Return the Spark schema of an envelope whose payload is parsed as `payload_type`."""
    return f"struct<source: string, series_id: string, payload: {payload_type}>"


def encode_listings(records: DataFrame) -> DataFrame:
    """Serialize each row to a message `value`, with all its non-null columns as the payload."""
    envelope = struct(lit(LISTING_SOURCE).alias("source"), struct("*").alias("payload"))
    return records.select(
        to_json(envelope, {"ignoreNullFields": "true"}).cast("binary").alias("value")
    )


def encode_observations(observations: DataFrame) -> DataFrame:
    """Serialize each `series_id` and `observation` to a message `value`, keeping the observation JSON verbatim."""
    header = to_json(struct(lit(INDICATOR_SOURCE).alias("source"), "series_id"))
    envelope = concat(
        rtrim(header, lit("}")), lit(',"payload":'), "observation", lit("}")
    )
    return observations.select(envelope.cast("binary").alias("value"))


def _read_exactly(value: Column) -> Column:
    """Parse a message in Python into its `source`, `series_id` and `record`, or a rejection `reason`."""
    utf8 = pa.string()
    result_type = pa.struct(
        {
            "reason": utf8,
            "source": utf8,
            "series_id": utf8,
            "record": pa.map_(utf8, utf8),
        }
    )

    def parse(value: bytes) -> dict:
        try:
            document = exact_json.parse(value.decode())
        except UnicodeDecodeError:
            return {"reason": "not_utf8"}
        if not document or not (envelope := exact_json.members(document)):
            return {
                "reason": (
                    "not_json"
                    if not document
                    else "not_object" if envelope is None else "empty_object"
                )
            }
        source, series_id = (
            exact_json.as_text(envelope.get(name)) for name in ("source", "series_id")
        )
        if source not in (LISTING_SOURCE, INDICATOR_SOURCE):
            return {"series_id": series_id, "record": exact_json.fields(document)}
        record = (
            exact_json.fields(envelope["payload"]) if "payload" in envelope else None
        )
        if source == INDICATOR_SOURCE and "payload" in envelope and record is None:
            return {"reason": "bad_api_payload"}
        return {"source": source, "series_id": series_id, "record": record}

    @arrow_udf(
        f"reason string, source string, series_id string, record {JSON_MAP_TYPE}"
    )
    def parse_udf(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if value is None else parse(value)
                for value in values.to_numpy(False)
            ],
            result_type,
        )

    return parse_udf(value)


def _route(
    messages: DataFrame, record_type: str, jvm_record: Column, fallback_record: Column
) -> DataFrame:
    """Parse and route messages. Nearly all are standard envelopes, parsed once in the JVM; the rest use Python."""
    text = expr("try_validate_utf8(CAST(value AS STRING))")
    envelope = parse_strict(
        when(~may_reformat_numbers(text), text), _envelope_type(record_type)
    )
    is_standard = col("envelope.source").isin(
        LISTING_SOURCE, INDICATOR_SOURCE
    ) & isnotnull("envelope.payload")
    parsed = filter_barrier(messages.withColumn("envelope", envelope), "envelope")
    with_fallback = parsed.withColumn(
        "exact", _read_exactly(when(is_standard, None).otherwise(col("value")))
    )
    routing_cols = {
        "reason": when(isnull("value"), "no_value").otherwise(col("exact.reason")),
        "source": when(is_standard, col("envelope.source")).otherwise(
            col("exact.source")
        ),
        "series_id": when(is_standard, col("envelope.series_id")).otherwise(
            col("exact.series_id")
        ),
        "record": when(is_standard, jvm_record).otherwise(fallback_record),
    }
    dataset_expr = f"CASE WHEN reason IS NULL THEN if(source = '{INDICATOR_SOURCE}', '{INDICATORS}', '{LISTINGS}') END"
    routed = filter_barrier(with_fallback.withColumns(routing_cols), *routing_cols)
    return routed.selectExpr(
        *messages.columns, f"{dataset_expr} AS dataset", *routing_cols
    )


def route_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Route a batch or stream of messages, preserving every row and adding these columns:

    - `dataset`: 'listings' or 'indicators', null for a rejected message
    - `reason`: the rejection reason, null for an accepted message
    - `source`: the envelope's source, null for a bare object
    - `series_id`: the envelope's series ID, which takes precedence over any in the payload
    - each of the record's `fields`, as a string, replacing any message column of the same name

    The parser skips fields that are not requested, which greatly reduces the parsing cost.
    """
    field_types = ", ".join(f"{name}: string" for name in fields)
    fallback_record = struct(
        *(col("exact.record")[name].alias(name) for name in fields)
    )
    routed = _route(
        messages, f"struct<{field_types}>", col("envelope.payload"), fallback_record
    )
    return routed.drop(*fields).selectExpr("* EXCEPT (record)", "record.*")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Like `route_messages`, but with every top-level field in the map `record`, which is null without a payload."""
    return _route(
        messages,
        JSON_MAP_TYPE,
        deduplicate_map_keys(col("envelope.payload")),
        col("exact.record"),
    )


def _extract_records(
    decoded: DataFrame,
    dataset: str,
    envelope_cols: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    known = ", ".join(f"'{name}'" for name in (*envelope_cols, *fields))
    num_present = " + ".join(f"int({name} IS NOT NULL)" for name in fields)
    # map_filter is slow and few records have extra fields, so compare field counts first.
    extra_fields = f"if(size(record) > {num_present}, map_filter(record, (name, text) -> name NOT IN ({known})), map())"
    field_exprs = (f"record['{name}'] AS {name}" for name in fields)
    return (
        decoded.filter(col("dataset") == dataset)
        .selectExpr("msg_offset", "sent_at", *envelope_cols, *field_exprs, "record")
        .selectExpr("* EXCEPT (record)", f"{extra_fields} AS extra_fields")
    )


def listing_records(decoded: DataFrame) -> DataFrame:
    """Extract bronze listings from `decode_messages` output. Unknown fields go to `extra_fields`."""
    return _extract_records(decoded, LISTINGS, (), LISTING_FIELDS)


def indicator_records(decoded: DataFrame) -> DataFrame:
    """Extract bronze observations from `decode_messages` output. Unknown fields go to `extra_fields`."""
    return _extract_records(decoded, INDICATORS, ("series_id",), OBSERVATION_FIELDS)


def rejected_messages(routed: DataFrame) -> DataFrame:
    """Return the messages rejected during routing, with their original bytes."""
    return routed.filter("reason IS NOT NULL").select(
        "msg_offset", "sent_at", "value", "reason"
    )


def routing_counts() -> list[Column]:
    """Return aggregate expressions that count routed messages by destination."""
    return [
        expr(f"count_if(dataset = '{LISTINGS}') AS listing_records"),
        expr(f"count_if(dataset = '{INDICATORS}') AS indicator_records"),
        expr("count_if(dataset IS NULL) AS dropped"),
    ]

"""Data quality reports for the topic: message reconciliation and payload schema discovery."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode_outer,
    expr,
    isnull,
    lit,
)

from hearthmart.functions import exact_json
from hearthmart.functions.casts import to_number
from hearthmart.functions.clock import utc_day
from hearthmart.functions.strict_json import outline
from hearthmart.marts.silver import (
    CITY,
    HAS_CITY,
    IS_STAGED_LISTING,
    IS_STAGED_OBSERVATION,
)
from hearthmart.operators.frames import aggregate, union_all
from hearthmart.sources.envelopes import (
    INDICATORS,
    LISTINGS,
    route_messages,
    routing_counts,
)
from hearthmart.sources.lake import Lake
from hearthmart.sources.tables import LANDED_INDICATORS, LANDED_LISTINGS

_JSON_TYPES = ("string", "number", "boolean", "null", "nested")


def message_funnel(messages: DataFrame) -> DataFrame:
    """Count the messages that reach each stage from the topic to the marts, per send date."""
    records = route_messages(messages, *CITY, "price", "date", "value").withColumns(
        {
            "sent_day": utc_day("sent_at"),
            "staged": expr(f"dataset = '{LISTINGS}' AND {IS_STAGED_LISTING}"),
            "typed_price": to_number(col("price")),
        }
    )
    conditions = {
        "staged_listings": "staged",
        "in_state_stats": "staged AND state IS NOT NULL",
        "in_city_stats": f"staged AND {HAS_CITY}",
        "unreadable_prices": "staged AND typed_price IS NULL",
        "staged_indicators": f"dataset = '{INDICATORS}' AND {IS_STAGED_OBSERVATION}",
    }
    stage_counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    daily_counts = records.groupBy("sent_day").agg(
        count("*").alias("messages"), *routing_counts(), *stage_counts
    )
    return daily_counts.select(
        "sent_day",
        "messages",
        "dropped",
        "listing_records",
        "indicator_records",
        *conditions,
    )


def landed_offsets(lake: Lake) -> DataFrame:
    """Count ingested records and distinct offsets per bronze table and send date; a mismatch indicates duplicates."""
    offsets = union_all(
        lake.read(table).select(
            lit(dataset).alias("dataset"),
            utc_day("sent_at").alias("sent_day"),
            "msg_offset",
        )
        for dataset, table in (
            (LISTINGS, LANDED_LISTINGS),
            (INDICATORS, LANDED_INDICATORS),
        )
    )
    return aggregate(
        offsets,
        ["dataset", "sent_day"],
        "count(*) AS records",
        "count(DISTINCT msg_offset) AS distinct_offsets",
        "min(msg_offset) AS first_offset",
        "max(msg_offset) AS last_offset",
    )


def _count_message_shapes(messages: DataFrame) -> DataFrame:
    """Count accepted messages by `outline`. Publishers emit few shapes, so map-side aggregation removes most rows."""
    group_cols = [
        utc_day("sent_at").alias("sent_day"),
        "dataset",
        isnull("source").alias("is_bare"),
        outline(col("value").cast("string")).alias("outline"),
    ]
    return aggregate(
        route_messages(messages).filter("dataset IS NOT NULL"),
        group_cols,
        "count(*) AS messages",
    )


def _field_types() -> Column:
    """Map a shape's record fields to JSON types. Shapes are few, so all use `exact_json`, which has no parse limits."""

    def infer_types(text: str, is_bare: bool, dataset: str) -> list[tuple[str, str]]:
        envelope = exact_json.members(exact_json.parse(text))
        record = (
            envelope
            if is_bare
            else exact_json.members(envelope.get("payload", ["null"])) or {}
        )
        if dataset == INDICATORS:
            record["series_id"] = envelope.get("series_id", ["null"])
        return [
            (name, exact_json.get_json_type(value)) for name, value in record.items()
        ]

    @arrow_udf("map<string,string>")
    def infer_types_udf(
        outlines: pa.Array, bare_flags: pa.Array, datasets: pa.Array
    ) -> pa.Array:
        types = map(
            infer_types,
            outlines.to_pylist(),
            bare_flags.to_pylist(),
            datasets.to_pylist(),
        )
        return pa.array(list(types), pa.map_(pa.string(), pa.string()))

    return infer_types_udf("outline", "is_bare", "dataset")


def payload_fields(messages: DataFrame) -> DataFrame:
    """Count accepted records per day, dataset and top-level field, broken down by JSON type."""
    types = explode_outer(_field_types()).alias("field_name", "json_type")
    fields = (
        _count_message_shapes(messages)
        .select("sent_day", "dataset", "messages", types)
        .filter("field_name IS NOT NULL")
    )
    type_counts = (
        f"sum(if(json_type = '{name}', messages, 0)) AS as_{name}"
        for name in _JSON_TYPES
    )
    return aggregate(
        fields,
        ["sent_day", "dataset", "field_name"],
        "sum(messages) AS records",
        *type_counts,
    )

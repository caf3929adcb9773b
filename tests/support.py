"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hearthmart.sources.tables import (
    BRONZE_INDICATORS,
    BRONZE_LISTINGS,
    LISTING_FIELDS,
    TOPIC_MESSAGES,
    Table,
)

HEADER = ",".join(LISTING_FIELDS)
START = datetime(2025, 3, 13, 2, 0, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

# Rounding increment for each mean. Summation order can shift a value on a rounding boundary by one increment.
_ROUNDED_MEAN_TOLERANCES = {
    "avg_price": 0.01,
    "avg_price_per_sqft": 0.01,
    "national_avg_price": 0.01,
    "national_avg_price_per_sqft": 0.01,
    "avg_acre_lot": 0.001,
}

Record = Mapping[str, Any]


def make_arrow_table(table: Table, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the schema of `table`, filling missing fields with null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in table.column_types.items()
        ]
    )
    return pa.Table.from_pylist(list(records), schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    types = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(
        make_arrow_table(Table("rows", types), (dict(zip(types, row)) for row in rows))
    )


def write_table(data_dir: Path, table: Table, records: Iterable[Record]) -> None:
    pq.write_table(
        make_arrow_table(table, records), table.path(str(data_dir)), row_group_size=200
    )


def make_listing(**fields: Any) -> dict[str, str | None]:
    """Build a bronze listing with a default address and price, which `fields` can override."""
    record = {
        "run_id": "r1",
        "state": "S",
        "city": "C",
        "street": "1 Elm St",
        "price": 100_000,
    } | fields
    return {
        name: None if value is None else str(value) for name, value in record.items()
    }


def observation(
    series_id: str | None, date: str | None, value: Any, run_id: str = "r1"
) -> dict[str, str | None]:
    return {
        "run_id": run_id,
        "series_id": series_id,
        "date": date,
        "value": None if value is None else str(value),
    }


def bronze_listings(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(BRONZE_LISTINGS, records))


def bronze_indicators(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(BRONZE_INDICATORS, records))


def make_listing_message(**payload: Any) -> bytes:
    return json.dumps({"source": "dataset", "payload": payload}).encode()


def make_observation_message(
    series_id: str | None, date: str | None, value: str | None
) -> bytes:
    return json.dumps(
        {
            "source": "api",
            "series_id": series_id,
            "payload": {"date": date, "value": value},
        }
    ).encode()


def message(
    offset: int, value: bytes | None, seconds: float | None = None
) -> dict[str, Any]:
    """Build a topic message sent `seconds` after START; `seconds` defaults to `offset`."""
    sent_at = START + timedelta(seconds=offset if seconds is None else seconds)
    return {"msg_offset": offset, "sent_at": sent_at, "value": value}


def publish_messages(topic_dir: Path, messages: Iterable[Record]) -> None:
    """Append messages to a file-based topic as a new Parquet file."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    filename = f"lot{len(list(topic_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(TOPIC_MESSAGES, messages), topic_dir / filename)


def _strip_timezone(value: Any) -> Any:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float columns first, so floating-point error can't reorder rows that have a key."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (value != value, 0 if value != value else value)
        for value in row
        if isinstance(value, float)
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(map(_strip_timezone, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _values_match(actual: Any, expected: Any, step: float) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=step + 1e-7)


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match as multisets, comparing doubles within a tolerance and treating NaNs as equal."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    tolerances = [_ROUNDED_MEAN_TOLERANCES.get(name, 0.0) for name in df.columns]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def run_sql(sql: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    try:
        assert_same_rows(df, expected)
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

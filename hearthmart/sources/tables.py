"""Table definitions for a data directory. Each table is a Parquet file or directory named `<table>.parquet`.

Schemas are declared here rather than inferred, and columns missing from older files are read as null.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from hearthmart.operators.frames import empty_frame
from hearthmart.sources import files, run_files

# The columns of the listings CSV, in file order.
LISTING_FIELDS = (
    "price",
    "bed",
    "bath",
    "acre_lot",
    "street",
    "city",
    "state",
    "zip_code",
    "house_size",
    "prev_sold_date",
    "remarks",
)
# The fields of one observation in a series API response.
OBSERVATION_FIELDS = ("date", "value", "realtime_start", "realtime_end")


@dataclass(frozen=True)
class Table:
    """A table's name and the Spark types of its columns, in order."""

    name: str
    column_types: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.column_types.items()
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `data_dir`, which must exist. The result is empty if the table has no files yet."""
        if files.exists(spark, self.path(data_dir)):
            return self.read_path(spark, self.path(data_dir))
        if not files.exists(spark, data_dir):
            raise FileNotFoundError(data_dir)
        return empty_frame(spark, f"struct<{self.schema}>")

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet files at `path` using this table's schema."""
        # Spark moves partition columns to the end; selecting restores the declared order.
        return (
            spark.read.schema(self.schema).parquet(path).selectExpr(*self.column_types)
        )


class RunTable(Table):
    """A table that each run appends to, stored as committed lots and run files of any schema (see `run_files`)."""

    @property
    def with_lots(self) -> "RunTable":
        """The same table with the lot columns that incremental jobs use to track processed data."""
        return replace(self, column_types=self.column_types | run_files.LOT_COLUMNS)

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        df = run_files.read_parts(
            spark, run_files.list_parts(spark, path), self.column_types
        )
        return run_files.drop_retracted(df, path)

    def run_ids(self, spark: SparkSession, data_dir: str) -> list[str]:
        """Return the run ids, oldest first. Only files outside run partitions are scanned."""
        parts = run_files.list_parts(spark, self.path(data_dir))
        unpartitioned_df = run_files.read_parts(
            spark, [part for part in parts if part.run_id is None], {"run_id": "string"}
        )
        run_id_rows = (
            run_files.drop_retracted(unpartitioned_df, self.path(data_dir))
            .distinct()
            .collect()
        )
        return sorted({source.run_id for source in (*parts, *run_id_rows)} - {None})


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


BRONZE_LISTINGS = RunTable(
    "bronze_listings", _string_columns("run_id", *LISTING_FIELDS)
)
BRONZE_INDICATORS = RunTable(
    "bronze_indicators", _string_columns("run_id", "series_id", *OBSERVATION_FIELDS)
)
TOPIC_MESSAGES = Table(
    "topic_messages",
    {"msg_offset": "bigint", "sent_at": "timestamp", "value": "binary"},
)
REJECTED_MESSAGES = RunTable(
    "rejected_messages",
    {"run_id": "string", **TOPIC_MESSAGES.column_types, "reason": "string"},
)
LISTING_CSV_LINES = Table("listing_csv_lines", {"line_no": "bigint", "line": "string"})
SERIES_RESPONSES = Table(
    "series_responses",
    {
        "response_id": "bigint",
        "series_id": "string",
        "fetched_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
)
LISTING_NOTICES = Table(
    "listing_notices",
    {"notice_id": "bigint", "reported_at": "timestamp"}
    | _string_columns("state", "city", "street", "status")
    | {"sale_price": "double"},
)

# The same bronze tables, including the message metadata that the drain job stores with each record.
_MESSAGE_METADATA_COLUMNS = {
    "msg_offset": "bigint",
    "sent_at": "timestamp",
    "extra_fields": "map<string,string>",
}
LANDED_LISTINGS = RunTable(
    BRONZE_LISTINGS.name, BRONZE_LISTINGS.column_types | _MESSAGE_METADATA_COLUMNS
)
LANDED_INDICATORS = RunTable(
    BRONZE_INDICATORS.name, BRONZE_INDICATORS.column_types | _MESSAGE_METADATA_COLUMNS
)

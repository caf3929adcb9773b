"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe, get_physical_plan

# The operators' internal column names, plus names that differ only in case or need quoting.
CLASHING_NAMES = (
    "row",
    "row_key",
    "ROW_KEY_",
    "results",
    "results_",
    "original",
    "updated",
    "count",
    "_part",
    "_parts",
    "words",
    "lines",
    "spans",
    "seed",
    "matches",
    "host",
    "wrapper",
    "source_key",
    "weight",
    "id",
    "toxic",
    "repeat",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words that rarely repeat. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjkmnpqvwxz", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("kept").alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert {value for name in CLASHING_NAMES for value in table[name].to_pylist()} == {
        "kept"
    }


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text, optional source) rows and add the clashing columns."""
    return with_clashing_columns(
        make_dataframe(
            spark, "doc_id bigint, text string, source string", rows
        ).repartition(3)
    )


def make_vectors(
    spark: SparkSession, rows: Sequence[Sequence], element_type: pa.DataType
) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def assert_no_python_udfs(result_df: DataFrame) -> None:
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas")
        if keyword in get_physical_plan(result_df)
    ]

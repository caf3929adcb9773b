"""Helpers for building document keys and joining computed results back to the input rows."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, struct

from hearthmart.operators.frames import aggregate
from hearthmart.operators.lookup import LookupTable
from hearthmart.sources.scratch import materialize

_NULL_ID = 2**63 - 1
# Orders rows by id, nulls last, and distinguishes different texts with the same id. Duplicate rows share a key.
# The cast matches the exact type the key has when read back, so that a join can reuse its partitioning.
ROW_KEY = f"CAST(struct(coalesce(doc_id, {_NULL_ID}), xxhash64(text)) AS struct<id: bigint, text_hash: bigint>)"

BLOOM_FILTER_WORDS = 2**20
_ROWS_PER_SLICE = 256
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{ROW_KEY} AS row_key", "text")


def doc_id_sql(row_key: str) -> str:
    return f"nullif({row_key}.id, {_NULL_ID})"


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once as `name` in `body`. Inlined in a lambda, it would run per element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pack_rows(df: DataFrame, *expressions: str) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add the given SQL expressions."""
    return df.selectExpr("struct(*) AS row", *expressions)


def unpack_rows(packed_df: DataFrame, **result_exprs: str) -> DataFrame:
    """Restore the columns nested by `pack_rows` and add results given as SQL over the temporary columns."""
    temp_col = get_unused_column_name(packed_df.select("row.*"), "results")
    fields = struct(
        *(expr(sql).alias(name) for name, sql in result_exprs.items())
    ).alias(temp_col)
    return (
        packed_df.select("row.*", fields)
        .withColumns({name: col(temp_col)[name] for name in result_exprs})
        .drop(temp_col)
    )


def join_row_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Pack the documents and left join `results_df`, which must have at most one row per `row_key`.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return pack_rows(docs, f"{ROW_KEY} AS row_key").join(
        materialize(results_df).hint("shuffle_hash"), "row_key", "left"
    )


def join_group_stats(
    df: DataFrame, join_key: str, key_sql: str, stats_df: DataFrame
) -> DataFrame:
    """Pack the rows and left join `stats_df` where its `join_key` equals `key_sql`. Hot keys are split."""
    return LookupTable(stats_df, [join_key]).attach_to(
        pack_rows(df, f"{key_sql} AS {join_key}"), "left"
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Drop most rows whose `key` is not in `keys_df`, with no false negatives and without shuffling `df`.

    Uses a blocked Bloom filter. The broadcast has at most `num_words` rows of two numbers, regardless of the size
    of `keys_df`. Beyond a few keys per word, the filter saturates and passes more rows to the downstream join.
    """
    word_index = f"pmod(xxhash64({key}), {num_words}) AS sieve_word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    bloom_df = aggregate(
        keys_df.selectExpr(word_index, key),
        ["sieve_word"],
        f"bit_or({bitmask}) AS sieve_bits",
    )
    joined_df = df.selectExpr("*", word_index).join(broadcast(bloom_df), "sieve_word")
    return joined_df.filter(f"({bitmask}) & ~sieve_bits = 0").select(*df.columns)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. Jobs should call this, as tasks hold several copies off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "2m")


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield small slices of Arrow batches, so only a few texts are converted to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield batch.slice(start, _ROWS_PER_SLICE)


def unicode_texts(texts: pa.Array) -> list[str]:
    """Decode texts, treating null as empty and replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]

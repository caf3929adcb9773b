"""Skew-tolerant joins of per-key aggregates back to their source rows.

The lookup table is materialized to measure its size. If it fits the session's broadcast threshold, it is
broadcast to avoid a shuffle. Otherwise both sides are shuffled, with hot keys salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from hearthmart.operators.frames import with_scalar_columns
from hearthmart.session import broadcast_threshold
from hearthmart.sources import files
from hearthmart.sources.scratch import materialize, make_scratch_folder

# A key gets one salt bucket per 1/PARTS of all rows that it holds, so fewer than PARTS keys are salted.
PARTS = 10_000


class LookupTable:
    """A lookup `table` with one or a few rows per join key, materialized once for reuse in joins."""

    def __init__(self, table: DataFrame, join_keys: Sequence[str]):
        spark = table.sparkSession
        path = f"{make_scratch_folder(spark)}/lookup"
        self._keys = list(join_keys)
        self.table = files.write_and_reopen(table, path)
        self._is_small = files.size_in_bytes(spark, path) <= broadcast_threshold(spark)

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the table ("inner" or "left"). Reads `df` twice if the table is too large to broadcast."""
        if self._is_small:
            return df.join(broadcast(self.table), self._keys, how)
        hot_keys = broadcast(self._hot_keys(df))
        df, table = (
            side.join(hot_keys, self._keys, "left").fillna({"_parts": 1})
            for side in (df, self.table)
        )
        # Salting by partition ID spreads even identical rows and, unlike a random salt, is stable across task retries.
        salted = df.withColumn("_part", spark_partition_id() % col("_parts")).drop(
            "_parts"
        )
        replicated = table.withColumn(
            "_part", expr("explode(sequence(0, _parts - 1))")
        ).drop("_parts")
        return salted.join(replicated, [*self._keys, "_part"], how).drop("_part")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        key_counts = materialize(df.groupBy(*self._keys).count())
        counts_with_total = with_scalar_columns(
            key_counts, key_counts.selectExpr("sum(count) AS total")
        )
        return counts_with_total.selectExpr(
            *self._keys, f"ceil(count / total * {PARTS}) AS _parts"
        ).filter("_parts > 1")

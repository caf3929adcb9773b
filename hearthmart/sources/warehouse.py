"""JDBC access to the SQL warehouse that serves the marts to dashboards."""

import logging
import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nanvl, signum, when

from hearthmart.functions.numeric import is_finite
from hearthmart.session import is_single_process

log = logging.getLogger(__name__)

SESSION_SETTINGS_PREFIX = "spark.hearthmart.warehouse."
MAX_COPY_ATTEMPTS = 3
_WRITE_DEFAULTS = {"numPartitions": "8", "batchsize": "10000"}

# Derby can't store NaN or infinity. They are written as null, with the sign (0 for NaN) in a column with this suffix.
_SIGN_SUFFIX = "_non_finite_sign"


def _encode_non_finite(df: DataFrame) -> DataFrame:
    column_exprs = {}
    for name in (name for name, data_type in df.dtypes if data_type == "double"):
        column_exprs[name] = when(is_finite(name), col(name))
        column_exprs[name + _SIGN_SUFFIX] = when(
            ~is_finite(name), signum(nanvl(name, lit(0.0))).cast("int")
        )
    return df.withColumns(column_exprs)


def _decode_non_finite(df: DataFrame) -> DataFrame:
    sign_columns = {
        name.removesuffix(_SIGN_SUFFIX): name
        for name in df.columns
        if name.endswith(_SIGN_SUFFIX)
    }
    column_exprs = {
        name: coalesce(name, col(sign_column) * math.inf)
        for name, sign_column in sign_columns.items()
    }
    return df.withColumns(column_exprs).drop(*sign_columns.values())


@dataclass(frozen=True)
class Warehouse:
    """A JDBC database. `options` are Spark JDBC options, including credentials.

    Except on Derby, values are written unchanged. PostgreSQL supports NaN and infinity; databases that
    don't will reject them.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def embedded(
        cls, spark: SparkSession, schema_key: str | None = None
    ) -> "Warehouse":
        """Return an in-memory Derby warehouse in Spark's JVM, with one schema per key or a new one if none is given."""
        if not is_single_process(spark):
            raise ValueError(
                f"executors can't reach an embedded database; set {SESSION_SETTINGS_PREFIX}url"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        # Derby can't compare CLOB values, so disable predicate pushdown.
        options = {"pushDownPredicate": "false"}
        schema_id = (
            uuid.uuid5(uuid.NAMESPACE_URL, schema_key) if schema_key else uuid.uuid4()
        )
        return cls(
            spark,
            "jdbc:derby:memory:hearthmart;create=true",
            f"trial_{schema_id.hex}",
            options,
        )

    @classmethod
    def from_session(
        cls, spark: SparkSession, schema_key: str | None = None
    ) -> "Warehouse":
        """The warehouse named by the `spark.hearthmart.warehouse.*` settings, or else the `embedded` one."""
        options = {
            key.removeprefix(SESSION_SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SESSION_SETTINGS_PREFIX)
        }
        if "url" not in options:
            return cls.embedded(spark, schema_key)
        return cls(spark, options.pop("url"), options.pop("schema", None), options)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def replace(self, name: str, df: DataFrame) -> None:
        """Drop the table if it exists and recreate it from `df`, which should be cheap to evaluate twice.

        Each task commits independently, so a task that fails just after committing is retried and duplicates
        its rows. The row count is therefore validated after the write, which is retried on a mismatch.
        """
        expected_count = df.count()
        output_df = _encode_non_finite(df) if self._is_derby else df
        for _ in range(MAX_COPY_ATTEMPTS):
            output_df.write.jdbc(
                self.url,
                self._qualified(name),
                "overwrite",
                {**_WRITE_DEFAULTS, **self.options},
            )
            actual_count = self.row_count(name)
            if actual_count == expected_count:
                return
            log.warning(
                "the warehouse copy of %s has %d rows instead of %d",
                name,
                actual_count,
                expected_count,
            )
        raise RuntimeError(
            f"could not copy {name} to the warehouse in {MAX_COPY_ATTEMPTS} attempts"
        )

    def read(self, name: str, **partition_options: str) -> DataFrame:
        """Read a table, using a single connection unless Spark JDBC `partition_options` are given."""
        return _decode_non_finite(
            self._load(self._qualified(name), **partition_options)
        )

    def row_count(self, name: str) -> int:
        """Return a table's row count, pushing the count down to the database to avoid transferring rows."""
        return int(
            self._load(
                f"(SELECT COUNT(*) AS n FROM {self._qualified(name)}) counted"
            ).first()[0]
        )

    def _load(self, relation: str, **options: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            relation,
            properties={"fetchsize": "10000", **self.options, **options},
        )

    def _qualified(self, name: str) -> str:
        return f"{self.schema}.{name}" if self.schema else name

"""DataFrame helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], *agg_exprs: str
) -> DataFrame:
    """Group by `keys` and aggregate using SQL expression strings, in the style of `selectExpr`."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_scalar_columns(df: DataFrame, *scalar_dfs: DataFrame) -> DataFrame:
    """Add the columns of `scalar_dfs`, each with at most one row, to every row of `df`.

    Uses scalar subqueries rather than joins: Spark validates their row count, runs them concurrently
    and passes the results to tasks as literals.
    """
    subqueries = {
        f"_constants{i}": scalar_df.selectExpr("struct(*)").scalar()
        for i, scalar_df in enumerate(scalar_dfs)
    }
    flatten_exprs = (f"{name}.*" for name in subqueries)
    return df.withColumns(subqueries).selectExpr(
        f"* EXCEPT ({', '.join(subqueries)})", *flatten_exprs
    )


def filter_barrier(df: DataFrame, *expensive_columns: str) -> DataFrame:
    """Block predicate pushdown on `expensive_columns` so they are evaluated once, and move them to the end.

    Spark pushes a filter below a projection by inlining the projected expressions, so a parse would
    be re-evaluated for every reference. Filters on generator output are not pushed down.
    """
    columns_sql = ", ".join(expensive_columns)
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )

"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from hearthmart.session import is_single_process, run_concurrently
from hearthmart.sources import files


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    return files.make_temporary_folder(spark, _scratch_root(spark), "hearthmart")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and write the result to shared storage, where it survives executor loss.

    This also gives Spark accurate size statistics. In a join with a large table, the result is broadcast only
    if it is below the session's threshold; otherwise both sides are plain shuffles, whose skewed partitions
    adaptive query execution (AQE) can split. AQE can't do that when one side comes directly from an aggregation.
    """
    return files.write_and_reopen(
        rows, f"{make_scratch_folder(rows.sparkSession)}/rows"
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)

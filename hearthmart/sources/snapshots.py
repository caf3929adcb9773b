"""Versioned table snapshots that are replaced atomically, so readers never see a partial write."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthmart.session import run_concurrently
from hearthmart.sources import files


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], directory: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently to `directory/<name>` and return DataFrames backed by the written files."""
    written = run_concurrently(
        spark,
        lambda name: files.write_and_reopen(tables[name], f"{directory}/{name}"),
        tables,
    )
    return dict(zip(tables, written))


@dataclass(frozen=True)
class SnapshotStore:
    """Parquet tables versioned together under `root/<version>`. Reads use the latest committed version.

    Old versions are retained for active readers and rollback. Expire them with storage lifecycle rules.
    """

    spark: SparkSession
    root: str

    def versions(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        return sorted(version for version, _ in self._published())

    def is_empty(self) -> bool:
        return not any(self._published())

    def read(self, name: str) -> DataFrame:
        """Read one table from the latest version. The returned DataFrame stays pinned to that version."""
        return self.spark.read.parquet(f"{self._current_folder()}/{name}")

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables from the latest version as one consistent snapshot."""
        version_dir = self._current_folder()
        names = files.children(self.spark, version_dir)
        tables = run_concurrently(
            self.spark,
            lambda name: self.spark.read.parquet(f"{version_dir}/{name}"),
            names,
        )
        return dict(zip(names, tables))

    def union_with(self, name: str, df: DataFrame) -> DataFrame:
        """Union `df` with the matching columns of a stored table, or return it unchanged if no version exists."""
        if self.is_empty():
            return df
        return df.unionByName(
            self.spark.read.schema(df.schema).parquet(
                f"{self._current_folder()}/{name}"
            )
        )

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a directory that is committed as the next version if the block succeeds."""
        latest_version, _ = next(self._published(), (0, None))
        with files.all_or_nothing(
            self.spark, f"{self.root}/{latest_version + 1:08d}"
        ) as version_dir:
            yield version_dir

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Commit `tables` as the next version and return DataFrames backed by the written files."""
        with self.draft() as version_dir:
            return write_tables(self.spark, tables, version_dir)

    def _published(self) -> Iterator[tuple[int, str]]:
        """Yield the number and data directory of each committed version, newest first."""
        for name in reversed(files.children(self.spark, self.root)):
            if name.isdigit() and (
                version_dir := files.committed_output_path(
                    self.spark, f"{self.root}/{name}"
                )
            ):
                yield int(name), version_dir

    def _current_folder(self) -> str:
        for _, version_dir in self._published():
            return version_dir
        raise FileNotFoundError(f"nothing has been published in {self.root}")

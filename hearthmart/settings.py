"""The settings file of the jobs, in TOML. See `settings.example.toml` for its keys.

`${NAME}` in any value is replaced from the environment, so that secrets stay out of the file.
"""

import os
import re
import tomllib
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from hearthmart.plans.daily import DailyJob
from hearthmart.plans.publish import SourceFiles
from hearthmart.sources.lake import Lake
from hearthmart.sources.tables import TOPIC_MESSAGES
from hearthmart.sources.topic import FolderTopic, KafkaTopic, Topic
from hearthmart.sources.warehouse import Warehouse

_ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")


class SettingsError(ValueError):
    """Raised when the settings file is unreadable, incomplete, or references an unset environment variable."""


def _resolve_env_var(mention: re.Match[str]) -> str:
    if mention[1] not in os.environ:
        raise SettingsError(f"the environment variable {mention[1]} is not set")
    return os.environ[mention[1]]


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return (
        _ENV_VAR_PATTERN.sub(_resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


@dataclass(frozen=True)
class Settings:
    """Source and sink settings. `kafka` and `warehouse` may contain secrets and are excluded from the repr."""

    lake: str
    sources: SourceFiles
    incremental: bool = False
    bytes_per_batch: int | None = None
    kafka: dict[str, Any] | None = field(default=None, repr=False)
    warehouse: dict[str, Any] | None = field(default=None, repr=False)

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Load a settings file, raising SettingsError if it is unreadable or invalid."""
        try:
            with open(path, "rb") as file:
                config = _expand_env_vars(tomllib.load(file))
            return cls(**config | {"sources": SourceFiles(**config.get("sources", {}))})
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"{path}: {error}") from error

    def daily_job(self, spark: SparkSession) -> DailyJob:
        """Build the daily job from the configured sources, topic, lake and warehouse."""
        try:
            warehouse = (
                Warehouse(spark, **self.warehouse)
                if self.warehouse
                else Warehouse.from_session(spark)
            )
            topic = self._topic(spark)
        except TypeError as error:
            raise SettingsError(
                f"a connection has a missing or unknown key: {error}"
            ) from error
        return DailyJob(
            self.sources, topic, Lake(spark, self.lake), warehouse, self.incremental
        )

    def _topic(self, spark: SparkSession) -> Topic:
        if self.kafka:
            return KafkaTopic(spark, **self.kafka)
        return FolderTopic.create(
            spark, TOPIC_MESSAGES.path(self.lake), self.bytes_per_batch
        )

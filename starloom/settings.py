"""Where one installation keeps its data, as described by a TOML file; see ``site.example.toml``."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.star import StoredStarSchema
from starloom.sources.brokers import Broker, FolderBroker, KafkaBroker
from starloom.sources.destinations import (
    ConnectorDestination,
    RetryingWriter,
    FolderDestination,
    JdbcDestination,
)
from starloom.sources.operational import (
    FolderSource,
    JdbcSource,
    RoutedSource,
    Source,
    stream_files,
)
from starloom.sources.schemas import CHANGE_SCHEMA
from starloom.warehouse.table import Warehouse


def read_settings(path: str) -> dict:
    """Read a settings file, expanding ``${NAME}`` from the environment to keep secrets out of it."""

    def expand_env_vars(value):
        if isinstance(value, dict):
            return {key: expand_env_vars(item) for key, item in value.items()}
        if isinstance(value, list):
            return [expand_env_vars(item) for item in value]
        return (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )

    return expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))


@dataclass(frozen=True)
class DeploymentConfig:
    """Builds sources and sinks from settings. A section is required only by jobs that use it."""

    spark: SparkSession
    settings: Mapping = field(repr=False)
    today: date

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse in the configured folder."""
        return Warehouse(self.spark, self._section("warehouse")["folder"])

    @property
    def star(self) -> StoredStarSchema:
        """The stored fact and dimension tables."""
        return StoredStarSchema(self.warehouse)

    @property
    def source(self) -> Source:
        """The source of operational tables, with per-table overrides from ``other_sources``."""
        routes = {}
        for source_config in map(dict, self.settings.get("other_sources", ())):
            tables = source_config.pop("tables")
            routes |= dict.fromkeys(tables, self._source(source_config))
        return RoutedSource(self.main_source, routes)

    @property
    def main_source(self) -> Source:
        """The default database or folder, for tables not listed in ``other_sources``."""
        return self._source(self._section("source"))

    @property
    def broker(self) -> Broker:
        """The message broker for the product topics."""
        return self._broker(self._section("broker"))

    def changes(self) -> DataFrame:
        """Read the CDC log of orders and order lines as a batch DataFrame."""
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(
            self._section("change_log")["path"]
        )

    def change_stream(self) -> DataFrame:
        """Read the CDC log of orders and order lines as a stream."""
        return stream_files(
            self.spark, schema=CHANGE_SCHEMA, **self._section("change_log")
        )

    def envelope_stream(self) -> DataFrame:
        """Stream CDC connector records from the configured topics, or all topics by default."""
        section = self._section("envelopes")
        topics = section.pop("topics", ())
        return self._broker(section).subscribe(",".join(topics) or None)

    def courier(self, store: str) -> RetryingWriter:
        """Build the writer for ``column_store`` or ``document_store``."""
        section = self._section(store)
        retry_options = {
            key: section.pop(key)
            for key in ("retries", "pause_seconds")
            if key in section
        }
        if "url" in section:
            write_options = {
                key: section.pop(key)
                for key in {"batch_size", "merge_tree"} & set(section)
            }
            destination = JdbcDestination(
                JdbcSource(self.spark, **section), **write_options
            )
        elif "path" in section:
            destination = FolderDestination(self.spark, **section)
        else:
            destination = ConnectorDestination(self.spark, **section)
        return RetryingWriter(destination, **retry_options)

    def _broker(self, section: Mapping) -> Broker:
        return (KafkaBroker if "servers" in section else FolderBroker)(
            self.spark, **section
        )

    def _source(self, section: Mapping) -> Source:
        if "url" in section:
            return JdbcSource(self.spark, **section)
        return FolderSource(self.spark, section["folder"], check_columns=True)

    def _section(self, name: str) -> dict:
        if name not in self.settings:
            raise ValueError(f"this job needs a [{name}] section in the settings")
        return dict(self.settings[name])

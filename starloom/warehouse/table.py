"""Parquet tables with atomic commits.

Overwriting Parquet in place loses data if the job fails midway, and cannot commit load metadata
together with the rows. Instead, every write goes to a new folder, and a small manifest lists the
table's active folders along with writer metadata (``notes``)::

    fato_vendas/data/write=<id>/ano_mes=202501/part-*.parquet
    fato_vendas/manifest/000000000007.json

Files are never deleted; replaced folders are only removed from the manifest. Concurrent writers
to the same table are not supported.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, call_function, col, collect_set, lit

from starloom.operators.ordered import sort_by_range
from starloom.operators.pruning import bloom_filter_by_keys
from starloom.operators.skew import materialize_distinct_keys, join_lookup
from starloom.runtime import create_literal_df, scratch_folder
from starloom.sources.files import PARQUET_CODEC, VersionedDocument, glob_names
from starloom.sources.operational import conform_to_schema

_RANGE_COLUMN = "faixa"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``merge`` combines related rows, for example by keeping the latest or summing them. It is
    applied to each write and again across writes on read, so its result must not depend on how the
    rows are batched. This keeps the cost of an update proportional to the batch size.

    ``ids_per_range`` range-partitions the table on its first sort column, which must be an integer,
    so that operations on a few ids read and rewrite only the matching partitions.

    ``read_whole`` marks a table that is always scanned in full. It gains nothing from files with
    disjoint key ranges, so each file is sorted independently to avoid a shuffle.
    """

    name: str
    schema: str
    sort_by: Sequence[str] = ()
    partition_by: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    ids_per_range: int | None = None
    read_whole: bool = False

    @property
    def partition_column(self) -> str | None:
        """The column the table is physically partitioned by, if any."""
        return _RANGE_COLUMN if self.ids_per_range else self.partition_by


@dataclass(frozen=True)
class StagedWrite:
    """Written but uncommitted folders, which can be validated before readers see them."""

    folders: Sequence[str] = ()


class Table:
    """A stored table. Write methods accept ``notes``, metadata committed with the rows."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._data = f"{path}/data"
        self._manifest = VersionedDocument(spark, f"{path}/manifest")

    @property
    def version(self) -> int:
        """The manifest version, incremented on every commit; 0 if the table does not exist."""
        return self._manifest.load()[0]

    @property
    def notes(self) -> dict:
        """Metadata recorded by writers, such as the last batch or the fully loaded years."""
        return self._manifest.load()[1].get("notes", {})

    def folders(self, partitions: Collection | None = None) -> list[str]:
        """List the active data folders, optionally limited to the given partition values."""
        version, manifest = self._manifest.load()
        if not version:
            raise FileNotFoundError(f"table {self.spec.name} has not been created")
        if partitions is None:
            return manifest["folders"]
        requested = {f"{self.spec.partition_column}={value}" for value in partitions}
        return [
            folder
            for folder in manifest["folders"]
            if _partition_from_folder(folder) in requested
        ]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot; later commits don't affect the returned DataFrame."""
        return self.read_folders(self.folders(partitions))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, pruning range partitions and filtering before merging."""
        folders = self.folders()
        range_filter = lit(True)
        if self._has_range_id(keys):
            folders, range_filter = self._ranges_of(keys)
        candidates = bloom_filter_by_keys(self._scan(folders).where(range_filter), keys)
        return self._merged(
            join_lookup(candidates, keys, keys.columns, "left_semi"), folders
        )

    def read_unmerged(self) -> DataFrame:
        """Read all rows without merging across writes, for callers that merge selectively."""
        return self._scan(self.folders())

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, whether committed or staged."""
        return self._merged(self._scan(folders), folders)

    def create(self) -> "Table":
        """Create the table if it does not exist, leaving existing data unchanged."""
        version, manifest = self._manifest.load()
        if not version:
            self._publish(StagedWrite())
        elif manifest.get("ids_per_range") != self.spec.ids_per_range:
            raise ValueError(
                f"{self.spec.name} is stored in other ranges; copy it to a new table"
            )
        return self

    def require_settings(self, **settings: object) -> "Table":
        """Record the settings the data depends on at first use, and raise if they later differ."""
        requested = {name: str(value) for name, value in settings.items()}
        if "settings" not in self.notes:
            self._publish(StagedWrite(), notes={"settings": requested})
        elif (stored := self.notes["settings"]) != requested:
            raise ValueError(
                f"{self.spec.name} was built with {stored}, not {requested}"
            )
        return self

    def stage(
        self, rows: DataFrame | StagedWrite, *, in_ranges: bool = False
    ) -> StagedWrite:
        """Write rows in the table's layout without committing, matching columns by name.

        Large partitions are split across tasks. Set ``in_ranges`` if the rows are already
        range-partitioned by the sort key, so that they are only sorted within partitions.
        """
        if isinstance(rows, StagedWrite):
            return rows
        spec = self.spec
        write_dir = f"write={uuid.uuid4().hex}"
        rows = conform_to_schema(rows, spec.schema)
        if spec.merge:
            rows = conform_to_schema(spec.merge(rows), spec.schema)
        if spec.ids_per_range:
            rows = rows.withColumn(_RANGE_COLUMN, self._range())
        partition_by = [spec.partition_column] if spec.partition_column else []
        if spec.read_whole or in_ranges:
            rows = rows.sortWithinPartitions(*partition_by, *spec.sort_by)
        elif spec.sort_by:
            rows = sort_by_range(rows, [*partition_by, *spec.sort_by])
        else:
            rows = rows.hint("rebalance", *partition_by)
        writer = rows.write.partitionBy(*partition_by)
        writer.parquet(f"{self._data}/{write_dir}", compression=PARQUET_CODEC)
        if not partition_by:
            return StagedWrite([write_dir])
        partition_names = glob_names(
            self.spark, f"{self._data}/{write_dir}/{spec.partition_column}=*"
        )
        return StagedWrite([f"{write_dir}/{name}" for name in partition_names])

    def append(
        self, rows: DataFrame | StagedWrite, notes: Mapping | None = None
    ) -> None:
        """Append rows to the table."""
        self._publish(self.stage(rows), notes=notes)

    def replace(
        self,
        rows: DataFrame | StagedWrite,
        partitions: Collection | None = None,
        notes: Mapping | None = None,
        dropping: Collection[str] = (),
    ) -> None:
        """Overwrite the table or the given partitions, also removing the ``dropping`` folders."""
        self._publish(self.stage(rows), [*self.folders(partitions), *dropping], notes)

    def upsert(
        self,
        rows: DataFrame | StagedWrite,
        key: Sequence[str],
        removing: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert rows by key. If ``removing`` is given, its keys select the rows to delete instead.

        Only the affected partitions are rewritten.
        """
        staged = self.stage(rows)
        affected_folders = self.folders()
        if affected_folders:
            key_source = (
                self.read_folders(staged.folders) if removing is None else removing
            )
            delete_keys = materialize_distinct_keys(key_source.select(*key))
            affected_folders = self._folders_holding(delete_keys)
            retained_rows = join_lookup(
                self.read_folders(affected_folders), delete_keys, key, "left_anti"
            )
            staged = StagedWrite([*self.stage(retained_rows).folders, *staged.folders])
        self._publish(staged, affected_folders, notes)

    def compact(
        self, candidates: Collection[str] | None = None, min_folders: int = 2
    ) -> None:
        """Compact each partition that has at least ``min_folders`` folders into a single folder.

        If ``candidates`` is given, only those folders are considered.
        """
        folders = (
            self.folders()
            if candidates is None
            else sorted(set(self.folders()) & set(candidates))
        )
        folder_counts = Counter(map(_partition_from_folder, folders))
        fragmented = [
            name
            for name in folders
            if folder_counts[_partition_from_folder(name)] >= max(min_folders, 2)
        ]
        if fragmented:
            self._publish(self.stage(self.read_folders(fragmented)), fragmented)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.spec.schema)
        reader = self.spark.read.schema(f"{self.spec.schema}, write string")
        paths = [f"{self._data}/{folder}" for folder in folders]
        return conform_to_schema(
            reader.option("basePath", self._data).parquet(*paths), self.spec.schema
        )

    def _merged(self, rows: DataFrame, folders: Sequence[str]) -> DataFrame:
        if self.spec.merge and len(set(map(_partition_from_folder, folders))) < len(
            folders
        ):
            return conform_to_schema(self.spec.merge(rows), self.spec.schema)
        return rows

    def _range(self) -> Column:
        return call_function(
            "div", col(self.spec.sort_by[0]), lit(self.spec.ids_per_range)
        )

    def _has_range_id(self, keys: DataFrame) -> bool:
        return bool(self.spec.ids_per_range) and self.spec.sort_by[0] in keys.columns

    def _ranges_of(self, keys: DataFrame) -> tuple[list[str], Column]:
        """Return the keys' range partition folders and a predicate for row group pruning."""
        key = col(self.spec.sort_by[0])
        aggregates = (
            collect_set(self._range()),
            F.min(key),
            F.max(key),
            bool_or(key.isNull()),
        )
        ranges, min_key, max_key, has_null = keys.agg(*aggregates).first()
        if has_null:
            return self.folders(), lit(True)
        return self.folders(ranges), key.between(min_key, max_key)

    def _folders_holding(self, keys: DataFrame) -> list[str]:
        if self._has_range_id(keys):
            return self._ranges_of(keys)[0]
        if not self.spec.partition_by:
            return self.folders()
        matched_rows = join_lookup(self.read(), keys, keys.columns, "left_semi")
        partitions = matched_rows.select(self.spec.partition_by).distinct().collect()
        return self.folders([value for (value,) in partitions])

    def _publish(
        self,
        added: StagedWrite,
        dropped: Collection[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        version, manifest = self._manifest.load()
        folders = sorted(
            set(manifest.get("folders", ())) - set(dropped) | set(added.folders)
        )
        notes = {**manifest.get("notes", {}), **(notes or {})}
        layout = {"schema": self.spec.schema, "ids_per_range": self.spec.ids_per_range}
        self._manifest.save(version + 1, {**layout, "folders": folders, "notes": notes})


def _partition_from_folder(folder: str) -> str:
    return folder.partition("/")[2]


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables on storage shared by all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def create(self, spec: TableSpec) -> Table:
        """Return the table, creating it if it does not exist."""
        return self.table(spec).create()

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an existing table."""
        return self.table(spec).read()

    def unused_paths(self, name: str) -> list[str]:
        """List unreferenced folders and old manifests, which are safe to delete when no job runs."""
        data_dir = f"{self.root}/{name}/data"
        active_folders = set(self.table(TableSpec(name, "")).folders())
        unused = []
        for write_dir in (
            set(glob_names(self.spark, f"{data_dir}/write=*")) - active_folders
        ):
            partitions = glob_names(self.spark, f"{data_dir}/{write_dir}/*=*")
            folders = {f"{write_dir}/{partition}" for partition in partitions}
            unused += (
                folders - active_folders if folders & active_folders else [write_dir]
            )
        manifest_dir = f"{self.root}/{name}/manifest"
        old_manifests = glob_names(self.spark, f"{manifest_dir}/*.json")[:-1]
        return [
            *(f"{data_dir}/{folder}" for folder in sorted(unused)),
            *(f"{manifest_dir}/{file}" for file in old_manifests),
        ]

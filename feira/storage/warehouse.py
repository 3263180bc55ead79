"""A layered warehouse with one catalog schema and one folder per layer.

Access can be granted per layer, which keeps contact PII hidden from analysts. The folders are
the source of truth for published data; the catalog points at them for SQL users.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from enum import StrEnum
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.storage import catalog
from feira.storage.catalog import Descriptions
from feira.storage.files import HadoopFileSystem
from feira.storage.frames import (
    Facts,
    get_column_types,
    to_ddl,
    run_with_metrics,
    create_local_df,
)
from feira.storage.scratch import new_scratch_path
from feira.storage.versions import Version, VersionedFolder, new_version_id

log = logging.getLogger(__name__)


class Layer(StrEnum):
    FILES = "files"
    RAW = "raw"
    STAGING = "staging"
    INTERMEDIATE = "intermediate"
    MARTS = "marts"
    RESTRICTED = "restricted"
    QUARANTINE = "quarantine"
    AUDIT = "audit"
    LEARNED = "learned"
    STREAMS = "streams"


LAYER_TAGS = {Layer.MARTS: "analytics", Layer.RESTRICTED: "pii,sensitive"}

# Tables with any of these PII columns cannot be written to a layer that analysts can read.
CONTACT_COLUMNS = frozenset({"real_name", "email", "phone_number", "home_address"})
ANALYST_LAYERS = frozenset({Layer.MARTS, Layer.AUDIT, Layer.LEARNED})


class ContactDataError(ValueError):
    """Raised on an attempt to write unmasked contact data to a layer that analysts can read."""


class Warehouse:
    """A warehouse in which layer ``x`` maps to the schema ``<prefix>_x`` and the folder ``<root>/<prefix>_x``.

    Set ``restricted_root`` to store the restricted layer separately, such as in a dedicated bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "shop",
        restricted_root: str | None = None,
    ):
        self.spark = spark
        self.prefix = _validate_identifier(prefix)
        self.root = HadoopFileSystem(spark, root).absolute(root)
        self.restricted_root = (
            HadoopFileSystem(spark, restricted_root).absolute(restricted_root)
            if restricted_root
            else self.root
        )
        self.folders_written: set[str] = set()

    @classmethod
    def trial(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch folder, for jobs run without one."""
        return cls(
            spark, new_scratch_path(spark, "trial"), f"trial_{uuid.uuid4().hex[:12]}"
        )

    def with_prefix(self, prefix: str) -> Self:
        """Return a warehouse with the same root paths and a different schema prefix."""
        return type(self)(self.spark, self.root, prefix, self.restricted_root)

    def schema(self, layer: Layer) -> str:
        return f"{self.prefix}_{layer}"

    def catalog_name(self, layer: Layer, name: str) -> str:
        return f"{self.schema(layer)}.{_validate_identifier(name)}"

    def location(self, layer: Layer) -> str:
        return f"{self.restricted_root if layer == Layer.RESTRICTED else self.root}/{self.schema(layer)}"

    def folder(self, layer: Layer, name: str) -> VersionedFolder:
        """Return the versioned folder for a non-table dataset, such as a CSV export or a fitted model."""
        return VersionedFolder(self.spark, f"{self.location(layer)}/{name}")

    def table(self, layer: Layer, name: str) -> "Table":
        return Table(self, layer, name)

    def tables(self, layer: Layer) -> list["Table"]:
        """Return the tables in a layer that have a published version."""
        manifest_dirs = HadoopFileSystem(self.spark, self.location(layer)).matches(
            f"{self.location(layer)}/*/_published"
        )
        versions = {
            name: self.folder(layer, name).current()
            for name in (path.split("/")[-2] for path in manifest_dirs)
        }
        return [
            self.table(layer, name)
            for name, version in versions.items()
            if version and "columns" in version.facts
        ]

    @cached_property
    def descriptions(self) -> Descriptions:
        """The table and column descriptions stored in the warehouse and applied as catalog comments."""
        version = self.folder(Layer.FILES, "descriptions").current()
        return Descriptions(**version.facts["texts"]) if version else Descriptions()

    def describe(self, descriptions: Descriptions) -> None:
        if descriptions != self.descriptions:
            folder = self.folder(Layer.FILES, "descriptions")
            folder.publish(folder.current(), [], {"texts": asdict(descriptions)})
            self.descriptions = descriptions

    def publish(self, layer: Layer, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df`` and read back the new version."""
        table = self.table(layer, name)
        return table.read(table.replace(df))

    def report(self, name: str, rows: Iterable[Sequence], schema: str) -> DataFrame:
        """Replace an audit table with a small set of rows, such as one per check, and read it back."""
        return self.publish(
            Layer.AUDIT, name, create_local_df(self.spark, rows, schema).coalesce(1)
        )

    def create_view(
        self, layer: Layer, name: str, source_table: str, projection_df: DataFrame
    ) -> DataFrame:
        """Create a view from a ``select`` on ``source_table``, record that it was built, and return it."""
        catalog.create_schema(self.spark, self.schema(layer), self.location(layer))
        catalog.create_view(
            self.catalog_name(layer, name),
            source_table,
            projection_df,
            self.descriptions,
        )
        if self.folder(layer, name).current() is None:
            self.folder(layer, name).publish(None, [], {"view_of": source_table})
        return self.spark.table(self.catalog_name(layer, name))

    def attach(
        self,
        layer: Layer,
        name: str,
        path: str,
        columns: Mapping[str, str],
        partition_column: str | None = None,
    ) -> None:
        """Register Parquet files as an external table with the layer's tags, without copying them."""
        catalog.create_schema(self.spark, self.schema(layer), self.location(layer))
        table = self.catalog_name(layer, name)
        location = HadoopFileSystem(self.spark, path).absolute(path)
        catalog.register_table(
            self.spark,
            table,
            location,
            columns,
            LAYER_TAGS.get(layer, ""),
            partition_column,
            self.descriptions,
        )

    def superseded(self, layer: Layer) -> list[str]:
        """Return the folders in a layer that no current version references."""
        dataset_roots = HadoopFileSystem(self.spark, self.location(layer)).matches(
            f"{self.location(layer)}/*"
        )
        return [
            path
            for root in dataset_roots
            for path in VersionedFolder(self.spark, root).superseded()
        ]

    def record(self, job: str, **measures: Any) -> None:
        """Log a job's metrics and append them to :meth:`run_log`."""
        log.info("%s: %s", job, measures)
        entry = {
            "job": job,
            "recorded_at": datetime.now(UTC).isoformat(),
            "measures": measures,
        }
        path = f"{self.location(Layer.AUDIT)}/run_log/{new_version_id()}.json"
        HadoopFileSystem(self.spark, path).create(path, json.dumps(entry, default=str))

    def run_log(self) -> DataFrame:
        schema = "job string, recorded_at timestamp, measures map<string, string>"
        return self.spark.read.schema(schema).json(
            f"{self.location(Layer.AUDIT)}/run_log"
        )


class Table:
    """A versioned Parquet table that is replaced either in full or by partition."""

    def __init__(self, warehouse: Warehouse, layer: Layer, name: str):
        self.warehouse = warehouse
        self.layer = layer
        self.name = name
        self.catalog_name = warehouse.catalog_name(layer, name)
        self.versions = warehouse.folder(layer, name)

    def exists(self) -> bool:
        return self.versions.current() is not None

    def partitions(self) -> list[str]:
        return list(_get_partition_folders(self.versions.current()))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. The result is a snapshot unaffected by later writes."""
        spark = self.warehouse.spark
        version = version or self.versions.current()
        if version is None:
            raise FileNotFoundError(
                f"Nothing has been published in {self.versions.root}."
            )
        schema = to_ddl(version.facts["columns"])
        paths = self.versions.paths(version)
        if not paths:
            return create_local_df(spark, [], schema)
        if "partition" in version.facts:
            return (
                spark.read.schema(schema)
                .option("basePath", self.versions.root)
                .parquet(*paths)
                .drop("version")
            )
        return spark.read.schema(schema).parquet(*paths)

    def replace(self, df: DataFrame, **measures: Column) -> Version:
        """Replace the whole table with ``df``, storing the row count and ``measures`` in the version metadata."""
        columns = self._admitted_columns(df)

        def write(path: str) -> Facts:
            self.warehouse.folders_written.add(self.versions.files.absolute(path))
            return run_with_metrics(
                df, lambda observed_df: observed_df.write.parquet(path), **measures
            ) | {"columns": columns}

        version = self.versions.replace(write)
        self.register(version)
        return version

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        emptied: Collection[str | int] = (),
        **measures: Column,
    ) -> Version:
        """Atomically replace the partitions present in ``df``, leaving the files of other partitions untouched.

        Partitions in ``emptied`` are replaced even if ``df`` has no rows for them. Values of ``column`` must
        be safe to use in folder names. The version's metrics cover only the newly written rows.
        """
        columns = self._admitted_columns(df)
        columns[column] = columns.pop(column)
        previous = self.versions.current()
        version_id = new_version_id()
        root = self.versions.root
        metadata = run_with_metrics(
            df.withColumn("version", F.lit(version_id)),
            lambda observed_df: observed_df.write.mode("append")
            .partitionBy(column, "version")
            .parquet(root),
            written=F.collect_set(column),
            **measures,
        )
        replaced_values = {str(value) for value in (*emptied, *metadata["written"])}
        retained_folders = [
            folder
            for value, folder in _get_partition_folders(previous).items()
            if value not in replaced_values
        ]
        new_folders = [
            f"{column}={value}/version={version_id}" for value in metadata["written"]
        ]
        metadata |= {"columns": columns, "partition": column}
        version = self.versions.publish(
            previous, sorted(retained_folders + new_folders), metadata
        )
        self.register(version)
        return version

    def remove_own_superseded(self) -> list[str]:
        """Delete superseded versions written by this run and return the remaining superseded folders."""
        for folder in self.warehouse.folders_written.intersection(
            self.versions.superseded()
        ):
            self.versions.files.remove(folder)
        return self.versions.superseded()

    def register(self, version: Version | None = None) -> None:
        """Register a version in the catalog, by default the current one. Do nothing if none is published."""
        version = version or self.versions.current()
        if version is None:
            return
        partition_column = version.facts.get("partition")
        path = (
            self.versions.root if partition_column else self.versions.paths(version)[0]
        )
        self.warehouse.attach(
            self.layer, self.name, path, version.facts["columns"], partition_column
        )
        if partition_column:
            self._register_partitions(version)

    def _register_partitions(self, version: Version) -> None:
        """Sync the partitions that changed since the last version registered in the catalog."""
        spark = self.warehouse.spark
        catalog_version = catalog.get_properties(spark, self.catalog_name).get(
            "version"
        )
        old_folders = _get_partition_folders(
            self.versions.numbered(int(catalog_version)) if catalog_version else None
        )
        new_folders = _get_partition_folders(version)
        dropped_values = [value for value in old_folders if value not in new_folders]
        new_locations = {
            value: f"{self.versions.root}/{folder}"
            for value, folder in new_folders.items()
            if old_folders.get(value) != folder
        }
        catalog.swap_partitions(
            spark,
            self.catalog_name,
            version.facts["partition"],
            dropped_values,
            new_locations,
        )
        catalog.set_property(spark, self.catalog_name, "version", str(version.number))

    def _admitted_columns(self, df: DataFrame) -> dict[str, str]:
        columns = get_column_types(df)
        pii_columns = CONTACT_COLUMNS.intersection(columns)
        if pii_columns and self.layer in ANALYST_LAYERS:
            raise ContactDataError(
                f"{self.name} would put {sorted(pii_columns)} into the {self.layer} layer."
            )
        return columns


def _get_partition_folders(version: Version | None) -> dict[str, str]:
    """Map each partition value to its ``<column>=<value>/version=<version_id>`` folder."""
    return (
        {folder.split("/")[0].partition("=")[2]: folder for folder in version.folders}
        if version
        else {}
    )


def _validate_identifier(name: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} cannot be part of a name in the catalog.")
    return name

"""Schema names, storage locations and table access for a dataset."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from larder.runtime import new_scratch_path
from larder.sources.folders import Folder, VersionedFolder
from larder.sources.inputs import INPUT_SCHEMAS
from larder.sources.raw_csv import (
    register_raw_table,
    with_source_path,
    write_projected_csv,
)
from larder.sources.tables import (
    StoredTable,
    TableSpec,
    drop_external_table,
    sql_text,
    read_table_spec,
)

MODES = ("sample", "full")
LAYERS = ("raw", "stg", "marts")


class Warehouse:
    """The schemas, files and tables of one dataset under a storage root.

    Each load mode has its own raw folder, `raw/<dataset>/<mode>/`. The curated tables in
    `stg/<dataset>/` and `marts/<dataset>/` are shared and hold whichever mode was loaded last.
    If `raw_parquet` is given, the raw table reads those Parquet files instead of the mode's CSV
    files. The Parquet files must include `source_path` and `record_id`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset: str,
        mode: str = "sample",
        raw_parquet: str | None = None,
    ):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", dataset):
            raise ValueError(f"Dataset {dataset!r} must be a lower-case SQL name.")
        if mode not in MODES:
            raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(MODES)}.")
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        self.dataset = dataset
        self.mode = mode
        self.raw_parquet = raw_parquet and Folder(spark, raw_parquet).qualified().path
        self.raw_table = f"{self.schema('raw')}.{dataset}_products"
        self.raw_folder = self.root / "raw" / dataset / mode
        self.landed_dumps = VersionedFolder(self.raw_folder / "source")
        self.landed_csv = VersionedFolder(self.raw_folder / "processing")
        self._outputs = self.root / "runs" / dataset / mode
        self._tables: dict[str, StoredTable] = {}

    def in_mode(self, mode: str) -> Warehouse:
        """Return a warehouse for the same dataset that uses the given mode's raw folder."""
        return Warehouse(self.spark, self.root.path, self.dataset, mode)

    def schema(self, layer: str) -> str:
        """Return the schema name for a layer. All datasets share the raw schema."""
        return "raw_ext" if layer == "raw" else f"{self.dataset}_{layer}"

    def location(self, layer: str) -> Folder:
        """Return the storage location of a layer's schema."""
        return self.root / "raw" if layer == "raw" else self.root / layer / self.dataset

    def create_layers(self, *layers: str) -> None:
        """Create any missing schemas for the given layers (all three by default)."""
        for layer in layers or LAYERS:
            location = sql_text(self.location(layer).path)
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} LOCATION {location}"
            )

    def __getitem__(self, spec: TableSpec) -> StoredTable:
        if spec.name not in self._tables:
            self.create_layers(spec.layer)
            table = StoredTable(
                spec, self.schema(spec.layer), self.location(spec.layer) / spec.name
            )
            self._tables.setdefault(spec.name, table)
        return self._tables[spec.name]

    def find_tables(self, names: Collection[str]) -> list[StoredTable]:
        """Find stored tables by name, including those written by other jobs or sessions."""
        folders = (
            child
            for layer in ("stg", "marts")
            for child in self.location(layer).children()
        )
        return [
            self[spec]
            for folder in folders
            if folder.name in names and (spec := read_table_spec(folder))
        ]

    def replace_table(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows."""
        self[spec].replace(df)
        return self[spec].read()

    def output(self, name: str) -> VersionedFolder:
        """Return the versioned folder for a non-table run output, such as a manifest or a report."""
        return VersionedFolder(self._outputs / name)

    def unused_folders(self) -> list[Folder]:
        """List superseded versions of the dataset's tables and of this mode's landed data and outputs."""
        roots = (
            self.raw_folder,
            self.location("stg"),
            self.location("marts"),
            self._outputs,
        )
        return [
            version
            for root in roots
            for child in root.children()
            for version in VersionedFolder(child).unused()
        ]

    def land_raw(self, raw_df: DataFrame) -> None:
        """Write `raw_df` as CSV to a new version of this mode's processing folder."""
        with self.landed_csv.writing() as version:
            write_projected_csv(raw_df, version.path)

    def register_raw(self) -> None:
        """Register the raw table over this mode's files. Previously registered files are left in place."""
        self.create_layers("raw")
        if self.raw_parquet:
            drop_external_table(self.spark, self.raw_table)
            self.spark.sql(
                f"CREATE TABLE {self.raw_table} ({INPUT_SCHEMAS['raw_products']}) "
                f"USING parquet LOCATION {sql_text(self.raw_parquet)}"
            )
        else:
            register_raw_table(self.spark, self.raw_table, self._csv_folder().path)

    def read_raw(self) -> DataFrame:
        """Read this mode's raw data: the 36 raw columns plus `source_path` and `record_id`."""
        self.register_raw()
        raw_df = self.spark.table(self.raw_table)
        return (
            raw_df
            if self.raw_parquet
            else with_source_path(raw_df, self._csv_folder().path)
        )

    def _csv_folder(self) -> Folder:
        """Return the latest complete CSV version, or the processing folder itself if another tool populated it."""
        if latest_version := self.landed_csv.latest():
            return latest_version
        if self.landed_csv.started() or not self.landed_csv.root.exists():
            raise LookupError(
                f"Nothing has been landed in {self.landed_csv.root.path}."
            )
        return self.landed_csv.root


def scratch_warehouse(
    spark: SparkSession, mode: str = "full", raw_parquet: str | None = None
) -> Warehouse:
    """Create an empty warehouse in shared scratch space with a unique dataset name."""
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        f"run_{uuid.uuid4().hex[:12]}",
        mode,
        raw_parquet,
    )

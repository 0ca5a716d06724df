"""Parquet tables in the session catalog, overwritten by writing a new version and updating the catalog entry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from larder.functions.timestamps import is_one_of_dates
from larder.operators.joins import broadcast_if_small
from larder.runtime import create_empty_df
from larder.schemas import to_ddl
from larder.sources.folders import (
    PATCH,
    Folder,
    VersionedFolder,
    get_version_label,
    get_latest_partitions,
)

_SPEC_FILENAME = "_table.json"


def sql_text(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_external_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table if it exists. Raise for a managed table, since dropping it would delete its files."""
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and isn't an external table.")
        spark.sql(f"DROP TABLE {table_name}")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `partition_by` names a non-null date column."""

    name: str
    layer: str
    columns: Mapping[str, str]
    comment: str
    partition_by: str | None = None
    column_comments: Mapping[str, str] = field(default_factory=dict)

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema and select columns in declared order. Nothing is cast; any mismatch raises."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'absent')} but should be {self.columns.get(name, 'absent')}"
            for name in {**self.columns, **actual_types}
            if actual_types.get(name) != self.columns.get(name)
        ]
        if mismatches:
            raise ValueError(f"Rows don't fit {self.name}: {'; '.join(mismatches)}")
        return df.selectExpr(*self.columns)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column for writing, coalescing small partitions and splitting large ones."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def create_statement(self, qualified_name: str, location: str) -> str:
        """Build the CREATE TABLE statement, including comments, for the existing files at `location`."""
        comments = {
            name: f" COMMENT {sql_text(text)}"
            for name, text in self.column_comments.items()
        }
        columns_ddl = to_ddl(
            {
                name: dtype + comments.get(name, "")
                for name, dtype in self.columns.items()
            }
        )
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        return (
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet {partition_clause} "
            f"COMMENT {sql_text(self.comment)} LOCATION {sql_text(location)}"
        )


def read_table_spec(folder: Folder) -> TableSpec | None:
    """Read the spec saved with the latest full version of the table in `folder`, if any."""
    chain = VersionedFolder(folder).chain()
    spec_dict = chain and chain[0].read_json(_SPEC_FILENAME)
    return TableSpec(**spec_dict) if spec_dict else None


class StoredTable:
    """An external table backed by versioned folders.

    The folders are the source of truth, and the catalog entry is rebuilt from them whenever it
    is stale. This makes overwrites atomic and lets a session with an empty catalog recover
    the table.
    """

    def __init__(self, spec: TableSpec, schema: str, folder: Folder):
        self.spec = spec
        self.name = f"{schema}.{spec.name}"
        self.spark = folder.spark
        self._versions = VersionedFolder(folder)
        self._published: Folder | None = None
        self._publishing = Lock()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def label(self) -> str | None:
        """Return the latest committed version's label, which lets a rerun detect that the job already completed."""
        latest = self._versions.latest()
        return get_version_label(latest) if latest else None

    def base(self) -> Folder:
        """Return the version folder of the latest full overwrite."""
        return self._versions.chain()[0]

    def read(self) -> DataFrame:
        """Read the table with its columns in declared order."""
        self.publish()
        return self.spark.table(self.name).selectExpr(*self.spec.columns)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it hasn't been written yet."""
        return (
            self.read()
            if self.exists()
            else create_empty_df(self.spark, to_ddl(self.spec.columns))
        )

    def replace(
        self, df: DataFrame, label: str = "full", is_clustered: bool = False
    ) -> None:
        """Overwrite the entire table with `df`."""
        df = self.spec.conform(df if is_clustered else self.spec.cluster(df))
        with self._versions.writing(label) as version:
            df.write.parquet(version.path, partitionBy=self.spec.partition_by)
            version.write_json(_SPEC_FILENAME, asdict(self.spec))
        self._point_at(version)

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[date], is_clustered: bool = False
    ) -> None:
        """Overwrite the given partitions with the matching rows of `df`, leaving other partitions untouched."""
        self.publish()
        partition_col = self.spec.partition_by
        df = self.spec.conform(df).filter(is_one_of_dates(partition_col, partitions))
        df = df if is_clustered else self.spec.cluster(df)
        with self._versions.writing(PATCH) as version:
            df.write.parquet(version.path, partitionBy=partition_col)
            written_names = {child.name for child in version.children()}
            for empty_partition in {
                f"{partition_col}={partition}" for partition in partitions
            } - written_names:
                (version / empty_partition).create()
        self._point_at(version)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table as new files, creating partitions as needed.

        Not idempotent: appending twice duplicates the rows. Jobs that may be retried should use `append_unseen`.
        """
        self.publish()
        df = self.spec.cluster(self.spec.conform(df))
        df.selectExpr(*self.spark.table(self.name).columns).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not yet in the table. `df` must be materialized."""
        keys = list(keys)
        return df.join(
            self.read().join(broadcast_if_small(df.select(keys)), keys, "semi"),
            keys,
            "anti",
        )

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not yet in the table. `df` must be materialized."""
        # An interrupted append may have left partitions that were never registered in the catalog.
        self._point_at(self._versions.latest())
        self.append(self.unseen(df, keys))

    def publish(self) -> None:
        """Sync the catalog entry with the latest committed version."""
        latest = self._versions.latest()
        if latest is None:
            raise LookupError(f"Table {self.name} hasn't been built.")
        with self._publishing:
            if latest != self._published and self._catalog_version() != latest.path:
                self._point_at(latest)
            self._published = latest

    def _catalog_version(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        return (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('larder.version')")
            .first()
            .value
        )

    def _point_at(self, version: Folder) -> None:
        # Build the entry under a temporary name so readers never see the table without its partitions.
        temp_name = f"{self.name}_draft"
        chain = self._versions.chain()
        drop_external_table(self.spark, temp_name)
        create_sql = self.spec.create_statement(temp_name, chain[0].path)
        self.spark.sql(
            f"{create_sql} TBLPROPERTIES ('larder.version' = {sql_text(version.path)})"
        )
        partition_clauses = " ".join(
            f"PARTITION ({self.spec.partition_by} = {sql_text(folder.name.partition('=')[2])}) "
            f"LOCATION {sql_text(folder.path)}"
            for folder in (
                get_latest_partitions(chain) if self.spec.partition_by else []
            )
        )
        if partition_clauses:
            self.spark.sql(f"ALTER TABLE {temp_name} ADD {partition_clauses}")
        drop_external_table(self.spark, self.name)
        self.spark.sql(f"ALTER TABLE {temp_name} RENAME TO {self.name}")
        self._published = version

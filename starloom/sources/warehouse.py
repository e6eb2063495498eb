"""Manage a database of Parquet tables in the Spark catalog."""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.keys import encode_key_columns, decode_key_columns
from starloom.sources.folders import Folder
from starloom.sources.scratch import CODEC, register_scope_cleanup, scratch_path
from starloom.sources.tables import MONTH_COLUMN, Table

# Parquet v2 pages use delta encoding, which suits increasing row labels, IDs and timestamps.
_PARQUET_OPTIONS = {"compression": CODEC, "parquet.writer.version": "v2"}


class TableExistsError(RuntimeError):
    """Raised when a load conflicts with an existing table."""


class Warehouse:
    """The tables of `database`, stored under `location`. Assumes a single writer at a time.

    Parquet can't be updated in place, so each new version is written to its own directory and the
    table location is switched once the write succeeds. Readers never see a partial rewrite, a
    failed write changes nothing, and a new version can be computed from the previous one. Tables
    with `MONTH_COLUMN` are partitioned by it and overwritten one partition at a time.

    Without a metastore, table definitions are lost when the session ends. With `lasting` set, each
    table's schema and current paths are then saved under `location` for later sessions to restore.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str, *, lasting: bool = True
    ) -> None:
        self.spark = spark
        self.database = _validate_identifier(database)
        self.folder = Folder(spark, location)
        self._noting = (
            lasting and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        self._notes = self.folder.child("_tables")
        self._own_versions: dict[str, list[Folder]] = defaultdict(list)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} {_location_clause(self.folder)}"
        )
        metadata_files = self._notes.names() if self._noting else []
        if metadata_files and spark.sql(f"SHOW TABLES IN {database}").isEmpty():
            for file_name in metadata_files:
                self._restore(_validate_identifier(file_name.removesuffix(".json")))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage, dropped when its `scratch_scope` exits."""
        database = f"scratch_{uuid4().hex}"
        warehouse = cls(
            spark, database, scratch_path(spark, "warehouse"), lasting=False
        )
        register_scope_cleanup(warehouse.folder.remove)
        register_scope_cleanup(lambda: spark.sql(f"DROP DATABASE {database} CASCADE"))
        return warehouse

    def exists(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def is_filled(self, name: str) -> bool:
        """Return whether the table exists and has rows."""
        return self.exists(name) and not self.read(name).isEmpty()

    def read(self, name: str) -> DataFrame:
        """Read the table. If it is unpartitioned, the result is unaffected by a later `replace`."""
        return self.spark.table(f"{self.database}.{name}")

    def layout(self, table: Table) -> Table:
        """Return `table`, adding month partitioning if the existing table uses it."""
        is_partitioned = (
            self.exists(table.name) and MONTH_COLUMN in self.read(table.name).columns
        )
        return table.by_month() if is_partitioned else table

    def define(self, table: Table) -> None:
        """Create an empty table with the declared schema if it doesn't exist."""
        if not self.exists(table.name):
            schema = StructType.fromDDL(_columns_ddl(table.columns))
            self._add_table(table.name, schema, self._new_folder(table.name).make())

    def create(self, name: str, df: DataFrame) -> int:
        """Create a table from `df` and return the row count. Fails if the table exists."""
        if self.exists(name):
            raise TableExistsError(f"{self.database}.{name} already exists")
        if MONTH_COLUMN in df.columns:
            self.define(Table(name, dict(df.dtypes), grain=()))
            return self.replace(name, df)
        folder, row_count = self._write_version(name, df)
        self._add_table(name, df.schema.toNullable(), folder)
        return row_count

    def append(
        self, name: str, df: DataFrame, months: Collection[str] | None = None
    ) -> int:
        """Append `df` by column name, creating the table if needed. Returns the appended row count.

        For a partitioned table, passing the `months` present in `df` avoids an extra scan.
        """
        if not self.exists(name):
            return self.create(name, df)
        df = self._by_name(name, df)
        if MONTH_COLUMN in df.columns:
            if months is None:
                months = [
                    month for (month,) in df.select(MONTH_COLUMN).distinct().collect()
                ]
            # Register partitions first so an interrupted append can't leave untracked files.
            self._add_months(name, dict.fromkeys(set(months) - self._months(name)))
            df = _repartition_by_month(df)
        observed_df, observation = _observe_row_count(df)
        observed_df.write.insertInto(f"{self.database}.{name}")
        return observation.get["rows"]

    def replace(
        self, name: str, df: DataFrame, months: Collection[str] | None = None
    ) -> int:
        """Overwrite the table, or only the given `months`. Returns the number of rows written."""
        if not self.exists(name):
            return self.create(name, df)
        df = self._by_name(name, df)
        if MONTH_COLUMN not in df.columns:
            folder, row_count = self._write_version(name, df)
            self._point(name, folder)
            self._note(name, folder=self._relative(folder))
            return row_count

        folder, row_count = self._write_version(name, _repartition_by_month(df))
        existing_months = self._months(name)
        written_months = {
            entry.partition("=")[2]
            for entry in folder.names()
            if entry.startswith(MONTH_COLUMN)
        }
        if months is not None and not written_months.issubset(months):
            raise ValueError(
                f"The rows for {name} reach beyond the months to be replaced"
            )
        locations = {
            month: folder.child(f"{MONTH_COLUMN}={month}")
            for month in written_months | existing_months
        }
        self._add_months(
            name,
            {month: locations[month] for month in written_months - existing_months},
        )
        replaced_months = sorted(
            existing_months if months is None else existing_months.intersection(months)
        )
        for month in replaced_months:
            self._point(f"{name} {_partition_clause(month)}", locations[month].make())
        self._note(
            name,
            months={
                month: self._relative(locations[month]) for month in replaced_months
            },
        )
        return row_count

    def add_columns(self, name: str, columns: Mapping[str, str]) -> None:
        """Add any missing `columns` without rewriting data. They read as null in existing rows."""
        existing_columns = self.read(name).columns
        new_columns = {
            column: data_type
            for column, data_type in columns.items()
            if column not in existing_columns
        }
        if new_columns:
            self._alter(name, f"ADD COLUMNS ({_columns_ddl(new_columns)})")
            self._note(name, schema=self.read(name).schema.jsonValue())

    def remove_superseded(self) -> None:
        """Delete the version directories that this instance wrote and has since replaced."""
        for versions in self._own_versions.values():
            while len(versions) > 1:
                versions.pop(0).remove()

    def superseded(self, name: str) -> list[str]:
        """Return the paths of an unpartitioned table's remaining superseded versions."""
        table_folder = self.folder.child(name)
        description_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self.database}.{name} AS JSON"
        ).first()[0]
        current_version = json.loads(description_json)["location"].rpartition("/")[2]
        return [
            table_folder.child(version).path
            for version in table_folder.names()
            if version != current_version
        ]

    def write_files(self, name: str, df: DataFrame, folder: Folder) -> int:
        """Write data for the table `name` to a new directory and return the row count."""
        observed_df, observation = _observe_row_count(df)
        partition_column = MONTH_COLUMN if MONTH_COLUMN in df.columns else None
        observed_df.write.options(**_PARQUET_OPTIONS).parquet(
            folder.path, partitionBy=partition_column
        )
        return observation.get["rows"]

    def _write_version(self, name: str, df: DataFrame) -> tuple[Folder, int]:
        """Write `df` to a new version directory, which is deleted if the write fails."""
        folder = self._new_folder(name)
        try:
            return folder, self.write_files(name, df, folder)
        except Exception:
            folder.remove()
            raise

    def _by_name(self, name: str, df: DataFrame) -> DataFrame:
        """Align `df` to the table schema by column name, filling missing columns with null."""
        schema = self.read(name).schema
        input_columns = df.columns
        unknown_columns = [
            column for column in input_columns if column not in schema.names
        ]
        if unknown_columns:
            raise ValueError(f"{name} has no columns {', '.join(unknown_columns)}")
        missing_fields = [field for field in schema if field.name not in input_columns]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        return (df.withColumns(null_columns) if null_columns else df).to(schema)

    def _new_folder(self, name: str) -> Folder:
        return self.folder.child(f"{_validate_identifier(name)}/{uuid4().hex}")

    def _months(self, name: str) -> set[str]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.database}.{name}").collect()
        return {spec.partition("=")[2] for (spec,) in partitions}

    def _add_table(self, name: str, schema: StructType, folder: Folder) -> None:
        self._register(name, schema, folder)
        self._own_versions[name].append(folder)
        if self._noting:
            metadata = dict(
                schema=schema.jsonValue(), folder=self._relative(folder), months={}
            )
            self._notes.write_text(f"{name}.json", json.dumps(metadata))

    def _add_months(self, name: str, locations: Mapping[str, Folder | None]) -> None:
        """Add month partitions at the given locations; None uses the table's default location."""
        if locations:
            self._register_months(name, locations)
            relative_paths = {
                month: folder and self._relative(folder)
                for month, folder in locations.items()
            }
            self._note(name, months=relative_paths)

    def _register(self, name: str, schema: StructType, folder: Folder) -> None:
        partitioning = (
            f"PARTITIONED BY ({MONTH_COLUMN})" if MONTH_COLUMN in schema.names else ""
        )
        table_ddl = f"{self.database}.{name} ({schema.toDDL()})"
        options = ", ".join(
            f"'{option}' '{value}'" for option, value in _PARQUET_OPTIONS.items()
        )
        data_source = f"parquet OPTIONS ({options})"
        self.spark.sql(
            f"CREATE TABLE {table_ddl} USING {data_source} {partitioning} {_location_clause(folder)}"
        )

    def _register_months(
        self, name: str, locations: Mapping[str, Folder | None]
    ) -> None:
        clauses = (
            f"{_partition_clause(month)} {_location_clause(folder)}"
            for month, folder in locations.items()
        )
        self._alter(name, f"ADD {' '.join(clauses)}")

    def _point(self, table_or_partition: str, folder: Folder) -> None:
        self._alter(table_or_partition, f"SET {_location_clause(folder)}")
        self._own_versions[table_or_partition].append(folder)

    def _alter(self, table_or_partition: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.database}.{table_or_partition} {clause}")

    def _relative(self, folder: Folder) -> str:
        return folder.path.removeprefix(f"{self.folder.path}/")

    def _note(
        self, name: str, months: Mapping[str, str | None] | None = None, **updates
    ) -> None:
        if self._noting and f"{name}.json" in self._notes.names():
            metadata = json.loads(self._notes.read_text(f"{name}.json")) | updates
            metadata["months"].update(months or {})
            self._notes.write_text(f"{name}.json", json.dumps(metadata))

    def _restore(self, name: str) -> None:
        metadata = json.loads(self._notes.read_text(f"{name}.json"))
        self._register(
            name,
            StructType.fromJson(metadata["schema"]),
            self.folder.child(metadata["folder"]),
        )
        if months := metadata["months"]:
            locations = {
                month: path and self.folder.child(path)
                for month, path in months.items()
            }
            self._register_months(name, locations)


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return `df` with an observation that holds its row count once it is written."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def _repartition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files, binary-encoding keys to reduce shuffle size."""
    key_columns = [
        name
        for name, data_type in df.dtypes
        if name.endswith("_key") and data_type == "string"
    ]
    return decode_key_columns(
        encode_key_columns(df, key_columns).hint("rebalance", MONTH_COLUMN), key_columns
    )


def _columns_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def _partition_clause(month: str) -> str:
    return f"PARTITION ({MONTH_COLUMN} = {_sql_literal(month)})"


def _location_clause(folder: Folder | None) -> str:
    return f"LOCATION {_sql_literal(folder.path)}" if folder else ""


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is no valid database or table name")
    return name

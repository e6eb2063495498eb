"""Helpers for building test inputs and comparing results against DuckDB."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.extracts import SCHEMAS
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

# Prevent AQE from coalescing a small shuffle into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema or extract name, padding short rows with nulls."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(struct, rows), struct)


def write_extracts(output_dir: Path, extracts: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all extracts as Parquet, using empty tables for any not provided."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, extracts.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def evaluate_column_function(
    spark: SparkSession, function, texts: Sequence[str | None]
) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = create_dataframe(spark, "position int, text string", enumerate(texts))
    result: Column = function(F.col("text"))
    return [value for _, value in sorted(df.select("position", result).collect())]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting a subset of columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last so rounding doesn't affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(collect_sorted_rows(result), expected)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def list_data_files(warehouse: Warehouse, table_name: str) -> set[str]:
    """Return the paths of the data files containing a table's rows."""
    return {
        path
        for (path,) in warehouse.read(table_name).select(F.input_file_name()).collect()
    }


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from its directory, simulating a new session without a metastore."""
    spark = warehouse.spark
    database = warehouse.database
    # Dropping a database deletes its directory, so point it at an unused location first.
    spark.sql(
        f"ALTER DATABASE {database} SET LOCATION '{warehouse.folder.path}-unused'"
    )
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return Warehouse(spark, database, warehouse.folder.path)


def write_with_external_keys(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Simulate an external loader by rewriting tables with different keys and no `is_primary`."""
    for table in tables:
        df = warehouse.read(table.name).drop("is_primary")
        reversed_keys = {
            name: F.reverse(name) for name in df.columns if name.endswith("_key")
        }
        warehouse.replace(table.name, df.withColumns(reversed_keys))


def with_failing_writes(
    warehouse: Warehouse, table_name: str, after_writes: int = 0
) -> Warehouse:
    """Return a handle to the warehouse whose writes to `table_name` fail, leaving orphan files."""
    write_counter = count()

    class FailingWarehouse(Warehouse):
        def append(self, name, df, months=None):
            self.stop_if_due(name, df)
            return super().append(name, df, months)

        def replace(self, name, df, months=None):
            self.stop_if_due(name, df)
            return super().replace(name, df, months)

        def stop_if_due(self, name, df):
            if name == table_name and next(write_counter) >= after_writes:
                self.write_files(
                    name, df.limit(1), self.folder.child(f"{name}/broken-off")
                )
                raise InterruptedError(name)

    return FailingWarehouse(warehouse.spark, warehouse.database, warehouse.folder.path)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted

"""Flatten nested records and union DataFrames."""

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten(df: DataFrame, *struct_columns: str) -> DataFrame:
    """Replace struct columns with their leaf fields, named by their path within the struct.

    `address.city` becomes `city` and `address.geolocation.lat` becomes `geolocation_lat`.
    A null struct produces null fields.
    """
    column_paths = {name: (name,) for name in df.columns if name not in struct_columns}
    for struct_column in struct_columns:
        for path in _leaf_paths(df.schema[struct_column].dataType):
            name = "_".join(path)
            if name in column_paths:
                raise ValueError(
                    f"Flattening {struct_column} would give two columns named {name}"
                )
            column_paths[name] = (struct_column, *path)
    return df.selectExpr(
        *(
            f"{'.'.join(map(_quote_identifier, path))} AS {_quote_identifier(name)}"
            for name, path in column_paths.items()
        )
    )


def explode_records(df: DataFrame, column: str) -> DataFrame:
    """Explode an array of structs into one row per element, with its fields as top-level columns.

    A row with an empty or null array is kept, with null fields.
    """
    return df.select("*", F.inline_outer(column)).drop(column)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append one all-null row to `df`."""
    return union_by_name([df, df.sparkSession.range(1, numPartitions=1).select()])


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in _leaf_paths(field.dataType))
        else:
            yield (field.name,)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

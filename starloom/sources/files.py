"""Read CSV and newline-delimited JSON extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from starloom.functions.numbers import nan_to_null
from starloom.session import run_concurrently

ROW_LABEL = "row_label"
SOURCE_FILE = "source_file"

# Spark reads a quoted empty field as null unless `nullValue` is set to something else.
# This sentinel is a Unicode noncharacter, so it won't collide with real data.
_NULL_TOKEN = "￾"
_CSV_OPTIONS = {"escape": '"', "nullValue": _NULL_TOKEN, "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    missing: Sequence[str] = (),
    multiline: bool = True,
    file_column: str | None = None,
) -> DataFrame:
    """Read an RFC 4180 CSV file or directory with a header and a leading row label column.

    Fields in `schema` are matched by header name, ignoring case and order; extra columns are
    dropped. Missing columns, values that can't be cast and headers that differ between files all
    raise errors. Strings are preserved: only unquoted empty fields, NaN and the tokens in
    `missing` become null.

    Line endings may be LF or CRLF and count as part of the header. Values may contain line breaks,
    which forces Spark to read each file in one task; if none do, set `multiline=False` to make the
    files splittable. `file_column` names an extra column for each row's source file path.
    """
    header, options = run_concurrently(
        spark,
        lambda: _read_header(spark, path),
        lambda: _build_csv_options(spark, path, multiline),
    )
    column_names = [ROW_LABEL, *(name.lower() for name in header[1:])]
    missing_columns = [
        field.name for field in schema if field.name.lower() not in column_names
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")

    reader = spark.read.options(**options)
    raw_df = reader.csv(path, _string_schema(header), header=True, enforceSchema=False)
    df = raw_df.select("*", "_metadata.file_path").toDF(
        *_positional_names(column_names), "path"
    )
    columns = [
        _cast_field(df[column_names.index(field.name.lower())], field, missing)
        for field in schema
    ]
    return df.select(*columns, *([df.path.alias(file_column)] if file_column else []))


def infer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header and row labels, inferring its schema in an extra pass."""
    reader = spark.read.options(**_build_csv_options(spark, path, multiline=True))
    df = reader.csv(path, header=True, inferSchema=True)
    return df.toDF(ROW_LABEL, *df.columns[1:])


def read_ndjson(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read one JSON record per line; a line that doesn't match `schema` fails the job.

    If no schema is given, the nested schema is inferred in an extra pass.
    """
    return spark.read.json(path, schema, mode="FAILFAST")


def merge_schemas(declared: DataType, inferred: DataType) -> DataType:
    """Recursively extend the declared type with fields found only in the inferred type."""
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(merge_schemas(declared.elementType, inferred.elementType))
    if not (isinstance(declared, StructType) and isinstance(inferred, StructType)):
        return declared
    inferred_fields = {field.name.lower(): field for field in inferred}
    merged_fields = [
        StructField(
            field.name,
            merge_schemas(
                field.dataType, inferred_fields.pop(field.name.lower(), field).dataType
            ),
        )
        for field in declared
    ]
    return StructType([*merged_fields, *inferred_fields.values()])


def _build_csv_options(spark: SparkSession, path: str, multiline: bool) -> dict:
    """Build reader options, detecting `lineSep` so Spark won't convert quoted line breaks to LF."""
    if not multiline:
        return _CSV_OPTIONS
    (first_line,) = spark.read.text(path, lineSep="\n").first() or ("",)
    line_separator = "\r\n" if first_line.endswith("\r") else "\n"
    return {**_CSV_OPTIONS, "multiLine": True, "lineSep": line_separator}


def _read_header(spark: SparkSession, path: str) -> list[str]:
    first_record = (
        spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).first() or ()
    )
    return [_NULL_TOKEN if name is None else name for name in first_record]


def _positional_names(names: Sequence[str]) -> list[str]:
    return [f"_{position}" for position in range(len(names))]


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cast_field(text: Column, field: StructField, missing: Sequence[str]) -> Column:
    if missing:
        text = F.when(~text.isin(*missing), text)
    if field.dataType == StringType():
        return text.alias(field.name)
    # Exporters write integers as floats (e.g. 34.0) when the column contains nulls.
    value = F.coalesce(
        text.try_cast(field.dataType),
        F.regexp_replace(text, r"\.0*\z", "").try_cast(field.dataType),
        F.when(
            text != "",
            F.raise_error(F.concat(F.lit(f"Unreadable {field.name}: "), text)),
        ),
    )
    return (nan_to_null(value) if field.dataType == DoubleType() else value).alias(
        field.name
    )

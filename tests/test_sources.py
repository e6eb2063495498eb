import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starloom.operators.merge import insert_missing, upsert
from starloom.session import run_concurrently
from starloom.sources.extracts import SCHEMAS
from starloom.sources.files import infer_csv, read_csv, read_ndjson
from starloom.sources.lines import read_lines
from starloom.sources.scratch import materialize, scratch_path, scratch_scope
from starloom.sources.tables import Table
from starloom.sources.warehouse import TableExistsError, Warehouse
from tests.support import (
    NO_COALESCE_CONF,
    list_data_files,
    create_dataframe,
    reopen_warehouse,
    collect_sorted_rows,
    settings,
)

PRODUCTS_SCHEMA = SCHEMAS["retail_products"]
PRODUCTS_HEADER = ",ProductID,ProductName,Category,Price\n"
SAMPLE_TABLE = Table("things", dict(key="string", value="bigint"), grain=("key",))
MONTHLY_SCHEMA = "key string, value bigint, fact_month string"


def written(path: Path, text: str) -> str:
    path.write_text(text)
    return str(path)


def test_csv_resolves_columns_by_name_and_preserves_strings(spark, tmp_path):
    path = written(
        tmp_path / "products.csv",
        ",Price,Extra,category,ProductName,ProductID\n"
        '0,NaN,x,""," a,""b""\nc\\",007\n5,2,y,,NA,8\n',
    )
    assert collect_sorted_rows(read_csv(spark, path, PRODUCTS_SCHEMA)) == [
        (0, "007", ' a,"b"\nc\\', "", None),
        (5, "8", "NA", None, 2.0),
    ]
    assert collect_sorted_rows(
        read_csv(spark, path, PRODUCTS_SCHEMA, missing=["NA"]), "productname"
    )[0] == (None,)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("multiline", [False, True])
def test_csv_values_round_trip_with_lf_and_crlf(spark, tmp_path, line_end, multiline):
    rng = random.Random(4)
    alphabet = 'a ,"\\é' + "\n\r" * multiline

    def generate_text() -> str | None:
        return rng.choice([None, "".join(rng.choices(alphabet, k=rng.randrange(12)))])

    rows = [
        (row_label, generate_text(), generate_text(), generate_text(), 1.5)
        for row_label in range(300)
    ]
    for filename, file_rows in (("a.csv", rows[:250]), ("b.csv", rows[250:])):
        quoted_rows = (
            [
                "" if value is None else '"' + str(value).replace('"', '""') + '"'
                for value in row
            ]
            for row in file_rows
        )
        lines = [PRODUCTS_HEADER.strip(), *map(",".join, quoted_rows), ""]
        (tmp_path / filename).write_bytes(line_end.join(lines).encode())
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.files.maxPartitionBytes": "500"}
    ):
        assert (
            collect_sorted_rows(
                read_csv(spark, str(tmp_path), PRODUCTS_SCHEMA, multiline=multiline)
            )
            == rows
        )


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_quote_in_unquoted_field_is_literal(spark, tmp_path, multiline):
    lines = [
        ",Price,ProductID,Category,ProductName",
        '0,1,P1,TV 32",x',
        "1,2,P2,t,",
        '2,3,P3,,"y"',
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), PRODUCTS_SCHEMA, multiline=multiline)
    ) == [
        (0, "P1", "x", 'TV 32"', 1.0),
        (1, "P2", None, "t", 2.0),
        (2, "P3", "y", None, 3.0),
    ]


def test_csv_types_can_be_inferred(spark, tmp_path):
    df = infer_csv(spark, written(tmp_path / "a.csv", ",Name,Price\n0,Lamp,1.5\n1,,\n"))
    assert df.dtypes == [("row_label", "int"), ("Name", "string"), ("Price", "double")]


# The malformed files in the following tests are synthetic.
@pytest.mark.parametrize(
    "texts, message",
    [
        ([",ProductID,Price\n0,a,1\n"], "lacks the columns productname, category"),
        ([PRODUCTS_HEADER + "0,a,b,c,cheap\n"], "Unreadable price: cheap"),
        ([PRODUCTS_HEADER + "0,a,b\n"], "MALFORMED_RECORD"),
        (
            [
                PRODUCTS_HEADER + "0,a,b,c,1\n",
                ",ProductName,ProductID,Category,Price\n1,b,a,c,1\n",
            ],
            "header",
        ),
    ],
)
@pytest.mark.parametrize("multiline", [False, True])
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, texts, message, multiline):
    field_value = "two\nlines" if multiline else "one line"
    for i, text in enumerate(texts):
        written(tmp_path / f"{i}.csv", f'{text}9,"{field_value}",b,c,1\n')
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), PRODUCTS_SCHEMA, multiline=multiline).collect()


def test_ndjson_schema_is_inferred_or_enforced(spark, tmp_path):
    path = written(tmp_path / "a.json", '{"id":"x","rating":{"rate":1.5}}\n')
    assert read_ndjson(spark, path).dtypes == [
        ("id", "string"),
        ("rating", "struct<rate:double>"),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_ndjson(spark, path, SCHEMAS["shop_products"]).collect()


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(200)]
    written(tmp_path / "a.txt", "\n".join(lines) + "\n")
    written(tmp_path / "b.txt", "last")
    expected = [
        (line_number, f"file:{tmp_path}/a.txt", line)
        for line_number, line in enumerate(lines, 1)
    ]
    expected.insert(1, (1, f"file:{tmp_path}/b.txt", "last"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == expected


def test_create_fails_if_table_exists(spark, warehouse):
    assert warehouse.create("numbers", spark.range(3)) == 3
    with pytest.raises(TableExistsError):
        warehouse.create("numbers", spark.range(1))


def test_append_resolves_columns_by_name_and_fills_missing_with_null(spark, warehouse):
    warehouse.define(SAMPLE_TABLE)
    warehouse.append(
        "things", create_dataframe(spark, "value int, key string", [(1, "a")])
    )
    warehouse.define(SAMPLE_TABLE)
    warehouse.add_columns("things", {"note": "string"})
    warehouse.append(
        "things", create_dataframe(spark, "note string, key string", [("new", "b")])
    )
    stored_df = spark.sql(f"SELECT * FROM {warehouse.database}.things")
    assert collect_sorted_rows(stored_df) == [("a", 1, None), ("b", None, "new")]
    with pytest.raises(ValueError, match="no columns id"):
        warehouse.append("things", spark.range(1))


def test_failed_overwrite_leaves_table_unchanged(spark, warehouse):
    warehouse.create("numbers", spark.range(100, numPartitions=4))
    failing_col = (
        F.when(F.col("id") == 99, F.raise_error("stop")).otherwise(0).alias("id")
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.replace("numbers", warehouse.read("numbers").select(failing_col))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(i,) for i in range(100)]
    assert warehouse.folder.child("numbers").size() == 1


def test_insert_missing_does_not_update_existing_rows(spark, warehouse):
    schema = "key string, value bigint"
    warehouse.define(SAMPLE_TABLE)
    assert (
        insert_missing(
            warehouse, SAMPLE_TABLE, create_dataframe(spark, schema, [("a", 1)])
        )
        == 1
    )
    assert (
        insert_missing(
            warehouse,
            SAMPLE_TABLE,
            create_dataframe(spark, schema, [("a", 9), ("b", 2)]),
        )
        == 1
    )
    assert collect_sorted_rows(warehouse.read("things")) == [("a", 1), ("b", 2)]


def test_upsert_rewrites_only_partitions_with_replaced_rows_and_survives_catalog_reset(
    spark, warehouse
):
    table = SAMPLE_TABLE.by_month()
    warehouse.define(table)
    first_batch = [("a", 1, "2024-01"), ("b", 1, "2024-02"), ("c", 1, "2024-03")]
    upsert(warehouse, table, create_dataframe(spark, MONTHLY_SCHEMA, first_batch))
    initial_files = list_data_files(warehouse, "things")
    second_batch = [("a", 2, "2024-02"), ("d", 2, "2024-04")]
    upsert(warehouse, table, create_dataframe(spark, MONTHLY_SCHEMA, second_batch))

    warehouse = reopen_warehouse(warehouse)
    assert collect_sorted_rows(warehouse.read("things")) == sorted(
        first_batch[1:] + second_batch
    )
    assert [
        "2024-01" in path
        for path in initial_files - list_data_files(warehouse, "things")
    ] == [True]
    upsert(
        warehouse, table, create_dataframe(spark, MONTHLY_SCHEMA, [("e", 3, "2024-01")])
    )
    assert collect_sorted_rows(warehouse.read("things"), "key") == [
        (key,) for key in "abcde"
    ]


def test_remove_superseded_deletes_only_versions_from_current_run(spark, warehouse):
    warehouse.create("numbers", spark.range(1))
    versions = [list_data_files(warehouse, "numbers")]
    warehouse = reopen_warehouse(warehouse)
    for row_count in (2, 3):
        warehouse.replace("numbers", spark.range(row_count))
        versions.append(list_data_files(warehouse, "numbers"))
    warehouse.remove_superseded()
    assert [Path(urlparse(min(files)).path).exists() for files in versions] == [
        True,
        False,
        True,
    ]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    paths = [Path(urlparse(df.inputFiles()[0]).path) for df in (unscoped_df, scoped_df)]
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )
    assert [path.exists() for path in paths] == [True, False]


def test_scratch_warehouse_is_dropped_on_scope_exit(spark):
    with scratch_scope():
        warehouse = Warehouse.scratch(spark)
        warehouse.create("numbers", spark.range(3))
    assert not Path(urlparse(warehouse.folder.path).path).exists()
    assert not spark.catalog.databaseExists(warehouse.database)


def test_warehouse_reopens_from_one_metadata_file_per_table(spark, warehouse):
    for row_count in (1, 2, 3):
        warehouse.replace("numbers", spark.range(row_count))
    warehouse.add_columns("numbers", {"note": "string"})
    assert warehouse.folder.names() == ["_tables", "numbers"]
    assert warehouse.folder.child("_tables").names() == ["numbers.json"]
    assert collect_sorted_rows(reopen_warehouse(warehouse).read("numbers")) == [
        (0, None),
        (1, None),
        (2, None),
    ]


def test_failure_cancels_concurrent_jobs(spark):
    long_running_df = spark.range(10**15, numPartitions=1).filter(
        "hash(id) = 0 AND id % 7 = 9"
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, long_running_df.count, lambda: 1 / 0)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")

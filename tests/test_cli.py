import os
import subprocess
import sys
from pathlib import Path

import starloom
from starloom.cli import main
from starloom.plans import junction, snowflake, star
from starloom.sources.warehouse import Warehouse
from tests.samples import TRANSACTION_HEADER, write_retail_files, write_shop_files
from tests.support import collect_sorted_rows

# Synthetic incremental batch: one correction, one new sale and one malformed row.
LATER_DELIVERY_CSV = (
    f"{TRANSACTION_HEADER}\n0,X1,C1,P1,2024-01-06 10:00:00,7\n1,X5,C1,P1,,1\n2,X6\n"
)


def options(**values) -> list[str]:
    return [f"--{name.replace('_', '-')}={value}" for name, value in values.items()]


def retail_options(data_dir: Path) -> list[str]:
    files = write_retail_files(data_dir)
    return options(
        customers=files.customers,
        products=files.products,
        transactions=files.transactions,
    )


def delivery_options(path: Path, text: str) -> list[str]:
    path.write_text(text)
    return options(files=path)


def target_options(warehouse: Warehouse) -> list[str]:
    return options(database=warehouse.database, location=warehouse.folder.path)


def test_restates_star_schema_migrated_by_another_process(spark, tmp_path):
    target_args = options(database="handed_over", location=tmp_path / "warehouse")
    subprocess.run(
        [
            sys.executable,
            "-m",
            "starloom",
            f"--conf=spark.checkpoint.dir={tmp_path}/scratch",
        ]
        + ["migrate-star", "--by-month", *target_args, *retail_options(tmp_path)],
        env=os.environ | {"PYTHONPATH": str(Path(starloom.__file__).parents[1])},
        cwd=tmp_path,
        check=True,
        timeout=300,
    )
    main(
        [
            "restate-transactions",
            *target_args,
            *delivery_options(tmp_path / "later.csv", LATER_DELIVERY_CSV),
        ]
    )
    main(["verify", "star", *target_args])
    sales = star.read_sales(
        Warehouse(spark, "handed_over", str(tmp_path / "warehouse"))
    )
    assert dict(collect_sorted_rows(sales, "transaction_id", "quantity")) == dict(
        X1=7, X2=4, X3=1, X4=3, X5=1
    )


def test_appends_incremental_files_to_snowflake_schema(warehouse, tmp_path):
    target_args = target_options(warehouse)
    main(
        ["migrate-snowflake", "--single-line", *target_args, *retail_options(tmp_path)]
    )
    main(
        [
            "append-transactions",
            *target_args,
            *delivery_options(tmp_path / "later.csv", LATER_DELIVERY_CSV),
        ]
    )
    sales = snowflake.read_sales(warehouse)
    assert dict(collect_sorted_rows(sales, "transaction_id", "quantity")) == dict(
        X1=2, X2=4, X3=1, X4=3, X5=1
    )
    assert collect_sorted_rows(
        warehouse.read("csv_quarantine"), "line_number", "reason"
    ) == [(4, "shape")]


def test_appends_full_batch_to_star_schema_and_erases_inactive_customers(
    warehouse, tmp_path, capsys
):
    target_args = target_options(warehouse)
    main(["append-delivery", "star", *target_args, *retail_options(tmp_path)])
    main(["erase-inactive", "--days=30", *target_args])
    assert dict(
        collect_sorted_rows(star.read_sales(warehouse), "transaction_id", "first_name")
    ) == dict(X1="***Masked***", X2="***Masked***", X3="Cy", X4=None)
    assert f"{warehouse.folder.path}/dim_customer/" in capsys.readouterr().out


def test_migrates_shop_and_ingests_each_new_file_once(warehouse, tmp_path):
    target_args = target_options(warehouse)
    files = write_shop_files(tmp_path)
    feed_args = options(products=files.products, carts=files.carts, users=files.users)
    main(["migrate-junction", "--keep-unmasked", *target_args, *feed_args])
    object_keys = ["monday/b.json", "monday/a.json", "tuesday/b.json"]
    for path in (tmp_path / key for key in object_keys):
        path.parent.mkdir(exist_ok=True)
        path.write_text("{}\n{")
        main(["land-json", "--feed=carts", *target_args, *options(files=path.parent)])
    expected = [
        (1, "carts", f"file:{tmp_path}/{key}", "{}") for key in sorted(object_keys)
    ]
    assert collect_sorted_rows(warehouse.read("sales_data_raw")) == expected
    assert junction.read_sale_lines(warehouse).count() == 4


def test_writes_query_result_to_parquet(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "customer_value",
            *options(data_dir=small_dir, output=tmp_path / "value"),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "value")).isEmpty()

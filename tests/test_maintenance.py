"""Test that maintenance jobs are idempotent, safe to retry and leave unrelated data unchanged."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starloom.maintenance import customers, queries
from starloom.plans import snowflake, star
from starloom.plans.loading import Load
from starloom.plans.shop import Sides
from starloom.sources.extracts import read_extract
from starloom.sources.warehouse import Warehouse
from tests.samples import write_retail_files
from tests.support import (
    list_data_files,
    collect_sorted_rows,
    with_failing_writes,
)


def test_customer_merge_is_atomic_and_idempotent(spark, warehouse, awkward_dir):
    load = Load.begin(warehouse, targets=[star.DIM_CUSTOMER])
    original_rows = collect_sorted_rows(
        star.load_dim_customer(
            load, read_extract(spark, awkward_dir, "retail_customers")
        )
    )
    updates = read_extract(spark, awkward_dir, "retail_customer_updates")
    with pytest.raises(InterruptedError):
        customers.merge_changes(with_failing_writes(warehouse, "dim_customer"), updates)
    assert collect_sorted_rows(warehouse.read("dim_customer")) == original_rows

    customers.merge_changes(warehouse, updates)
    files_after_merge = list_data_files(warehouse, "dim_customer")
    customers.merge_changes(warehouse, updates)
    assert list_data_files(warehouse, "dim_customer") == files_after_merge
    dim_customer = warehouse.read("dim_customer")
    primary_ids = collect_sorted_rows(dim_customer.filter("is_primary"), "customer_id")
    assert primary_ids == collect_sorted_rows(
        dim_customer.select("customer_id").distinct()
    )


@pytest.mark.parametrize("model", [star, snowflake])
def test_merging_out_of_order_batches_matches_single_batch(
    spark, warehouse, awkward_dir, model
):
    updates = read_extract(spark, awkward_dir, "retail_customer_updates")
    merge = customers.merge_changes if model is star else customers.merge_geography
    snapshots = []
    for target, num_batches in ((warehouse, 1), (Warehouse.scratch(spark), 3)):
        load = Load.begin(target, targets=model.DIMENSIONS)
        load_customers = (
            star.load_dim_customer if model is star else snowflake.load_customers
        )
        load_customers(load, read_extract(spark, awkward_dir, "retail_customers"))
        for batch in range(num_batches):
            merge(
                target,
                updates.filter(f"pmod(hash(update_id), {num_batches}) = {batch}"),
            )
        snapshots.append(
            collect_sorted_rows(target.read("dim_customer").drop("is_primary"))
        )
    assert snapshots[0] == snapshots[1]

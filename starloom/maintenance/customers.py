"""Apply customer changes: SCD Type 1 upserts, city reassignment and SCD Type 2 history.

Each change has an `update_id`, an effective timestamp `changed_at`, and the full updated row.
Changes may be duplicated or arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import get_latest_changes
from starloom.operators.joins import semi_join, anti_join, lookup, update_from
from starloom.operators.merge import Precedence, insert_missing, upsert
from starloom.operators.ordered import (
    assign_range_blocks,
    max_before,
    min_after,
    sum_before,
    with_block_running_aggregates,
)
from starloom.operators.reshape import union_by_name
from starloom.plans import retail, snowflake, star
from starloom.plans.retail import CUSTOMER_GRAIN, IS_PRIMARY
from starloom.sources.scratch import materialize
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

ATTRIBUTES = ("email", "phone_number", "address", "city", "country", "age", "gender")
_STATE_COLUMNS = ("first_name", "last_name", *ATTRIBUTES)

CUSTOMER_HISTORY = Table(
    "dim_customer_history",
    dict(
        customer_key="string",
        customer_id="string",
        version="bigint",
        **{name: star.DIM_CUSTOMER.columns[name] for name in _STATE_COLUMNS},
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        is_current="boolean",
    ),
    # Key on valid_from so surrogate keys stay stable when a late change renumbers the versions.
    grain=("customer_id", "valid_from"),
)

# Track the latest change per member and the latest city change per id across all merged batches,
# so a stale late-arriving change is ignored just as it would be within a single batch.
_LATEST = Precedence(("changed_at", "update_id"), lowest_wins=False)
_CHANGE_COLUMNS = dict(
    change_key="string",
    changed_at="timestamp_ntz",
    update_id="bigint",
    **{
        name: star.DIM_CUSTOMER.columns[name]
        for name in ("customer_id", *_STATE_COLUMNS)
    },
)
LATEST_CHANGES = Table("customer_latest_changes", _CHANGE_COLUMNS, grain=CUSTOMER_GRAIN)
LATEST_MOVES = Table("customer_latest_moves", _CHANGE_COLUMNS, grain=("customer_id",))


def merge_changes(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert the latest changes into the star schema's customer dimension (SCD Type 1).

    A new id or name inserts a member. Keys are preserved and no rows are deleted. The dimension is
    not written if no member has changed.
    """
    table = star.DIM_CUSTOMER
    existing = warehouse.read(table.name)
    changes = _in_force(warehouse, LATEST_CHANGES, updates)
    members = retail.get_changed_members(changes, existing, table)
    upsert(
        warehouse,
        table,
        anti_join(members, existing, [table.key, *ATTRIBUTES], match_nulls=True),
    )


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the post-merge customer dimension with each member's `action` and `key_kept` flag."""
    attributes = F.struct(*ATTRIBUTES)
    old_columns = [
        F.col("customer_key").alias("old_key"),
        attributes.alias("old_attributes"),
    ]
    action = (
        F.when(F.isnull("old_key"), "inserted")
        .when(F.col("old_attributes") == attributes, "unchanged")
        .otherwise("updated")
    )
    return (
        lookup(after, before, CUSTOMER_GRAIN, old_columns, match_nulls=True)
        .withColumns({"action": action, "key_kept": F.expr("old_key <=> customer_key")})
        .drop("old_key", "old_attributes", IS_PRIMARY)
    )


def merge_geography(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Insert new countries and cities into the snowflake schema, then update customers' cities.

    No customers are inserted, and surrogate keys are preserved. Returns the inserted cities.
    """
    cities = snowflake.DIM_CITY
    customers = snowflake.DIM_CUSTOMER
    insert_missing(warehouse, snowflake.DIM_COUNTRY, snowflake.dim_country(updates))
    incoming_cities = snowflake.dim_city(updates)
    new_cities = materialize(
        anti_join(incoming_cities, warehouse.read(cities.name), [cities.key])
    )
    warehouse.append(cities.name, new_cities)

    city_changes = _in_force(
        warehouse, LATEST_MOVES, updates.filter("city IS NOT NULL")
    )
    city_changes = city_changes.withColumn(cities.key, cities.derive_key())
    updated = update_from(
        warehouse.read(customers.name), city_changes, ["customer_id"], [cities.key]
    )
    warehouse.replace(customers.name, updated)
    return new_cities


def history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build keyed SCD Type 2 versions for each customer id, without gaps or overlaps.

    An id's first row in the extract is its initial state. Of changes with the same timestamp only
    the last applies, and a no-op change does not create a version.
    """
    initial = retail.deduplicate_by_arrival(
        retail.normalize_customers(customers), "customer_id"
    )
    changes = get_latest_changes(
        retail.normalize_customers(updates), ["customer_id", "changed_at"]
    )
    states = union_by_name([initial, changes]).filter("customer_id IS NOT NULL")
    states = states.select(
        "customer_id",
        F.col("changed_at").alias("valid_from"),
        F.struct(*_STATE_COLUMNS).alias("state"),
    )

    window_keys = (["customer_id"], ["valid_from"])
    previous = max_before(F.struct("valid_from", "state"))
    states = with_block_running_aggregates(
        assign_range_blocks(states, *window_keys), *window_keys, previous=previous
    )
    version_starts = materialize(
        states.filter("NOT previous.state <=> state").drop("previous")
    )
    versions = with_block_running_aggregates(
        version_starts,
        *window_keys,
        earlier=sum_before(F.lit(1)),
        valid_to=min_after(F.col("valid_from")),
    )
    return CUSTOMER_HISTORY.keyed(
        versions.selectExpr(
            "*", "state.*", "earlier + 1 AS version", "valid_to IS NULL AS is_current"
        )
    )


def store_history(
    warehouse: Warehouse, customers: DataFrame, updates: DataFrame
) -> None:
    """Rebuild `CUSTOMER_HISTORY` from the customer extract and the full change log."""
    warehouse.define(CUSTOMER_HISTORY)
    warehouse.replace(CUSTOMER_HISTORY.name, history(customers, updates))


def _in_force(warehouse: Warehouse, table: Table, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into a table of latest changes and return its rows for the affected keys."""
    warehouse.define(table)
    latest = materialize(
        table.keyed(
            get_latest_changes(retail.normalize_customers(updates), table.grain)
        )
    )
    upsert(warehouse, table, latest, _LATEST)
    return semi_join(warehouse.read(table.name), latest, [table.key])

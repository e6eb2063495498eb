"""Mask the PII of inactive customers while preserving the referential integrity of their sales."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.maintenance.customers import (
    CUSTOMER_HISTORY,
    LATEST_CHANGES,
    LATEST_MOVES,
)
from starloom.operators.clean import MASK
from starloom.operators.joins import semi_join, anti_join, lookup
from starloom.operators.reshape import union_by_name
from starloom.operators.sieve import bloom_lookup
from starloom.plans import deliveries
from starloom.plans.retail import IS_PRIMARY, RAW_CUSTOMERS, normalize_customers
from starloom.plans.star import DIM_CUSTOMER, FACT
from starloom.sources.scratch import materialize, materialize_counted
from starloom.sources.warehouse import Warehouse

PII_COLUMNS = ("first_name", "last_name", "email", "phone_number", "address")

_PII_TABLES = (
    RAW_CUSTOMERS,
    deliveries.STAGING["customers"],
    *(
        table.name
        for table in (DIM_CUSTOMER, CUSTOMER_HISTORY, LATEST_CHANGES, LATEST_MOVES)
    ),
)


class ErasureResult(NamedTuple):
    """The active customer ids, and the folders from earlier runs that may still hold erased PII."""

    active_ids: DataFrame
    earlier_copies: list[str]


def erase_inactive(warehouse: Warehouse, inactive_days: int = 365) -> ErasureResult:
    """Mask the `PII_COLUMNS` of inactive customers in every table that contains them.

    An id is active if it has a fact that is undated or less than `inactive_days` older than the
    latest fact. Null ids are never active. Rows, keys and facts are preserved, and tables with
    nothing left to mask are not rewritten. Superseded versions written by this `Warehouse` instance
    are deleted. The rest are returned, and the caller must delete them to complete the erasure.
    """
    facts = warehouse.read(FACT.name)
    members = warehouse.read(DIM_CUSTOMER.name)
    (cutoff,) = facts.agg(F.date_sub(F.max("transaction_date"), inactive_days)).first()
    recent = facts.filter(
        F.isnull("transaction_date") | (F.col("transaction_date") > F.lit(cutoff))
    )
    active_members = semi_join(
        members, recent.select("customer_key").distinct(), ["customer_key"]
    )
    active_ids = materialize(active_members.select("customer_id").dropna().distinct())

    tables = [name for name in _PII_TABLES if warehouse.exists(name)]
    for name in tables:
        existing = warehouse.read(name)
        normalized = normalize_customers(existing)
        unmasked_ids = normalized.filter(_has_unmasked_pii()).select("customer_id")
        ids_to_mask, count = materialize_counted(
            anti_join(unmasked_ids, active_ids, ["customer_id"]).distinct()
        )
        if count:
            warehouse.replace(
                name, _mask_rows_by_id(normalized, ids_to_mask).toDF(*existing.columns)
            )
    warehouse.remove_superseded()
    return ErasureResult(
        active_ids, [folder for name in tables for folder in warehouse.superseded(name)]
    )


def audit_erasure(warehouse: Warehouse, active_ids: DataFrame) -> DataFrame:
    """Return each member with its `erased` flag, fact count and its id's unmasked raw row count."""
    fact_counts = (
        warehouse.read(FACT.name)
        .groupBy("customer_key")
        .agg(F.count("*").alias("facts"))
    )
    unmasked = normalize_customers(warehouse.read(RAW_CUSTOMERS)).filter(
        _has_unmasked_pii()
    )
    active = active_ids.selectExpr("customer_id", "customer_id IS NULL AS erased")
    status_by_id = union_by_name(
        [active, unmasked.selectExpr("customer_id", "true AS clear")]
    ).groupBy("customer_id")
    status_by_id = status_by_id.agg(
        F.min("erased").alias("erased"), F.count("clear").alias("clear_raw_rows")
    )
    members = warehouse.read(DIM_CUSTOMER.name).drop(IS_PRIMARY)
    audit = lookup(members, fact_counts, ["customer_key"])
    audit = lookup(audit, status_by_id, ["customer_id"], match_nulls=True)
    defaults = {"erased": True, "facts": 0, "clear_raw_rows": 0}
    return audit.fillna(defaults).select(*members.columns, *defaults)


def _mask_rows_by_id(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Mask rows matching the distinct `ids`. A Bloom filter avoids shuffling most other rows."""
    df = bloom_lookup(
        df, ids, ["customer_id"], [F.lit(True).alias("erased")], match_nulls=True
    )
    masks = {
        name: F.when(F.col("erased"), MASK).otherwise(F.col(name))
        for name in PII_COLUMNS
    }
    return df.withColumns(masks).drop("erased")


def _has_unmasked_pii() -> Column:
    return F.greatest(*(~F.col(name).eqNullSafe(MASK) for name in PII_COLUMNS))

"""Recover sales with nonstandard timestamps using formats supplied by the data provider.

The first format that matches the entire string and yields a valid timestamp is used. Both jobs
report every value examined: source, line_id, raw_text, time_format, sale_time and recovered.
Both are safe to rerun, including after an interruption.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.json_values import RECORD, line_kind, string_at
from starloom.functions.times import (
    month_and_year,
    try_parse_time_strict,
    try_parse_time,
)
from starloom.ingest import csv_drops
from starloom.ingest.csv_drops import LINE, QUARANTINE, STAGING, VALUES
from starloom.ingest.json_feeds import CART_LINES, ORIGIN
from starloom.operators.dedup import keep_first
from starloom.operators.joins import semi_join, anti_join, lookup, update_from
from starloom.operators.merge import find_new_rows
from starloom.sources.scratch import materialize, materialize_counted
from starloom.sources.warehouse import Warehouse

COMMON_FORMATS = (
    "yyyy-MM-dd HH:mm",
    "MM/dd/yyyy HH:mm",
    "dd/MM/yyyy HH:mm",
    "dd.MM.yyyy",
)


def recover_transactions(
    warehouse: Warehouse, lines: DataFrame, formats: Sequence[str]
) -> DataFrame:
    """Reparse CSV lines quarantined for invalid timestamps and move valid ones to typed staging.

    `lines` supplies the file headers. Lines that also have an invalid quantity stay quarantined.
    """
    quarantined = warehouse.read(QUARANTINE)
    candidates = quarantined.filter("reason = 'timestamp'")
    headers = keep_first(lines, ["file_name"], ["line_id"]).select(*LINE, "line")
    retry_lines = headers.unionByName(candidates.select(*LINE, "line"))
    validated = materialize(
        csv_drops.check(
            retry_lines, lambda text: _parse_with_formats(text, formats).sale_time
        )
    )
    recovered, recovered_count = materialize_counted(validated.filter("reason IS NULL"))
    flagged = lookup(candidates, recovered, LINE, [F.lit(True).alias("recovered")])
    parsed = flagged.withColumn(
        "read", _parse_with_formats(F.col("bad_value"), formats)
    )
    report = materialize(
        _build_recovery_report(
            "retail", parsed.fillna({"recovered": False}), "bad_value"
        )
    )
    if recovered_count:
        staging_rows = recovered.select(*LINE, *VALUES)
        warehouse.append(
            STAGING, find_new_rows(warehouse, STAGING, staging_rows, LINE, "line_id")
        )
        warehouse.replace(QUARANTINE, anti_join(quarantined, recovered, LINE))
    return report


def recover_carts(
    warehouse: Warehouse, lines: DataFrame, formats: Sequence[str]
) -> DataFrame:
    """Backfill dates on stored cart lines for carts in `lines` with a non-ISO date string."""
    line = F.col("line")
    raw_date = F.when(
        line_kind(line) == RECORD, string_at(F.try_parse_json(line), "$.date")
    )
    carts = materialize(
        lines.filter("feed = 'carts'").select(*ORIGIN, raw_date.alias("written"))
    )
    candidates = carts.filter(
        F.isnotnull("written") & try_parse_time(F.col("written")).isNull()
    )
    parsed = materialize(
        candidates.withColumn("read", _parse_with_formats(F.col("written"), formats))
    )
    parsed = parsed.withColumn("recovered", F.isnotnull("read"))

    dates = parsed.filter("recovered").withColumn(
        "date", F.col("read.sale_time").cast("date")
    )
    cart_lines = warehouse.read(CART_LINES)
    if not semi_join(cart_lines.filter("date IS NULL"), dates, [*ORIGIN]).isEmpty():
        dates = dates.withColumns(month_and_year("date"))
        updated_lines = update_from(
            cart_lines, dates, [*ORIGIN], ["date", "month", "year"]
        )
        warehouse.replace(CART_LINES, updated_lines)
    return _build_recovery_report("shop", parsed, "written")


def _parse_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Return a (`time_format`, `sale_time`) struct for the first format that parses, or null."""
    timestamps = {fmt: try_parse_time_strict(text, fmt) for fmt in formats}
    attempts = (
        F.when(
            ts.isNotNull(),
            F.struct(F.lit(fmt).alias("time_format"), ts.alias("sale_time")),
        )
        for fmt, ts in timestamps.items()
    )
    return F.coalesce(*attempts)


def _build_recovery_report(source: str, parsed: DataFrame, text_col: str) -> DataFrame:
    raw_text = F.col(text_col).alias("raw_text")
    return parsed.select(
        F.lit(source).alias("source"), "line_id", raw_text, "read.*", "recovered"
    )

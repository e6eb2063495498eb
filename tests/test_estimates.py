from collections import defaultdict

from starloom.definitions import build_definition_sql
from starloom.reports import queries
from tests.support import collect_sorted_rows, run_sql

SALES_SUBQUERY = f"({build_definition_sql('snowflake_sales')})"


def test_approx_distinct_buyers_are_within_five_percent(spark, medium_dir):
    _, exact = run_sql(
        f"""SELECT
                ['country_month', 'country', 'month', 'all'][grouping(country, month_start) + 1],
                country, month_start, count(*), count(DISTINCT customer_id)
            FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM {SALES_SUBQUERY})
            WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
            GROUP BY CUBE (country, month_start)""",
        medium_dir,
    )
    exact = {row[:4]: row[4] for row in exact}
    estimates = collect_sorted_rows(queries.approx_distinct_buyers(spark, medium_dir))
    assert len(estimates) == len(exact)
    for *group, buyer_count in estimates:
        assert abs(buyer_count - exact[tuple(group)]) <= max(
            2, 0.05 * exact[tuple(group)]
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, medium_dir):
    _, rows = run_sql(
        f"SELECT category, year, sales FROM {SALES_SUBQUERY} WHERE sales NOTNULL",
        medium_dir,
    )
    groups = defaultdict(list)
    for category, year, amount in rows:
        groups[category, year].append(amount)
    estimates = collect_sorted_rows(queries.approx_sales_quantiles(spark, medium_dir))
    assert len(estimates) == len(groups)
    for category, year, count, *quantiles in estimates:
        amounts = groups[category, year]
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts) / count
                <= probability + 0.005
            )
            assert (
                sum(amount <= estimate for amount in amounts) / count
                >= probability - 0.005
            )

"""Streaming aggregations over clean transactions: daily totals, the month-to-date mart and budget breaches.

A row may correct any past month, so a watermark could never evict state. The totals are therefore kept in their
output tables instead of the state store: each micro-batch is aggregated, merged with the matching rows, and upserted
with its batch id, which makes replaying a batch idempotent.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthbook.functions.dates import format_month, to_utc_date
from hearthbook.functions.money import to_cents
from hearthbook.operators import budget, mart
from hearthbook.schemas import CLEAN_TRANSACTIONS, DATE, LONG, STRING, make_struct
from hearthbook.sources.table import MicroBatch, Table
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming.runner import start_stream
from hearthbook.workspace import materialized, run_concurrently

# A row is late when the delay between its date and its arrival exceeds the collectors' lookback window.
LATE_THRESHOLD_DAYS = 31

_DAILY_AGGREGATE_FIELDS = {
    "transaction_count": LONG,
    "daily_cents": LONG,
    "late_count": LONG,
}
DAILY_TOTALS = make_struct(
    account_number=STRING,
    category_id=LONG,
    date=DATE,
    **_DAILY_AGGREGATE_FIELDS,
    yearmonth=STRING
)
MONTH_PARTITION_COLUMNS = ("yearmonth",)


def daily_totals(warehouse: Warehouse) -> Table:
    return Table(
        warehouse.location("daily_totals"),
        DAILY_TOTALS,
        mart.MART_KEY,
        MONTH_PARTITION_COLUMNS,
    )


def late_expenses(warehouse: Warehouse) -> Table:
    return Table(warehouse.location("late_expenses"), CLEAN_TRANSACTIONS)


def theme_months(warehouse: Warehouse) -> Table:
    return Table(
        warehouse.location("theme_months"),
        budget.THEME_MONTHS_SCHEMA,
        budget.THEME_MONTH_KEY,
        MONTH_PARTITION_COLUMNS,
    )


def stream_daily_expenses(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Sum expenses per account, category and day. Late rows are counted, not summed, and routed to `late_expenses`."""
    totals_table = daily_totals(warehouse)
    sum_exprs = [F.sum(name).alias(name) for name in _DAILY_AGGREGATE_FIELDS]

    def upsert_totals(expenses_df: DataFrame, batch: MicroBatch) -> None:
        aggregated_df = expenses_df.groupBy(*mart.MART_KEY).agg(
            F.expr("count_if(NOT is_late) AS transaction_count"),
            F.expr("sum(IF(is_late, NULL, cents)) AS daily_cents"),
            F.expr("count_if(is_late) AS late_count"),
        )
        with materialized(aggregated_df) as increment_df:
            existing_df = totals_table.matching(increment_df).filter(
                _batch_range_filter(increment_df, "yearmonth")
            )
            totals_table.upsert(
                increment_df.unionByName(existing_df)
                .groupBy(*mart.MART_KEY)
                .agg(*sum_exprs),
                batch,
            )

    def process_batch(expenses_df: DataFrame, batch: MicroBatch) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_totals(expenses_df, batch),
            lambda: late_expenses(warehouse).append(
                expenses_df.filter("is_late"), batch
            ),
        )

    staged_df = mart.stage_expenses(transactions).filter("date IS NOT NULL")
    is_late = F.datediff(to_utc_date("loaded_at"), "date") > LATE_THRESHOLD_DAYS
    flagged_df = staged_df.withColumns(
        {
            "is_late": is_late,
            "cents": to_cents("charged"),
            "yearmonth": format_month("date"),
        }
    )
    return start_stream(
        flagged_df, warehouse, "daily_expense_stream", process_batch, interval
    )


def stream_mart(
    transactions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the expense mart. A late row also corrects the subsequent days of its month."""
    table = warehouse.expense_mart

    def process_batch(expenses_df: DataFrame, batch: MicroBatch) -> None:
        with materialized(mart.daily_expenses(expenses_df)) as increment_df:
            existing_df = table.matching(increment_df, mart.MONTH_KEY).filter(
                _batch_range_filter(increment_df, "yearmonth")
            )
            table.upsert(mart.merge_daily_expenses(existing_df, increment_df), batch)

    staged_df = (
        mart.stage_expenses(transactions)
        .filter("date IS NOT NULL")
        .select(*mart.DAY_KEY, "category", "charged")
    )
    return start_stream(staged_df, warehouse, "mart_stream", process_batch, interval)


def stream_breaches(
    transactions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    limits: Mapping[str, float] = budget.DEFAULT_LIMITS,
) -> StreamingQuery:
    """Track each household's monthly spending per theme in `theme_months`, with the date it first exceeded its limit.

    Late rows may change the breach date, and a late refund may clear the breach.
    """
    table = theme_months(warehouse)
    budget_config = budget.Budget(
        warehouse.categories, warehouse.sources.table("household_accounts"), limits
    )

    def process_batch(expenses_df: DataFrame, batch: MicroBatch) -> None:
        with materialized(
            budget.aggregate_daily_theme_spending(expenses_df, budget_config)
        ) as increment_df:
            existing_df = table.matching(increment_df).filter(
                _batch_range_filter(increment_df, "yearmonth")
            )
            table.upsert(
                budget.merge_daily_theme_spending(
                    existing_df, increment_df, budget_config
                ),
                batch,
            )

    staged_df = (
        mart.stage_expenses(transactions).select(*mart.DAY_KEY, "charged").dropna()
    )
    return start_stream(staged_df, warehouse, "breach_stream", process_batch, interval)


def _batch_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a filter on the batch's min-max range of `column`, so that table scans can prune other month partitions."""
    return F.col(column).between(*batch_df.select(F.min(column), F.max(column)).first())

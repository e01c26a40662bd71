"""Jobs that build and refresh the expense mart and generate budget reports from it."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import format_month
from hearthbook.operators import budget, mart, messages
from hearthbook.operators.keyed import join_null_safe
from hearthbook.sources.warehouse import Warehouse
from hearthbook.workspace import job_scratch, materialize, run_concurrently


def register_mart_views(
    warehouse: Warehouse, source: str = "clean_transactions"
) -> dict[str, DataFrame]:
    """Build the mart stages from the `source` table and register each as a temporary view."""
    stages = mart.build_mart_stages(
        warehouse.sources.table(source, like="clean_transactions")
    )
    for name, stage in stages.items():
        stage.createOrReplaceTempView(name)
    return stages


def build_mart(
    warehouse: Warehouse, source: str | DataFrame = "clean_transactions"
) -> None:
    """Fully rebuild the mart from `source`, either a DataFrame of clean transactions or a source table name."""
    transactions = (
        warehouse.sources.table(source, like="clean_transactions")
        if isinstance(source, str)
        else source
    )
    warehouse.expense_mart.replace(mart.expense_mart(transactions))


def refresh_mart(
    transactions: DataFrame, warehouse: Warehouse, since: datetime
) -> DataFrame:
    """Incrementally refresh the mart with transactions loaded at or after `since`, and return the changes.

    `transactions` is the full source table. Only the affected accounts, categories and months are recomputed, and only
    changed rows are upserted. The refresh is idempotent, so overlapping or repeated refreshes do not double-count.
    """
    staged = mart.stage_expenses(transactions).filter("date IS NOT NULL")
    new_rows = staged.filter(F.col("loaded_at") >= since)
    first_day, last_day = new_rows.selectExpr(
        "trunc(min(date), 'month')", "last_day(max(date))"
    ).first()
    affected_keys = new_rows.select(
        "account_number", "category_id", format_month("date").alias("yearmonth")
    ).distinct()
    daily = mart.daily_expenses(
        staged.filter(F.col("date").between(first_day, last_day))
    )
    recomputed = mart.running_totals(
        join_null_safe(daily, affected_keys, mart.MONTH_KEY, "left_semi")
    )

    table = warehouse.expense_mart
    existing = table.read().filter(
        F.col("yearmonth").between(
            format_month(F.lit(first_day)), format_month(F.lit(last_day))
        )
    )
    changes = materialize(mart.diff_mart(existing, recomputed))
    table.upsert(changes)
    return mart.get_published_changes(changes)


def report_budget(
    transactions: DataFrame,
    warehouse: Warehouse,
    report_day: date,
    limits: Mapping[str, float] = budget.DEFAULT_LIMITS,
    rebuild_mart: bool = True,
) -> DataFrame:
    """Compare each household's month-to-date spending with `limits`, and return the report.

    Outgoing messages are written to `outbox/<report day>/messages`, and the underlying expenses to
    `outbox/<report day>/expenses`. The mart partition for the report month is rebuilt first; disable `rebuild_mart` if
    incremental refreshes or a stream keep it up to date.
    """
    budget_config = budget.Budget(
        warehouse.categories, warehouse.sources.table("household_accounts"), limits
    )
    outbox = f"outbox/{report_day}"

    def write_messages() -> DataFrame:
        if rebuild_mart:
            month_df = transactions.filter(
                F.col("date").between(
                    report_day.replace(day=1), F.last_day(F.lit(report_day))
                )
            )
            warehouse.expense_mart.replace_partition(
                mart.expense_mart(month_df), f"{report_day:%Y-%m}"
            )
        spending = materialize(
            budget.aggregate_theme_spending(
                mart.build_snapshot(warehouse.expense_mart.read(), report_day),
                budget_config,
            )
        )
        warehouse.table(f"{outbox}/messages").replace(
            messages.build_outbox_messages(spending, budget_config, report_day)
        )
        return budget.build_report(spending)

    @job_scratch()
    def write_expenses() -> None:
        expenses = budget.get_themed_expenses(transactions, budget_config, report_day)
        warehouse.table(f"{outbox}/expenses").replace(
            expenses.sortWithinPartitions("household_id", "theme")
        )

    return run_concurrently(warehouse.spark, write_messages, write_expenses)[0]


@job_scratch()
def report_drilldown(
    transactions: DataFrame,
    warehouse: Warehouse,
    report_day: date,
    page_lines: int = messages.LINES_PER_PAGE,
    theme: str | None = None,
) -> DataFrame:
    """Write the month's expenses for one theme or all themes as paginated messages, and return them.

    The output table is `outbox/<report day>/drilldown`, with a `-<theme>` suffix if `theme` is given.
    """
    budget_config = budget.Budget(
        warehouse.categories, warehouse.sources.table("household_accounts")
    )
    lines = messages.build_drilldown(
        budget.get_themed_expenses(transactions, budget_config, report_day),
        budget_config,
        theme,
    )
    outbox = warehouse.table(
        f"outbox/{report_day}/drilldown{f'-{theme}' if theme else ''}"
    )
    outbox.replace(messages.paginate_drilldown(lines, page_lines))
    return outbox.read()

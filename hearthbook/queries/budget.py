"""Queries on the expense mart and household budgets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import format_date
from hearthbook.functions.money import from_cents
from hearthbook.operators import budget, mart, messages
from hearthbook.operators.ranking import sort_rows
from hearthbook.plans.budget import (
    build_mart,
    refresh_mart,
    report_budget,
    report_drilldown,
)
from hearthbook.plans.refresh import run_full_refresh, trace_refresh_lineage
from hearthbook.queries.settings import (
    FIRST_WEEKLY_REPORT,
    LAST_WEEKLY_REPORT,
    REPORT_DATE,
    SECOND_LOAD_FROM,
)
from hearthbook.queries.warehouses import create_temporary_warehouse
from hearthbook.sources.catalog import Catalog


def expense_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transactions that qualify as expenses."""
    return mart.stage_expenses(
        Catalog(spark, sf_dir).table("clean_transactions")
    ).select(
        format_date("date").alias("datetime"),
        "category",
        "category_id",
        "charged",
        "account_number",
        "transaction_id",
    )


def daily_expenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate expenses by account, category and day."""
    return mart.daily_expenses(
        mart.stage_expenses(Catalog(spark, sf_dir).table("clean_transactions"))
    ).select(
        "account_number",
        "category_id",
        format_date("date").alias("datetime"),
        "yearmonth",
        "category",
        from_cents("daily_cents").alias("daily_expense"),
    )


def expense_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct expense dates with their months."""
    days = mart.expense_days(
        mart.stage_expenses(Catalog(spark, sf_dir).table("clean_transactions"))
    )
    return days.select(format_date("date").alias("datetime"), "yearmonth")


def expense_mart_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the month-to-date expense mart from scratch and read it back."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    build_mart(warehouse, "clean_transactions")
    return mart.to_published_mart(warehouse.expense_mart.read())


def expense_mart_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the mart from the first load, merge in the second load, and return the changed rows."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    transactions = warehouse.sources.table("clean_transactions")
    build_mart(warehouse, transactions.filter(F.col("loaded_at") < SECOND_LOAD_FROM))
    return refresh_mart(transactions, warehouse, since=SECOND_LOAD_FROM)


def mtd_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's latest month-to-date total per category, ordered by account and category name."""
    snapshot = _load_snapshot(Catalog(spark, sf_dir)).select(
        "account_number",
        "category",
        "category_id",
        format_date("report_day").alias("datetime"),
        F.col("date").alias("last_expense_date"),
        from_cents("month_to_date_cents").alias("month_to_date_expense"),
    )
    return snapshot.orderBy("account_number", "category", "category_id")


def mtd_expense_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return month-to-date expense rows with household and theme, newest first, then by category name and account."""
    sources = Catalog(spark, sf_dir)
    expenses = budget.get_themed_expenses(
        sources.table("clean_transactions"), _load_budget(sources), REPORT_DATE
    )
    return sort_rows(expenses, [F.desc("date"), "category", "account_number"])


def budget_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job that writes the outbox and return month-to-date spending vs. limit per household and theme."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    report = report_budget(
        warehouse.sources.table("clean_transactions"), warehouse, REPORT_DATE
    )
    return _format_report_day(report)


def scrape_to_budget_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both collectors and trace each ledger row's lineage through scoring and the mart to its budget line."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    runs = warehouse.sources.table("card_scrapes"), warehouse.sources.table(
        "bank_scrapes"
    )
    report = run_full_refresh(*runs, warehouse, REPORT_DATE, name_all=False)
    return trace_refresh_lineage(warehouse, report, REPORT_DATE).select(
        *("transaction_id", "date", "account_number", "description"),
        *("model_class", "model_probability", "hand_labelled"),
        *(
            "category_id",
            "category",
            "transaction_type",
            "charged",
            "month_to_date_expense",
        ),
        *("household_id", "theme", "expense", "budget_limit", "diff"),
    )


def budget_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the budget report into per-household totals and a grand total."""
    sources = Catalog(spark, sf_dir)
    return budget.totals(
        budget.aggregate_theme_spending(_load_snapshot(sources), _load_budget(sources))
    )


def budget_progress_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each household's budget status as progress bars: one for the total and one per theme."""
    sources = Catalog(spark, sf_dir)
    progress = messages.format_progress(
        budget.aggregate_theme_spending(_load_snapshot(sources), _load_budget(sources))
    )
    return progress.select("household_id", "theme", "bar", "amounts")


def budget_outbox_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each household's formatted messages with their send order: the dated status, then one per theme."""
    sources = Catalog(spark, sf_dir)
    budget_config = _load_budget(sources)
    return messages.build_outbox_messages(
        budget.aggregate_theme_spending(_load_snapshot(sources), budget_config),
        budget_config,
        REPORT_DATE,
    )


def theme_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the month-to-date expense lines for each household and theme."""
    sources = Catalog(spark, sf_dir)
    budget_config = _load_budget(sources)
    return messages.build_drilldown(
        budget.get_themed_expenses(
            sources.table("clean_transactions"), budget_config, REPORT_DATE
        ),
        budget_config,
    )


def theme_drilldown_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the month-to-date expense lines for each household and theme as paginated messages."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    return report_drilldown(
        warehouse.sources.table("clean_transactions"), warehouse, REPORT_DATE
    )


def budget_weekly_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the budget report as of each Sunday."""
    sources = Catalog(spark, sf_dir)
    mtd_totals = mart.expense_mart(sources.table("clean_transactions"))
    snapshots = mart.build_weekly_snapshots(
        mtd_totals, FIRST_WEEKLY_REPORT, LAST_WEEKLY_REPORT
    )
    return budget.build_report(
        budget.aggregate_theme_spending(snapshots, _load_budget(sources))
    )


def _load_snapshot(sources: Catalog) -> DataFrame:
    """Build the snapshot as of the report date. Months are independent, so only that month is read."""
    mtd_transactions = mart.filter_month_to_date(
        sources.table("clean_transactions"), REPORT_DATE
    )
    return mart.build_snapshot(mart.expense_mart(mtd_transactions), REPORT_DATE)


def _load_budget(sources: Catalog) -> budget.Budget:
    return budget.Budget(
        sources.table("categories"), sources.table("household_accounts")
    )


def _format_report_day(report: DataFrame) -> DataFrame:
    report_day_col = format_date("report_day").alias("datetime")
    return report.select(
        "household_id", "theme", report_day_col, "expense", "budget_limit", "diff"
    )

"""Build the month-to-date expense mart: staging, daily aggregates and monthly running totals.

Only the daily aggregation processes individual transactions, and it is partially aggregated within each task. All
later steps handle at most 31 rows per account, category and month, regardless of transaction volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import format_date, format_month
from hearthbook.functions.money import from_cents, to_cents
from hearthbook.operators.keyed import join_null_safe
from hearthbook.operators.rows import require_columns
from hearthbook.schemas import DATE, LONG, STRING, make_struct

# Category IDs excluded from spending: investments and rows marked as ignored.
NON_EXPENSE_CATEGORIES = (41, 47)

MART_SCHEMA = make_struct(
    account_number=STRING,
    category_id=LONG,
    date=DATE,
    category=STRING,
    daily_cents=LONG,
    month_to_date_cents=LONG,
    yearmonth=STRING,
)
DAY_KEY = ("account_number", "category_id", "date")
MONTH_KEY = ("account_number", "category_id", "yearmonth")
MART_KEY = (*MONTH_KEY, "date")


def stage_expenses(
    transactions_df: DataFrame,
    strict: bool = False,
    excluded_categories: Sequence[int] = NON_EXPENSE_CATEGORIES,
) -> DataFrame:
    """Filter transactions to expenses. Uncategorized rows of any type are included unless `strict` is set."""
    require_columns(
        transactions_df,
        [
            "date",
            "account_number",
            "category_id",
            "category",
            "charged",
            "transaction_type",
        ],
    )
    is_expense = F.expr("transaction_type = 'expense'")
    staged_df = transactions_df.filter(
        F.isnull("category_id")
        | (is_expense & ~F.col("category_id").isin(*excluded_categories))
    )
    return staged_df.filter(is_expense) if strict else staged_df


def daily_expenses(staged_df: DataFrame) -> DataFrame:
    """Sum expenses in cents per account, category and day, keeping the day's lexicographically last category name."""
    return _aggregate_daily(staged_df.withColumn("daily_cents", to_cents("charged")))


def _aggregate_daily(amounts_df: DataFrame) -> DataFrame:
    return (
        amounts_df.groupBy(*DAY_KEY)
        .agg(
            F.expr("max(category) AS category"),
            F.expr("sum(daily_cents) AS daily_cents"),
        )
        .withColumn("yearmonth", format_month("date"))
    )


def expense_days(staged_df: DataFrame) -> DataFrame:
    """Return the distinct expense dates with their `yearmonth`."""
    return (
        staged_df.select("date")
        .distinct()
        .withColumn("yearmonth", format_month("date"))
    )


def running_totals(daily_df: DataFrame) -> DataFrame:
    """Return mart rows with the month-to-date total per account and category, dropping rows with a null date."""
    mtd_window = (
        Window.partitionBy(*MONTH_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Downstream snapshots use windows over account, month and category name, so they can reuse this partitioning.
    partitioned_df = daily_df.filter("date IS NOT NULL").repartition(
        "account_number", "yearmonth"
    )
    return partitioned_df.withColumn(
        "month_to_date_cents", F.sum("daily_cents").over(mtd_window)
    ).select(MART_SCHEMA.names)


def expense_mart(transactions_df: DataFrame) -> DataFrame:
    """Build the mart from cleaned transactions. The result conforms to `MART_SCHEMA`."""
    return running_totals(daily_expenses(stage_expenses(transactions_df)))


def build_mart_stages(transactions_df: DataFrame) -> dict[str, DataFrame]:
    """Return the output of every stage from cleaned transactions to the published mart, keyed by stage name."""
    staged_df = stage_expenses(transactions_df)
    daily_df = daily_expenses(staged_df)
    totals_df = running_totals(daily_df)
    return {
        "staged_expenses": staged_df,
        "daily_expenses": daily_df,
        "expense_days": expense_days(staged_df),
        "running_totals": totals_df,
        "expense_mart": to_published_mart(totals_df),
    }


def to_published_mart(mart_df: DataFrame) -> DataFrame:
    """Format the mart for dashboards, with dates as strings and totals converted from cents."""
    return mart_df.select(
        format_date("date").alias("datetime"),
        "category",
        "category_id",
        "account_number",
        from_cents("month_to_date_cents").alias("month_to_date_expense"),
    )


def filter_month_to_date(df: DataFrame, report_day: date) -> DataFrame:
    """Filter to rows dated from the start of the month through `report_day`, inclusive."""
    return df.filter(
        f"date BETWEEN DATE '{report_day.replace(day=1)}' AND DATE '{report_day}'"
    )


def build_snapshot(mart_df: DataFrame, report_day: date) -> DataFrame:
    """Return the month's latest mart rows per account and category name, as of `report_day`.

    Categories are keyed by name here: rows with a null name are dropped, and IDs sharing a name may shadow each other.
    """
    month_to_date_df = filter_month_to_date(mart_df, report_day).filter(
        f"yearmonth = '{report_day:%Y-%m}' AND account_number IS NOT NULL AND category IS NOT NULL"
    )
    latest_date = F.max("date").over(
        Window.partitionBy("account_number", "yearmonth", "category")
    )
    return (
        month_to_date_df.withColumn("latest", latest_date)
        .filter("date = latest")
        .select(*MART_SCHEMA.names, F.lit(report_day).alias("report_day"))
    )


def build_weekly_snapshots(
    mart_df: DataFrame, first_report_day: date, last_report_day: date
) -> DataFrame:
    """Build a snapshot for every seventh day from `first_report_day` through `last_report_day`.

    A mart row is current until the next row with the same category name or the end of its month. Each row is exploded
    to the report days in that interval (at most five), so the cost does not grow with the number of weeks.
    """
    following_days_window = (
        Window.partitionBy("account_number", "yearmonth", "category")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    first_day_sql = f"DATE '{first_report_day}'"
    last_day_sql = f"DATE '{last_report_day}'"
    return (
        mart_df.filter("account_number IS NOT NULL AND category IS NOT NULL")
        .filter(
            f"yearmonth BETWEEN '{first_report_day:%Y-%m}' AND '{last_report_day:%Y-%m}'"
        )
        .withColumn("next_date", F.min("date").over(following_days_window))
        .selectExpr(
            "*",
            f"greatest({first_day_sql}, date_add(date, pmod(datediff({first_day_sql}, date), 7))) AS shown_from",
            f"least({last_day_sql}, last_day(date), date_sub(next_date, 1)) AS shown_until",
        )
        .filter("shown_from <= shown_until")
        .selectExpr(
            "*", "explode(sequence(0, datediff(shown_until, shown_from), 7)) AS days_on"
        )
        .selectExpr(*MART_SCHEMA.names, "date_add(shown_from, days_on) AS report_day")
    )


def merge_daily_expenses(mart_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add new daily sums and recompute running totals. `mart_df` must contain every affected month in full."""
    return running_totals(
        _aggregate_daily(mart_df.select(daily_df.columns).unionByName(daily_df))
    )


def diff_mart(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserted or changed rows of `new_df`, with previous values in the `old` struct (null for inserts)."""
    values = F.struct("category", "daily_cents", "month_to_date_cents")
    joined_df = join_null_safe(
        new_df, old_df.select(*MART_KEY, values.alias("old")), MART_KEY
    )
    return joined_df.filter(~F.equal_null("old", values))


def get_published_changes(changes_df: DataFrame) -> DataFrame:
    """Return the changes that affect the published mart, each tagged as 'insert' or 'update'."""
    return changes_df.filter(
        "old IS NULL OR NOT (old.category <=> category AND old.month_to_date_cents <=> month_to_date_cents)"
    ).select(
        "account_number",
        "category_id",
        format_date("date").alias("datetime"),
        F.expr("IF(old IS NULL, 'insert', 'update') AS change_kind"),
        "category",
        from_cents("old.month_to_date_cents").alias("old_expense"),
        from_cents("month_to_date_cents").alias("new_expense"),
    )

"""Spending against monthly limits, per household and budget theme."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hearthbook.errors import ConfigError
from hearthbook.functions.columns import array_literal
from hearthbook.functions.dates import format_month
from hearthbook.functions.money import to_cents
from hearthbook.operators.keyed import join_salted
from hearthbook.operators.mart import DAY_KEY, filter_month_to_date
from hearthbook.operators.rows import require_columns
from hearthbook.schemas import DATE, LONG, STRING, make_struct

# Budget themes in display order, with their default monthly limits.
DEFAULT_LIMITS = {
    "fixed": 13000,
    "groceries": 2600,
    "variable_second": 2500,
    "variable_first": 2000,
    "variable_shared": 1000,
    "transport": 850,
}

# One row per household, month and theme. `days` holds up to 31 daily totals so that late-arriving data can be merged.
THEME_MONTHS_SCHEMA = make_struct(
    household_id=LONG,
    yearmonth=STRING,
    theme=STRING,
    days=ArrayType(make_struct(date=DATE, cents=LONG)),
    expense_cents=LONG,
    limit_cents=LONG,
    breach_date=DATE,
)
THEME_MONTH_KEY = ("household_id", "yearmonth", "theme")

_THEME_EXPR = """
    coalesce(
        category_theme,
        CASE holder WHEN 'first' THEN 'variable_first' WHEN 'second' THEN 'variable_second' ELSE 'variable_shared' END
    ) AS theme
"""
_AMOUNT_EXPRS = (
    "expense_cents / 100 AS expense",
    "limit_cents / 100 AS budget_limit",
    "(limit_cents - expense_cents) / 100 AS diff",
)


@dataclass(frozen=True)
class Budget:
    """Budget reference data: the category-to-theme mapping, account ownership and monthly limits per theme."""

    categories: DataFrame
    accounts: DataFrame
    limits: Mapping[str, float] = field(default_factory=lambda: DEFAULT_LIMITS)

    def __post_init__(self) -> None:
        if not self.limits or any(limit < 0 for limit in self.limits.values()):
            raise ConfigError(
                f"limits must be given and not negative: {dict(self.limits)}"
            )

    def themes(self) -> Column:
        return array_literal(self.limits, "string")

    def limit_cents(self) -> Column:
        """Return the limit in cents for each row's `theme`, or null if the theme has none."""
        cents = [round(limit * 100) for limit in self.limits.values()]
        return F.try_element_at(
            F.map_from_arrays(self.themes(), array_literal(cents, "bigint")), "theme"
        )


def add_theme_to_aggregates(aggregates: DataFrame, budget: Budget) -> DataFrame:
    """Add `household_id` and `theme` to aggregated rows, dropping accounts without a household.

    The join is not salted, so the input should have few rows per account.
    """
    require_columns(aggregates, ["category_id", "account_number"])
    return _assign_theme(
        aggregates.join(budget.accounts, "account_number"), aggregates.columns, budget
    )


def get_themed_expenses(
    transactions: DataFrame, budget: Budget, report_day: date
) -> DataFrame:
    """Return month-to-date expenses with household and theme. Unlike the mart, this excludes no category or account."""
    output_columns = [
        "date",
        "charged",
        "category",
        "description",
        "account_number",
        "category_id",
    ]
    require_columns(transactions, [*output_columns, "transaction_type"])
    expenses = filter_month_to_date(transactions, report_day).filter(
        "transaction_type = 'expense'"
    )
    return add_theme_to_transactions(expenses.select(output_columns), budget)


def add_theme_to_transactions(transactions: DataFrame, budget: Budget) -> DataFrame:
    """Add `household_id` and `theme` to individual transactions, keeping those whose account has no household."""
    return _assign_theme(
        join_salted(transactions, budget.accounts, "account_number"),
        transactions.columns,
        budget,
    )


def _assign_theme(df: DataFrame, columns: Sequence[str], budget: Budget) -> DataFrame:
    """Look up each row's theme by category, falling back to the account holder's variable spending theme.

    The category table has a fixed size, so it is safe to broadcast.
    """
    category_themes = F.broadcast(
        budget.categories.selectExpr("id AS category_id", "theme AS category_theme")
    )
    return df.join(category_themes, "category_id", "left").selectExpr(
        *columns, "household_id", _THEME_EXPR
    )


def aggregate_theme_spending(snapshots: DataFrame, budget: Budget) -> DataFrame:
    """Aggregate mart snapshots into `expense_cents` and `limit_cents` per report day, household and theme."""
    return (
        add_theme_to_aggregates(snapshots, budget)
        .groupBy("report_day", "household_id", "theme")
        .agg(F.expr("coalesce(sum(month_to_date_cents), 0) AS expense_cents"))
        .withColumn("limit_cents", budget.limit_cents())
    )


def build_report(spending: DataFrame) -> DataFrame:
    """Convert theme spending from cents to currency units and add the remaining budget."""
    return spending.selectExpr("report_day", "household_id", "theme", *_AMOUNT_EXPRS)


def totals(spending: DataFrame) -> DataFrame:
    """Sum one day's theme spending per household and add a grand total row with a null `household_id`."""
    measures = spending.selectExpr(
        "household_id",
        "expense_cents",
        "limit_cents",
        "1 AS theme_count",
        "int(expense_cents > limit_cents) AS over_count",
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in measures.columns
        if name != "household_id"
    ]
    household_totals = measures.groupBy("household_id").agg(*sum_exprs)
    return household_totals.unionByName(
        household_totals.agg(*sum_exprs), allowMissingColumns=True
    ).selectExpr(
        "household_id",
        "theme_count",
        "over_count",
        *_AMOUNT_EXPRS,
        "try_divide(100D * expense_cents, limit_cents) used_pct",
    )


def aggregate_daily_theme_spending(expenses: DataFrame, budget: Budget) -> DataFrame:
    """Sum individual expenses into `cents` per household, month, theme and day."""
    daily_totals = expenses.groupBy(*DAY_KEY).agg(
        F.sum(to_cents("charged")).alias("cents")
    )
    themed_totals = add_theme_to_aggregates(daily_totals, budget).withColumn(
        "yearmonth", format_month("date")
    )
    return themed_totals.groupBy(*THEME_MONTH_KEY, "date").agg(
        F.expr("sum(cents) AS cents")
    )


def merge_daily_theme_spending(
    theme_months: DataFrame, new_totals: DataFrame, budget: Budget
) -> DataFrame:
    """Merge new daily totals into existing `THEME_MONTHS_SCHEMA` rows.

    `breach_date` is the first day on which the end-of-day running total exceeded the limit, or null if it never did.
    """
    key = list(THEME_MONTH_KEY)
    existing_totals = theme_months.select(*key, F.inline("days"))
    daily_totals = (
        new_totals.unionByName(existing_totals)
        .repartition(*key)
        .groupBy(*key, "date")
        .agg(F.expr("sum(cents) AS cents"))
    )
    return (
        daily_totals.withColumn(
            "so_far", F.sum("cents").over(Window.partitionBy(key).orderBy("date"))
        )
        .withColumn("limit_cents", budget.limit_cents())
        .groupBy(*key, "limit_cents")
        .agg(
            F.expr("sort_array(collect_list(struct(date, cents))) AS days"),
            F.expr("sum(cents) AS expense_cents"),
            F.expr("min(IF(so_far > limit_cents, date, NULL)) AS breach_date"),
        )
    )


def find_breaches(theme_months: DataFrame) -> DataFrame:
    """Return the months in which a household exceeded a theme's limit, even if refunds later brought it back under."""
    return theme_months.filter("breach_date IS NOT NULL").selectExpr(
        *THEME_MONTH_KEY,
        "breach_date",
        "expense_cents / 100 AS month_expense",
        "limit_cents / 100 AS budget_limit",
    )

"""End-to-end pipeline, from raw collector documents to household budget messages."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.config import Config
from hearthbook.functions.money import from_cents
from hearthbook.operators.budget import (
    DEFAULT_LIMITS,
    Budget,
    add_theme_to_transactions,
)
from hearthbook.operators.examples import get_labelled_rows
from hearthbook.operators.keyed import join_null_safe, join_salted
from hearthbook.operators.mart import DAY_KEY
from hearthbook.operators.predictions import to_clean_transactions, with_best_category
from hearthbook.plans.budget import build_mart, report_budget
from hearthbook.plans.collection import run_daily_collection
from hearthbook.plans.scoring import score_rows
from hearthbook.plans.training import fit_and_register
from hearthbook.sources.warehouse import Warehouse
from hearthbook.workspace import materialize, run_concurrently

# Stored with each clean transaction so that lineage tracing avoids a second join with the predictions table.
MODEL_OUTPUT_COLUMNS = ("model_class", "model_probability")


def run_full_refresh(
    card_runs: DataFrame,
    bank_runs: DataFrame,
    warehouse: Warehouse,
    report_day: date,
    limits: Mapping[str, float] = DEFAULT_LIMITS,
    config: Config = Config(),
    name_all: bool = True,
) -> DataFrame:
    """Load all new runs, score the rows without a prediction, rebuild the mart, and return the budget report.

    If no model is registered, an initial one is fitted on all manual labels. Loads add no labels, so the two run
    concurrently. The mart's input is saved as the `clean_transactions` table, where manual labels take precedence over
    predictions. Spending without a category name counts toward the budgets only if `name_all` is set.
    """

    def ensure_model() -> None:
        if warehouse.models.is_empty():
            fit_and_register(
                get_labelled_rows(warehouse.ledger.read(), warehouse.categories),
                warehouse,
                config,
            )

    run_concurrently(
        warehouse.spark,
        lambda: run_daily_collection(card_runs, bank_runs, warehouse),
        ensure_model,
    )

    ledger = warehouse.ledger.read()
    score_rows(ledger, warehouse)
    categorized = with_best_category(
        ledger, warehouse.predictions.read(), warehouse.categories, MODEL_OUTPUT_COLUMNS
    )
    clean_table = warehouse.table("clean_transactions")
    category_kinds = warehouse.sources.table("category_kinds")
    clean_table.replace(
        to_clean_transactions(
            categorized,
            warehouse.categories,
            category_kinds,
            name_all,
            MODEL_OUTPUT_COLUMNS,
        )
    )
    transactions = clean_table.read().drop(*MODEL_OUTPUT_COLUMNS)
    build_mart(warehouse, transactions)
    return report_budget(
        transactions, warehouse, report_day, limits, rebuild_mart=False
    )


def trace_refresh_lineage(
    warehouse: Warehouse, report: DataFrame, report_day: date
) -> DataFrame:
    """Trace the lineage of every clean transaction through a refresh, to explain the figures in the report.

    Each row includes the model's prediction, the mart's month-to-date total for its day, and its household and theme.
    Rows in the report's month-to-date range also include the report line for that household and theme.
    """
    budget_config = Budget(
        warehouse.categories, warehouse.sources.table("household_accounts")
    )
    transactions = warehouse.read("clean_transactions")
    line_key = F.struct("household_id", "theme").alias("line")
    is_reported = F.coalesce(
        F.col("date").between(report_day.replace(day=1), report_day), F.lit(False)
    )
    # Only rows in the report month can match a report line, so the rest skip the join and its shuffle.
    reported = materialize(
        add_theme_to_transactions(
            transactions.filter(is_reported), budget_config
        ).select("*", line_key)
    )
    joined = join_salted(
        reported, report.select(line_key, "expense", "budget_limit", "diff"), "line"
    ).drop("line")
    themed = joined.unionByName(
        add_theme_to_transactions(transactions.filter(~is_reported), budget_config),
        allowMissingColumns=True,
    )

    month_to_date = from_cents("month_to_date_cents").alias("month_to_date_expense")
    return join_null_safe(
        themed, warehouse.expense_mart.read().select(*DAY_KEY, month_to_date), DAY_KEY
    )

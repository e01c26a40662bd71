"""Queries that replay a source table through a streaming job, with restarts, and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import from_cents
from hearthbook.operators import budget, enrichment, mart
from hearthbook.queries.settings import TRAINING_PERIOD
from hearthbook.queries.warehouses import (
    create_temporary_warehouse,
    create_warehouse_with_model,
)
from hearthbook.schemas import LEDGER
from hearthbook.streaming import categories, collectors, expenses
from hearthbook.streaming.runner import replay


def card_load_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger rows inserted by the card stream, each with its source scrape ID."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    replay(
        warehouse.sources.table("card_scrapes"),
        warehouse,
        collectors.stream_cards,
        by="scraped_at",
    )
    inserted_df = warehouse.ledger.read().filter(
        F.col("loaded_by") == collectors.CARD_STREAM
    )
    return inserted_df.select(*LEDGER.names, "scrape_id").drop("category")


def bank_balance_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each bank account's current balance after replaying the bank scrapes."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    replay(
        warehouse.sources.table("bank_scrapes"),
        warehouse,
        collectors.stream_balances,
        by="scraped_at",
    )
    balance_columns = (
        "date",
        "balance",
        "credit_limit",
        "credit_utilization",
        "balance_currency",
    )
    balances_df = collectors.current_balances(warehouse).read()
    return balances_df.select(
        "account_number", "scrape_id", *balance_columns, "reading_count"
    )


def daily_expenses_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily expenses from the transaction stream, counting late-arriving rows separately."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    replay(
        warehouse.sources.table("clean_transactions"),
        warehouse,
        expenses.stream_daily_expenses,
        by="loaded_at",
    )
    amount = from_cents("daily_cents").alias("daily_expense")
    return (
        expenses.daily_totals(warehouse)
        .read()
        .select(*mart.DAY_KEY, "transaction_count", amount, "late_count")
    )


def expense_mart_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the month-to-date mart after replaying the transaction stream."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    replay(
        warehouse.sources.table("clean_transactions"),
        warehouse,
        expenses.stream_mart,
        by="loaded_at",
    )
    return mart.to_published_mart(warehouse.expense_mart.read())


def budget_breach_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect monthly budget breaches per household and theme from the transaction stream."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    replay(
        warehouse.sources.table("clean_transactions"),
        warehouse,
        expenses.stream_breaches,
        by="loaded_at",
    )
    return budget.find_breaches(expenses.theme_months(warehouse).read())


def feature_cache_upsert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert streamed provider responses into the feature cache and return the updated cache."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    responses_df = warehouse.sources.table("provider_responses")
    replay(responses_df, warehouse, categories.stream_provider_answers, by="fetched_at")
    return warehouse.feature_cache.read().selectExpr(
        *enrichment.CACHE_KEY,
        *enrichment.FLAT_RESPONSE_EXPRS,
        "coalesce(fetch_count, 0) AS fetch_count",
        "last_fetched_at"
    )


def category_scoring_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return streaming predictions for ledger rows dated after the training period."""
    warehouse = create_warehouse_with_model(spark, sf_dir)
    new_transactions_df = warehouse.sources.table("credit_transaction").filter(
        F.col("date") > TRAINING_PERIOD.last_day
    )
    replay(new_transactions_df, warehouse, categories.stream_predictions, by="date")
    return warehouse.predictions.read().drop("features", "overruled")

"""Queries on the raw documents from the card collector, the bank collector and the card issuer."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import format_month
from hearthbook.functions.money import from_cents, to_cents
from hearthbook.operators import balances, bank, cards, issuer, rejects, schedule
from hearthbook.operators.transactions import filter_recent_transactions
from hearthbook.plans import collection
from hearthbook.queries.settings import RECENT_PURCHASES_FROM, SECOND_LOAD_FROM
from hearthbook.queries.warehouses import create_temporary_warehouse
from hearthbook.schemas import CARD_RUNS, LEDGER
from hearthbook.sources.catalog import Catalog
from hearthbook.sources.landing import land_runs, read_runs


def card_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all card runs, deduplicating transactions, and return the ledger."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    collection.load_cards(warehouse.sources.table("card_scrapes"), warehouse)
    return warehouse.ledger.read().select(LEDGER.names)


def card_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the issuer's sector from the latest card record for each existing row, and return the ledger."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    collection.backfill_ledger(
        warehouse.sources.table("card_scrapes"), warehouse, ["category_raw"]
    )
    return warehouse.ledger.read().select(LEDGER.names)


def card_backfill_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sector, note and billing date that two successive backfills overwrite, with the run responsible."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    runs = warehouse.sources.table("card_scrapes")
    is_first_load = F.col("scraped_at") < SECOND_LOAD_FROM
    for batch in (runs.filter(is_first_load), runs.filter(~is_first_load)):
        if not batch.isEmpty():
            collection.backfill_ledger(
                batch, warehouse, ["category_raw", "notes", "processed_date"]
            )
    return warehouse.backfill_log.read()


def card_archive_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw card transaction archive after two loads, deduplicated by identifier."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    runs = warehouse.sources.table("card_scrapes")
    is_first_load = F.col("scraped_at") < SECOND_LOAD_FROM
    collection.archive_cards(runs.filter(is_first_load), warehouse)
    collection.archive_cards(runs.filter(~is_first_load), warehouse)
    return warehouse.card_archive.read()


def bank_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all bank runs using content-derived transaction IDs, and return the ledger."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    collection.load_bank(warehouse.sources.table("bank_scrapes"), warehouse)
    return warehouse.ledger.read().select(LEDGER.names)


def bank_balance_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert each account's first balance reading for every new day, and return the balance table."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    collection.load_balances(warehouse.sources.table("bank_scrapes"), warehouse)
    return warehouse.balances.read()


def bank_document_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the raw bank documents from all runs by start date and account, and summarize each document."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    collection.store_bank_documents(warehouse.sources.table("bank_scrapes"), warehouse)
    return bank.summarize_documents(
        warehouse.bank_documents.read(), warehouse.bank_document_runs.read()
    )


def daily_collection_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop and resume the daily collection, then aggregate the ledger by account and month with counts per source."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    runs = warehouse.sources.table("card_scrapes"), warehouse.sources.table(
        "bank_scrapes"
    )
    collection.run_daily_collection(
        *runs, warehouse, last_day=SECOND_LOAD_FROM.date() - timedelta(days=1)
    )
    collection.run_daily_collection(*runs, warehouse)
    return (
        warehouse.ledger.read()
        .groupBy("account_number", format_month("date").alias("yearmonth"))
        .agg(
            F.expr("count_if(loaded_by IS NULL) AS stored_count"),
            F.expr(f"count_if(loaded_by = '{cards.SOURCE}') AS card_count"),
            F.expr(f"count_if(loaded_by = '{bank.SOURCE}') AS bank_count"),
            from_cents(F.sum(to_cents("charged_amount"))).alias("charged_total"),
        )
    )


def issuer_statement_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the issuer's vouchers as canonical transactions per card, excluding voided and old vouchers."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    collection.load_issuer_statements(
        warehouse.sources.table("issuer_responses"), warehouse
    )
    transactions = warehouse.issuer_statements.read().select(
        "response_id", "account_number", F.inline("txns")
    )
    return transactions.drop("memo", "type", "installment_number", "installment_total")


def quarantine_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records quarantined by the card, bank and issuer loads, by source, item and reason."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    collection.run_daily_collection(
        *map(warehouse.sources.table, ("card_scrapes", "bank_scrapes")), warehouse
    )
    collection.load_issuer_statements(
        warehouse.sources.table("issuer_responses"), warehouse
    )
    return rejects.summarize_rejects(warehouse.quarantine.read())


def card_transactions_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the JSON documents in a landing directory into one row per reported card transaction."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    landing_path = warehouse.location("landing").path
    land_runs(warehouse.sources.table("card_scrapes"), landing_path)
    return collection.flatten_cards(
        read_runs(spark, landing_path, CARD_RUNS), warehouse
    )


def card_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the card runs and transactions that violate each validation rule."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    return collection.check_card_quality(
        warehouse.sources.table("card_scrapes"), warehouse
    )


def scrape_layout_detect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the layout and transaction count of each card document."""
    return cards.summarize_layouts(
        cards.parse_runs(Catalog(spark, sf_dir).table("card_scrapes"))
    )


def card_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per day in the overlapping card fetches: invalid, new, ignored, or ignored despite a new amount."""
    sources = Catalog(spark, sf_dir)
    return cards.audit_load(
        cards.parse_runs(sources.table("card_scrapes")),
        sources.table("credit_transaction"),
    )


def combined_installments_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each card run's recent transactions, keeping only the first payment of an installment purchase."""
    transactions = cards.transactions(
        cards.parse_runs(Catalog(spark, sf_dir).table("card_scrapes"))
    )
    return filter_recent_transactions(
        transactions, RECENT_PURCHASES_FROM, combine_installments=True
    )


def bank_transaction_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the content-derived ID of each reported bank transaction, with its occurrence and account counts."""
    return bank.summarize_content_ids(
        bank.parse_runs(Catalog(spark, sf_dir).table("bank_scrapes"), check_start=False)
    )


def scrape_run_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the resolved date window of each collector run, or the validation error for its parameters."""
    sources = Catalog(spark, sf_dir)
    return schedule.run_parameters(
        sources.table("card_scrapes"), sources.table("bank_scrapes")
    )


def scrape_month_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the billing months that each card run must fetch."""
    return schedule.month_plan(Catalog(spark, sf_dir).table("card_scrapes"))


def issuer_card_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cards on each issuer dashboard, with billing date and voucher count."""
    return issuer.extract_card_accounts(
        issuer.parse_responses(Catalog(spark, sf_dir).table("issuer_responses"))
    )


def issuer_installments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each non-voided issuer voucher, with the installment number and total parsed from its free text."""
    return issuer.installments(
        issuer.parse_responses(Catalog(spark, sf_dir).table("issuer_responses"))
    )


def balance_as_of_month_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each bank account's last known balance and credit utilization as of every month end."""
    return balances.month_end_balances(Catalog(spark, sf_dir).table("bank_balance"))


def transaction_balance_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each ledger transaction to its account's last known balance and credit limit as of the purchase date."""
    sources = Catalog(spark, sf_dir)
    transactions = sources.table("credit_transaction").select(
        "id", "account_number", "date", "charged_amount"
    )
    return balances.with_last_balance(transactions, sources.table("bank_balance"))


def balance_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each change between an account's consecutive balances against the ledger's transactions."""
    sources = Catalog(spark, sf_dir)
    return balances.reconcile_balances(
        sources.table("credit_transaction"), sources.table("bank_balance")
    )

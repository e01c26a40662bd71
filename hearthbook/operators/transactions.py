"""Shared transformations for card and bank documents: flattening, validation and mapping to the ledger schema.

The input is parsed runs: one row per run with `scrape_id`, `scraped_at` and a nested `accounts` column. Runs read from
individual files keep their `path` column through every step.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import parse_timestamp, parse_timestamp_day
from hearthbook.operators.rejects import to_rejects, build_null_checks
from hearthbook.operators.rows import explode_with_position
from hearthbook.schemas import INT, LEDGER, LONG, STRING, TIMESTAMP, make_struct

# Placeholder account number for transactions reported without one.
NO_ACCOUNT = "NA"

# Sort order that determines the first or latest record when a transaction is reported more than once.
REPORT_ORDER = ("scraped_at", "scrape_id", "txn_index")

# The ledger schema written by loads. The added lineage columns are null for older rows.
LEDGER_LINEAGE_SCHEMA = make_struct(
    LEDGER, loaded_by=STRING, scraped_at=TIMESTAMP, scrape_id=LONG, txn_index=INT
)

# Validation checks for ledger transactions, keyed by rejection reason, in evaluation order.
LEDGER_CHECKS = build_null_checks(
    date=["date", "processed_date"],
    description=["txn.description"],
    amount=["txn.chargedAmount", "txn.originalAmount"],
)

TRANSACTION_COUNT_EXPR = "coalesce(aggregate(accounts, 0L, (n, account) -> n + coalesce(array_size(account.txns), 0)), 0L)"

_ACCOUNT_TRANSACTIONS_EXPR = f"""
    flatten(array_compact(transform(accounts, account -> transform(account.txns, txn -> named_struct(
        'account_number', coalesce(account.accountNumber, '{NO_ACCOUNT}'),
        'account_index', account.index,
        'txn', txn
    )))))
"""


def explode_transactions(
    parsed_runs: DataFrame, keep_empty_runs: bool = False
) -> DataFrame:
    """Explode runs into one row per transaction `txn`, numbered by `txn_index` across all accounts in the run.

    `date` and `processed_date` are UTC dates, or null if the source timestamp is invalid. With
    `keep_empty_runs`, a run without transactions produces one row with a null `txn_index`.
    """
    items = explode_with_position(
        F.expr(_ACCOUNT_TRANSACTIONS_EXPR), keep_empty_runs
    ).alias("txn_index", "item")
    return parsed_runs.select(
        "scrape_id", "scraped_at", *_path_column_if_present(parsed_runs), items
    ).select(
        *REPORT_ORDER,
        *_path_column_if_present(parsed_runs),
        "item.*",
        parse_timestamp_day("item.txn.date").alias("date"),
        parse_timestamp_day("item.txn.processedDate").alias("processed_date"),
    )


def flatten_transactions(transactions: DataFrame) -> DataFrame:
    """Flatten exploded transactions into typed top-level columns, keeping invalid rows."""
    return transactions.withColumns(
        {
            "purchased_at": parse_timestamp("txn.date"),
            "processed_at": parse_timestamp("txn.processedDate"),
        }
    ).selectExpr(
        "scrape_id",
        "txn_index",
        "account_number",
        "account_index",
        "txn.identifier",
        "purchased_at",
        "processed_at",
        "txn.type",
        "txn.status",
        "txn.description",
        "txn.chargedAmount AS charged_amount",
        "txn.originalAmount AS original_amount",
        "txn.originalCurrency AS original_currency",
        "try_cast(txn.installments.number AS int) AS installment_number",
        "txn.installments.total AS installment_total",
    )


def filter_recent_transactions(
    transactions: DataFrame, start: date, combine_installments: bool
) -> DataFrame:
    """Return transactions on or after `start`. With `combine_installments`, only a purchase's first payment is kept."""
    recent = transactions.filter(F.col("date") >= start)
    if combine_installments:
        recent = recent.filter(
            "txn.type = 'normal' OR (txn.type = 'installments' AND txn.installments.number = 1)"
        )
    return recent.selectExpr(
        "scrape_id",
        "account_number",
        "txn.identifier",
        "date",
        "txn.type",
        "txn.installments.total AS installment_total",
        "txn.originalAmount AS original_amount",
        "txn.chargedAmount AS charged_amount",
    )


def build_ledger_candidates(transactions: DataFrame, loaded_by: str) -> DataFrame:
    """Map valid transactions to `LEDGER_LINEAGE_SCHEMA` without deduplicating. `category` is null until labelled."""
    return (
        transactions.filter("problem IS NULL")
        .withColumn("loaded_by", F.lit(loaded_by))
        .selectExpr(
            "id",
            "txn.description",
            "txn.memo AS notes",
            "date",
            "processed_date",
            "txn.chargedAmount AS charged_amount",
            "txn.originalAmount AS original_amount",
            "CAST(NULL AS bigint) AS category",
            "txn.category AS category_raw",
            "account_number",
            "txn.type",
            "loaded_by",
            *REPORT_ORDER,
            *_path_column_if_present(transactions),
        )
    )


def get_rejected_runs(parsed_runs: DataFrame, source: str) -> DataFrame:
    """Return rejected runs with their payload. Empty runs are excluded because they need no repair."""
    return to_rejects(
        parsed_runs.filter("problem != 'empty'"), source, "run", "rejected_payload"
    )


def get_rejected_transactions(transactions: DataFrame, source: str) -> DataFrame:
    """Return the transactions that have a `problem`, serialized as JSON."""
    return to_rejects(
        transactions, source, "transaction", F.to_json("txn"), "txn_index"
    )


def finalize_parsed_runs(runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the output columns of parsed runs. Runs with a `problem` get `rejected_payload` instead of `accounts`."""
    return runs.selectExpr(
        "scrape_id",
        "scraped_at",
        *_path_column_if_present(runs),
        *columns,
        "problem",
        "IF(problem IS NULL, accounts, NULL) AS accounts",
        "IF(problem IS NULL, NULL, payload) AS rejected_payload",
    )


def _path_column_if_present(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name == "path"]

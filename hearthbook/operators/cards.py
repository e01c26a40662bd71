"""Parsing, data quality checks and load auditing for card collector payloads, which come in three layouts.

- accounts: {"accounts": [{"accountNumber": ..., "txns": [transaction]}]}
- transaction_list: [transaction], without an account
- account_list: [{"<account number>": {"accountNumber": ..., "index": ..., "txns": [transaction]}}]
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from hearthbook.functions.dates import to_utc_date
from hearthbook.functions.documents import has_key, is_valid_json, parse_json_strict
from hearthbook.operators.keyed import first_per_key
from hearthbook.operators.rejects import to_rejects
from hearthbook.operators.rows import first_failed_check, with_costly_column
from hearthbook.operators.transactions import (
    LEDGER_CHECKS,
    REPORT_ORDER,
    TRANSACTION_COUNT_EXPR,
    explode_transactions,
    finalize_parsed_runs,
    get_rejected_transactions,
)
from hearthbook.schemas import (
    CARD_ACCOUNT,
    DOUBLE,
    INSTALLMENTS,
    LONG,
    REPORTED_TRANSACTION,
    STRING,
    make_struct,
)
from hearthbook.workspace import materialize

SOURCE = "card"

ARCHIVE_SCHEMA = make_struct(
    identifier=STRING,
    scrape_id=LONG,
    account_number=STRING,
    type=STRING,
    status=STRING,
    date=STRING,
    processed_date=STRING,
    original_amount=DOUBLE,
    original_currency=STRING,
    charged_amount=DOUBLE,
    charged_currency=STRING,
    description=STRING,
    memo=STRING,
    category=STRING,
    installments=INSTALLMENTS,
)

_LEDGER_CHECKS = {"identifier": "txn.identifier IS NULL", **LEDGER_CHECKS}

# Data quality rules, mapping each rule name to its failure condition.
RUN_RULES = {
    "unreadable": "layout = 'unreadable'",
    "no_transactions": f"layout != 'unreadable' AND {TRANSACTION_COUNT_EXPR} = 0",
}
TRANSACTION_RULES = {
    "identifier": _LEDGER_CHECKS["identifier"],
    "description": _LEDGER_CHECKS["description"],
    "amounts": _LEDGER_CHECKS["amount"],
    "dates": _LEDGER_CHECKS["date"],
    "currency": "txn.originalCurrency IS NULL",
    "type": "(txn.type IN ('normal', 'installments')) IS NOT TRUE",
    "status": "(txn.status IN ('completed', 'pending')) IS NOT TRUE",
}


def parse_runs(runs: DataFrame) -> DataFrame:
    """Return one row per run with its `layout` and its `accounts`, normalized to one schema for all three layouts.

    Any other payload gets the layout 'unreadable', 'empty' or 'unknown' and a non-null `problem`. The common
    'accounts' layout is detected and parsed in a single scan of the payload.
    """
    is_object = F.startswith(F.btrim("payload", F.lit(" \t\r\n")), F.lit("{"))
    parsed_object = F.when(
        is_object,
        parse_json_strict("payload", make_struct(accounts=ArrayType(CARD_ACCOUNT))),
    )
    runs = with_costly_column(runs, "listed", parsed_object["accounts"])
    runs = with_costly_column(
        runs, "layout", F.nvl2("listed", F.lit("accounts"), _detect_layout("payload"))
    )
    transaction_list = F.struct(
        F.lit(None).cast(STRING).alias("accountNumber"),
        F.lit(None).cast(STRING).alias("index"),
        parse_json_strict("payload", ArrayType(REPORTED_TRANSACTION)).alias("txns"),
    )
    account_maps = F.array_compact(
        parse_json_strict("payload", ArrayType(MapType(STRING, CARD_ACCOUNT)))
    )
    accounts = F.coalesce(
        "listed",
        F.when(F.expr("layout = 'transaction_list'"), F.array(transaction_list)),
        F.when(
            F.expr("layout = 'account_list'"),
            F.flatten(F.transform(account_maps, F.map_values)),
        ),
    )
    runs = with_costly_column(runs, "accounts", accounts)
    problem = F.expr(
        "IF(layout IN ('unreadable', 'empty'), layout, IF(layout = 'unknown', 'unusable', NULL))"
    )
    return finalize_parsed_runs(runs.withColumn("problem", problem), ["layout"])


def _detect_layout(payload_col: str) -> Column:
    """Detect the layout from the keys of the JSON document or of its first element."""

    def matches_prefix(pattern: str) -> Column:
        return F.regexp_like(payload_col, F.lit(rf"\A\s*{pattern}"))

    first_element = F.get_json_object(payload_col, "$[0]")
    first_value = F.to_json(
        F.get(F.map_values(F.from_json(first_element, "map<string, variant>")), 0)
    )
    return (
        F.when(~is_valid_json(payload_col), "unreadable")
        .when(has_key(payload_col, "accounts"), "accounts")
        .when(matches_prefix(r"[\[{]\s*[\]}]"), "empty")
        .when(~matches_prefix(r"\[\s*\{"), "unknown")
        .when(has_key(first_element, "identifier"), "transaction_list")
        .when(has_key(first_value, "txns"), "account_list")
        .otherwise("unknown")
    )


def summarize_layouts(parsed_runs: DataFrame) -> DataFrame:
    """Return each run's layout and number of reported transactions."""
    return parsed_runs.selectExpr(
        "scrape_id", "layout", f"{TRANSACTION_COUNT_EXPR} AS transaction_count"
    )


def transactions(parsed_runs: DataFrame, keep_empty_runs: bool = False) -> DataFrame:
    """Return every reported transaction with its `problem`. Card transaction identifiers are unique and used as `id`."""
    reported = explode_transactions(parsed_runs, keep_empty_runs)
    return reported.withColumns(
        {"id": F.col("txn.identifier"), "problem": first_failed_check(_LEDGER_CHECKS)}
    )


def build_archive_rows(reported: DataFrame) -> DataFrame:
    """Deduplicate transactions by identifier, keeping the raw, unvalidated values of the first report."""
    identified = reported.filter("id IS NOT NULL").select(
        "id", "account_number", "txn", *REPORT_ORDER
    )
    return first_per_key(identified, ["id"], REPORT_ORDER).selectExpr(
        "id AS identifier",
        "scrape_id",
        "account_number",
        "txn.type",
        "txn.status",
        "txn.date",
        "txn.processedDate AS processed_date",
        "txn.originalAmount AS original_amount",
        "txn.originalCurrency AS original_currency",
        "txn.chargedAmount AS charged_amount",
        "txn.chargedCurrency AS charged_currency",
        "txn.description",
        "txn.memo",
        "txn.category",
        "txn.installments",
    )


def find_quality_failures(parsed_runs: DataFrame) -> DataFrame:
    """Return one reject record for each rule that a run or transaction violates."""
    runs = parsed_runs.withColumn("problem", F.explode(_violated_rules(RUN_RULES)))
    reported = transactions(parsed_runs).withColumn(
        "problem", F.explode(_violated_rules(TRANSACTION_RULES))
    )
    content = F.coalesce("rejected_payload", F.to_json("accounts"))
    return to_rejects(runs, SOURCE, "run", content).unionByName(
        get_rejected_transactions(reported, SOURCE)
    )


def _violated_rules(rules: dict[str, str]) -> Column:
    return F.array(
        *[F.when(F.expr(condition), rule) for rule, condition in rules.items()]
    )


def build_quality_report(parsed_runs: DataFrame) -> DataFrame:
    """Count the checked and failed runs or transactions for each rule."""

    def summarize_rules(df: DataFrame, rules: dict[str, str]) -> DataFrame:
        rule_structs = [
            f"named_struct('rule', '{rule}', 'checked_count', count(*), 'failed_count', count_if({condition}))"
            for rule, condition in rules.items()
        ]
        return df.selectExpr(f"array({', '.join(rule_structs)}) AS lines").select(
            F.inline("lines")
        )

    return summarize_rules(parsed_runs, RUN_RULES).unionByName(
        summarize_rules(transactions(parsed_runs), TRANSACTION_RULES)
    )


def audit_load(parsed_runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count, per run day, the transactions a load would reject, insert, ignore, or ignore despite a changed amount.

    Reports are pre-aggregated by id, amount and day, then joined to the retained amounts on both id and amount.
    This avoids join skew: even a frequently reported id matches only one row per day.
    """
    report_counts = materialize(
        transactions(parsed_runs, keep_empty_runs=True)
        .groupBy(
            to_utc_date("scraped_at").alias("run_day"),
            F.expr("IF(problem IS NULL, id, NULL) AS id"),
            F.expr("IF(problem IS NULL, txn.chargedAmount, NULL) AS amount"),
        )
        .agg(
            F.expr("count_if(coalesce(txn_index, 0) = 0) AS runs"),
            F.expr("count(txn_index) AS reports"),
            F.min(F.struct(*REPORT_ORDER)).alias("first_report"),
        )
    )
    retained_amounts = (
        first_per_key(report_counts.filter("id IS NOT NULL"), ["id"], ["first_report"])
        .join(ledger.select("id", "charged_amount"), "id", "left")
        .selectExpr(
            "id",
            "coalesce(charged_amount, amount) AS amount",
            "IF(charged_amount IS NULL, run_day, NULL) AS inserted_on",
            "true AS is_kept_amount",
        )
    )
    return (
        report_counts.join(retained_amounts, ["id", "amount"], "left")
        .withColumn("inserted", F.expr("IF(inserted_on = run_day, 1, 0)"))
        .groupBy("run_day")
        .agg(
            F.expr("sum(runs) AS run_count"),
            F.expr("sum(IF(id IS NULL, reports, 0)) AS invalid_count"),
            F.expr("sum(inserted) AS inserted_count"),
            F.expr("sum(IF(id IS NULL, 0, reports - inserted)) AS ignored_count"),
            F.expr(
                "sum(IF(id IS NULL OR is_kept_amount, 0, reports)) AS changed_count"
            ),
        )
    )

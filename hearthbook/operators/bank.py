"""Parse bank collector payloads into transactions keyed by content hash, balance readings and merged raw documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, VariantType

from hearthbook.functions.dates import format_date, parse_timestamp_day
from hearthbook.functions.documents import (
    RAW_NUMBER_SUFFIX,
    to_ascii_json_string,
    is_malformed_json,
    preserve_raw_numbers,
    parse_json_strict,
)
from hearthbook.operators.keyed import last_per_key
from hearthbook.operators.rejects import to_rejects, build_null_checks
from hearthbook.operators.rows import (
    first_failed_check,
    explode_with_position,
    with_costly_column,
)
from hearthbook.operators.schedule import bank_start
from hearthbook.operators.transactions import (
    LEDGER_CHECKS,
    TRANSACTION_COUNT_EXPR,
    explode_transactions,
    finalize_parsed_runs,
)
from hearthbook.schemas import (
    ACCOUNT_SUMMARY,
    BALANCES,
    DATE,
    LONG,
    REPORTED_TRANSACTION,
    STRING,
    TIMESTAMP,
    make_struct,
)

SOURCE = "bank"

# The fields that make up a transaction's content id, in the order in which they are hashed.
ID_FIELDS = ("chargedAmount", "date", "description", "identifier", "processedDate")
_NUMERIC_ID_FIELDS = ("chargedAmount", "identifier")

READING_ORDER = ("scraped_at", "scrape_id", "account_position")
_READING_NULL_CHECKS = build_null_checks(
    account=["account_number"],
    date=["date"],
    amount=["balance", "credit_limit", "credit_utilization"],
    currency=["balance_currency"],
)

# A merged document stores each top-level field, with its original nesting, along with the run that last updated it.
DOCUMENTS_SCHEMA = make_struct(
    document_key=STRING,
    start_date=DATE,
    account_number=STRING,
    fields=MapType(
        STRING, make_struct(scraped_at=TIMESTAMP, scrape_id=LONG, value=VariantType())
    ),
)
DOCUMENT_RUNS_SCHEMA = make_struct(
    scrape_id=LONG, scraped_at=TIMESTAMP, document_key=STRING
)
_DOCUMENT_COLUMNS = ("document_key", "start_date", "account_number")

_TRANSACTION_SCHEMA = make_struct(
    REPORTED_TRANSACTION,
    **{name + RAW_NUMBER_SUFFIX: STRING for name in _NUMERIC_ID_FIELDS},
)
_ACCOUNTS_SCHEMA = ArrayType(
    make_struct(
        accountNumber=STRING,
        index=STRING,
        summary=ACCOUNT_SUMMARY,
        txns=ArrayType(_TRANSACTION_SCHEMA),
    )
)


def parse_runs(runs: DataFrame, check_start: bool = True) -> DataFrame:
    """Parse each run into a row with `start`, `payload` and `accounts`. Skipped runs have the reason in `problem`."""
    document = parse_json_strict(
        preserve_raw_numbers("payload", _NUMERIC_ID_FIELDS),
        make_struct(accounts=_ACCOUNTS_SCHEMA),
    )
    checks = {
        "unreadable": is_malformed_json("payload", "document"),
        "unusable": "document.accounts IS NULL",
    }
    if check_start:
        checks = {"start_date": "start IS NULL", **checks}
    runs = with_costly_column(runs, "document", document).withColumn(
        "start", bank_start()
    )
    validated_runs = runs.select(
        "*", "document.accounts", first_failed_check(checks).alias("problem")
    )
    return finalize_parsed_runs(validated_runs, ["start", "payload"])


def extract_transactions(parsed_runs: DataFrame) -> DataFrame:
    """Return one row per reported transaction, with its first failed validation check in `problem`.

    Bank references are not unique, so `id` is a content hash.
    """
    return explode_transactions(parsed_runs).withColumns(
        {"id": _content_id(), "problem": first_failed_check(LEDGER_CHECKS)}
    )


def _content_id() -> Column:
    """Return the SHA-256 of the id fields as ASCII JSON. Stored ids depend on this exact format, so never change it."""
    json_members = [
        F.concat(F.lit(f'"{name}": '), _json_value(name)) for name in ID_FIELDS
    ]
    return F.sha2(
        F.concat(F.lit("{"), F.concat_ws(", ", *json_members), F.lit("}")), 256
    )


def _json_value(field_name: str) -> Column:
    """Serialize a field of `txn` as JSON: a number verbatim from the payload, a quoted string, or null."""
    field = F.col(f"txn.{field_name}")
    raw_number_columns = (
        [f"txn.{field_name}{RAW_NUMBER_SUFFIX}"]
        if field_name in _NUMERIC_ID_FIELDS
        else []
    )
    serialized = (
        to_ascii_json_string(field)
        if _TRANSACTION_SCHEMA[field_name].dataType == STRING
        else field.cast(STRING)
    )
    return F.coalesce(*raw_number_columns, serialized, F.lit("null"))


def summarize_content_ids(parsed_runs: DataFrame) -> DataFrame:
    """Count the occurrences and distinct accounts of each content id."""
    return (
        parsed_runs.select(F.inline_outer("accounts"))
        .select("accountNumber", explode_with_position("txns").alias("position", "txn"))
        .filter(
            " AND ".join(
                f"txn.{name} IS NOT NULL" for name in ID_FIELDS if name != "identifier"
            )
        )
        .select(
            _content_id().alias("id"),
            "txn.identifier",
            "txn.description",
            "accountNumber",
        )
        .groupBy("id", "identifier", "description")
        .agg(
            F.expr("count(*) AS occurrence_count"),
            F.expr("count(DISTINCT accountNumber) AS account_count"),
        )
    )


def extract_balance_readings(parsed_runs: DataFrame) -> DataFrame:
    """Return one balance reading per reported account. `problem` names the first missing value, if any.

    An account summary has no date of its own. It applies once all of its transactions are booked, so it is dated the
    day after the last one.
    """
    transaction_dates = F.transform("account.txns.date", parse_timestamp_day)
    return (
        parsed_runs.select(
            "scrape_id",
            "scraped_at",
            explode_with_position("accounts").alias("account_position", "account"),
        )
        .transform(
            with_costly_column, "date", F.date_add(F.array_max(transaction_dates), 1)
        )
        .selectExpr(
            "account.accountNumber AS account_number",
            "date",
            "account.summary.balance",
            "account.summary.creditLimit AS credit_limit",
            "account.summary.creditUtilization AS credit_utilization",
            "account.summary.balanceCurrency AS balance_currency",
            *READING_ORDER,
        )
        .withColumn("problem", first_failed_check(_READING_NULL_CHECKS))
    )


def get_rejected_readings(readings: DataFrame) -> DataFrame:
    """Return the incomplete readings as rejected records, serialized as JSON."""
    return to_rejects(
        readings,
        SOURCE,
        "balance",
        F.to_json(F.struct(*BALANCES.names)),
        "account_position",
    )


def runs_to_documents(parsed_runs: DataFrame) -> DataFrame:
    """Convert each run to a `DOCUMENTS_SCHEMA` document, keyed by its start date and first account.

    All top-level fields are preserved, including those no job uses. Runs that cannot be keyed have `problem` set.
    """
    fields = F.transform_values(
        parse_json_strict("payload", MapType(STRING, VariantType())),
        lambda _, value: F.struct("scraped_at", "scrape_id", value.alias("value")),
    )
    return (
        parsed_runs.withColumns(
            {
                "start_date": F.col("start"),
                "account_number": F.expr("get(accounts, 0).accountNumber"),
            }
        )
        .withColumn(
            "problem",
            F.expr("coalesce(problem, IF(account_number IS NULL, 'unusable', NULL))"),
        )
        .select(
            "scrape_id",
            "scraped_at",
            document_key(format_date("start_date"), "account_number").alias(
                "document_key"
            ),
            "start_date",
            "account_number",
            fields.alias("fields"),
            "problem",
            F.expr("IF(problem IS NULL, NULL, payload) AS rejected_payload"),
        )
    )


def document_key(*parts: Column | str) -> Column:
    """Return the SHA-256 of the comma-joined `parts`."""
    return F.sha2(F.concat_ws(",", *parts), 256)


def merge_documents(documents: DataFrame) -> DataFrame:
    """Merge documents by key, taking each field from the latest run that contained it, even if its value was null.

    Each field records its source run, which makes the merge order-independent and idempotent.
    """
    fields = documents.select(
        *_DOCUMENT_COLUMNS, F.explode("fields").alias("name", "field")
    )
    latest_fields = last_per_key(
        fields, [*_DOCUMENT_COLUMNS, "name"], ["field.scraped_at", "field.scrape_id"]
    )
    field_map = F.map_from_entries(F.collect_list(F.struct("name", "field")))
    return latest_fields.groupBy(*_DOCUMENT_COLUMNS).agg(field_map.alias("fields"))


def summarize_documents(documents: DataFrame, document_runs: DataFrame) -> DataFrame:
    """Summarize the contents and source runs of each merged document."""
    run_stats = document_runs.groupBy("document_key").agg(
        F.expr("count(*) AS run_count"),
        F.expr("max(struct(scraped_at, scrape_id)).scrape_id AS last_scrape_id"),
    )
    accounts_ddl = "array<struct<summary: struct<balance: double>, txns: array<struct<type: string>>>>"
    accounts = F.expr(
        f"try_variant_get(try_element_at(fields, 'accounts').value, '$', '{accounts_ddl}')"
    )
    summaries = with_costly_column(documents, "accounts", accounts).selectExpr(
        *_DOCUMENT_COLUMNS,
        "try_variant_get(try_element_at(fields, 'notice').value, '$', 'string') AS notice",
        "bigint(array_size(accounts)) AS account_count",
        f"{TRANSACTION_COUNT_EXPR} AS transaction_count",
        "get(accounts, 0).summary.balance AS balance",
    )
    return summaries.join(run_stats, "document_key").select(
        *_DOCUMENT_COLUMNS,
        "run_count",
        "last_scrape_id",
        "notice",
        "account_count",
        "transaction_count",
        "balance",
    )

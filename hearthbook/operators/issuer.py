"""Parse the card issuer's raw responses: a dashboard listing cards and a monthly statement of each card's vouchers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hearthbook.functions.dates import clamp_to_max_lookback, parse_day_first_date
from hearthbook.functions.documents import (
    is_malformed_json,
    json_object,
    parse_json_strict,
)
from hearthbook.operators.rejects import to_rejects, build_null_checks
from hearthbook.operators.rows import (
    first_failed_check,
    explode_with_position,
    with_costly_column,
)
from hearthbook.schemas import (
    DASHBOARD,
    DATE,
    DOUBLE,
    LONG,
    MONTH_STATEMENT,
    STRING,
    make_struct,
)

SOURCE = "issuer"

# Issuer-specific values: the success status, the two voided-voucher markers, the shekel spellings,
# and the Hebrew keyword ("payment") that identifies an installment.
STATUS_OK = "1"
VOIDED_DEAL_TYPE = "1"
VOIDED_NUMBER = "000000000"
SHEKEL, SHEKEL_SPELLINGS = "ILS", ('ש"ח', "NIS")
INSTALLMENT_KEYWORD = "תשלום"

# Maps each output column to its (domestic, outbound) source fields on a voucher.
_FIELD_PAIRS = {
    "voucher_number": ("voucherNumberRatz", "voucherNumberRatzOutbound"),
    "purchase_date": ("fullPurchaseDate", "fullPurchaseDateOutbound"),
    "description": ("fullSupplierNameHeb", "fullSupplierNameOutbound"),
    "deal_sum": ("dealSum", "dealSumOutbound"),
    "payment_sum": ("paymentSum", "paymentSumOutbound"),
}

_REQUIRED_SCHEMA = make_struct(
    identifier=LONG,
    date=DATE,
    processed_date=DATE,
    description=STRING,
    original_amount=DOUBLE,
    charged_amount=DOUBLE,
    currency=STRING,
)
TRANSACTION_SCHEMA = make_struct(
    _REQUIRED_SCHEMA,
    memo=STRING,
    type=STRING,
    installment_number=LONG,
    installment_total=LONG,
)
STATEMENTS_SCHEMA = make_struct(
    response_id=LONG, account_number=STRING, txns=ArrayType(TRANSACTION_SCHEMA)
)
_NULL_CHECKS = build_null_checks(
    account=["account_number"],
    identifier=["identifier"],
    date=["date", "processed_date"],
    description=["description"],
    amount=["original_amount", "charged_amount"],
    currency=["currency"],
)


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Return one row per response with the dashboard's `cards` and the statement's `vouchers` by index key.

    Either column is null if its payload is malformed or has a failure status; `problem` holds the reason.
    """
    parsed_df = responses_df.transform(
        with_costly_column, "board", parse_json_strict("dashboard", DASHBOARD)
    ).transform(
        with_costly_column,
        "statement",
        parse_json_strict("month_statement", MONTH_STATEMENT),
    )
    dashboard_ok, statement_ok = (
        f"{payload}.Header.Status <=> '{STATUS_OK}'"
        for payload in ("board", "statement")
    )
    vouchers_expr = """
        transform_values(statement.CardsTransactionsListBean, (index_key, card) -> flatten(transform(
            card.CurrentCardTransactions, part -> flatten(array_compact(array(part.txnIsrael, part.txnAbroad)))
        )))
    """
    checks = {
        "unreadable": is_malformed_json("dashboard", "board")
        | is_malformed_json("month_statement", "statement"),
        "unusable": f"NOT ({dashboard_ok} AND {statement_ok})",
    }
    return with_costly_column(parsed_df, "problem", first_failed_check(checks)).select(
        "response_id",
        clamp_to_max_lookback(parse_day_first_date("start_date"), "fetched_at").alias(
            "start"
        ),
        F.expr(
            f"IF({dashboard_ok}, board.DashboardMonthBean.cardsCharges, NULL) AS cards"
        ),
        F.expr(
            f"IF({statement_ok}, coalesce({vouchers_expr}, map()), NULL) AS vouchers"
        ),
        "problem",
        F.when(
            F.isnotnull("problem"), json_object("dashboard", "month_statement")
        ).alias("rejected_answers"),
    )


def extract_card_accounts(parsed_df: DataFrame) -> DataFrame:
    """Return one row per dashboard entry with its voucher count, which is null if the statement is invalid."""
    return (
        parsed_df.withColumn(
            "sizes",
            F.transform_values("vouchers", lambda _, vouchers: F.array_size(vouchers)),
        )
        .select(
            "response_id",
            "sizes",
            explode_with_position("cards").alias("entry_index", "card"),
        )
        .withColumns(
            {
                "card_index": _parse_unsigned_int("card.cardIndex", "int"),
                "processed_date": parse_day_first_date("card.billingDate"),
            }
        )
        .selectExpr(
            "response_id",
            "entry_index",
            "card_index",
            "card.cardNumber AS account_number",
            "processed_date",
            "nvl2(sizes, coalesce(try_element_at(sizes, concat('Index', card_index)), 0L), NULL) AS voucher_count",
        )
    )


def installments(parsed_df: DataFrame) -> DataFrame:
    """Return every non-voided voucher, classified as 'installments' or 'normal'. The dashboard is not used."""
    vouchers_df = parsed_df.selectExpr(
        "response_id",
        "explode(flatten(array_compact(map_values(vouchers)))) AS voucher",
    )
    return _parse_vouchers(vouchers_df).select(
        "response_id",
        "voucher_number",
        "memo",
        "type",
        "installment_number",
        "installment_total",
    )


def normalize_transactions(parsed_df: DataFrame) -> DataFrame:
    """Normalize each dashboard card's non-voided vouchers, with spending negative. `problem` names an invalid field."""
    card_index_expr = (
        r"try_cast(regexp_substr(card.cardIndex, r'\A[0-9]+\z') AS decimal(38))"
    )
    pairs_expr = f"""
        flatten(array_compact(transform(cards, card -> transform(
            try_element_at(vouchers, concat('Index', {card_index_expr})), voucher -> struct(card, voucher)
        ))))
    """
    vouchers_df = parsed_df.select(
        "response_id",
        "start",
        explode_with_position(F.expr(pairs_expr)).alias("position", "pair"),
    )
    normalized_df = _parse_vouchers(
        vouchers_df.select("response_id", "start", "position", "pair.*")
    ).withColumns(
        {
            "account_number": F.col("card.cardNumber"),
            "identifier": _parse_unsigned_int("voucher_number", "bigint"),
            "date": parse_day_first_date("purchase_date"),
            "processed_date": parse_day_first_date("card.billingDate"),
            "original_amount": F.expr("0 - deal_sum"),
            "charged_amount": F.expr("0 - payment_sum"),
            "currency": normalize_currency(F.col("voucher.currencyId")),
        }
    )
    return normalized_df.withColumn("problem", first_failed_check(_NULL_CHECKS))


def normalize_currency(currency: Column) -> Column:
    """Map the issuer's shekel spellings to the ISO code, leaving other currencies unchanged."""
    return F.when(currency.isin(*SHEKEL_SPELLINGS), SHEKEL).otherwise(currency)


def build_statements(normalized_df: DataFrame) -> DataFrame:
    """Collect valid transactions dated on or after `start` into an ordered array per response and account.

    The size of each group is bounded by the single response it came from.
    """
    sorted_txns = F.array_sort(
        F.collect_list(
            F.struct("position", F.struct(*TRANSACTION_SCHEMA.names).alias("txn"))
        )
    )
    valid_df = normalized_df.filter("problem IS NULL AND date >= start")
    return valid_df.groupBy("response_id", "account_number").agg(
        sorted_txns["txn"].alias("txns")
    )


def build_rejects(parsed_df: DataFrame, normalized_df: DataFrame) -> DataFrame:
    """Return reject records for failed responses and invalid vouchers."""
    response_rejects_df = to_rejects(
        parsed_df, SOURCE, "run", "rejected_answers", run_id="response_id"
    )
    voucher_rejects_df = to_rejects(
        normalized_df,
        SOURCE,
        "transaction",
        json_object("card", "voucher"),
        "position",
        "response_id",
    )
    return response_rejects_df.unionByName(voucher_rejects_df)


def _parse_vouchers(vouchers_df: DataFrame) -> DataFrame:
    """Drop voided vouchers, select the domestic or outbound fields, and parse installment details."""
    non_voided_df = vouchers_df.filter(
        f"""NOT (voucher.dealSumType <=> '{VOIDED_DEAL_TYPE}'
            OR voucher.voucherNumberRatz <=> '{VOIDED_NUMBER}'
            OR voucher.voucherNumberRatzOutbound <=> '{VOIDED_NUMBER}')"""
    )
    # This field is null, 0 or false on domestic vouchers. Only a non-zero amount marks a voucher as outbound.
    outbound_sum = F.expr(
        "try_cast(nullif(voucher.dealSumOutbound, 'false') AS double)"
    )
    numbers_expr = f"IF(contains(memo, '{INSTALLMENT_KEYWORD}'), regexp_extract_all(memo, '[0-9]+', 0), NULL) AS numbers"
    field_exprs = [
        f"IF(voucher.dealSumOutbound != 0, voucher.{outbound}, voucher.{domestic}) AS {name}"
        for name, (domestic, outbound) in _FIELD_PAIRS.items()
    ]
    return (
        non_voided_df.withColumn(
            "voucher", F.col("voucher").withField("dealSumOutbound", outbound_sum)
        )
        .selectExpr("*", *field_exprs, "coalesce(voucher.moreInfo, '') AS memo")
        .selectExpr("*", numbers_expr)
        .selectExpr(
            "* EXCEPT (numbers)",
            "IF(array_size(numbers) >= 2, 'installments', 'normal') AS type",
            "IF(array_size(numbers) >= 2, try_cast(numbers[0] AS bigint), NULL) AS installment_number",
            "IF(array_size(numbers) >= 2, try_cast(numbers[1] AS bigint), NULL) AS installment_total",
        )
    )


def _parse_unsigned_int(column: str, data_type: str) -> Column:
    """Cast a digits-only string to `data_type`, returning null for any other value."""
    return F.regexp_substr(column, F.lit(r"\A[0-9]+\z")).try_cast(data_type)

"""Explicit schemas for the input tables and their embedded JSON payloads."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def make_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a StructType from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Input tables.

LEDGER = make_struct(
    id=STRING,
    description=STRING,
    notes=STRING,
    date=DATE,
    processed_date=DATE,
    charged_amount=DOUBLE,
    original_amount=DOUBLE,
    category=LONG,
    category_raw=STRING,
    account_number=STRING,
    type=STRING,
)
CLEAN_TRANSACTIONS = make_struct(
    transaction_id=STRING,
    date=DATE,
    account_number=STRING,
    description=STRING,
    charged=DOUBLE,
    transaction_type=STRING,
    category_id=LONG,
    category=STRING,
    loaded_at=TIMESTAMP,
)
BALANCES = make_struct(
    account_number=STRING,
    date=DATE,
    balance=DOUBLE,
    credit_limit=DOUBLE,
    credit_utilization=DOUBLE,
    balance_currency=STRING,
)
CARD_RUNS = make_struct(
    scrape_id=LONG,
    scraped_at=TIMESTAMP,
    card_suffix=STRING,
    start_date=STRING,
    future_months=INT,
    payload=STRING,
)
BANK_RUNS = make_struct(
    scrape_id=LONG, scraped_at=TIMESTAMP, start_date=STRING, payload=STRING
)
ISSUER_RESPONSES = make_struct(
    response_id=LONG,
    fetched_at=TIMESTAMP,
    start_date=STRING,
    dashboard=STRING,
    month_statement=STRING,
)
PROVIDER_RESULT = make_struct(
    knowledge_graph=make_struct(title=STRING, type=STRING),
    organic_results=ArrayType(make_struct(title=STRING)),
    place_results=make_struct(title=STRING, type=STRING),
)
FEATURE_CACHE = make_struct(
    make_struct(cache_key=STRING, provider=STRING, update_date=TIMESTAMP),
    PROVIDER_RESULT,
)
PROVIDER_RESPONSES = make_struct(
    make_struct(fetch_id=LONG, fetched_at=TIMESTAMP, provider=STRING, cache_key=STRING),
    PROVIDER_RESULT,
)
MODEL_SCORES = make_struct(
    transaction_id=STRING, class_id=LONG, probability=DOUBLE, scored_at=TIMESTAMP
)
HOUSEHOLD_ACCOUNTS = make_struct(
    account_number=STRING, household_id=LONG, holder=STRING
)
CATEGORIES = make_struct(id=LONG, category=STRING, theme=STRING)
CATEGORY_KINDS = make_struct(category_id=LONG, kind=STRING)
DOMAIN_RULES = make_struct(
    rule_id=LONG, rule_set=STRING, term=STRING, replacement=STRING, category_id=LONG
)
EMBEDDINGS = make_struct(vec_id=LONG, embedding=ArrayType(FLOAT), label=INT)

TRAINING_EXTRACT = make_struct(
    id=STRING,
    processed_date=DATE,
    charged_amount=DOUBLE,
    description=STRING,
    category_name=STRING,
    category=LONG,
    category_raw=STRING,
    account_number=STRING,
)

# Card and bank collector payloads. `identifier` may be a number or a string, so it is parsed as a string.

INSTALLMENTS = make_struct(number=DOUBLE, total=INT)
REPORTED_TRANSACTION = make_struct(
    type=STRING,
    identifier=STRING,
    date=STRING,
    processedDate=STRING,
    originalAmount=DOUBLE,
    originalCurrency=STRING,
    chargedAmount=DOUBLE,
    chargedCurrency=STRING,
    description=STRING,
    memo=STRING,
    status=STRING,
    category=STRING,
    installments=INSTALLMENTS,
)
CARD_ACCOUNT = make_struct(
    accountNumber=STRING, index=STRING, txns=ArrayType(REPORTED_TRANSACTION)
)
ACCOUNT_SUMMARY = make_struct(
    balance=DOUBLE, creditLimit=DOUBLE, creditUtilization=DOUBLE, balanceCurrency=STRING
)

# Card issuer responses. `dealSumOutbound` may be a number or false, so it is parsed as a string.

VOUCHER = make_struct(
    dealSumType=STRING,
    currencyId=STRING,
    moreInfo=STRING,
    voucherNumberRatz=STRING,
    voucherNumberRatzOutbound=STRING,
    fullPurchaseDate=STRING,
    fullPurchaseDateOutbound=STRING,
    fullSupplierNameHeb=STRING,
    fullSupplierNameOutbound=STRING,
    dealSum=DOUBLE,
    dealSumOutbound=STRING,
    paymentSum=DOUBLE,
    paymentSumOutbound=DOUBLE,
)
VOUCHER_GROUP = make_struct(txnIsrael=ArrayType(VOUCHER), txnAbroad=ArrayType(VOUCHER))
DASHBOARD = make_struct(
    Header=make_struct(Status=STRING),
    DashboardMonthBean=make_struct(
        cardsCharges=ArrayType(
            make_struct(cardIndex=STRING, cardNumber=STRING, billingDate=STRING)
        )
    ),
)
MONTH_STATEMENT = make_struct(
    Header=make_struct(Status=STRING),
    CardsTransactionsListBean=MapType(
        STRING, make_struct(CurrentCardTransactions=ArrayType(VOUCHER_GROUP))
    ),
)

"""Point-in-time bank balances and their reconciliation against the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.money import from_cents, to_cents
from hearthbook.operators.as_of import FORWARD, join_as_of
from hearthbook.operators.keyed import first_per_key

# The value columns of a balance. They also break ties between same-day balances: the lowest in this order is kept.
BALANCE_COLUMNS = ("balance", "credit_limit", "credit_utilization", "balance_currency")


def with_last_balance(transactions: DataFrame, balances: DataFrame) -> DataFrame:
    """Add the account's latest balance as of each transaction's `date`, with its `balance_date` and `age_days`."""
    balance_history = balances.select(
        "account_number", F.col("date").alias("balance_date"), *BALANCE_COLUMNS
    )
    joined = join_as_of(
        transactions,
        balance_history,
        ["account_number"],
        "date",
        "balance_date",
        prefer=BALANCE_COLUMNS,
    )
    age_days = F.datediff("date", "balance_date").alias("age_days")
    return joined.select(
        *transactions.columns, "balance_date", age_days, *BALANCE_COLUMNS
    )


def month_end_balances(balances: DataFrame) -> DataFrame:
    """Return each account's latest balance at every month end, from its first month to the last month in the table.

    Ties on the same day go to the lowest balance. The history is deduplicated to one row per account and month,
    and each row is then forward-filled up to the account's next one, which avoids a range join.
    """
    newest_first = F.negative(F.unix_date("date"))
    closing_balances = first_per_key(
        balances.withColumn("month", F.trunc("date", "month")),
        ["account_number", "month"],
        [newest_first, *BALANCE_COLUMNS],
    )
    next_month = F.lead("month").over(
        Window.partitionBy("account_number").orderBy("month")
    )
    last_month = balances.select(F.trunc(F.max("date"), "month")).scalar()
    return (
        closing_balances.withColumn("holds_until", F.add_months(next_month, -1))
        .withColumn("holds_until", F.coalesce("holds_until", last_month))
        .withColumn(
            "month", F.explode(F.expr("sequence(month, holds_until, INTERVAL 1 MONTH)"))
        )
        .selectExpr(
            "account_number",
            "last_day(month) AS month_end",
            "date AS balance_date",
            "balance",
            "credit_limit",
            "balance_currency",
            "try_divide(100 * credit_utilization, credit_limit) AS utilization_pct",
        )
    )


def reconcile_balances(transactions: DataFrame, balances: DataFrame) -> DataFrame:
    """Reconcile the change between consecutive balances of an account with the transactions booked between them.

    A nonzero `unexplained_amount` suggests transactions that a collector missed or that were loaded twice. It is null
    if the currency changed. A balance is dated the day after its last transaction, so a period runs from `opening_date`
    (inclusive) to `closing_date` (exclusive). Ties on the same day go to the lowest balance.
    """
    account_window = Window.partitionBy("account_number").orderBy("date")
    periods = first_per_key(
        balances, ["account_number", "date"], BALANCE_COLUMNS
    ).select(
        "account_number",
        F.lag("date").over(account_window).alias("opening_date"),
        F.col("date").alias("closing_date"),
        F.lag("balance").over(account_window).alias("opening_balance"),
        F.col("balance").alias("closing_balance"),
        (
            F.lag("balance_currency").over(account_window) == F.col("balance_currency")
        ).alias("is_comparable"),
    )
    daily_totals = transactions.groupBy("account_number", "date").agg(
        F.expr("count(*) AS count"), F.sum(to_cents("charged_amount")).alias("cents")
    )
    closing_dates = balances.selectExpr("account_number", "date AS closing_date")
    period_totals = (
        join_as_of(
            daily_totals,
            closing_dates,
            ["account_number"],
            "date",
            "closing_date",
            inclusive=False,
            direction=FORWARD,
        )
        .groupBy("account_number", "closing_date")
        .agg(F.expr("sum(count) AS transaction_count"), F.expr("sum(cents) AS cents"))
    )
    unexplained_cents = (
        to_cents("closing_balance") - to_cents("opening_balance") - F.col("cents")
    )
    return (
        periods.filter("opening_date IS NOT NULL")
        .join(period_totals, ["account_number", "closing_date"], "left")
        .fillna(0, ["transaction_count", "cents"])
        .select(
            *periods.drop("is_comparable").columns,
            "transaction_count",
            from_cents("cents").alias("booked_amount"),
            F.when(F.col("is_comparable"), from_cents(unexplained_cents)).alias(
                "unexplained_amount"
            ),
        )
    )

"""Rolling purchase frequency and spend per account and merchant."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.money import to_cents
from hearthbook.operators.keyed import derive_per_distinct_value, join_salted
from hearthbook.operators.lookups import Lookups
from hearthbook.operators.merchants import with_normalized_name
from hearthbook.operators.rules import RuleBook

PERIOD_DAYS = 60

# `spent_bin` is the number of these edges at or below the period's spend.
SPEND_BIN_EDGES = (50, 100, 250, 500, 1000, 2500, 5000)

_GAP_BIN_EXPR = """
    CASE WHEN median_gap < 7 THEN '0-7' WHEN median_gap < 14 THEN '7-14' WHEN median_gap < 21 THEN '14-21'
         WHEN median_gap <= 28 THEN '21-28' WHEN median_gap > 28 THEN '>28' END
"""


def compute_purchase_cadence(
    ledger: DataFrame, rules: RuleBook, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute the trailing purchase count, spend and median gap in days per account, merchant and purchase date.

    Purchases are pre-aggregated by day, so a window frame holds at most `period_days` rows. Gaps between same-day
    purchases are always 0 and only need to be counted; the remaining gaps are collected and sorted.
    """
    daily_totals = (
        derive_per_distinct_value(
            ledger.filter("charged_amount < 0"),
            "description",
            partial(with_normalized_name, rules=rules),
        )
        .groupBy("account_number", "normalized", "date")
        .agg(
            F.count("*").alias("purchases"),
            F.sum(to_cents("charged_amount")).alias("cents"),
        )
        .withColumn("day_number", F.unix_date("date"))
    )
    rolling_window = (
        Window.partitionBy("account_number", "normalized")
        .orderBy("day_number")
        .rangeBetween(1 - period_days, 0)
    )
    rolling_stats = daily_totals.withColumns(
        {
            "purchase_count": F.sum("purchases").over(rolling_window),
            "period_cents": F.sum("cents").over(rolling_window),
            "days": F.sort_array(F.collect_list("day_number").over(rolling_window)),
        }
    ).selectExpr(
        "*",
        "-period_cents / 100 AS spent",
        "purchase_count - size(days) AS zero_gaps",
        "sort_array(transform(slice(days, 2, size(days)), (day, before) -> day - days[before])) AS other_gaps",
    )

    def gap_at(index: str) -> str:
        return f"IF({index} < zero_gaps, 0, get(other_gaps, int({index} - zero_gaps)))"

    median_expr = f"({gap_at('(purchase_count - 2) DIV 2')} + {gap_at('(purchase_count - 1) DIV 2')}) / 2"
    return rolling_stats.withColumn(
        "median_gap", F.expr(f"IF(purchase_count > 1, {median_expr}, NULL)")
    ).selectExpr(
        "account_number",
        "normalized",
        "date",
        "purchase_count",
        "spent",
        "median_gap",
        f"{_GAP_BIN_EXPR} AS gap_bin",
        " + ".join(f"int(spent >= {edge})" for edge in SPEND_BIN_EDGES)
        + " AS spent_bin",
    )


def with_cadence(
    rows: DataFrame, lookups: Lookups, account: str, name: str, day: str
) -> DataFrame:
    """Join the ledger's `purchase_count`, `gap_bin` and `spent_bin` on account, normalized merchant name and date.

    Rows with no matching purchase in the ledger get a count of 0 and null bins.
    """

    def build_join_key(*columns: str) -> Column:
        return F.struct(
            *[F.col(column).alias(f"part{i}") for i, column in enumerate(columns)]
        )

    cadence = compute_purchase_cadence(lookups.ledger, lookups.rules).select(
        build_join_key("account_number", "normalized", "date").alias("_purchase"),
        "purchase_count",
        "gap_bin",
        "spent_bin",
    )
    keyed_rows = rows.drop(*cadence.columns).withColumn(
        "_purchase", build_join_key(account, name, day)
    )
    return (
        join_salted(keyed_rows, cadence, "_purchase")
        .drop("_purchase")
        .fillna({"purchase_count": 0})
    )

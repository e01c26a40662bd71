"""End-to-end pipeline test on the sample tables, verifying every step downstream of the model against DuckDB."""

import shutil

import pyarrow.parquet as pq

from hearthbook.queries import budget_sql
from hearthbook.queries.budget import scrape_to_budget_refresh
from hearthbook.queries.collection_sql import BANK_LOAD, CARD_LOAD
from tests.support import query_duckdb

_MISMATCHES_SQL = f"""
WITH ledger AS (FROM ({CARD_LOAD}) UNION FROM ({BANK_LOAD})),
expected AS (
    SELECT clean, ledger.category AS label, coalesce(label IN (SELECT id FROM categories), false) AS hand_labelled,
           categories.category, accounts.household_id, {budget_sql.THEME_EXPR} AS theme,
           IF(kind IN ('income', 'expense'), kind, IF(charged_amount > 0, 'income', 'expense')) AS transaction_type,
           charged_amount
    FROM ledger FULL JOIN clean_transactions clean ON transaction_id = ledger.id
    LEFT JOIN categories ON categories.id = clean.category_id
    LEFT JOIN category_kinds ON category_kinds.category_id = clean.category_id
    LEFT JOIN household_accounts accounts ON accounts.account_number = ledger.account_number
)
SELECT count(*) FILTER (
           (clean.hand_labelled, clean.category_id, clean.category, clean.transaction_type, clean.charged,
            clean.month_to_date_expense, clean.household_id, clean.theme, clean.expense, clean.budget_limit, clean.diff)
           IS DISTINCT FROM
           (expected.hand_labelled, IF(expected.hand_labelled, label, clean.category_id), expected.category,
            expected.transaction_type, IF(expected.transaction_type = 'expense', -charged_amount, charged_amount),
            mart.month_to_date_expense, expected.household_id, expected.theme, report.expense, report.budget_limit,
            report.diff)),
       count(*) FILTER (clean.model_class IS NULL),
       count(clean.expense),
       avg((clean.model_class = label)::INT) FILTER (expected.hand_labelled)
FROM expected
LEFT JOIN ({budget_sql.EXPENSE_MART}) mart
       ON (mart.account_number, mart.datetime) = (clean.account_number, clean.date::VARCHAR)
      AND mart.category_id IS NOT DISTINCT FROM clean.category_id
LEFT JOIN ({budget_sql.BUDGET_REPORT}) report
       ON report.household_id = IF(clean.date BETWEEN '2024-06-01' AND '2024-06-20', expected.household_id, NULL)
      AND report.theme = expected.theme
"""


def test_every_ledger_row_reconciles_with_mart_and_budget_report(
    spark, data_dir, tmp_path
):
    folder = data_dir / "sf0.01"
    for table_path in folder.glob("*.parquet"):
        shutil.copyfile(table_path, tmp_path / table_path.name)
    pq.write_table(
        scrape_to_budget_refresh(spark, str(folder)).toArrow(),
        tmp_path / "clean_transactions.parquet",
    )
    ((mismatch_count, unscored_count, reported_count, accuracy),) = query_duckdb(
        tmp_path, _MISMATCHES_SQL
    )[1]
    assert (
        (mismatch_count, unscored_count) == (0, 0)
        and reported_count > 100
        and accuracy > 0.85
    )

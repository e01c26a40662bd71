from datetime import date

import pytest

from hearthbook.errors import ConfigError, InputError
from hearthbook.operators import mart
from hearthbook.operators.budget import DEFAULT_LIMITS
from hearthbook.plans.budget import (
    register_mart_views,
    build_mart,
    refresh_mart,
    report_budget,
    report_drilldown,
)
from hearthbook.queries import budget as queries
from hearthbook.schemas import CLEAN_TRANSACTIONS
from tests.builders import CATEGORIES, HOUSEHOLDS, at, expense
from tests.support import frame, values

REPORT_DATE = date(2024, 6, 20)


def test_strict_staging_drops_uncategorized_income(spark):
    rows = [
        expense("2024-06-01", 1, None, transaction_type="income"),
        expense("2024-06-01", 2, None),
    ]
    transactions = frame(
        spark, CLEAN_TRANSACTIONS, [*rows, expense("2024-06-01", 3, 41)]
    )
    assert values(mart.stage_expenses(transactions), "charged") == [1, 2]
    assert values(mart.stage_expenses(transactions, strict=True), "charged") == [2]


def test_mart_stages_are_registered_as_views(spark, make_warehouse):
    rows = [
        expense("2024-05-31", 1.1),
        expense("2024-06-01", 0.1),
        expense("2024-06-03", 0.2),
    ]
    stages = register_mart_views(make_warehouse(clean_transactions=rows))
    assert list(stages) == [
        "staged_expenses",
        "daily_expenses",
        "expense_days",
        "running_totals",
        "expense_mart",
    ]
    assert values(spark.sql("FROM expense_mart SELECT *"), "month_to_date_expense") == [
        0.1,
        0.3,
        1.1,
    ]


def test_rebuild_overwrites_entire_mart(spark, make_warehouse):
    warehouse = make_warehouse(clean_transactions=[expense("2024-05-01", 1)])
    build_mart(warehouse)
    build_mart(warehouse, frame(spark, CLEAN_TRANSACTIONS, [expense("2024-06-01", 2)]))
    assert values(warehouse.expense_mart.read(), "yearmonth") == ["2024-06"]


def test_incremental_refresh_matches_rebuild_and_writes_only_affected_partitions(
    make_warehouse,
):
    late_arrival = {"loaded_at": at("2024-06-05")}
    rows = [
        expense("2024-04-02", 1),
        expense("2024-05-02", 2),
        expense("2024-05-20", 4),
    ]
    rows += [
        expense("2024-05-10", 8, **late_arrival),
        expense("2024-05-10", None, None, account_number=None, **late_arrival),
    ]
    warehouse = make_warehouse(clean_transactions=rows)
    transactions = warehouse.sources.table("clean_transactions")
    table = warehouse.expense_mart
    build_mart(warehouse, transactions.filter("loaded_at < '2024-06-01'"))
    old_files = set(table.read().inputFiles())

    changes = refresh_mart(transactions, warehouse, at("2024-06-01"))
    assert values(changes, "datetime", "change_kind", "old_expense", "new_expense") == [
        ("2024-05-10", "insert", None, None),
        ("2024-05-10", "insert", None, 10),
        ("2024-05-20", "update", 6, 14),
    ]
    assert all(
        "yearmonth=2024-05" in file
        for file in set(table.read().inputFiles()) ^ old_files
    )
    assert refresh_mart(transactions, warehouse, at("2024-06-01")).isEmpty()
    assert refresh_mart(transactions, warehouse, at("2030-01-01")).isEmpty()
    assert values(table.read()) == values(mart.expense_mart(transactions))


def test_report_writes_messages_and_expenses_to_outbox(make_warehouse):
    rows = [
        expense("2024-06-02", 100),
        expense("2024-06-20", 50),
        expense("2024-06-21", 7),
    ]
    rows.append(expense("2024-06-03", 5, category_id=25))
    warehouse = make_warehouse(
        clean_transactions=rows, categories=CATEGORIES, household_accounts=HOUSEHOLDS
    )
    limits = DEFAULT_LIMITS | {"groceries": 310}
    report = report_budget(
        warehouse.sources.table("clean_transactions"), warehouse, REPORT_DATE, limits
    )

    assert values(report, "theme", "expense", "diff") == [
        ("groceries", 150, 160),
        ("holidays", 5, None),
    ]
    assert values(warehouse.read("outbox/2024-06-20/messages"), "position", "text") == [
        (
            1,
            f"Daily status :: 2024-06-20\n\ntotal\n\n{'▓' * 10}{'░' * 10}\n\n155.0 ₪ / 310.0 ₪ (50.0%)",
        ),
        (3, f"groceries\n\n{'▓' * 9}{'░' * 11}\n\n150.0 ₪ / 310.0 ₪ (48.4%)"),
        (8, "holidays\n\n5.0 ₪"),
    ]
    assert values(warehouse.read("outbox/2024-06-20/expenses"), "charged") == [
        5,
        50,
        100,
    ]


def test_report_rebuilds_only_reporting_month(spark, make_warehouse):
    warehouse = make_warehouse(
        clean_transactions=[expense("2024-05-02", 1), expense("2024-06-02", 2)]
    )
    build_mart(warehouse)
    corrected_df = frame(
        spark, CLEAN_TRANSACTIONS, [expense("2024-05-02", 4), expense("2024-06-30", 8)]
    )
    report_budget(corrected_df, warehouse, REPORT_DATE)
    assert values(warehouse.expense_mart.read(), "yearmonth", "daily_cents") == [
        ("2024-05", 100),
        ("2024-06", 800),
    ]


def test_theme_drilldown_is_paginated_with_heading_on_each_page(make_warehouse):
    rows = [
        expense("2024-06-02", 1.25, description="two\nlines"),
        expense("2024-06-03", 5),
        expense("2024-06-03", 5),
    ]
    tables = {"categories": CATEGORIES, "household_accounts": HOUSEHOLDS}
    warehouse = make_warehouse(
        clean_transactions=[*rows, expense("2024-06-04", 9, 17)], **tables
    )
    report_drilldown(
        warehouse.sources.table("clean_transactions"),
        warehouse,
        REPORT_DATE,
        2,
        "groceries",
    )
    assert values(warehouse.read("outbox/2024-06-20/drilldown-groceries")) == [
        (
            1,
            "groceries",
            1,
            2,
            2,
            " פירוטgroceries\n" + "\n - 03/06\t <b>corner shop</b> \t\t5.0₪" * 2,
        ),
        (
            1,
            "groceries",
            2,
            2,
            1,
            " פירוטgroceries\n\n - 02/06\t <b>two\nlines</b> \t\t1.3₪",
        ),
        (2, "groceries", 1, 1, 0, "לא נמצאו פרטים עבור groceries"),
    ]


@pytest.mark.parametrize("column", ["category_id", "account_number"])
def test_report_rejects_missing_required_column(make_warehouse, column):
    warehouse = make_warehouse()
    with pytest.raises(InputError, match=column):
        report_budget(
            warehouse.sources.table("clean_transactions").drop(column),
            warehouse,
            REPORT_DATE,
        )


def test_report_rejects_negative_limit(make_warehouse):
    warehouse = make_warehouse()
    with pytest.raises(ConfigError):
        report_budget(
            warehouse.sources.table("clean_transactions"),
            warehouse,
            REPORT_DATE,
            {"fixed": -1},
        )


def test_month_to_date_queries_return_sorted_rows(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    snapshot = [
        (row.account_number, row.category)
        for row in queries.mtd_snapshot(spark, input_dir).collect()
    ]
    assert snapshot == sorted(snapshot)
    rows = queries.mtd_expense_rows(spark, input_dir).collect()
    sort_keys = [
        (-row.date.toordinal(), row.category or "", row.account_number or "")
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)

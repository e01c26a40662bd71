import uuid
from dataclasses import replace

import pytest

from hearthbook.errors import ConfigError, InputError, NotFoundError
from hearthbook.operators import mart
from hearthbook.plans.publishing import publish_mart, reconcile_mart
from hearthbook.queries import budget_sql
from hearthbook.schemas import CARD_RUNS, CLEAN_TRANSACTIONS, LEDGER
from hearthbook.sources.catalog import Catalog
from tests.builders import expense, run
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_executed_plan_nodes,
    frame,
    values,
    write_sources,
)


@pytest.fixture
def schemas(spark, tmp_path):
    names = [f"{prefix}_{uuid.uuid4().hex}" for prefix in ("finance", "reporting")]
    for name in names:
        spark.sql(f"CREATE SCHEMA {name} LOCATION '{tmp_path / name}'")
    return names


def test_published_stages_match_reference_sql_and_support_filter_pushdown(
    spark, schemas, tmp_path
):
    folder, (finance, reporting) = (
        write_sources(tmp_path / "sources", generate_edge_case_tables(seed=3)),
        schemas,
    )
    Catalog(spark, folder).table("clean_transactions").write.saveAsTable(
        f"{finance}.clean"
    )
    spark.sql(
        f"CREATE VIEW {finance}.shown AS SELECT * EXCEPT (loaded_at) FROM {finance}.clean"
    )
    publish_mart(spark, f"{finance}.shown", reporting)
    sql_by_stage = {
        "staging": budget_sql.EXPENSE_STAGING,
        "daily": budget_sql.DAILY_EXPENSES,
        "days": budget_sql.EXPENSE_DAYS,
        "mart": budget_sql.EXPENSE_MART,
    }
    for stage, sql in sql_by_stage.items():
        assert_matches_sql(spark.sql(f"SELECT * FROM {reporting}.{stage}"), folder, sql)
    monthly_totals_df = reconcile_mart(spark, reporting).filter("yearmonth IS NOT NULL")
    assert set(
        values(
            monthly_totals_df,
            "staging_total = daily_total AND daily_total = mart_total",
        )
    ) == {True}

    scan = get_executed_plan_nodes(
        spark.table(f"{reporting}.mart")
        .filter("account_number = '4417'")
        .hint("rebalance")
    )[0]
    assert (
        "EqualTo(account_number,4417)"
        in scan.inputPlan().collectLeaves().head().metadata().apply("PushedFilters")
    )


def test_republishing_from_temp_view_overwrites_stages(spark, schemas):
    for charged in (5.0, 7.0):
        frame(
            spark, CLEAN_TRANSACTIONS, [expense("2024-06-02", charged)]
        ).createOrReplaceGlobalTempView("fresh")
        publish_mart(spark, "global_temp.fresh", schemas[1])
        assert values(spark.table(f"{schemas[1]}.mart"), "month_to_date_expense") == [
            charged
        ]


def test_invalid_sources_are_rejected_before_publishing(spark, schemas):
    (finance, reporting), empty_df = schemas, frame(spark, CLEAN_TRANSACTIONS, [])
    empty_df.drop("charged").write.saveAsTable(f"{finance}.narrow")
    spark.sql(
        f"CREATE VIEW {finance}.staging AS SELECT *, 1D AS charged FROM {finance}.narrow"
    )
    spark.sql(
        f"CREATE VIEW {finance}.mistyped AS SELECT *, array(1) AS charged FROM {finance}.narrow"
    )
    expected_errors = {
        "absent": NotFoundError,
        "narrow": InputError,
        "mistyped": InputError,
        "narrow; SELECT 1": ConfigError,
    }
    for name, error in expected_errors.items():
        with pytest.raises(error):
            publish_mart(spark, f"{finance}.{name}", reporting)
    with pytest.raises(ConfigError, match="would replace"):
        publish_mart(spark, f"{finance}.staging", finance)
    assert not spark.catalog.tableExists(f"{reporting}.staging")

"""Check that every query with an exact SQL equivalent returns the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthbook.queries import (
    budget,
    budget_sql,
    collection,
    collection_sql,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    merchants,
    merchants_sql,
    predictions,
    predictions_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_selected_parameters,
    settings,
    write_sources,
)

SQL_BY_QUERY = {
    collection.card_load: collection_sql.CARD_LOAD,
    collection.card_backfill: collection_sql.CARD_BACKFILL,
    collection.card_backfill_audit: collection_sql.CARD_BACKFILL_AUDIT,
    collection.card_archive_load: collection_sql.CARD_ARCHIVE_LOAD,
    collection.bank_load: collection_sql.BANK_LOAD,
    collection.bank_balance_load: collection_sql.BANK_BALANCE_LOAD,
    collection.bank_document_upsert: collection_sql.BANK_DOCUMENT_UPSERT,
    collection.daily_collection_run: collection_sql.DAILY_COLLECTION_RUN,
    collection.issuer_statement_load: collection_sql.ISSUER_STATEMENT_LOAD,
    collection.card_transactions_flatten: collection_sql.CARD_TRANSACTIONS_FLATTEN,
    collection.card_quality_report: collection_sql.CARD_QUALITY_REPORT,
    collection.quarantine_summary: collection_sql.QUARANTINE_SUMMARY,
    collection.scrape_layout_detect: collection_sql.SCRAPE_LAYOUT_DETECT,
    collection.card_load_audit: collection_sql.CARD_LOAD_AUDIT,
    collection.combined_installments_filter: collection_sql.COMBINED_INSTALLMENTS_FILTER,
    collection.bank_transaction_id: collection_sql.BANK_TRANSACTION_ID,
    collection.scrape_run_parameters: collection_sql.SCRAPE_RUN_PARAMETERS,
    collection.scrape_month_plan: collection_sql.SCRAPE_MONTH_PLAN,
    collection.issuer_card_accounts: collection_sql.ISSUER_CARD_ACCOUNTS,
    collection.issuer_installments: collection_sql.ISSUER_INSTALLMENTS,
    collection.balance_as_of_month_end: collection_sql.BALANCE_AS_OF_MONTH_END,
    collection.transaction_balance_as_of: collection_sql.TRANSACTION_BALANCE_AS_OF,
    collection.balance_reconciliation: collection_sql.BALANCE_RECONCILIATION,
    budget.expense_staging: budget_sql.EXPENSE_STAGING,
    budget.daily_expenses: budget_sql.DAILY_EXPENSES,
    budget.expense_days: budget_sql.EXPENSE_DAYS,
    budget.expense_mart_build: budget_sql.EXPENSE_MART,
    budget.expense_mart_refresh: budget_sql.EXPENSE_MART_REFRESH,
    budget.mtd_snapshot: budget_sql.MTD_SNAPSHOT,
    budget.mtd_expense_rows: budget_sql.MTD_EXPENSE_ROWS,
    budget.budget_report: budget_sql.BUDGET_REPORT,
    budget.budget_totals: budget_sql.BUDGET_TOTALS,
    budget.budget_progress_messages: budget_sql.BUDGET_PROGRESS_MESSAGES,
    budget.budget_outbox_messages: budget_sql.BUDGET_OUTBOX_MESSAGES,
    budget.theme_drilldown: budget_sql.THEME_DRILLDOWN,
    budget.theme_drilldown_messages: budget_sql.THEME_DRILLDOWN_MESSAGES,
    budget.budget_weekly_history: budget_sql.BUDGET_WEEKLY_HISTORY,
    merchants.merchant_name_normalize: merchants_sql.MERCHANT_NAME_NORMALIZE,
    merchants.merchant_word_frequencies: merchants_sql.MERCHANT_WORD_FREQUENCIES,
    merchants.merchant_name_search: merchants_sql.MERCHANT_NAME_SEARCH,
    merchants.merchant_label_conflicts: merchants_sql.MERCHANT_LABEL_CONFLICTS,
    merchants.search_cache_misses: merchants_sql.SEARCH_CACHE_MISSES,
    merchants.search_enrichment: merchants_sql.SEARCH_ENRICHMENT,
    merchants.place_enrichment: merchants_sql.PLACE_ENRICHMENT,
    merchants.feature_cache_fill: merchants_sql.FEATURE_CACHE_FILL,
    merchants.place_cache_fill: merchants_sql.PLACE_CACHE_FILL,
    merchants.business_type_normalize: merchants_sql.BUSINESS_TYPE_NORMALIZE,
    merchants.transaction_features: merchants_sql.TRANSACTION_FEATURES,
    merchants.purchase_cadence: merchants_sql.PURCHASE_CADENCE,
    merchants.nearest_category: merchants_sql.NEAREST_CATEGORY,
    merchants.history_rule_match: merchants_sql.HISTORY_RULE_MATCH,
    merchants.history_rule_audit: merchants_sql.HISTORY_RULE_AUDIT,
    datasets.scoring_extract: datasets_sql.SCORING_EXTRACT,
    datasets.training_extract_newest: datasets_sql.TRAINING_EXTRACT_NEWEST,
    datasets.recent_labelled_extract: datasets_sql.RECENT_LABELLED_EXTRACT,
    datasets.training_set_clean: datasets_sql.TRAINING_SET_CLEAN,
    datasets.feature_drift: datasets_sql.FEATURE_DRIFT,
    datasets.feature_associations: datasets_sql.FEATURE_ASSOCIATIONS,
    predictions.rule_cascade: predictions_sql.RULE_CASCADE,
    predictions.rule_hit_report: predictions_sql.RULE_HIT_REPORT,
    predictions.rule_fusion: predictions_sql.RULE_FUSION,
    predictions.rule_switch_comparison: predictions_sql.RULE_SWITCH_COMPARISON,
    predictions.prediction_postprocess: predictions_sql.FINAL_PREDICTIONS,
    predictions.spend_with_predicted_categories: predictions_sql.SPEND_WITH_PREDICTED_CATEGORIES,
    predictions.top_classes: predictions_sql.TOP_CLASSES,
    evaluation.prediction_coverage: evaluation_sql.PREDICTION_COVERAGE,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.classification_intervals: evaluation_sql.CLASSIFICATION_INTERVALS,
    evaluation.prediction_errors: evaluation_sql.PREDICTION_ERRORS,
    evaluation.watched_category_errors: evaluation_sql.WATCHED_CATEGORY_ERRORS,
    evaluation.precise_class_coverage: evaluation_sql.PRECISE_CLASS_COVERAGE,
    evaluation.precise_class_errors: evaluation_sql.PRECISE_CLASS_ERRORS,
    evaluation.confusable_categories: evaluation_sql.CONFUSABLE_CATEGORIES,
    evaluation.confidence_extremes: evaluation_sql.CONFIDENCE_EXTREMES,
    evaluation.segment_performance: evaluation_sql.SEGMENT_PERFORMANCE,
    evaluation.probability_quality_report: evaluation_sql.PROBABILITY_QUALITY_REPORT,
    evaluation.evaluation_row_index: evaluation_sql.EVALUATION_ROW_INDEX,
    evaluation.label_noise_matrix: evaluation_sql.LABEL_NOISE_MATRIX,
    profiling.ledger_column_profile: profiling_sql.LEDGER_COLUMN_PROFILE,
    streams.card_load_stream: streams_sql.STREAMED_CARD_ROWS,
    streams.bank_balance_stream: streams_sql.CURRENT_BALANCES,
    streams.daily_expenses_stream: streams_sql.DAILY_TOTALS,
    streams.expense_mart_stream: budget_sql.EXPENSE_MART,
    streams.budget_breach_stream: streams_sql.BUDGET_BREACHES,
    streams.feature_cache_upsert_stream: streams_sql.MERGED_FEATURE_CACHE,
}

STREAMING_QUERIES = [
    query for query in SQL_BY_QUERY if query.__module__ == streams.__name__
]


def compare_queries_concurrently(request, spark, folder):
    """Concurrently compare the queries of the selected tests that use this fixture with their reference SQL.

    Return one future per query, so that each test reports its own result.
    """

    def compare(query):
        assert_matches_sql(query(spark, folder), folder, SQL_BY_QUERY[query])

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            query: pool.submit(compare, query)
            for query in get_selected_parameters(request, "query")
        }


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, data_dir):
    return compare_queries_concurrently(request, spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def odd_outcomes(request, spark, odd_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        return compare_queries_concurrently(request, spark, odd_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_tables(sample_outcomes, query):
    sample_outcomes[query].result()


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_edge_cases_in_non_utc_time_zone(odd_outcomes, query):
    odd_outcomes[query].result()

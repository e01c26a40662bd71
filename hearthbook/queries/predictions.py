"""Queries that apply classification rules, standalone or combined with an external classifier's scores."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.config import Config
from hearthbook.operators import predictions
from hearthbook.operators.examples import get_labelled_rows
from hearthbook.operators.features import with_features
from hearthbook.plans.scoring import (
    store_outside_predictions,
    with_external_predictions,
)
from hearthbook.queries.warehouses import create_temporary_warehouse
from hearthbook.sources.catalog import Catalog


def rule_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the highest-priority matching classification rule for each ledger row, if any."""
    return _apply_rule_cascade(Catalog(spark, sf_dir)).select(
        "id", "rule_set", "rule_id", "rule_class"
    )


def rule_hit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each classification rule's hit count and agreement with manual labels."""
    catalog = Catalog(spark, sf_dir)
    return predictions.count_rule_hits(
        _apply_rule_cascade(catalog),
        catalog.table("domain_rules"),
        catalog.table("categories"),
    )


def rule_fusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine classifier probabilities and rules into one class and confidence per scored transaction."""
    catalog = Catalog(spark, sf_dir)
    scored_df = with_external_predictions(
        catalog.table("credit_transaction"),
        catalog.table("model_scores"),
        catalog.lookups,
    )
    fused_df = predictions.fuse_with_rules(scored_df, catalog.rules)
    return fused_df.select(
        "id", "model_class", "model_probability", "fused_class", "proba", "changed"
    )


def rule_switch_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an ablation of rules and class withholding, reporting gains and losses per true category."""
    catalog = Catalog(spark, sf_dir)
    labelled_df = get_labelled_rows(
        catalog.table("credit_transaction"), catalog.table("categories")
    )
    scored_df = with_external_predictions(
        labelled_df, catalog.table("model_scores"), catalog.lookups, also=["category"]
    )
    return predictions.run_scoring_ablation(scored_df, catalog.rules, Config().scoring)


def prediction_postprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return the final predictions with their features, withholding low-precision classes."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    store_outside_predictions(warehouse.sources.table("model_scores"), warehouse)
    return warehouse.predictions.read().select(
        "id", "features", "predicted_category", "proba", "overruled"
    )


def spend_with_predicted_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly spend by household and category, using predictions where manual labels are missing."""
    catalog = Catalog(spark, sf_dir)
    ledger_df = catalog.table("credit_transaction")
    categories_df = catalog.table("categories")
    unlabelled_df = predictions.get_unlabelled_rows(ledger_df, categories_df)
    scored_df = with_external_predictions(
        unlabelled_df, catalog.table("model_scores"), catalog.lookups
    )
    predictions_df = predictions.finalize_predictions(scored_df, catalog.rules)
    categorized_df = predictions.with_best_category(
        ledger_df, predictions_df, categories_df
    )
    return predictions.aggregate_monthly_spending(
        categorized_df, catalog.table("household_accounts")
    )


def top_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most probable categories for each scored transaction."""
    catalog = Catalog(spark, sf_dir)
    return predictions.get_top_classes(
        catalog.table("model_scores"), catalog.table("categories")
    )


def _apply_rule_cascade(catalog: Catalog) -> DataFrame:
    features_df = with_features(
        catalog.table("credit_transaction"), catalog.lookups, Config()
    )
    return predictions.with_matching_rule(features_df, catalog.rules)

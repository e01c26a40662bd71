"""Queries for merchant normalization, provider enrichment and feature engineering."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthbook.config import Config
from hearthbook.operators import cadence, enrichment, merchants, similarity
from hearthbook.operators.features import with_features
from hearthbook.operators.keyed import derive_per_distinct_value
from hearthbook.plans.enrichment import fill_cache
from hearthbook.plans.merchants import (
    audit_history_rules,
    find_similar_merchants,
    match_history_rules,
)
from hearthbook.plans.training import prepare_period_examples
from hearthbook.queries.settings import SEARCH_TERM, TRAINING_PERIOD
from hearthbook.queries.warehouses import create_temporary_warehouse
from hearthbook.sources.catalog import Catalog


def merchant_name_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct merchant description with its normalized name and brand."""
    catalog = Catalog(spark, sf_dir)
    return merchants.summarize_merchant_names(
        catalog.table("credit_transaction"), catalog.rules
    )


def merchant_word_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute word frequencies over distinct merchant names to identify candidate brands and stop words."""
    catalog = Catalog(spark, sf_dir)
    return merchants.compute_word_frequencies(
        catalog.table("credit_transaction"), catalog.rules
    )


def merchant_name_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find merchant names containing the search term, to preview a rule before adding it."""
    catalog = Catalog(spark, sf_dir)
    return merchants.search_names(
        catalog.table("credit_transaction"), catalog.rules, SEARCH_TERM
    )


def merchant_label_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find merchants with conflicting manual labels."""
    catalog = Catalog(spark, sf_dir)
    return merchants.find_label_conflicts(
        catalog.table("credit_transaction"), catalog.table("categories"), catalog.rules
    )


def search_cache_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger's search queries that are missing from the feature cache."""
    catalog = Catalog(spark, sf_dir)
    return enrichment.find_cache_misses(
        catalog.table("credit_transaction"), catalog.table("feature_cache")
    )


def search_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each distinct description with the business name and type from search, applying rule overrides."""
    catalog = Catalog(spark, sf_dir)
    descriptions_df = (
        catalog.table("credit_transaction").select("description").distinct()
    )
    return enrichment.with_business_info(
        descriptions_df, catalog.answers, catalog.rules
    )


def place_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each transaction with the place name and type from the places provider."""
    catalog = Catalog(spark, sf_dir)
    with_place = partial(enrichment.with_place, answers=catalog.answers)
    enriched_df = derive_per_distinct_value(
        catalog.table("credit_transaction"), "description", with_place
    )
    return enriched_df.selectExpr(
        "id", "place_source AS source", "place_name", "place_type"
    )


def feature_cache_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the feature cache with search responses for the ledger and return the updated cache."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    fill_cache(warehouse, enrichment.SEARCH)
    cache_df = warehouse.feature_cache.read()
    return cache_df.selectExpr(
        *enrichment.CACHE_KEY,
        "fetch_count IS NOT NULL AS is_new",
        *enrichment.FLAT_RESPONSE_EXPRS
    )


def place_cache_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the places cache for the ledger and return each merchant's status: cached, added or unanswered."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    initial_cache_df = warehouse.feature_cache.read()
    fill_cache(warehouse, enrichment.PLACES)
    return enrichment.get_place_cache_status(
        warehouse.ledger.read(), warehouse.feature_cache.read(), initial_cache_df
    )


def business_type_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map provider business types to canonical types."""
    catalog = Catalog(spark, sf_dir)
    return enrichment.normalize_business_types(
        catalog.table("feature_cache"), catalog.rules
    )


def transaction_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the classifier features for each ledger row."""
    catalog, config = Catalog(spark, sf_dir), Config()
    features_df = with_features(
        catalog.table("credit_transaction"), catalog.lookups, config
    )
    return features_df.select("id", *config.training.features)


def purchase_cadence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute purchase frequency and spend per account and merchant over a trailing 60-day window."""
    catalog = Catalog(spark, sf_dir)
    return cadence.compute_purchase_cadence(
        catalog.table("credit_transaction"), catalog.rules
    )


def nearest_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the category with the most similar centroid for each embedding."""
    return similarity.find_nearest_category(Catalog(spark, sf_dir).table("embeddings"))


def semantic_category_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a category for each merchant based on the words in its name and business type."""
    catalog = Catalog(spark, sf_dir)
    ledger_df = catalog.table("credit_transaction")
    categories_df = catalog.table("categories")
    return similarity.match_categories_by_similarity(
        ledger_df, categories_df, catalog.lookups
    )


def history_rule_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each merchant name's first matching history-derived rule, for both substring match directions."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    return match_history_rules(
        prepare_period_examples(warehouse, TRAINING_PERIOD, Config()), warehouse
    )


def history_rule_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rule derived from labelled history with the higher-support rule that shadows it, if any."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    return audit_history_rules(
        prepare_period_examples(warehouse, TRAINING_PERIOD, Config()), warehouse
    )


def merchant_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each merchant with its learned embedding and its five nearest labelled neighbours."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    return find_similar_merchants(
        prepare_period_examples(warehouse, TRAINING_PERIOD, Config()), warehouse
    )

"""Exact and approximate (sketch-based) profiling queries for the ledger."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import profiling
from hearthbook.sources.catalog import Catalog


def ledger_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each ledger column: null and distinct counts, min, max, mode, mean and standard deviation."""
    return profiling.profile_columns(Catalog(spark, sf_dir).table("credit_transaction"))


def distinct_counts_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of merchant descriptions and accounts, per month and overall."""
    return profiling.approximate_distinct_counts(
        Catalog(spark, sf_dir).table("credit_transaction")
    )


def amount_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of the charged amount per category."""
    return profiling.approximate_amount_quantiles(
        Catalog(spark, sf_dir).table("credit_transaction")
    )


def frequent_merchants_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent merchant descriptions (heavy hitters) with approximate counts."""
    return profiling.approximate_frequent_merchants(
        Catalog(spark, sf_dir).table("credit_transaction")
    )

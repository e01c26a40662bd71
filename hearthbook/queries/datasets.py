"""Queries that extract, store, clean and split the classifier's datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.config import Config
from hearthbook.operators import drift, examples
from hearthbook.operators.associations import compute_associations
from hearthbook.operators.features import with_features
from hearthbook.periods import resolve_period
from hearthbook.plans.training import audit_split
from hearthbook.queries.settings import (
    BACKTEST_AFTER,
    LATEST_EXAMPLES_LIMIT,
    SCORING_DATE,
    TRAINING_PERIOD,
)
from hearthbook.queries.warehouses import create_temporary_warehouse
from hearthbook.schemas import LEDGER
from hearthbook.sources import exchange
from hearthbook.sources.catalog import Catalog
from hearthbook.workspace import materialize, run_concurrently, create_scratch_dir


def scoring_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger rows in the default scoring period."""
    ledger = Catalog(spark, sf_dir).table("credit_transaction")
    return examples.build_scoring_extract(ledger, resolve_period(today=SCORING_DATE))


def training_extract_newest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest labelled transactions in the training period, up to `LATEST_EXAMPLES_LIMIT` rows."""
    return _training_extract(Catalog(spark, sf_dir), LATEST_EXAMPLES_LIMIT)


def recent_labelled_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labelled transactions processed after the backtest's training cutoff."""
    sources = Catalog(spark, sf_dir)
    return examples.build_holdout_extract(
        sources.table("credit_transaction"), sources.table("categories"), BACKTEST_AFTER
    )


def training_snapshot_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the training extract through a CSV snapshot. Writes are idempotent: the second reuses the first."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    extract = _training_extract(warehouse.sources)
    warehouse.datasets.write(extract)
    dataset_id = warehouse.datasets.write(extract)
    return warehouse.datasets.read(dataset_id).withColumn(
        "dataset_id", F.lit(dataset_id)
    )


def training_set_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training examples: labelled transactions with features, dropping rare and excluded labels."""
    sources = Catalog(spark, sf_dir)
    return examples.build_training_examples(
        _training_extract(sources), sources.lookups, Config()
    )


def train_validation_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each labelled transaction to the train or validation split."""
    labelled_df = (
        Catalog(spark, sf_dir)
        .table("credit_transaction")
        .filter("category IS NOT NULL")
    )
    return examples.with_train_validation_split(
        labelled_df.select("id", "category"), Config().training
    )


def split_leakage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit held-out examples for rows or merchants shared with the training set, and for unseen values or labels."""
    return audit_split(create_temporary_warehouse(spark, sf_dir), TRAINING_PERIOD)


def ledger_file_exchange(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the ledger through indexed CSV and through column-oriented JSON, and union the results."""
    ledger = exchange.with_row_index(Catalog(spark, sf_dir).table("credit_transaction"))
    export_dir = create_scratch_dir(spark)

    def roundtrip(file_format: str) -> DataFrame:
        path = (export_dir / file_format).path
        exchange.export_rows(ledger, path, file_format)
        return exchange.import_rows(spark, path, file_format, LEDGER).select(
            F.lit(file_format).alias("format"), "*"
        )

    csv_df, json_df = run_concurrently(
        spark, *[partial(roundtrip, fmt) for fmt in exchange.FORMATS]
    )
    return csv_df.union(json_df)


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's drift since the end of the training period, as a signal for retraining."""
    sources, config = Catalog(spark, sf_dir), Config()
    features_df = with_features(
        sources.table("credit_transaction"), sources.lookups, config
    )
    return drift.compute_feature_drift(
        features_df,
        config.training.features,
        F.col("processed_date") > TRAINING_PERIOD.last_day,
    )


def feature_associations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure pairwise association (Cramér's V) among the features and the label of the training examples."""
    examples_df = materialize(training_set_clean(spark, sf_dir).drop("id"))
    return compute_associations(examples_df, examples_df.columns)


def _training_extract(sources: Catalog, limit: int | None = None) -> DataFrame:
    ledger = sources.table("credit_transaction")
    categories = sources.table("categories")
    return examples.build_training_extract(ledger, categories, TRAINING_PERIOD, limit)

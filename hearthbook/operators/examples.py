"""Build the classifier's training, holdout and scoring datasets from the ledger."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.config import Cleaning, Config, Training
from hearthbook.operators.features import with_features
from hearthbook.operators.lookups import Lookups
from hearthbook.operators.ranking import get_top_rows
from hearthbook.periods import Period
from hearthbook.schemas import TRAINING_EXTRACT

LABEL = "category"
# Sentinel value that some tools store instead of a null label.
NO_LABEL = 0
TRAIN, VALIDATION = "train", "validation"
SCORING_COLUMNS = (
    "id",
    "processed_date",
    "charged_amount",
    "description",
    "category_raw",
    "account_number",
)

_SPLIT_BUCKETS = 1_000_000


def build_scoring_extract(ledger: DataFrame, period: Period) -> DataFrame:
    """Return the rows with a purchase date in `period`, whether labelled or not."""
    return ledger.filter(F.col("date").between(*period)).select(*SCORING_COLUMNS)


def get_labelled_rows(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the rows whose manual label is a known category, along with the category name."""
    category_names = categories.selectExpr(
        f"id AS {LABEL}", "category AS category_name"
    )
    return ledger.join(category_names, LABEL).select(TRAINING_EXTRACT.names)


def build_holdout_extract(
    ledger: DataFrame, categories: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the labelled rows billed after `cutoff_date`, for testing a model trained up to that date."""
    return get_labelled_rows(
        ledger.filter(
            (F.col("processed_date") > cutoff_date) & (F.col(LABEL) != NO_LABEL)
        ),
        categories,
    )


def build_training_extract(
    ledger: DataFrame, categories: DataFrame, period: Period, limit: int | None = None
) -> DataFrame:
    """Return the labelled rows billed in `period`. If `limit` is set, keep that many of the latest, ranked in `place`."""
    extract = get_labelled_rows(
        ledger.filter(F.col("processed_date").between(*period)), categories
    )
    return (
        extract
        if limit is None
        else get_top_rows(extract, limit, [F.desc("processed_date"), "id"])
    )


def filter_trainable_rows(df: DataFrame, cleaning: Cleaning) -> DataFrame:
    """Keep the rows whose label occurs at least `min_label_count` times and is not excluded."""
    frequent_labels = (
        df.groupBy(LABEL).count().filter(f"count >= {cleaning.min_label_count}")
    )
    trainable_labels = frequent_labels.filter(
        ~F.col(LABEL).isin(*cleaning.excluded_labels)
    ).select(LABEL)
    # Safe to broadcast: labels are category ids, so there is at most one row per category.
    return df.join(F.broadcast(trainable_labels), LABEL, "left_semi")


def build_training_examples(
    extract: DataFrame, lookups: Lookups, config: Config, drop_repeats: bool = False
) -> DataFrame:
    """Return the `id`, label and features of each trainable row in an extract.

    Ledger ids are unique. For extracts from other sources, set `drop_repeats` to remove exact duplicate rows.
    To prevent label leakage, steps that learn from labels only see the train subset.
    """
    df = filter_trainable_rows(extract, config.cleaning)
    df = df.dropDuplicates() if drop_repeats else df
    lookups = replace(
        lookups,
        labelled=with_train_validation_split(df, config.training).filter(
            F.col("subset") == TRAIN
        ),
    )
    return with_features(df, lookups, config).select(
        "id", LABEL, *config.training.features
    )


def with_train_validation_split(df: DataFrame, training: Training) -> DataFrame:
    """Add `subset` ('train' or 'validation') by hashing the id and seed, so the split is independent of row order."""
    bucket = F.pmod(F.xxhash64(F.lit(training.seed), "id"), F.lit(_SPLIT_BUCKETS))
    is_train = bucket < round(training.train_share * _SPLIT_BUCKETS)
    return df.withColumn("subset", F.when(is_train, TRAIN).otherwise(VALIDATION))

"""Queries that evaluate an external classifier's scores against the manual labels."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import calibration, evaluation
from hearthbook.operators.bootstrap import Bootstrap
from hearthbook.operators.examples import LABEL, NO_LABEL, get_labelled_rows
from hearthbook.operators.label_noise import LabelNoise
from hearthbook.queries.settings import WATCHED_CATEGORIES
from hearthbook.sources.catalog import Catalog


def prediction_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the percentage of labelled transactions that get a prediction, per month and overall."""
    return evaluation.compute_monthly_coverage(_cases(Catalog(spark, sf_dir)))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count predictions by true and predicted category."""
    sources = Catalog(spark, sf_dir)
    return evaluation.confusion_matrix(_cases(sources), sources.table("categories"))


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per category, plus accuracy and macro and weighted averages."""
    return evaluation.classification_report(_cases(Catalog(spark, sf_dir)))


def classification_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-category precision, recall and F1 with 95% confidence intervals, bootstrapped by description."""
    predictions_df = _cases(Catalog(spark, sf_dir)).filter(
        "predicted_class IS NOT NULL"
    )
    return Bootstrap(by="description").class_intervals(predictions_df)


def prediction_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all misclassifications, ranked by descending confidence."""
    sources = Catalog(spark, sf_dir)
    return evaluation.rank_errors(_cases(sources), sources.table("categories")).select(
        "id",
        "place",
        "proba",
        "true_class",
        "true_name",
        "predicted_class",
        "predicted_name",
        "description",
        "account_number",
        "charged_amount",
    )


def watched_category_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return misclassifications whose true or predicted class is a watched category."""
    sources = Catalog(spark, sf_dir)
    errors_df = evaluation.filter_errors_by_class(_cases(sources), WATCHED_CATEGORIES)
    report_df = errors_df.select(
        "id", "description", "proba", "true_class", "predicted_class"
    )
    return evaluation.with_class_names(report_df, sources.table("categories"))


def precise_class_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the categories above the precision threshold, with their coverage."""
    return evaluation.compute_high_precision_coverage(_cases(Catalog(spark, sf_dir)))


def precise_class_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return misclassifications whose true category has high but imperfect precision."""
    return evaluation.filter_errors_by_precision(_cases(Catalog(spark, sf_dir)))


def confusable_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the category pairs that the classifier confuses, with their confusion rates."""
    return evaluation.find_confused_pairs(_cases(Catalog(spark, sf_dir)))


def confidence_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most and least confident predictions, and the least confident misclassifications."""
    return evaluation.get_confidence_extremes(_cases(Catalog(spark, sf_dir)))


def segment_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the classifier's macro F1 per weekday and amount quartile."""
    return evaluation.compute_segment_performance(_cases(Catalog(spark, sf_dir)))


def evaluation_row_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each evaluated transaction with its outcome and a contiguous row index."""
    return evaluation.build_indexed_outcomes(_cases(Catalog(spark, sf_dir)))


def probability_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-category ROC AUC, calibration metrics and the lowest threshold that meets the precision target."""
    tables = map(
        Catalog(spark, sf_dir).table,
        ("credit_transaction", "model_scores", "categories"),
    )
    return calibration.evaluate_probabilities(*tables)


def label_noise_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each manual label's true-category distribution from the external classifier's confident predictions."""
    sources = Catalog(spark, sf_dir)
    labelled_df = get_labelled_rows(
        sources.table("credit_transaction"), sources.table("categories")
    )
    scores_df = sources.table("model_scores").selectExpr(
        "transaction_id AS id", "class_id", "probability"
    )
    return LabelNoise.estimate(
        scores_df.join(labelled_df.filter(f"{LABEL} != {NO_LABEL}"), "id")
    ).matrix()


def _cases(sources: Catalog) -> DataFrame:
    return evaluation.build_scored_cases(
        *map(sources.table, ("credit_transaction", "model_scores", "categories"))
    )

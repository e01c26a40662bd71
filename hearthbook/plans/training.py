"""Training, evaluating and registering the category classifier."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.config import Config
from hearthbook.errors import InputError, NotFoundError
from hearthbook.learning.classifier import Classifier
from hearthbook.learning.models import (
    ROUND_SCORE_SCHEMA,
    RoundScore,
    select_best_rounds,
    fit_model,
    compute_feature_importance,
    get_model_type,
    evaluate_rounds,
)
from hearthbook.learning.registry import ModelMetadata
from hearthbook.operators import evaluation, examples, leakage
from hearthbook.operators.examples import LABEL, NO_LABEL, TRAIN, VALIDATION
from hearthbook.operators.features import with_features
from hearthbook.operators.predictions import fuse_with_rules
from hearthbook.operators.rows import create_small_df
from hearthbook.periods import Period, resolve_period
from hearthbook.sources.warehouse import Warehouse
from hearthbook.workspace import (
    job_scratch,
    materialize,
    materialized,
    run_concurrently,
)

MIN_EXTRACT_ROWS = 201


@dataclass(frozen=True)
class TrainingRun:
    """The inputs and outputs of a training run.

    Attributes:
        examples: All examples, with their train/validation assignment in `subset`.
        sizes: The validation score for each model size (number of rounds) evaluated.
        validated: The model at the best size, fitted on the training set only.
        registration: Metadata of the registered model, which was refitted on all examples at that size.
    """

    examples: DataFrame
    sizes: list[RoundScore]
    validated: Classifier
    registration: ModelMetadata


def train(
    warehouse: Warehouse,
    start: date | None,
    months: int,
    config: Config = Config(),
    limit: int | None = None,
) -> TrainingRun:
    """Train on the labelled ledger rows billed in a period, optionally capped to the `limit` most recent rows.

    The extract is also saved as a snapshot, so the run stays reproducible if the ledger changes.
    """
    period = resolve_period(start, months)
    extract = examples.build_training_extract(
        warehouse.ledger.read(), warehouse.categories, period, limit
    )
    _require_min_rows(extract)
    dataset_id, examples_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.datasets.write(extract),
        lambda: prepare_examples(extract, warehouse, config),
    )
    return train_on_examples(examples_df, warehouse, config, dataset_id)


def retrain(
    warehouse: Warehouse,
    dataset_id: str,
    config: Config = Config(),
    reports: bool = True,
) -> TrainingRun:
    """Train on a stored snapshot instead of the live ledger."""
    if not warehouse.datasets.contains(dataset_id):
        raise NotFoundError(
            f"no dataset {dataset_id!r} is stored in {warehouse.datasets.location.path}"
        )
    extract = warehouse.datasets.read(dataset_id)
    _require_min_rows(extract)
    return train_on_examples(
        prepare_examples(extract, warehouse, config),
        warehouse,
        config,
        dataset_id,
        reports,
    )


def prepare_period_examples(
    warehouse: Warehouse, period: Period, config: Config
) -> DataFrame:
    """Prepare training examples from the ledger rows billed in a period."""
    extract = examples.build_training_extract(
        warehouse.ledger.read(), warehouse.categories, period
    )
    return prepare_examples(extract, warehouse, config)


def prepare_examples(
    extract: DataFrame, warehouse: Warehouse, config: Config
) -> DataFrame:
    """Build and split the examples of an extract, materializing them because fitting reads them several times."""
    examples_df = examples.build_training_examples(extract, warehouse.lookups(), config)
    return materialize(
        examples.with_train_validation_split(examples_df, config.training)
    )


def fit_and_register(
    extract: DataFrame, warehouse: Warehouse, config: Config
) -> ModelMetadata:
    """Fit and register a model on all examples of an extract, shuffling and materializing only the columns it needs."""
    with job_scratch():
        examples_df = examples.build_training_examples(
            extract, warehouse.lookups(), config
        )
        extra_cols = get_model_type(config.model.kind).also_reads
        training_df = materialize(
            examples_df.select(
                *dict.fromkeys([*extra_cols, LABEL, *config.training.features])
            )
        )
        return warehouse.models.register(fit_model(training_df, config), config)


def subset(examples_df: DataFrame, name: str) -> DataFrame:
    return examples_df.filter(f"subset = '{name}'")


def train_on_examples(
    examples_df: DataFrame,
    warehouse: Warehouse,
    config: Config,
    dataset_id: str | None = None,
    reports: bool = True,
) -> TrainingRun:
    """Fit on the training set, select the model size on the validation set, then refit on all rows and register.

    If `reports` is true, the validation results are written to the tables under `model_reports/<version>/`.
    """
    best_model, sizes = select_model_size(examples_df, config)
    final_config = replace(config, model=best_model.params)
    actions = [partial(fit_model, examples_df, final_config)]
    if reports:
        actions.append(
            partial(
                _write_reports,
                best_model,
                sizes,
                subset(examples_df, VALIDATION),
                warehouse,
            )
        )
    final_model = run_concurrently(warehouse.spark, *actions)[0]
    return TrainingRun(
        examples_df,
        sizes,
        best_model,
        warehouse.models.register(final_model, final_config, dataset_id),
    )


def select_model_size(
    examples_df: DataFrame, config: Config
) -> tuple[Classifier, list[RoundScore]]:
    """Fit on the training set and return the model at its best size, along with each size's validation score."""
    full_model = fit_model(subset(examples_df, TRAIN), config)
    sizes = evaluate_rounds(full_model, subset(examples_df, VALIDATION))
    return full_model.at_size(select_best_rounds(sizes)), sizes


def run_trial(
    examples_df: DataFrame, warehouse: Warehouse, config: Config, name: str
) -> Classifier:
    """Evaluate a model type or labelling scheme without registering it, writing per-size scores to `trials/<name>`."""
    best_model, sizes = select_model_size(examples_df, config)
    warehouse.table(f"trials/{name}").replace(_build_size_report(sizes, warehouse))
    return best_model


def _build_size_report(sizes: list[RoundScore], warehouse: Warehouse) -> DataFrame:
    scores = create_small_df(
        warehouse.spark, map(RoundScore._asdict, sizes), ROUND_SCORE_SCHEMA
    )
    return scores.withColumn("chosen", F.col("rounds") == select_best_rounds(sizes))


@job_scratch()
def _write_reports(
    model: Classifier,
    sizes: list[RoundScore],
    validation: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Evaluate the model with class rules applied, writing reports under the version the refitted model will get."""
    report_dir = f"model_reports/{warehouse.models.next_version()}"
    categories = warehouse.categories

    def write_report(name: str, report: DataFrame) -> None:
        warehouse.table(f"{report_dir}/{name}").replace(report)

    # A single evidence lookup yields both the predictions and their feature attributions.
    attributed_df = model.attribute(validation).withColumnRenamed(
        "score", "model_probability"
    )
    fused_df = fuse_with_rules(attributed_df, warehouse.sources.rules)
    effect_cols = [f"{name}_effect" for name in model.features]
    outcome_exprs = (
        f"{LABEL} AS true_class",
        "fused_class AS predicted_class",
        "proba",
    )
    with materialized(
        fused_df.selectExpr("id", *model.features, *outcome_exprs, *effect_cols)
    ) as explained_df:
        eval_df = explained_df.drop(*effect_cols)
        run_concurrently(
            warehouse.spark,
            lambda: write_report("sizes", _build_size_report(sizes, warehouse)),
            lambda: write_report(
                "coverage", evaluation.compute_overall_coverage(eval_df)
            ),
            lambda: write_report(
                "classification_report", evaluation.classification_report(eval_df)
            ),
            lambda: write_report(
                "confusion_matrix", evaluation.confusion_matrix(eval_df, categories)
            ),
            lambda: write_report("errors", evaluation.rank_errors(eval_df, categories)),
            lambda: write_report(
                "feature_importance", compute_feature_importance(model, explained_df)
            ),
        )


def compare_feature_sets(
    examples_df: DataFrame, warehouse: Warehouse, configs: Mapping[str, Config]
) -> DataFrame:
    """Fit one model per named configuration on the training set, and add its predictions as `<name>_class`.

    `examples_df` must contain the features of every configuration. Each model is registered with its configuration, in
    the order given, and its classification report on the validation set is written to `feature_sets/<name>`.
    """

    def fit_and_evaluate(name: str, config: Config) -> tuple[Classifier, DataFrame]:
        model = fit_model(subset(examples_df, TRAIN), config)
        pred_df = materialize(
            model.predict(examples_df).select("id", LABEL, "subset", "model_class")
        )
        eval_df = subset(pred_df, VALIDATION).selectExpr(
            f"{LABEL} AS true_class", "model_class AS predicted_class"
        )
        warehouse.table(f"feature_sets/{name}").replace(
            evaluation.classification_report(eval_df)
        )
        return model, pred_df.selectExpr("id", f"model_class AS {name}_class")

    results = run_concurrently(
        warehouse.spark,
        *[partial(fit_and_evaluate, name, config) for name, config in configs.items()],
    )
    comparison_df = examples_df
    for (model, pred_df), config in zip(results, configs.values()):
        warehouse.models.register(model, config)
        comparison_df = comparison_df.join(pred_df, "id")
    return comparison_df


@job_scratch()
def audit_split(
    warehouse: Warehouse, period: Period, config: Config = Config()
) -> DataFrame:
    """Check for leakage between the training and validation sets of the split that training would use.

    Per-example findings are written to `split_audit/examples` and returned. Their rates go to `split_audit/shares`.
    """
    features = config.training.features
    audit_table = warehouse.table("split_audit/examples")
    text_cols = [name for name in leakage.TEXT_FEATURES if name in features]
    audit_table.replace(
        leakage.audit_split(
            prepare_period_examples(warehouse, period, config), features, text_cols
        )
    )
    warehouse.table("split_audit/shares").replace(
        leakage.summarize_findings(audit_table.read())
    )
    return audit_table.read()


@job_scratch()
def backtest(
    warehouse: Warehouse, last_training_day: date, config: Config = Config()
) -> DataFrame:
    """Fit on the labelled rows billed on or before `last_training_day`, and predict on those billed after it.

    The predictions are returned, and written with their classification report to `backtests/<last training day>/`.
    """
    labelled_df = examples.get_labelled_rows(
        warehouse.ledger.read(), warehouse.categories
    )
    valid_df = labelled_df.filter(
        ~F.col(LABEL).isin(NO_LABEL, *config.cleaning.excluded_labels)
    )
    is_train = F.col("processed_date") <= last_training_day
    features_df = with_features(
        valid_df,
        replace(warehouse.lookups(), labelled=valid_df.filter(is_train)),
        config,
    )
    examples_df = materialize(
        features_df.select("id", "processed_date", LABEL, *config.training.features)
    )
    model = fit_model(
        examples.filter_trainable_rows(examples_df.filter(is_train), config.cleaning),
        config,
    )

    output_dir = f"backtests/{last_training_day}"
    predictions_table = warehouse.table(f"{output_dir}/answers")
    predictions_table.replace(
        model.predict(examples_df.filter(~is_train)).drop(*model.features)
    )
    eval_df = predictions_table.read().selectExpr(
        f"{LABEL} AS true_class", "model_class AS predicted_class"
    )
    warehouse.table(f"{output_dir}/classification_report").replace(
        evaluation.classification_report(eval_df)
    )
    return predictions_table.read()


def _require_min_rows(extract: DataFrame) -> None:
    if (
        row_count := len(extract.select(F.lit(1)).take(MIN_EXTRACT_ROWS))
    ) < MIN_EXTRACT_ROWS:
        raise InputError(
            f"training needs at least {MIN_EXTRACT_ROWS} labelled rows, but the extract has {row_count}"
        )

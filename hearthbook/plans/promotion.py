"""Champion/challenger promotion: replace the serving model only on a statistically significant improvement."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.config import Config
from hearthbook.errors import InputError
from hearthbook.learning.models import fit_model
from hearthbook.operators.bootstrap import Bootstrap
from hearthbook.operators.examples import (
    LABEL,
    TRAIN,
    VALIDATION,
    build_training_extract,
)
from hearthbook.operators.rows import require_columns
from hearthbook.periods import Period
from hearthbook.plans.training import prepare_examples, subset
from hearthbook.sources.warehouse import Warehouse
from hearthbook.workspace import job_scratch, materialize, run_concurrently

PROMOTION_METRIC = "weighted_f1"
MERCHANT_CLUSTER_BOOTSTRAP = Bootstrap(by="description")


@job_scratch()
def challenge(
    warehouse: Warehouse,
    period: Period,
    config: Config,
    bootstrap: Bootstrap = MERCHANT_CLUSTER_BOOTSTRAP,
    margin: float = 0.0,
) -> DataFrame:
    """Compare `config` with the latest model's, and register a new model if its gain significantly exceeds `margin`.

    The registered model has already seen the examples, so both configurations are refitted on `config`'s training
    split, at their configured sizes, and compared on their common validation rows. The challenger is `promoted` if the
    lower confidence bound of its weighted F1 gain exceeds the margin. A negative margin gives a non-inferiority test,
    which can admit a cheaper model. A promoted challenger is refitted on all examples and registered as the last step,
    so an interrupted job leaves the latest model unchanged.

    The comparison is written to `model_reports/<champion version>/challenge` and returned.
    """
    champion = warehouse.models.latest()
    champion_training = replace(
        config.training, features=champion.config.training.features
    )
    extract = build_training_extract(
        warehouse.ledger.read(), warehouse.categories, period
    )
    require_columns(extract, [bootstrap.by])

    def fit_and_predict(
        prediction_column: str, model_config: Config
    ) -> tuple[DataFrame, DataFrame]:
        examples = prepare_examples(extract, warehouse, model_config)
        predictions = fit_model(subset(examples, TRAIN), model_config).predict(
            subset(examples, VALIDATION)
        )
        return examples, materialize(
            predictions.select("id", F.col("model_class").alias(prediction_column))
        )

    (_, champion_predictions), (examples, challenger_predictions) = run_concurrently(
        warehouse.spark,
        partial(
            fit_and_predict, "old", replace(champion.config, training=champion_training)
        ),
        partial(fit_and_predict, "new", config),
    )
    eval_df = (
        extract.withColumn("true_class", F.col(LABEL))
        .join(champion_predictions, "id")
        .join(challenger_predictions, "id")
    )
    comparison = materialize(bootstrap.compare(eval_df, "old", "new"))
    if not (
        metric_row := comparison.filter(F.col("metric") == PROMOTION_METRIC).first()
    ):
        raise InputError(
            "the two configurations share no validation rows to compare them on"
        )
    promoted = metric_row.low is not None and metric_row.low > margin

    report = warehouse.table(f"model_reports/{champion.version}/challenge")
    report.replace(comparison.withColumn("promoted", F.lit(promoted)))
    if promoted:
        warehouse.models.register(fit_model(examples, config), config)
    return report.read()

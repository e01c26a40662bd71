"""Fit a configured classifier, select its number of rounds and compute feature importance."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.config import Config
from hearthbook.errors import ConfigError, InputError
from hearthbook.learning.boosting import BoostedTrees
from hearthbook.learning.classifier import Classifier
from hearthbook.learning.mixture import CountMixture
from hearthbook.operators.evaluation import compute_overall_metrics
from hearthbook.operators.examples import LABEL
from hearthbook.workspace import materialize

# Classifier types, keyed by the `model.kind` config value.
MODEL_TYPES: dict[str, type[Classifier]] = {
    "CountMixture": CountMixture,
    "BoostedTrees": BoostedTrees,
}


class RoundScore(NamedTuple):
    rounds: int
    weighted_f1: float
    accuracy: float


ROUND_SCORE_SCHEMA = "struct<rounds int, weighted_f1 double, accuracy double>"


def get_model_type(name: str) -> type[Classifier]:
    if name not in MODEL_TYPES:
        raise ConfigError(
            f"unknown model kind {name!r}; known are {sorted(MODEL_TYPES)}"
        )
    return MODEL_TYPES[name]


def fit_model(examples: DataFrame, config: Config) -> Classifier:
    """Fit the configured classifier on materialized examples, using the configured features."""
    return get_model_type(config.model.kind).fit(
        examples, LABEL, config.training.features, config.model
    )


def evaluate_rounds(model: Classifier, validation_df: DataFrame) -> list[RoundScore]:
    """Evaluate the model in one pass at rounds 1 to 5, then at doubling round counts and at its final round."""
    max_rounds = model.params.rounds
    round_counts = sorted(
        {
            rounds
            for rounds in (1, 2, 3, 4, *(5 * 2**step for step in range(7)), max_rounds)
            if rounds <= max_rounds
        }
    )
    predictions_df = model.predict_by_size(
        validation_df.select(LABEL, *model.features), round_counts
    )
    eval_df = predictions_df.selectExpr(
        "rounds", f"{LABEL} AS true_class", "model_class AS predicted_class"
    )
    scores = (
        compute_overall_metrics(eval_df, ["rounds"])
        .select(*RoundScore._fields)
        .collect()
    )
    if not scores:
        raise InputError("there are no held-out examples to choose the model's size on")
    return sorted(RoundScore(*score) for score in scores)


def select_best_rounds(scores: Sequence[RoundScore]) -> int:
    """Return the round count with the highest weighted F1, breaking ties by fewest rounds."""
    return min(scores, key=lambda score: (-score.weighted_f1, score.rounds)).rounds


def predict_first_and_last_round(model: Classifier, rows: DataFrame) -> DataFrame:
    """Replace the feature columns with `rounds` and the first- and last-round predictions.

    The predictions are named `first_class` and `model_class`. Rows must have unique ids.
    """
    predictions_df = model.predict_by_size(rows, sorted({1, model.params.rounds}))
    return predictions_df.groupBy(
        *[name for name in rows.columns if name not in model.features]
    ).agg(
        F.expr("max(rounds) AS rounds"),
        F.expr("min_by(model_class, rounds) AS first_class"),
        F.expr("max_by(model_class, rounds) AS model_class"),
    )


def feature_importance(model: Classifier, rows: DataFrame) -> DataFrame:
    """Return each feature's percentage of the total absolute attribution on `rows`, and its rank as `place`.

    If all attributions are zero, as with a single class, importance is split equally among the non-constant features,
    or among all features if every one is constant.
    """
    return compute_feature_importance(
        model, model.attribute(rows.select(*model.features))
    )


def compute_feature_importance(
    model: Classifier, attributions_df: DataFrame
) -> DataFrame:
    """Compute `feature_importance` from the output of `model.attribute` for the predicted classes."""

    def aggregate_feature_stats(name: str) -> Column:
        varies = F.lit(model.varies(name)) | ~F.min(name).eqNullSafe(F.max(name))
        total_abs_effect = F.coalesce(F.sum(F.abs(f"{name}_effect")), F.lit(0.0))
        return F.struct(
            F.lit(name).alias("feature"),
            total_abs_effect.alias("moved"),
            varies.cast("int").alias("varies"),
        )

    def build_fraction_sql(field: str) -> str:
        return f"try_divide(entry.{field}, aggregate(entries.{field}, 0D, (total, part) -> total + part))"

    importance_sql = f"coalesce({build_fraction_sql('moved')}, {build_fraction_sql('varies')}, 1 / size(entries))"
    ranked_sql = f"sort_array(transform(entries, entry -> struct(-100 * {importance_sql} AS negated, entry.feature)))"
    return (
        attributions_df.select(
            F.array(*map(aggregate_feature_stats, model.features)).alias("entries")
        )
        .selectExpr(f"posexplode({ranked_sql}) AS (position, entry)")
        .selectExpr(
            "entry.feature", "abs(entry.negated) AS importance", "position + 1 AS place"
        )
    )


def compute_class_attributions(
    model: Classifier, examples: DataFrame, class_id: int
) -> DataFrame:
    """Return each feature's effect on an example's probability of `class_id`, its label and its predicted class."""
    effect_cols = [f"{name}_effect" for name in model.features]
    attributions_df = model.attribute(examples, [F.lit(class_id), F.col(LABEL)])
    return attributions_df.select(
        "id", "class_id", LABEL, "model_class", "score", "base_value", *effect_cols
    )


def count_disagreements(
    model: Classifier, other: Classifier, rows: DataFrame
) -> DataFrame:
    """Return a single row with the number of rows scored and the number on which the two models disagree."""
    # Select only the features, so that other columns are not shuffled by both predictions.
    rows = rows.select(*dict.fromkeys([*model.features, *other.features]))
    first_predictions_df = (
        model.predict(rows)
        .withColumnRenamed("model_class", "first_class")
        .drop("model_probability")
    )
    return other.predict(materialize(first_predictions_df)).selectExpr(
        "count(*) AS scored_count",
        "count_if(model_class != first_class) AS mismatch_count",
    )

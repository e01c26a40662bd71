"""The classifier interface used by training, scoring and the model registry."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame

from hearthbook.config import ModelParams
from hearthbook.errors import InputError
from hearthbook.sources.files import Location
from hearthbook.workspace import collect_bounded

MAX_CLASSES = 10_000


def count_classes(examples: DataFrame, label_col: str) -> tuple[list[int], list[int]]:
    """Return the distinct labels in ascending order and the number of examples for each."""
    label_counts = sorted(
        collect_bounded(examples.groupBy(label_col).count(), MAX_CLASSES, "classes")
    )
    if not label_counts:
        raise InputError("there are no examples to learn from")
    return [label for label, _ in label_counts], [count for _, count in label_counts]


class Classifier(ABC):
    """A fitted model, trained in rounds. Rows with identical `features` get identical predictions."""

    params: ModelParams
    features: Sequence[str]
    classes: Sequence[int]
    class_counts: Sequence[int]

    # Columns that `fit` reads in addition to the label and features.
    also_reads = ("id",)

    @classmethod
    @abstractmethod
    def fit(
        cls,
        examples: DataFrame,
        label_col: str,
        features: Sequence[str],
        params: ModelParams,
    ) -> Self:
        """Fit on `examples`. They are scanned several times, so pass a materialized table rather than a long plan."""

    @abstractmethod
    def at_size(self, rounds: int) -> Self:
        """Return the model truncated to the given number of training rounds."""

    @abstractmethod
    def varies(self, feature: str) -> bool:
        """Return whether the feature had more than one distinct value during training."""

    @abstractmethod
    def with_evidence(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Join the model's lookup data for the features in `df` as temporary columns, skipping any already present.

        The prediction methods do this automatically. Calling it earlier, on deduplicated merchant texts, avoids running
        the joins on every row. `like` is a cheaper plan for the same rows, used to count hot keys if it has the feature.
        """

    @abstractmethod
    def predict(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add `model_class` and `model_probability`, breaking ties by the lowest class.

        See `with_evidence` for `like`.
        """

    @abstractmethod
    def predict_by_size(self, df: DataFrame, round_counts: Sequence[int]) -> DataFrame:
        """Return one row per input row and round count (`rounds`), with the `model_class` predicted at that stage."""

    @abstractmethod
    def likeliest_classes(self, df: DataFrame, top_k: int) -> DataFrame:
        """Explode each row into up to `top_k` most probable classes, with `place`, `class_id` and `probability`."""

    def class_probabilities(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and candidate `class_id`, with its `probability`, in no particular order."""
        return self.likeliest_classes(df, len(self.classes)).drop("place")

    @abstractmethod
    def attribute(
        self, df: DataFrame, other_classes: Sequence[Column] = ()
    ) -> DataFrame:
        """Predict and compute feature attributions for each trained `class_id` in `model_class` and `other_classes`.

        Returns one row per input row and class, with the probability as `score`, the class's `base_value` and a
        `<feature>_effect` column per feature. The attributions are exact: the base value plus the effects equals the score.
        """

    def explain(self, df: DataFrame) -> DataFrame:
        """Predict and return one row per input row and `feature`, with its `feature_value` and `contribution`.

        The predicted class's `base_probability` plus the contributions equals `model_probability`.
        """
        stack_args = ", ".join(
            f"'{name}', string(`{name}`), `{name}_effect`" for name in self.features
        )
        return self.attribute(df).selectExpr(
            *self._given_columns(df),
            "model_class",
            "score AS model_probability",
            "base_value AS base_probability",
            f"stack({len(self.features)}, {stack_args}) AS (feature, feature_value, contribution)",
        )

    @abstractmethod
    def save(self, model_dir: Location) -> None:
        """Save the model to a new directory. `model.json`, which holds its `params`, is written last."""

    @classmethod
    @abstractmethod
    def load(cls, model_dir: Location) -> Self:
        """Load a saved model from a directory."""

    @abstractmethod
    def _given_columns(self, df: DataFrame) -> list[str]:
        """Return the columns of `df`, excluding those added by `with_evidence`."""

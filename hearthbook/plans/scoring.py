"""Jobs that categorize ledger rows and store one prediction per row."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.config import Config, Scoring
from hearthbook.errors import QualityError
from hearthbook.learning.classifier import Classifier
from hearthbook.operators.examples import SCORING_COLUMNS, build_scoring_extract
from hearthbook.operators.features import with_features
from hearthbook.operators.lookups import Lookups
from hearthbook.operators.predictions import (
    finalize_predictions,
    get_most_probable_class,
)
from hearthbook.periods import resolve_period
from hearthbook.sources.warehouse import Warehouse
from hearthbook.workspace import job_scratch, materialize


@dataclass(frozen=True)
class Scorer:
    """A model paired with its training configuration, so that training and serving use the same features."""

    model: Classifier
    config: Config

    @classmethod
    def latest(cls, warehouse: Warehouse, scoring: Scoring | None = None) -> "Scorer":
        """Load the latest registered model, optionally overriding its `scoring` config. Raises if there is no model."""
        registration = warehouse.models.latest()
        config = replace(
            registration.config, scoring=scoring or registration.config.scoring
        )
        return cls(warehouse.models.load(registration.location), config)

    def predict(self, rows: DataFrame, lookups: Lookups) -> DataFrame:
        """Return final predictions for ledger rows, applying rule overrides and abstaining where unreliable."""
        scored = with_features(
            rows,
            lookups,
            self.config,
            self.model.with_evidence,
            answer=self.model.predict,
        )
        return finalize_predictions(scored, lookups.rules, self.config.scoring)

    def suggest(self, rows: DataFrame, lookups: Lookups, count: int = 5) -> DataFrame:
        """Return the `count` most probable categories for each ledger row, for manual review."""
        features = with_features(rows, lookups, self.config, self.model.with_evidence)
        suggestions = self.model.likeliest_classes(features, count)
        return suggestions.select(
            "id", "description", "place", "class_id", "probability"
        )


def score_period(
    warehouse: Warehouse,
    start: date | None = None,
    months: int = 1,
    today: date | None = None,
    scoring: Scoring | None = None,
) -> None:
    """Categorize ledger rows with a purchase date in the period, which by default starts two weeks before today."""
    score_rows(
        build_scoring_extract(
            warehouse.ledger.read(), resolve_period(start, months, today)
        ),
        warehouse,
        scoring,
    )


@job_scratch()
def score_rows(
    rows: DataFrame, warehouse: Warehouse, scoring: Scoring | None = None
) -> None:
    """Categorize ledger rows with the latest model, skipping ids that already have a stored prediction."""
    table = warehouse.predictions
    scorer = Scorer.latest(warehouse, scoring)
    unscored = materialize(table.missing(rows.select(*SCORING_COLUMNS)))
    table.append(
        scorer.predict(unscored, warehouse.lookups()),
        check=partial(_validate_one_prediction_per_row, unscored),
    )


def _validate_one_prediction_per_row(rows: DataFrame, predictions: DataFrame) -> None:
    counts = predictions.select(F.count("*"), F.count_distinct("id"))
    prediction_count, id_count, expected_count = counts.withColumn(
        "expected", rows.select(F.count("*")).scalar()
    ).first()
    if not expected_count == prediction_count == id_count:
        raise QualityError(
            f"{expected_count} rows gave {prediction_count} predictions for {id_count} ids"
        )


def with_external_predictions(
    ledger: DataFrame, scores: DataFrame, lookups: Lookups, also: Sequence[str] = ()
) -> DataFrame:
    """Return ledger rows scored by an external classifier, with the top class, features and extra columns in `also`."""
    # Materialize the join because feature generation reads its input twice.
    scored = materialize(
        ledger.select(*SCORING_COLUMNS, *also).join(
            get_most_probable_class(scores), "id"
        )
    )
    return with_features(scored, lookups, Config())


@job_scratch()
def store_outside_predictions(
    scores: DataFrame, warehouse: Warehouse, scoring: Scoring = Scoring()
) -> None:
    """Convert an external classifier's class probabilities to final predictions, and insert those with new ids."""
    lookups = warehouse.lookups()
    scored = with_external_predictions(warehouse.ledger.read(), scores, lookups)
    warehouse.predictions.insert_new(
        materialize(finalize_predictions(scored, lookups.rules, scoring))
    )

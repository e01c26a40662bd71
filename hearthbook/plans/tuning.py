"""Cross-validation jobs for the category classifier: hyperparameter search and label noise review."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from hearthbook.config import Config
from hearthbook.errors import ConfigError
from hearthbook.learning.folds import Folds
from hearthbook.learning.models import fit_model
from hearthbook.learning.search import (
    TRIAL_SCHEMA,
    build_parameter_grid,
    race_candidates,
    select_trial_by_one_std_error,
)
from hearthbook.operators.keyed import bloom_prefilter
from hearthbook.operators.label_noise import LabelNoise
from hearthbook.operators.rows import create_small_df
from hearthbook.sources.warehouse import Warehouse
from hearthbook.workspace import job_scratch

NUM_FOLDS = 5


@job_scratch()
def tune(
    examples: DataFrame,
    warehouse: Warehouse,
    grid: Mapping[str, Sequence[Any]],
    config: Config = Config(),
    folds: int = NUM_FOLDS,
    by: Sequence[str] = ("id",),
) -> DataFrame:
    """Run a grid search, refit the best candidate on all examples at its selected size, and register the model.

    `grid` maps options of the `model` config section to candidate values. List preferred values first, as they win
    ties. Examples with the same values in the `by` columns are assigned to the same fold. Every trial is written to
    `model_reports/<version>/search` with its `parameters` and a `chosen` flag, and that table is returned. The model is
    registered last, so an interrupted search leaves the latest model unchanged.
    """
    candidates = build_parameter_grid(config.model, grid)
    cv_folds = _assign_folds(examples, config, folds, by)
    trials = race_candidates(cv_folds, config, candidates)
    best_trial = select_trial_by_one_std_error(trials)
    best_config = replace(
        config,
        model=replace(candidates[best_trial.candidate], rounds=best_trial.rounds),
    )
    model = fit_model(cv_folds.examples, best_config)

    params_json = [
        json.dumps({name: getattr(candidate, name) for name in grid})
        for candidate in candidates
    ]
    rows = [
        trial._asdict()
        | {"parameters": params_json[trial.candidate], "chosen": trial == best_trial}
        for trial in trials
    ]
    report = warehouse.table(f"model_reports/{warehouse.models.next_version()}/search")
    report.replace(
        create_small_df(
            warehouse.spark,
            rows,
            f"struct<{TRIAL_SCHEMA}, parameters string, chosen boolean>",
        )
    )
    warehouse.models.register(model, best_config)
    return report.read()


@job_scratch()
def review_labels(
    examples: DataFrame,
    warehouse: Warehouse,
    config: Config = Config(),
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Find likely mislabelled examples using out-of-fold predictions. IDs must be unique, and no labels are changed.

    The suspect examples are written to `label_review/suspects` with their features and returned. `label_review/noise`
    holds the noise matrix, which estimates how often each label corresponds to each true class.
    """
    noise = LabelNoise.estimate(
        _assign_folds(examples, config, folds, ["id"]).probabilities(
            config, telling_only=True
        )
    )
    warehouse.table("label_review/noise").replace(noise.matrix())
    suspects_table = warehouse.table("label_review/suspects")
    features_df = bloom_prefilter(
        examples.select("id", *config.training.features), noise.suspects(), ["id"]
    )
    suspects_table.replace(noise.suspects().join(features_df, "id"))
    return suspects_table.read()


def _assign_folds(
    examples: DataFrame, config: Config, folds: int, by: Sequence[str]
) -> Folds:
    if "semantic_class" in config.training.features:
        raise ConfigError(
            "semantic_class is learned from the labels, so it would give those of a held-out fold away"
        )
    return Folds.deal(examples, folds, by, config.training.seed)

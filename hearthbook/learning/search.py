"""Select a model type, hyperparameters and round count by cross-validation, to avoid overfitting to one split.

The search uses successive halving: after each fold only the better half of the candidates continues, until the
finalists remain and are evaluated on all folds. This takes about two fits per candidate instead of one per candidate
and fold. A single fit scores all round counts of a candidate.

Scores within one standard error of the best are treated as tied, and the simplest model is selected (the
one-standard-error rule).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import product
from statistics import fmean, stdev
from typing import Any, NamedTuple

from hearthbook.config import Config, ModelParams, parse_section
from hearthbook.errors import ConfigError
from hearthbook.learning.folds import MAX_CONCURRENT_FITS, Folds
from hearthbook.learning.models import RoundScore, get_model_type
from hearthbook.workspace import run_concurrently


class Trial(NamedTuple):
    """A candidate's mean scores at one round count over its evaluated folds. `standard_error` is None for one fold."""

    candidate: int
    rounds: int
    fold_count: int
    weighted_f1: float
    standard_error: float | None
    accuracy: float


TRIAL_SCHEMA = "candidate int, rounds int, fold_count int, weighted_f1 double, standard_error double, accuracy double"


def build_parameter_grid(
    base: ModelParams, options: Mapping[str, Sequence[Any]]
) -> list[ModelParams]:
    """Return `base` overridden with every combination of option values, with the last option varying fastest."""
    if invalid_options := [
        name
        for name, values in options.items()
        if not (isinstance(values, list | tuple) and values)
    ]:
        raise ConfigError(f"the options {invalid_options} need a list of values to try")
    overrides = (dict(zip(options, values)) for values in product(*options.values()))
    candidates = [
        parse_section(ModelParams, asdict(base) | override) for override in overrides
    ]
    for candidate in candidates:
        get_model_type(candidate.kind)
    return candidates


def race_candidates(
    folds: Folds, config: Config, candidates: Sequence[ModelParams], finalists: int = 2
) -> list[Trial]:
    """Evaluate the candidates, indexed from 0, by successive halving.

    With as many `finalists` as candidates, every candidate is evaluated on every fold.
    """
    if finalists < 1:
        raise ConfigError("a search needs at least one finalist")
    scores: list[list[list[RoundScore]]] = [[] for _ in candidates]
    active_candidates = list(range(len(candidates)))
    pending_folds = list(folds.numbers)

    def get_rank_key(candidate: int) -> tuple[float, int]:
        return (
            -max(
                trial.weighted_f1
                for trial in _summarize_trials(candidate, scores[candidate])
            ),
            candidate,
        )

    while pending_folds:
        fold_count = 1 if len(active_candidates) > finalists else len(pending_folds)
        batch, pending_folds = (
            list(product(active_candidates, pending_folds[:fold_count])),
            pending_folds[fold_count:],
        )
        fit_tasks = [
            partial(folds.score, replace(config, model=candidates[index]), fold)
            for index, fold in batch
        ]
        for (candidate, _), round_scores in zip(
            batch,
            run_concurrently(
                folds.examples.sparkSession, *fit_tasks, at_once=MAX_CONCURRENT_FITS
            ),
        ):
            scores[candidate].append(round_scores)
        active_candidates = sorted(active_candidates, key=get_rank_key)[
            : max(finalists, math.ceil(len(active_candidates) / 2))
        ]
    return [
        trial
        for candidate, scores_by_fold in enumerate(scores)
        for trial in _summarize_trials(candidate, scores_by_fold)
    ]


def _summarize_trials(
    candidate: int, scores_by_fold: Sequence[Sequence[RoundScore]]
) -> list[Trial]:
    def aggregate_scores(scores: Sequence[RoundScore]) -> Trial:
        rounds, f1_scores, accuracies = zip(*scores)
        standard_error = (
            stdev(f1_scores) / math.sqrt(len(scores)) if len(scores) > 1 else None
        )
        return Trial(
            candidate,
            rounds[0],
            len(scores),
            fmean(f1_scores),
            standard_error,
            fmean(accuracies),
        )

    return [aggregate_scores(scores) for scores in zip(*scores_by_fold)]


def select_trial_by_one_std_error(trials: Sequence[Trial]) -> Trial:
    """Select a finalist trial within one standard error of the best, by lowest candidate index, then fewest rounds."""
    max_fold_count = max(trial.fold_count for trial in trials)
    completed_trials = [trial for trial in trials if trial.fold_count == max_fold_count]
    best_trial = max(completed_trials, key=lambda trial: trial.weighted_f1)
    tied_trials = [
        trial
        for trial in completed_trials
        if trial.weighted_f1 >= best_trial.weighted_f1 - best_trial.standard_error
    ]
    return min(tied_trials, key=lambda trial: (trial.candidate, trial.rounds))

"""Feature engineering for the classifier, using the extractors and enrichers named in the configuration.

To add a step, register a function `(rows, lookups, *columns) -> rows with added columns` in `EXTRACTORS` or
`ENRICHERS`. Its output for a row must depend only on that row's values in those columns. Single-column steps run
first, so multi-column steps can read their output.
"""

import inspect
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.config import Config
from hearthbook.errors import ConfigError
from hearthbook.functions.documents import to_json_record
from hearthbook.operators.cadence import with_cadence
from hearthbook.operators.enrichment import with_business_info, with_place
from hearthbook.operators.keyed import derive_per_distinct_value
from hearthbook.operators.lookups import MISSING, Lookups
from hearthbook.operators.merchants import with_normalized_name
from hearthbook.operators.rows import require_columns
from hearthbook.operators.similarity import with_semantic_class
from hearthbook.workspace import materialize

FeatureStep = Callable[..., DataFrame]


def with_calendar_features(rows: DataFrame, column: str) -> DataFrame:
    """Add the `weekday` (Monday is 0), `day` and `month` of a date column."""
    return rows.withColumns(
        {
            "weekday": F.weekday(column),
            "day": F.dayofmonth(column),
            "month": F.month(column),
        }
    )


EXTRACTORS: dict[str, FeatureStep] = {
    "calendar": lambda rows, lookups, column: with_calendar_features(rows, column),
    "merchant_name": lambda rows, lookups, column: with_normalized_name(
        rows, lookups.rules, column
    ),
    "cadence": with_cadence,
    "semantic_class": with_semantic_class,
}
ENRICHERS: dict[str, FeatureStep] = {
    "search": lambda rows, lookups, column: with_business_info(
        rows, lookups.answers, lookups.rules, column
    ),
    "places": lambda rows, lookups, column: with_place(rows, lookups.answers, column),
}


def with_features(
    rows: DataFrame,
    lookups: Lookups,
    config: Config,
    annotate: Callable[..., DataFrame] | None = None,
    answer: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Add the configured feature columns and `features`, a JSON record of them that is stored with predictions.

    A derived column overwrites an input column of the same name; for example, the business type replaces the ledger's
    `type`. Null strings in derived and feature columns are filled with `MISSING`, but the JSON record keeps input nulls.

    `annotate` is a model's `with_evidence`. It is applied to each DataFrame of distinct text values, then to the rows.
    `answer` is the model's `predict`. If given, it is applied to the rows instead of `annotate`.
    """
    steps_by_columns = _group_steps_by_columns(config)
    features = list(config.training.features)
    is_included_label = ~F.col("category").isin(*config.cleaning.excluded_labels)
    lookups = replace(lookups, labelled=lookups.labelled.filter(is_included_label))
    derived = _with_ledger_columns(
        rows, lookups.ledger, {name for columns in steps_by_columns for name in columns}
    )
    for columns, steps in steps_by_columns.items():
        require_columns(derived, columns)
        apply_steps = partial(_run_steps, columns=columns, steps=steps, lookups=lookups)
        if len(columns) > 1:
            derived = apply_steps(materialize(derived))
        elif dict(derived.dtypes)[columns[0]] == "string":
            # Merchant descriptions repeat heavily, so process each distinct value once and attach results in one join.
            derived = derive_per_distinct_value(
                derived, columns[0], partial(apply_steps, annotate=annotate)
            )
        else:
            derived = apply_steps(derived)
    derived = derived.drop(*config.cleaning.exclude_columns)
    if unknown_features := [name for name in features if name not in derived.columns]:
        raise ConfigError(
            f"no configured step provides the features {unknown_features}"
        )
    derived = derived.withColumn("features", F.struct(*features)).fillna(
        MISSING, features
    )
    if apply_model := answer or annotate:
        derived = apply_model(derived, like=rows.fillna(MISSING))
    return derived.withColumn("features", to_json_record("features"))


def _group_steps_by_columns(config: Config) -> dict[tuple[str, ...], list[FeatureStep]]:
    steps = defaultdict(list)
    for configured_steps, registry in (
        (config.extractors, EXTRACTORS),
        (config.enrichers, ENRICHERS),
    ):
        for name, inputs in configured_steps.items():
            if name not in registry:
                raise ConfigError(
                    f"unknown step {name!r}; this section supports {sorted(registry)}"
                )
            columns = (inputs,) if isinstance(inputs, str) else tuple(inputs)
            if len(columns) != len(
                expected_params := list(inspect.signature(registry[name]).parameters)[
                    2:
                ]
            ):
                raise ConfigError(
                    f"the step {name!r} reads {expected_params}, but is given {list(columns)}"
                )
            steps[columns].append(registry[name])
    return dict(sorted(steps.items(), key=lambda entry: len(entry[0]) > 1))


def _with_ledger_columns(
    rows: DataFrame, ledger: DataFrame, required_columns: Iterable[str]
) -> DataFrame:
    """Join in any missing required ledger columns by id, since extracts contain only the standard columns."""
    missing_columns = sorted(
        name
        for name in required_columns
        if name in ledger.columns and name not in rows.columns
    )
    return (
        rows.join(ledger.select("id", *missing_columns), "id", "left")
        if missing_columns
        else rows
    )


def _run_steps(
    rows: DataFrame,
    columns: tuple[str, ...],
    steps: list[FeatureStep],
    lookups: Lookups,
    annotate: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    derived = rows
    for step in steps:
        derived = step(derived, lookups, *columns)
    derived = derived.fillna(
        MISSING, [name for name in derived.columns if name not in rows.columns]
    )
    if not annotate:
        return derived
    # Temporarily rename the text column to hide it from `annotate`: it is the join key and must keep its nulls.
    return annotate(
        materialize(derived).withColumnRenamed(columns[0], "_text")
    ).withColumnRenamed("_text", columns[0])

"""Configuration for the category model: feature extraction, data cleaning, training and scoring."""

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from pathlib import Path
from typing import Any

from hearthbook.errors import ConfigError

MAX_ROUNDS, MAX_DEPTH = 400, 10


@dataclass(frozen=True)
class Cleaning:
    """Columns to drop and labels to exclude from training (by default, investments and ignored rows)."""

    exclude_columns: Sequence[str] = ()
    min_label_count: int = 5
    excluded_labels: Sequence[int] = (41, 47)


@dataclass(frozen=True)
class Training:
    """Feature columns and train/test split settings."""

    features: Sequence[str] = (
        "account_number",
        "weekday",
        "type",
        "normalized",
        "category_raw",
        "charged_amount",
        "day",
        "month",
    )
    train_share: float = 0.7
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.features or len(set(self.features)) < len(self.features):
            raise ConfigError(
                "training.features must name at least one column, and each only once"
            )
        if not 0 < self.train_share < 1:
            raise ConfigError("training.train_share must lie between 0 and 1")


@dataclass(frozen=True)
class ModelParams:
    """Model type and hyperparameters.

    Attributes:
        rounds: Number of training rounds. Training evaluates round counts up to this value and keeps the best.
        smoothing: Number of examples at which a feature value's statistics get 50% weight.
        name_features: Features that hold merchant names. Their tokens are also used, to handle unseen names.
        depth: Maximum depth of each tree in `BoostedTrees`.
        learning_rate: Weight of every tree after the first.
        folds: Number of folds for target encoding, so that the trees train only on out-of-fold class frequencies.
        combinations: Maximum number of pairwise feature crosses to target-encode for the trees.
    """

    kind: str = "CountMixture"
    rounds: int = 5
    smoothing: float = 1.0
    name_features: Sequence[str] = ("normalized",)
    depth: int = 4
    learning_rate: float = 0.5
    folds: int = 5
    combinations: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.rounds <= MAX_ROUNDS:
            raise ConfigError(f"model.rounds must lie between 1 and {MAX_ROUNDS}")
        if self.smoothing <= 0:
            raise ConfigError("model.smoothing must be above 0")
        if not (1 <= self.depth <= MAX_DEPTH and 0 < self.learning_rate <= 1):
            raise ConfigError(
                f"model.depth must lie between 1 and {MAX_DEPTH}, and model.learning_rate in (0, 1]"
            )
        if self.folds < 2 or self.combinations < 0:
            raise ConfigError(
                "model.folds must be at least 2, and model.combinations at least 0"
            )


@dataclass(frozen=True)
class Scoring:
    """Post-processing settings for model predictions.

    Attributes:
        use_rules: Whether the class rules may override a prediction.
        withheld_classes: Categories that are only assigned when certain. Defaults to those with low precision.
    """

    use_rules: bool = True
    withheld_classes: Sequence[int] = (
        7,
        10,
        11,
        16,
        26,
        27,
        29,
        30,
        31,
        32,
        38,
        41,
        43,
        45,
        46,
        47,
    )


@dataclass(frozen=True)
class Config:
    """Top-level configuration. `extractors` and `enrichers` map each step name to its input column or columns."""

    extractors: Mapping[str, str | Sequence[str]] = field(
        default_factory=lambda: {
            "calendar": "processed_date",
            "merchant_name": "description",
        }
    )
    enrichers: Mapping[str, str | Sequence[str]] = field(
        default_factory=lambda: {"search": "description"}
    )
    cleaning: Cleaning = Cleaning()
    training: Training = Training()
    model: ModelParams = ModelParams()
    scoring: Scoring = Scoring()

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> "Config":
        """Validate settings and build a config. All sections but `scoring` are required; omitted options use defaults."""
        settings = {"scoring": {}, **settings}
        sections = [section.name for section in fields(cls)]
        if missing := [
            name for name in sections if not isinstance(settings.get(name), Mapping)
        ]:
            raise ConfigError(f"the configuration lacks the sections {missing}")
        if unknown := sorted(set(settings) - set(sections)):
            raise ConfigError(f"the configuration has unknown sections {unknown}")
        return cls(
            extractors=_parse_steps(settings["extractors"]),
            enrichers=_parse_steps(settings["enrichers"]),
            cleaning=parse_section(Cleaning, settings["cleaning"]),
            training=parse_section(Training, settings["training"]),
            model=parse_section(ModelParams, settings["model"]),
            scoring=parse_section(Scoring, settings["scoring"]),
        )

    @classmethod
    def from_file(cls, path: str) -> "Config":
        """Load a config from a TOML, JSON or YAML file. YAML requires PyYAML."""
        readers = {
            ".toml": tomllib.loads,
            ".json": json.loads,
            ".yaml": _read_yaml,
            ".yml": _read_yaml,
        }
        file = Path(path)
        if file.suffix not in readers or not file.is_file():
            raise ConfigError(
                f"{file} is not a file that ends in one of {sorted(readers)}"
            )
        return cls.from_mapping(
            readers[file.suffix](file.read_text(encoding="utf-8")) or {}
        )

    def to_mapping(self) -> dict[str, Any]:
        return asdict(self)


def parse_section(section_cls: type, options: Mapping[str, Any]) -> Any:
    """Build a config section, rejecting unknown options and values whose type does not match the default's."""
    defaults = {option.name: option.default for option in fields(section_cls)}
    if unsupported := sorted(set(options) - set(defaults)):
        raise ConfigError(
            f"unsupported options {unsupported}; supported are {sorted(defaults)}"
        )
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in options.items()
    }
    for name, value in values.items():
        expected_type = type(defaults[name])
        if not isinstance(
            value, (int, float) if expected_type is float else expected_type
        ):
            raise ConfigError(
                f"{name} cannot be {value!r}; its default is {defaults[name]!r}"
            )
    return section_cls(**values)


def _parse_steps(steps: Mapping[str, Any]) -> dict[str, str | Sequence[str]]:
    for name, columns in steps.items():
        is_multi_column = (
            isinstance(columns, list | tuple)
            and len(columns) > 1
            and all(isinstance(c, str) for c in columns)
        )
        if not is_multi_column and not isinstance(columns, str):
            raise ConfigError(
                f"the step {name} takes the name of a column, or a list of several"
            )
    return {
        name: columns if isinstance(columns, str) else tuple(columns)
        for name, columns in steps.items()
    }


def _read_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ConfigError(
            "reading YAML needs PyYAML; use TOML or JSON instead"
        ) from error
    return yaml.safe_load(text)

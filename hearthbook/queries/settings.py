"""Dates and other settings for the built-in queries. The underlying jobs take these as parameters."""

from datetime import date, datetime, timezone

from hearthbook.config import Config, ModelParams, Training
from hearthbook.periods import resolve_period

REPORT_DATE = date(2024, 6, 20)
FIRST_WEEKLY_REPORT = date(2023, 4, 2)
LAST_WEEKLY_REPORT = date(2024, 6, 30)

# Incremental jobs run in two loads: records that arrived before this cutoff, then the rest.
SECOND_LOAD_FROM = datetime(2024, 6, 1, tzinfo=timezone.utc)
RECENT_PURCHASES_FROM = date(2024, 5, 1)

TRAINING_START = date(2020, 1, 1)
TRAINING_MONTHS = 43
TRAINING_PERIOD = resolve_period(TRAINING_START, TRAINING_MONTHS)
LATEST_EXAMPLES_LIMIT = 1000
BACKTEST_AFTER = date(2022, 2, 1)
TREE_CONFIG = Config(model=ModelParams(kind="BoostedTrees", rounds=20))
# Baseline model that needs no merchant lookups; the full model is evaluated as its challenger.
SECTOR_CONFIG = Config(
    extractors={},
    enrichers={},
    training=Training(features=("category_raw", "charged_amount")),
)
# Hyperparameter grid, evaluated on unseen merchants: name token features and smoothing strength for rare values.
SEARCH_GRID = {"name_features": [(), ("normalized",)], "smoothing": [1.0, 8.0]}

SCORING_START = date(2023, 8, 1)
SCORING_MONTHS = 5
SCORING_DATE = date(2024, 2, 14)

SEARCH_TERM = "market"

# Common categories monitored for misclassification: lunch, fuel, transit, food and power.
WATCHED_CATEGORIES = (4, 17, 18, 20, 34)
# Target class for prediction explanations: food.
EXPLAINED_CLASS = 20

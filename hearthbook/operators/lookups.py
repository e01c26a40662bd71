"""Reference data available to feature steps in addition to their input rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthbook.operators.enrichment import ProviderResults
from hearthbook.operators.rules import RuleBook

# Placeholder passed to the model for null text features.
MISSING = "MISSING"
# Composite key that identifies a merchant.
MERCHANT_KEY = ("normalized", "type")


@dataclass(frozen=True)
class Lookups:
    """The rules, enrichment provider results, full `ledger`, and `labelled` rows that may be used for training."""

    rules: RuleBook
    answers: ProviderResults
    ledger: DataFrame
    labelled: DataFrame

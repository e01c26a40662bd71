"""Catalog of source tables, resolved by name."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthbook import schemas
from hearthbook.errors import ConfigError, InputError, NotFoundError
from hearthbook.operators.enrichment import ProviderResults
from hearthbook.operators.lookups import Lookups
from hearthbook.operators.rows import require_columns
from hearthbook.operators.rules import RuleBook
from hearthbook.sources.files import Location
from hearthbook.sources.table import CATALOG_PREFIX

SOURCE_SCHEMAS = {
    "bank_balance": schemas.BALANCES,
    "bank_scrapes": schemas.BANK_RUNS,
    "card_scrapes": schemas.CARD_RUNS,
    "categories": schemas.CATEGORIES,
    "category_kinds": schemas.CATEGORY_KINDS,
    "clean_transactions": schemas.CLEAN_TRANSACTIONS,
    "credit_transaction": schemas.LEDGER,
    "domain_rules": schemas.DOMAIN_RULES,
    "embeddings": schemas.EMBEDDINGS,
    "feature_cache": schemas.FEATURE_CACHE,
    "household_accounts": schemas.HOUSEHOLD_ACCOUNTS,
    "issuer_responses": schemas.ISSUER_RESPONSES,
    "model_scores": schemas.MODEL_SCORES,
    "provider_responses": schemas.PROVIDER_RESPONSES,
}


def read_relation(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Read a Spark catalog table or view and conform it to `schema`. Raise if a column is missing or incompatible."""
    try:
        df = spark.table(name)
    except AnalysisException as error:
        raise NotFoundError(f"{name!r} is no readable table or view") from error
    require_columns(df, schema.names)
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise InputError(
            f"the columns of {name} do not fit {schema.simpleString()}"
        ) from error


@dataclass(frozen=True)
class Catalog:
    """A read-only directory in which each table is a Parquet file or directory named `<name>.parquet`.

    `bindings` overrides individual tables by mapping their names to tables or views in the Spark catalog.
    """

    spark: SparkSession
    folder: str
    bindings: Mapping[str, str] = field(default_factory=dict)

    def location(self, name: str) -> Location:
        return Location(self.spark, str(self.folder)) / f"{name}.parquet"

    def address(self, name: str) -> str | None:
        """Return the table's URI or catalog reference for `Table.starts_from`, or None if it does not exist."""
        if name in self.bindings:
            return CATALOG_PREFIX + self.bindings[name]
        return self.location(name).uri() if self.location(name).exists() else None

    def table(self, name: str, like: str | None = None) -> DataFrame:
        """Read a table with its declared schema, or with the schema of the source table named by `like`."""
        schema_name = like or name
        if schema_name not in SOURCE_SCHEMAS:
            raise ConfigError(
                f"unknown source table {schema_name!r}; known are {sorted(SOURCE_SCHEMAS)}"
            )
        if name in self.bindings:
            return read_relation(
                self.spark, self.bindings[name], SOURCE_SCHEMAS[schema_name]
            )
        return self.spark.read.schema(SOURCE_SCHEMAS[schema_name]).parquet(
            self.location(name).required().path
        )

    @cached_property
    def rules(self) -> RuleBook:
        return RuleBook.from_table(self.table("domain_rules"))

    @property
    def answers(self) -> ProviderResults:
        return ProviderResults(
            self.table("feature_cache"), self.table("provider_responses")
        )

    @property
    def lookups(self) -> Lookups:
        ledger_df = self.table("credit_transaction")
        return Lookups(self.rules, self.answers, ledger_df, labelled=ledger_df)

"""Warehouse tables maintained by the jobs, stored under one root directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthbook import schemas
from hearthbook.learning.registry import ModelRegistry
from hearthbook.operators import (
    bank,
    cards,
    enrichment,
    issuer,
    mart,
    predictions,
    rejects,
    transactions,
)
from hearthbook.operators.lookups import Lookups
from hearthbook.schemas import DOUBLE, LONG, STRING, TIMESTAMP, make_struct
from hearthbook.sources.bucketed import BucketedTable, open_table
from hearthbook.sources.catalog import Catalog
from hearthbook.sources.datasets import DatasetStore
from hearthbook.sources.files import Location
from hearthbook.sources.table import Table
from hearthbook.workspace import create_scratch_dir

RUN_LOG = make_struct(
    source=STRING, scrape_id=LONG, scraped_at=TIMESTAMP, status=STRING, problem=STRING
)
BACKFILL_LOG = make_struct(
    id=STRING, scrape_id=LONG, column_name=STRING, old_value=STRING, new_value=STRING
)
COLLECTOR_FILES = make_struct(
    path=STRING,
    modified_at=TIMESTAMP,
    source=STRING,
    scrape_id=LONG,
    scraped_at=TIMESTAMP,
    byte_count=LONG,
    status=STRING,
    invalid_count=LONG,
    inserted_count=LONG,
    ignored_count=LONG,
    inserted_total=DOUBLE,
)


@dataclass(frozen=True)
class Warehouse:
    """A writable `folder` of tables layered on top of read-only `sources`.

    The ledger, balances and feature cache are seeded from the source tables of the same name, if they exist.
    Sources are read in place and never modified.
    """

    sources: Catalog
    folder: str

    @classmethod
    def temporary(cls, sources: Catalog) -> "Warehouse":
        """Create a warehouse in shared scratch storage that is deleted when the application exits."""
        return cls(sources, create_scratch_dir(sources.spark).path)

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    def location(self, name: str) -> Location:
        return Location(self.spark, str(self.folder)) / name

    def table(self, name: str) -> Table:
        """Return a table, such as a report, that takes its schema from the data written to it."""
        return Table(self.location(name))

    def read(self, name: str) -> DataFrame:
        """Read any table that a job has written."""
        return open_table(self.location(name)).read()

    @property
    def ledger(self) -> Table:
        schema = transactions.LEDGER_LINEAGE_SCHEMA
        return self._continued(
            BucketedTable, "credit_transaction", schema, ["id"], sort_by=["date"]
        )

    @property
    def balances(self) -> Table:
        return self._continued(
            Table, "bank_balance", schemas.BALANCES, ["account_number", "date"]
        )

    @property
    def feature_cache(self) -> Table:
        return self._continued(
            BucketedTable,
            "feature_cache",
            enrichment.CACHE_LINEAGE_SCHEMA,
            enrichment.CACHE_KEY,
        )

    @property
    def card_archive(self) -> Table:
        return BucketedTable(
            self.location("card_archive"), cards.ARCHIVE_SCHEMA, ["identifier"]
        )

    @property
    def bank_documents(self) -> Table:
        return BucketedTable(
            self.location("bank_documents"),
            bank.DOCUMENTS_SCHEMA,
            ["document_key"],
            sort_by=["start_date"],
        )

    @property
    def bank_document_runs(self) -> Table:
        return Table(
            self.location("bank_document_runs"),
            bank.DOCUMENT_RUNS_SCHEMA,
            ["scrape_id"],
        )

    @property
    def issuer_statements(self) -> Table:
        return Table(
            self.location("issuer_statements"),
            issuer.STATEMENTS_SCHEMA,
            ["response_id", "account_number"],
        )

    @property
    def quarantine(self) -> Table:
        return Table(
            self.location("quarantine"), rejects.REJECTS_SCHEMA, rejects.REJECT_KEY
        )

    @property
    def run_log(self) -> Table:
        return Table(self.location("run_log"), RUN_LOG, ["source", "scrape_id"])

    @property
    def backfill_log(self) -> Table:
        return Table(
            self.location("backfill_log"),
            BACKFILL_LOG,
            ["id", "scrape_id", "column_name"],
        )

    @property
    def collector_files(self) -> Table:
        return Table(self.location("collector_files"), COLLECTOR_FILES, ["path"])

    @property
    def file_quarantine(self) -> Table:
        return Table(
            self.location("file_quarantine"),
            rejects.FILE_REJECTS_SCHEMA,
            rejects.FILE_REJECT_KEY,
        )

    @property
    def expense_mart(self) -> Table:
        return Table(
            self.location("expense_mart"),
            mart.MART_SCHEMA,
            mart.MART_KEY,
            partition_by=["yearmonth"],
        )

    @property
    def predictions(self) -> Table:
        return BucketedTable(
            self.location("predictions"), predictions.PREDICTIONS_SCHEMA, ["id"]
        )

    @property
    def datasets(self) -> DatasetStore:
        return DatasetStore(self.location("datasets"), schemas.TRAINING_EXTRACT)

    @property
    def models(self) -> ModelRegistry:
        return ModelRegistry(self.location("models"))

    @cached_property
    def categories(self) -> DataFrame:
        return self.sources.table("categories")

    def lookups(self) -> Lookups:
        """Return the rules together with current snapshots of the provider results and the ledger."""
        provider_results = enrichment.ProviderResults(
            self.feature_cache.read(), self.sources.table("provider_responses")
        )
        ledger_df = self.ledger.read()
        return Lookups(
            self.sources.rules, provider_results, ledger_df, labelled=ledger_df
        )

    def _continued(
        self,
        table_cls: type[Table],
        name: str,
        schema: StructType,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> Table:
        return table_cls(
            self.location(name),
            schema,
            key,
            sort_by=sort_by,
            starts_from=self.sources.address(name),
        )

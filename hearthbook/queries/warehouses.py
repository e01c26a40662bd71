"""Temporary warehouses used by the built-in queries to run their jobs."""

from pyspark.sql import SparkSession

from hearthbook.config import Config
from hearthbook.operators.examples import build_training_extract
from hearthbook.plans.training import fit_and_register
from hearthbook.queries.settings import TRAINING_PERIOD
from hearthbook.sources.catalog import Catalog
from hearthbook.sources.warehouse import Warehouse


def create_temporary_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    return Warehouse.temporary(Catalog(spark, sf_dir))


def create_warehouse_with_model(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Create a temporary warehouse and register a model fitted on the training period."""
    warehouse = create_temporary_warehouse(spark, sf_dir)
    fit_and_register(
        build_training_extract(
            warehouse.ledger.read(), warehouse.categories, TRAINING_PERIOD
        ),
        warehouse,
        Config(),
    )
    return warehouse

"""Publish the expense mart stages to the Spark catalog for dashboards and other SQL consumers.

The stages are views, so they copy no data, reflect the source at query time, and push filters down to the source scan.
The catalog stores views as SQL text, so the stages in `operators.mart` are duplicated here in SQL.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from hearthbook.errors import ConfigError
from hearthbook.operators.mart import NON_EXPENSE_CATEGORIES, stage_expenses
from hearthbook.schemas import CLEAN_TRANSACTIONS, make_struct
from hearthbook.sources.catalog import read_relation
from hearthbook.sources.files import Location

_REQUIRED_COLUMNS = (
    "transaction_id",
    "date",
    "account_number",
    "charged",
    "transaction_type",
    "category_id",
    "category",
)

# View definition for each stage, in dependency order.
STAGES = {
    "staging": """
        SELECT date_format(date, 'yyyy-MM-dd') AS datetime, category, bigint(category_id) AS category_id,
               double(charged) AS charged, account_number, transaction_id
        FROM {source}
        WHERE category_id IS NULL OR (transaction_type = 'expense' AND category_id NOT IN {excluded})
    """,
    "daily": """
        SELECT account_number, category_id, datetime, left(datetime, 7) AS yearmonth, max(category) AS category,
               sum(bigint(rint(charged * 100))) / 100 AS daily_expense
        FROM {schema}.staging
        GROUP BY account_number, category_id, datetime
    """,
    "days": """
        SELECT datetime, left(datetime, 7) AS yearmonth FROM {schema}.staging GROUP BY datetime
    """,
    "mart": """
        SELECT datetime, category, category_id, account_number,
               sum(bigint(rint(daily_expense * 100))) OVER (
                   PARTITION BY account_number, category_id, yearmonth ORDER BY datetime ROWS UNBOUNDED PRECEDING
               ) / 100 AS month_to_date_expense
        FROM {schema}.daily
        WHERE datetime IS NOT NULL
    """,
}

_RECONCILIATION_SQL = """
    WITH month_ends AS (
        SELECT left(datetime, 7) AS yearmonth, count(*) AS row_count, max_by(month_to_date_expense, datetime) AS amount
        FROM {schema}.mart
        GROUP BY account_number, category_id, left(datetime, 7)
    ),
    lines (stage, yearmonth, row_count, amount) AS (
        SELECT 'staging', left(datetime, 7), 1, charged FROM {schema}.staging
        UNION ALL SELECT 'daily', yearmonth, 1, daily_expense FROM {schema}.daily
        UNION ALL SELECT 'days', yearmonth, 1, NULL FROM {schema}.days
        UNION ALL SELECT 'mart', * FROM month_ends
    )
    SELECT yearmonth,
           sum(IF(stage = 'staging', row_count, 0)) AS staging_count,
           sum(IF(stage = 'daily', row_count, 0)) AS daily_count,
           sum(IF(stage = 'days', row_count, 0)) AS day_count,
           sum(IF(stage = 'mart', row_count, 0)) AS mart_count,
           sum(IF(stage = 'staging', cents, 0)) / 100 AS staging_total,
           sum(IF(stage = 'daily', cents, 0)) / 100 AS daily_total,
           sum(IF(stage = 'mart', cents, 0)) / 100 AS mart_total
    FROM (SELECT *, coalesce(bigint(rint(amount * 100)), 0) AS cents FROM lines)
    GROUP BY yearmonth
"""


def publish_mart(spark: SparkSession, source: str, schema: str) -> None:
    """Create or replace the `STAGES` views in `schema` over the clean transactions table or view named `source`.

    The source is never modified, and nothing is published unless it has all required columns. A permanent view cannot
    reference a temporary one, so a temporary source's expenses are first copied to a new directory under the schema.
    """
    schema, required_schema = _quote_identifier(schema), make_struct(
        **{name: CLEAN_TRANSACTIONS[name].dataType for name in _REQUIRED_COLUMNS}
    )
    transactions = read_relation(spark, _quote_identifier(source), required_schema)
    source_table = spark.catalog.getTable(_quote_identifier(source))
    existing = [
        spark.catalog.getTable(name)
        for stage in STAGES
        if spark.catalog.tableExists(name := f"{schema}.{stage}")
    ]
    if conflicts := [
        relation.name
        for relation in existing
        if relation == source_table or relation.tableType != "VIEW"
    ]:
        raise ConfigError(
            f"publishing in {schema} would replace the source or a table: {conflicts}"
        )

    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    relation = _quote_identifier(source)
    if source_table.isTemporary:
        snapshot = (
            Location(spark, spark.catalog.getDatabase(schema).locationUri)
            / f"expenses_{uuid.uuid4().hex}"
        )
        stage_expenses(transactions).write.parquet(snapshot.path)
        relation = f"parquet.`{snapshot.path}`"
    for stage, template in STAGES.items():
        query = template.format(
            source=relation, schema=schema, excluded=NON_EXPENSE_CATEGORIES
        )
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{stage} AS {query}")


def reconcile_mart(spark: SparkSession, schema: str) -> DataFrame:
    """Return monthly row counts and totals per published stage. The three totals should match for non-null months."""
    return spark.sql(_RECONCILIATION_SQL.format(schema=_quote_identifier(schema)))


def _quote_identifier(name: str) -> str:
    """Validate an identifier of one to three parts and backtick-quote it for use in SQL."""
    if not re.fullmatch(r"([\w-]+|`[^`]+`)(\.([\w-]+|`[^`]+`)){0,2}", name):
        raise ConfigError(f"{name!r} is not the name of a schema, table or view")
    return ".".join(
        f"`{part.strip('`')}`" for part in re.findall(r"[\w-]+|`[^`]+`", name)
    )

"""DuckDB reference SQL for the exact column profile in `profiling`."""

from hearthbook.schemas import DOUBLE, LEDGER


def _column_profile_sql(column: str, is_amount: bool) -> str:
    string_cast = "::DECIMAL(38, 2)::VARCHAR" if is_amount else "::VARCHAR"
    numeric_expr = column if is_amount else "NULL::DOUBLE"
    mode_from_clause = f"""
        FROM (SELECT {column} AS value, count(*) AS n FROM credit_transaction WHERE {column} IS NOT NULL
              GROUP BY ALL ORDER BY n DESC, value LIMIT 1)"""
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count, min({column}){string_cast} AS min_value,
           max({column}){string_cast} AS max_value, (SELECT value{string_cast} {mode_from_clause}) AS top_value,
           coalesce((SELECT n {mode_from_clause}), 0) AS top_count, avg({numeric_expr}) AS mean, stddev_samp({numeric_expr}) AS stddev
    FROM credit_transaction
    """


LEDGER_COLUMN_PROFILE = "UNION ALL".join(
    _column_profile_sql(field.name, field.dataType == DOUBLE) for field in LEDGER
)

"""Reference DuckDB SQL that returns the same rows as the queries in `budget`, kept as simple as possible."""

IS_EXPENSE = "(category_id IS NULL OR (transaction_type = 'expense' AND category_id NOT IN (41, 47)))"

THEME_EXPR = """
    coalesce(categories.theme,
             CASE holder WHEN 'first' THEN 'variable_first' WHEN 'second' THEN 'variable_second' END, 'variable_shared')
"""

THEME_LIMIT_EXPR = """
    CASE theme WHEN 'fixed' THEN 13000 WHEN 'groceries' THEN 2600 WHEN 'variable_second' THEN 2500
               WHEN 'variable_first' THEN 2000 WHEN 'variable_shared' THEN 1000 WHEN 'transport' THEN 850 END
"""


def _mart_sql(condition: str = "true") -> str:
    return f"""
    SELECT account_number, category_id, date, max(category) AS category,
           sum(sum(charged::DECIMAL(18, 2))) OVER (
               PARTITION BY account_number, category_id, date_trunc('month', date) ORDER BY date) AS total
    FROM clean_transactions WHERE {IS_EXPENSE} AND date IS NOT NULL AND {condition}
    GROUP BY account_number, category_id, date
    """


def _report_ctes(report_days_sql: str) -> str:
    return f"""
    mart AS ({_mart_sql()}),
    snapshots AS (
        SELECT * FROM mart JOIN ({report_days_sql}) ON date BETWEEN date_trunc('month', report_day) AND report_day
        WHERE category IS NOT NULL AND account_number IS NOT NULL
        QUALIFY date = max(date) OVER (PARTITION BY report_day, account_number, category)
    ),
    reports AS (
        SELECT *, {THEME_LIMIT_EXPR} AS allowed FROM (
            SELECT report_day, household_id, {THEME_EXPR} AS theme, coalesce(sum(total), 0) AS spent
            FROM snapshots JOIN household_accounts USING (account_number) LEFT JOIN categories ON id = category_id
            GROUP BY ALL)
    )"""


def _format_one_decimal(numerator: str, denominator: str) -> str:
    tenths = f"((20 * abs({numerator}) + {denominator}) // (2 * {denominator}))"
    return f"IF({numerator} < 0 AND {tenths} > 0, '-', '') || ({tenths} // 10) || '.' || ({tenths} % 10)"


_REPORT_CTES = _report_ctes("SELECT DATE '2024-06-20' AS report_day")
_AMOUNT_EXPRS = "spent::DOUBLE AS expense, allowed::DOUBLE AS budget_limit, (allowed - spent)::DOUBLE AS diff"
_SUNDAYS_SQL = "SELECT unnest(generate_series(DATE '2023-04-02', DATE '2024-06-30', INTERVAL 7 DAY))::DATE AS report_day"

EXPENSE_STAGING = f"""
SELECT date::VARCHAR AS datetime, category, category_id, charged, account_number, transaction_id
FROM clean_transactions WHERE {IS_EXPENSE}
"""

DAILY_EXPENSES = f"""
SELECT account_number, category_id, date::VARCHAR AS datetime, strftime(date, '%Y-%m') AS yearmonth,
       max(category) AS category, sum(charged::DECIMAL(18, 2))::DOUBLE AS daily_expense
FROM clean_transactions WHERE {IS_EXPENSE} GROUP BY account_number, category_id, date
"""

EXPENSE_DAYS = f"SELECT DISTINCT datetime, yearmonth FROM ({DAILY_EXPENSES})"

EXPENSE_MART = f"""
SELECT date::VARCHAR AS datetime, category, category_id, account_number, total::DOUBLE AS month_to_date_expense
FROM ({_mart_sql()})
"""

EXPENSE_MART_REFRESH = f"""
WITH earlier AS ({_mart_sql("loaded_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'")}), later AS ({_mart_sql()})
SELECT later.account_number, later.category_id, later.date::VARCHAR AS datetime,
       IF(earlier.date IS NULL, 'insert', 'update') AS change_kind, later.category,
       earlier.total::DOUBLE AS old_expense, later.total::DOUBLE AS new_expense
FROM later LEFT JOIN earlier
  ON earlier.date = later.date AND earlier.account_number IS NOT DISTINCT FROM later.account_number
 AND earlier.category_id IS NOT DISTINCT FROM later.category_id
WHERE earlier.date IS NULL OR earlier.total IS DISTINCT FROM later.total
   OR earlier.category IS DISTINCT FROM later.category
"""

MTD_SNAPSHOT = f"""
WITH {_REPORT_CTES}
SELECT account_number, category, category_id, report_day::VARCHAR AS datetime, date AS last_expense_date,
       total::DOUBLE AS month_to_date_expense
FROM snapshots
"""

MTD_EXPENSE_ROWS = f"""
SELECT date, charged, clean_transactions.category, description, account_number, category_id, household_id,
       {THEME_EXPR} AS theme
FROM clean_transactions LEFT JOIN household_accounts USING (account_number) LEFT JOIN categories ON id = category_id
WHERE transaction_type = 'expense' AND date BETWEEN DATE '2024-06-01' AND DATE '2024-06-20'
"""

BUDGET_REPORT = f"WITH {_REPORT_CTES} SELECT household_id, theme, report_day::VARCHAR AS datetime, {_AMOUNT_EXPRS} FROM reports"

BUDGET_WEEKLY_HISTORY = f"WITH {_report_ctes(_SUNDAYS_SQL)} SELECT report_day, household_id, theme, {_AMOUNT_EXPRS} FROM reports"

BUDGET_TOTALS = f"""
WITH {_REPORT_CTES}
SELECT household_id, theme_count, over_count, {_AMOUNT_EXPRS}, (100 * spent)::DOUBLE / nullif(allowed, 0) AS used_pct
FROM (SELECT household_id, count(*) AS theme_count, count(*) FILTER (reports.spent > reports.allowed) AS over_count,
             coalesce(sum(reports.spent), 0) AS spent, coalesce(sum(reports.allowed), 0)::BIGINT AS allowed
      FROM reports GROUP BY ROLLUP (household_id))
"""

_PROGRESS_SQL = f"""
WITH {_REPORT_CTES},
lines AS (
    SELECT household_id, theme, (100 * spent)::BIGINT AS cents, nullif(allowed, 0)::BIGINT AS allowed
    FROM (SELECT household_id, theme, spent, allowed FROM reports
          UNION ALL SELECT household_id, 'total', sum(spent), sum(allowed) FROM reports GROUP BY household_id)
)
SELECT household_id, theme, cents,
       CASE WHEN k <= 20 THEN repeat('▓', greatest(k, 0)) || repeat('░', 20 - k)
            WHEN k > 20 THEN repeat('▓', 20) || repeat('█', k - 20) END AS bar,
       {_format_one_decimal("cents", "100")} || ' ₪ / ' || allowed || '.0 ₪ (' || {_format_one_decimal("cents", "allowed")} || '%)'
           AS amounts
FROM (SELECT *, sign(cents) * (abs(cents) // (5 * allowed)) AS k FROM lines)
"""

BUDGET_PROGRESS_MESSAGES = (
    f"SELECT household_id, theme, bar, amounts FROM ({_PROGRESS_SQL})"
)

BUDGET_OUTBOX_MESSAGES = f"""
SELECT household_id,
       coalesce(list_position(['total', 'fixed', 'groceries', 'variable_second', 'variable_first', 'variable_shared',
                               'transport'], theme), 8)::BIGINT AS position,
       theme,
       concat_ws(chr(10) || chr(10), IF(theme = 'total', 'Daily status :: 2024-06-20', NULL), theme, bar,
                 coalesce(amounts, {_format_one_decimal("cents", "100")} || ' ₪')) AS text
FROM ({_PROGRESS_SQL})
"""

THEME_DRILLDOWN = f"""
WITH lines AS (
    SELECT *, concat(' - ', strftime(date, '%d/%m'), chr(9), ' <b>', description, '</b> ', chr(9), chr(9),
                     {_format_one_decimal("cents", "100")}, '₪') AS line
    FROM (SELECT *, (charged::DECIMAL(18, 2) * 100)::BIGINT AS cents FROM ({MTD_EXPENSE_ROWS}))
    WHERE household_id IS NOT NULL
)
SELECT household_id, theme, row_number() OVER (
           PARTITION BY household_id, theme ORDER BY date DESC, category NULLS FIRST, account_number, line
       ) AS line_number, line
FROM lines
UNION ALL
SELECT household_id, theme, 0, 'nothing found'
FROM (SELECT DISTINCT household_id, unnest(
          ['fixed', 'groceries', 'transport', 'variable_first', 'variable_second', 'variable_shared']) AS theme
      FROM household_accounts)
ANTI JOIN lines USING (household_id, theme)
"""

THEME_DRILLDOWN_MESSAGES = f"""
SELECT household_id, theme, page, count(*) OVER (PARTITION BY household_id, theme) AS page_count,
       (count(*) FILTER (line_number > 0))::INT AS line_count,
       IF(max(line_number) = 0, 'לא נמצאו פרטים עבור ' || theme,
          ' פירוט' || theme || chr(10) || string_agg(chr(10) || line, '' ORDER BY line_number)) AS message
FROM (SELECT *, greatest(line_number - 1, 0) // 20 + 1 AS page FROM ({THEME_DRILLDOWN}))
GROUP BY household_id, theme, page
"""

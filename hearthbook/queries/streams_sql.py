"""DuckDB reference SQL that computes the final output of the queries in `streams` in a single batch."""

from hearthbook.queries.budget_sql import IS_EXPENSE, THEME_EXPR, THEME_LIMIT_EXPR
from hearthbook.queries.collection_sql import BANK_TRANSACTIONS, CARD_TRANSACTIONS
from hearthbook.queries.merchants_sql import FLATTENED_RESPONSE_COLUMNS

STREAMED_CARD_ROWS = f"""
WITH {CARD_TRANSACTIONS}
SELECT id, description, notes, date, processed_date, charged_amount, original_amount, category_raw, account_number,
       type, scrape_id
FROM new_cards
"""

CURRENT_BALANCES = f"""
WITH {BANK_TRANSACTIONS}
SELECT account_number, scrape_id, date, balance, credit_limit, credit_utilization, balance_currency,
       count(*) OVER (PARTITION BY account_number) AS reading_count
FROM readings
QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY scraped_at DESC, scrape_id DESC, account_place DESC) = 1
"""

DAILY_TOTALS = f"""
SELECT account_number, category_id, date, count(*) FILTER (NOT is_late) AS transaction_count,
       (sum(charged::DECIMAL(18, 2)) FILTER (NOT is_late))::DOUBLE AS daily_expense,
       count(*) FILTER (is_late) AS late_count
FROM (SELECT *, timezone('UTC', loaded_at)::DATE - date > 31 AS is_late FROM clean_transactions)
WHERE {IS_EXPENSE} AND date IS NOT NULL GROUP BY ALL
"""

BUDGET_BREACHES = f"""
WITH expenses AS (
    SELECT household_id, strftime(date, '%Y-%m') AS yearmonth, {THEME_EXPR} AS theme, date, charged::DECIMAL(18, 2) AS amount
    FROM clean_transactions JOIN household_accounts USING (account_number) LEFT JOIN categories ON id = category_id
    WHERE transaction_type = 'expense' AND date IS NOT NULL AND charged IS NOT NULL AND category_id NOT IN (41, 47)
)
SELECT household_id, yearmonth, theme, min(date) FILTER (so_far > allowed) AS breach_date,
       sum(amount)::DOUBLE AS month_expense, allowed::DOUBLE AS budget_limit
FROM (SELECT *, {THEME_LIMIT_EXPR} AS allowed,
             sum(amount) OVER (PARTITION BY household_id, yearmonth, theme ORDER BY date) AS so_far
      FROM expenses)
GROUP BY ALL HAVING breach_date IS NOT NULL
"""

_MERGED_RESPONSE_COLUMNS = ", ".join(
    f"""coalesce((SELECT response.{column} FROM provider_responses response
                  WHERE response.provider = known.provider AND response.cache_key = known.cache_key
                    AND response.{column} IS NOT NULL
                  ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1), known.{column}) AS {column}"""
    for column in ("knowledge_graph", "organic_results", "place_results")
)

MERGED_FEATURE_CACHE = f"""
WITH fetches AS (
    SELECT provider, cache_key, count(DISTINCT fetch_id) AS fetch_count, max(fetched_at) AS last_fetched_at
    FROM provider_responses GROUP BY ALL
),
known AS (FROM feature_cache FULL JOIN fetches USING (provider, cache_key))
SELECT provider, cache_key, {FLATTENED_RESPONSE_COLUMNS}, coalesce(fetch_count, 0) AS fetch_count,
       timezone('UTC', last_fetched_at) AS last_fetched_at
FROM (SELECT provider, cache_key, fetch_count, last_fetched_at, {_MERGED_RESPONSE_COLUMNS} FROM known)
"""

"""Reference DuckDB SQL that returns the same rows as the queries in `collection`, written for readability."""

_LEDGER_COLUMNS = """
    id, description, notes, date, processed_date, charged_amount, original_amount, category, category_raw,
    account_number, type
"""


def _parse_json(expr: str) -> str:
    """Return SQL that parses JSON or yields NULL. Rejects trailing commas, which DuckDB accepts but JSON does not."""
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_trailing_comma = rf"regexp_matches({without_strings}, ',\s*[\]}}]')"
    return f"CASE WHEN json_valid({expr}) AND NOT {has_trailing_comma} THEN {expr}::JSON END"


def _parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(rtrim({expr}, 'Z') AS TIMESTAMP) END"


def _parse_iso_date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_cast({expr} AS DATE) END"


def _parse_day_first_date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"


def _explode_transactions_sql(runs_table: str) -> str:
    return f"""
    SELECT scrape_id, scraped_at, txn,
           (row_number() OVER (PARTITION BY scrape_id ORDER BY account_place, txn_place) - 1)::INT AS txn_index,
           coalesce(account ->> 'accountNumber', 'NA') AS account_number,
           account ->> 'accountNumber' AS reported_account,
           account ->> 'index' AS account_index,
           txn ->> 'identifier' AS identifier,
           txn ->> 'description' AS description,
           txn ->> 'memo' AS notes,
           txn ->> 'type' AS type,
           txn ->> 'status' AS status,
           txn ->> 'category' AS category_raw,
           NULL::BIGINT AS category,
           txn ->> 'originalCurrency' AS original_currency,
           (txn ->> 'chargedAmount')::DOUBLE AS charged_amount,
           (txn ->> 'originalAmount')::DOUBLE AS original_amount,
           (txn ->> '$.installments.number')::INT AS installment_number,
           (txn ->> '$.installments.total')::INT AS installment_total,
           {_parse_timestamp("txn ->> 'date'")} AS purchased_at,
           {_parse_timestamp("txn ->> 'processedDate'")} AS processed_at,
           purchased_at::DATE AS date,
           processed_at::DATE AS processed_date,
           description IS NOT NULL AND charged_amount IS NOT NULL AND original_amount IS NOT NULL
               AND purchased_at IS NOT NULL AND processed_at IS NOT NULL AS is_complete
    FROM (SELECT *, unnest(txns) AS txn, generate_subscripts(txns, 1) AS txn_place
          FROM (SELECT *, json_extract(account, '$.txns[*]') AS txns
                FROM (SELECT scrape_id, scraped_at, unnest(accounts) AS account,
                             generate_subscripts(accounts, 1) AS account_place
                      FROM {runs_table})))
    """


CARD_TRANSACTIONS = f"""
card_layouts AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN json_type(doc) = 'OBJECT' AND list_contains(json_keys(doc), 'accounts') THEN 'accounts'
        WHEN json(doc)::VARCHAR IN ('[]', '{{}}') THEN 'empty'
        WHEN json_type(doc) != 'ARRAY' OR json_type(doc, '$[0]') != 'OBJECT' THEN 'unknown'
        WHEN list_contains(json_keys(doc, '$[0]'), 'identifier') THEN 'transaction_list'
        WHEN list_contains(json_keys(json_extract(doc, '$[0].*')[1]), 'txns') THEN 'account_list'
        ELSE 'unknown' END AS layout
    FROM (SELECT scrape_id, scraped_at, {_parse_json("payload")} AS doc FROM card_scrapes)
),
card_runs AS (
    SELECT *, CASE layout
        WHEN 'accounts' THEN json_extract(doc, '$.accounts[*]')
        WHEN 'transaction_list' THEN [json_object('txns', doc)]
        WHEN 'account_list' THEN json_extract(doc, '$[*].*') END AS accounts
    FROM card_layouts
),
card_transactions AS ({_explode_transactions_sql("card_runs")}),
valid_cards AS (SELECT identifier AS id, * FROM card_transactions WHERE identifier IS NOT NULL AND is_complete),
new_cards AS (
    SELECT * FROM valid_cards WHERE id NOT IN (SELECT id FROM credit_transaction)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at, scrape_id, txn_index) = 1
)"""


def _canonical_json_value(field: str) -> str:
    return rf"""CASE json_type(txn, '$.{field}') WHEN 'VARCHAR' THEN '"' || coalesce(array_to_string([
        CASE WHEN c IN ('"', '\') THEN '\' || c
             WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || substr('btn fr', unicode(c) - 7, 1)
             WHEN unicode(c) BETWEEN 32 AND 126 THEN c
             WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
             ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024) END
        FOR c IN regexp_extract_all(txn ->> '{field}', '(?s).')], ''), '') || '"'
        ELSE coalesce(txn ->> '{field}', 'null') END"""


_BANK_START_EXPR = f"""
    CASE WHEN coalesce(start_date, '') = '' THEN timezone('UTC', scraped_at)::DATE - 30
         WHEN year({_parse_iso_date("start_date")}) > 2000 THEN {_parse_iso_date("start_date")} END
"""

BANK_TRANSACTIONS = f"""
bank_runs AS (
    SELECT scrape_id, scraped_at, {_BANK_START_EXPR} AS start, {_parse_json("payload")} AS doc,
           json_extract(doc, '$.accounts[*]') AS accounts
    FROM bank_scrapes
),
bank_transactions AS (
    SELECT sha256('{{"chargedAmount": ' || {_canonical_json_value("chargedAmount")} || ', "date": ' || {_canonical_json_value("date")}
                  || ', "description": ' || {_canonical_json_value("description")}
                  || ', "identifier": ' || {_canonical_json_value("identifier")}
                  || ', "processedDate": ' || {_canonical_json_value("processedDate")} || '}}') AS id, *
    FROM ({_explode_transactions_sql("bank_runs")})
),
new_bank AS (
    SELECT * FROM bank_transactions
    WHERE is_complete AND id NOT IN (SELECT id FROM credit_transaction)
      AND scrape_id IN (SELECT scrape_id FROM bank_runs WHERE start IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at, scrape_id, txn_index) = 1
),
balance_candidates AS (
    SELECT scrape_id, scraped_at, account_place,
           account ->> 'accountNumber' AS account_number,
           list_max([{_parse_timestamp("stamp")} FOR stamp IN json_extract_string(account, '$.txns[*].date')])::DATE + 1
               AS date,
           (account ->> '$.summary.balance')::DOUBLE AS balance,
           (account ->> '$.summary.creditLimit')::DOUBLE AS credit_limit,
           (account ->> '$.summary.creditUtilization')::DOUBLE AS credit_utilization,
           account ->> '$.summary.balanceCurrency' AS balance_currency
    FROM (SELECT scrape_id, scraped_at, unnest(accounts) AS account, generate_subscripts(accounts, 1) AS account_place
          FROM bank_runs WHERE start IS NOT NULL)
),
readings AS (FROM balance_candidates WHERE COLUMNS(*) IS NOT NULL)"""

CARD_LOAD = f"""
WITH {CARD_TRANSACTIONS}
SELECT {_LEDGER_COLUMNS} FROM credit_transaction UNION ALL SELECT {_LEDGER_COLUMNS} FROM new_cards
"""

CARD_BACKFILL = f"""
WITH {CARD_TRANSACTIONS},
last_reports AS (
    SELECT id, category_raw FROM valid_cards
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, scrape_id DESC, txn_index DESC) = 1
)
SELECT ledger.* REPLACE (IF(report.id IS NULL, ledger.category_raw, report.category_raw) AS category_raw)
FROM credit_transaction ledger LEFT JOIN last_reports report ON ledger.id = report.id
"""

CARD_BACKFILL_AUDIT = f"""
WITH {CARD_TRANSACTIONS},
states AS (
    SELECT id, 0 AS step, NULL AS scrape_id, category_raw, notes, processed_date FROM credit_transaction
    UNION ALL
    (SELECT id, IF(timezone('UTC', scraped_at) < '2024-06-01', 1, 2) AS step, scrape_id, category_raw, notes,
            processed_date
     FROM valid_cards SEMI JOIN credit_transaction USING (id)
     QUALIFY row_number() OVER (PARTITION BY id, step ORDER BY scraped_at DESC, scrape_id DESC, txn_index DESC) = 1)
),
cells AS (
    SELECT id, step, scrape_id, unnest(['category_raw', 'notes', 'processed_date']) AS column_name,
           unnest([category_raw, notes, processed_date::VARCHAR]) AS new_value
    FROM states
)
SELECT id, scrape_id, column_name, lag(new_value) OVER (PARTITION BY id, column_name ORDER BY step) AS old_value,
       new_value
FROM cells QUALIFY step > 0 AND old_value IS DISTINCT FROM new_value
"""

CARD_ARCHIVE_LOAD = f"""
WITH {CARD_TRANSACTIONS}
SELECT identifier, scrape_id, account_number, type, status, txn ->> 'date' AS date,
       txn ->> 'processedDate' AS processed_date, original_amount, original_currency, charged_amount,
       txn ->> 'chargedCurrency' AS charged_currency, description, notes AS memo, category_raw AS category,
       CASE WHEN json_type(txn, '$.installments') = 'OBJECT'
            THEN struct_pack(number := installment_number::DOUBLE, total := installment_total) END AS installments
FROM card_transactions WHERE identifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY scraped_at, scrape_id, txn_index) = 1
"""

BANK_LOAD = f"""
WITH {BANK_TRANSACTIONS}
SELECT {_LEDGER_COLUMNS} FROM credit_transaction UNION ALL SELECT {_LEDGER_COLUMNS} FROM new_bank
"""

BANK_BALANCE_LOAD = f"""
WITH {BANK_TRANSACTIONS}
SELECT account_number, date, balance, credit_limit, credit_utilization, balance_currency FROM bank_balance
UNION ALL
(SELECT account_number, date, balance, credit_limit, credit_utilization, balance_currency
 FROM readings ANTI JOIN bank_balance USING (account_number, date)
 QUALIFY row_number() OVER (PARTITION BY account_number, date ORDER BY scraped_at, scrape_id, account_place) = 1)
"""

BANK_DOCUMENT_UPSERT = f"""
WITH {BANK_TRANSACTIONS},
keyed AS (
    SELECT *, doc ->> '$.accounts[0].accountNumber' AS account_number,
           sha256(start::VARCHAR || ',' || account_number) AS document_key
    FROM bank_runs
),
notices AS (
    SELECT document_key, doc ->> 'notice' AS notice FROM keyed WHERE list_contains(json_keys(doc), 'notice')
    QUALIFY row_number() OVER (PARTITION BY document_key ORDER BY scraped_at DESC, scrape_id DESC) = 1
)
SELECT document_key, start AS start_date, account_number, count(*) OVER (PARTITION BY document_key) AS run_count,
       scrape_id AS last_scrape_id, notice, len(accounts) AS account_count,
       len(json_extract(doc, '$.accounts[*].txns[*]')) AS transaction_count,
       (doc ->> '$.accounts[0].summary.balance')::DOUBLE AS balance
FROM keyed LEFT JOIN notices USING (document_key) WHERE document_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_key ORDER BY scraped_at DESC, scrape_id DESC) = 1
"""

DAILY_COLLECTION_RUN = f"""
WITH {CARD_TRANSACTIONS}, {BANK_TRANSACTIONS}
SELECT account_number, strftime(date, '%Y-%m') AS yearmonth,
       count(*) FILTER (origin = 'stored') AS stored_count,
       count(*) FILTER (origin = 'card') AS card_count,
       count(*) FILTER (origin = 'bank') AS bank_count,
       sum(charged_amount::DECIMAL(18, 2))::DOUBLE AS charged_total
FROM (SELECT 'stored' AS origin, account_number, date, charged_amount FROM credit_transaction
      UNION ALL SELECT 'card', account_number, date, charged_amount FROM new_cards
      UNION ALL SELECT 'bank', account_number, date, charged_amount FROM new_bank)
GROUP BY ALL
"""

CARD_TRANSACTIONS_FLATTEN = f"""
WITH {CARD_TRANSACTIONS}
SELECT scrape_id, txn_index, account_number, account_index, identifier, purchased_at, processed_at, type, status,
       description, charged_amount, original_amount, original_currency, installment_number, installment_total
FROM card_transactions
"""

CARD_QUALITY_REPORT = f"""
WITH {CARD_TRANSACTIONS}
SELECT 'unreadable' AS rule, count(*) AS checked_count, count(*) FILTER (doc IS NULL) AS failed_count FROM card_runs
UNION ALL SELECT 'no_transactions', count(*),
    count(*) FILTER (doc IS NOT NULL AND scrape_id NOT IN (SELECT scrape_id FROM card_transactions)) FROM card_runs
UNION ALL SELECT 'identifier', count(*), count(*) FILTER (identifier IS NULL) FROM card_transactions
UNION ALL SELECT 'description', count(*), count(*) FILTER (description IS NULL) FROM card_transactions
UNION ALL SELECT 'currency', count(*), count(*) FILTER (original_currency IS NULL) FROM card_transactions
UNION ALL SELECT 'amounts', count(*), count(*) FILTER (charged_amount + original_amount IS NULL) FROM card_transactions
UNION ALL SELECT 'dates', count(*), count(*) FILTER (date IS NULL OR processed_date IS NULL) FROM card_transactions
UNION ALL SELECT 'type', count(*),
    count(*) FILTER (type IS NULL OR type NOT IN ('normal', 'installments')) FROM card_transactions
UNION ALL SELECT 'status', count(*),
    count(*) FILTER (status IS NULL OR status NOT IN ('completed', 'pending')) FROM card_transactions
"""

SCRAPE_LAYOUT_DETECT = f"""
WITH {CARD_TRANSACTIONS}
SELECT scrape_id, layout, count(txn_index) AS transaction_count
FROM card_runs LEFT JOIN card_transactions USING (scrape_id) GROUP BY ALL
"""

CARD_LOAD_AUDIT = f"""
WITH {CARD_TRANSACTIONS},
kept AS (
    SELECT id, charged_amount, NULL AS scrape_id, NULL AS txn_index FROM credit_transaction
    UNION ALL SELECT id, charged_amount, scrape_id, txn_index FROM new_cards
),
outcomes AS (
    SELECT report.scrape_id, report.charged_amount != kept.charged_amount AS differs,
           CASE WHEN report.identifier IS NULL OR NOT report.is_complete THEN 'invalid'
                WHEN report.scrape_id = kept.scrape_id AND report.txn_index = kept.txn_index THEN 'inserted'
                ELSE 'ignored' END AS outcome
    FROM card_transactions report LEFT JOIN kept ON report.identifier = kept.id
)
SELECT timezone('UTC', scraped_at)::DATE AS run_day, count(DISTINCT scrape_id) AS run_count,
       count(*) FILTER (outcome = 'invalid') AS invalid_count,
       count(*) FILTER (outcome = 'inserted') AS inserted_count,
       count(*) FILTER (outcome = 'ignored') AS ignored_count,
       count(*) FILTER (outcome = 'ignored' AND differs) AS changed_count
FROM card_scrapes LEFT JOIN outcomes USING (scrape_id) GROUP BY ALL
"""

COMBINED_INSTALLMENTS_FILTER = f"""
WITH {CARD_TRANSACTIONS}
SELECT scrape_id, account_number, identifier, date, type, installment_total, original_amount, charged_amount
FROM card_transactions
WHERE date >= DATE '2024-05-01' AND (type = 'normal' OR (type = 'installments' AND installment_number = 1))
"""

BANK_TRANSACTION_ID = f"""
WITH {BANK_TRANSACTIONS}
SELECT id, identifier, description, count(*) AS occurrence_count, count(DISTINCT reported_account) AS account_count
FROM bank_transactions
WHERE charged_amount IS NOT NULL AND description IS NOT NULL
  AND (txn ->> 'date') IS NOT NULL AND (txn ->> 'processedDate') IS NOT NULL
GROUP BY ALL
"""

SCRAPE_RUN_PARAMETERS = f"""
WITH asked AS (
    SELECT 'card' AS source, scrape_id, IF(coalesce(future_months, 0) = 0, 1, future_months) AS n,
           IF(coalesce(start_date, '') = '', timezone('UTC', scraped_at)::DATE - 31, {_parse_iso_date("start_date")}) AS start
    FROM card_scrapes
    UNION ALL SELECT 'bank', scrape_id, NULL, {_BANK_START_EXPR} FROM bank_scrapes
),
checked AS (SELECT *, CASE WHEN start IS NULL THEN 'start_date' WHEN n < 0 THEN 'months' END AS problem FROM asked)
SELECT source, scrape_id, IF(problem IS NULL, start, NULL) AS window_start, IF(problem IS NULL, n, NULL) AS months,
       IF(problem IS NULL, (start + to_months(n))::DATE, NULL) AS window_end, problem
FROM checked
"""

SCRAPE_MONTH_PLAN = f"""
SELECT scrape_id, n::INT AS month_number, window_start, (window_start + to_months(n::INT))::DATE AS month_end
FROM (SELECT scrape_id, greatest({_parse_iso_date("start_date")}, timezone('UTC', scraped_at)::DATE - 365) AS window_start,
             unnest(generate_series(1, IF(coalesce(future_months, 0) = 0, 1, future_months))) AS n
      FROM card_scrapes)
"""

_ISSUER_RESPONSES_CTE = f"""
answers AS (
    SELECT response_id, greatest({_parse_day_first_date("start_date")}, timezone('UTC', fetched_at)::DATE - 365) AS start,
           {_parse_json("dashboard")} AS board, {_parse_json("month_statement")} AS statement
    FROM issuer_responses
),
cards AS (
    SELECT *, unnest(entries) AS card, generate_subscripts(entries, 1) - 1 AS entry_index
    FROM (SELECT *, json_extract(board, '$.DashboardMonthBean.cardsCharges[*]') AS entries
          FROM answers WHERE (board ->> '$.Header.Status') = '1')
),
vouchers AS (
    SELECT response_id, index_key, unnest(json_extract(listed, '$.CurrentCardTransactions[*].txnIsrael[*]')
                                          || json_extract(listed, '$.CurrentCardTransactions[*].txnAbroad[*]')) AS v
    FROM (SELECT response_id, unnest(json_keys(statement, '$.CardsTransactionsListBean')) AS index_key,
                 unnest(json_extract(statement, '$.CardsTransactionsListBean.*')) AS listed
          FROM answers WHERE (statement ->> '$.Header.Status') = '1')
),
in_force AS (
    SELECT *, coalesce(try_cast(v ->> 'dealSumOutbound' AS DOUBLE) != 0, false) AS outbound,
           IF(outbound, v ->> 'voucherNumberRatzOutbound', v ->> 'voucherNumberRatz') AS voucher_number
    FROM vouchers
    WHERE (v ->> 'dealSumType') IS DISTINCT FROM '1' AND (v ->> 'voucherNumberRatz') IS DISTINCT FROM '000000000'
      AND (v ->> 'voucherNumberRatzOutbound') IS DISTINCT FROM '000000000'
)"""

_ISSUER_TRANSACTIONS_CTES = f"""
{_ISSUER_RESPONSES_CTE},
issuer_pairs AS (
    SELECT cards.response_id, start, card ->> 'cardNumber' AS account_number,
           CASE WHEN regexp_full_match(voucher_number, '[0-9]+') THEN try_cast(voucher_number AS BIGINT) END identifier,
           {_parse_day_first_date("IF(outbound, v ->> 'fullPurchaseDateOutbound', v ->> 'fullPurchaseDate')")} AS date,
           {_parse_day_first_date("card ->> 'billingDate'")} AS processed_date,
           IF(outbound, v ->> 'fullSupplierNameOutbound', v ->> 'fullSupplierNameHeb') AS description,
           0 - IF(outbound, v ->> 'dealSumOutbound', v ->> 'dealSum')::DOUBLE AS original_amount,
           0 - IF(outbound, v ->> 'paymentSumOutbound', v ->> 'paymentSum')::DOUBLE AS charged_amount,
           IF((v ->> 'currencyId') IN ('NIS', 'ש"ח'), 'ILS', v ->> 'currencyId') AS currency
    FROM cards JOIN in_force
      ON cards.response_id = in_force.response_id AND index_key = 'Index' || try_cast(card ->> 'cardIndex' AS HUGEINT)
    WHERE regexp_full_match(card ->> 'cardIndex', '[0-9]+')
)"""

ISSUER_STATEMENT_LOAD = f"""
WITH {_ISSUER_TRANSACTIONS_CTES} SELECT * EXCLUDE (start) FROM issuer_pairs WHERE COLUMNS(*) IS NOT NULL AND date >= start
"""

_MISSING_FIELD_CHECKS = """
    WHEN date IS NULL OR processed_date IS NULL THEN 'date' WHEN description IS NULL THEN 'description'
    WHEN charged_amount + original_amount IS NULL THEN 'amount'
"""

QUARANTINE_SUMMARY = f"""
WITH {CARD_TRANSACTIONS}, {BANK_TRANSACTIONS}, {_ISSUER_TRANSACTIONS_CTES},
checked(source, item, run_id, reason) AS (
    SELECT 'card', 'run', scrape_id, CASE layout WHEN 'unreadable' THEN 'unreadable' WHEN 'unknown' THEN 'unusable' END
    FROM card_runs
    UNION ALL
    SELECT 'card', 'transaction', scrape_id,
           CASE WHEN identifier IS NULL THEN 'identifier' {_MISSING_FIELD_CHECKS} END
    FROM card_transactions
    UNION ALL
    SELECT 'bank', 'run', scrape_id,
           CASE WHEN start IS NULL THEN 'start_date' WHEN doc IS NULL THEN 'unreadable'
                WHEN (doc ->> '$.accounts[0].accountNumber') IS NULL THEN 'unusable' END
    FROM bank_runs
    UNION ALL
    SELECT 'bank', 'transaction', scrape_id, CASE {_MISSING_FIELD_CHECKS} END
    FROM bank_transactions WHERE scrape_id IN (SELECT scrape_id FROM bank_runs WHERE start IS NOT NULL)
    UNION ALL
    SELECT 'bank', 'balance', scrape_id,
           CASE WHEN account_number IS NULL THEN 'account' WHEN date IS NULL THEN 'date'
                WHEN balance + credit_limit + credit_utilization IS NULL THEN 'amount'
                WHEN balance_currency IS NULL THEN 'currency' END
    FROM balance_candidates
    UNION ALL
    SELECT 'issuer', 'run', response_id,
           CASE WHEN board IS NULL OR statement IS NULL THEN 'unreadable'
                WHEN (board ->> '$.Header.Status') IS DISTINCT FROM '1'
                  OR (statement ->> '$.Header.Status') IS DISTINCT FROM '1' THEN 'unusable' END
    FROM answers
    UNION ALL
    SELECT 'issuer', 'transaction', response_id,
           CASE WHEN account_number IS NULL THEN 'account' WHEN identifier IS NULL THEN 'identifier'
                {_MISSING_FIELD_CHECKS} WHEN currency IS NULL THEN 'currency' END
    FROM issuer_pairs
)
SELECT source, item, reason, count(*) AS item_count, count(DISTINCT run_id) AS run_count
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""

ISSUER_CARD_ACCOUNTS = f"""
WITH {_ISSUER_RESPONSES_CTE},
indexed AS (
    SELECT *, CASE WHEN regexp_full_match(card ->> 'cardIndex', '[0-9]+')
                   THEN try_cast(card ->> 'cardIndex' AS INT) END AS card_index
    FROM cards
)
SELECT response_id, entry_index::INT AS entry_index, card_index, card ->> 'cardNumber' AS account_number,
       {_parse_day_first_date("card ->> 'billingDate'")} AS processed_date,
       CASE WHEN (statement ->> '$.Header.Status') = '1' THEN (
           SELECT count(*) FROM vouchers
           WHERE vouchers.response_id = indexed.response_id AND index_key = 'Index' || card_index) END AS voucher_count
FROM indexed
"""

ISSUER_INSTALLMENTS = f"""
WITH {_ISSUER_RESPONSES_CTE}
SELECT response_id, voucher_number, memo, IF(is_split, 'installments', 'normal') AS type,
       IF(is_split, try_cast(numbers[1] AS BIGINT), NULL) AS installment_number,
       IF(is_split, try_cast(numbers[2] AS BIGINT), NULL) AS installment_total
FROM (SELECT *, coalesce(v ->> 'moreInfo', '') AS memo, regexp_extract_all(memo, '[0-9]+') AS numbers,
             contains(memo, 'תשלום') AND len(numbers) >= 2 AS is_split
      FROM in_force)
"""

BALANCE_AS_OF_MONTH_END = """
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS month_end
    FROM bank_balance
)
SELECT account_number, month_end, date AS balance_date, balance, credit_limit, balance_currency,
       100 * credit_utilization / nullif(credit_limit, 0) AS utilization_pct
FROM bank_balance JOIN month_ends ON date <= month_end
QUALIFY row_number() OVER (PARTITION BY account_number, month_end
                           ORDER BY date DESC, balance, credit_limit, credit_utilization, balance_currency) = 1
"""

_DAILY_BALANCES_CTE = """
daily AS (
    SELECT * FROM bank_balance QUALIFY row_number() OVER (
        PARTITION BY account_number, date ORDER BY balance, credit_limit, credit_utilization, balance_currency) = 1
)"""

TRANSACTION_BALANCE_AS_OF = f"""
WITH {_DAILY_BALANCES_CTE}
SELECT id, ledger.account_number, ledger.date, charged_amount, daily.date AS balance_date,
       (ledger.date - daily.date)::INT AS age_days, balance, credit_limit, credit_utilization, balance_currency
FROM credit_transaction ledger
ASOF LEFT JOIN daily ON ledger.account_number = daily.account_number AND ledger.date >= daily.date
"""

BALANCE_RECONCILIATION = f"""
WITH {_DAILY_BALANCES_CTE},
periods AS (
    SELECT account_number, lag(date) OVER by_day AS opening_date, date AS closing_date,
           lag(balance) OVER by_day AS opening_balance, balance AS closing_balance,
           lag(balance_currency) OVER by_day = balance_currency AS is_comparable
    FROM daily WINDOW by_day AS (PARTITION BY account_number ORDER BY date) QUALIFY opening_date IS NOT NULL
),
booked AS (
    SELECT periods.*, count(id) AS transaction_count, coalesce(sum((100 * charged_amount)::BIGINT), 0) AS cents
    FROM periods LEFT JOIN credit_transaction ledger
      ON ledger.account_number = periods.account_number AND date >= opening_date AND date < closing_date
    GROUP BY ALL
)
SELECT * EXCLUDE (is_comparable, cents), cents / 100 AS booked_amount,
       IF(is_comparable, (100 * closing_balance)::BIGINT - (100 * opening_balance)::BIGINT - cents, NULL) / 100
           AS unexplained_amount
FROM booked
"""

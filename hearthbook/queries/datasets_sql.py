"""Reference DuckDB SQL that returns the same rows as the queries in `datasets`, written for readability."""

from hearthbook.queries.merchants_sql import FEATURE_COLUMNS, FEATURES_CTES

SCORING_EXTRACT = """
SELECT id, processed_date, charged_amount, description, category_raw, account_number FROM credit_transaction
WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-02-29'
"""

_LABELLED_TRANSACTIONS = """
SELECT ledger.id, processed_date, charged_amount, description, categories.category AS category_name, ledger.category,
       category_raw, account_number
FROM credit_transaction ledger JOIN categories ON ledger.category = categories.id
"""

TRAINING_EXTRACT = f"{_LABELLED_TRANSACTIONS} WHERE processed_date BETWEEN DATE '2020-01-01' AND DATE '2023-08-01'"

RECENT_LABELLED_EXTRACT = f"{_LABELLED_TRANSACTIONS} WHERE processed_date > DATE '2022-02-01' AND ledger.category != 0"

TRAINING_EXTRACT_NEWEST = f"""
SELECT *, (row_number() OVER (ORDER BY processed_date DESC, id))::INT AS place FROM ({TRAINING_EXTRACT})
QUALIFY place <= 1000
"""

TRAINING_SET_CLEAN = f"""
WITH RECURSIVE {FEATURES_CTES}
SELECT id, category, {FEATURE_COLUMNS} FROM features WHERE id IN (SELECT id FROM ({TRAINING_EXTRACT}))
QUALIFY count(*) OVER (PARTITION BY category) >= 5 AND category NOT IN (41, 47)
"""

FEATURE_DRIFT = f"""
WITH RECURSIVE {FEATURES_CTES},
cells AS (
    SELECT processed_date > DATE '2023-08-01' AS is_recent, unnest(string_split('{FEATURE_COLUMNS}', ', ')) AS feature,
           unnest([account_number, weekday::VARCHAR, type, normalized, category_raw,
                   (sign(charged_amount) * (floor(log2(greatest(abs(charged_amount), 1))) + 1))::VARCHAR,
                   day::VARCHAR, month::VARCHAR]) AS value
    FROM features
),
shares AS (
    SELECT *, earlier / nullif(sum(earlier) OVER (PARTITION BY feature), 0) AS earlier_share,
           recent / nullif(sum(recent) OVER (PARTITION BY feature), 0) AS recent_share
    FROM (SELECT feature, value, count(*) FILTER (NOT is_recent) AS earlier, count(*) FILTER (is_recent) AS recent
          FROM cells GROUP BY ALL)
)
SELECT feature, count(*) FILTER (earlier = 0) AS new_value_count, sum(recent_share * (earlier = 0)::INT) unseen_share,
       sum(abs(earlier_share - recent_share)) / 2 AS distance
FROM shares GROUP BY feature
"""

FEATURE_ASSOCIATIONS = f"""
WITH examples AS MATERIALIZED ({TRAINING_SET_CLEAN}),
cuts AS (SELECT quantile_disc(charged_amount, [0.25, 0.5, 0.75]) AS cuts FROM examples),
column_names AS (SELECT unnest(string_split('category, {FEATURE_COLUMNS}', ', ')) AS name),
cells AS (
    SELECT id, unnest(string_split('category, {FEATURE_COLUMNS}', ', ')) AS name,
           unnest([category::VARCHAR, account_number, weekday::VARCHAR, type, normalized, category_raw,
                   len([cut FOR cut IN cuts IF cut < charged_amount])::VARCHAR, day::VARCHAR, month::VARCHAR]) AS value
    FROM examples, cuts
),
margins AS (SELECT name, value, count(*) AS total, (SELECT count(*) FROM examples) AS n FROM cells GROUP BY ALL),
seen AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS value_a, b.value AS value_b, count(*) AS observed
    FROM cells a JOIN cells b ON a.id = b.id AND a.name < b.name GROUP BY ALL
),
statistics AS (
    SELECT column_a, column_b, n, count(DISTINCT value_a) AS a, count(DISTINCT value_b) AS b,
           fsum(pow(coalesce(observed, 0) - expected, 2) / expected) AS chi
    FROM (SELECT a.name AS column_a, b.name AS column_b, a.value AS value_a, b.value AS value_b, a.n,
                 a.total * b.total / a.n AS expected
          FROM margins a JOIN margins b ON a.name < b.name)
    LEFT JOIN seen USING (column_a, column_b, value_a, value_b) GROUP BY ALL
)
SELECT column_a, column_b, coalesce(a, 0) AS distinct_a, coalesce(b, 0) AS distinct_b, IF(d > 0, chi, NULL) chi_square,
       IF(d > 0, sqrt(greatest(0, chi / n - (a - 1) * (b - 1) / (n - 1)) / d), NULL) AS cramers_v
FROM (SELECT a.name AS column_a, b.name AS column_b FROM column_names a JOIN column_names b ON a.name < b.name)
LEFT JOIN (SELECT *, least((a - 1) * (n - a), (b - 1) * (n - b)) / nullif(n - 1, 0) AS d FROM statistics)
USING (column_a, column_b)
"""

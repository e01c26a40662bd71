"""DuckDB reference SQL for the queries in `merchants`, kept as simple as possible."""


def _single_pass_replace_sql(
    name: str, source: str, rule_set: str, replacement: str
) -> str:
    """Build CTEs that replace whole-word rule matches in `source.text` in a single left-to-right pass."""
    return rf"""
    {name}_matches AS (
        SELECT description, place, arg_min(length(term), rule_id) AS width, arg_min({replacement}, rule_id) AS new_text
        FROM (SELECT *, unnest(generate_series(1, length(text))) AS place
              FROM {source} JOIN domain_rules ON rule_set = '{rule_set}' AND contains(text, term))
        WHERE substr(text, place, length(term)) = term
          AND NOT regexp_matches(left(text, place - 1), '[\pL\pN_]\z')
          AND NOT regexp_matches(substr(text, place + length(term)), '\A[\pL\pN_]')
        GROUP BY description, place
    ),
    {name}_walk(description, text, done, reached) AS (
        SELECT description, text, '', 1::BIGINT FROM {source}
        UNION ALL
        SELECT walk.description, text, done || substr(text, reached, place - reached) || new_text, place + width
        FROM {name}_walk walk JOIN {name}_matches found ON walk.description = found.description AND place >= reached
        QUALIFY place = min(place) OVER (PARTITION BY walk.description)
    ),
    {name} AS (
        SELECT description, arg_max(done || substr(text, reached), reached) AS text FROM {name}_walk GROUP BY ALL
    )"""


def _first_matching_rule_sql(rule_set: str, condition: str, result_expr: str) -> str:
    return f"(SELECT arg_min({result_expr}, rule_id) FROM domain_rules WHERE rule_set = '{rule_set}' AND {condition})"


# DuckDB's lower() does not convert a word-final Greek capital sigma to its final lowercase form.
_FINAL_SIGMA_PATTERN = r"([\p{Lu}\p{Ll}])Σ([.\pC]*\z|[.\p{Cf}]*[^.\p{Cf}\p{Lu}\p{Ll}])"
_LOWER_TEXT = rf"lower(regexp_replace(text, '{_FINAL_SIGMA_PATTERN}', '\1ς\2', 'g'))"

NORMALIZED_NAMES_CTES = rf"""
texts AS (SELECT description, description AS text, count(*) AS transaction_count FROM credit_transaction GROUP BY ALL),
{_single_pass_replace_sql("switched", "texts", "switch_term", "replacement")},
branded AS (
    SELECT description, brand, coalesce(brand, lowered) AS text
    FROM (SELECT *, {_first_matching_rule_sql("brand", "contains(lowered, lower(term))", "lower(term)")} AS brand
          FROM (SELECT description, {_LOWER_TEXT} AS lowered FROM switched))
),
{_single_pass_replace_sql("cleaned", "branded", "stop_word", "''")},
names AS MATERIALIZED (
    SELECT description, regexp_replace(cleaned.text, '\A[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+\z', '', 'g') normalized,
           brand, transaction_count
    FROM cleaned JOIN branded USING (description) JOIN texts USING (description)
)"""

_SEARCH_QUERY_EXPR = (
    "regexp_replace(replace(description, '.', ' '), '[^A-Za-zא-ת &01]', '', 'g')"
)

_PROVIDER_RESPONSES_CTE = """
answers AS (
    SELECT provider, cache_key, 'cache' AS source, knowledge_graph, organic_results, place_results FROM feature_cache
    UNION ALL
    (SELECT provider, cache_key, 'fetch', knowledge_graph, organic_results, place_results
     FROM provider_responses ANTI JOIN feature_cache USING (provider, cache_key)
     QUALIFY row_number() OVER (PARTITION BY provider, cache_key ORDER BY fetched_at, fetch_id) = 1)
)"""

_BUSINESS_ENRICHMENT_CTES = f"""
{_PROVIDER_RESPONSES_CTE},
businesses AS MATERIALIZED (
    SELECT description, query, coalesce(source, 'none') AS source,
           coalesce(organic_results[1].title, knowledge_graph.title) AS name,
           string_split(coalesce({_first_matching_rule_sql("name_type", "contains(query, term)", "replacement")},
                                 IF(knowledge_graph.title IS NULL, NULL, knowledge_graph.type)), ' in ')[1] AS type
    FROM (SELECT DISTINCT description, {_SEARCH_QUERY_EXPR} AS query FROM credit_transaction)
    LEFT JOIN answers ON provider = 'search' AND cache_key = query
)"""

FEATURES_CTES = f"""
{NORMALIZED_NAMES_CTES}, {_BUSINESS_ENRICHMENT_CTES},
features AS MATERIALIZED (
    SELECT ledger.* EXCLUDE (type, category_raw), normalized, category_raw AS reported_sector,
           coalesce(businesses.type, 'MISSING') AS type, coalesce(category_raw, 'MISSING') AS category_raw,
           (isodow(processed_date) - 1)::INT AS weekday, day(processed_date)::INT AS day,
           month(processed_date)::INT AS month
    FROM credit_transaction ledger JOIN names USING (description) JOIN businesses USING (description)
)"""

FEATURE_COLUMNS = "account_number, weekday, type, normalized, category_raw, charged_amount, day, month"

FLATTENED_RESPONSE_COLUMNS = """
    knowledge_graph.title AS graph_title, knowledge_graph.type AS graph_type, organic_results[1].title AS first_title,
    coalesce(len(organic_results), 0)::INT AS result_count, place_results.title AS place_title,
    place_results.type AS place_type
"""

MERCHANT_NAME_NORMALIZE = f"WITH RECURSIVE {NORMALIZED_NAMES_CTES} SELECT * FROM names"

MERCHANT_WORD_FREQUENCIES = rf"""
WITH RECURSIVE {NORMALIZED_NAMES_CTES}
SELECT word, count(*) AS occurrence_count, count(DISTINCT normalized) AS name_count,
       count(*) / max(count(*)) OVER () AS weight
FROM (SELECT normalized, unnest(regexp_split_to_array(normalized, '[\t-\r\x{{85}}\pZ]+')) AS word
      FROM (SELECT DISTINCT normalized FROM names)
      WHERE NOT EXISTS (FROM domain_rules WHERE rule_set = 'ignore_term' AND contains(normalized, term)))
WHERE word != '' GROUP BY word
"""

MERCHANT_NAME_SEARCH = f"""
WITH RECURSIVE {NORMALIZED_NAMES_CTES}
SELECT normalized, count(*) AS transaction_count, count(DISTINCT description) AS description_count,
       list_sort(list_distinct(list(category))) AS labels
FROM credit_transaction JOIN names USING (description) WHERE contains(normalized, 'market') GROUP BY normalized
"""

MERCHANT_LABEL_CONFLICTS = f"""
WITH RECURSIVE {NORMALIZED_NAMES_CTES}
SELECT normalized, (sum(n) OVER merchant)::BIGINT AS labelled_count, count(*) OVER merchant AS label_count,
       category AS top_label, n / sum(n) OVER merchant AS top_share
FROM (SELECT normalized, category, count(*) AS n FROM credit_transaction JOIN names USING (description)
      WHERE category IN (SELECT id FROM categories) GROUP BY ALL)
WINDOW merchant AS (PARTITION BY normalized)
QUALIFY label_count > 1 AND row_number() OVER (PARTITION BY normalized ORDER BY n DESC, category) = 1
"""

SEARCH_CACHE_MISSES = f"""
SELECT {_SEARCH_QUERY_EXPR} AS query, count(*) AS transaction_count, count(DISTINCT description) AS description_count,
       max(date) AS last_date
FROM credit_transaction WHERE {_SEARCH_QUERY_EXPR} NOT IN (SELECT cache_key FROM feature_cache WHERE provider = 'search')
GROUP BY ALL
"""

SEARCH_ENRICHMENT = f"WITH {_BUSINESS_ENRICHMENT_CTES} SELECT * FROM businesses"

PLACE_ENRICHMENT = f"""
WITH {_PROVIDER_RESPONSES_CTE}
SELECT id, coalesce(source, 'none') AS source, place_results.title AS place_name, place_results.type AS place_type
FROM credit_transaction LEFT JOIN answers ON provider = 'places' AND cache_key = description
"""

FEATURE_CACHE_FILL = f"""
WITH {_PROVIDER_RESPONSES_CTE}
SELECT provider, cache_key, source = 'fetch' AS is_new, {FLATTENED_RESPONSE_COLUMNS} FROM answers
WHERE source = 'cache' OR (provider = 'search' AND cache_key IN (SELECT {_SEARCH_QUERY_EXPR} FROM credit_transaction))
"""

PLACE_CACHE_FILL = """
WITH cached AS (SELECT cache_key, place_results FROM feature_cache WHERE provider = 'places'),
asked AS (SELECT DISTINCT description AS cache_key FROM credit_transaction ANTI JOIN cached ON description = cache_key),
outcomes AS (
    SELECT cache_key, 'cached' AS status, NULL AS fetch_id, place_results FROM cached
    UNION ALL
    (SELECT cache_key, IF(fetch_id IS NULL, 'unanswered', 'added'), fetch_id, place_results
     FROM asked LEFT JOIN (FROM provider_responses WHERE provider = 'places') USING (cache_key)
     QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY fetched_at, fetch_id) = 1)
)
SELECT cache_key, status, fetch_id, place_results.title AS place_title, place_results.type AS place_type,
       (SELECT count(*) FROM credit_transaction WHERE description = cache_key) AS transaction_count
FROM outcomes
"""

BUSINESS_TYPE_NORMALIZE = f"""
SELECT raw_type, base_type,
       coalesce({_first_matching_rule_sql("type_normalization", "contains(raw_type, term)", "replacement")}, base_type)
           AS normalized_type, entry_count
FROM (SELECT raw_type, string_split(raw_type, ' in ')[1] AS base_type, count(*) AS entry_count
      FROM (SELECT coalesce(knowledge_graph.type, place_results.type) AS raw_type FROM feature_cache)
      WHERE raw_type IS NOT NULL GROUP BY raw_type)
"""

TRANSACTION_FEATURES = (
    f"WITH RECURSIVE {FEATURES_CTES} SELECT id, {FEATURE_COLUMNS} FROM features"
)

PURCHASE_CADENCE = f"""
WITH RECURSIVE {NORMALIZED_NAMES_CTES},
purchases AS (FROM credit_transaction JOIN names USING (description) WHERE charged_amount < 0),
periods AS (
    SELECT account_number, normalized, last_date AS date, count(*) AS purchase_count,
           (-sum(charged_amount::DECIMAL(18, 2)))::DOUBLE AS spent, median(gap)::DOUBLE AS median_gap
    FROM (SELECT *, date - lag(date) OVER (PARTITION BY account_number, normalized, last_date ORDER BY date) AS gap
          FROM (SELECT DISTINCT account_number, normalized, date AS last_date FROM purchases)
          JOIN purchases USING (account_number, normalized) WHERE date BETWEEN last_date - 59 AND last_date)
    GROUP BY account_number, normalized, last_date
)
SELECT *, CASE WHEN median_gap IS NULL THEN NULL WHEN median_gap < 7 THEN '0-7' WHEN median_gap < 14 THEN '7-14'
               WHEN median_gap < 21 THEN '14-21' WHEN median_gap <= 28 THEN '21-28' ELSE '>28' END AS gap_bin,
       len([edge FOR edge IN [50, 100, 250, 500, 1000, 2500, 5000] IF spent >= edge])::INT AS spent_bin
FROM periods
"""

NEAREST_CATEGORY = """
WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x != 0]) > 0
),
centroids AS (
    SELECT label, list(mean ORDER BY place) AS centroid
    FROM (SELECT label, place, avg(x) AS mean
          FROM (SELECT label, unnest(vector) AS x, generate_subscripts(vector, 1) AS place FROM usable)
          WHERE label IS NOT NULL GROUP BY ALL)
    GROUP BY label HAVING bool_or(mean != 0)
),
nearest AS (
    SELECT vec_id, (SELECT min(struct_pack(distance := -list_cosine_similarity(vector, centroid), label := label))
                    FROM centroids) AS best
    FROM usable
)
SELECT vec_id, best.label AS nearest_label, -best.distance AS similarity
FROM embeddings LEFT JOIN nearest USING (vec_id)
"""

_HISTORY_RULES_CTES = f"""
{NORMALIZED_NAMES_CTES},
examples AS (
    SELECT normalized, category FROM credit_transaction JOIN names USING (description)
    WHERE processed_date BETWEEN DATE '2020-01-01' AND DATE '2023-08-01' AND category IN (SELECT id FROM categories)
    QUALIFY count(*) OVER (PARTITION BY category) >= 5 AND category NOT IN (41, 47)
),
history_rules AS (
    SELECT normalized AS term, category AS rule_class, count(*) AS support FROM examples
    WHERE normalized != '' GROUP BY normalized, category
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY normalized)
)"""

HISTORY_RULE_MATCH = f"""
WITH RECURSIVE {_HISTORY_RULES_CTES},
asked AS (
    SELECT normalized, unnest(['name_in_term', 'term_in_name']) AS direction,
           sum(transaction_count)::BIGINT AS transaction_count
    FROM names GROUP BY normalized
)
SELECT * FROM asked
LEFT JOIN history_rules ON IF(direction = 'name_in_term', contains(term, normalized), contains(normalized, term))
QUALIFY row_number() OVER (PARTITION BY normalized, direction ORDER BY support DESC, term) = 1
"""

HISTORY_RULE_AUDIT = f"""
WITH RECURSIVE {_HISTORY_RULES_CTES},
placed AS (SELECT *, row_number() OVER (ORDER BY support DESC, term) AS place FROM history_rules)
SELECT own.term, own.rule_class, own.support,
       CASE WHEN earlier.term IS NULL THEN 'reachable' WHEN earlier.rule_class = own.rule_class THEN 'redundant'
            ELSE 'contradicted' END AS status,
       earlier.term AS hiding_term, earlier.rule_class AS hiding_class
FROM placed own LEFT JOIN placed earlier ON earlier.place < own.place AND contains(own.term, earlier.term)
QUALIFY row_number() OVER (PARTITION BY own.term ORDER BY earlier.place) = 1
"""

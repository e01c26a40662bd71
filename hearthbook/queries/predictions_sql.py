"""DuckDB reference SQL for the queries in `predictions`, kept as simple as possible."""

from hearthbook.queries.merchants_sql import FEATURES_CTES

BEST_SCORES_CTE = """
best_scores AS MATERIALIZED (
    SELECT transaction_id AS id, class_id AS model_class, probability AS model_probability FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY probability DESC, class_id) = 1
)"""

_WITHHELD_CLASS_IDS = "(7, 10, 11, 16, 26, 27, 29, 30, 31, 32, 38, 41, 43, 45, 46, 47)"

# Each step is a single join of materialized CTEs: DuckDB can fail on strings pipelined through consecutive joins.
_PREDICTIONS_CTES = f"""
{FEATURES_CTES}, {BEST_SCORES_CTE},
rule_matches AS MATERIALIZED (
    SELECT id, 1 AS step, rule_id FROM features JOIN domain_rules ON term = category_raw WHERE rule_set = 'raw_class'
    UNION ALL
    SELECT id, 2, rule_id FROM features JOIN domain_rules ON term = type WHERE rule_set = 'type_class'
    UNION ALL
    SELECT id, 3, rule_id FROM features JOIN domain_rules ON contains(term, normalized) WHERE rule_set = 'name_class'
),
deciding_rules AS MATERIALIZED (
    SELECT id, rule_set, rule_id, category_id AS rule_class
    FROM (SELECT id, min([step, rule_id])[2] AS rule_id FROM rule_matches GROUP BY id) JOIN domain_rules USING (rule_id)
),
decided AS MATERIALIZED (FROM features LEFT JOIN deciding_rules USING (id)),
predictions AS MATERIALIZED (
    SELECT *, rule_id IS NOT NULL AND (rule_class IS NULL OR rule_class != model_class) AS changed,
           IF(changed, rule_class, model_class) AS fused_class, IF(changed, 1, model_probability) AS proba,
           proba < 1 AND fused_class IN {_WITHHELD_CLASS_IDS} AS overruled, IF(overruled, NULL, fused_class) AS predicted_category
    FROM decided JOIN best_scores USING (id)
)"""

RULE_CASCADE = f"WITH RECURSIVE {_PREDICTIONS_CTES} SELECT id, rule_set, rule_id, rule_class FROM decided"

RULE_HIT_REPORT = f"""
WITH RECURSIVE {_PREDICTIONS_CTES}
SELECT *, IF(category_id IS NULL, NULL, agree_count / nullif(labelled_count, 0)) AS agreement FROM (
    SELECT rule_id, rules.rule_set, term, category_id, count(decided.id) AS hit_count,
           count(categories.id) AS labelled_count, count(*) FILTER (categories.id = category_id) AS agree_count
    FROM domain_rules rules LEFT JOIN decided USING (rule_id) LEFT JOIN categories ON decided.category = categories.id
    WHERE rules.rule_set IN ('raw_class', 'type_class', 'name_class') GROUP BY ALL)
"""

RULE_FUSION = f"""
WITH RECURSIVE {_PREDICTIONS_CTES} SELECT id, model_class, model_probability, fused_class, proba, changed FROM predictions
"""

RULE_SWITCH_COMPARISON = f"""
WITH RECURSIVE {_PREDICTIONS_CTES},
switches AS (FROM (VALUES (true), (false)) AS a(use_rules), (VALUES (true), (false)) AS b(withhold)),
cases AS MATERIALIZED (FROM predictions WHERE category IN (SELECT id FROM categories)),
outcomes AS MATERIALIZED (
    SELECT use_rules, withhold, category, model_class, IF(use_rules, fused_class, model_class) AS class,
           IF(withhold AND IF(use_rules, proba, model_probability) < 1 AND class IN {_WITHHELD_CLASS_IDS}, NULL, class) AS given
    FROM cases, switches
)
SELECT use_rules, withhold, true_class, count(category) AS case_count, count(given) AS predicted_count,
       count(*) FILTER (given = category) AS correct_count,
       count(*) FILTER (given = category AND model_class != category) AS gained_count,
       count(*) FILTER (given IS DISTINCT FROM category AND model_class = category) AS lost_count,
       correct_count / nullif(predicted_count, 0) AS accuracy
FROM switches LEFT JOIN (SELECT *, unnest([category, NULL]) AS true_class FROM outcomes) USING (use_rules, withhold)
GROUP BY use_rules, withhold, true_class
"""

FINAL_PREDICTIONS = f"""
WITH RECURSIVE {_PREDICTIONS_CTES}
SELECT id, json_object('account_number', account_number, 'weekday', weekday, 'type', type, 'normalized', normalized,
                       'category_raw', reported_sector, 'charged_amount', charged_amount, 'day', day, 'month', month
           )::VARCHAR AS features,
       predicted_category, proba, overruled
FROM predictions
"""

SPEND_WITH_PREDICTED_CATEGORIES = f"""
WITH RECURSIVE {_PREDICTIONS_CTES}
SELECT household_id, yearmonth, category_id, count(*) AS transaction_count, sum(amount)::DOUBLE AS spent,
       count(*) FILTER (is_predicted) AS predicted_count,
       coalesce(sum(amount) FILTER (is_predicted), 0)::DOUBLE AS predicted_spent
FROM (SELECT household_id, strftime(ledger.date, '%Y-%m') AS yearmonth, -ledger.charged_amount::DECIMAL(18, 2) amount,
             coalesce(categories.id, predicted_category) AS category_id,
             categories.id IS NULL AND predicted_category IS NOT NULL AS is_predicted
      FROM credit_transaction ledger LEFT JOIN household_accounts USING (account_number)
      LEFT JOIN categories ON ledger.category = categories.id LEFT JOIN predictions ON ledger.id = predictions.id
      WHERE ledger.charged_amount < 0)
WHERE category_id IS NULL OR category_id NOT IN (41, 47) GROUP BY ALL
"""

TOP_CLASSES = """
SELECT transaction_id, (row_number() OVER (PARTITION BY transaction_id ORDER BY probability DESC, class_id))::INT place,
       class_id, category AS category_name, probability
FROM model_scores LEFT JOIN categories ON class_id = id QUALIFY place <= 5
"""

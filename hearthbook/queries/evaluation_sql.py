"""Reference DuckDB SQL that returns the same rows as the queries in `evaluation`, written for readability."""

from hearthbook.queries.predictions_sql import BEST_SCORES_CTE

_EVALUATION_CTES = f"""
{BEST_SCORES_CTE},
cases AS (
    SELECT *, category AS true_class, model_probability AS proba,
           IF(model_probability < 0.5, NULL, model_class) AS predicted_class
    FROM credit_transaction JOIN best_scores USING (id) WHERE category IN (SELECT id FROM categories)
),
predicted AS (SELECT *, predicted_class = true_class AS is_correct FROM cases WHERE predicted_class IS NOT NULL),
classes AS (SELECT true_class AS class_id FROM predicted UNION SELECT predicted_class FROM predicted),
class_counts AS (
    SELECT class_id, (SELECT count(*) FROM predicted WHERE true_class = class_id) AS support,
           (SELECT count(*) FROM predicted WHERE predicted_class = class_id) AS given,
           (SELECT count(*) FROM predicted WHERE true_class = class_id AND is_correct) AS correct
    FROM classes
)"""

_CLASS_NAME_COLUMNS = """
    (SELECT categories.category FROM categories WHERE categories.id = true_class) AS true_name,
    (SELECT categories.category FROM categories WHERE categories.id = predicted_class) AS predicted_name
"""

PREDICTION_COVERAGE = f"""
WITH {_EVALUATION_CTES}
SELECT *, 100 * predicted_count / nullif(case_count, 0) AS coverage_pct, round_even(coverage_pct, 0)::INT rounded_pct
FROM (SELECT coalesce(yearmonth, 'all') AS period, count(*) AS case_count, count(predicted_class) AS predicted_count,
             count(*) FILTER (predicted_class = true_class) AS correct_count
      FROM (SELECT *, strftime(processed_date, '%Y-%m') AS yearmonth FROM cases) GROUP BY ROLLUP (yearmonth))
"""

CONFUSION_MATRIX = f"""
WITH {_EVALUATION_CTES}
SELECT true_class, predicted_class, {_CLASS_NAME_COLUMNS}, count(id) AS case_count
FROM (SELECT class_id AS true_class, unnest((SELECT list(class_id) FROM classes)) AS predicted_class FROM classes)
LEFT JOIN predicted USING (true_class, predicted_class) GROUP BY true_class, predicted_class
"""

CLASSIFICATION_REPORT = f"""
WITH {_EVALUATION_CTES},
scores AS (
    SELECT *, IF(given = 0, 0, correct / given) AS p, IF(support = 0, 0, correct / support) AS r,
           IF(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM class_counts
)
SELECT * FROM (
    SELECT class_id::VARCHAR AS label, p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores
    UNION ALL SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
                     sum(f * support) / sum(support), sum(support)::BIGINT FROM scores
    UNION ALL SELECT 'accuracy', avg(is_correct::INT), avg(is_correct::INT), avg(is_correct::INT), count(*)
              FROM predicted)
WHERE EXISTS (FROM predicted)
"""

PREDICTION_ERRORS = f"""
WITH {_EVALUATION_CTES}
SELECT id, row_number() OVER (ORDER BY proba DESC, id) AS place, proba, true_class, true_name, predicted_class,
       predicted_name, description, account_number, charged_amount
FROM (SELECT *, {_CLASS_NAME_COLUMNS} FROM predicted WHERE NOT is_correct)
"""

WATCHED_CATEGORY_ERRORS = f"""
WITH {_EVALUATION_CTES}
SELECT id, description, proba, true_class, predicted_class, {_CLASS_NAME_COLUMNS} FROM predicted
WHERE NOT is_correct AND list_has_any([true_class, predicted_class], [4, 17, 18, 20, 34])
"""

PRECISE_CLASS_COVERAGE = f"""
WITH {_EVALUATION_CTES}
SELECT class_id, coalesce(sum(given), 0)::BIGINT AS predicted_count, sum(correct) / sum(given) AS precision_score,
       100 * coalesce(sum(given), 0) / nullif((SELECT count(*) FROM cases), 0) AS covered_pct
FROM class_counts WHERE 100 * correct > 85 * given GROUP BY ROLLUP (class_id)
"""

PRECISE_CLASS_ERRORS = f"""
WITH {_EVALUATION_CTES}
SELECT id, description, true_class, predicted_class, proba, correct / given AS class_precision
FROM predicted JOIN class_counts ON class_id = true_class
WHERE NOT is_correct AND 100 * correct > 85 * given AND 1000 * correct < 999 * given
"""

CONFUSABLE_CATEGORIES = f"""
WITH {_EVALUATION_CTES}
SELECT *, (a_as_b + b_as_a) / (SELECT count(*) FROM predicted WHERE true_class IN (class_a, class_b)) AS confusion_rate
FROM (SELECT least(true_class, predicted_class) AS class_a, greatest(true_class, predicted_class) AS class_b,
             count(*) FILTER (true_class < predicted_class) AS a_as_b,
             count(*) FILTER (true_class > predicted_class) AS b_as_a
      FROM predicted WHERE NOT is_correct GROUP BY ALL)
"""

CONFIDENCE_EXTREMES = f"""
WITH {_EVALUATION_CTES}
SELECT list_name, place::INT AS place, id, description, true_class, predicted_class, proba FROM (
    (SELECT *, 'most_confident' AS list_name, row_number() OVER (ORDER BY proba DESC, id) AS place
     FROM predicted QUALIFY place <= 10)
    UNION ALL
    (SELECT *, 'least_confident', row_number() OVER (ORDER BY proba, id) AS place FROM predicted QUALIFY place <= 40)
    UNION ALL
    (SELECT *, 'least_confident_errors', row_number() OVER (ORDER BY proba, id) AS place
     FROM predicted WHERE NOT is_correct QUALIFY place <= 30))
"""

SEGMENT_PERFORMANCE = f"""
WITH {_EVALUATION_CTES},
shares AS (SELECT charged_amount, cume_dist() OVER (ORDER BY charged_amount) AS share FROM predicted),
cuts AS (
    SELECT (SELECT min(charged_amount) FROM shares WHERE share >= wanted) AS cut
    FROM (SELECT unnest([0.25, 0.5, 0.75]) AS wanted)
),
sides AS (
    SELECT (isodow(processed_date) - 1)::INT AS weekday, is_correct, unnest([true_class, predicted_class]) AS class_id,
           (SELECT count(*) FROM cuts WHERE cut < charged_amount)::INT AS amount_bin
    FROM predicted
)
SELECT weekday, amount_bin, (sum(mentions) // 2)::BIGINT AS case_count, avg(f1) AS macro_f1
FROM (SELECT weekday, amount_bin, class_id, count(*) AS mentions, avg(is_correct::INT) AS f1 FROM sides GROUP BY ALL)
GROUP BY ALL
"""

EVALUATION_ROW_INDEX = f"""
WITH {_EVALUATION_CTES}
SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_index, true_class, predicted_class,
       CASE WHEN predicted_class IS NULL THEN 'withheld' WHEN predicted_class = true_class THEN 'correct'
            ELSE 'wrong' END AS outcome
FROM cases
"""

PROBABILITY_QUALITY_REPORT = """
WITH cases AS (
    SELECT id AS transaction_id, category FROM credit_transaction
    WHERE category IN (SELECT id FROM categories) AND id IN (SELECT transaction_id FROM model_scores)
),
classes AS (
    SELECT category AS class_id FROM cases UNION SELECT class_id FROM model_scores JOIN cases USING (transaction_id)
),
outcomes AS (
    SELECT class_id, (class_id = category)::INT AS outcome, coalesce(probability, 0) AS p
    FROM cases CROSS JOIN classes LEFT JOIN model_scores USING (transaction_id, class_id)
),
ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank, count(*) OVER down AS at_or_above,
           p > 0 AND 100 * sum(outcome) OVER down > 85 * count(*) OVER down AS is_trusted
    FROM outcomes WINDOW up AS (PARTITION BY class_id ORDER BY p), down AS (PARTITION BY class_id ORDER BY p DESC)
)
SELECT class_id, sum(outcome)::BIGINT AS positive_count, fsum(p) AS expected_count,
       favg(pow(p - outcome, 2)) AS brier_score,
       (sum(mean_rank * outcome) - positive_count * (positive_count + 1) / 2)
           / nullif(positive_count * (count(*) - positive_count), 0) AS roc_auc,
       min(p) FILTER (is_trusted) AS threshold, coalesce(max(at_or_above) FILTER (is_trusted), 0) AS trusted_count
FROM ranked GROUP BY class_id
"""

LABEL_NOISE_MATRIX = """
WITH scores AS (
    SELECT id, category, class_id, probability, floor(probability * 1e9)::HUGEINT AS billionths
    FROM model_scores JOIN credit_transaction ON id = transaction_id
    WHERE category != 0 AND category IN (SELECT id FROM categories)
),
own AS (SELECT id, category, max(IF(class_id = category, billionths, 0)) AS billionths FROM scores GROUP BY ALL),
given AS (SELECT category, count(*) AS example_count, sum(billionths) AS total FROM own GROUP BY ALL),
confident AS (
    SELECT scores.category, class_id AS likely_class
    FROM scores JOIN given ON given.category = class_id
    WHERE total > 0 AND billionths * example_count >= total
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY probability DESC, class_id != scores.category, class_id) = 1
),
counted AS (SELECT category, likely_class, count(*) AS confident_count FROM confident GROUP BY ALL)
SELECT category, likely_class, confident_count,
       confident_count / sum(confident_count) OVER (PARTITION BY category) AS share,
       share * example_count AS estimated_count
FROM counted JOIN given USING (category)
"""

CLASSIFICATION_INTERVALS = f"""
WITH {_EVALUATION_CTES},
steps AS (SELECT floor(2 ** 32 * sum(exp(-1) / factorial(n::INT)) OVER (ORDER BY n)) AS step FROM range(12) counts(n)),
draws AS (
    SELECT bucket, replicate, ('0x' || left(md5(concat_ws(':', 0, bucket, replicate)), 8))::BIGINT AS draw
    FROM range(1000) buckets(bucket), range(201) replicates(replicate)
),
weights AS (SELECT *, IF(replicate = 0, 1, (SELECT count(*) FROM steps WHERE step <= draw)) AS weight FROM draws),
sides AS (
    SELECT true_class, predicted_class, unnest(list_distinct([true_class, predicted_class])) AS class_id,
           ('0x' || left(md5('0:' || description), 8))::BIGINT % 1000 AS bucket
    FROM predicted
),
resampled AS (
    SELECT class_id, replicate, sum(IF(true_class = class_id, weight, 0)) AS support,
           sum(IF(predicted_class = class_id, weight, 0)) AS given,
           sum(IF(predicted_class = true_class, weight, 0)) AS correct
    FROM sides JOIN weights USING (bucket) GROUP BY ALL
),
scores AS (
    SELECT class_id, replicate, unnest(['precision', 'recall', 'f1']) AS metric,
           unnest([correct / nullif(given, 0), correct / nullif(support, 0), 2 * correct / nullif(support + given, 0)])
               AS score
    FROM resampled
)
SELECT class_id, metric, max(score) FILTER (replicate = 0) AS estimate,
       quantile_cont(score, 0.025) FILTER (replicate > 0) AS low,
       quantile_cont(score, 0.975) FILTER (replicate > 0) AS high
FROM scores GROUP BY ALL
"""

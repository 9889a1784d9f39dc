"""DuckDB reference queries for the evaluation jobs."""

_WITH_SCORES = """
WITH scores AS (
    SELECT scorer, probability, status = 1 AS is_paid, probability > 0.5 AS says_paid
    FROM outside_scores JOIN loan_dev USING (loan_id)
    WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability) AND status IS NOT NULL
)"""

CONFUSION_METRICS = f"""{_WITH_SCORES}
SELECT scorer, count(*) FILTER (NOT is_paid AND NOT says_paid) AS tn, count(*) FILTER (NOT is_paid AND says_paid) AS fp,
    count(*) FILTER (is_paid AND NOT says_paid) AS fn, count(*) FILTER (is_paid AND says_paid) AS tp,
    (tp + tn) / count(*) AS accuracy, 1 - accuracy AS error_rate, tp / greatest(tp + fp, 1) AS precision_paid
FROM scores GROUP BY scorer"""

PER_CLASS_REPORT = f"""{_WITH_SCORES}, classes AS (
    SELECT scorer, CASE WHEN class THEN 'paid' ELSE 'unpaid' END AS label,
        coalesce(avg((is_paid = class)::INT) FILTER (says_paid = class), 0) AS precision_value,
        coalesce(avg((says_paid = class)::INT) FILTER (is_paid = class), 0) AS recall,
        coalesce(2 * precision_value * recall / nullif(precision_value + recall, 0), 0) AS f1,
        count(*) FILTER (is_paid = class) AS support
    FROM (SELECT *, unnest([true, false]) AS class FROM scores) GROUP BY scorer, class
)
FROM classes
UNION ALL SELECT scorer, 'macro', avg(precision_value), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY scorer
UNION ALL SELECT scorer, 'weighted', weighted_avg(precision_value, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY scorer"""

ROC_CURVE = f"""{_WITH_SCORES}
SELECT DISTINCT scorer, dense_rank() OVER downwards AS point_no, probability AS threshold,
    count(*) FILTER (is_paid) OVER downwards AS tp, count(*) FILTER (NOT is_paid) OVER downwards AS fp,
    tp / nullif(count(*) FILTER (is_paid) OVER (PARTITION BY scorer), 0) AS tpr,
    fp / nullif(count(*) FILTER (NOT is_paid) OVER (PARTITION BY scorer), 0) AS fpr
FROM scores WINDOW downwards AS (PARTITION BY scorer ORDER BY probability DESC)"""

ROC_AUC = f"""{_WITH_SCORES}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY probability)
        + (count(*) OVER (PARTITION BY scorer, probability) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT scorer, count(*) FILTER (is_paid) AS paid, count(*) FILTER (NOT is_paid) AS unpaid,
    (sum(mid_rank) FILTER (is_paid) - paid * (paid + 1) / 2) / nullif(paid * unpaid, 0) AS auc
FROM ranked GROUP BY scorer"""

CALIBRATION_BY_SCORE = f"""{_WITH_SCORES}, misses AS (
    SELECT *, IF(is_paid, probability, 1 - probability) AS chance_of_outcome FROM scores
)
SELECT scorer, IF(probability = 1, 10, floor(10 * probability) + 1)::INT AS band, count(*) AS loans,
    avg(probability) AS expected, avg(is_paid::INT) AS observed, avg((1 - chance_of_outcome) ** 2) AS brier,
    avg(-ln(greatest(chance_of_outcome, 1e-12))) AS log_loss
FROM misses GROUP BY ALL"""

"""DuckDB SQL equivalents of the monthly profiles and their correlations."""

from creditloom.plans.bank_sql import WITH_BANK
from creditloom.plans.features_sql import MONTHLY_CASH_FLOW

MONTHLY_PROFILES = f"""
WITH flows AS ({MONTHLY_CASH_FLOW})
SELECT account_id, strftime(month_start, '%Y-%m:') || unnest(['income', 'transactions', 'withdrawn']) AS measure,
    ln(1 + coalesce(unnest([income::DOUBLE, transactions::DOUBLE, withdrawn::DOUBLE]), 0)) AS value
FROM (SELECT DISTINCT account_id FROM flows) CROSS JOIN (SELECT DISTINCT month_start FROM flows)
LEFT JOIN flows USING (account_id, month_start)"""

MONTHLY_PROFILE_CORRELATIONS = f"""
WITH profiles AS MATERIALIZED ({MONTHLY_PROFILES}), correlated AS (
    SELECT a.measure AS x, b.measure AS y, count(*) AS n, corr(a.value, b.value) AS r,
        min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS both_vary
    FROM profiles a JOIN profiles b ON a.account_id = b.account_id AND a.measure < b.measure GROUP BY ALL
)
SELECT x, y, n, CASE WHEN both_vary THEN IF(abs(r) < 1e-9, 0, r) END AS r FROM correlated"""

DECISION_PROFILES = f"""{WITH_BANK}, active AS (
    SELECT loan_id, payments, 12 * (year(grant_day) - year(trans_day)) + month(grant_day) - month(trans_day) AS back,
        [sum(greatest(signed_amount, 0)), sum(greatest(-signed_amount, 0)), avg(balance), min(balance)] AS measures
    FROM pairs WHERE balance IS NOT NULL AND payments > 0 AND back BETWEEN 1 AND 24 GROUP BY ALL
), cells AS (
    SELECT loan_id, back, unnest(range(4)) AS measure, asinh(unnest(measures) / payments) AS value FROM active
), means AS (
    SELECT loan_id, measure, avg(value) AS mean, unnest(range(1, 25)) AS back FROM cells GROUP BY loan_id, measure
)
SELECT loan_id, 4 * (back - 1) + measure AS place, coalesce(value, mean) AS value
FROM means LEFT JOIN cells USING (loan_id, measure, back)"""

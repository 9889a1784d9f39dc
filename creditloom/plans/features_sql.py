"""DuckDB reference queries for the feature and offer jobs."""

from creditloom.plans.bank_sql import MEASURES, WITH_BANK

ACCOUNT_FEATURES = f"{WITH_BANK} SELECT * FROM accounts"

LOAN_FEATURES = f"{WITH_BANK} SELECT * FROM features"

TRAINING_TABLE = f"""{WITH_BANK}
SELECT loan_id, average_withdrawn, balance_std, balance_mean, date_diff, amount_loan, duration, status, disp
FROM features"""

APPLICATION_FEATURES = f"""{WITH_BANK.replace("_dev", "_comp")}
SELECT * EXCLUDE (account_id, status, disp) FROM features"""

POINT_IN_TIME_FEATURES = f"""{WITH_BANK}
SELECT loan_id, account_id, {MEASURES}, status
FROM pairs WHERE trans_day < grant_day GROUP BY loan_id, account_id, status"""

_MONTHLY_FLOW_SELECT = """
SELECT account_id, date_trunc('month', trans_day)::DATE AS month_start, count(*) AS transactions,
    coalesce(sum(signed_amount) FILTER (signed_amount > 0), 0)::DECIMAL(24, 2) AS income,
    coalesce(sum(withdrawn), 0)::DECIMAL(24, 2) AS withdrawn"""

MONTHLY_CASH_FLOW = f"{WITH_BANK} {_MONTHLY_FLOW_SELECT} FROM dated GROUP BY ALL"

MONTHLY_CASH_FLOW_DEDUPLICATED = f"{WITH_BANK} {_MONTHLY_FLOW_SELECT} FROM (SELECT DISTINCT * FROM dated) GROUP BY ALL"

_REGULARITY_QUERY = """
SELECT account_id, clean_type AS trans_type, count(gap) AS gaps, avg(gap) AS gap_mean, var_samp(gap) AS gap_variance
FROM (
    SELECT *, trans_day - lag(trans_day) OVER (PARTITION BY account_id, clean_type ORDER BY trans_day) AS gap
    FROM dated WHERE clean_type IN ('credit', 'withdrawal')
) GROUP BY account_id, clean_type"""

DEPOSIT_REGULARITY = f"{WITH_BANK} {_REGULARITY_QUERY}"

LOAN_AFFORDABILITY = f"""{WITH_BANK}, regularity AS ({_REGULARITY_QUERY}), monthly AS (
    SELECT account_id, (date_diff('month', min(month_start), max(month_start)) + 1)::INT AS months,
        sum(transactions)::DOUBLE AS transactions, sum(income)::DOUBLE AS income, sum(withdrawn)::DOUBLE AS withdrawn
    FROM ({_MONTHLY_FLOW_SELECT} FROM dated GROUP BY ALL) GROUP BY account_id
)
SELECT loan_id, months, transactions / months AS monthly_transactions, income / months AS monthly_income,
    withdrawn / months AS monthly_withdrawn, payments / nullif(monthly_income, 0) AS payment_share,
    credits.gap_variance AS credit_gap_variance, withdrawals.gap_variance AS withdrawal_gap_variance, status
FROM loans JOIN monthly USING (account_id)
LEFT JOIN (FROM regularity WHERE trans_type = 'credit') credits USING (account_id)
LEFT JOIN (FROM regularity WHERE trans_type = 'withdrawal') withdrawals USING (account_id)"""

_OFFERS_QUERY = """
SELECT account_id, account_id AS loan_id, average_withdrawn, balance_std, balance_mean, date_diff,
    (balance_mean - 2 * balance_std) * date_diff + 0.0 AS amount_loan,
    CASE WHEN date_diff <= 18 THEN 12 WHEN date_diff <= 36 THEN 24 WHEN date_diff <= 54 THEN 48 ELSE 60 END AS duration,
    (account_id IN (FROM second_users))::INT AS disp
FROM accounts
WHERE account_id NOT IN (SELECT account_id FROM loan_dev)
    AND num_transactions >= greatest(10, 3 * date_diff) AND amount_loan >= 0"""

LOAN_OFFERS = f"{WITH_BANK} {_OFFERS_QUERY}"

_PERCENTILE_RANKS = " + ".join(
    f"(rank() OVER (ORDER BY {signal}) + count(*) OVER (PARTITION BY {signal}) / 2 - 1)"
    for signal in ("seniority", "money_flow", "steadiness")
)

SENIORITY_WEIGHTED_OFFERS = f"""{WITH_BANK}, habits AS (
    SELECT account_id, sum(greatest(signed_amount, 0))::DOUBLE AS income, stddev_samp(withdrawn) AS withdrawal_std
    FROM bookings GROUP BY account_id
), signals AS (
    SELECT account_id, amount_loan, duration AS base_duration, date_diff AS seniority,
        income / greatest(date_diff, 1) AS money_flow,
        coalesce(round(1 / (1 + withdrawal_std / average_withdrawn), 9), 0) AS steadiness
    FROM ({_OFFERS_QUERY}) JOIN habits USING (account_id)
), trusted AS (
    SELECT *, ({_PERCENTILE_RANKS}) / 3 / count(*) OVER () AS trust FROM signals
)
SELECT *, least(greatest(12 * ceil(base_duration * pow(2, 2 * trust - 1) / 12 - 0.5), 12), 60)::INT AS duration,
    amount_loan / duration AS payments
FROM trusted"""

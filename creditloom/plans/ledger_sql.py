"""DuckDB reference queries for the ledger jobs."""

from creditloom.plans.bank_sql import WITH_BANK

CLEAN_TRANSACTIONS = f"""{WITH_BANK}
SELECT trans_id, account_id, trans_day, epoch(trans_day)::BIGINT AS epoch_seconds, clean_type AS trans_type,
    amount AS amount_trans, signed_amount, balance
FROM bookings"""

SORTED_LEDGER = f"""{WITH_BANK}
SELECT row_number() OVER (ORDER BY account_id NULLS LAST, trans_day NULLS LAST, trans_id) AS row_no,
    account_id, trans_day, trans_id
FROM bookings"""

LOAN_TRANSACTIONS = f"""{WITH_BANK}
SELECT loan_id, account_id, amount_loan, duration, payments, status, trans_id, trans_day, clean_type AS trans_type,
    amount AS amount_trans, balance, disp_label AS disp
FROM pairs"""

LOAN_LEDGER_EXPORT = """
SELECT loan_id, l.amount AS amount_loan, duration, payments, status, trans_type, t.amount AS amount_trans, balance
FROM loan_dev l LEFT JOIN trans_dev t USING (account_id)"""

TRANSACTIONS_WITHOUT_LOAN = f"""{WITH_BANK}
SELECT trans_id, account_id, trans_day, clean_type AS trans_type, amount AS amount_trans, balance
FROM bookings WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM loan_dev)"""

FIRST_TRANSACTION_PER_LOAN = f"""{WITH_BANK}
SELECT loan_id, account_id, status, trans_id, trans_day, amount AS amount_trans, balance
FROM pairs QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY trans_day NULLS LAST, trans_id) = 1"""

TRANSACTION_GAPS = f"""{WITH_BANK}
SELECT trans_id, account_id, clean_type AS trans_type, trans_day,
    86400 * coalesce(trans_day - lag(trans_day) OVER series, 0) AS gap_seconds
FROM dated WINDOW series AS (PARTITION BY account_id, clean_type ORDER BY trans_day, trans_id)"""

RECONCILE_BALANCES = f"""{WITH_BANK}
SELECT trans_id, account_id, trans_day, lag(trans_id) OVER history AS previous_trans_id,
    (lag(balance) OVER history + signed_amount)::DECIMAL(16, 2) AS expected_balance, balance,
    (balance - expected_balance)::DECIMAL(16, 2) AS difference
FROM (SELECT DISTINCT * FROM dated) WINDOW history AS (PARTITION BY account_id ORDER BY trans_day, trans_id)
QUALIFY difference != 0"""

ENCODE_TRANSACTION_TYPES = f"""{WITH_BANK}, levels AS (
    SELECT coalesce(list_sort(list(DISTINCT clean_type) FILTER (clean_type IS NOT NULL)), []) AS names,
        CASE WHEN len(names) > 0 THEN len(bin(len(names))) ELSE 0 END AS digits
    FROM bookings
), numbered AS (
    SELECT trans_id, clean_type, (SELECT len(names) FROM levels) AS n, (SELECT digits FROM levels) AS digits,
        coalesce(list_position((SELECT names FROM levels), clean_type), 0) AS level
    FROM bookings
)
SELECT trans_id, clean_type AS trans_type, [(other = level)::INT FOR other IN range(1, n + 1)] AS one_hot,
    [((level >> place) & 1)::INT FOR place IN range(digits - 1, -1, -1)] AS bits
FROM numbered"""

BALANCE_TIMELINE = f"""{WITH_BANK}
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY trans_day, trans_id) AS point_no,
    trans_id, trans_day, operation, amount, balance,
    coalesce(operation IN ('credit in cash', 'collection from another bank'), false) AS is_deposit,
    coalesce(outcome, 'no_loan') AS outcome
FROM dated LEFT JOIN outcomes USING (account_id)"""

WHAT_IF_LEDGERS = f"""{WITH_BANK}
SELECT scenario_id, account_id, trans_id, epoch(trans_day)::BIGINT AS epoch_seconds,
    nullif(trans_type, '') AS trans_type, nullif(operation, '') AS operation, amount AS amount_trans, balance,
    nullif(k_symbol, '') AS k_symbol, amount_loan, duration, payments
FROM loan_scenarios JOIN bookings USING (account_id)"""

ACCOUNT_OUTCOMES = f"""{WITH_BANK}
SELECT account_id, coalesce(loans, 0) AS loans, coalesce(outcome, 'no_loan') AS outcome
FROM accounts LEFT JOIN outcomes USING (account_id)"""

BORROWER_CARDS = """
SELECT card_id, account_id, card_type
FROM card_dev JOIN disp USING (disp_id)
WHERE account_id IN (SELECT account_id FROM loan_dev) AND account_id IN (SELECT account_id FROM trans_dev)"""

DEFAULTED_CLIENTS = """
WITH rights AS (SELECT client_id, account_id, bool_or(disp_type = 'OWNER') AS owns FROM disp GROUP BY ALL)
SELECT client_id, count(DISTINCT account_id) AS accounts, count(DISTINCT account_id) FILTER (owns) AS owned_accounts,
    count(*) AS unpaid_loans, sum(amount)::DECIMAL(38, 0) AS unpaid_amount
FROM rights JOIN loan_dev USING (account_id) WHERE status != 1 GROUP BY client_id"""

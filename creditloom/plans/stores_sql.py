"""DuckDB SQL equivalent of the account and loan history summaries."""

from creditloom.plans.bank_sql import WITH_BANK

_HISTORY_AGGREGATES = """count(trans_day) AS transactions, min(trans_day) AS first_day, max(trans_day) AS last_day,
    first(balance ORDER BY trans_day, trans_id) FILTER (balance IS NOT NULL) AS opening_balance,
    last(balance ORDER BY trans_day, trans_id) FILTER (balance IS NOT NULL) AS closing_balance,
    min(balance) AS lowest_balance"""

STORE_BY_ACCOUNT = f"""{WITH_BANK}
SELECT 'account' AS source, account_id AS id, account_id, {_HISTORY_AGGREGATES}
FROM (SELECT account_id FROM accounts) LEFT JOIN dated USING (account_id) GROUP BY account_id
UNION ALL
SELECT 'loan', loan_id, loans.account_id, {_HISTORY_AGGREGATES}
FROM loans LEFT JOIN dated ON loans.account_id = dated.account_id AND trans_day < grant_day
GROUP BY loan_id, loans.account_id"""

"""DuckDB reference queries for the ingest jobs."""

from creditloom.plans.bank_sql import WITH_BANK

_ID = "[0-9]{1,18}"
_MONEY = "-?[0-9]{1,12}([.][0-9]{1,2})?"
_LINE_PATTERN = f"{_ID};({_ID})?;[0-9]{{0,6}};[^;]*;[^;]*;({_MONEY})?;({_MONEY})?;[^;]*;[^;]*;({_ID})?"

LOAD_LEDGER_FILES = f"""
SELECT line_id, valid, f[1]::BIGINT AS trans_id, f[2]::BIGINT AS account_id, f[3]::INT AS trans_date,
    f[4] AS trans_type, f[5] AS operation, f[6]::DECIMAL(14, 2) AS amount, f[7]::DECIMAL(14, 2) AS balance,
    f[8] AS k_symbol, f[9] AS bank, f[10]::BIGINT AS other_account
FROM (
    SELECT line_id, regexp_full_match(record, '{_LINE_PATTERN}') AS valid,
        CASE WHEN valid THEN [nullif(field, '') FOR field IN string_split(record, ';')] END AS f
    FROM (SELECT line_id, regexp_replace(line_text, '\\r$', '') AS record FROM trans_lines)
    WHERE record != '' AND NOT starts_with(record, 'trans_id;')
)"""

LATEST_LINES = f"""
SELECT * EXCLUDE (line_id, valid), line_id FROM ({LOAD_LEDGER_FILES})
WHERE valid QUALIFY line_id = max(line_id) OVER (PARTITION BY trans_id)"""

LEDGER_UPSERT = f"""
WITH delivered AS ({LATEST_LINES})
SELECT DISTINCT *, 'kept' AS origin FROM trans_dev WHERE trans_id NOT IN (SELECT trans_id FROM delivered)
UNION ALL
SELECT * EXCLUDE (line_id), CASE WHEN trans_id IN (SELECT trans_id FROM trans_dev) THEN 'replaced' ELSE 'inserted' END
FROM delivered"""

MERGED_ACCOUNT_FEATURES = (
    f"{WITH_BANK.replace('trans_dev', f'({LEDGER_UPSERT})')} SELECT * FROM accounts"
)

_VALIDATION_CHECKS = {
    "trans_no_account": ("bookings", "account_id IS NULL"),
    "trans_bad_date": ("bookings", "trans_day IS NULL"),
    "trans_bad_type": (
        "bookings",
        "coalesce(clean_type, '') NOT IN ('credit', 'withdrawal')",
    ),
    "trans_no_money": ("bookings", "amount IS NULL OR balance IS NULL"),
    "trans_repeated": (
        "(SELECT row_number() OVER (PARTITION BY trans_id) AS copy_no FROM trans_dev)",
        "copy_no > 1",
    ),
    "loan_no_transactions": (
        "loans",
        "account_id NOT IN (SELECT account_id FROM accounts)",
    ),
    "loan_shared_account": (
        "loans",
        "account_id IN (SELECT account_id FROM outcomes WHERE outcomes.loans > 1)",
    ),
    "loan_later_transactions": (
        "loans",
        "loan_id IN (SELECT loan_id FROM pairs WHERE trans_day >= grant_day)",
    ),
    "loan_bad_terms": (
        "loans",
        "coalesce(amount_loan != duration::HUGEINT * payments, true)",
    ),
    "loan_bad_status": ("loan_dev", "coalesce(status, 0) NOT IN (1, -1)"),
    "loan_no_owner": (
        "loans",
        "account_id NOT IN (SELECT account_id FROM disp WHERE disp_type = 'OWNER')",
    ),
    "card_no_disp": ("card_dev", "disp_id NOT IN (SELECT disp_id FROM disp)"),
}

VALIDATE_INPUTS = WITH_BANK + " UNION ALL ".join(
    f" SELECT '{check}' AS check_name, count(*) AS checked, count(*) FILTER ({fail_condition}) AS failed FROM {table}"
    for check, (table, fail_condition) in _VALIDATION_CHECKS.items()
)

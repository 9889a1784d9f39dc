"""Shared CTEs and SQL helpers for the jobs' DuckDB reference queries."""


def calendar_day(column: str) -> str:
    """Return SQL that parses a yymmdd integer as a date, or null if it is invalid."""
    yyyymmdd = f"{column}::BIGINT + CASE WHEN {column} >= 690000 THEN 19000000 ELSE 20000000 END"
    return f"CASE WHEN {column} BETWEEN 0 AND 999999 THEN try_strptime(({yyyymmdd})::VARCHAR, '%Y%m%d')::DATE END"


def exact_mean(column: str) -> str:
    """Return SQL for the mean of a decimal column as the nearest double, so that equal means compare equal."""
    return f"(sum({column}) * 100)::BIGINT::DOUBLE / (100 * count({column}))"


def exact_stddev(column: str) -> str:
    """Return SQL for the sample standard deviation of a decimal column, computed from exact integer sums."""
    x = f"({column} * 100)::HUGEINT"
    n = f"count({column})"
    return f"sqrt(({n} * sum({x} * {x}) - sum({x}) * sum({x}))::DOUBLE / nullif({n} * ({n} - 1), 0)) / 100"


def unpivot_sql(table: str, columns: list[str], keep: str = "") -> str:
    """Return a subquery that unpivots ``columns`` into ``name`` and ``value`` rows."""
    selects = (
        f"SELECT '{column}' AS name, {column}::DOUBLE AS value, {keep} FROM {table}"
        for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"


MEASURES = f"""
    {exact_stddev("signed_amount")} AS amount_std,
    {exact_mean("signed_amount")} AS amount_mean,
    count(signed_amount) AS num_transactions,
    coalesce(sum(withdrawn), 0)::DOUBLE AS total_withdrawn,
    coalesce({exact_mean("withdrawn")}, 0) AS average_withdrawn,
    {exact_stddev("balance")} AS balance_std,
    {exact_mean("balance")} AS balance_mean,
    ((max(trans_day) - min(trans_day)) // 30)::INT AS date_diff"""

WITH_BANK = f"""
WITH bookings AS (
    SELECT *, {calendar_day("trans_date")} AS trans_day,
        CASE WHEN trans_type = 'withdrawal in cash' THEN 'withdrawal' ELSE trans_type END AS clean_type,
        CASE WHEN clean_type = 'withdrawal' THEN -amount ELSE amount END AS signed_amount,
        CASE WHEN signed_amount < 0 THEN -signed_amount END AS withdrawn
    FROM trans_dev
), dated AS (
    SELECT * FROM bookings WHERE account_id IS NOT NULL AND trans_day IS NOT NULL
), second_users AS (
    SELECT account_id FROM disp WHERE disp_type = 'DISPONENT'
), loans AS (
    SELECT loan_id, account_id, {calendar_day("loan_date")} AS grant_day, amount AS amount_loan, duration, payments,
        (status = 1)::INT AS status, (account_id IN (FROM second_users))::INT AS disp
    FROM loan_dev
), outcomes AS (
    SELECT account_id, count(*) AS loans,
        CASE count(*) WHEN count(*) FILTER (status = 1) THEN 'paid' WHEN count(*) FILTER (status = -1) THEN 'unpaid'
            ELSE 'unknown' END AS outcome
    FROM loan_dev GROUP BY account_id
), pairs AS (
    SELECT *, CASE WHEN disp = 1 THEN 'disponent' ELSE 'no_disponent' END AS disp_label
    FROM loans JOIN bookings USING (account_id)
), accounts AS (
    SELECT account_id, {MEASURES} FROM bookings WHERE account_id IS NOT NULL GROUP BY account_id
), features AS (
    SELECT loan_id, accounts.*, amount_loan, duration, status, disp FROM loans JOIN accounts USING (account_id)
), labelled AS (
    SELECT *, ('0x' || left(md5('42:' || loan_id), 8))::BIGINT / 4294967296 AS draw,
        CASE WHEN draw < 0.2 THEN 'test' ELSE 'train' END AS split
    FROM features WHERE status IS NOT NULL
), complete AS (
    SELECT * FROM labelled WHERE balance_std + date_diff + amount_loan + duration IS NOT NULL
)"""

"""DuckDB reference queries for the exploratory analysis jobs."""

from creditloom.operators.features import APPLICATION_FEATURES, LOAN_MEASURES
from creditloom.operators.profiling import PERCENTS
from creditloom.plans.bank_sql import WITH_BANK, unpivot_sql


def _profile_sql(table: str, column: str) -> str:
    percentiles = ", ".join(
        f"quantile_cont(x, {percent / 100}) AS p{percent:02d}" for percent in PERCENTS
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count(x) AS missing,
        missing / nullif(row_count, 0) AS missing_share, count(DISTINCT x) AS distinct_values,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS std, var_samp(x) AS variance,
        CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
        CASE WHEN min(x) < max(x) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurtosis, {percentiles}
    FROM (SELECT {column}::DOUBLE AS x, x - avg({column}::DOUBLE) OVER () AS d FROM {table})"""


def _bin_columns_sql(column: str, window_spec: str, bins: int, scale: int) -> str:
    """Return SQL for ``<column>_low``, ``<column>_width`` and ``<column>_bin``, for values in units of 1 / ``scale``."""
    low = f"min({column}) OVER ({window_spec})"
    high = f"max({column}) OVER ({window_spec})"
    return f"""CASE WHEN {low} = {high} THEN {low} - {scale / 2} ELSE {low} END AS {column}_low,
        CASE WHEN {low} = {high} THEN {scale} ELSE {high} - {low} END AS {column}_width,
        least(floor(({column} - {column}_low) * {bins} / {column}_width), {bins - 1})::INT AS {column}_bin"""


def _histogram_sql(table: str, group_by: str, bins: int, scale: int = 1) -> str:
    return f"""(
    SELECT {group_by}, bin, (low + bin * width) / {scale} AS bin_low, (low + (bin + 1) * width) / {scale} AS bin_high,
        coalesce(counts[bin], 0)::BIGINT AS n, n / (total * width) AS density
    FROM (
        SELECT {group_by}, min(value_low) AS low, min(value_width) / {bins} AS width, count(*) AS total,
            histogram(value_bin) AS counts, unnest(range({bins}))::INT AS bin
        FROM (SELECT *, {_bin_columns_sql("value", f"PARTITION BY {group_by}", bins, scale)} FROM {table} WHERE value IS NOT NULL)
        GROUP BY {group_by}
    ))"""


PROFILE_NUMERIC = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({_profile_sql(table, column)})"
    for table, columns in {
        "trans_dev": ["amount", "balance"],
        "loan_dev": ["amount", "duration", "payments"],
    }.items()
    for column in columns
)

PROFILE_LOAN_FEATURES = WITH_BANK + " UNION ALL ".join(
    _profile_sql("features", column) for column in [*LOAN_MEASURES, "status", "disp"]
)

PROFILE_CATEGORICAL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS category, count(*) AS n,
        100 * nullif(count({column}), 0) / sum(count({column})) OVER () AS pct,
        count({column}) OVER () AS distinct_values
    FROM trans_dev GROUP BY {column}"""
    for column in ("trans_type", "operation", "k_symbol", "bank")
)

AMOUNT_FREQUENCIES = f"""{WITH_BANK}
SELECT amount AS amount_trans, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, amount) AS place
FROM pairs WHERE amount IS NOT NULL GROUP BY amount"""

CATEGORY_SHARES = f"""{WITH_BANK}
SELECT subject, category, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share
FROM (SELECT 'card_type' AS subject, card_type AS category FROM card_dev UNION ALL SELECT 'disp', disp_label FROM pairs)
WHERE category IS NOT NULL GROUP BY subject, category"""

CLASS_BALANCE = f"""{WITH_BANK}
SELECT status, count(*) AS loans, count(*) / sum(count(*)) OVER () AS share, 1 / (share * count(*) OVER ()) AS weight
FROM labelled GROUP BY status"""

_LEDGER_CENTS = unpivot_sql(
    "(SELECT amount * 100 AS amount, balance * 100 AS balance FROM trans_dev)",
    ["amount", "balance"],
)

LEDGER_HISTOGRAMS = f"""
SELECT name AS column_name, bin, bin_low, bin_high, n FROM {_histogram_sql(_LEDGER_CENTS, "name", 25, 100)}"""

ACCOUNT_AVERAGE_HISTOGRAMS = f"""{WITH_BANK}, averages AS (
    SELECT avg(amount * 100) FILTER (clean_type = 'credit') AS credit,
        avg(amount * 100) FILTER (clean_type = 'withdrawal') AS withdrawal, avg(balance * 100) AS balance
    FROM bookings WHERE account_id IN (SELECT account_id FROM loan_dev) GROUP BY account_id
)
SELECT name AS measure, bin, bin_low, bin_high, n AS accounts
FROM {_histogram_sql(unpivot_sql("averages", ["credit", "withdrawal", "balance"]), "name", 30, 100)}"""

CLASS_DENSITY = f"""{WITH_BANK}
SELECT * RENAME (name AS feature)
FROM {_histogram_sql(unpivot_sql("labelled", APPLICATION_FEATURES, "status"), "name, status", 40)}"""

_BOX_COLUMNS = ["amount_trans", "balance", "amount_loan", "duration", "payments"]

BOX_SUMMARY = f"""{WITH_BANK}, cents AS (
    SELECT name, round(value * 100) AS x
    FROM {unpivot_sql("(SELECT *, amount AS amount_trans FROM pairs)", _BOX_COLUMNS)} WHERE value IS NOT NULL
), quartiles AS (
    SELECT name, quantile_cont(x, [0.25, 0.5, 0.75]) AS q,
        q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM cents GROUP BY name
)
SELECT name AS column_name, count(*) AS n, avg(x) / 100 AS mean,
    q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
    min(x) FILTER (x BETWEEN low AND high) / 100 AS whisker_low,
    max(x) FILTER (x BETWEEN low AND high) / 100 AS whisker_high,
    count(*) FILTER (x < low) AS outliers_low, count(*) FILTER (x > high) AS outliers_high
FROM cents JOIN quartiles USING (name) GROUP BY name, q"""

SCATTER_GRID = f"""{WITH_BANK}, points AS (
    SELECT status, amount_loan::DOUBLE AS x, (amount * 100)::DOUBLE AS y FROM pairs WHERE status + x + y IS NOT NULL
)
SELECT status, x_bin, y_bin, count(*) AS n
FROM (SELECT status, {_bin_columns_sql("x", "", 25, 1)}, {_bin_columns_sql("y", "", 25, 100)} FROM points) GROUP BY ALL"""

PIVOT_MEAN_AMOUNT = f"""{WITH_BANK}
SELECT operation, avg(amount) FILTER (outcome IS NULL) AS no_loan, avg(amount) FILTER (outcome = 'paid') AS paid,
    avg(amount) FILTER (outcome = 'unknown') AS unknown_outcome, avg(amount) FILTER (outcome = 'unpaid') AS unpaid
FROM trans_dev LEFT JOIN outcomes USING (account_id)
WHERE account_id IS NOT NULL AND operation IS NOT NULL AND amount IS NOT NULL GROUP BY operation"""

PIVOT_SUM_AMOUNT = f"""{WITH_BANK}
SELECT date_trunc('month', trans_day)::DATE AS month_start,
    (sum(amount) FILTER (trans_type = 'credit'))::DECIMAL(24, 2) AS credit,
    (sum(amount) FILTER (trans_type = 'withdrawal'))::DECIMAL(24, 2) AS withdrawal,
    (sum(amount) FILTER (trans_type = 'withdrawal in cash'))::DECIMAL(24, 2) AS withdrawal_in_cash
FROM bookings WHERE amount IS NOT NULL AND trans_day IS NOT NULL AND clean_type IN ('credit', 'withdrawal')
GROUP BY 1"""

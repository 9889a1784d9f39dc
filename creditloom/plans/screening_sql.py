"""DuckDB SQL equivalents of the screening jobs, excluding results that require a distribution function."""

from itertools import combinations

from creditloom.operators.features import LOAN_MEASURES
from creditloom.plans.bank_sql import WITH_BANK


def _correlation_matrix_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f""" SELECT '{x}' AS x, '{y}' AS y, count(*) AS n,
            CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS r
        FROM {table} WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
        for x, y in combinations(sorted(columns), 2)
    )


STATUS_CROSSTAB = f"""{WITH_BANK}, counted AS (
    SELECT 'trans_type' AS feature, clean_type AS category, status FROM pairs
    UNION ALL SELECT 'disp', disp_label, status FROM (SELECT DISTINCT loan_id, disp_label, status FROM pairs)
)
SELECT feature, category, count(*) FILTER (status = 0) AS unpaid, count(*) FILTER (status = 1) AS paid
FROM counted WHERE category IS NOT NULL AND status IS NOT NULL GROUP BY feature, category"""

PEARSON_MATRIX = WITH_BANK + _correlation_matrix_sql(
    "features", [*LOAN_MEASURES, "status"]
)

_AVERAGE_RANK_EXPRS = ", ".join(
    f"rank() OVER (ORDER BY {x}) + (count(*) OVER (PARTITION BY {x}) - 1) / 2 AS {x}"
    for x in LOAN_MEASURES
)

SPEARMAN_MATRIX = f"""{WITH_BANK}, ranks AS MATERIALIZED (
    SELECT {_AVERAGE_RANK_EXPRS} FROM features WHERE {" AND ".join(f"{x} IS NOT NULL" for x in LOAN_MEASURES)}
) {_correlation_matrix_sql("ranks", LOAN_MEASURES)}"""

EXTREME_CORRELATION_PAIRS = f"""
SELECT side,
    (row_number() OVER (PARTITION BY side ORDER BY round(IF(side = 'lowest', r, -r), 13), x, y))::INT AS place,
    x, y, r
FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM ({SPEARMAN_MATRIX}) WHERE r IS NOT NULL)
QUALIFY place <= 5"""

"""DuckDB reference queries for the monitoring jobs that do not require a model."""

from creditloom.operators.features import APPLICATION_FEATURES
from creditloom.plans import features_sql
from creditloom.plans.bank_sql import WITH_BANK, unpivot_sql

APPLICATION_DRIFT = f"""{WITH_BANK}, train AS (
    SELECT * FROM complete WHERE split = 'train'
), applied AS (
    {features_sql.APPLICATION_FEATURES}
), sides AS (
    FROM {unpivot_sql("train", APPLICATION_FEATURES, "true AS old")}
    UNION ALL FROM {unpivot_sql("applied", APPLICATION_FEATURES, "false AS old")}
), shares AS (
    SELECT *, count(value) FILTER (old) OVER so_far / nullif(count(value) FILTER (old) OVER whole, 0)
            - count(value) FILTER (NOT old) OVER so_far / nullif(count(value) FILTER (NOT old) OVER whole, 0) AS gap,
        value NOT BETWEEN min(value) FILTER (old) OVER whole AND max(value) FILTER (old) OVER whole AS outside
    FROM sides WINDOW whole AS (PARTITION BY name), so_far AS (PARTITION BY name ORDER BY value)
)
SELECT name AS feature, count(value) FILTER (old) AS train_loans, count(value) FILTER (NOT old) AS applications,
    count(*) FILTER (NOT old AND value IS NULL) AS missing,
    avg(value) FILTER (old) AS train_mean, avg(value) FILTER (NOT old) AS application_mean, max(abs(gap)) AS ks,
    CASE WHEN count(gap) > 0 THEN count(*) FILTER (outside) END AS outside_range
FROM (SELECT unnest({APPLICATION_FEATURES}) AS name) LEFT JOIN shares USING (name) GROUP BY name"""

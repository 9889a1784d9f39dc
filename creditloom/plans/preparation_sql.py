"""DuckDB reference queries for the splitting and scaling jobs."""

from creditloom.operators.features import BASELINE_FEATURES, MODEL_FEATURES
from creditloom.plans.bank_sql import WITH_BANK

_TRAIN_WINDOW = "FILTER (split = 'train') OVER ()"


def _scale_column_sql(col: str, offset: str, scale: str) -> str:
    return f"CASE WHEN min({col}) {_TRAIN_WINDOW} = max({col}) {_TRAIN_WINDOW} THEN 0 ELSE ({col} - {offset}) / ({scale}) END AS {col}"


TRAIN_TEST_SPLIT = f"{WITH_BANK} SELECT loan_id, status, split, draw >= 0.8 AS validation FROM complete"

_MINMAX_EXPRS = (
    _scale_column_sql(
        col,
        f"min({col}::DOUBLE) {_TRAIN_WINDOW}",
        f"max({col}) {_TRAIN_WINDOW} - min({col}::DOUBLE) {_TRAIN_WINDOW}",
    )
    for col in MODEL_FEATURES
)

MINMAX_SCALE = f"{WITH_BANK} SELECT loan_id, split, status, {', '.join(_MINMAX_EXPRS)} FROM complete"

_STANDARDISE_EXPRS = (
    _scale_column_sql(
        col, f"avg({col}) {_TRAIN_WINDOW}", f"stddev_pop({col}) {_TRAIN_WINDOW}"
    )
    for col in BASELINE_FEATURES
)

STANDARD_SCALE = f"""{WITH_BANK}
SELECT loan_id, split, status, {", ".join(_STANDARDISE_EXPRS)}
FROM labelled WHERE {" AND ".join(f"{col} IS NOT NULL" for col in BASELINE_FEATURES)}"""

"""Deterministic splits, folds and samples, based on key hashes and independent of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, when

from creditloom.functions.numbers import uniform_draw

SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.2
NUM_FOLDS = 5
# The leading hash bits split each class into 2**14 uniform buckets, so rows can be numbered in parallel.
BUCKET_BITS = 14


def train_test_split(
    rows: DataFrame,
    key: str = "loan_id",
    test_share: float = TEST_FRACTION,
    validation_share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` (train or test) and ``validation``, which flags the training rows held out for tuning.

    A row's assignment depends only on its key, so it is stable as the table grows.
    """
    random_value = uniform_draw(key, seed)
    return rows.withColumns(
        {
            "split": when(random_value < test_share, "test").otherwise("train"),
            "validation": random_value >= 1 - validation_share,
        }
    )


def train_rows(rows: DataFrame) -> DataFrame:
    """Return the training split, including the validation rows."""
    return rows.filter("split = 'train'")


def held_out_rows(rows: DataFrame) -> DataFrame:
    """Return the test split."""
    return rows.filter("split = 'test'")


def class_sizes(rows: DataFrame) -> tuple[int, int]:
    """Return the unpaid and paid row counts."""
    return tuple(
        rows.selectExpr("count_if(status = 0)", "count_if(status = 1)").first()
    )


def stratified_folds(
    rows: DataFrame,
    keys: Sequence[str] = ("loan_id",),
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold``, stratified by the 1/0 ``status``. Fold sizes within a class differ by at most one row."""
    return _shuffle_within_class(rows, keys, seed).selectExpr(
        *rows.columns, f"int(_place % {folds}) AS fold"
    )


def undersample(
    rows: DataFrame, keys: Sequence[str] = ("loan_id",), seed: int = SEED
) -> DataFrame:
    """Add ``sample_size``, the minority class size, and ``kept``, which flags that many random rows per class."""
    minority_size = min(class_sizes(rows))
    shuffled_df = _shuffle_within_class(rows, keys, seed)
    return shuffled_df.selectExpr(
        *rows.columns,
        f"{minority_size}L AS sample_size",
        f"_place < {minority_size}L AS kept",
    )


def _shuffle_within_class(rows: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add ``_place``, a 0-based row number in random order within each class. ``rows`` is scanned twice."""
    keys_sql = ", ".join(keys)
    hashed_df = rows.selectExpr("*", f"xxhash64({seed}, {keys_sql}) AS _hash")
    bucketed_df = hashed_df.selectExpr(
        "*", f"shiftright(_hash, {64 - BUCKET_BITS}) AS _slice"
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY status ORDER BY _slice) - count AS _start"
    )
    bucket_offsets_df = (
        bucketed_df.groupBy("status", "_slice")
        .count()
        .selectExpr("status", "_slice", offset_expr)
    )
    row_number_expr = f"_start + row_number() OVER (PARTITION BY status, _slice ORDER BY _hash, {keys_sql}) - 1 AS _place"
    return bucketed_df.join(
        broadcast(bucket_offsets_df), ["status", "_slice"]
    ).selectExpr("*", row_number_expr)

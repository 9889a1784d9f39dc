"""Feature drift between a model's training data and new applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.sql import exprs
from creditloom.operators.columns import unpivot_columns
from creditloom.operators.ordering import running_sums
from creditloom.runtime import checkpoint, create_local_df


def feature_drift(
    train: DataFrame, applications: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute per-feature counts, means, the exact Kolmogorov-Smirnov distance and the out-of-range application count.

    The last two are null if either dataset has no values. ``missing`` counts applications with a null value.
    """
    combined = train.selectExpr("1 AS old", *features).unionByName(
        applications.selectExpr("0 AS old", *features)
    )
    per_value = unpivot_columns(combined, features, "feature", keep=["old"]).groupBy(
        "feature", "value"
    )
    counts = exprs(
        "count(value) FILTER (WHERE old = 1) AS old",
        "count(value) FILTER (WHERE old = 0) AS new",
        "count_if(old = 0 AND value IS NULL) AS missing",
    )
    cumulative = running_sums(
        checkpoint(per_value.agg(*counts)), ["feature"], ["value"], ["old", "new"]
    )
    out_of_range = "sum(IF(old = 0 AND running_old IN (0, total_old), new, 0))"
    metrics = exprs(
        *(
            "sum(old) AS train_loans",
            "sum(new) AS applications",
            "sum(missing) AS missing",
        ),
        "try_divide(sum(value * old), sum(old)) AS train_mean",
        "try_divide(sum(value * new), sum(new)) AS application_mean",
        "max(abs(try_divide(running_old, total_old) - try_divide(running_new, total_new))) AS ks",
        f"IF(sum(old) > 0 AND sum(new) > 0, {out_of_range}, NULL) AS outside_range",
    )
    all_features = create_local_df(train.sparkSession, zip(features), "feature string")
    drift = all_features.join(
        cumulative.groupBy("feature").agg(*metrics), "feature", "left"
    )
    return drift.fillna(0, ["train_loans", "applications", "missing"])

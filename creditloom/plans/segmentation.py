"""Jobs that cluster borrowers into segments and evaluate the clusterings.

Ward clustering starts from about ``start_groups`` initial clusters of nearby loans, and its runtime is quadratic
in that number.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from creditloom.functions.sql import exprs, literal
from creditloom.models import kmeans
from creditloom.models.pca import PrincipalComponents
from creditloom.models.silhouette import silhouette
from creditloom.models.ward import INITIAL_CLUSTERS, WardHierarchy
from creditloom.operators.columns import union_all
from creditloom.operators.distributions import scatter_grid
from creditloom.operators.features import MODEL_FEATURES
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.plans.exports import load_model_table
from creditloom.plans.reports import report_significance
from creditloom.runtime import checkpoint, run_concurrently, map_concurrently
from creditloom.sources.outputs import Outputs

COMPONENTS = ["pc1", "pc2"]
FEATURE_SETS = {"components": COMPONENTS, "both": [*COMPONENTS, *MODEL_FEATURES]}
SEGMENTATIONS = [
    (feature_set, method)
    for feature_set in FEATURE_SETS
    for method in ("kmeans", "ward")
]
DENDROGRAM_MERGES = 20

_MEAN_SILHOUETTE = "sum(n * silhouette) / sum(n) AS silhouette"


def kmeans_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster borrowers into four segments using k-means on the first two principal components."""
    points_df = _points(Bank(spark, input_dir).loan_features())
    return _cluster_with_kmeans(points_df, COMPONENTS).select(
        "loan_id", *COMPONENTS, "cluster"
    )


def ward_segments(
    spark: SparkSession, input_dir: str, start_groups: int = INITIAL_CLUSTERS
) -> DataFrame:
    """Cluster borrowers into four segments using Ward hierarchical clustering on the first two principal components."""
    points_df = _points(Bank(spark, input_dir).loan_features())
    return _cluster_with_ward(points_df, COMPONENTS, start_groups).select(
        "loan_id", *COMPONENTS, "cluster"
    )


def ward_dendrogram(
    spark: SparkSession, input_dir: str, start_groups: int = INITIAL_CLUSTERS
) -> DataFrame:
    """Return the last 20 Ward merges of the pre-clustered loans, to help choose where to cut the dendrogram."""
    points_df = _points(Bank(spark, input_dir).loan_features())
    return WardHierarchy.fit(points_df, COMPONENTS, start_groups).top_merges(
        spark, DENDROGRAM_MERGES
    )


def elbow_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for one to ten clusters on both feature sets."""
    return _compute_elbow_curves(_points(Bank(spark, input_dir).loan_features()))


def cluster_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each k-means segment's size, centroid, covariance, repayment rate, mean balance and mean loan amount."""
    return _profile_clusters(
        _cluster_with_kmeans(
            _points(Bank(spark, input_dir).loan_features()), COMPONENTS
        ),
        "cluster",
    )


def segment_scatter_grid(
    spark: SparkSession, input_dir: str, start_groups: int = INITIAL_CLUSTERS
) -> DataFrame:
    """Count the loans in each of the four Ward segments on a 25 x 25 grid over the two principal components."""
    return scatter_grid(
        ward_segments(spark, input_dir, start_groups), *COMPONENTS, by=["cluster"]
    )


def segmentation_maps(
    spark: SparkSession, input_dir: str, start_groups: int = INITIAL_CLUSTERS
) -> DataFrame:
    """Bin all four segmentations on a shared 25 x 25 grid over the two principal components for comparison."""
    points_df = _points(Bank(spark, input_dir).loan_features())
    segments_df = union_all(
        map_concurrently(
            spark,
            lambda config: _assign_segments(points_df, *config, start_groups),
            SEGMENTATIONS,
        )
    )
    grid_df = scatter_grid(
        segments_df, *COMPONENTS, by=["feature_set", "method", "cluster"]
    )
    return grid_df.withColumnsRenamed(
        {"n": "loans", "pc1": "pc1_mean", "pc2": "pc2_mean"}
    )


def silhouette_by_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the separation of paid and unpaid loans in principal component space by silhouette score."""
    silhouette_df = silhouette(
        _points(Bank(spark, input_dir).loan_features()), COMPONENTS, "status"
    )
    exploded_df = silhouette_df.withColumn(
        "group_name", expr("explode(array(IF(status = 1, 'paid', 'unpaid'), 'all'))")
    )
    return exploded_df.groupBy("group_name").agg(
        expr("sum(n) AS loans"), expr(_MEAN_SILHOUETTE)
    )


def segment_borrowers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    start_groups: int = INITIAL_CLUSTERS,
) -> DataFrame:
    """Segment borrowers with k-means and Ward on two feature sets, and compare the four results by silhouette score."""
    outputs = Outputs(spark, output_dir)
    points_df = _points(load_model_table(Bank(spark, input_dir), outputs, export_dir))

    def cluster_and_evaluate(feature_set: str, method: str) -> DataFrame:
        clustered_df = checkpoint(
            _assign_segments(points_df, feature_set, method, start_groups)
        )
        (mean_silhouette,) = (
            silhouette(clustered_df, FEATURE_SETS[feature_set], "cluster")
            .selectExpr(_MEAN_SILHOUETTE)
            .first()
        )
        return clustered_df.selectExpr("*", f"{literal(mean_silhouette)} AS silhouette")

    _, _, *segmentation_dfs = run_concurrently(
        spark,
        lambda: outputs.report("elbow_curve", _compute_elbow_curves(points_df)),
        partial(report_significance, outputs, points_df, MODEL_FEATURES),
        *(partial(cluster_and_evaluate, *config) for config in SEGMENTATIONS),
    )
    segments_df = union_all(segmentation_dfs)
    outputs.report(
        "cluster_profiles",
        _profile_clusters(segments_df, "feature_set", "method", "cluster"),
    )
    return segments_df.select(
        "feature_set", "method", "loan_id", "cluster", "silhouette"
    )


def _points(loan_features: DataFrame) -> DataFrame:
    """Return the labelled loans that have no missing features, with their first two principal components added."""
    loans_df = labelled_loans(loan_features, MODEL_FEATURES)
    return checkpoint(
        PrincipalComponents.fit(loans_df, MODEL_FEATURES).transform(
            loans_df, len(COMPONENTS)
        )
    )


def _cluster_with_kmeans(points_df: DataFrame, columns: list[str]) -> DataFrame:
    return kmeans.fit_kmeans(points_df, columns)[0].transform(points_df)


def _cluster_with_ward(
    points_df: DataFrame, columns: list[str], start_groups: int
) -> DataFrame:
    return WardHierarchy.fit(points_df, columns, start_groups).transform(points_df)


def _assign_segments(
    points_df: DataFrame, feature_set: str, method: str, start_groups: int
) -> DataFrame:
    columns = FEATURE_SETS[feature_set]
    clustered_df = (
        _cluster_with_kmeans(points_df, columns)
        if method == "kmeans"
        else _cluster_with_ward(points_df, columns, start_groups)
    )
    return clustered_df.selectExpr(
        "*", f"'{feature_set}' AS feature_set", f"'{method}' AS method"
    )


def _compute_elbow_curves(points_df: DataFrame) -> DataFrame:
    def compute_curve(feature_set: str) -> DataFrame:
        return kmeans.elbow_curve(points_df, FEATURE_SETS[feature_set]).selectExpr(
            f"'{feature_set}' AS feature_set", "*"
        )

    return union_all(
        map_concurrently(points_df.sparkSession, compute_curve, FEATURE_SETS)
    )


def _profile_clusters(clustered_df: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = exprs(
        "count(*) AS loans",
        "avg(pc1) AS pc1_mean",
        "avg(pc2) AS pc2_mean",
        "var_samp(pc1) AS pc1_variance",
        "var_samp(pc2) AS pc2_variance",
        "covar_samp(pc1, pc2) AS covariance",
        "avg(status) AS paid_share",
        "avg(balance_mean) AS balance_mean",
        "avg(amount_loan) AS amount_loan",
    )
    return clustered_df.groupBy(*keys).agg(*agg_exprs)

"""Principal component analysis (PCA) of standardised features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from creditloom.functions.numbers import weighted_sum
from creditloom.models.blocks import matrix_to_lists, lists_to_matrix
from creditloom.models.scaling import Scaler
from creditloom.operators.covariance import CorrelationSummary, correlation_summary
from creditloom.runtime import create_local_df

EXPLAINED_VARIANCE_THRESHOLD = 0.8
MIN_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class PrincipalComponents:
    """Components by descending variance. Each is a row of ``loadings`` whose largest-magnitude entry is positive."""

    scaler: Scaler
    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> PrincipalComponents:
        """Compute the scaling and correlation matrix in one aggregation, and use its eigenvectors as components."""
        return cls.from_summary(correlation_summary(rows, features), features)

    @classmethod
    def from_summary(
        cls, summary: CorrelationSummary, features: Sequence[str]
    ) -> PrincipalComponents:
        """Fit from a precomputed summary. ``features`` names the summarised columns or vector elements."""
        stddevs = (
            summary.deviations.tolist() if summary.n > 1 else [None] * len(features)
        )
        variances, eigenvectors = np.linalg.eigh(summary.correlations)
        variances = variances[::-1]
        loadings = eigenvectors.T[::-1]
        signs = np.sign(
            [component[np.abs(component).argmax()] for component in loadings]
        )
        scaler = Scaler(list(features), summary.means.tolist(), stddevs)
        return cls(
            scaler,
            np.where(variances < MIN_EIGENVALUE, 0.0, variances),
            loadings * signs[:, None],
        )

    def needed_for(self, variance_ratio: float = EXPLAINED_VARIANCE_THRESHOLD) -> int:
        """Return the number of components needed to explain ``variance_ratio``, or 0 if there is no variance."""
        cumulative = np.cumsum(self.variances)
        return (
            int(
                np.argmax(
                    cumulative >= (variance_ratio - MIN_EIGENVALUE) * cumulative[-1]
                )
            )
            + 1
            if cumulative.any()
            else 0
        )

    def project(self, vector_col: str, n_components: int) -> Column:
        """Project a feature array onto the first ``n_components`` components, with one matrix product per batch."""
        scales = [1 / stddev if stddev else 0 for stddev in self.scaler.units]
        means = np.array(self.scaler.origins)
        weights = (self.loadings[:n_components] * scales).T

        def project_batch(vectors: pa.Array) -> pa.Array:
            return matrix_to_lists((lists_to_matrix(vectors) - means) @ weights)

        return arrow_udf(project_batch, "array<double>")(vector_col)

    def transform(self, rows: DataFrame, n_components: int) -> DataFrame:
        """Add the first ``n_components`` components as ``pc1``, ``pc2``, ...; null if fitted on fewer than two rows."""
        scores = (
            weighted_sum(self.scaler.expressions(), loadings)
            for loadings in self.loadings
        )
        return rows.withColumns(dict(zip(component_names(n_components), scores)))

    def variance_report(
        self, spark: SparkSession, variance_ratio: float = EXPLAINED_VARIANCE_THRESHOLD
    ) -> DataFrame:
        """Return each component's standard deviation, explained variance ratio, and whether it is ``kept``."""
        cumulative = np.cumsum(self.variances)
        n_components = self.needed_for(variance_ratio)
        records = [
            (
                i + 1,
                variance**0.5,
                variance / cumulative[-1],
                cumulative[i] / cumulative[-1],
                i < n_components,
            )
            for i, variance in enumerate(self.variances if n_components else [])
        ]
        schema = "component int, deviation double, share double, running_share double, kept boolean"
        return create_local_df(spark, records, schema)

    def loadings_report(self, spark: SparkSession) -> DataFrame:
        """Return each feature's ``loading`` and ``correlation`` for every component with non-zero variance."""
        records = [
            (i + 1, feature, loading, loading * variance**0.5)
            for i, variance in enumerate(self.variances)
            for feature, loading in zip(self.scaler.features, self.loadings[i])
            if variance
        ]
        return create_local_df(
            spark,
            records,
            "component int, feature string, loading double, correlation double",
        )


def component_names(n_components: int) -> list[str]:
    """Return the column names of the first ``n_components`` components."""
    return [f"pc{i}" for i in range(1, n_components + 1)]

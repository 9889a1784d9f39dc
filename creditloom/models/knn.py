"""k-nearest neighbours (k-NN) classification by majority vote."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, monotonically_increasing_id

from creditloom.functions.labels import predicted_status
from creditloom.functions.sql import exprs
from creditloom.models.neighbours import NEIGHBOURS, nearest_neighbours
from creditloom.models.scaling import Scaler, ScalerFactory
from creditloom.operators.sampling import class_sizes
from creditloom.runtime import checkpoint, run_concurrently, create_local_df
from creditloom.sources.settings import read_settings, write_settings

K_GRID = tuple(range(2, 200, 5))

_TUNING_RESULT_SCHEMA = (
    "k int, loans bigint, correct bigint, accuracy double, best boolean"
)


@dataclass(frozen=True)
class KnnModel:
    """A k-NN classifier: the scaler, the scaled training loans (``voters``), ``k`` and the tie-breaking ``keys``."""

    scaler: Scaler
    voters: DataFrame
    k: int
    keys: list[str]
    trials: list[list] = field(default_factory=list)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``p_paid`` to rows with unscaled features. It is null if a feature is null or there are no neighbours."""
        features = self.scaler.features
        indexed = checkpoint(rows.withColumn("_row", monotonically_increasing_id()))
        queries = self.scaler.transform(
            indexed.selectExpr("_row AS loan_id", "0 AS status", *features)
        ).dropna()
        scores = classify(queries, self.voters, features, self.k, self.keys).selectExpr(
            "loan_id AS _row", "p_paid"
        )
        return indexed.join(scores, "_row", "left").drop("_row")

    def tuning_report(self, spark: SparkSession) -> DataFrame:
        """Return the validation accuracy for each k evaluated."""
        return create_local_df(spark, self.trials, _TUNING_RESULT_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its scaler, overwriting any existing model at ``path``."""
        self.voters.write.mode("overwrite").parquet(f"{path}/voters")
        settings = {
            "scaler": asdict(self.scaler),
            "k": self.k,
            "keys": self.keys,
            "trials": self.trials,
        }
        write_settings(spark, f"{path}/settings", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KnnModel:
        """Load a model written by :meth:`save`."""
        settings = read_settings(spark, f"{path}/settings")
        return cls(
            Scaler(**settings.pop("scaler")),
            spark.read.parquet(f"{path}/voters"),
            **settings,
        )


def tune_knn(
    train: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ("loan_id",),
    ks: Sequence[int] = K_GRID,
    refit: bool = False,
    scaling: ScalerFactory = Scaler.minmax,
) -> KnnModel:
    """Scale the features and select the k with the highest accuracy on the ``validation`` rows.

    The final model excludes the validation rows from its neighbour candidates unless ``refit`` is set.
    """
    scaler = scaling(train, features)
    scaled = scaler.transform(train)
    trials = accuracy_by_k(scaled, features, ks, keys).collect()
    candidates = (scaled if refit else scaled.filter("NOT validation")).select(
        *keys, "status", *features
    )
    return KnnModel(
        scaler,
        candidates,
        next(trial.k for trial in trials if trial.best),
        list(keys),
        [*map(list, trials)],
    )


def classify(
    queries: DataFrame,
    candidates: DataFrame,
    features: Sequence[str],
    k: int = NEIGHBOURS,
    tie_break: Sequence[str] = ("loan_id",),
) -> DataFrame:
    """Return each query's fraction of paid neighbours, predicted status and farthest neighbour distance (``radius``)."""
    neighbours = nearest_neighbours(
        queries, candidates, features, k, tie_break=tie_break
    )
    votes = neighbours.groupBy("loan_id").agg(
        *exprs("avg(neighbour_status) AS p_paid", "max(distance) AS radius")
    )
    scored = queries.select("loan_id", "status").join(votes, "loan_id", "left")
    return scored.select(
        "loan_id", "status", "p_paid", predicted_status().alias("predicted"), "radius"
    )


def accuracy_by_k(
    train: DataFrame,
    features: Sequence[str],
    ks: Sequence[int] = K_GRID,
    tie_break: Sequence[str] = ("loan_id",),
) -> DataFrame:
    """Compute accuracy on the ``validation`` rows for each k, by strict majority vote of the nearest training rows.

    ``best`` flags the most accurate k, with ties going to the smallest. A single search with the largest k
    covers every k, using a cumulative vote over each ranked list of neighbours.
    """
    queries = train.filter("validation")

    def count_correct() -> dict[int, int]:
        neighbours = nearest_neighbours(
            queries,
            train.filter("NOT validation"),
            features,
            max(ks),
            tie_break=tie_break,
        )
        paid_sql = "sum(neighbour_status) OVER (PARTITION BY loan_id ORDER BY neighbour_no ROWS UNBOUNDED PRECEDING)"
        votes = neighbours.selectExpr(
            "neighbour_no", f"int(2 * {paid_sql} > neighbour_no) = status AS correct"
        )
        return dict(votes.groupBy("neighbour_no").agg(count_if("correct")).collect())

    correct_by_rank, (n_unpaid, n_paid) = run_concurrently(
        train.sparkSession, count_correct, lambda: class_sizes(queries)
    )
    # With fewer than k candidates, all of them are used. With none, the prediction defaults to unpaid.
    correct_by_rank[0], n_loans = n_unpaid, n_unpaid + n_paid
    correct_by_k = {
        k: correct_by_rank[min(k, max(correct_by_rank))] for k in sorted(ks)
    }
    best_k = max(correct_by_k, key=correct_by_k.get)
    rows = [
        (k, n_loans, correct, correct / n_loans if n_loans else None, k == best_k)
        for k, correct in correct_by_k.items()
    ]
    return create_local_df(train.sparkSession, rows, _TUNING_RESULT_SCHEMA)

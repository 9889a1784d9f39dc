"""Feed-forward networks with two hidden layers, tuned over a range of widths in shared Spark jobs.

The training rows are hash-partitioned into shards of bounded size. Each round runs one task per width and
shard, then averages each width's weights across the shards (McDonald, Hall and Mann, 2010).
Each width trains until its loss plateaus, and the best width is selected on the validation set.
The selected network is stored as an MLlib multilayer perceptron model.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel as Perceptron,
)
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, arrow_udf, avg, col, expr, lit, xxhash64

from creditloom.functions.labels import MIN_PROBABILITY, predicted_status
from creditloom.functions.sql import array_sql, literal
from creditloom.models.blocks import FAN_IN, lists_to_matrix, choose_num_partitions
from creditloom.models.calibration import Calibration
from creditloom.models.layers import (
    ROWS_PER_BLOCK,
    MultilayerPerceptron,
    perceptron_chances,
)
from creditloom.models.scaling import Scaler, ScalerFactory
from creditloom.operators.sampling import SEED, class_sizes
from creditloom.runtime import (
    checkpoint,
    run_concurrently,
    map_concurrently,
    create_local_df,
)
from creditloom.sources.settings import read_settings, write_settings

WIDTHS = tuple(range(100, 1000, 50))
# Minimum steps per round. A round runs one epoch, or as many as a small shard needs to reach this count.
STEPS_PER_FIT = 60
# A width has converged when the mean relative loss reduction per epoch in its last round is below this.
TOLERANCE = 0.005
# On perfectly separable data the loss keeps halving and never plateaus, so treat anything below this as zero.
NEGLIGIBLE_LOSS = 0.02
# A network is overfitting once its validation loss reaches this multiple of its training loss.
OVERFIT_RATIO = 2
ROWS_PER_SHARD = 250_000
# Number of width groups trained concurrently. One uses the cores left idle while another is averaged and evaluated.
TEAMS = 2

_FIT_SCHEMA = "width bigint, shard bigint, rows bigint, steps double, passes double, loss double, weights binary"
_REPORT_SCHEMA = """width int, steps int, converged boolean, train_loss double, loss double, accuracy double,
    raw_accuracy double, always_paid double, best boolean"""


class TrialResult(NamedTuple):
    """Validation metrics for one width. If ``converged`` is false, training stopped early due to overfitting.

    ``steps`` is the average step count per shard, and ``raw_accuracy`` is the accuracy before calibration.
    """

    width: int
    steps: int = 0
    converged: bool = False
    train_loss: float | None = None
    loss: float | None = None
    accuracy: float | None = None
    raw_accuracy: float | None = None


@dataclass(frozen=True)
class NetworkModel:
    """The fitted scaler, the trial results per width, and the best network (None if there were no training rows).

    ``always_paid`` is the baseline validation accuracy of predicting "paid" for every loan.
    """

    scaler: Scaler
    width: int
    trials: list[TrialResult]
    always_paid: float | None
    network: Perceptron | None
    calibration: Calibration = Calibration()

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``p_paid`` to rows with unscaled features. It is null if any feature is null."""
        if self.network is None:
            return rows.withColumn("p_paid", expr(literal(None)))
        is_complete = " AND ".join(
            f"{feature} IS NOT NULL" for feature in self.scaler.features
        )
        scored = self.calibration.apply(
            rows.withColumn("p_paid", _predict_probability(self.network, self.scaler))
        )
        return scored.select(
            *rows.drop("p_paid").columns,
            expr(f"IF({is_complete}, p_paid, NULL) AS p_paid"),
        )

    def tuning_report(self, spark: SparkSession) -> DataFrame:
        """Return each width's training and validation metrics, and its ``lift`` over the always-paid baseline."""
        records = [
            (*trial, self.always_paid, trial.width == self.width)
            for trial in self.trials
        ]
        return create_local_df(spark, records, _REPORT_SCHEMA).selectExpr(
            "*", "accuracy - always_paid AS lift"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its scaler, overwriting any existing model at ``path``."""
        if self.network is not None:
            self.network.write().overwrite().save(f"{path}/network")
        settings = {
            "width": self.width,
            "trials": self.trials,
            "always_paid": self.always_paid,
        }
        settings |= {"scaler": asdict(self.scaler), "calibration": self.calibration}
        write_settings(spark, f"{path}/settings", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NetworkModel:
        """Load a model written by :meth:`save`."""
        settings = read_settings(spark, f"{path}/settings")
        trials = [TrialResult(*trial) for trial in settings["trials"]]
        network = Perceptron.load(f"{path}/network") if trials[0].steps else None
        calibration = Calibration(*settings.get("calibration", ()))
        return cls(
            Scaler(**settings["scaler"]),
            settings["width"],
            trials,
            settings["always_paid"],
            network,
            calibration,
        )


def tune_network(
    train: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ("loan_id",),
    widths: Sequence[int] = WIDTHS,
    steps_per_fit: int = STEPS_PER_FIT,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
    scaling: ScalerFactory = Scaler.standard,
    observed: str | None = None,
) -> NetworkModel:
    """Train a network of ``width`` and ``width / 2`` sigmoid units for each width, on scaled features.

    Rows flagged ``validation`` are held out, and the smallest width with the highest accuracy on them is selected.
    Training rows are sharded and sorted by a hash of ``keys``, so the result does not depend on input order.

    Labels inferred by another model can shift the class balance and bias every prediction. If ``observed`` is given,
    a SQL condition matching rows with a real outcome, each network is calibrated on the matching training rows.
    """
    spark, widths = train.sparkSession, sorted(widths)
    training, validation = train.filter("NOT validation"), train.filter("validation")
    jobs = (
        partial(scaling, train, features),
        training.count,
        partial(class_sizes, validation),
    )
    scaler, n, (unpaid, paid) = run_concurrently(spark, *jobs)
    always_paid = paid / (unpaid + paid) if unpaid + paid else None
    if not n:
        return NetworkModel(
            scaler,
            widths[0],
            [TrialResult(width) for width in widths],
            always_paid,
            None,
        )

    values_expr = f"cast({array_sql('nvl({0}, 0D)', scaler.expressions())} AS array<float>) AS values"
    hashed = training.select("status", expr(values_expr), xxhash64(*keys).alias("hash"))
    shards = _ShardedDataset(hashed, n, len(features))
    num_partitions = choose_num_partitions(spark, unpaid + paid + 1, ROWS_PER_BLOCK)
    validation = checkpoint(
        validation.selectExpr("status", values_expr).repartition(num_partitions)
    )
    train_group = partial(
        _train,
        shards,
        validation,
        steps_per_fit=steps_per_fit,
        tolerance=tolerance,
        seed=seed,
    )
    group_results = map_concurrently(
        spark, train_group, [widths[offset::TEAMS] for offset in range(TEAMS)]
    )
    trials, weights = (dict(ChainMap(*mappings)) for mappings in zip(*group_results))

    results = [
        (trials[width]._replace(raw_accuracy=trials[width].accuracy), Calibration())
        for width in widths
    ]
    if observed:
        observed_df = (
            training.filter(observed)
            .selectExpr("status", values_expr)
            .repartition(choose_num_partitions(spark, n))
        )
        results = _calibrate_trials(
            [trial for trial, _ in results],
            *(_scores(df, weights) for df in (observed_df, validation)),
        )
    best, calibration = max(results, key=lambda result: result[0].accuracy or 0)
    network = _build_mllib_model(
        spark, MultilayerPerceptron(len(features), best.width), weights[best.width]
    )
    return NetworkModel(
        scaler,
        best.width,
        [trial for trial, _ in results],
        always_paid,
        network,
        calibration,
    )


class _ShardedDataset:
    """The ``status`` and ``values`` of ``n`` rows, partitioned by ``hash`` and stored as one matrix per shard."""

    def __init__(self, rows: DataFrame, n: int, features: int):
        def serialise_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("hash")
            matrix = np.column_stack(
                [shard["status"].to_numpy(), lists_to_matrix(shard["values"])]
            ).astype(np.float32)
            return pa.table({"shard": shard["shard"][:1], "matrix": [matrix.tobytes()]})

        self.count = max(math.ceil(n / ROWS_PER_SHARD), 2)
        self.features = features
        sharded = rows.selectExpr(
            "*", f"int(pmod(hash, {self.count})) AS shard"
        ).repartitionById(self.count, "shard")
        self.matrices = checkpoint(
            sharded.groupBy("shard").applyInArrow(
                serialise_shard, "shard int, matrix binary"
            )
        )

    def fit(self, weights: dict[int, np.ndarray], fewest_steps: int) -> list[dict]:
        """Run one training round per width on all rows, collecting only the cross-shard averages to the driver."""
        # Schedule the widest networks first because they take longest.
        widths_expr = f"posexplode({array_sql('{0}', sorted(weights, reverse=True))}) AS (place, width)"
        tasks = self.matrices.selectExpr("*", widths_expr).selectExpr(
            "*", f"place * {self.count} + shard AS task"
        )
        train_partition = partial(_learn, self.features, weights, fewest_steps)
        num_shards = self.count
        fits = tasks.repartitionById(len(weights) * num_shards, "task").mapInArrow(
            train_partition, _FIT_SCHEMA
        )
        while num_shards > 1:
            grouped = fits.withColumn("shard", expr(f"shard DIV {FAN_IN}")).groupBy(
                "width", "shard"
            )
            fits = grouped.applyInArrow(_average_fits, _FIT_SCHEMA)
            num_shards = math.ceil(num_shards / FAN_IN)
        return fits.toArrow().to_pylist()


def _learn(
    features: int,
    weights: dict[int, np.ndarray],
    fewest_steps: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for task in (task for batch in batches for task in batch.to_pylist()):
        width = task["width"]
        rows = np.frombuffer(task["matrix"], np.float32).reshape(-1, features + 1)
        fit = MultilayerPerceptron(features, width).fitted(
            weights[width], rows, fewest_steps
        )
        record = {
            "width": width,
            "shard": task["shard"],
            "rows": len(rows),
            **fit._asdict(),
        }
        yield pa.RecordBatch.from_pylist([record | {"weights": fit.weights.tobytes()}])


def _average_fits(fits: pa.Table) -> pa.Table:
    """Average one width's per-shard fits, weighted by row count. Sorting makes the rounding deterministic."""
    fits = fits.sort_by([("rows", "ascending"), ("loss", "ascending")])
    row_counts = fits["rows"].to_numpy()
    means = {
        name: [np.average(fits[name].to_numpy(), weights=row_counts)]
        for name in ("steps", "passes", "loss")
    }
    weights = np.average(
        [np.frombuffer(blob.as_buffer(), np.float32) for blob in fits["weights"]],
        0,
        row_counts,
    )
    merged = {
        "rows": [row_counts.sum()],
        **means,
        "weights": [weights.astype(np.float32).tobytes()],
    }
    return pa.table({"width": fits["width"][:1], "shard": fits["shard"][:1], **merged})


def _train(
    shards: _ShardedDataset,
    validation: DataFrame,
    widths: list[int],
    steps_per_fit: int,
    tolerance: float,
    seed: int,
) -> tuple[dict[int, TrialResult], dict[int, np.ndarray]]:
    """Train each width in rounds until it converges or the validation loss indicates overfitting."""
    trials = {width: TrialResult(width) for width in widths}
    weights = {
        width: MultilayerPerceptron(shards.features, width).initial_weights(seed)
        for width in widths
    }
    while widths:
        fits = shards.fit({width: weights[width] for width in widths}, steps_per_fit)
        updated_weights = {
            fit["width"]: np.frombuffer(fit["weights"], np.float32) for fit in fits
        }
        metrics, widths = _evaluate_scores(_scores(validation, updated_weights)), []
        for fit in fits:
            width, train_loss = fit["width"], fit["loss"]
            previous, (loss, accuracy) = trials[width], metrics.get(width, (None, None))
            if not math.isfinite(train_loss):
                raise ArithmeticError(
                    "The network's loss is not a number; its features and status must be finite."
                )
            if previous.loss is not None and loss >= previous.loss:
                continue
            plateaued = (
                bool(previous.steps)
                and train_loss >= previous.train_loss * (1 - tolerance) ** fit["passes"]
            )
            converged = plateaued or train_loss < NEGLIGIBLE_LOSS
            trials[width] = TrialResult(
                width,
                previous.steps + round(fit["steps"]),
                converged,
                train_loss,
                loss,
                accuracy,
            )
            weights[width] = updated_weights[width]
            # Shard weights diverge in the first round, so a poor averaged model does not yet indicate overfitting.
            is_overfitting = (
                bool(previous.steps) and (loss or 0) >= OVERFIT_RATIO * train_loss
            )
            if not converged and not is_overfitting:
                widths.append(width)
    return trials, weights


def _calibrate_trials(
    trials: list[TrialResult], observed_scores: DataFrame, validation: DataFrame
) -> list[tuple[TrialResult, Calibration]]:
    """Calibrate each width on ``observed_scores`` (see :func:`_scores`) and recompute its validation metrics."""
    columns = [str(trial.width) for trial in trials]
    calibrations = Calibration.fit_each(observed_scores, columns)
    metrics = _evaluate_scores(
        validation.withColumns(
            {
                name: calibration.p_paid(name)
                for name, calibration in zip(columns, calibrations)
            }
        )
    )
    results = []
    for trial, calibration in zip(trials, calibrations):
        loss, accuracy = metrics.get(trial.width, (None, None))
        results.append((trial._replace(loss=loss, accuracy=accuracy), calibration))
    return results


def _scores(rows: DataFrame, weights: dict[int, np.ndarray]) -> DataFrame:
    """Return each row's ``status`` and each network's predicted probability of paid, in a column named by width."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = lists_to_matrix(batch["values"])
            columns = {"status": batch["status"]}
            for width, network_weights in weights.items():
                log_odds = (
                    MultilayerPerceptron(values.shape[1], width)
                    .log_odds(network_weights, values)
                    .astype(float)
                )
                columns[str(width)] = np.exp(-np.logaddexp(0, -log_odds))
            yield pa.record_batch(columns)

    schema = ", ".join(["status int", *(f"`{width}` double" for width in weights)])
    return rows.selectExpr("int(status) AS status", "values").mapInArrow(
        score_batches, schema
    )


def _evaluate_scores(scores: DataFrame) -> dict[int, list[float]]:
    """Compute each width's log loss and accuracy from the output of :func:`_scores`."""
    loss = expr(
        f"-avg(ln(greatest(IF(status = 1, p_paid, 1 - p_paid), {MIN_PROBABILITY})))"
    )
    accuracy = avg((predicted_status() == col("status")).cast("int"))
    by_width = scores.unpivot("status", None, "width", "p_paid").groupBy("width")
    return {
        int(width): metrics
        for width, *metrics in by_width.agg(loss, accuracy).collect()
    }


def _build_mllib_model(
    spark: SparkSession, layers: MultilayerPerceptron, weights: np.ndarray
) -> Perceptron:
    """Wrap the weights in an MLlib model. MLlib only creates models by fitting, so fit with zero iterations."""
    trainer = MultilayerPerceptronClassifier(
        labelCol="status", layers=[*layers, layers.width // 2, 2], maxIter=0
    )
    trainer.setInitialWeights(Vectors.dense(layers.for_perceptron(weights)))
    zero_vector = array_to_vector(array_repeat(lit(0.0), layers.features)).alias(
        "features"
    )
    network = trainer.fit(
        spark.range(1, numPartitions=1).select(col("id").alias("status"), zero_vector)
    )
    network.clear(network.initialWeights)
    return network


def _predict_probability(network: Perceptron, scaler: Scaler) -> Column:
    """Predict the probability of paid. MLlib's ``transform`` is equivalent but can take milliseconds per row."""
    predict_proba = partial(
        perceptron_chances, network.getLayers(), network.weights.toArray()
    )

    def score(values: pa.Array) -> pa.Array:
        blocks = np.array_split(
            lists_to_matrix(values), math.ceil(len(values) / ROWS_PER_BLOCK)
        )
        return pa.array(np.concatenate([predict_proba(block) for block in blocks]))

    return arrow_udf(score, "double")(
        expr(array_sql("nvl({0}, 0D)", scaler.expressions()))
    )

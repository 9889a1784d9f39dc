import os
import re

import numpy as np
import pandas as pd
import pytest

from creditloom.operators.sampling import train_test_split
from creditloom.runtime import checkpoint
from creditloom.session import build_session
from tests.made_up_bank import AXES, write_edge_case_bank

# The suite runs thousands of small queries, so codegen needs extra metaspace and code cache.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--bank",
        action="append",
        help="check the jobs on this folder of tables, not the made-up bank",
    )
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="run every job on every degenerate bank",
    )


def pytest_generate_tests(metafunc):
    if "bank_dir" in metafunc.fixturenames:
        banks = metafunc.config.getoption("bank", None) or ["made_up"]
        metafunc.parametrize("bank_dir", banks, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    jvm_conf = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", **jvm_conf}
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def bank_dir(request, data_dir, tmp_path_factory):
    """Return the directory of bank tables: either a supplied dataset or a synthetic one with edge-case rows."""
    if request.param == "made_up":
        return write_edge_case_bank(tmp_path_factory.mktemp("bank"))
    return os.path.join(data_dir, request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def rows_scanned(spark, settings):
    """Return a function that counts the rows an action's queries scan from Parquet paths containing a substring."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    def iter_scan_counts(exec_id, path_part):
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)",
                status_store.executionMetrics(exec_id).mkString("\n"),
            )
        )
        for node in as_java(status_store.planGraph(exec_id).allNodes()):
            if node.name().startswith("Scan parquet") and path_part in node.desc():
                (rows_metric,) = (
                    metric
                    for metric in as_java(node.metrics())
                    if metric.name() == "number of output rows"
                )
                yield int(
                    metric_values.get(str(rows_metric.accumulatorId()), "0").replace(
                        ",", ""
                    )
                )

    def count_rows(action, path_part):
        first_id = get_last_execution_id() + 1
        action()
        return sum(
            sum(iter_scan_counts(exec_id, path_part))
            for exec_id in range(first_id, get_last_execution_id() + 1)
        )

    return count_rows


@pytest.fixture
def loans_at(spark):
    """Return a factory for loans with the given feature vectors and status, IDs from 0 and a train/test split."""

    def make_loans(points, status=0):
        loans_pdf = pd.DataFrame(points, columns=AXES[: points.shape[1]]).assign(
            status=np.int32(status)
        )
        return checkpoint(
            train_test_split(
                spark.createDataFrame(loans_pdf.reset_index(names="loan_id"))
            )
        )

    return make_loans


@pytest.fixture
def draw():
    return np.random.default_rng(5)


@pytest.fixture
def ring(loans_at, draw):
    """Return loans that are not linearly separable: paid loans lie near the z axis, and z itself is noise."""
    points = draw.normal(size=(3_000, 3))
    return loans_at(points, np.hypot(points[:, 0], points[:, 1]) < 1.1)


@pytest.fixture
def narrow_networks(monkeypatch):
    """Reduce the search grid from eighteen network widths to two small ones, for tests that do not cover tuning."""
    monkeypatch.setattr("creditloom.pipelines.classifiers.WIDTHS", (20, 100))


@pytest.fixture
def jobs_run(spark):
    """Return a function that counts the Spark jobs triggered by an action."""

    def count_jobs(action):
        sc = spark.sparkContext
        job_group = os.urandom(8).hex()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    return count_jobs


@pytest.fixture
def task_memory(spark):
    """Return a function that measures an action's peak per-task execution memory, in bytes."""
    sc = spark.sparkContext
    status_store = sc._jsc.sc().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def measure_peak_memory(action):
        job_group = os.urandom(8).hex()
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        tasks = (
            task
            for stage in stages
            for task in as_java(status_store.taskList(stage, 0, 10_000))
        )
        return max(task.taskMetrics().get().peakExecutionMemory() for task in tasks)

    return measure_peak_memory

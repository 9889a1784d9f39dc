"""Tests for job execution: query plans, shared storage and the CLI."""

import os
import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from creditloom import cli, runtime
from creditloom.plans.bank import Bank
from creditloom.sources.tables import stream_table
from tests.comparing import read_export

LEDGER_SCAN_COUNTS = {
    "account_features": 1,
    "balance_timeline": 3,
    "loan_ledger_export": 2,
    "reconcile_balances": 2,
    "transaction_gaps": 2,
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job_name):
        cli.jobs()[job_name](spark, f"{data_dir}/sf0.01").explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LEDGER_SCAN_COUNTS)
def test_job_scans_skewed_ledger_expected_number_of_times(
    spark, data_dir, rows_scanned, monkeypatch, name
):
    monkeypatch.setattr("creditloom.operators.ordering.FEWEST_ROWS_PER_SLICE", 1_000)

    def run_job():
        cli.jobs()[name](spark, f"{data_dir}/sf0.01").write.format("noop").mode(
            "overwrite"
        ).save()

    ledger_row_count = pq.read_metadata(f"{data_dir}/sf0.01/trans_dev.parquet").num_rows
    assert (
        rows_scanned(run_job, "trans_dev.parquet")
        == LEDGER_SCAN_COUNTS[name] * ledger_row_count
    )


def test_account_features_use_single_shuffle_with_partial_aggregation(plan_of):
    plan = plan_of("account_features")
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "partial_sum" in plan


def test_balance_timeline_shuffles_ledger_once(plan_of, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange\nInput .*trans_id", plan_of("balance_timeline")
            )
        )
        == 1
    )


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        runtime.get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(runtime.get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_dir(make_stub_session(master, {}))


def test_release_deletes_only_tables_materialized_by_the_library(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = runtime.materialize(source_df)
    data_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    for df in (source_df, materialized_df.filter("id > 0")):
        runtime.release_materialized(df)
    assert source_df.count() == materialized_df.count() == 3 and data_file.exists()
    runtime.release_materialized(materialized_df)
    assert not data_file.parent.exists()


def test_default_settings_do_not_override_session_conf_and_are_unset_on_exit(
    spark, settings
):
    settings({"example.chosen": "by the user"})
    with runtime.default_settings(
        spark, {"example.chosen": "by default", "example.open": "by default"}
    ):
        assert (spark.conf.get("example.chosen"), spark.conf.get("example.open")) == (
            "by the user",
            "by default",
        )
    assert (spark.conf.get("example.chosen"), spark.conf.get("example.open", None)) == (
        "by the user",
        None,
    )


def test_cli_rerun_overwrites_outputs(spark, data_dir, tmp_path, capsys):
    for scale in ("sf0.01", "sf0.001"):
        cli.main(
            ["training_table", f"{data_dir}/{scale}", str(tmp_path), "--show", "2"]
        )
    assert len(pq.read_table(tmp_path / "results/training_table.parquet")) == len(
        read_export(tmp_path / "model_table")
    )
    assert len(read_export(tmp_path / "model_table")) < 100
    assert "balance_mean" in capsys.readouterr().out


def test_readme_examples_run(spark, data_dir, tmp_path, capsys):
    bank = Bank(spark, f"{data_dir}/sf0.001")
    namespace = {
        "ledger": bank.ledger(),
        "loans": bank.loans(),
        "disp": bank.disp(),
        "output_dir": str(tmp_path),
    }
    namespace["transactions"] = stream_table(spark, bank.folder, "trans_dev")
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    namespace["query"].stop()
    assert re.search(
        "auc.*p_paid.*num_transactions", capsys.readouterr().out, re.DOTALL
    )


def test_cli_set_option_overrides_job_arguments(spark, data_dir, tmp_path):
    cli.main(
        [
            "ward_dendrogram",
            f"{data_dir}/sf0.001",
            str(tmp_path),
            "--set",
            "start_groups=8",
            "--show",
            "0",
        ]
    )
    assert (
        1
        < pq.read_table(tmp_path / "results/ward_dendrogram.parquet")["start_groups"][
            0
        ].as_py()
        <= 8
    )


def test_cli_rejects_export_dir_for_jobs_that_do_not_use_it():
    with pytest.raises(SystemExit):
        cli.main(["loan_offers", "in", "out", "--export-dir", "earlier"])


def test_models_run_when_executors_cannot_import_the_library(data_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(cli.__file__).parents[1])!r})
from creditloom import cli, session
session.build_session("local[4]", {{"spark.sql.shuffle.partitions": "4"}})
for job in ("train_decision_tree", "knn_classify", "silhouette_by_status"):
    cli.main([job, {f"{data_dir}/sf0.001"!r}, "out"])
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=600,
    )

"""Intermediate tables exported by one job and consumed by another.

A downstream job reads its input table from ``export_dir``, the output directory of an earlier
run. If ``export_dir`` is not given, the job first exports the table to its own output directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from creditloom.operators.features import model_table
from creditloom.plans.bank import Bank
from creditloom.sources.delimited import read_csv, write_csv
from creditloom.sources.outputs import Outputs

EXPORT_SCHEMAS = {
    "loan_features": """
        loan_id bigint, account_id bigint, amount_std double, amount_mean double, num_transactions bigint,
        total_withdrawn double, average_withdrawn double, balance_std double, balance_mean double,
        date_diff int, amount_loan bigint, duration int, status int, disp int""",
    "model_table": """
        loan_id bigint, average_withdrawn double, balance_std double, balance_mean double, date_diff int,
        amount_loan bigint, duration int, status int, disp int""",
    "enlarged_table": """
        source string, loan_id bigint, split string, validation boolean, status int, average_withdrawn double,
        balance_std double, balance_mean double, date_diff int, amount_loan double, duration int, disp int""",
    "what_if_ledgers": """
        account_id bigint, trans_id bigint, trans_date int, trans_type string, operation string,
        amount_trans decimal(14,2), balance decimal(14,2), k_symbol string, bank string, other_account bigint,
        scenario_id bigint, amount_loan bigint, duration int, payments bigint, epoch_seconds bigint""",
}


def read_or_create_export(
    name: str, build: Callable[[], DataFrame], outputs: Outputs, export_dir: str | None
) -> DataFrame:
    """Read the named export with its declared schema, first writing it from ``build()`` if ``export_dir`` is None."""
    if export_dir is None:
        write_csv(build(), outputs.path(name))
    return read_csv(
        outputs.spark,
        f"{export_dir or outputs.folder}/{name}",
        EXPORT_SCHEMAS[name],
        multiline=False,
    )


def load_model_table(bank: Bank, outputs: Outputs, export_dir: str | None) -> DataFrame:
    """Load the model table as exported by the ``training_table`` and ``self_training`` jobs."""
    return read_or_create_export(
        "model_table", lambda: model_table(bank.loan_features()), outputs, export_dir
    )

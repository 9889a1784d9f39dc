"""Schemas and Parquet readers for the bank's tables."""

from pyspark.sql import DataFrame, SparkSession

LEDGER_FIELDS = {
    "trans_id": "bigint",
    "account_id": "bigint",
    "trans_date": "int",
    "trans_type": "string",
    "operation": "string",
    "amount": "decimal(14,2)",
    "balance": "decimal(14,2)",
    "k_symbol": "string",
    "bank": "string",
    "other_account": "bigint",
}
LEDGER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LEDGER_FIELDS.items()
)
LOAN_SCHEMA = "loan_id bigint, account_id bigint, loan_date int, amount bigint, duration int, payments bigint, status int"

# "dev" tables hold loans with a known outcome, "comp" tables the applications still to be scored.
SCHEMAS = {
    "trans_dev": LEDGER_SCHEMA,
    "trans_comp": LEDGER_SCHEMA,
    "trans_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "loan_dev": LOAN_SCHEMA,
    "loan_comp": LOAN_SCHEMA,
    "disp": "disp_id bigint, client_id bigint, account_id bigint, disp_type string",
    "card_dev": "card_id bigint, disp_id bigint, card_type string, issued int",
    "loan_scenarios": "scenario_id bigint, account_id bigint, amount_loan bigint, duration int, payments bigint",
    "outside_scores": "loan_id bigint, scorer string, probability double",
}


def table_path(base_dir: str, name: str) -> str:
    """Return the table's path under ``base_dir``, which may be a single Parquet file or a directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the Parquet schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table's Parquet files as a streaming source."""
    # The braces turn the path into a glob, which can match a single file as well as a directory.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        table_path(base_dir, f"{{{name}}}")
    )

"""Command-line interface: ``python -m creditloom JOB INPUT_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from creditloom.operators.columns import round_report
from creditloom.plans import (
    comparison,
    evaluation,
    exploration,
    features,
    final_models,
    ingest,
    ledger,
    monitoring,
    overview,
    preparation,
    profiles,
    saved_models,
    scoring,
    screening,
    segmentation,
    self_training,
    stores,
    streams,
    training,
    transaction_model,
    tuning,
)
from creditloom.session import build_session
from creditloom.sources.outputs import Outputs

JOB_MODULES = (
    ingest,
    ledger,
    stores,
    features,
    exploration,
    screening,
    overview,
    preparation,
    profiles,
    segmentation,
    training,
    transaction_model,
    self_training,
    tuning,
    scoring,
    saved_models,
    final_models,
    comparison,
    evaluation,
    monitoring,
    streams,
)
DISPLAY_DECIMALS = 4


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``input_dir``, by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "input_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to ``results/<job>.parquet`` in the output directory."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    signature = inspect.signature(job)
    job_kwargs = dict(args.set) | (
        {"export_dir": args.export_dir} if args.export_dir else {}
    )
    if "output_dir" in signature.parameters:
        job_kwargs["output_dir"] = args.output_dir
    try:
        signature.bind(None, args.input_dir, **job_kwargs)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    spark = build_session(args.master)
    result_df = job(spark, args.input_dir, **job_kwargs)
    saved_df = Outputs(spark, args.output_dir).table(f"results/{args.job}", result_df)
    if args.show:
        round_report(saved_df, DISPLAY_DECIMALS).show(args.show, truncate=False)


def _job_argument(assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, reading the value as a Python literal and falling back to a string."""
    name, _, value = assignment.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="creditloom",
        description="Run a credit-risk job on Spark.",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs(), metavar="job", help="one of the jobs below"
    )
    parser.add_argument("input_dir", help="the folder of the bank's tables")
    parser.add_argument(
        "output_dir", help="the folder for the result, exports and reports"
    )
    parser.add_argument(
        "--export-dir",
        help="an earlier output folder whose exported table to start from",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_job_argument,
        metavar="NAME=VALUE",
        help="a further argument of the job, such as start_groups=4096",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print (default: 20)",
    )
    return parser

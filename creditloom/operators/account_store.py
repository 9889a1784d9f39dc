"""Bucketed, date-sorted storage for the ledger and loans, used to build histories without shuffling the ledger.

Both tables are bucketed by ``account_id`` and ``stretch``, a segment number. A typical account has only segment 0.
Large accounts are split by date into multiple segments, which are spread across buckets to avoid task skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, lit

from creditloom.functions.dates import parse_yymmdd
from creditloom.functions.sql import exprs
from creditloom.operators.ledger import with_transaction_day
from creditloom.operators.ordering import split_into_segments, search_sorted
from creditloom.runtime import (
    checkpoint,
    run_concurrently,
    default_settings,
    parallelism,
)
from creditloom.sources.bucketed import (
    BUCKET_ORDERING_SETTINGS,
    read_bucketed,
    write_bucketed,
)

BUCKET_KEYS = ["account_id", "stretch"]
# Number of distinct yymmdd dates, and therefore an upper bound on an account's distinct grant days.
DAYS_PER_CENTURY = 36_525

# Metric name -> (aggregate function, per-transaction expression). The same function merges partial aggregates.
_ACCOUNT_AGGREGATES = {
    "transactions": ("sum", "1"),
    "first_day": ("min", "trans_day"),
    "last_day": ("max", "trans_day"),
    "opening": (
        "min",
        "IF(balance IS NULL, NULL, struct(trans_day, trans_id, balance))",
    ),
    "closing": (
        "max",
        "IF(balance IS NULL, NULL, struct(trans_day, trans_id, balance))",
    ),
    "lowest_balance": ("min", "balance"),
}
_SUMMARY_EXPRS = [
    "nvl(transactions, 0L) AS transactions",
    "first_day",
    "last_day",
    "opening.balance AS opening_balance",
    "closing.balance AS closing_balance",
    "lowest_balance",
]


@dataclass(frozen=True)
class AccountStore:
    """The full ledger and loans tables. ``ledger`` has the extra columns ``trans_day`` and ``stretch``.

    ``loans`` has ``grant_day``, its own ``stretch``, and ``stretches``, the account's number of ledger segments.
    """

    ledger: DataFrame
    loans: DataFrame

    @classmethod
    def write(
        cls,
        ledger: DataFrame,
        loans: DataFrame,
        folder: str,
        buckets: int | None = None,
    ) -> AccountStore:
        """Write both tables, overwriting existing ones. ``buckets`` defaults to the task count of a large shuffle."""
        spark = ledger.sparkSession
        ledger_order = ["trans_day", "trans_id"]
        loan_order = ["grant_day", "loan_id"]
        loans = loans.withColumn("grant_day", parse_yymmdd("loan_date"))
        segmented_ledger, large_accounts = split_into_segments(
            with_transaction_day(ledger), "account_id", ledger_order
        )
        segmented_loans, _ = split_into_segments(loans, "account_id", loan_order)
        segmented_loans = segmented_loans.join(
            broadcast(large_accounts), "account_id", "left"
        ).fillna(1, "stretches")
        write_table = partial(
            write_bucketed, keys=BUCKET_KEYS, buckets=buckets or parallelism(spark)
        )
        run_concurrently(
            spark,
            partial(
                write_table,
                segmented_ledger,
                f"{folder}/ledger_by_account",
                order=ledger_order,
            ),
            partial(
                write_table,
                segmented_loans,
                f"{folder}/loans_by_account",
                order=loan_order,
            ),
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> AccountStore:
        """Open the tables written by this or an earlier session."""
        return cls(
            *(
                read_bucketed(spark, f"{folder}/{name}_by_account")
                for name in ("ledger", "loans")
            )
        )

    def loans_by_stretch(self) -> DataFrame:
        """Replicate each loan across its account's segments, for joining to the ledger on ``BUCKET_KEYS``."""
        return _replicate_across_segments(self.loans)

    def periods(self) -> DataFrame:
        """Aggregate dated transactions by segment and by the account's next grant day, ``until``.

        This is the only step that reads the ledger. It neither shuffles the ledger nor duplicates its rows per loan.
        """
        segment_days = self.loans.groupBy(*BUCKET_KEYS, "stretches").agg(
            collect_set("grant_day").alias("days")
        )
        grant_days_agg = F.expr(
            "sort_array(array_distinct(flatten(collect_list(days)))) AS grant_days"
        )
        grants = (
            _replicate_across_segments(segment_days)
            .groupBy(BUCKET_KEYS)
            .agg(grant_days_agg)
        )
        transactions = self.ledger.filter("account_id IS NOT NULL").join(
            grants, BUCKET_KEYS, "left"
        )
        indexed = search_sorted(
            transactions, "grant_days", "trans_day", DAYS_PER_CENTURY, "grants_so_far"
        )
        dated_filter = "FILTER (WHERE trans_day IS NOT NULL)"
        aggregates = (
            f"{agg_func}({expr}) {dated_filter} AS {name}"
            for name, (agg_func, expr) in _ACCOUNT_AGGREGATES.items()
        )
        return indexed.groupBy(
            *BUCKET_KEYS, F.expr("get(grant_days, grants_so_far) AS until")
        ).agg(*exprs(*aggregates))

    def histories(self) -> DataFrame:
        """Summarise each account's full history and each loan's history before its grant day.

        ``source`` is the row type and ``id`` the account or loan ID. A loan without a valid date has an empty history.
        """
        grants = self.loans.selectExpr("account_id", "grant_day AS until").dropna()
        merge_exprs = {"booked": "any(booked)"} | {
            name: f"{agg_func}({name})"
            for name, (agg_func, _) in _ACCOUNT_AGGREGATES.items()
        }
        periods = (
            self.periods()
            .withColumn("booked", lit(True))
            .unionByName(grants, allowMissingColumns=True)
        )
        totals = (F.expr(expr).alias(name) for name, expr in merge_exprs.items())
        timeline = periods.groupBy("account_id", "until").agg(*totals)

        # Window partitions are bounded: each account has at most one row per calendar day.
        window = "PARTITION BY account_id ORDER BY until NULLS LAST"
        running_exprs = (
            f"{expr} OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, expr in merge_exprs.items()
        )
        cumulative = timeline.selectExpr(
            "account_id",
            "until",
            f"lead(true) OVER ({window}) IS NULL AS is_last",
            *running_exprs,
        )
        with default_settings(cumulative.sparkSession, BUCKET_ORDERING_SETTINGS):
            cumulative = checkpoint(cumulative)

        accounts = cumulative.filter("is_last AND booked").selectExpr(
            "'account' AS source", "account_id AS id", "*"
        )
        loans = self.loans.selectExpr(
            "'loan' AS source", "loan_id AS id", "account_id", "grant_day AS until"
        )
        summaries = accounts.unionByName(
            loans.join(cumulative, ["account_id", "until"], "left")
        )
        return summaries.selectExpr("source", "id", "account_id", *_SUMMARY_EXPRS)


def _replicate_across_segments(rows: DataFrame) -> DataFrame:
    """Emit each row once per ledger segment. In a join with the ledger, only this small side is shuffled."""
    return rows.withColumn(
        "stretch", F.expr("explode(sequence(0, stretches - 1))")
    ).drop("stretches")

"""Tests for the ledger bucketed by account and the persisted delivery summaries."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from creditloom.operators import delivery_summaries
from creditloom.operators.account_store import BUCKET_KEYS, AccountStore
from creditloom.operators.delivery_summaries import DeliverySummaries
from creditloom.plans import stores, stores_sql
from creditloom.plans.bank import Bank
from creditloom.plans.bank_sql import calendar_day
from tests.comparing import assert_same_rows, to_sorted_pandas, run_sql
from tests.made_up_bank import make_transaction, write_bank


@pytest.fixture
def store(spark, bank_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("creditloom.operators.ordering.FEWEST_ROWS_PER_SLICE", 40)
    stores.store_accounts(spark, bank_dir, str(tmp_path), buckets=16)
    return AccountStore.open(spark, str(tmp_path))


def get_operators_above_scan(rows, table_name):
    """Return the names of the physical plan operators between a table's scan and the plan root."""

    def find_path(node):
        if (
            node.nodeName().startswith("Scan")
            and table_name in node.relation().location().rootPaths().toString()
        ):
            return []
        child_paths = (
            find_path(node.children().apply(i)) for i in range(node.children().size())
        )
        return next(
            ([*path, node.nodeName()] for path in child_paths if path is not None), None
        )

    return find_path(rows._jdf.queryExecution().executedPlan().executedPlan())


def test_store_keeps_all_rows_sorted_and_splits_skewed_account(
    spark, bank_dir, store, tmp_path
):
    bank = Bank(spark, bank_dir)
    assert_same_rows(store.ledger.select(bank.ledger().columns), bank.ledger())
    assert_same_rows(store.loans.select(bank.loans().columns), bank.loans())
    sort_cols = [*BUCKET_KEYS, "trans_day", "trans_id"]
    files = [
        pq.read_table(file, columns=sort_cols)
        for file in tmp_path.glob("ledger_by_account/rows/*.parquet")
    ]
    assert len(files) == 16
    sort_keys = [(key, "ascending") for key in sort_cols]
    assert all(
        file.equals(file.sort_by(sort_keys, null_placement="at_start"))
        for file in files
    )
    skewed_account, row_count = (
        bank.ledger().groupBy("account_id").count().orderBy("count").tail(1)[0]
    )
    assert (
        max(file["account_id"].to_pylist().count(skewed_account) for file in files)
        < row_count / 2
    )


def test_joins_and_aggregates_do_not_shuffle_or_sort_bucketed_ledger(
    spark, bank_dir, store, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = store.ledger.join(store.loans_by_stretch(), BUCKET_KEYS)
    bank = Bank(spark, bank_dir)
    assert joined_df.count() == bank.ledger().join(bank.loans(), "account_id").count()
    operators = get_operators_above_scan(joined_df, "ledger_by_account")
    assert "SortMergeJoin" in operators and not {"Exchange", "Sort"} & set(operators)
    operators = get_operators_above_scan(store.periods(), "ledger_by_account")
    assert operators[-1].endswith("Aggregate") and "Exchange" not in operators
    assert_same_rows(store.histories(), run_sql(stores_sql.STORE_BY_ACCOUNT, bank_dir))


def test_skewed_loans_are_split_across_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("creditloom.operators.ordering.FEWEST_ROWS_PER_SLICE", 40)
    ledger = [
        make_transaction(n, min(n % 9, 2), 990101 + n % 28, balance=n)
        for n in range(900)
    ]
    loans = [(n, min(n % 5, 2), 990101 + n % 31, 100, 12, 9, 1) for n in range(600)]
    input_dir = write_bank(tmp_path / "bank", trans_dev=ledger, loan_dev=loans)
    assert_same_rows(
        stores.store_by_account(spark, input_dir, str(tmp_path)),
        run_sql(stores_sql.STORE_BY_ACCOUNT, input_dir),
    )
    assert (
        max(
            len(pq.read_table(file))
            for file in tmp_path.glob("loans_by_account/rows/*.parquet")
        )
        < 300
    )


def test_rerun_overwrites_store_and_reads_work_without_catalog_entries(
    spark, store, tmp_path
):
    ledger = [
        make_transaction(2, 7, 101, balance=5),
        make_transaction(1, 7, 991231, balance=9),
        make_transaction(3, 8, 0),
    ]
    loans = [
        (1, 7, 101, 100, 12, 9, 1),
        (2, 7, 980230, 100, 12, 9, 1),
        (3, 99, 101, 100, 12, 9, 1),
    ]
    stores.store_accounts(
        spark,
        write_bank(tmp_path / "bank", trans_dev=ledger, loan_dev=loans),
        str(tmp_path),
        3,
    )
    for table in spark.catalog.listTables(pattern="creditloom_*"):
        spark.sql(f"DROP TABLE {table.name}")
    histories = stores.stored_histories(spark, str(tmp_path)).collect()
    actual = {
        row.id: (row.transactions, row.opening_balance, row.closing_balance)
        for row in histories
    }
    assert actual == {1: (1, 9, 9), 7: (2, 9, 5)} | dict.fromkeys(
        [2, 3, 8], (0, None, None)
    )


def assert_within_error_bounds(rows, values):
    """Check the approximate percentiles and frequent values of one period and column against the raw values."""
    n, counts = len(values), values.value_counts()
    percentiles, frequent = (
        rows[rows.kind == kind].sort_values("place")
        for kind in ("percentile", "frequent")
    )
    assert set(rows.n) == {n} and list(percentiles.place) == [1, 5, 25, 50, 75, 95, 99]
    assert (
        percentiles.value.is_monotonic_increasing
        and percentiles.value.between(values.min(), values.max()).all()
    )
    for percent, value in zip(percentiles.place, percentiles.value):
        assert (
            (values < value).sum() - 1 - 0.005 * n
            <= percent / 100 * n
            <= (values <= value).sum() + 1 + 0.005 * n
        )
    assert list(frequent.place) == list(
        range(1, 1 + min(20, len(counts)) * (values.name == "amount"))
    )
    if len(frequent):
        assert frequent.value.is_unique
        assert (
            abs(frequent.frequency - counts[frequent.value].to_numpy()) <= 0.002 * n
        ).all()
        assert not (
            counts.drop(frequent.value) > counts[frequent.value].min() + 0.004 * n
        ).any()
        assert frequent.sort_values(
            ["frequency", "value"], ascending=[False, True]
        ).place.is_monotonic_increasing


def load_values_by_month(input_dir):
    month_expr = f"strftime({calendar_day('trans_date')}, '%Y-%m') AS month"
    select_list = f"{month_expr}, amount::DOUBLE AS amount, balance::DOUBLE AS balance"
    transactions = run_sql(
        f"SELECT {select_list} FROM (FROM trans_dev UNION ALL FROM trans_comp)",
        input_dir,
    )
    return transactions.to_pandas().dropna(subset="month")


@pytest.mark.parametrize("size", ["small", "large"])
def test_period_profiles_are_within_error_bounds(spark, bank_dir, data_dir, size):
    input_dir = bank_dir if size == "small" else f"{data_dir}/sf0.1"
    result = to_sorted_pandas(
        stores.profile_across_deliveries(spark, input_dir), "place"
    )
    profiles = dict(iter(result.groupby(["period", "column_name"])))
    rows = load_values_by_month(input_dir)
    quarters = rows.month.map(
        {
            month: f"{month[:4]}-Q{(int(month[5:]) + 2) // 3}"
            for month in rows.month.unique()
        }
    )
    for periods in (
        rows.month,
        quarters,
        rows.month.str[:4],
        pd.Series("all", rows.index),
    ):
        for column in ("amount", "balance"):
            for period, values in rows[column].dropna().groupby(periods):
                assert_within_error_bounds(
                    profiles.pop((period, column)), values.rename(column)
                )
    assert not profiles


def test_summaries_are_upserted_per_delivery_and_queried_without_ledger_scan(
    spark, bank_dir, rows_scanned, tmp_path
):
    output_dir, results = str(tmp_path), []
    with pytest.raises(FileNotFoundError):
        DeliverySummaries(spark, output_dir).read()
    with pytest.raises(ValueError, match="name"):
        stores.summarise_delivery(spark, bank_dir, output_dir, name="../elsewhere")
    for table, name in [
        ("trans_dev", "first"),
        ("trans_dev", "second"),
        ("trans_comp", "second"),
    ]:
        stores.summarise_delivery(spark, bank_dir, output_dir, table, name)

    def run_query():
        results.append(
            stores.profile_months(
                spark, output_dir, first_month="1999-11", last_month="2000-02"
            ).toPandas()
        )

    assert rows_scanned(run_query, "trans_") == 0
    in_range = load_values_by_month(bank_dir).query("'1999-11' <= month <= '2000-02'")
    for column in ("amount", "balance"):
        assert_within_error_bounds(
            results[0][results[0].column_name == column], in_range[column].dropna()
        )


@pytest.mark.parametrize("n", [3_073, 400_000])
def test_summaries_stay_small_and_list_top_20_amounts_when_only_one_repeats(
    spark, tmp_path, monkeypatch, n
):
    monkeypatch.setattr(delivery_summaries, "FAN_IN", 2)
    columns = (
        "990101 AS trans_date",
        f"greatest(id - {n}, 0) AS amount",
        "bigint(NULL) AS balance",
    )
    summaries = DeliverySummaries(spark, str(tmp_path))
    summaries.add(
        "made-up", spark.range(0, 2 * n, 1, 1 + n // 100_000).selectExpr(*columns)
    )
    amounts = pd.Series(np.arange(-n, n).clip(0.0), name="amount")
    assert_within_error_bounds(
        to_sorted_pandas(summaries.profile("1999-01", "1999-01"), "place"), amounts
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 200_000

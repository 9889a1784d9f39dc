import random

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from creditloom.operators import (
    columns,
    features,
    joins,
    offers,
    ordering,
    sampling,
    sketches,
    statistics,
)
from creditloom.operators.accounts import flag_disponent
from creditloom.operators.drift import feature_drift
from creditloom.operators.encoding import CategoryEncoder
from creditloom.operators.ledger import unreconciled_balances
from creditloom.operators.metrics import RankedScores
from creditloom.operators.quantiles import ColumnRange, exact_percentiles
from creditloom.sources.tables import LEDGER_SCHEMA, LOAN_SCHEMA, SCHEMAS
from tests.comparing import assert_same_rows, to_sorted_pandas
from tests.made_up_bank import make_transaction


def max_partition_fraction(rows):
    sizes = [
        size
        for _, size in rows.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_account_features_match_expected_values(spark):
    ledger = [
        make_transaction(1, 1, 950101, "credit", 1000, 1000),
        make_transaction(2, 1, 950131, "withdrawal", 200, 800),
        make_transaction(3, 1, 950301, "withdrawal in cash", 200, 600),
        make_transaction(4, 2, 960229, "credit", 500, 500),
        make_transaction(5, 3, 980230, None, None, None),
        make_transaction(6, None, 960229),
    ]
    assert sorted(
        features.account_features(
            spark.createDataFrame(ledger, LEDGER_SCHEMA)
        ).collect()
    ) == [
        (1, pytest.approx(692.8203230), 200, 3, 400, 200, 200, 800, 1),
        (2, None, 500, 1, 0, 0, None, 500, 0),
        (3, None, None, 0, 0, 0, None, None, None),
    ]


def test_point_in_time_features_use_only_prior_transactions_and_handle_large_balances(
    spark,
):
    ledger = [
        make_transaction(n, 1, day, balance=900_000_000_000 + n)
        for n, day in enumerate([991230, 991231, 101, 102, 301])
    ]
    loans = [
        (n, 1, day, 1, 1, 1, 1)
        for n, day in enumerate([991230, 101, 201, 202, 202, 999999])
    ]
    actual = features.point_in_time_features(
        spark.createDataFrame(ledger, LEDGER_SCHEMA),
        spark.createDataFrame(loans, LOAN_SCHEMA),
    )
    expected = [
        (loan_id, n, np.arange(n).std(ddof=1))
        for loan_id, n in [(1, 2), (2, 4), (3, 4), (4, 4)]
    ]
    assert_allclose(
        to_sorted_pandas(actual, "loan_id")[
            ["loan_id", "num_transactions", "balance_std"]
        ],
        expected,
    )


def test_point_in_time_features_handle_account_with_daily_loans(spark):
    days = spark.range(1_500).selectExpr(
        "id", "int(date_format(date'1998-01-01' + int(id), 'yyMMdd')) AS day"
    )
    ledger = days.selectExpr(
        "1L AS account_id",
        "day AS trans_date",
        "'credit' AS trans_type",
        "1 AS amount",
        "id AS balance",
    )
    loans = days.selectExpr(
        "id AS loan_id", "1L AS account_id", "day AS loan_date", "1 AS status"
    )
    actual = to_sorted_pandas(features.point_in_time_features(ledger, loans), "loan_id")
    assert_array_equal(actual.num_transactions, range(1, 1_500))
    assert_allclose(actual.balance_std, pd.Series(range(1_499)).expanding().std())


def test_offers_go_to_active_accounts_without_a_loan(spark):
    tenth_transaction_dates = {1: 990101, 3: 990501, 4: 990401, 5: 990101}
    ledger = [
        make_transaction(10 * account + n, account, 990101)
        for account in range(1, 6)
        for n in range(9)
    ]
    ledger += [
        make_transaction(10 * account + 9, account, day)
        for account, day in tenth_transaction_dates.items()
    ]
    disp = spark.createDataFrame(
        [(1, 1, 4, "DISPONENT"), (2, 2, 4, "DISPONENT")], SCHEMAS["disp"]
    )
    accounts = flag_disponent(
        features.account_features(spark.createDataFrame(ledger, LEDGER_SCHEMA)), disp
    )
    offers_df = offers.loan_offers(
        accounts,
        spark.createDataFrame([(1, 5, None, None, None, None, None)], LOAN_SCHEMA),
    )
    terms = offers_df.select("account_id", "amount_loan", "duration", "disp")
    assert sorted(terms.collect()) == [(1, 0, 12, 0), (4, 300, 12, 1)]


def test_offer_duration_increases_for_old_stable_accounts_and_decreases_for_new_volatile_ones(
    spark,
):
    profiles = {
        1: (60, 90_000, [50, 50, 50]),
        2: (20, 9_000, [30, 50, 70]),
        3: (2, 90, [1, 2, 147]),
    }
    ledger = [
        make_transaction(0, account, 990101, amount=income)
        for account, (_, income, _) in profiles.items()
    ]
    ledger += [
        make_transaction(0, account, 990101, "withdrawal", amount)
        for account in profiles
        for amount in profiles[account][2]
    ]
    offers_df = spark.createDataFrame(
        [
            (account, 2_400.0, 24, months, 50.0)
            for account, (months, _, _) in profiles.items()
        ],
        "account_id bigint, amount_loan double, duration int, date_diff int, average_withdrawn double",
    )
    weighted_df = offers.weight_by_seniority(
        offers_df, spark.createDataFrame(ledger, LEDGER_SCHEMA)
    )
    assert dict(weighted_df.select("account_id", "duration").collect()) == {
        1: 36,
        2: 24,
        3: 12,
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, settings, monkeypatch, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1_000)
    facts = spark.range(60_000, numPartitions=32).selectExpr(
        "id", "IF(id % 2 = 0, 7, nullif(id % 999, 0)) AS key"
    )
    lookup = spark.range(600).selectExpr("id % 500 AS key", "id AS detail")
    joined = joins.join_lookup(facts, lookup, "key", how)
    assert_same_rows(joined, facts.join(lookup, "key", how))
    assert max_partition_fraction(joined) < 0.3


def test_aqe_skew_join_applies_when_joining_to_an_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 > 0, 7, id) AS key"
    )
    joined = joins.join_summary(df, df.groupBy("key").count(), "key")
    assert len(joined.collect()) == 50_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "distinct_times", [3, 10**9], ids=["mostly_copies", "all_different"]
)
def test_running_aggregates_match_native_window_functions(
    spark, monkeypatch, distinct_times
):
    monkeypatch.setattr(ordering, "FEWEST_ROWS_PER_SLICE", 100)
    rng = random.Random(1)
    hot_keys = ["hot", "hot", None, '"𝔃\\', *map(str, range(4))]
    names = [
        rng.choice(hot_keys) if n % 2 else str(rng.randrange(300)) for n in range(6_000)
    ]
    rows = [(name, rng.randrange(distinct_times) / 7) for name in names]
    df = spark.createDataFrame(rows, "name string, time double").selectExpr(
        "*", "int(time * 7 % 5) AS value"
    )
    window = "PARTITION BY name ORDER BY time"
    sum_exprs = [
        f"sum(value) OVER ({window} ROWS UNBOUNDED PRECEDING) AS running_value",
        "sum(value) OVER (PARTITION BY name) AS total_value",
    ]
    for operator, argument, expected_exprs in [
        (ordering.running_sums, ["value"], sum_exprs),
        (ordering.row_numbers, "n", [f"bigint(row_number() OVER ({window})) AS n"]),
    ]:
        assert_same_rows(
            operator(df, ["name"], ["time"], argument),
            df.selectExpr("*", *expected_exprs),
        )
    lagged_df = ordering.with_previous_row(df, ["name"], ["time"], "previous")
    assert_same_rows(
        lagged_df.selectExpr(*df.columns, "previous.time AS before"),
        df.selectExpr("*", f"lag(time) OVER ({window}) AS before"),
    )


def test_export_partitions_are_balanced_and_sorted_within_groups(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(ordering, "FEWEST_ROWS_PER_SLICE", 1_000)
    settings({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(200_000).selectExpr("id % 80 AS account", "xxhash64(id) AS time")
    partitioned_df = ordering.partition_for_export(df, ["account"], ["time"])
    assert max_partition_fraction(partitioned_df) < 0.1
    assert (
        partitioned_df.toArrow()
        .to_pandas()
        .groupby("account")
        .time.is_monotonic_increasing.all()
    )


@pytest.mark.parametrize("time", ["id", "0"], ids=["one_group", "one_row_repeated"])
def test_row_numbers_split_large_group_across_partitions(
    spark, settings, monkeypatch, time
):
    monkeypatch.setattr(ordering, "FEWEST_ROWS_PER_SLICE", 100)
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(50_000).selectExpr("7 AS key", f"{time} AS time")
    numbered_df = ordering.row_numbers(df, ["key"], ["time"], "n")
    assert numbered_df.selectExpr("count(DISTINCT n)", "min(n)", "max(n)").first() == (
        50_000,
        1,
        50_000,
    )
    assert max_partition_fraction(numbered_df.where("n > 0")) < 0.3


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_row_numbers_scale_to_thousands_of_slices(spark, monkeypatch, groups):
    monkeypatch.setattr(ordering, "FEWEST_ROWS_PER_SLICE", 32)
    monkeypatch.setattr(ordering, "SLICES_PER_TASK", 1_000)
    numbered_df = ordering.row_numbers(
        spark.range(250_000).selectExpr("7 AS key", "id"), groups, ["id"], "n"
    )
    assert numbered_df.selectExpr("count_if(n = id + 1)").first()[0] == 250_000


@pytest.mark.parametrize("bins", [4, 16_384])
def test_exact_percentiles_with_weights_ties_and_outliers(spark, bins):
    rng = np.random.default_rng(3)
    values = np.concatenate(
        [rng.lognormal(0, 3, 300).round(2), np.zeros(150), [-1e12, 1e12]]
    )
    weights = rng.integers(1, 4, len(values))
    df = spark.createDataFrame(
        pd.DataFrame({"column_name": "x", "value": values, "weight": weights})
    )
    probabilities = [0, 0.01, 0.25, 0.5, 0.99, 1]
    column_ranges = [
        ColumnRange("x", int(weights.sum()), -1e12, 1e12),
        ColumnRange("empty", 0, None, None),
    ]
    actual = exact_percentiles(df, column_ranges, probabilities, bins)
    assert actual == {
        "x": pytest.approx(
            np.quantile(np.repeat(values, weights), probabilities), rel=1e-12
        )
    }


def test_sampling_is_independent_of_row_order_and_uniform_over_ids(spark):
    loans = spark.range(20_000).selectExpr(
        "id AS loan_id", "int(id % 10 > 0) AS status"
    )
    for operator in (
        sampling.undersample,
        sampling.stratified_folds,
        sampling.train_test_split,
    ):
        assert_same_rows(operator(loans), operator(loans.repartition(3)))
    sampled = to_sorted_pandas(
        sampling.undersample(loans).where("kept AND status = 1"), "loan_id"
    )
    assert_allclose(np.bincount(sampled.loan_id // 4_000), 400, atol=70)


def test_approx_distinct_is_accurate_at_high_cardinality_and_ignores_duplicates_and_order(
    spark,
):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "date'1999-12-31' + int(id % 2) AS day", "id div 2 AS key"
    )

    def estimate_distinct(input_df):
        return dict(
            sketches.approx_distinct_by_period(input_df, "day", {"keys": "key"})
            .drop("row_count")
            .collect()
        )

    assert estimate_distinct(df) == estimate_distinct(df.union(df).repartition(5))
    assert_allclose(list(estimate_distinct(df).values()), [100_000] * 5, rtol=0.03)


def test_auc_for_tied_inverted_and_perfect_rankings(spark):
    scores = {"tied": [0.3, 0.3], "backwards": [0.9, 0.1], "right": [0.1, 0.9]}
    rows = [
        (name, status, p)
        for name, pair in scores.items()
        for status, p in enumerate(pair)
    ]
    actual = RankedScores(
        spark.createDataFrame(rows, "name string, status int, p_paid double"), ["name"]
    ).summary()
    assert dict(actual.select("name", "auc").collect()) == {
        "tied": 0.5,
        "backwards": 0,
        "right": 1,
    }


def test_correlation_and_ols_handle_perfectly_correlated_and_constant_columns(spark):
    df = spark.range(30).selectExpr(
        "int(id % 2) AS status",
        "0.1D - id % 2 / 3 AS mirror",
        "0.1D AS constant",
        "id",
        "3 * id + 1 AS thrice",
    )
    results = statistics.correlation_tests(df, ["mirror", "constant"]).collect()
    assert results == [("mirror", 30, -1, None, 0), ("constant", 30, None, None, None)]
    for terms in (["id", "mirror"], ["id", "constant"], ["id", "thrice"]):
        assert {
            row.coefficient for row in statistics.ols_significance(df, terms).collect()
        } == {None}


def test_spearman_ignores_monotonic_transforms_and_extremes_overlap_with_few_pairs(
    spark,
):
    df = spark.range(50).selectExpr("id", "id AS a", "exp(id) AS b", "-id AS c")
    extremes = to_sorted_pandas(
        statistics.extreme_correlations(
            statistics.spearman_matrix(df, "id", ["a", "b", "c"])
        ),
        "side",
        "place",
    )
    assert list(extremes.x + extremes.y) == ["ab", "ac", "bc", "ac", "bc", "ab"]
    assert_array_equal(extremes.r, [1, -1, -1, -1, -1, 1])


def test_encoder_applies_fitted_levels_to_new_data_and_rejects_high_cardinality(spark):
    def make_df(*values):
        return spark.createDataFrame([(value,) for value in values], "kind string")

    encoded = CategoryEncoder.fit(make_df("b", "B", "a", None), "kind").transform(
        make_df("a", "new", None)
    )
    assert {row.kind: (row.one_hot, row.bits) for row in encoded.collect()} == {
        "a": ([0, 1, 0], [1, 0]),
        "new": ([0, 0, 0], [0, 0]),
        None: ([0, 0, 0], [0, 0]),
    }
    with pytest.raises(ValueError, match="more than 2 levels"):
        CategoryEncoder.fit(make_df("a", "b", "c"), "kind", max_levels=2)


def test_column_helpers_select_by_type_union_by_name_and_round_half_even(spark):
    df = spark.createDataFrame([("a", 1, 0.125)], "text string, whole int, part double")
    assert (columns.text_columns(df), columns.numeric_columns(df)) == (
        ["text"],
        ["whole", "part"],
    )
    unioned_df = columns.union_all([df, df.select("part", "whole", "text")])
    assert columns.round_report(unioned_df, 2).collect() == [("a", 1, 0.12)] * 2


def test_unreconciled_balances_match_expected_values(spark):
    ledger = [
        make_transaction(9, 1, 991230, "credit", 100, 5_000),
        *[make_transaction(2, 1, 101, "withdrawal in cash", 300, 4_600.01)] * 2,
        make_transaction(8, 1, 991231, "withdrawal", 100, 4_900),
        make_transaction(3, 1, 101, "Withdrawal", 50, 4_550.01),
        make_transaction(4, 1, 102, "credit", 1, None),
        make_transaction(5, 1, 103, "credit", 1, 77),
        make_transaction(6, 1, 980230, "credit", 1, 1),
        make_transaction(7, 2, 104, "credit", 1, 3),
    ]
    unreconciled = to_sorted_pandas(
        unreconciled_balances(spark.createDataFrame(ledger, LEDGER_SCHEMA)), "trans_id"
    )
    actual = unreconciled[
        ["trans_id", "previous_trans_id", "expected_balance", "difference"]
    ].astype(float)
    assert_array_equal(actual, [[2, 8, 4_600, 0.01], [3, 2, 4_650.01, -100]])


def test_feature_drift_matches_expected_values(spark):
    train_df, applications_df = (
        spark.createDataFrame(zip(values), "x int")
        for values in ([1, 2, 2, 5], [0, 3, 5, 6, 6, None])
    )
    # The empirical CDFs differ most at x = 2: 3/4 for the training loans versus 1/5 for the applications.
    assert feature_drift(train_df, applications_df, ["x"]).collect() == [
        ("x", 4, 5, 1, 2.5, 4, pytest.approx(0.55), 3)
    ]

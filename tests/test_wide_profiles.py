"""Tests comparing correlations, PCA and nearest neighbours of high-dimensional vectors with NumPy."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from creditloom.models import hashed_neighbours
from creditloom.operators.monthly_profiles import decision_profiles
from creditloom.operators.sampling import train_test_split
from creditloom.operators.wide import correlation_pairs, vector_summary
from creditloom.plans import ledger_sql, profiles, profiles_sql
from creditloom.plans.bank import Bank
from creditloom.runtime import checkpoint, create_local_df
from tests import brute_force
from tests.comparing import assert_same_rows, to_sorted_pandas, read_export, run_sql
from tests.made_up_bank import make_transaction, write_bank


def load_profile_matrix(bank_dir):
    long_form = run_sql(profiles_sql.MONTHLY_PROFILES, bank_dir).to_pandas()
    return long_form.pivot(index="account_id", columns="measure", values="value")


def make_vector_df(spark, vectors, partitions=3):
    df = create_local_df(
        spark, enumerate(vectors), "account_id bigint, v array<double>"
    )
    return checkpoint(df.repartition(partitions))


def check_neighbours_and_get_recall(pairs, matrix, query_ids):
    """Check that each account has five distinct neighbours with correct distances; return recall over ``query_ids``."""
    assert_array_equal(pairs.account_id, matrix.index.repeat(5))
    by_distance = pairs.sort_values(["account_id", "distance", "neighbour_id"])
    assert_array_equal(by_distance.neighbour_no, [1, 2, 3, 4, 5] * len(matrix))
    assert not (
        (pairs.account_id == pairs.neighbour_id)
        | pairs.duplicated(["account_id", "neighbour_id"])
    ).any()
    diffs = (
        matrix.loc[pairs.account_id].to_numpy()
        - matrix.loc[pairs.neighbour_id].to_numpy()
    )
    assert_allclose(pairs.distance, np.linalg.norm(diffs, axis=1), atol=1e-9)
    _, distances = brute_force.nearest(
        matrix.loc[query_ids].to_numpy(), matrix.to_numpy(), 6
    )
    return (
        pairs.distance[pairs.account_id.isin(query_ids)]
        <= distances[:, -1].repeat(5) + 1e-9
    ).mean()


def test_correlations_handle_constant_near_constant_and_sparse_features(spark, draw):
    vectors = draw.normal(size=(300, 40)) * (draw.random((300, 40)) < 0.2)
    vectors[:, 0], vectors[:, 1], vectors[:, 2] = (
        0.1,
        20 + 1e-8 * vectors[:, 3],
        -vectors[:, 3],
    )
    names = [f"m{i:02d}" for i in range(40)]
    actual = to_sorted_pandas(
        correlation_pairs(
            spark, vector_summary(make_vector_df(spark, vectors), "v", 40), names
        ),
        "x",
        "y",
    )
    assert (
        list(actual.r.isna()) == list(actual.x == "m00") and actual.r.abs().max() <= 1
    )
    assert_allclose(
        actual.r.dropna(), np.corrcoef(vectors.T[1:])[np.triu_indices(39, 1)], atol=1e-6
    )


def test_principal_components_match_svd(spark, bank_dir):
    matrix = load_profile_matrix(bank_dir)
    scores, _ = brute_force.principal_components(matrix, list(matrix.columns))
    variance_ratios = scores.var(axis=0) / scores.var(axis=0).sum()
    n_components = 1 + np.argmax(variance_ratios.cumsum() >= 0.8)
    actual = to_sorted_pandas(
        profiles.monthly_profile_components(spark, bank_dir), "account_id", "component"
    )
    assert_array_equal(actual.account_id, matrix.index.repeat(n_components))
    assert_allclose(actual.score, scores[:, :n_components].ravel(), atol=1e-7)
    assert_allclose(actual.share, variance_ratios[actual.component - 1])


def test_correlations_scan_ledger_once(spark, data_dir, rows_scanned):
    input_dir, results = f"{data_dir}/sf0.1", []
    n_scanned = rows_scanned(
        lambda: results.append(profiles.monthly_profile_correlations(spark, input_dir)),
        "trans_dev",
    )
    assert (
        0
        < n_scanned
        <= run_sql("SELECT count(*) AS n FROM trans_dev", input_dir)["n"][0].as_py()
    )
    expected = np.corrcoef(load_profile_matrix(input_dir).T)
    assert len(expected) >= 180
    assert_allclose(
        to_sorted_pandas(results[0], "x", "y").r,
        expected[np.triu_indices(len(expected), 1)],
        atol=1e-9,
    )


def test_similar_accounts_include_neighbour_outcomes(spark, bank_dir):
    pairs = to_sorted_pandas(
        profiles.similar_accounts(spark, bank_dir), "account_id", "neighbour_no"
    )
    matrix = load_profile_matrix(bank_dir)
    assert check_neighbours_and_get_recall(pairs, matrix, matrix.index) >= 0.9
    outcomes = (
        run_sql(ledger_sql.ACCOUNT_OUTCOMES, bank_dir)
        .to_pandas()
        .set_index("account_id")
        .outcome
    )
    assert list(pairs.neighbour_outcome) == list(outcomes[pairs.neighbour_id])


def test_recall_among_ten_thousand_accounts(spark, data_dir, tmp_path):
    pairs = to_sorted_pandas(
        profiles.similar_accounts(spark, f"{data_dir}/sf0.1", str(tmp_path)),
        "account_id",
        "neighbour_no",
    )
    matrix = load_profile_matrix(f"{data_dir}/sf0.1")
    recall = check_neighbours_and_get_recall(
        pairs, matrix, matrix.index[matrix.index % 50 == 0]
    )
    assert recall >= 0.9
    assert read_export(
        tmp_path / "reports/similar_accounts_recall"
    ).recall.max() == pytest.approx(recall, abs=0.03)


def test_lsh_adds_hash_tables_to_reach_recall_with_noise_duplicates_and_outlier(
    spark, draw, monkeypatch
):
    vectors = draw.normal(size=(1_500, 30))
    vectors[::3], vectors[1] = vectors[0], 1e4

    def run_search(partitions):
        df = make_vector_df(spark, vectors, partitions)
        return hashed_neighbours.find_lsh_neighbours(
            df, "account_id", "v", rows_per_block=200
        )

    result = run_search(3)
    matrix = pd.DataFrame(vectors)
    assert len(result.recall_by_tables) > 1
    assert (
        check_neighbours_and_get_recall(
            to_sorted_pandas(result.pairs, "account_id", "neighbour_no"),
            matrix,
            matrix.index,
        )
        >= 0.93
    )
    assert_same_rows(run_search(5).pairs, result.pairs)
    monkeypatch.setattr(hashed_neighbours, "MOST_TABLES", 4)
    with pytest.raises(ArithmeticError, match="recall"):
        run_search(3)


def test_lsh_search_across_two_dataframes_bounds_block_size(spark, draw, monkeypatch):
    candidates = draw.normal(size=(900, 20))
    queries = draw.normal(size=(1_200, 20))
    queries[::3], queries[1], queries[2] = queries[0], candidates[1], 1e4
    original_nearest = hashed_neighbours._nearest

    def nearest_with_size_check(k, is_self_join, block):
        assert (
            max(block["asks"].to_numpy().sum(), block["answers"].to_numpy().sum())
            <= 150
        )
        return original_nearest(k, is_self_join, block)

    monkeypatch.setattr(hashed_neighbours, "_nearest", nearest_with_size_check)
    queries_df = make_vector_df(spark, queries)
    candidates_df = make_vector_df(spark, candidates)
    result = hashed_neighbours.find_lsh_neighbours(
        queries_df, "account_id", "v", rows_per_block=150, among=candidates_df
    )
    pairs = to_sorted_pandas(result.pairs, "account_id", "neighbour_no")
    assert_array_equal(pairs.account_id, np.arange(len(queries)).repeat(5))
    assert not pairs.duplicated(["account_id", "neighbour_id"]).any()
    assert_allclose(
        pairs.distance,
        np.linalg.norm(
            queries[pairs.account_id] - candidates[pairs.neighbour_id], axis=1
        ),
    )
    assert (
        pairs.distance
        <= brute_force.nearest(queries, candidates, 5)[1][:, -1].repeat(5) + 1e-9
    ).mean() >= 0.93
    # The same key in both DataFrames identifies different rows, so it is not excluded as a self-match.
    assert tuple(pairs.iloc[5]) == (1, 1, 1, 0)


@pytest.mark.parametrize(
    ("n_queries", "n_candidates"), [(1, 3), (3, 1), (0, 3), (3, 0)]
)
def test_lsh_returns_all_candidates_when_fewer_than_k(
    spark, draw, n_queries, n_candidates
):
    queries_df, candidates_df = (
        make_vector_df(spark, draw.normal(size=(n, 8)))
        for n in (n_queries, n_candidates)
    )
    pairs_df = hashed_neighbours.find_lsh_neighbours(
        queries_df, "account_id", "v", among=candidates_df
    ).pairs
    assert sorted(pairs_df.select("account_id", "neighbour_id").collect()) == list(
        np.ndindex(n_queries, n_candidates)
    )


def test_decision_profile_excludes_decision_month_and_later(spark, tmp_path):
    ledger = [
        make_transaction(1, 1, 990930, amount=9_999, balance=9_999),
        make_transaction(2, 1, 991001, amount=300, balance=300),
        make_transaction(3, 1, 991205, amount=100, balance=400),
        make_transaction(4, 1, 991231, "withdrawal in cash", amount=600, balance=-200),
        make_transaction(5, 1, 991231, amount=5_000, balance=None),
        make_transaction(6, 1, 101, amount=7_777, balance=7_577),
    ]
    loan_terms = [
        (1, 115, 100),
        (1, 115, 0),
        (1, 115, None),
        (1, 980230, 100),
        (1, 990930, 100),
        (2, 115, 100),
    ]
    loans = [
        (loan_id, account_id, day, 1_200, 12, payment, 1)
        for loan_id, (account_id, day, payment) in enumerate(loan_terms)
    ]
    bank = Bank(spark, write_bank(tmp_path, trans_dev=ledger, loan_dev=loans))
    colliding_cols_df = bank.loans().selectExpr(
        "*", "1 AS day", "2 AS loan", "3 AS known", "4 AS means", "5 AS back"
    )
    first, *others = (
        decision_profiles(bank.ledger(), colliding_cols_df, months=3)
        .orderBy("loan_id")
        .collect()
    )
    december, october = np.arcsinh([[1, 6, 1, -2], [3, 0, 3, 3]])
    assert_allclose(first.profile, [*december, *(december + october) / 2, *october])
    assert [loan.profile for loan in others] == [None] * 5 and first[-6:-1] == (
        1,
        2,
        3,
        4,
        5,
    )


def load_decision_matrix(bank_dir, table_suffix="dev"):
    long_form = run_sql(
        profiles_sql.DECISION_PROFILES.replace("_dev", f"_{table_suffix}"), bank_dir
    ).to_pandas()
    return long_form.pivot(index="loan_id", columns="place", values="value")


def run_and_verify_knn(spark, bank_dir, output_dir):
    """Run the k-NN job and verify its scored loans, neighbours, distances, recall and predictions against NumPy."""
    scored = to_sorted_pandas(
        profiles.knn_classify_profiles(spark, bank_dir, str(output_dir)), "loan_id"
    )
    bank = Bank(spark, bank_dir)
    pairs = pd.read_parquet(output_dir / "similar_loans.parquet").sort_values(
        ["loan_id", "neighbour_no"]
    )
    loans = to_sorted_pandas(
        train_test_split(bank.loans().dropna(subset="status")), "loan_id"
    ).set_index("loan_id")
    dev_matrix = load_decision_matrix(bank_dir)
    comp_matrix = load_decision_matrix(bank_dir, "comp")
    train_matrix = dev_matrix[
        dev_matrix.index.isin(loans.index[loans.split == "train"])
    ]
    ids_by_source = {
        "test": loans.index[loans.split == "test"],
        "application": to_sorted_pandas(bank.table("loan_comp"), "loan_id").loan_id,
    }
    for source, matrix in {"test": dev_matrix, "application": comp_matrix}.items():
        rows = scored[scored.source == source].set_index("loan_id")
        source_pairs = pairs[pairs.source == source]
        queries = matrix[matrix.index.isin(ids_by_source[source])]
        assert_array_equal(rows.index, ids_by_source[source])
        assert_array_equal(rows.voters, 25 * rows.index.isin(queries.index))
        diffs = (
            queries.loc[source_pairs.loan_id].to_numpy()
            - train_matrix.loc[source_pairs.neighbour_id].to_numpy()
        )
        assert_allclose(source_pairs.distance, np.linalg.norm(diffs, axis=1), atol=1e-9)
        _, distances = brute_force.nearest(
            queries.to_numpy(), train_matrix.to_numpy(), 25
        )
        assert (
            source_pairs.distance <= distances[:, -1].repeat(25) + 1e-9
        ).mean() >= 0.9
        assert_array_equal(
            source_pairs.neighbour_status, loans.status[source_pairs.neighbour_id] == 1
        )
        expected = (
            source_pairs.groupby("loan_id")
            .agg({"distance": "max", "neighbour_status": "mean"})
            .reindex(rows.index)
        )
        assert_allclose(rows[["radius", "p_paid"]], expected)
    return scored


def test_knn_handles_edge_case_loans_and_applications(spark, bank_dir, tmp_path):
    assert run_and_verify_knn(spark, bank_dir, tmp_path).p_paid.isna().any()


def test_knn_meets_auc_threshold_on_held_out_loans(spark, data_dir, tmp_path):
    test_scores = run_and_verify_knn(spark, f"{data_dir}/sf0.1", tmp_path).dropna()
    auc = brute_force.auc(test_scores.status, test_scores.p_paid)
    assert len(test_scores) >= 1_000 and auc >= 0.75
    assert_allclose(read_export(tmp_path / "reports/knn_profiles_metrics").auc, auc)

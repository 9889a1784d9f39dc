"""Jobs on wide monthly account profiles: correlations, PCA and nearest-neighbour search."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, posexplode

from creditloom.functions.labels import binary_status, predicted_status
from creditloom.functions.sql import exprs
from creditloom.models.hashed_neighbours import find_lsh_neighbours
from creditloom.models.neighbours import NEIGHBOURS
from creditloom.models.pca import EXPLAINED_VARIANCE_THRESHOLD, PrincipalComponents
from creditloom.operators.accounts import fill_no_loan, loans_per_account
from creditloom.operators.joins import join_lookup, join_summary
from creditloom.operators.monthly_profiles import (
    MONTHS_BEFORE_DECISION,
    MonthlyProfiles,
    decision_profiles,
)
from creditloom.operators.sampling import held_out_rows, train_rows, train_test_split
from creditloom.operators.wide import correlation_pairs, vector_summary
from creditloom.plans.bank import Bank
from creditloom.plans.reports import report_ranking
from creditloom.runtime import (
    checkpoint,
    run_concurrently,
    map_concurrently,
    create_local_df,
)
from creditloom.sources.outputs import Outputs

PROFILE_VOTERS = 25


def monthly_profile_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the pairwise correlations of all monthly features across all accounts."""
    profiles = MonthlyProfiles.of(Bank(spark, input_dir).ledger())
    return correlation_pairs(
        spark,
        vector_summary(profiles.rows, "profile", len(profiles.measures)),
        profiles.measures,
    )


def monthly_profile_components(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    share: float = EXPLAINED_VARIANCE_THRESHOLD,
) -> DataFrame:
    """Project monthly profiles onto the top principal components explaining ``share`` of the variance (default 80%)."""
    profiles = MonthlyProfiles.of(Bank(spark, input_dir).ledger())
    summary = vector_summary(profiles.rows, "profile", len(profiles.measures))
    pca = PrincipalComponents.from_summary(summary, profiles.measures)
    variance_df = pca.variance_report(spark, share)
    Outputs(spark, output_dir).report("monthly_profile_variance", variance_df)
    score_cols = posexplode(pca.project("profile", pca.needed_for(share))).alias(
        "place", "score"
    )
    scores_df = profiles.rows.select("account_id", score_cols).selectExpr(
        "account_id", "place + 1 AS component", "score"
    )
    return scores_df.join(broadcast(variance_df), "component").select(
        *scores_df.columns, "share"
    )


def similar_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = NEIGHBOURS,
    recall: float = 0.95,
) -> DataFrame:
    """Return each account's ``k`` nearest neighbours (default five) by monthly profile, with their loan outcomes.

    The LSH search is approximate. It runs until the measured recall reaches ``recall``, and reports the recall
    by number of hash tables.
    """
    bank = Bank(spark, input_dir)
    neighbours = find_lsh_neighbours(
        MonthlyProfiles.of(bank.ledger()).rows, "account_id", "profile", k, recall
    )
    recall_df = create_local_df(
        spark, neighbours.recall_by_tables.items(), "tables int, recall double"
    )
    Outputs(spark, output_dir).report("similar_accounts_recall", recall_df)
    outcomes_df = loans_per_account(bank.loans()).withColumnRenamed(
        "account_id", "neighbour_id"
    )
    return fill_no_loan(
        join_summary(neighbours.pairs, outcomes_df, "neighbour_id", "left")
    ).selectExpr(
        "account_id",
        "neighbour_no",
        "neighbour_id",
        "outcome AS neighbour_outcome",
        "distance",
    )


def knn_classify_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = PROFILE_VOTERS,
    months: int = MONTHS_BEFORE_DECISION,
    recall: float = 0.95,
) -> DataFrame:
    """Score test loans and applications by k-NN against the training loans' pre-decision monthly profiles.

    ``voters`` is the neighbour count and ``radius`` is the distance to the farthest neighbour. The ``similar_loans``
    table lists the neighbours and their outcomes. A loan without a profile has no neighbours and a null score.
    The search is approximate; the reports contain its measured recall and the test set's ROC curve and metrics.
    """
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    labelled_df = train_test_split(
        bank.loans().withColumn("status", binary_status()).filter("status IS NOT NULL")
    )
    unlabelled_df = bank.table("loan_comp").withColumn("status", expr("int(NULL)"))
    profile_inputs = (bank.ledger(), labelled_df), (
        bank.table("trans_comp"),
        unlabelled_df,
    )
    loans_df, applications_df = map_concurrently(
        spark, lambda dfs: checkpoint(decision_profiles(*dfs, months)), profile_inputs
    )
    train_df = train_rows(loans_df).dropna(subset="profile")
    queries_by_source = {
        "test": held_out_rows(loans_df),
        "application": applications_df,
    }

    def find_neighbours(source: str) -> tuple[DataFrame, ...]:
        query_df = queries_by_source[source]
        neighbours = find_lsh_neighbours(
            query_df.dropna(subset="profile"),
            "loan_id",
            "profile",
            k,
            recall,
            among=train_df,
        )
        recall_df = create_local_df(
            spark, neighbours.recall_by_tables.items(), "tables int, recall double"
        )
        result_dfs = query_df.select("loan_id", "status"), neighbours.pairs, recall_df
        return tuple(df.selectExpr(f"'{source}' AS source", "*") for df in result_dfs)

    query_df, pairs_df, recall_df = (
        left.unionByName(right)
        for left, right in zip(
            *map_concurrently(spark, find_neighbours, queries_by_source)
        )
    )
    neighbour_labels_df = train_df.selectExpr(
        "loan_id AS neighbour_id", "status AS neighbour_status"
    )
    pairs_df = outputs.table(
        "similar_loans", join_lookup(pairs_df, neighbour_labels_df, "neighbour_id")
    )
    agg_exprs = exprs(
        "int(count(*)) AS voters",
        "max(distance) AS radius",
        "avg(neighbour_status) AS p_paid",
    )
    votes_df = query_df.join(
        pairs_df.groupBy("source", "loan_id").agg(*agg_exprs),
        ["source", "loan_id"],
        "left",
    )
    scored_df = checkpoint(
        votes_df.fillna(0, "voters").withColumn("predicted", predicted_status())
    )
    run_concurrently(
        spark,
        partial(outputs.report, "knn_profiles_recall", recall_df),
        partial(report_ranking, outputs, "knn_profiles", scored_df),
    )
    return scored_df

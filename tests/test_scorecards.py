"""Tests for scorecards on edge-case tables, comparing permutation importance with its mean over all permutations."""

import math

import pytest
from pyspark.sql.functions import lit

from churnledger.models.scorecards import read_scorecards, scorecard_scores
from churnledger.queries import features, modelling
from churnledger.rules import CATEGORICAL_INPUTS, CHURN_LABEL, INPUTS, LABELS
from churnledger.schemas import SCORECARD_TERMS
from churnledger.sources.dataset import Dataset
from tests.support import T, assert_rows_equal, pairwise_auc, make_synthetic_training_df


def compute_logits(scorecards, label, inputs_pdf):
    def get_term_values(input_name):
        if input_name not in CATEGORICAL_INPUTS:
            return inputs_pdf.get(input_name, 1)
        category_rows = scorecards.category_weights.where(
            f"input_name = '{input_name}'"
        ).collect()
        return (
            inputs_pdf[input_name]
            .map({row.category: row.by_label.get(label, 0.0) for row in category_rows})
            .fillna(0)
        )

    return sum(
        weight * get_term_values(input_name)
        for input_name, weight in scorecards.weights[label].items()
    )


def test_duplicate_terms_are_summed_and_invalid_terms_are_ignored(spark, awkward_dir):
    scorecards = read_scorecards(Dataset(spark, awkward_dir).scorecard_terms())
    assert scorecards.weights[CHURN_LABEL] == {
        "intercept": -0.75,
        "tenure": -0.1,
        "contract": 1.0,
    }
    assert_rows_equal(
        scorecards.category_weights.where("input_name = 'contract'").drop("input_name"),
        [("Month-to-month", {CHURN_LABEL: 1.0}), ("", {CHURN_LABEL: -2.0})],
    )
    assert scorecards.weights["termless_label"] == {}


def test_scorecard_supports_high_cardinality_categories(spark):
    terms_df = spark.range(150_000).selectExpr(
        "id", "'risk'", "'payment_method'", "string(id)", "id / 1e5"
    )
    inputs_df = (
        make_synthetic_training_df(spark, 20)
        .limit(1)
        .withColumns({"as_of_date": lit(T), "payment_method": lit("149999")})
    )
    scores_df = scorecard_scores(
        inputs_df, read_scorecards(terms_df.toDF(*SCORECARD_TERMS.names))
    )
    assert_rows_equal(scores_df, [(T, "C00000", "risk", 1 / (1 + math.exp(-1.49999)))])


def test_permutation_importance_approximates_expected_auc_drop(spark, awkward_dir):
    scorecards = read_scorecards(Dataset(spark, awkward_dir).scorecard_terms())
    training_pdf = features.training_frame(spark, awkward_dir).toPandas()
    ranking = modelling.scorecard_permutation_importance(spark, awkward_dir).collect()
    assert len(ranking) == 22
    for label, input_name, base_auc, importance, *_ in ranking:
        permuted_pdf = training_pdf.drop(columns=input_name).merge(
            training_pdf[input_name], how="cross"
        )
        expected_drop = base_auc - pairwise_auc(
            compute_logits(scorecards, label, permuted_pdf), permuted_pdf[label]
        )
        tolerance = (
            0.4 / math.sqrt(training_pdf[label].value_counts().min())
            if input_name in scorecards.inputs(label)
            else 1e-12
        )
        assert base_auc == pytest.approx(
            pairwise_auc(
                compute_logits(scorecards, label, training_pdf), training_pdf[label]
            )
        )
        assert importance == pytest.approx(expected_drop, abs=tolerance)


def test_empty_dataset_lists_every_input_with_null_metrics(spark, empty_dir):
    expected = [
        (label, input_name, None, None, rank, rank <= 5)
        for label in LABELS
        for rank, input_name in enumerate(INPUTS, 1)
    ]
    assert (
        modelling.scorecard_permutation_importance(spark, empty_dir).collect()
        == expected
    )

"""Tests for holdout performance of the full-size models on the largest sample tables."""

import numpy as np
import pytest

from churnledger.queries import features, modelling
from churnledger.queries.common import REPORT_DATE
from churnledger.rules import CHURN_LABEL, LABELS, LATE_PAYMENT_LABEL
from churnledger.runtime import map_concurrently
from tests.support import pairwise_auc

BOOSTED_QUERIES = [
    modelling.train_risk_models,
    modelling.holdout_risk_scores,
    modelling.boosting_loss_curve,
    modelling.score_current_customers,
    modelling.out_of_time_backtest,
    modelling.cross_validated_tuning,
    modelling.shared_versus_independent_models,
    modelling.short_horizon_late_risk,
]


@pytest.fixture(scope="module")
def run(spark, large_sample_dir):
    return lambda query, *args: query(spark, large_sample_dir, *args).toPandas()


@pytest.fixture(scope="module")
def results(spark, run):
    """Run the boosting queries concurrently, since each fit uses only one core on tables this small."""
    return dict(
        zip(BOOSTED_QUERIES, map_concurrently(spark, run, BOOSTED_QUERIES), strict=True)
    )


@pytest.fixture(scope="module")
def floor(run):
    """Return the minimum acceptable AUC per label: the best single-feature AUC minus a small tolerance."""
    return run(features.single_input_auc).groupby("label_name").strength.max() - 0.05


def test_reported_metrics_match_holdout_scores_and_beat_base_rate(results, floor):
    metrics = results[modelling.train_risk_models].groupby("label_name").first()
    scores = results[modelling.holdout_risk_scores]
    for label in LABELS:
        holdout = scores[(scores.label_name == label) & scores.in_holdout]
        assert metrics.auc[label] == pytest.approx(
            pairwise_auc(holdout.score, holdout.label_value)
        )
        assert metrics.auc[label] > floor[label]
        assert metrics.brier_score[label] < holdout.label_value.var(ddof=0)


def test_boosting_reduces_holdout_loss_below_base_rate_loss(run, results):
    training_pdf = run(features.training_frame)
    curves = results[modelling.boosting_loss_curve]
    for label in LABELS:
        curve = curves[curves.label_name == label].set_index("round_no")
        base_rate = training_pdf[label].mean()
        assert len(curve) == 100 and curve.train_loss[100] < curve.train_loss[1]
        assert curve[curve.is_best].holdout_loss.item() < -base_rate * np.log(
            base_rate
        ) - (1 - base_rate) * np.log(1 - base_rate)


def test_saved_models_rank_current_customers(run, results, floor):
    current_pdf = (
        run(features.training_frame, REPORT_DATE).set_index("customer_id").sort_index()
    )
    scores = results[modelling.score_current_customers].pivot(
        index="customer_id", columns="label_name", values="score"
    )
    assert scores.index.equals(current_pdf.index)
    assert (
        pairwise_auc(scores[CHURN_LABEL], current_pdf[CHURN_LABEL]) > floor[CHURN_LABEL]
    )
    assert (
        scores.mean() - run(features.training_frame)[list(LABELS)].mean()
    ).abs().max() < 0.05


def test_late_payment_model_passes_out_of_time_backtest(run, results):
    scores = results[modelling.out_of_time_backtest]
    for test_date in modelling.BACKTEST_DATES:
        backtest_pdf = scores[scores.test_date == test_date].merge(
            run(features.training_frame, test_date), how="outer"
        )
        assert backtest_pdf.label_value.equals(backtest_pdf[LATE_PAYMENT_LABEL])
        baseline_auc = pairwise_auc(
            backtest_pdf.avg_days_to_pay_90d, backtest_pdf.label_value
        )
        assert (
            pairwise_auc(backtest_pdf.score, backtest_pdf.label_value)
            > baseline_auc - 0.05
        )


def test_cross_validation_selects_depth_with_best_mean_auc(results, floor):
    scores = results[modelling.cross_validated_tuning]
    folds = scores.groupby(["max_depth", "fold"])[["score", CHURN_LABEL]]
    mean_auc = (
        folds.apply(lambda fold: pairwise_auc(fold.score, fold[CHURN_LABEL]))
        .groupby("max_depth")
        .mean()
    )
    assert set(scores[scores.chosen].max_depth) == {mean_auc.idxmax()}
    assert mean_auc.max() > floor[CHURN_LABEL]


def test_shared_and_independent_models_exceed_minimum_holdout_auc(results, floor):
    holdout = results[modelling.shared_versus_independent_models].query("in_holdout")
    for column, label in {
        "churn_score": CHURN_LABEL,
        "shared_churn_score": CHURN_LABEL,
        "late_score": LATE_PAYMENT_LABEL,
    }.items():
        assert pairwise_auc(holdout[column], holdout[label]) > floor[label]


def test_short_horizon_models_are_calibrated_and_encode_all_categories(run, results):
    scores = results[modelling.short_horizon_late_risk].merge(
        run(features.training_frame)
    )
    assert set(scores.horizon_days) == {1, 7}
    for _, group in scores.groupby("horizon_days"):
        training = group[~group.in_holdout]
        holdout = group[group.in_holdout]
        assert training.score.mean() == pytest.approx(
            training.label_value.mean(), rel=0.2
        )
        assert (
            (holdout.score - holdout.label_value) ** 2
        ).mean() <= 1.1 * holdout.label_value.var(ddof=0)
        assert pairwise_auc(group.score, group.label_value) > pairwise_auc(
            group.avg_days_to_pay_90d, group.label_value
        )
        assert set(group.n_categories) == {
            training[["contract", "payment_method"]].nunique(dropna=False).sum()
        }


@pytest.mark.parametrize(
    "query",
    [
        *BOOSTED_QUERIES,
        modelling.partial_dependence,
        modelling.logistic_baseline,
        modelling.usage_segments,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

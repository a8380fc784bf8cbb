"""Tests for score metrics, recalibration and confidence intervals against brute-force implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from churnledger.operators import ordering, recalibration, resampling
from churnledger.operators.metrics import find_best_f1_thresholds, compute_score_metrics
from churnledger.operators.recalibration import fit_isotonic_mapping
from churnledger.operators.resampling import bootstrap_auc_intervals
from churnledger.queries import evaluation
from churnledger.runtime import create_small_dataframe
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, pairwise_auc, settings


def make_scores_df(spark, *rows):
    return create_small_dataframe(
        spark, rows, "model string, outcome int, score double"
    )


def simulate_outcomes(
    model, n_customers, separation, positive_share=0.5, rows_each=3, decimals=6
):
    """Generate scored rows where each customer's rows have the same outcome and highly correlated scores."""
    rng = np.random.default_rng(n_customers)
    customer_idx = np.repeat(
        np.arange(n_customers), rng.integers(1, rows_each + 1, n_customers)
    )
    outcome = (customer_idx < positive_share * n_customers).astype("int32")
    logit = (
        separation * outcome
        + rng.normal(size=n_customers)[customer_idx]
        + rng.normal(0, 0.3, len(customer_idx))
    )
    score = np.round(1 / (1 + np.exp(-logit)), decimals)
    return pd.DataFrame(
        {
            "model": model,
            "customer_id": customer_idx.astype(str),
            "score": score,
            "outcome": outcome,
        }
    )


def test_auc_gives_half_credit_for_tied_scores(spark):
    scores_df = make_scores_df(
        spark,
        ("m", 0, 0.1),
        ("m", 0, 0.4),
        ("m", 1, 0.4),
        ("m", 1, 0.8),
        ("one class", 1, 0.5),
    )
    metrics_df = compute_score_metrics(scores_df, ["model"]).select(
        "model", "auc", "brier_score"
    )
    assert_rows_equal(metrics_df, [("m", 0.875, 0.1425), ("one class", None, 0.25)])


def test_auc_is_exact_across_slices_and_depends_only_on_rank(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_RANGE_SLICE_BITS", 4)
    sample = simulate_outcomes("m", 800, 1.0, decimals=3)
    expected = [(pairwise_auc(sample.score, sample.outcome),)]
    with settings(spark, LARGE_TABLE_CONF):
        for score in (col("score"), 0.5 + col("score") * 1e-9):
            assert_rows_equal(
                compute_score_metrics(
                    spark.createDataFrame(sample).withColumn("score", score)
                ).select("auc"),
                expected,
            )


def test_best_f1_breaks_ties_by_highest_threshold(spark):
    tied_rows = [("tie", 1, 0.9), ("tie", 0, 0.8), ("tie", 0, 0.7), ("tie", 1, 0.6)]
    thresholds_df = find_best_f1_thresholds(
        make_scores_df(spark, *tied_rows, ("hopeless", 0, 0.2), ("hopeless", 0, 0.3)),
        ["model"],
    )
    assert_rows_equal(
        thresholds_df,
        [("tie", 0.9, 1, 0, 1, 2, 2 / 3), ("hopeless", 0.3, 0, 1, 0, 1, 0.0)],
    )


def test_isotonic_recalibration_matches_min_max_formula(spark, monkeypatch):
    separations = {"rising": 1.5, "falling": -1.5, None: 0.3}
    samples = {
        model: simulate_outcomes(model, 300, separation, decimals=2)
        for model, separation in separations.items()
    }
    expected = []
    for model, sample in samples.items():
        counts = sample.groupby("score").outcome.agg(["sum", "size"])
        cum_positives, cum_counts = (
            np.append(0, counts[column].cumsum()) for column in ("sum", "size")
        )
        for index, (score, size) in enumerate(counts["size"].items()):
            starts = slice(None, index + 1)
            ends = slice(index + 1, None)
            rates = (cum_positives[ends] - cum_positives[starts, None]) / (
                cum_counts[ends] - cum_counts[starts, None]
            )
            expected.append((model, score, size, float(rates.min(axis=1).max())))

    monkeypatch.setattr(recalibration, "_SLICE_BITS", 2)
    with settings(spark, LARGE_TABLE_CONF):
        assert_rows_equal(
            fit_isotonic_mapping(
                spark.createDataFrame(pd.concat(samples.values())), ["model"]
            ),
            expected,
        )


def reference_bootstrap_auc_ci(sample, n_resamples=3000):
    customer_idx, score_rank = (
        np.unique(sample[column], return_inverse=True)[1]
        for column in ("customer_id", "score")
    )
    n_customers = customer_idx.max() + 1
    outcome = sample.outcome.to_numpy()
    rng, aucs = np.random.default_rng(1), []
    for _ in range(n_resamples):
        weights = np.bincount(
            rng.integers(n_customers, size=n_customers), minlength=n_customers
        )[customer_idx]
        positives = np.bincount(score_rank, weights * outcome)
        negatives = np.bincount(score_rank, weights * (1 - outcome))
        aucs.append(
            positives
            @ (negatives.cumsum() - negatives / 2)
            / (positives.sum() * negatives.sum())
        )
    return np.quantile(aucs, [0.025, 0.975])


def test_auc_intervals_match_reference_customer_bootstrap(spark):
    samples = [
        simulate_outcomes("small", 60, 1.0),
        simulate_outcomes("nearly perfect", 62, 3.5),
        simulate_outcomes("perfect", 3000, 12.0),
        simulate_outcomes("clustered and tied", 400, 1.0, rows_each=12, decimals=1),
        simulate_outcomes("rare", 6000, 2.0, positive_share=0.006),
        simulate_outcomes("large", 4000, 1.0),
    ]
    intervals_df = bootstrap_auc_intervals(
        spark.createDataFrame(pd.concat(samples)), ["model"]
    )
    intervals_by_model = {row.model: row for row in intervals_df.collect()}
    for sample in samples:
        actual, (low, high) = intervals_by_model[
            sample.model[0]
        ], reference_bootstrap_auc_ci(sample)
        assert actual.n_customers == sample.customer_id.nunique()
        assert actual.auc == pytest.approx(
            pairwise_auc(sample.score, sample.outcome), rel=1e-12
        )
        assert (actual.auc_low, actual.auc_high) == pytest.approx(
            (low, high), rel=0, abs=(high - low) / 8
        ), actual.model


def test_auc_interval_reflects_one_misranked_customer_in_20000(spark):
    outcome_expr = "int(id > 10000 OR id = 9997) AS outcome"
    scores_df = spark.range(20_000).selectExpr(
        "'m' AS model", "string(id) AS customer_id", "id / 2e4 AS score", outcome_expr
    )
    actual = bootstrap_auc_intervals(scores_df, ["model"]).first()
    # A resample misranks Poisson(1) * Poisson(3) of the 1e8 pairs, which is at least 14 with probability 2.504%.
    width = 14e-8
    assert actual.auc == pytest.approx(1 - 3e-8, abs=1e-15)
    assert (actual.auc_low, actual.auc_high) == pytest.approx(
        (1 - width, 1), rel=0, abs=width / 4
    )


def test_auc_intervals_are_deterministic_and_require_both_classes(spark, monkeypatch):
    tied_sample = simulate_outcomes("m", 900, 1.0, decimals=2)
    samples = [tied_sample, simulate_outcomes("one class", 9, 1.0, positive_share=0)]
    scores_df = spark.createDataFrame(pd.concat(samples))
    baseline = sorted(bootstrap_auc_intervals(scores_df, ["model"]).collect())
    assert baseline[1] == ("one class", 9, None, None, None)
    monkeypatch.setattr(resampling, "_SLICE_CELLS", 24)
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            sorted(
                bootstrap_auc_intervals(scores_df.repartition(5), ["model"]).collect()
            )
            == baseline
        )


def test_evaluation_queries_agree_on_positive_count_and_auc(spark, awkward_dir):
    auc_df = evaluation.roc_auc(spark, awkward_dir)
    mapping_by_model = evaluation.score_recalibration(spark, awkward_dir).groupBy(
        "label_name", "model_version"
    )
    assert_rows_equal(
        mapping_by_model.agg(F.sum(col("n_scores") * col("calibrated_score"))),
        auc_df.select("label_name", "model_version", col("n_positive").cast("double")),
    )
    intervals_df = evaluation.auc_confidence_interval(spark, awkward_dir).where(
        "auc BETWEEN auc_low AND auc_high"
    )
    assert_rows_equal(
        intervals_df.select("label_name", "model_version", "auc"),
        auc_df.drop("n_positive", "n_negative"),
    )


@pytest.mark.parametrize(
    "query", [evaluation.score_recalibration, evaluation.auc_confidence_interval]
)
def test_empty_scores_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

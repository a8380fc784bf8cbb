"""Tests that the logistic regression baseline and k-means segments satisfy their optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, least, lit, lower, substring, when

from churnledger.models import logistic
from churnledger.models.segments import SEGMENT_FEATURES, usage_segments
from churnledger.queries import features, modelling
from churnledger.queries.common import REPORT_DATE
from churnledger.rules import (
    CATEGORICAL_INPUTS,
    CHURN_LABEL,
    LABELS,
    LATE_PAYMENT_LABEL,
    NUMERIC_INPUTS,
)
from tests.support import assert_rows_equal, make_synthetic_training_df


def standardise(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).fillna(0) * (pdf.nunique() > 1)


def assert_minimises_penalised_loss(odds_ratios_df, training_df, labels, tolerance):
    training_pdf = training_df.toPandas()
    odds_ratios_pdf = odds_ratios_df.toPandas()
    one_hot = pd.get_dummies(
        training_pdf[list(CATEGORICAL_INPUTS)], prefix_sep="=", dtype=float
    )
    design_matrix = (
        standardise(training_pdf[list(NUMERIC_INPUTS)])
        .join(one_hot)
        .assign(intercept=1.0)
    )
    assert set(odds_ratios_pdf.label_name) == set(labels)
    for label, ratios in odds_ratios_pdf.groupby("label_name"):
        assert sorted(ratios.term) == sorted(design_matrix.columns)
        weights = np.log(ratios.set_index("term").odds_ratio)[design_matrix.columns]
        residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - training_pdf[label]
        gradient = design_matrix.T @ residuals / len(training_pdf) + 0.01 * weights * (
            design_matrix.columns != "intercept"
        )
        assert gradient.abs().max() < tolerance


def test_odds_ratios_with_edge_case_categories(spark, awkward_dir):
    training_df = features.training_frame(spark, awkward_dir)
    assert_minimises_penalised_loss(
        modelling.logistic_baseline(spark, awkward_dir), training_df, LABELS, 1e-11
    )


def test_odds_ratios_with_constant_features_and_single_class_label(spark):
    training_df = make_synthetic_training_df(spark, 500).withColumns(
        {CHURN_LABEL: lit(0), "contract": lit("One year")}
    )
    assert_minimises_penalised_loss(
        logistic.logistic_odds_ratios(training_df),
        training_df,
        [LATE_PAYMENT_LABEL],
        1e-11,
    )


def test_odds_ratios_with_rare_categories_and_single_positive_outlier(spark):
    is_outlier = col("customer_id") == "C00000"
    training_df = make_synthetic_training_df(spark, 3000).withColumns(
        {
            "payment_method": when(col("tenure") < 24, col("customer_id")).otherwise(
                col("payment_method")
            ),
            "contract": lit(None).cast("string"),
            "monthly_charges": when(is_outlier, 1e9).otherwise(col("monthly_charges")),
            CHURN_LABEL: is_outlier.cast("int"),
        }
    )
    assert_minimises_penalised_loss(
        logistic.logistic_odds_ratios(training_df), training_df, LABELS, 1e-11
    )


def test_odds_ratios_are_invariant_to_feature_scale(spark):
    training_df = make_synthetic_training_df(spark, 300)
    scaled_df = training_df.withColumn(
        "monthly_charges", col("monthly_charges") * 1e300
    )
    assert_rows_equal(
        logistic.logistic_odds_ratios(scaled_df),
        logistic.logistic_odds_ratios(training_df),
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("churnledger.models.segments._MAX_PASSES", 1)
    monkeypatch.setattr("churnledger.models.segments._MAX_STARTS", 2)
    with pytest.raises(ArithmeticError, match="converged"):
        usage_segments(make_synthetic_training_df(spark, 300))


def assert_clustering_converged(segments_df, training_df, n_segments):
    joined_pdf = training_df.toPandas().merge(
        segments_df.toPandas(), how="outer", on="customer_id", validate="1:1"
    )
    points = standardise(joined_pdf[list(SEGMENT_FEATURES)])
    centroids = points.groupby(joined_pdf.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(joined_pdf)), joined_pdf.segment - 1]
    assert list(centroids.index) == list(range(1, n_segments + 1))
    assert joined_pdf.segment.value_counts().sort_index().is_monotonic_decreasing
    assert joined_pdf.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99


def test_sample_segments_converge_and_are_independent_of_partitioning(
    spark, sample_dir
):
    training_df = features.training_frame(spark, sample_dir, REPORT_DATE).checkpoint()
    segments_df = modelling.usage_segments(spark, sample_dir)
    assert_clustering_converged(segments_df, training_df, 5)
    assert_rows_equal(usage_segments(training_df.repartition(3)), segments_df)


@pytest.mark.parametrize("n_points", [1, 3, 5])
def test_each_distinct_point_gets_own_segment_despite_many_duplicates(spark, n_points):
    point_index = least(substring("customer_id", 2, 5).cast("int"), lit(n_points - 1))
    training_df = make_synthetic_training_df(spark, 300).withColumns(
        dict.fromkeys(SEGMENT_FEATURES, lit(0.1))
        | {SEGMENT_FEATURES[0]: 30.0**-point_index}
    )
    assert_clustering_converged(usage_segments(training_df), training_df, n_points)


def test_outliers_of_different_magnitudes_do_not_exhaust_restarts(spark):
    customer_index = substring("customer_id", 2, 5).cast("int")
    feature_value = when(customer_index < 3, 1e4 ** (customer_index + 2)).otherwise(
        customer_index
    )
    training_df = make_synthetic_training_df(spark, 300).withColumns(
        dict.fromkeys(SEGMENT_FEATURES, lit(0.1)) | {SEGMENT_FEATURES[0]: feature_value}
    )
    assert usage_segments(training_df).select("segment").distinct().count() == 5


def test_segments_converge_with_extreme_outlier_in_all_features(spark):
    is_outlier = col("customer_id") == "C00000"
    training_df = make_synthetic_training_df(spark, 1000)
    training_df = training_df.withColumns(
        {
            feature: when(is_outlier, 1e8).otherwise(col(feature))
            for feature in SEGMENT_FEATURES
        }
    )
    assert_clustering_converged(usage_segments(training_df), training_df, 5)


def test_segments_distinguish_values_beyond_float32_range(spark):
    training_df = make_synthetic_training_df(spark, 300).withColumn(
        SEGMENT_FEATURES[0], col(SEGMENT_FEATURES[0]) * 1e100
    )
    assert_clustering_converged(usage_segments(training_df), training_df, 5)


def test_segments_are_stable_under_floating_point_rounding(spark):
    training_df = make_synthetic_training_df(spark, 1000)
    duplicates_df = training_df.where("tenure < 5").withColumn(
        "customer_id", lower("customer_id")
    )
    perturbed_df = duplicates_df.withColumn(
        SEGMENT_FEATURES[2], col(SEGMENT_FEATURES[2]) * (1 + 2.0**-51)
    )
    assert_rows_equal(
        usage_segments(training_df.union(perturbed_df)),
        usage_segments(training_df.union(duplicates_df)),
    )

"""Tests for window boundaries and missing values in features, labels, the training frame and KPIs."""

from datetime import datetime
from math import nan

import pytest
from pyspark.sql.functions import col, lit, when

from churnledger import schemas
from churnledger.operators.features import feature_snapshot, feature_snapshots
from churnledger.operators.frames import training_frame
from churnledger.operators.kpis import compute_operations_kpis
from churnledger.operators.labels import build_late_payment_labels
from churnledger.rules import INPUTS, LABELS, Rules
from churnledger.sources.dataset import Dataset
from churnledger.sources.usage_files import conform_usage
from tests.support import T, assert_rows_equal, customers, day, table, usage


@pytest.fixture
def events(spark):
    return usage(
        spark,
        ("A", -91, 999, 999, True, 99),
        ("A", -90, 999, 999, True, 20),
        ("A", -30, 999, 999, True, 14),
        ("A", -29, 100, 10, False, 50),
        ("A", 0, 300, 30, True, 17),
        ("A", 10, 999, 999, True, 14),
        ("A", 31, 999, 999, True, 99),
        ("A", None, 999, 999, True, 99),
        ("B", -1, 50, 5, True, 2),
        ("B", 0, None, 7, True, None),
        ("B", 30, 999, 999, True, 14.1),
        ("C", -60, 10, 1, False, None),
        ("D", 1, 10, 1, True, 30),
        ("E", -5, 20, 4, True, 1),
    )


@pytest.fixture
def known(spark):
    return customers(
        spark,
        A={"churn": "Yes"},
        B={"churn": "yes"},
        C={},
        D={"churn": "Yes"},
        E={"contract": None},
    )


def test_features_respect_both_window_boundaries(events):
    assert_rows_equal(
        feature_snapshot(events, T),
        [
            (T, "A", 200.0, 20.0, 3, 17.0, 2),
            (T, "B", 50.0, 6.0, 2, 2.0, 0),
            (T, "C", None, None, 0, None, 0),
            (T, "E", 20.0, 4.0, 1, 1.0, 0),
        ],
    )


def test_windows_and_late_payment_threshold_are_configurable(events):
    rules = Rules(usage_days=1, lookback_days=30, late_after_days=13)
    assert_rows_equal(
        feature_snapshot(events, T, rules).filter("customer_id = 'A'"),
        [(T, "A", 300.0, 30.0, 2, 15.5, 2)],
    )


def test_rules_reject_usage_window_longer_than_lookback():
    with pytest.raises(ValueError, match="look-back"):
        Rules(usage_days=30, lookback_days=10)


def test_nan_is_treated_as_null_and_time_of_day_is_ignored(spark):
    row = {
        "event_date": datetime(2026, 6, 15, 23, 59),
        "data_usage_mb": nan,
        "days_to_pay": nan,
    }
    export_df = table(
        spark, schemas.USAGE_EXPORT, row, row, customer_id="A", is_billing_event=True
    )
    assert_rows_equal(
        feature_snapshot(conform_usage(export_df), T),
        [(T, "A", None, None, 2, None, 0)],
    )


@pytest.mark.parametrize(
    "offsets", [(0, 1, 2), (-100, 40), (30, 0, -61, 0), (-200, 0, 200)]
)
@pytest.mark.parametrize("rules", [Rules(), Rules(usage_days=3, lookback_days=2)])
def test_batch_snapshots_match_single_date_snapshots(
    spark, awkward_dir, offsets, rules
):
    usage_df = Dataset(spark, awkward_dir).usage()
    expected = [
        row
        for offset in set(offsets)
        for row in feature_snapshot(usage_df, day(offset), rules).collect()
    ]
    assert_rows_equal(feature_snapshots(usage_df, map(day, offsets), rules), expected)


@pytest.mark.parametrize(
    "horizon, active, late", [(29, "AD", "D"), (30, "ABD", "BD"), (31, "ABD", "ABD")]
)
def test_label_window_ends_exactly_at_horizon(events, horizon, active, late):
    labels_df = build_late_payment_labels(events, T, Rules(horizon_days=horizon))
    assert_rows_equal(
        labels_df, [(customer_id, int(customer_id in late)) for customer_id in active]
    )


def test_training_frame_drops_null_numerics_but_keeps_null_categoricals(events, known):
    training_df = training_frame(feature_snapshot(events, T), known, events, T)
    assert training_df.columns == ["customer_id", *INPUTS, *LABELS]
    assert_rows_equal(
        training_df.select("customer_id", *LABELS),
        [("A", 1, 0), ("B", 0, 1), ("E", 0, 0)],
    )


def test_training_frame_ignores_snapshots_from_other_dates(events, known):
    assert training_frame(feature_snapshot(events, day(-1)), known, events, T).isEmpty()


def test_features_ignore_future_events_and_labels_ignore_past_events(
    spark, awkward_dir
):
    usage_df = Dataset(spark, awkward_dir).usage()

    def corrupt_rows(condition):
        bad_values = {
            "data_usage_mb": 1e9,
            "is_billing_event": True,
            "days_to_pay": 99.0,
        }
        return usage_df.withColumns(
            {
                name: when(condition, value).otherwise(col(name))
                for name, value in bad_values.items()
            }
        )

    assert_rows_equal(
        feature_snapshot(corrupt_rows(col("event_date") > T), T),
        feature_snapshot(usage_df, T),
    )
    assert_rows_equal(
        build_late_payment_labels(corrupt_rows(col("event_date") <= T), T),
        build_late_payment_labels(usage_df, T),
    )


def test_operations_kpis_match_expected_values(events, known):
    assert_rows_equal(
        compute_operations_kpis(feature_snapshot(events, T), known),
        [(4, 25.0, 90.0, 10.0, 2, 25.0)],
    )


def test_kpis_return_one_row_for_empty_snapshot(events, known):
    assert_rows_equal(
        compute_operations_kpis(feature_snapshot(events, day(-500)), known),
        [(0, None, None, None, None, None)],
    )


def test_kpis_accept_minimal_schema_and_round_half_away_from_zero(spark):
    customers_df = spark.range(32).select(
        col("id").alias("customer_id"), when(col("id") == 0, "Yes").alias("churn")
    )
    snapshot_df = customers_df.select(
        "customer_id",
        lit(0.25).alias("avg_data_usage_mb_30d"),
        lit(-0.25).alias("avg_voice_minutes_30d"),
        lit(0).alias("late_payment_count_90d"),
    )
    assert_rows_equal(
        compute_operations_kpis(snapshot_df, customers_df),
        [(32, 3.13, 0.3, -0.3, 0, 0.0)],
    )

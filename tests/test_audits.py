"""Audit tests with hand-computed expected values. The SQL cross-checks cover the audits on full tables."""

import numpy as np
import pytest

from churnledger import schemas
from churnledger.operators.frame_audits import (
    feature_drift,
    compute_input_correlations,
    find_payment_leakage,
)
from churnledger.operators.payments import compute_delay_aging
from churnledger.operators.retention import compute_tenure_survival
from churnledger.operators.usage_audits import (
    check_daily_volumes,
    compute_day_coverage,
    profile_usage_columns,
)
from tests.support import (
    T,
    assert_rows_equal,
    customers,
    day,
    make_synthetic_training_df,
    table,
    usage,
)


def make_usage_on_days(spark, **offsets_by_customer):
    rows = [
        (customer_id, offset, 1, 1, False, None)
        for customer_id, offsets in offsets_by_customer.items()
        for offset in offsets
    ]
    return usage(spark, *rows)


def test_coverage_detects_gaps_at_range_ends_and_across_bitmap_words(spark):
    usage_df = make_usage_on_days(
        spark, full=range(-5, 140), edges=[63, 64], tie=[*range(3, 62), *range(65, 130)]
    )
    assert_rows_equal(
        compute_day_coverage(
            usage_df,
            customers(spark, full={}, edges={}, tie={}, absent={}),
            T,
            day(129),
        ),
        [
            ("full", 130, 0, 0, 0, None),
            ("edges", 2, 128, 2, 65, day(65)),
            ("tie", 124, 6, 2, 3, T),
            ("absent", 0, 130, 1, 130, T),
        ],
    )


def test_daily_volumes_at_thresholds_are_not_flagged(spark):
    daily_counts = [4, 4, 4, 4, 4, 4, 4, 2, 6, 0, 7]
    usage_df = make_usage_on_days(
        spark,
        A=[offset for offset, count in enumerate(daily_counts) for _ in range(count)],
    )
    results = check_daily_volumes(usage_df).orderBy("event_date").collect()
    assert [row.baseline_rows for row in results] == [None] * 7 + [4] * 4
    assert [row.status for row in results] == ["OK"] * 9 + ["LOW", "HIGH"]


def test_profile_distinct_counts_are_exact(spark):
    rows = [
        {"sms_count": 2**60, "data_usage_mb": 0.0},
        {"sms_count": 2**60 + 1, "data_usage_mb": -0.0},
    ]
    profile_df = profile_usage_columns(
        table(spark, schemas.USAGE_EXPORT, *rows)
    ).select("column_name", "n_distinct")
    assert dict(profile_df.collect()) == {
        "sms_count": 2,
        "data_usage_mb": 1,
        "voice_minutes": 0,
        "days_to_pay": 0,
    }


def test_delay_percentiles_are_not_interpolated(spark):
    bills_df = usage(
        spark,
        *(
            ("A", 0, 1, 1, True, delay)
            for delay in [None, 1, 2, 3, 4, 5, 14, 14, 30, 31, 90]
        )
    )
    assert_rows_equal(
        compute_delay_aging(bills_df, customers(spark, A={})),
        [(T.replace(day=1), "Card", 11, 1, 7, 1, 2, 5.0, 31.0)],
    )


def test_bill_is_open_only_while_delay_exceeds_age(spark):
    bills_df = usage(
        spark,
        ("A", -20, 1, 1, True, 20),
        ("A", -15, 1, 1, True, 40),
        ("A", -14, 1, 1, True, 30),
    )
    assert_rows_equal(find_payment_leakage(bills_df, T), [("A", 2, 30.0, 20.0, 3, 2)])


def test_survival_treats_active_customers_as_censored(spark):
    churned = {"churn": "Yes"}
    customers_df = customers(
        spark,
        A={"tenure": 1, **churned},
        B={"tenure": 1},
        C={"tenure": 2},
        D={"tenure": 3, **churned},
    )
    assert_rows_equal(
        compute_tenure_survival(customers_df).drop("contract"),
        [(1, 4, 1, 0.75), (2, 2, 0, 0.75), (3, 1, 1, 0.0)],
    )


def test_constant_column_correlation_is_null_regardless_of_partitioning(spark):
    training_df = make_synthetic_training_df(spark, 300)
    expected = (
        training_df.toPandas().drop(columns="total_charges").corr(numeric_only=True)
    )
    for a, b, _, correlation in compute_input_correlations(
        training_df.repartition(7)
    ).collect():
        assert correlation == (
            None if "total_charges" in (a, b) else pytest.approx(expected[a][b])
        )


def test_drift_metrics_for_shifted_and_unchanged_features(spark):
    rows = [
        {
            "as_of_date": day(offset),
            "avg_data_usage_mb_30d": value + 100 * offset,
            "billing_events_90d": value,
        }
        for offset in (0, 1)
        for value in range(10)
    ]
    drift = {
        row[0]: row[3:]
        for row in feature_drift(
            table(spark, schemas.SNAPSHOTS, *rows), T, day(1)
        ).collect()
    }
    psi_all_in_top_bin = 9 * (0.0001 - 0.1) * np.log(0.0001 / 0.1) + 0.9 * np.log(10)
    assert drift["avg_data_usage_mb_30d"] == pytest.approx((1.0, psi_all_in_top_bin))
    assert drift["billing_events_90d"] == (0.0, 0.0)
    assert drift["avg_days_to_pay_90d"] == (None, None)

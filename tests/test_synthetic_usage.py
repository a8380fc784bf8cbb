import numpy as np
import pytest
from pyspark.sql.functions import format_string

from churnledger.operators.synthetic_usage import generate_synthetic_usage
from churnledger.plans.loading import SourcePaths, generate_usage_export
from churnledger.plans.refresh import run_gated_refresh
from churnledger.rules import date_range
from tests.support import HEADER_LINE, T, customer_line, day

N_CUSTOMERS, N_DAYS = 5000, 90


def ids(spark, n_customers):
    return spark.range(n_customers).select(
        format_string("C%d", "id").alias("customer_id")
    )


@pytest.fixture(scope="module")
def rows(spark):
    return (
        generate_synthetic_usage(ids(spark, N_CUSTOMERS), N_DAYS, T)
        .toArrow()
        .to_pandas()
    )


def test_one_row_per_customer_and_day(rows):
    assert (
        len(rows) == N_CUSTOMERS * N_DAYS
        and not rows.duplicated(["customer_id", "event_date"]).any()
    )
    assert set(rows.event_date) == set(date_range(day(1 - N_DAYS), T))


def test_only_bills_have_payment_delay_and_values_are_non_negative(rows):
    assert rows.days_to_pay.notna().equals(rows.is_billing_event)
    assert rows.days_to_pay.round(1).equals(rows.days_to_pay)
    assert rows.drop(columns="days_to_pay").notna().all().all()
    assert rows.min(numeric_only=True).min() >= 0


def test_overall_means(rows):
    assert list(rows.mean(numeric_only=True)) == pytest.approx(
        [1400, 45, 5, 1 / 30, 5], rel=0.04
    )


@pytest.mark.parametrize("column, shape", [("data_usage_mb", 4), ("voice_minutes", 3)])
def test_usage_variance_between_and_within_customers(rows, column, shape):
    customer_mean = rows.groupby("customer_id")[column].transform("mean")
    assert (customer_mean / customer_mean.mean()).var() == pytest.approx(
        1 / shape, rel=0.1
    )
    assert (rows[column] / customer_mean).var() == pytest.approx(1 / shape, rel=0.05)


def test_sms_counts_are_poisson_and_columns_are_uncorrelated(rows):
    assert rows.sms_count.var() == pytest.approx(5, rel=0.02)
    assert (rows.sms_count == 0).mean() == pytest.approx(np.exp(-5), rel=0.1)
    correlations = rows.drop(columns="days_to_pay").corr(numeric_only=True).to_numpy()
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_row_depends_only_on_seed_customer_and_day(spark):
    baseline_rows = set(generate_synthetic_usage(ids(spark, 5), 4, T, seed=7).collect())
    assert baseline_rows < set(
        generate_synthetic_usage(
            ids(spark, 9).repartition(3), 8, day(2), seed=7
        ).collect()
    )
    assert not baseline_rows & set(
        generate_synthetic_usage(ids(spark, 5), 4, T, seed=8).collect()
    )


def test_requires_at_least_one_day(spark):
    with pytest.raises(ValueError, match="one day"):
        generate_synthetic_usage(ids(spark, 1), 0, T)


def test_export_is_overwritten_and_passes_quality_gate(spark, tmp_path, warehouse):
    customers_csv = tmp_path / "customers.csv"
    customers_csv.write_text("\n".join([HEADER_LINE, *map(customer_line, "ABC")]))
    for n_days in (9, 5):
        export = generate_usage_export(
            spark, str(customers_csv), n_days, T, str(tmp_path)
        )
    assert (export.n_rows, export.n_customers) == (15, 3)
    assert (
        run_gated_refresh(
            warehouse, SourcePaths(str(customers_csv), export.path), T
        ).n_rows
        == 3
    )

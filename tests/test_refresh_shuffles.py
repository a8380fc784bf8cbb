"""Verify that the quality gate and snapshot shuffle only a few rows per customer, regardless of usage history length."""

import re

import pytest
from pyspark.sql.functions import broadcast, col, concat, date_sub, lit

from churnledger.plans import gate, refresh
from tests.support import T, assert_rows_equal, customers, settings, usage

N_CUSTOMERS, N_DAYS = 2000, 30
# Simulate a table large enough that each task reads a single day.
ONE_DAY_PER_TASK_CONF = {"spark.sql.files.maxPartitionBytes": "1m"}


@pytest.fixture(autouse=True)
def two_cores(spark):
    """Partition file scans as if there were two cores, regardless of the host's core count."""
    spark.conf.set("spark.sql.files.minPartitionNum", "2")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse with one late payment per customer per day."""
    customer_id = concat(lit("C"), col("id") % N_CUSTOMERS)
    event_date = date_sub(lit(T), (col("id") / N_CUSTOMERS).cast("int"))
    customers_df = spark.range(N_CUSTOMERS, numPartitions=1).crossJoin(
        broadcast(customers(spark, A={}))
    )
    warehouse.customers.replace(customers_df.withColumn("customer_id", customer_id))
    usage_df = spark.range(N_CUSTOMERS * N_DAYS).crossJoin(
        broadcast(usage(spark, ("A", 0, 10, 1, True, 20)))
    )
    warehouse.usage.replace(
        usage_df.withColumns({"customer_id": customer_id, "event_date": event_date})
    )
    return warehouse


@pytest.fixture
def rows_shuffled(capsys):
    """Return a function that runs a query and sums the shuffle row counts reported in its final plan."""

    def count_shuffled_rows(df):
        df.collect()
        df.explain("formatted")
        return sum(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
                ),
            )
        )

    return count_shuffled_rows


# The 20 kB broadcast threshold is above Spark's size estimate for the customer IDs but below their actual size.
@pytest.mark.parametrize(
    "broadcast_bound, task_size", [("20k", {}), ("-1", ONE_DAY_PER_TASK_CONF)]
)
def test_gate_preaggregates_usage_before_shuffle(
    spark, loaded, rows_shuffled, monkeypatch, broadcast_bound, task_size
):
    shuffle_row_counts = []

    def spy_run_checks(session, checks, original_run_checks=gate.run_checks):
        shuffle_row_counts.extend(
            rows_shuffled(session.sql(check.sql)) for check in checks
        )
        return original_run_checks(session, checks)

    monkeypatch.setattr(gate, "run_checks", spy_run_checks)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bound, **task_size}
    ):
        results = gate.run_quality_gate(loaded)
    assert [result.value for result in results] == [
        N_CUSTOMERS,
        1,
        N_CUSTOMERS * N_DAYS,
        1,
    ]
    assert N_CUSTOMERS <= max(shuffle_row_counts) < 5 * N_CUSTOMERS


def test_snapshot_preaggregates_usage_before_shuffle(
    spark, loaded, rows_shuffled, monkeypatch
):
    shuffle_row_counts = []

    def spy_feature_snapshots(
        *args, original_feature_snapshots=refresh.feature_snapshots
    ):
        shuffle_row_counts.append(rows_shuffled(original_feature_snapshots(*args)))
        return original_feature_snapshots(*args)

    monkeypatch.setattr(refresh, "feature_snapshots", spy_feature_snapshots)
    with settings(spark, ONE_DAY_PER_TASK_CONF):
        settings_before = spark.conf.getAll
        refresh.refresh_snapshots(loaded, [T])
        assert spark.conf.getAll == settings_before
    expected = [
        (T, f"C{i}", 10.0, 1.0, N_DAYS, 20.0, N_DAYS) for i in range(N_CUSTOMERS)
    ]
    assert_rows_equal(loaded.features.read(), expected)
    assert N_CUSTOMERS <= sum(shuffle_row_counts) < 4 * N_CUSTOMERS


@pytest.mark.parametrize(
    "usage_ids, status",
    [(["A"], "OK"), (["A", None], "FAIL"), (["A "], "FAIL"), ([], "OK")],
)
def test_referential_integrity_check_does_not_match_null_customer_ids(
    spark, warehouse, usage_ids, status
):
    customers_df = customers(
        spark, A={}, again={"customer_id": "A"}, nameless={"customer_id": None}, idle={}
    )
    warehouse.customers.replace(customers_df)
    warehouse.usage.replace(
        usage(
            spark, *((customer_id, 0, 10, 1, False, None) for customer_id in usage_ids)
        )
    )
    with pytest.raises(
        gate.QualityGateFailedError, match="customers_unique_id"
    ) as exc_info:
        gate.run_quality_gate(warehouse)
    statuses = {result.check.name: result.status for result in exc_info.value.results}
    assert statuses["events_reference_known_customers"] == status

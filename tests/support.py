"""Shared test data builders and assertion helpers."""

import math
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from churnledger import schemas
from churnledger.models.trees import BoostingConfig
from churnledger.rules import CHURN_LABEL, LATE_PAYMENT_LABEL
from churnledger.runtime import create_small_dataframe
from churnledger.sources.customer_files import HEADERS
from tests.awkward_tables import TABLES

T = date(2026, 6, 15)
HEADER_LINE = ",".join(HEADERS.values())
SMALL_BOOSTING_CONFIG = BoostingConfig(trees=5)


def day(offset):
    return T + timedelta(days=offset)


def table(spark, schema, *records, **defaults):
    """Build a DataFrame from dicts. Missing columns fall back to ``defaults``, then to null."""
    return create_small_dataframe(
        spark,
        [
            [(defaults | record).get(name) for name in schema.names]
            for record in records
        ],
        schema,
    )


def usage(spark, *rows):
    """Build a usage DataFrame from (customer ID, days after T, data MB, voice minutes, billing flag, days to pay) tuples."""
    return create_small_dataframe(
        spark,
        [
            (
                customer_id,
                None if offset is None else day(offset),
                data_mb,
                voice_minutes,
                0,
                is_bill,
                days_to_pay,
            )
            for customer_id, offset, data_mb, voice_minutes, is_bill, days_to_pay in rows
        ],
        schemas.USAGE,
    )


def customers(spark, **overrides_by_id):
    """Build a customers DataFrame from default attributes and per-customer overrides."""
    records = (
        {"customer_id": customer_id, **overrides}
        for customer_id, overrides in overrides_by_id.items()
    )
    numeric_defaults = {
        "senior_citizen": 0,
        "tenure": 12,
        "monthly_charges": 50.0,
        "total_charges": 600.0,
    }
    return table(
        spark,
        schemas.CUSTOMERS,
        *records,
        contract="One year",
        payment_method="Card",
        churn="No",
        **numeric_defaults,
    )


def customer_line(customer_id, churn="No"):
    return f"{customer_id},Female,0,Yes,No,12,One year,Card,50.0,600.0,{churn}"


def make_synthetic_training_df(spark, n_rows, seed=0):
    """Generate training data where churn depends on contract type and late payment depends on mean payment delay."""
    rng = np.random.default_rng(seed)
    contract = rng.choice(["Month-to-month", "One year", None], n_rows)
    delay = rng.exponential(6, n_rows)
    columns = {
        "customer_id": [f"C{i:05}" for i in range(n_rows)],
        "avg_data_usage_mb_30d": rng.gamma(4, 350, n_rows),
        "avg_voice_minutes_30d": rng.gamma(3, 15, n_rows),
        "billing_events_90d": rng.integers(1, 6, n_rows, "int32"),
        "avg_days_to_pay_90d": delay,
        "late_payment_count_90d": rng.integers(0, 3, n_rows, "int32"),
        "tenure": rng.integers(0, 72, n_rows, "int32"),
        "monthly_charges": rng.uniform(20, 120, n_rows),
        "total_charges": np.full(n_rows, 0.1),
        "senior_citizen": rng.integers(0, 2, n_rows, "int32"),
        "contract": contract,
        "payment_method": rng.choice(
            ["Card", "Cheque", "Barter"], n_rows, p=[0.6, 0.39, 0.01]
        ),
        CHURN_LABEL: (
            rng.random(n_rows) < np.where(contract == "Month-to-month", 0.85, 0.05)
        ).astype("int32"),
        LATE_PAYMENT_LABEL: (
            rng.random(n_rows) < np.where(delay > 8, 0.85, 0.05)
        ).astype("int32"),
    }
    return spark.createDataFrame(pd.DataFrame(columns)).checkpoint()


def pairwise_auc(scores, labels):
    """Compute the exact AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


# Disable automatic broadcast joins and partition coalescing so small tables exercise large-table query plans.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def connect_duckdb(folder):
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, tolerating floating-point differences caused by summation order."""
    actual, expected = (
        sorted(_collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df, folder, sql):
    expected = connect_duckdb(folder).sql(sql)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def _collect_tuples(rows):
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

"""Tests for data loading, the quality gate and the gated refresh."""

import csv
from dataclasses import replace
from datetime import date
from math import nan

import pandas as pd
import pytest
from pyspark.errors import AnalysisException, DateTimeException
from pyspark.sql.functions import lit

from churnledger.operators.quality import Check
from churnledger.plans.gate import QualityGateFailedError
from churnledger.plans.late_data import apply_feed
from churnledger.plans.loading import SourcePaths, load_usage
from churnledger.plans.refresh import backfill, run_gated_refresh
from churnledger.plans.report import write_weekly_report
from churnledger.schemas import FEED
from tests.support import (
    HEADER_LINE,
    T,
    assert_rows_equal,
    customer_line,
    day,
    table,
    usage,
)


@pytest.fixture
def deliver(spark, tmp_path):
    def write_sources(customer_ids, usage_ids):
        (tmp_path / "customers.csv").write_text(
            "\n".join([HEADER_LINE, *map(customer_line, customer_ids)])
        )
        usage_df = usage(
            spark, *((customer_id, 0, 10, 1, True, 20) for customer_id in usage_ids)
        )
        usage_df.write.mode("overwrite").parquet(str(tmp_path / "usage"))
        return SourcePaths(str(tmp_path / "customers.csv"), str(tmp_path / "usage"))

    return write_sources


def test_refresh_is_idempotent(warehouse, deliver):
    for _ in range(2):
        refresh = run_gated_refresh(warehouse, deliver("ABC", "AAB"), T)
        assert [(result.status, result.value) for result in refresh.checks] == [
            ("OK", n) for n in (3, 1, 3, 1)
        ]
        assert refresh.n_rows == 2
        assert_rows_equal(
            refresh.snapshot,
            [(T, "A", 10.0, 1.0, 2, 20.0, 2), (T, "B", 10.0, 1.0, 1, 20.0, 1)],
        )


@pytest.mark.parametrize(
    "customer_ids, usage_ids, failures",
    [
        ("AA", "A", ["customers_unique_id"]),
        (["A", ""], "A", ["customers_unique_id"]),
        ("A", "Aa", ["events_reference_known_customers"]),
        ("A", ["A", None], ["events_reference_known_customers"]),
        ("", "", ["customers_nonempty", "events_nonempty"]),
    ],
)
def test_failed_gate_leaves_features_unchanged(
    warehouse, deliver, customer_ids, usage_ids, failures
):
    snapshot_before = run_gated_refresh(
        warehouse, deliver("XY", "XY"), T
    ).snapshot.collect()

    with pytest.raises(QualityGateFailedError, match=failures[0]) as exc_info:
        run_gated_refresh(warehouse, deliver(customer_ids, usage_ids), T)

    assert len(exc_info.value.results) == 4
    assert [
        (result.check.name, result.status) for result in exc_info.value.failures
    ] == [(n, "FAIL") for n in failures]
    assert warehouse.customers.read().count() == len(customer_ids)
    assert_rows_equal(warehouse.features.read(), snapshot_before)


def test_extra_checks_block_only_if_critical(warehouse, deliver):
    sources = deliver("A", "A")
    row_count_sql = "SELECT count(*) FROM raw_usage_events"
    assert (
        run_gated_refresh(
            warehouse, sources, T, [Check("many", row_count_sql, 10, critical=False)]
        ).n_rows
        == 1
    )
    with pytest.raises(QualityGateFailedError, match="many"):
        run_gated_refresh(warehouse, sources, T, [Check("many", row_count_sql, 10)])


def test_failed_gate_blocks_backfill_and_feed(spark, warehouse, deliver):
    run_gated_refresh(warehouse, deliver("A", "A"), T)
    assert backfill(warehouse, [day(-1), day(1)]) == {day(-1): 0, day(1): 1}
    with pytest.raises(QualityGateFailedError):
        run_gated_refresh(warehouse, deliver("A", "AB"), T)
    with pytest.raises(QualityGateFailedError):
        backfill(warehouse, [day(2)])
    with pytest.raises(QualityGateFailedError):
        apply_feed(warehouse, table(spark, FEED))
    assert warehouse.features.dates() == [day(-1), T, day(1)]


def test_failed_extra_check_or_incomplete_load_blocks_later_runs(
    warehouse, deliver, tmp_path
):
    sources = deliver("A", "A")
    with pytest.raises(QualityGateFailedError):
        run_gated_refresh(warehouse, sources, T, [Check("never", "SELECT 0")])
    with pytest.raises(QualityGateFailedError, match="never"):
        backfill(warehouse, [T])
    with pytest.raises(AnalysisException):
        run_gated_refresh(
            warehouse, replace(sources, usage_parquet=str(tmp_path / "missing")), T
        )
    with pytest.raises(QualityGateFailedError, match="not checked"):
        write_weekly_report(warehouse, T, warehouse.report_path(T))


def test_multiline_csv_passes_gate(warehouse, deliver):
    sources = deliver("AB", "AB")
    with open(sources.customers_csv, "w", newline="") as file:
        notes_by_line = {
            HEADER_LINE: "note",
            customer_line("A"): "called\ntwice",
            customer_line("B"): "",
        }
        csv.writer(file, lineterminator="\n").writerows(
            [*line.split(","), note] for line, note in notes_by_line.items()
        )
    assert run_gated_refresh(warehouse, replace(sources, multiline=True), T).n_rows == 2
    assert warehouse.rejected_lines.read().isEmpty()


def test_load_rejects_export_with_missing_column(spark, warehouse, deliver, tmp_path):
    load_usage(warehouse, deliver("A", "A").usage_parquet)
    usage(spark).drop("sms_count").write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(ValueError, match="sms_count"):
        load_usage(warehouse, str(tmp_path / "narrow"))
    assert warehouse.usage.read().count() == 1


def test_cast_failure_during_load_preserves_existing_usage(
    spark, warehouse, deliver, tmp_path
):
    load_usage(warehouse, deliver("A", "A").usage_parquet)
    warehouse.usage.read().withColumn("event_date", lit("n/a")).write.parquet(
        str(tmp_path / "unreadable")
    )
    with pytest.raises(DateTimeException):
        load_usage(warehouse, str(tmp_path / "unreadable"))
    assert warehouse.usage.read().count() == 1


@pytest.mark.parametrize("unit", ["ms", "us", "ns"])
def test_loads_pandas_export_at_any_timestamp_precision(warehouse, tmp_path, unit):
    timestamps = pd.to_datetime(
        ["2026-06-15 23:59:59.999", "1969-12-31 12:00:00.000", None]
    ).as_unit(unit)
    usage_metrics = {
        "data_usage_mb": 1.5,
        "voice_minutes": 2,
        "sms_count": 3,
        "days_to_pay": nan,
    }
    usage_pdf = pd.DataFrame(
        {
            "event_date": timestamps,
            **usage_metrics,
            "is_billing_event": False,
            "customer_id": "A",
        }
    )
    usage_pdf.to_parquet(tmp_path / "usage.parquet")
    load_usage(warehouse, str(tmp_path / "usage.parquet"))
    expected = [
        ("A", event_date, 1.5, 2.0, 3, False, None)
        for event_date in (T, date(1969, 12, 31), None)
    ]
    assert_rows_equal(warehouse.usage.read(), expected)

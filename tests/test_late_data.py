"""Tests for merging the late-arriving usage feed and restating snapshots."""

from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from churnledger import schemas
from churnledger.operators.features import feature_snapshots
from churnledger.plans.late_data import merge_feed, restate_snapshots
from churnledger.plans.refresh import refresh_snapshots
from churnledger.sources import files
from churnledger.sources.dataset import Dataset
from churnledger.sources.tables import DatePartitionedTable
from churnledger.sources.usage_files import read_feed_export
from tests.support import T, assert_rows_equal, customers, day, table, usage

EXPECTED_MERGED_ROWS = [
    ("A", T, 20.0),
    ("A", T, 21.0),
    ("A", day(1), 30.0),
    ("A", day(-1), 3.0),
    ("A", None, 4.0),
    ("B", T, 5.0),
]


@pytest.fixture
def merge(spark, warehouse):
    history = [("A", 0, 1), ("A", 0, 2), ("A", -1, 3), ("A", None, 4), ("B", 0, 5)]
    warehouse.usage.replace(usage(spark, *((*row, 0, False, None) for row in history)))
    early = datetime(2026, 8, 1)
    late = datetime(2026, 8, 2)
    columns = ("feed_id", "received_at", "customer_id", "event_date", "data_usage_mb")
    feed_rows = [
        (1, late, "A", T, 20),
        (1, late, "A", T, 20),
        (2, late, "A", T, 21),
        (3, early, "A", T, 10),
        (4, early, "A", day(1), 30),
        (5, late, "a", T, 0),
        (6, late, None, T, 0),
        (7, late, "B", None, 0),
    ]
    feed_df = table(
        spark,
        schemas.FEED,
        *(dict(zip(columns, row, strict=True)) for row in feed_rows),
    )
    return lambda: merge_feed(warehouse, feed_df, customers(spark, A={}, B={}))


def read_stored_usage(warehouse):
    return warehouse.usage.read().select("customer_id", "event_date", "data_usage_mb")


def test_latest_batch_replaces_all_rows_for_customer_and_date(warehouse, merge):
    untouched_files = warehouse.usage.read_dates([day(-1)]).inputFiles()
    assert_rows_equal(merge().changes, [("A", 1, 1)])
    assert_rows_equal(read_stored_usage(warehouse), EXPECTED_MERGED_ROWS)
    assert warehouse.usage.read_dates([day(-1)]).inputFiles() == untouched_files
    rejected_df = warehouse.unusable_feed.read().select("feed_id", "verdict")
    assert_rows_equal(
        rejected_df,
        [(5, "unknown_customer"), (6, "missing_customer"), (7, "missing_date")],
    )


def test_merge_is_idempotent(warehouse, merge):
    merge()
    merge()
    assert_rows_equal(read_stored_usage(warehouse), EXPECTED_MERGED_ROWS)


def test_merge_retry_recovers_from_partial_write(warehouse, merge, monkeypatch):
    def truncate_partition_and_fail(self, df, overwrite_mode):
        df.limit(0).drop("event_date").write.mode("overwrite").parquet(
            f"{self.path}/event_date={T}"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "_write", truncate_partition_and_fail)
        merge()
    merge()
    assert_rows_equal(read_stored_usage(warehouse), EXPECTED_MERGED_ROWS)


def test_merge_retry_recovers_from_interrupted_file_move(warehouse, merge, monkeypatch):
    def move_and_fail(*args, move=files.move):
        move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_and_fail)
        merge()
    merge()
    assert_rows_equal(read_stored_usage(warehouse), EXPECTED_MERGED_ROWS)


def test_unchanged_row_is_written_once(merge, monkeypatch):
    write_counts = []

    def count_and_write(writer, path, write=DataFrameWriter.parquet):
        write_counts.append(writer._df.where("data_usage_mb = 5").count())
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    merge()
    assert sum(write_counts) == 1


def test_restated_feature_table_matches_full_recompute(spark, warehouse, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    dates = [day(-200), day(-100), T, day(50)]
    warehouse.usage.replace(dataset.usage())
    refresh_snapshots(warehouse, dates)
    for _ in range(2):
        restated_df = restate_snapshots(
            warehouse, merge_feed(warehouse, dataset.feed(), dataset.customers())
        )
        assert {row.as_of_date for row in restated_df.collect()} == {T, day(50)}
        assert_rows_equal(
            warehouse.features.read(), feature_snapshots(warehouse.usage.read(), dates)
        )


def test_merge_accepts_pandas_feed_and_rejects_null_received_at(
    spark, warehouse, tmp_path
):
    received_at = pd.to_datetime(
        ["2026-08-01 10:00:00.000002", "2026-08-01 10:00:00.000001", None]
    ).as_unit("ns")
    feed_pdf = usage(
        spark, *(("A", 0, usage_mb, 0, False, None) for usage_mb in (1, 2, 3))
    ).toPandas()
    feed_pdf.assign(feed_id=[1, 2, 3], received_at=received_at).to_parquet(
        tmp_path / "feed.parquet"
    )
    merge_feed(
        warehouse,
        read_feed_export(spark, str(tmp_path / "feed.parquet")),
        customers(spark, A={}),
    )
    assert_rows_equal(read_stored_usage(warehouse), [("A", T, 1.0)])
    assert_rows_equal(
        warehouse.unusable_feed.read().select("feed_id", "verdict"),
        [(3, "missing_date")],
    )


def test_merge_accepts_event_date_with_mistyped_year(spark, warehouse):
    row = {
        "feed_id": 1,
        "received_at": datetime(2026, 8, 1),
        "customer_id": "A",
        "event_date": date(226, 8, 1),
    }
    for expected_changes in [("A", 0, 1), ("A", 1, 0)]:
        result = merge_feed(
            warehouse, table(spark, schemas.FEED, row), customers(spark, A={})
        )
        assert_rows_equal(result.changes, [expected_changes])
        assert_rows_equal(read_stored_usage(warehouse), [("A", date(226, 8, 1), None)])

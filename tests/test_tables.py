"""Tests for stored tables: date partition overwrites, key validation, and recovery from interrupted writes."""

from pathlib import Path

import pytest

from churnledger import schemas
from churnledger.sources.tables import (
    DatePartitionedTable,
    KeyViolationError,
    IncompleteRewriteError,
)
from tests.support import T, assert_rows_equal, day, settings, table, usage


def make_snapshots_df(spark, *rows):
    columns = ("as_of_date", "customer_id", "billing_events_90d")
    return table(
        spark,
        schemas.SNAPSHOTS,
        *(dict(zip(columns, row, strict=True)) for row in rows),
    )


def stored(features):
    return features.read().select("as_of_date", "customer_id", "billing_events_90d")


@pytest.fixture
def features(spark, warehouse):
    warehouse.features.replace_dates(
        make_snapshots_df(spark, (T, "A", 1), (T, "B", 1), (day(1), "A", 1)),
        [T, day(1)],
    )
    return warehouse.features


def test_table_is_empty_with_expected_schema_before_first_write(warehouse):
    assert warehouse.features.read().schema == schemas.SNAPSHOTS
    assert warehouse.features.read().isEmpty()
    assert warehouse.features.dates() == []


def test_replace_dates_preserves_other_partitions(spark, features):
    for _ in range(2):
        features.replace_dates(make_snapshots_df(spark, (T, "C", 2)), [T])
    assert features.read().schema == schemas.SNAPSHOTS
    assert_rows_equal(stored(features), [(T, "C", 2), (day(1), "A", 1)])


def test_replace_dates_clears_partitions_with_no_new_rows(spark, features):
    dates = [T, day(1), day(2)]
    features.replace_dates(make_snapshots_df(spark, (day(1), "Z", 2)), dates)
    assert features.row_counts(dates) == {T: 0, day(1): 1, day(2): 0}
    assert features.dates() == dates


@pytest.mark.parametrize(
    "rows",
    [[(T, None, 2)], [(T, "A", 2), (T, "A", 3)], [(None, "A", 2)], [(day(1), "A", 2)]],
)
def test_invalid_keys_raise_and_leave_table_unchanged(spark, features, rows):
    rows_before = stored(features).collect()
    with pytest.raises(KeyViolationError):
        features.replace_dates(make_snapshots_df(spark, (T, "fine", 2), *rows), [T])
    assert_rows_equal(stored(features), rows_before)


def test_upsert_inserts_updates_and_deletes_within_scope(spark, features):
    scope_df = make_snapshots_df(spark, (T, "A", 0), (T, "N", 0)).select("customer_id")
    features.upsert(
        make_snapshots_df(spark, (T, "A", 2), (T, "N", 2)), [T, day(1)], scope_df
    )
    assert_rows_equal(stored(features), [(T, "A", 2), (T, "B", 1), (T, "N", 2)])
    assert not [
        path for path in Path(f"{features.path}.staging").iterdir() if path.is_dir()
    ]


def test_interrupted_rewrite_recovers_without_data_loss(spark, features, monkeypatch):
    def truncate_partition_and_fail(self, rows, overwrite_mode):
        rows.limit(0).drop("as_of_date").write.mode("overwrite").parquet(
            f"{self.path}/as_of_date={T}"
        )
        raise InterruptedError

    updates_df = make_snapshots_df(spark, (T, "A", 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "_write", truncate_partition_and_fail)
        features.upsert(updates_df, [T], updates_df.select("customer_id"))
    with pytest.raises(IncompleteRewriteError):
        features.read()

    features.upsert(updates_df, [T], updates_df.select("customer_id"))
    assert_rows_equal(stored(features), [(T, "A", 2), (T, "B", 1), (day(1), "A", 1)])


def test_partial_files_from_interrupted_refresh_are_overwritten(spark, features):
    # Simulate a partial write with a deliberately corrupt Parquet file.
    Path(f"{features.path}/as_of_date={T}/part-half-written.parquet").write_text("PAR1")
    features.replace_dates(make_snapshots_df(spark, (T, "A", 2)), [T])
    assert_rows_equal(stored(features), [(T, "A", 2), (day(1), "A", 1)])


def test_full_replace_drops_old_partitions_despite_dynamic_overwrite_mode(
    spark, warehouse
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for offset in (0, None):
            warehouse.usage.replace(usage(spark, ("A", offset, 1, 1, False, None)))
    assert_rows_equal(warehouse.usage.read(), [("A", None, 1.0, 1.0, 0, False, None)])


def test_amendments_affect_only_target_customers_and_date_and_are_compacted(
    spark, features
):
    scope_df = make_snapshots_df(spark, (T, "A", 0), (T, "N", 0)).select("customer_id")
    base_files = features.read().inputFiles()
    for version in range(2, 8):
        rows = [(T, "A" if version % 2 else "N", version)]
        features.amend(make_snapshots_df(spark, *rows), T, scope_df)
        assert_rows_equal(stored(features), [*rows, (T, "B", 1), (day(1), "A", 1)])
        assert (set(base_files) <= set(features.read().inputFiles())) == (version < 6)

    features.replace_dates(make_snapshots_df(spark, (T, "A", 9)), [T])
    assert_rows_equal(stored(features), [(T, "A", 9), (day(1), "A", 1)])

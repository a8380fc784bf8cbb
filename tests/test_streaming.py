"""Tests that streaming results do not depend on arrival order, batching, or a failure between write and commit."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from churnledger.queries import streams, streams_sql
from churnledger.queries.catalog import queries_by_name
from churnledger.runtime import create_small_dataframe
from churnledger.schemas import BIGINT, STRING, schema
from churnledger.sources.dataset import Dataset
from churnledger.streaming.job import STATE_SETTINGS, StreamJob
from churnledger.streaming.sinks import UpsertTable, aggregate_by_key
from churnledger.streaming.usage_jobs import RepeatLateAlerts
from tests.awkward_tables import generate_edge_case_tables, write_part, write_tables
from tests.support import T, assert_matches_sql, assert_rows_equal, day, settings

STREAMED_TABLES = {
    "stream_usage_ingest": ["usage_feed"],
    "stream_usage_upsert": ["usage_feed"],
    "stream_quality_monitor": ["usage_feed"],
    "stream_risk_scores": ["usage_feed"],
    "stream_feature_snapshot": ["usage_events"],
    "stream_usage_windows": ["usage_events"],
    "stream_repeat_late_alerts": ["usage_events"],
    "stream_activity_spells": ["usage_events"],
    "stream_score_outcomes": ["score_log", "usage_events"],
}


def midnight(offset):
    return datetime.fromordinal(day(offset).toordinal())


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_batches_with_replay_match_batch_result(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=1)
    streamed_tables = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    data_dir = write_tables(tmp_path / "data", tables)

    def deliver_and_run(part):
        for table, rows in streamed_tables.items():
            write_part(tmp_path / "data", table, rows[part::3], f"arrival-{part}")
        return queries_by_name()[name](spark, data_dir, folder=str(tmp_path / "job"))

    def register_failing_sink(
        writer, write_batch, original_foreach_batch=DataStreamWriter.foreachBatch
    ):
        def write_and_fail_before_commit(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        return original_foreach_batch(writer, write_and_fail_before_commit)

    deliver_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", register_failing_sink)
        deliver_and_run(1)
    assert_matches_sql(
        deliver_and_run(2), data_dir, getattr(streams_sql, f"{name.upper()}_SQL")
    )


def test_late_arriving_row_merges_two_activity_spells(spark, tmp_path):
    def deliver_and_run(part, *offsets):
        write_part(
            tmp_path,
            "usage_events",
            [("A", midnight(offset), *[None] * 5) for offset in offsets],
            part,
        )
        return streams.stream_activity_spells(
            spark, str(tmp_path), str(tmp_path / "job")
        )

    assert_rows_equal(
        deliver_and_run(0, 0, 7, 15),
        [("A", T, day(7), 2, 2), ("A", day(15), day(15), 1, 1)],
    )
    assert_rows_equal(deliver_and_run(1, 7, 8), [("A", T, day(15), 4, 5)])


def test_correction_removes_score_and_stale_delivery_does_not_restore_it(
    spark, tmp_path
):
    bill = ("A", midnight(0), 1.0, 1.0, 1, True, 3.0)
    tables = {
        "subscribers": [("A", None, 0, None, None, 1, None, None, 1.0, "1", None)],
        "usage_events": [bill],
        "scorecard_terms": [(1, "churn_label", "intercept", None, 0.0)],
    }
    data_dir = write_tables(tmp_path, tables)

    def deliver_and_run(feed_id, received_day, row):
        write_part(
            tmp_path,
            "usage_feed",
            [(feed_id, datetime(2026, 8, received_day), *row)],
            f"feed-{feed_id}",
        )
        return streams.stream_risk_scores(spark, data_dir, T, str(tmp_path / "job"))

    expected_scores = [(T, "A", "churn_label", 0.5)]
    assert_rows_equal(deliver_and_run(1, 1, ("stranger", *bill[1:])), expected_scores)
    assert_rows_equal(deliver_and_run(2, 5, (*bill[:-2], False, None)), [])
    assert_rows_equal(deliver_and_run(3, 4, bill), [])
    assert_rows_equal(deliver_and_run(4, 5, bill), expected_scores)


def test_hour_in_session_time_zone_dst_gap_is_preserved(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"usage_feed": [(1, datetime(2026, 3, 8, 2, 30), *[None] * 7)] * 2}
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_rows_equal(
            streams.stream_quality_monitor(spark, data_dir),
            [(datetime(2026, 3, 8, 2), 1, 1, 1, 0, "FAIL")],
        )


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, awkward_dir, tmp_path
):
    streams.stream_usage_upsert(spark, awkward_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None, None]


@pytest.mark.parametrize(
    "rule, repeated_value",
    [
        (aggregate_by_key(F.sum, "key"), sum(range(7))),
        (aggregate_by_key(F.max, "key"), 6),
    ],
)
def test_compaction_and_replays_do_not_change_upsert_table(
    spark, tmp_path, rule, repeated_value
):
    table_schema = schema(key=STRING, value=BIGINT)
    table = UpsertTable(spark, str(tmp_path), table_schema, rule, compact_every=3)
    for batch_id in range(7):
        rows_before = table.read().collect()
        for _ in range(2):
            table.upsert(
                create_small_dataframe(
                    spark, [(None, batch_id), (f"only {batch_id}", 1)], table_schema
                ),
                batch_id,
            )
            assert_rows_equal(table.read(before=batch_id), rows_before)

    assert_rows_equal(
        table.read(),
        [(None, repeated_value), *((f"only {batch_id}", 1) for batch_id in range(7))],
    )
    assert all("generation-6" in path for path in table.read().inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["generation-6"]


def test_long_running_job_picks_up_new_files(spark, tmp_path):
    def deliver_late_bill(offset):
        write_part(
            tmp_path,
            "usage_events",
            [("A", midnight(offset), None, None, None, True, 20.0)],
            offset,
        )
        (tmp_path / f"usage_events.parquet/part-{offset}.parquet").rename(
            source_dir / f"{offset}.parquet"
        )

    source_dir = tmp_path / "data/usage_events.parquet"
    source_dir.mkdir(parents=True)
    job = RepeatLateAlerts(spark, str(tmp_path / "job"))
    query = job.start(
        Dataset(spark, str(source_dir.parent)).as_streams().usage(),
        every="100 milliseconds",
    )
    try:
        for offset in (90, 0, 181):
            deliver_late_bill(offset)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [("A", day(90), T, 1, 20.0)])


def test_rejects_folder_reuse_for_different_date_or_job(spark, empty_dir, tmp_path):
    streams.stream_feature_snapshot(spark, empty_dir, T, str(tmp_path))
    with pytest.raises(ValueError, match="use a new folder"):
        streams.stream_feature_snapshot(spark, empty_dir, day(1), str(tmp_path))
    with pytest.raises(ValueError, match="use a new folder"):
        streams.stream_activity_spells(spark, empty_dir, str(tmp_path))


def test_bill_that_changes_no_outcome_does_not_rewrite_scores(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"score_log": [(1, "A", "late_payment_label", "v1", T, 0.5)]}
    )
    for offset in (31, 9, 10, 8):
        write_part(
            tmp_path,
            "usage_events",
            [("A", midnight(offset), None, None, None, True, 20.0)],
            f"bill-{offset}",
        )
        outcomes_df = streams.stream_score_outcomes(
            spark, data_dir, str(tmp_path / "job")
        )
    assert_rows_equal(outcomes_df, [(1, "A", T, 0.5, day(8), 1)])
    written_df = spark.read.schema("score_id bigint, first_late_day date").parquet(
        *outcomes_df.inputFiles()
    )
    assert_rows_equal(written_df, [(1, None), (None, day(9)), (None, day(8))])


def test_backlog_is_processed_in_multiple_batches(spark, awkward_dir, tmp_path):
    alerts_df = RepeatLateAlerts(spark, str(tmp_path)).catch_up(
        Dataset(spark, awkward_dir).as_streams(1).usage()
    )
    assert (tmp_path / "checkpoint/commits/1").exists()
    assert_matches_sql(
        alerts_df, awkward_dir, streams_sql.STREAM_REPEAT_LATE_ALERTS_SQL
    )


def measure_row_io(spark, action):
    """Return the number of records all tasks read from and wrote to files during ``action``, using executor metrics."""
    executor_metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )

    def get_record_counts():
        return [
            executor_metrics.metricRegistry().counter(name).getCount()
            for name in ("recordsRead", "recordsWritten")
        ]

    counts_before = get_record_counts()
    action()
    return [
        after - before
        for after, before in zip(get_record_counts(), counts_before, strict=True)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_feature_snapshot",
        "stream_activity_spells",
        "stream_repeat_late_alerts",
        "stream_score_outcomes",
        "stream_risk_scores",
    ],
)
def test_single_customer_batch_io_is_independent_of_history_size(
    spark, tmp_path, monkeypatch, name
):
    def catch_up_without_reading_result(job, *inputs):
        job.start(*inputs).awaitTermination()
        return spark.range(0)

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_without_reading_result)
    monkeypatch.setattr("churnledger.streaming.sinks._PAGE_ROWS", 100)

    def make_bill(customer_id, offset):
        return (customer_id, midnight(offset), 1.0, 1.0, 1, True, 20.0)

    def measure_incremental_io(n_other_customers):
        data_dir = tmp_path / str(n_other_customers)
        customer_ids = ["A", *(f"C{i}" for i in range(n_other_customers))]
        tables = {
            "subscribers": [
                (customer_id, None, 0, None, None, 1, None, None, 1.0, "1", None)
                for customer_id in customer_ids
            ],
            "usage_events": [
                make_bill(customer_id, offset)
                for customer_id in customer_ids
                for offset in (40, 41)
            ],
            "usage_feed": [
                (i, midnight(50), *make_bill(customer_id, 42))
                for i, customer_id in enumerate(customer_ids)
            ],
            "score_log": [
                (i, customer_id, "late_payment_label", "v1", day(30), 0.5)
                for i, customer_id in enumerate(customer_ids)
            ],
            "scorecard_terms": [(1, "churn_label", "intercept", None, 0.0)],
        }
        run_query = partial(
            queries_by_name()[name],
            spark,
            write_tables(data_dir, tables),
            folder=str(data_dir / "job"),
        )
        run_query()
        write_part(data_dir, "usage_events", [make_bill("A", 39)], "later")
        write_part(
            data_dir, "usage_feed", [(-1, midnight(51), *make_bill("A", 40))], "later"
        )
        return measure_row_io(spark, run_query)

    small_history_io = measure_incremental_io(2_000)
    large_history_io = measure_incremental_io(20_000)
    assert min(small_history_io) > 0 and large_history_io == small_history_io

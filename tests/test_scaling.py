"""Tests for the properties that keep jobs fast and safe on large, skewed tables."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from churnledger.operators import feed, joins, ordering
from churnledger.operators.features import (
    TOTALS_SCHEMA,
    feature_snapshot,
    feature_snapshots,
    features_from_totals,
)
from churnledger.operators.feed import (
    get_unchanged_rows_and_change_counts,
    with_first_seen_markers,
)
from churnledger.operators.kpis import compute_operations_kpis
from churnledger.queries.catalog import queries_by_name
from churnledger.runtime import collect_at_most, get_shared_folder
from churnledger.schemas import DATE, STRING, schema
from churnledger.sources.dataset import Dataset
from tests.awkward_tables import write_tables
from tests.support import (
    LARGE_TABLE_CONF,
    T,
    assert_rows_equal,
    customers,
    day,
    settings,
    table,
    usage,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows are identical and a tenth have a null join key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 10 != 1, (row_id % 501).cast("string")
    )
    return spark.range(20_000, numPartitions=64).select(
        key.alias("key"), when(row_id % 2 == 1, row_id).alias("value")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(400).select(
        when(col("id") == 0, "hot").otherwise(col("id").cast("string")).alias("key")
    )


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def largest_partition_fraction(df, partition_col):
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("overrides", [{}, LARGE_TABLE_CONF])
def test_lookup_join_matches_plain_join(spark, facts, lookup, how, overrides):
    with settings(spark, overrides):
        assert_rows_equal(
            joins.lookup_join(facts, lookup, ["key"], how),
            facts.join(lookup, "key", how),
        )


def test_salting_spreads_identical_rows_across_partitions(spark, facts, lookup):
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            largest_partition_fraction(facts.join(lookup, "key"), spark_partition_id())
            > 0.5
        )
        assert (
            largest_partition_fraction(
                joins.lookup_join(facts, lookup, ["key"]), spark_partition_id()
            )
            < 0.25
        )


def test_salt_ignores_doubles_that_may_differ_on_retry(spark, facts, lookup):
    def get_partition_assignments(mean):
        joined_df = joins.lookup_join(
            facts.withColumn("mean", lit(mean)), lookup, ["key"]
        )
        return joined_df.select("key", "value", spark_partition_id())

    with settings(spark, LARGE_TABLE_CONF):
        assert_rows_equal(
            get_partition_assignments(0.1 + 0.2), get_partition_assignments(0.3)
        )


def test_pooled_account_bill_counts_do_not_overflow(spark, warehouse):
    day_totals = {
        "as_of_date": T,
        "customer_id": "A",
        "event_date": T,
        "bill_count": 2**35,
        "late_count": 2**33,
    }
    totals_df = table(
        spark,
        schema(TOTALS_SCHEMA, as_of_date=DATE, customer_id=STRING, event_date=DATE),
        day_totals,
    )
    warehouse.features.replace_dates(features_from_totals(totals_df), [T])
    assert (
        compute_operations_kpis(warehouse.features.read(), customers(spark, A={}))
        .first()
        .total_late_payments_90d
        == 2**33
    )


def test_lookup_is_broadcast_only_within_size_limit(
    facts, lookup, monkeypatch, plan_of
):
    assert "_salt" not in plan_of(joins.lookup_join(facts, lookup, ["key"]))
    assert joins.prefilter(facts, lookup).count() < facts.count()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert "_salt" in plan_of(joins.lookup_join(facts, lookup, ["key"]))
    assert joins.prefilter(facts, lookup) is facts


@pytest.mark.parametrize("max_bytes", [1, 4000])
def test_split_join_candidates_preserves_rows_and_matches_at_any_filter_size(
    facts, lookup, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    candidates_df, unmatched_df = joins.split_join_candidates(facts, lookup)
    assert_rows_equal(candidates_df.union(unmatched_df), facts)
    assert unmatched_df.join(lookup, "key").isEmpty()


def test_stored_rows_are_prefiltered_when_corrections_exceed_broadcast_limit(
    spark, monkeypatch
):
    stored_rows = [
        (f"C{i}", offset, 1, 1, False, None)
        for i in range(1000)
        for offset in (0, 1, 2, None)
    ]
    corrected_rows = [row for row in stored_rows[::13] if row[1] is not None]
    join_input_counts = []

    def count_and_join(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return joins.lookup_join(df, *args, **kwargs)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 4000)
    monkeypatch.setattr(feed, "lookup_join", count_and_join)
    unchanged_df, changes_df = get_unchanged_rows_and_change_counts(
        usage(spark, *stored_rows),
        usage(spark, *corrected_rows, ("new", 0, 1, 1, False, None)),
    )
    assert_rows_equal(
        unchanged_df, usage(spark, *set(stored_rows) - set(corrected_rows))
    )
    assert_rows_equal(
        changes_df, [("new", 0, 1), *((row[0], 1, 0) for row in corrected_rows)]
    )
    assert len(corrected_rows) <= sum(join_input_counts) < 1.5 * len(corrected_rows)


def test_running_totals_and_positions_match_window_functions(spark):
    row_id = col("id")
    df = spark.range(3000).select(
        when(row_id % 3 == 0, row_id % 7).alias("group"),
        F.hash(row_id).alias("x"),
        (row_id % 5).alias("n"),
    )
    group_window = Window.partitionBy("group")
    ordered_window = group_window.orderBy(desc("x"))
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            largest_partition_fraction(
                ordering.with_range_buckets(df, ["group"], ["x"]), col(ordering.SLICE)
            )
            < 0.25
        )
        assert_rows_equal(
            ordering.with_running_totals(df, ["group"], [desc("x")], ["n"]),
            df.select(
                "*",
                F.sum("n").over(ordered_window) - col("n"),
                F.sum("n").over(group_window),
            ),
        )
        assert_rows_equal(
            ordering.with_position(df, ["group"], [desc("x")]),
            df.select(
                "*",
                row_number().over(ordered_window) - 1,
                count("*").over(group_window),
            ),
        )


def test_snapshot_uses_pruned_scan_and_one_shuffle_with_partial_aggregation(
    spark, warehouse, plan_of
):
    warehouse.usage.replace(usage(spark, ("A", 0, 1, 1, False, None)))
    plan = plan_of(feature_snapshot(warehouse.usage.read(), T))
    assert plan.count("Exchange") == 1 and "partial_avg" in plan
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "sms_count" not in plan


def test_multiple_snapshots_share_one_scan_with_date_filter_pushdown(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        feature_snapshots(Dataset(spark, awkward_dir).usage(), map(day, range(30)))
    )
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "GreaterThanOrEqual(event_date" in plan


@pytest.mark.parametrize(
    "name",
    [
        "training_frame",
        "stratified_split",
        "customer_file_diff",
        "customer_day_coverage",
        "narrative_parse",
        "payment_delay_aging",
        "roc_auc",
        "gains_by_decile",
        "model_version_comparison",
        "feature_drift",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, awkward_dir, name, plan_of, monkeypatch
):
    checkpointed_plans = []
    dataframe_class = type(spark.range(0))

    def record_plan_and_checkpoint(df, original_checkpoint=dataframe_class.checkpoint):
        checkpointed_plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", record_plan_and_checkpoint)
    plan = plan_of(queries_by_name()[name](spark, awkward_dir)) + "".join(
        checkpointed_plans
    )
    assert not [
        step
        for step in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
        if step in plan
    ]


def test_score_outcomes_reads_only_usage_within_label_horizons(
    spark, tmp_path, plan_of
):
    scores = [
        (1, "A", "late_payment_label", "v1", T, 0.5),
        (2, "A", "churn_label", "v1", day(-99), 0.5),
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(
            queries_by_name()["score_outcomes"](
                spark, write_tables(tmp_path, {"score_log": scores})
            )
        )
    assert (
        f"GreaterThanOrEqual(event_date,{day(1)}T00:00)" in plan
        and f"LessThan(event_date,{day(31)}T00:00)" in plan
    )


def test_top_n_limits_are_applied_before_shuffle(spark, awkward_dir, plan_of):
    assert "100, Partial" in plan_of(
        queries_by_name()["late_payer_watchlist"](spark, awkward_dir)
    )
    assert "TakeOrderedAndProject(limit=1000" in plan_of(
        queries_by_name()["retention_call_list"](spark, awkward_dir)
    )


def test_redelivered_stream_rows_are_partially_aggregated_before_shuffle(
    spark, tmp_path, plan_of
):
    data_dir = write_tables(
        tmp_path, {"usage_feed": [(1, datetime(2026, 8, 1), *[None] * 7)]}
    )
    assert "partial_min" in plan_of(
        with_first_seen_markers(Dataset(spark, data_dir).as_streams().feed())
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")

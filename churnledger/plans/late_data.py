"""Late-arriving data: merge the usage feed into the raw usage table and restate the affected snapshots."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from churnledger.operators import feed as feeds
from churnledger.operators.features import feature_snapshots
from churnledger.operators.joins import prefilter
from churnledger.plans.gate import run_quality_gate, require_open_gate
from churnledger.rules import DEFAULT_RULES, Rules
from churnledger.runtime import (
    checkpoint,
    collect_distinct_dates,
    run_concurrently,
    create_small_dataframe,
)
from churnledger.schemas import BIGINT, BOOLEAN, SNAPSHOTS, schema
from churnledger.sources.tables import create_copy_session
from churnledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESTATED_SCHEMA = schema(
    SNAPSHOTS, is_new=BOOLEAN, previous_late_payment_count_90d=BIGINT
)


def accept_deliveries(
    warehouse: Warehouse, feed: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the latest valid feed record for each customer-day.

    Rows with a missing date or unknown customer are quarantined in the ``unusable_feed`` table,
    which is overwritten for each feed. As in a full load, metric values are not validated.
    """
    validated_feed = checkpoint(
        feeds.validate_feed_keys(feeds.deduplicate_feed(feed), customers)
    )
    is_valid = col("verdict") == feeds.ACCEPTED
    latest_records, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(
            feeds.get_latest_deliveries(validated_feed.filter(is_valid))
        ),
        lambda: warehouse.unusable_feed.replace(validated_feed.filter(~is_valid)),
    )
    return latest_records


def merge_feed(
    warehouse: Warehouse, feed: DataFrame, customers: DataFrame
) -> feeds.MergeResult:
    """Upsert the feed into the raw usage table, reading and rewriting only the affected date partitions.

    The merge is idempotent, and rerunning it with the same feed completes an interrupted merge.
    Stored rows have no arrival timestamp, so successive feeds must be merged oldest first.
    """
    warehouse.usage.recover()
    updates = accept_deliveries(warehouse, feed, customers)
    dates = collect_distinct_dates(updates, "event_date")
    existing_usage = Warehouse(
        create_copy_session(warehouse.spark), warehouse.folder
    ).usage.read_dates(dates)
    unchanged_usage, change_counts = feeds.get_unchanged_rows_and_change_counts(
        existing_usage, updates
    )
    # Materialize the change counts before the rows they depend on are overwritten.
    change_counts = checkpoint(change_counts)
    warehouse.usage.rewrite(unchanged_usage, updates, dates)
    log.info("merged the feed into %d dates of %s", len(dates), warehouse.usage.path)
    return feeds.MergeResult(warehouse.usage.read(), updates, change_counts)


def restate_snapshots(
    warehouse: Warehouse, merge_result: feeds.MergeResult, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute and upsert only the snapshot rows whose lookback window includes a merged record.

    Afterwards, every stored snapshot matches a full recomputation from the merged usage. Returns the
    recomputed rows (``RESTATED_SCHEMA``), whether or not their values changed.
    """
    features = warehouse.features
    features.recover()
    stale_keys = checkpoint(
        feeds.find_stale_snapshot_keys(merge_result.deliveries, features.dates(), rules)
    )
    dates = collect_distinct_dates(stale_keys, "as_of_date")
    if not dates:
        return create_small_dataframe(warehouse.spark, [], RESTATED_SCHEMA)

    key_cols = ["as_of_date", "customer_id"]
    affected_usage = prefilter(
        merge_result.usage, stale_keys.select("customer_id").distinct()
    )
    previous_snapshots = features.read_dates(dates).select(
        *key_cols,
        lit(False).alias("is_new"),
        col("late_payment_count_90d").alias("previous_late_payment_count_90d")
    )
    restated_snapshots = checkpoint(
        feature_snapshots(affected_usage, dates, rules)
        .join(stale_keys, key_cols, "left_semi")
        .join(previous_snapshots, key_cols, "left")
        .fillna({"is_new": True})
    )
    features.upsert(restated_snapshots, dates, scope=stale_keys)
    log.info("restated snapshot rows on %d dates", len(dates))
    return restated_snapshots


def apply_feed(
    warehouse: Warehouse, feed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the feed and restate snapshots. Runs the quality gate first, as the raw tables may hold rejected data."""
    warehouse.usage.recover()
    require_open_gate(warehouse)
    run_quality_gate(warehouse)
    return restate_snapshots(
        warehouse, merge_feed(warehouse, feed, warehouse.customers.read()), rules
    )

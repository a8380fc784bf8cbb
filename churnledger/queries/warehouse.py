"""Warehouse table maintenance: loading usage, backfilling features, and applying late-arriving data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnledger.functions.predicates import in_lookback
from churnledger.operators.feed import summarize_merge, merge_deliveries
from churnledger.operators.usage_audits import summarize_daily_usage
from churnledger.plans.late_data import accept_deliveries, merge_feed, restate_snapshots
from churnledger.plans.loading import load_usage
from churnledger.plans.refresh import refresh_snapshots
from churnledger.queries.common import (
    REPORT_DATE,
    create_scratch_warehouse,
    with_int_counts,
)
from churnledger.rules import date_range
from churnledger.sources.dataset import Dataset

BACKFILL_DATES = tuple(date_range(date(2026, 6, 26), REPORT_DATE))
RESTATED_DATES = tuple(date_range(date(2026, 7, 4), REPORT_DATE, step_days=7))


def usage_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usage export twice to exercise idempotency, then summarize the raw usage table by day."""
    warehouse = create_scratch_warehouse(spark)
    for _ in range(2):
        load_usage(warehouse, Dataset(spark, data_dir).path("usage_events"))
    return summarize_daily_usage(warehouse.usage.read())


def feature_backfill(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = BACKFILL_DATES
) -> DataFrame:
    """Backfill the feature table for the given dates and return its contents."""
    warehouse = create_scratch_warehouse(spark)
    refresh_snapshots(warehouse, dates, Dataset(spark, data_dir).usage())
    return with_int_counts(warehouse.features.read())


def usage_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the raw usage table and return per-customer totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    load_usage(warehouse, dataset.path("usage_events"))
    return summarize_merge(merge_feed(warehouse, dataset.feed(), dataset.customers()))


def late_data_restatement(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = RESTATED_DATES
) -> DataFrame:
    """Restate and return the stored snapshot rows affected by late-arriving feed data."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    usage = dataset.usage().filter(in_lookback(dates))
    refresh_snapshots(warehouse, dates, usage)
    deliveries = accept_deliveries(warehouse, dataset.feed(), dataset.customers())
    return with_int_counts(
        restate_snapshots(warehouse, merge_deliveries(usage, deliveries))
    )

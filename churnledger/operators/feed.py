"""Validate and upsert the usage feed, which delivers new, late and corrected rows at least once.

A delivery is the set of rows that share a customer, event date and ``received_at``. The latest
delivery for a customer-day replaces all existing rows for that customer-day.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from churnledger import schemas
from churnledger.functions.predicates import is_bill, has_event_date, is_late_bill
from churnledger.operators.joins import lookup_join, prefilter, split_join_candidates
from churnledger.rules import DEFAULT_RULES, USAGE_METRICS, Rules
from churnledger.runtime import checkpoint, collect_distinct_dates

CUSTOMER_DAY = ("customer_id", "event_date")
DELIVERY = (*CUSTOMER_DAY, "received_at")
ACCEPTED = "accepted"


@dataclass(frozen=True)
class MergeResult:
    """The merged ``usage``, the applied ``deliveries``, and the per-customer counts of ``changes``."""

    usage: DataFrame
    deliveries: DataFrame
    changes: DataFrame


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop duplicate feed rows. Rows that share a ``feed_id`` are identical in every column."""
    return feed.distinct()


def with_first_seen_markers(feed: DataFrame) -> DataFrame:
    """Add an ``is_new`` marker row to the stream for each ``feed_id``, in the micro-batch where it first appears.

    Use the update output mode and apply ``filter_new_rows`` to each batch. The state holds two timestamps
    per id. ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. ``current_timestamp`` is the batch timestamp, which is stable across replays.
    """
    batch_times = feed.select("feed_id", current_timestamp().alias("batch_time"))
    markers = batch_times.groupBy("feed_id").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return markers.filter("is_new").unionByName(
        feed.withColumn("is_new", lit(False)), allowMissingColumns=True
    )


def summarize_arrivals(batch: DataFrame) -> DataFrame:
    """Aggregate a ``with_first_seen_markers`` micro-batch to one row per id, with ``copies`` and ``is_new``."""
    is_data_row = ~col("is_new")
    values = (
        any_value(name, True).alias(name)
        for name in batch.drop("feed_id", "is_new").columns
    )
    return batch.groupBy("feed_id").agg(
        *values, count_if(is_data_row).alias("copies"), F.max("is_new").alias("is_new")
    )


def filter_new_rows(batch: DataFrame) -> DataFrame:
    """Deduplicate a ``with_first_seen_markers`` micro-batch and drop rows seen in earlier batches."""
    return summarize_arrivals(batch).filter("is_new").drop("copies", "is_new")


def validate_feed_keys(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``verdict``: 'missing_customer', 'unknown_customer', 'missing_date' or 'accepted'.

    Like every operator, this expects unique ids in ``customers``, which upstream validation enforces.
    """
    known_customers = customers.select("customer_id", lit(True).alias("is_known"))
    verdict = (
        when(isnull("customer_id"), "missing_customer")
        .when(isnull("is_known"), "unknown_customer")
        .when(isnull("event_date") | isnull("received_at"), "missing_date")
        .otherwise(ACCEPTED)
    )
    return lookup_join(feed, known_customers, ["customer_id"], "left").select(
        *feed.columns, verdict.alias("verdict")
    )


def validate_feed_rows(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Run ``validate_feed_keys``, then check for 'future_date', 'negative_value' and 'delay_without_bill'."""
    verdict = (
        when(col("verdict") != ACCEPTED, col("verdict"))
        .when(col("event_date") > col("received_at").cast("date"), "future_date")
        .when(least(*USAGE_METRICS) < 0, "negative_value")
        .when(
            isnotnull("days_to_pay") & ~is_bill().eqNullSafe(True), "delay_without_bill"
        )
        .otherwise(ACCEPTED)
    )
    return validate_feed_keys(feed, customers).withColumn("verdict", verdict)


def compute_arrival_lags(feed: DataFrame) -> DataFrame:
    """Count distinct, dated feed rows by ``lag_days``, the number of days from event date to receipt.

    ``share_arrived`` is the cumulative share of rows. It shows how long to wait before a date's
    snapshot is nearly final, and how far back a merge will reach. Future dates have negative lags.
    """
    # Unpartitioned windows are safe here: there is one row per lag, regardless of feed size.
    cumulative_share = F.sum("n_rows").over(Window.orderBy("lag_days")) / F.sum(
        "n_rows"
    ).over(Window.partitionBy())
    return (
        deduplicate_feed(
            feed.filter(has_event_date()).select("feed_id", "received_at", "event_date")
        )
        .groupBy(
            datediff(col("received_at").cast("date"), "event_date").alias("lag_days")
        )
        .agg(count("*").alias("n_rows"))
        .withColumn("share_arrived", cumulative_share)
    )


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the usage rows from the latest delivery for each customer-day."""
    latest_keys = feed.groupBy(*CUSTOMER_DAY).agg(
        F.max("received_at").alias("received_at")
    )
    return lookup_join(
        feed, checkpoint(latest_keys), latest_keys.columns, "left_semi"
    ).select(*schemas.USAGE.names)


def find_update_candidates(usage: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the delivered customer-day keys whose date already exists in ``usage``.

    Most feed rows are for new dates and are insert-only. The rest are often small enough to broadcast.
    """
    # Compare as strings, because PySpark cannot create a literal for a mistyped date before the year 1000.
    existing_dates = [
        day.isoformat() for day in collect_distinct_dates(usage, "event_date")
    ]
    candidates = deliveries.filter(
        col("event_date").cast("string").isin(existing_dates)
    )
    return checkpoint(candidates.select(*CUSTOMER_DAY).distinct())


def merge_deliveries(usage: DataFrame, deliveries: DataFrame) -> MergeResult:
    """Upsert ``deliveries`` into ``usage`` by customer-day, leaving other usage rows unchanged."""
    unchanged_rows, change_counts = get_unchanged_rows_and_change_counts(
        usage, deliveries
    )
    return MergeResult(
        unchanged_rows.unionByName(deliveries), deliveries, change_counts
    )


def get_unchanged_rows_and_change_counts(
    usage: DataFrame, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the usage rows that no delivery replaces, and per-customer counts of replaced and inserted days."""
    candidate_keys = find_update_candidates(usage, deliveries)
    candidate_rows, non_candidate_rows = split_join_candidates(usage, candidate_keys)
    existing_keys = prefilter(
        candidate_rows.select(*CUSTOMER_DAY), candidate_keys
    ).distinct()
    change_counts = (
        deliveries.select(*CUSTOMER_DAY)
        .distinct()
        .join(
            existing_keys.withColumn("was_stored", lit(True)),
            list(CUSTOMER_DAY),
            "left",
        )
        .groupBy("customer_id")
        .agg(
            count("was_stored").alias("n_days_replaced"),
            count_if(isnull("was_stored")).alias("n_days_inserted"),
        )
    )
    unmatched_rows = lookup_join(
        candidate_rows,
        candidate_keys,
        CUSTOMER_DAY,
        "left_anti",
        clustered_by="event_date",
    )
    return unmatched_rows.unionByName(non_candidate_rows), change_counts


def summarize_merge(
    merge_result: MergeResult, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return per-customer totals of the merged usage, with counts of replaced and inserted days."""
    totals = merge_result.usage.groupBy("customer_id").agg(
        count("*").alias("n_rows"),
        F.sum("data_usage_mb").alias("total_data_usage_mb"),
        count_if(is_late_bill(rules)).alias("n_late_bills"),
    )
    day_count_cols = ["n_days_replaced", "n_days_inserted"]
    return (
        totals.join(merge_result.changes, "customer_id", "left")
        .fillna(0, day_count_cols)
        .select(
            "customer_id",
            "n_rows",
            *day_count_cols,
            "total_data_usage_mb",
            "n_late_bills"
        )
    )


def find_stale_snapshot_keys(
    deliveries: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``as_of_date`` and ``customer_id`` of snapshot rows whose lookback window includes a delivered day."""
    snapshot_dates = lit(list(dates)).cast("array<date>")
    affected_dates = F.filter(
        snapshot_dates,
        lambda day: datediff(day, "event_date").between(0, rules.lookback_days),
    )
    return deliveries.select(
        explode(affected_dates).alias("as_of_date"), "customer_id"
    ).distinct()

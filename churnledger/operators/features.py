"""Trailing-window usage and payment features per customer, for one or more as-of dates."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    explode,
    get,
    lit,
    try_divide,
    when,
)

from churnledger.functions.numbers import to_indicator
from churnledger.functions.predicates import in_lookback, is_bill, is_late_bill
from churnledger.rules import DEFAULT_RULES, Rules, date_range
from churnledger.schemas import BIGINT, DOUBLE, schema

_MAX_GAP_DAYS = 1000

# Sums and counts from which every feature is derived. Unlike means, they are additive.
TOTALS_SCHEMA = schema(
    data_sum=DOUBLE,
    data_count=BIGINT,
    voice_sum=DOUBLE,
    voice_count=BIGINT,
    delay_sum=DOUBLE,
    delay_count=BIGINT,
    bill_count=BIGINT,
    late_count=BIGINT,
)


def feature_snapshot(
    usage: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute one row of features per customer with usage in the look-back window ending on ``as_of``.

    Means are taken over rows, not calendar days, and rows are not deduplicated. Requires one scan
    and one shuffle with partial aggregation, and also supports streaming DataFrames.
    """
    is_recent = col("event_date") >= rules.usage_start(as_of)
    features_df = (
        usage.filter(in_lookback([as_of], rules))
        .groupBy("customer_id")
        .agg(
            avg(when(is_recent, col("data_usage_mb"))).alias("avg_data_usage_mb_30d"),
            avg(when(is_recent, col("voice_minutes"))).alias("avg_voice_minutes_30d"),
            count_if(is_bill()).alias("billing_events_90d"),
            avg(when(is_bill(), col("days_to_pay"))).alias("avg_days_to_pay_90d"),
            count_if(is_late_bill(rules)).alias("late_payment_count_90d"),
        )
    )
    return features_df.select(lit(as_of).alias("as_of_date"), "*")


def feature_snapshots(
    usage: DataFrame, dates: Iterable[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``feature_snapshot`` for multiple dates in a single scan of ``usage``.

    The date range is split into spans at every window boundary. All days in a span contribute
    to the same snapshots in the same way, so they are pre-aggregated before being exploded
    by snapshot date, and the exploded rows are never shuffled.
    """
    dates = sorted(set(dates))
    if not dates:
        raise ValueError("name at least one snapshot date")
    if len(dates) == 1:
        return feature_snapshot(usage, dates[0], rules)
    # The plan has a literal per day from the first look-back to the last date, so dates years apart get separate plans.
    max_gap, split_index = max(
        ((later - earlier).days, i)
        for i, (earlier, later) in enumerate(pairwise(dates), start=1)
    )
    if max_gap > _MAX_GAP_DAYS:
        return feature_snapshots(usage, dates[:split_index], rules).union(
            feature_snapshots(usage, dates[split_index:], rules)
        )

    lookback_starts = [rules.lookback_start(day) for day in dates]
    boundaries = sorted(
        {
            *lookback_starts,
            *map(rules.usage_start, dates),
            *(day + timedelta(1) for day in dates),
        }
    )
    span_by_day = [
        bisect_right(boundaries, day) - 1
        for day in date_range(boundaries[0], dates[-1])
    ]
    snapshot_offsets = [bisect_left(dates, start) for start in boundaries]
    snapshot_counts = [
        bisect_right(lookback_starts, start) - bisect_left(dates, start)
        for start in boundaries
    ]

    span = col("span")
    span_totals_df = (
        usage.filter(in_lookback(dates, rules))
        .groupBy(
            "customer_id",
            get(lit(span_by_day), datediff("event_date", lit(boundaries[0]))).alias(
                "span"
            ),
        )
        .agg(*usage_totals(rules))
    )
    snapshot_dates = F.slice(
        lit(dates),
        get(lit(snapshot_offsets), span) + 1,
        get(lit(snapshot_counts), span),
    )
    # Sorting improves CPU cache locality during aggregation, which halves the cost of this step.
    totals_df = (
        span_totals_df.repartition("customer_id")
        .sortWithinPartitions("customer_id")
        .select(
            "*",
            get(lit(boundaries), span).alias("event_date"),
            explode(snapshot_dates).alias("as_of_date"),
        )
    )
    return features_from_totals(totals_df, rules)


def row_totals(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return expressions for a single usage row's contribution to each ``TOTALS_SCHEMA`` column."""
    measures = {
        "data": col("data_usage_mb"),
        "voice": col("voice_minutes"),
        "delay": when(is_bill(), col("days_to_pay")),
    }
    return {
        **{f"{name}_sum": measure for name, measure in measures.items()},
        **{
            f"{name}_count": to_indicator(measure.isNotNull())
            for name, measure in measures.items()
        },
        "bill_count": to_indicator(is_bill()),
        "late_count": to_indicator(is_late_bill(rules)),
    }


def usage_totals(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return aggregate expressions that compute the ``TOTALS_SCHEMA`` columns for a group of usage rows."""
    return [F.sum(expr).alias(name) for name, expr in row_totals(rules).items()]


def features_from_totals(
    totals_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute feature snapshots from ``TOTALS_SCHEMA`` aggregates by customer and ``event_date``.

    Each row must fall within the look-back window of its ``as_of_date``.
    """
    is_recent = datediff("as_of_date", "event_date") < rules.usage_days

    def recent_mean(measure: str) -> Column:
        total, count = (
            F.sum(when(is_recent, col(f"{measure}_{suffix}")))
            for suffix in ("sum", "count")
        )
        return try_divide(total, count)

    return totals_df.groupBy("as_of_date", "customer_id").agg(
        recent_mean("data").alias("avg_data_usage_mb_30d"),
        recent_mean("voice").alias("avg_voice_minutes_30d"),
        F.sum("bill_count").alias("billing_events_90d"),
        try_divide(F.sum("delay_sum"), F.sum("delay_count")).alias(
            "avg_days_to_pay_90d"
        ),
        F.sum("late_count").alias("late_payment_count_90d"),
    )

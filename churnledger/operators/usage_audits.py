"""Data quality audits for usage: daily volumes, grain violations, date gaps, column profiles and orphan records."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    isnan,
    isnull,
    length,
    lit,
    lpad,
    position,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    stddev_samp,
    when,
)

from churnledger import schemas
from churnledger.functions.numbers import nan_to_null
from churnledger.functions.predicates import event_date_between, is_bill, has_event_date
from churnledger.operators.joins import lookup_join
from churnledger.rules import DEFAULT_RULES, USAGE_METRICS, Rules
from churnledger.runtime import checkpoint, create_small_dataframe

BASELINE_DAYS = 7
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5

_DAYS_PER_WORD = 64


def summarize_daily_usage(usage: DataFrame) -> DataFrame:
    """Compute daily row, customer, bill and metric totals for reconciling a load with its source."""
    return usage.groupBy("event_date").agg(
        count("*").alias("n_rows"),
        count_distinct("customer_id").alias("n_customers"),
        count_if(is_bill()).alias("n_bills"),
        count("data_usage_mb").alias("n_data_values"),
        count("days_to_pay").alias("n_delay_values"),
        F.sum("data_usage_mb").alias("total_data_usage_mb"),
    )


def check_daily_volumes(usage: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Classify each calendar day's row count as 'LOW', 'HIGH' or 'OK' against the preceding week's median.

    ``trainable`` flags the days whose lookback window and label horizon both fall within the usage date range.
    """
    daily_counts = checkpoint(
        usage.filter(has_event_date())
        .groupBy("event_date")
        .agg(count("*").alias("n_rows"))
    )
    calendar = daily_counts.agg(
        F.min("event_date").alias("first"), F.max("event_date").alias("last")
    ).select("first", "last", explode(sequence("first", "last")).alias("event_date"))
    # Explode each daily count to its own date and to every later date whose baseline window includes it.
    rolling_counts = (
        calendar.join(daily_counts, "event_date", "left")
        .fillna({"n_rows": 0})
        .withColumn("age", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .filter(col("age") <= datediff("last", "event_date"))
        .groupBy("first", "last", date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(when(col("age") == 0, col("n_rows"))).alias("n_rows"),
            sort_array(collect_list(when(col("age") > 0, col("n_rows")))).alias(
                "week_before"
            ),
        )
    )
    baseline = when(
        size("week_before") == BASELINE_DAYS, get("week_before", BASELINE_DAYS // 2)
    )
    status = (
        when(col("n_rows") < LOW_VOLUME_RATIO * baseline, "LOW")
        .when(col("n_rows") > HIGH_VOLUME_RATIO * baseline, "HIGH")
        .otherwise("OK")
    )
    has_lookback = datediff("event_date", "first") >= rules.lookback_days
    has_horizon = datediff("last", "event_date") >= rules.horizon_days
    return rolling_counts.select(
        "event_date",
        "n_rows",
        baseline.alias("baseline_rows"),
        status.alias("status"),
        (has_lookback & has_horizon).alias("trainable"),
    )


def find_grain_violations(usage: DataFrame) -> DataFrame:
    """Find duplicate customer-day keys, classified as 'repeat' if all rows are identical and 'conflict' otherwise."""
    row_count = col("count")
    key_cols = ["customer_id", "event_date"]
    # Shuffle only the key columns of the full table, then compare whole rows for the duplicate keys only.
    duplicate_keys = checkpoint(
        usage.filter(has_event_date())
        .groupBy(*key_cols)
        .count()
        .filter(row_count > 1)
        .select(*key_cols)
    )
    return (
        lookup_join(
            usage.filter(has_event_date()), duplicate_keys, key_cols, "left_semi"
        )
        .groupBy(*schemas.USAGE.names)
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum(row_count).alias("n_rows"),
            count("*").alias("n_versions"),
            F.sum(when(is_bill(), row_count).otherwise(0)).alias("n_bills"),
        )
        .withColumn(
            "kind", when(col("n_versions") == 1, "repeat").otherwise("conflict")
        )
    )


def compute_day_coverage(
    usage: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each customer's present days, missing days and gaps from ``start_date`` to ``end_date``, inclusive.

    Coverage is a bitmap per customer, with one bit per day. Bitmaps are partially aggregated before the shuffle,
    so the customer-by-day grid is never materialized as rows. In the resulting bit string, a gap is a run of 0s.
    """
    n_days = (end_date - start_date).days + 1
    if n_days < 1:
        raise ValueError("the last day of the grid lies before its first")
    day_index = datediff("event_date", lit(start_date))
    bitmap_offsets = {
        f"days_from_{offset}": offset for offset in range(0, n_days, _DAYS_PER_WORD)
    }

    def aggregate_bitmap(offset: int) -> Column:
        bit = call_function("shiftleft", lit(1).cast("bigint"), day_index - offset)
        return bit_or(when(day_index.between(offset, offset + _DAYS_PER_WORD - 1), bit))

    def to_bit_string(col_name: str) -> Column:
        return reverse(lpad(F.bin(coalesce(col_name, lit(0))), _DAYS_PER_WORD, "0"))

    bitmaps = (
        usage.filter(event_date_between(start_date, end_date))
        .groupBy("customer_id")
        .agg(
            *(
                aggregate_bitmap(offset).alias(col_name)
                for col_name, offset in bitmap_offsets.items()
            )
        )
    )
    coverage = (
        customers.join(bitmaps, "customer_id", "left")
        .select(
            "customer_id",
            concat(*map(to_bit_string, bitmap_offsets)).substr(1, n_days).alias("grid"),
        )
        .withColumn("gaps", regexp_extract_all("grid", lit("0+"), 0))
    )
    n_missing = length(array_join("gaps", ""))
    longest_gap = array_max("gaps")
    return coverage.select(
        "customer_id",
        (n_days - n_missing).alias("n_present_days"),
        n_missing.alias("n_missing_days"),
        size("gaps").alias("n_gaps"),
        coalesce(length(longest_gap), lit(0)).alias("longest_gap_days"),
        date_add(lit(start_date), position(longest_gap, col("grid")) - 1).alias(
            "longest_gap_start"
        ),
    )


def profile_usage_columns(raw_usage: DataFrame) -> DataFrame:
    """Profile each numeric usage column: null, NaN, negative and exact distinct counts, min, max, mean and stddev.

    Pass the raw source rows, because conforming them converts NaNs to nulls.
    """
    metrics = raw_usage.select(
        col("sms_count").alias("exact_sms"),
        *(col(name).cast("double") for name in USAGE_METRICS),
    )
    value = col("value")
    # Casting 64-bit integers to double can lose precision, so the distinct count also uses the original value.
    exact_value = when(col("column_name") == "sms_count", col("exact_sms")).otherwise(0)
    profile = (
        metrics.unpivot("exact_sms", list(USAGE_METRICS), "column_name", "reading")
        # Adding 0.0 normalizes -0.0 to 0.0.
        .withColumn("value", nan_to_null(col("reading")) + 0.0)
        .groupBy("column_name")
        .agg(
            count_if(isnull("reading")).alias("n_null"),
            count_if(isnan("reading")).alias("n_nan"),
            count(value).alias("n_values"),
            count_if(value < 0).alias("n_negative"),
            count_distinct(value, exact_value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
        )
    )
    metric_names = create_small_dataframe(
        raw_usage.sparkSession,
        [(name,) for name in USAGE_METRICS],
        "column_name string",
    )
    count_cols = [name for name in profile.columns if name.startswith("n_")]
    return metric_names.join(profile, "column_name", "left").fillna(0, count_cols)


def find_orphan_usage(
    usage_by_origin: Mapping[str, DataFrame], customers: DataFrame
) -> DataFrame:
    """Return the row count and date range for each null or unknown customer ID, per origin."""
    tagged_dfs = (
        df.select(lit(origin).alias("origin"), "customer_id", "event_date")
        for origin, df in usage_by_origin.items()
    )
    usage_stats = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("origin", "customer_id")
        .agg(
            count("*").alias("n_rows"),
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
        )
    )
    known_ids = customers.select("customer_id").distinct()
    return usage_stats.join(known_ids, "customer_id", "left_anti").select(
        *usage_stats.columns
    )

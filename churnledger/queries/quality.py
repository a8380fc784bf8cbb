"""Data quality queries: user-defined checks and audits of usage data and incoming customer files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnledger.operators import usage_audits
from churnledger.operators.customer_changes import customer_changes
from churnledger.operators.feed import compute_arrival_lags
from churnledger.operators.quality import results_to_dataframe, run_checks, load_checks
from churnledger.queries.common import REPORT_DATE
from churnledger.rules import DEFAULT_RULES
from churnledger.runtime import create_isolated_session
from churnledger.sources.customer_files import parse_delivery
from churnledger.sources.dataset import Dataset

CHECKED_TABLES = ("subscribers", "usage_events", "usage_feed")


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stored checks on the raw tables and evaluate each against its minimum threshold."""
    dataset = Dataset(spark, data_dir)
    isolated_dataset = Dataset(create_isolated_session(spark), data_dir)
    for table in CHECKED_TABLES:
        isolated_dataset.as_delivered(table).createTempView(table)
    checks = load_checks(dataset.checks())
    return results_to_dataframe(
        spark, list(checks), run_checks(isolated_dataset.spark, checks.values())
    )


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise usage events with no matching customer in the incoming customer files."""
    dataset = Dataset(spark, data_dir)
    incoming_customers_df = parse_delivery(dataset.customer_lines()).customers
    return usage_audits.find_orphan_usage(
        {"export": dataset.usage(), "feed": dataset.feed()}, incoming_customers_df
    )


def customer_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that are added, removed, changed or duplicated in the incoming customer files."""
    dataset = Dataset(spark, data_dir)
    return customer_changes(
        dataset.customers(), parse_delivery(dataset.customer_lines()).customers
    )


def customer_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming customer file lines that would be rejected on load, with rejection reasons."""
    return parse_delivery(Dataset(spark, data_dir).customer_lines()).rejected


def usage_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (customer_id, event_date) keys in the usage table."""
    return usage_audits.find_grain_violations(Dataset(spark, data_dir).usage())


def customer_day_coverage(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarise each customer's missing days and gaps within the feature lookback window."""
    dataset = Dataset(spark, data_dir)
    return usage_audits.compute_day_coverage(
        dataset.usage(), dataset.customers(), DEFAULT_RULES.lookback_start(as_of), as_of
    )


def usage_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric columns of the raw usage table."""
    return usage_audits.profile_usage_columns(
        Dataset(spark, data_dir).as_delivered("usage_events")
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with missing, low or high usage volume, and dates usable for training.

    A date is usable when its lookback window and label horizon both fall within the data's date range.
    """
    return usage_audits.check_daily_volumes(Dataset(spark, data_dir).usage())


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of feed arrival lag, in days after the event date."""
    return compute_arrival_lags(Dataset(spark, data_dir).feed())

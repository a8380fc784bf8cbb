"""Queries for the operations report, its narratives, and the collections and retention lists."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnledger.operators import (
    fact_checks,
    kpis,
    narratives,
    narrator,
    payments,
    retention,
)
from churnledger.operators.features import feature_snapshot, feature_snapshots
from churnledger.plans.refresh import refresh_snapshots
from churnledger.plans.report import write_weekly_report
from churnledger.queries.common import REPORT_DATE, create_scratch_warehouse
from churnledger.rules import date_range
from churnledger.runtime import collect_distinct_dates
from churnledger.sources.dataset import Dataset

REPORT_WEEKS = tuple(date_range(date(2026, 1, 31), REPORT_DATE, step_days=7))
CURRENT_MODEL_VERSION = "v2"


def operations_kpis(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the six report KPIs directly from the source tables without writing any output."""
    dataset = Dataset(spark, data_dir)
    return kpis.compute_operations_kpis(
        feature_snapshot(dataset.usage(), as_of), dataset.customers()
    )


def weekly_ops_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the HTML report from the stored ``as_of`` snapshot and return its six KPIs and narrative."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.customers.replace(dataset.customers())
    refresh_snapshots(warehouse, [as_of], dataset.usage())
    return write_weekly_report(
        warehouse,
        as_of,
        warehouse.report_path(as_of),
        dataset.path("narrative_responses"),
    )


def weekly_kpi_trend(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = REPORT_WEEKS
) -> DataFrame:
    """Compute the six KPIs for each week, with week-on-week changes."""
    dataset = Dataset(spark, data_dir)
    return kpis.compute_kpi_trend(
        feature_snapshots(dataset.usage(), dates), dataset.customers(), dates
    )


def kpis_by_segment(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the six KPIs by contract type, by payment method and by both."""
    dataset = Dataset(spark, data_dir)
    return kpis.kpis_by_segment(
        feature_snapshot(dataset.usage(), as_of), dataset.customers()
    )


def payment_delay_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise on-time, late and unpaid bills by month and payment method."""
    dataset = Dataset(spark, data_dir)
    return payments.compute_delay_aging(dataset.usage(), dataset.customers())


def late_payment_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month customer roll rates between payment states."""
    return payments.compute_roll_rates(Dataset(spark, data_dir).usage())


def late_payer_watchlist(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top 100 late payers for each contract type."""
    dataset = Dataset(spark, data_dir)
    return payments.late_payer_watchlist(dataset.usage(), dataset.customers(), as_of)


def usage_drop_alerts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find non-churned customers whose data usage halved or stopped."""
    dataset = Dataset(spark, data_dir)
    return retention.usage_drop_alerts(dataset.usage(), dataset.customers(), as_of)


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer survival curve by month of tenure for each contract type."""
    return retention.compute_tenure_survival(Dataset(spark, data_dir).customers())


def joint_risk_matrix(
    spark: SparkSession, data_dir: str, model_version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Cross-tabulate customer counts and revenue by churn risk and late-payment risk."""
    dataset = Dataset(spark, data_dir)
    return retention.joint_risk_matrix(
        retention.get_current_scores(dataset.score_log(), model_version),
        dataset.customers(),
    )


def retention_call_list(
    spark: SparkSession, data_dir: str, model_version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Return the top 1,000 non-churned customers by monthly revenue at risk."""
    dataset = Dataset(spark, data_dir)
    return retention.retention_call_list(
        retention.get_current_scores(dataset.score_log(), model_version),
        dataset.customers(),
    )


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer transitions between risk bands across consecutive scoring dates."""
    dataset = Dataset(spark, data_dir)
    return retention.compute_band_migration(dataset.score_log(), dataset.customers())


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, horizon_months: int = 24
) -> DataFrame:
    """Estimate remaining lifetime in months and expected revenue for each non-churned customer."""
    return retention.compute_lifetime_values(
        Dataset(spark, data_dir).customers(), horizon_months
    )


def narrative_requests(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = REPORT_WEEKS
) -> DataFrame:
    """Build the LLM request for each weekly report without calling a model."""
    return narrator.with_requests(weekly_kpi_trend(spark, data_dir, dates)).select(
        "as_of_date", *narrator.REQUEST_COLUMNS
    )


def narrative_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored LLM response into a summary and watch items, using the fallback if it is invalid."""
    return narratives.parse_narratives(Dataset(spark, data_dir).responses()).drop(
        "as_of_date"
    )


def narrative_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise narrative fallbacks and limit violations per report date."""
    return narratives.narrative_health(
        narratives.parse_narratives(Dataset(spark, data_dir).responses())
    )


def watch_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent narrative watch items for each report date."""
    return narratives.watch_item_ranking(
        narratives.parse_narratives(Dataset(spark, data_dir).responses())
    )


def narrative_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each number in the stored narratives against the KPIs for its report date."""
    responses_df = Dataset(spark, data_dir).responses()
    kpis_df = weekly_kpi_trend(
        spark,
        data_dir,
        collect_distinct_dates(responses_df, "as_of_date") or [REPORT_DATE],
    )
    return fact_checks.check_numbers(narratives.parse_narratives(responses_df), kpis_df)

"""Compute the six KPIs of the operations report: overall, by week and by segment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    lit,
    try_divide,
)

from churnledger.functions.predicates import has_churned
from churnledger.runtime import create_small_dataframe

KPI_COLUMNS = (
    "n_customers",
    "churn_rate_pct",
    "avg_data_usage_mb_30d",
    "avg_voice_minutes_30d",
    "total_late_payments_90d",
    "pct_customers_with_late_payment_90d",
)
REPORTED_DECIMALS = {
    "churn_rate_pct": 2,
    "avg_data_usage_mb_30d": 1,
    "avg_voice_minutes_30d": 1,
    "pct_customers_with_late_payment_90d": 2,
}


def compute_operations_kpis(snapshot: DataFrame, customers: DataFrame) -> DataFrame:
    """Return exactly one row of rounded KPIs for the known customers in a snapshot.

    The usage KPIs are unweighted means of the per-customer means. If there are no customers, the
    count is 0 and the other five KPIs are null.
    """
    return _round_kpis(snapshot.join(customers, "customer_id").agg(*_kpi_aggregates()))


def compute_kpi_trend(
    snapshots: DataFrame, customers: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return the ``compute_operations_kpis`` values for each of ``dates``, with changes from the previous date."""
    kpis = _round_kpis(
        snapshots.join(customers, "customer_id")
        .groupBy("as_of_date")
        .agg(*_kpi_aggregates())
    )
    date_spine = create_small_dataframe(
        snapshots.sparkSession, [(day,) for day in dates], "as_of_date date"
    )

    def change_from_previous(name: str) -> Column:
        # An unpartitioned window is safe here: there is one row per requested date, regardless of data size.
        return col(name) - lag(name).over(Window.orderBy("as_of_date"))

    return (
        date_spine.join(kpis, "as_of_date", "left")
        .fillna({"n_customers": 0})
        .withColumn("n_customers_change", change_from_previous("n_customers"))
        .withColumn(
            "late_payments_change", change_from_previous("total_late_payments_90d")
        )
    )


def kpis_by_segment(snapshot: DataFrame, customers: DataFrame) -> DataFrame:
    """The unrounded figures by ``breakdown``: 'contract', 'payment_method', 'both' and 'all'."""
    segment_cols = ["contract", "payment_method"]
    breakdown = get(
        lit(["both", *segment_cols, "all"]), grouping_id().cast("int")
    ).alias("breakdown")
    # A cube over empty input has no grand total, so add a placeholder row that every KPI ignores.
    placeholder = create_small_dataframe(
        snapshot.sparkSession, [(None,)], "customer_id string"
    )
    cube = (
        snapshot.join(customers, "customer_id")
        .unionByName(placeholder, allowMissingColumns=True)
        .cube(*segment_cols)
        .agg(breakdown, *_kpi_aggregates())
        .filter((col("n_customers") > 0) | (col("breakdown") == "all"))
    )
    return cube.select("breakdown", *cube.drop("breakdown").columns)


def _kpi_aggregates() -> list[Column]:
    late_payment_count = col("late_payment_count_90d")

    def percentage(condition: Column) -> Column:
        return try_divide(100.0 * count_if(condition), count("customer_id"))

    return [
        count("customer_id").alias("n_customers"),
        percentage(has_churned()).alias("churn_rate_pct"),
        avg("avg_data_usage_mb_30d").alias("avg_data_usage_mb_30d"),
        avg("avg_voice_minutes_30d").alias("avg_voice_minutes_30d"),
        F.sum(late_payment_count).alias("total_late_payments_90d"),
        percentage(late_payment_count > 0).alias("pct_customers_with_late_payment_90d"),
    ]


def _round_kpis(kpis: DataFrame) -> DataFrame:
    return kpis.withColumns(
        {name: F.round(name, decimals) for name, decimals in REPORTED_DECIMALS.items()}
    )

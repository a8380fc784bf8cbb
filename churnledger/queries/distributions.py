"""Sketch-based aggregates and distribution fitting over the full usage table."""

from pyspark.sql import DataFrame, SparkSession

from churnledger.operators import usage_statistics
from churnledger.sources.dataset import Dataset


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active customer count per day, which is also the row count of that day's snapshot."""
    return usage_statistics.estimate_active_customers(Dataset(spark, data_dir).usage())


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: pooled accounts with roughly 1% or more of all usage rows."""
    return usage_statistics.find_heavy_hitters(Dataset(spark, data_dir).usage())


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of data usage, voice usage and payment delay per contract type."""
    dataset = Dataset(spark, data_dir)
    return usage_statistics.estimate_quantiles(dataset.usage(), dataset.customers())


def usage_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gamma distributions to data usage, voice usage and payment delay per contract type."""
    dataset = Dataset(spark, data_dir)
    return usage_statistics.fit_gamma_distributions(
        dataset.usage(), dataset.customers()
    )

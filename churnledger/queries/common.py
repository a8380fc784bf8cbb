"""Default dates and derived tables shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnledger.operators.features import feature_snapshot
from churnledger.operators.frames import build_model_inputs, training_frame
from churnledger.runtime import new_scratch_path
from churnledger.sources.dataset import Dataset
from churnledger.sources.warehouse import Warehouse

TRAIN_DATE = date(2026, 6, 15)
REPORT_DATE = date(2026, 7, 25)


def load_training_frame(dataset: Dataset, as_of: date) -> DataFrame:
    usage = dataset.usage()
    return training_frame(
        feature_snapshot(usage, as_of), dataset.customers(), usage, as_of
    )


def load_model_inputs(dataset: Dataset, as_of: date) -> DataFrame:
    return build_model_inputs(
        feature_snapshot(dataset.usage(), as_of), dataset.customers()
    )


def with_int_counts(df: DataFrame) -> DataFrame:
    """Cast bigint columns to int. Per-customer counts are 64-bit internally and in storage, but 32-bit in query results."""
    return df.withColumns(
        {
            name: df[name].cast("int")
            for name, data_type in df.dtypes
            if data_type == "bigint"
        }
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))

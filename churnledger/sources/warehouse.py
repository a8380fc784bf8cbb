"""Tables maintained by the batch jobs under a single root folder."""

from datetime import date

from pyspark.sql import SparkSession

from churnledger import schemas
from churnledger.sources.tables import DatePartitionedTable, SnapshotTable, Table


class Warehouse:
    """Raw tables, feature snapshots, scores, saved models, and rejected or quarantined rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.customers = Table(spark, f"{folder}/raw_customers", schemas.CUSTOMERS)
        self.rejected_lines = Table(
            spark, f"{folder}/rejected_customer_lines", schemas.REJECTED_LINES
        )
        self.usage = DatePartitionedTable(
            spark, f"{folder}/raw_usage_events", schemas.USAGE, "event_date"
        )
        self.unusable_feed = Table(
            spark, f"{folder}/unusable_feed_rows", schemas.QUARANTINE
        )
        self.features = SnapshotTable(
            spark,
            f"{folder}/customer_daily_features",
            schemas.SNAPSHOTS,
            "as_of_date",
            ("customer_id",),
        )
        self.scores = SnapshotTable(
            spark,
            f"{folder}/risk_scores",
            schemas.SCORES,
            "as_of_date",
            ("customer_id", "label_name"),
        )
        self.models = f"{folder}/models"
        self.gate_refusal = f"{folder}/gate_refusal.txt"

    def report_path(self, as_of: date) -> str:
        return f"{self.folder}/reports/{as_of}.html"

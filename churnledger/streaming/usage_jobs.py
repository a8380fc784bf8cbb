"""Streaming jobs over usage events: feature snapshots, sliding windows, repeat late-payment alerts and activity spells."""

from calendar import SATURDAY
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    sequence,
    try_divide,
    weekday,
)

from churnledger.functions.predicates import has_event_date
from churnledger.operators import activity
from churnledger.operators.features import TOTALS_SCHEMA, feature_snapshot, usage_totals
from churnledger.operators.joins import lookup_join
from churnledger.operators.labels import late_days_by_customer
from churnledger.operators.payments import summarize_prior_late_days, get_late_bills
from churnledger.rules import DEFAULT_RULES, Rules
from churnledger.runtime import checkpoint
from churnledger.schemas import BIGINT, DATE, DOUBLE, INT, STRING, schema
from churnledger.sources.tables import SnapshotTable
from churnledger.streaming.job import StreamJob
from churnledger.streaming.sinks import UpsertTable, aggregate_by_key

WINDOW_TOTALS = schema(
    schema(window_end=DATE, contract=STRING, n_rows=BIGINT), TOTALS_SCHEMA
)
ALERTS = schema(
    customer_id=STRING,
    late_day=DATE,
    previous_late_day=DATE,
    n_earlier_late_days=INT,
    worst_days_to_pay=DOUBLE,
)


class StreamingFeatureSnapshot(StreamJob):
    """Incrementally maintains one date's snapshot so that it equals ``feature_snapshot`` of all usage received.

    The streaming state is one row of running totals per customer. The first micro-batch overwrites the
    date's snapshot, and later micro-batches upsert only the customers that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feature_table: SnapshotTable,
        as_of: date,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, as_of=as_of, rules=rules)
        self.features = feature_table
        self.as_of = as_of
        self.rules = rules

    def transform(self, usage_df: DataFrame) -> DataFrame:
        return feature_snapshot(usage_df, self.as_of, self.rules)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self.features.replace_dates(batch_df, [self.as_of])
        else:
            updates_df = checkpoint(batch_df)
            self.features.amend(
                updates_df, self.as_of, updates_df.select("customer_id")
            )

    def result(self) -> DataFrame:
        return self.features.read_dates([self.as_of])


class UsageWindows(StreamJob):
    """Maintains usage and late-bill metrics per contract over sliding windows that end on Saturdays."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules=rules)
        self.contracts = customers.select("customer_id", "contract")
        self.rules = rules
        self.windows = UpsertTable(
            spark,
            f"{folder}/windows",
            WINDOW_TOTALS,
            aggregate_by_key(F.sum, "window_end", "contract"),
        )

    def transform(self, usage_df: DataFrame) -> DataFrame:
        return usage_df.filter(has_event_date()).drop("sms_count")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidate_ends = sequence(
            "event_date", date_add("event_date", self.rules.usage_days - 1)
        )
        # Pre-aggregate by day so that only the daily totals are exploded into their windows.
        increments_df = (
            lookup_join(batch_df, self.contracts, ["customer_id"])
            .groupBy("event_date", "contract")
            .agg(count("*").alias("n_rows"), *usage_totals(self.rules))
            .withColumn(
                "window_end",
                explode(
                    F.filter(candidate_ends, lambda day: weekday(day) == int(SATURDAY))
                ),
            )
            .drop("event_date")
        )
        self.windows.upsert(self.windows.merge(increments_df), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read().select(
            "window_end",
            "contract",
            "n_rows",
            try_divide("data_sum", "data_count").alias("avg_data_usage_mb"),
            try_divide("voice_sum", "voice_count").alias("avg_voice_minutes"),
            col("bill_count").alias("n_bills"),
            col("late_count").alias("n_late_bills"),
        )


class RepeatLateAlerts(StreamJob):
    """Maintains an alert for each late-payment day that follows another within the lookback window.

    The streaming state is each customer's set of late-payment days. A micro-batch recomputes only the
    customers with a late payment in that batch, so a late-arriving bill creates or corrects subsequent
    alerts. Alert values never decrease, so the table merges rows by taking the maximum.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules=rules)
        self.rules = rules
        self.alerts = UpsertTable(
            spark,
            f"{folder}/alerts",
            ALERTS,
            aggregate_by_key(F.max, "customer_id", "late_day"),
        )

    def transform(self, usage_df: DataFrame) -> DataFrame:
        prior_late_days_df = summarize_prior_late_days(
            late_days_by_customer(usage_df, self.rules), self.rules
        )
        return prior_late_days_df.unionByName(
            get_late_bills(usage_df, self.rules), allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(self.alerts.merge(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().filter(col("n_earlier_late_days") > 0)


class ActivitySpells(StreamJob):
    """Maintains each customer's activity spells.

    Each micro-batch writes its active days as bitmaps, one bit per day, without reading stored data.
    Spells are derived from the merged bitmaps, so a late-arriving row can extend a spell or merge two.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.blocks = UpsertTable(
            spark, f"{folder}/blocks", activity.BLOCKS_SCHEMA, activity.merge_blocks
        )

    def transform(self, usage_df: DataFrame) -> DataFrame:
        return usage_df.select("customer_id", "event_date")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.blocks.upsert(activity.activity_blocks(batch_df), batch_id)

    def result(self) -> DataFrame:
        return activity.activity_spells(self.blocks.read())

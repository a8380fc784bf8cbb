"""Streaming jobs for the usage feed: validated ingestion, customer-day upserts, and hourly quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    hour,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    struct,
    when,
)

from churnledger.functions.predicates import is_bill
from churnledger.operators.feed import (
    ACCEPTED,
    CUSTOMER_DAY,
    DELIVERY,
    summarize_arrivals,
    filter_new_rows,
    validate_feed_rows,
    with_first_seen_markers,
)
from churnledger.operators.quality import FAIL, OK
from churnledger.runtime import checkpoint
from churnledger.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FEED,
    QUARANTINE,
    STRING,
    TIMESTAMP,
    schema,
)
from churnledger.streaming.job import StreamJob
from churnledger.streaming.sinks import AppendTable, UpsertTable, aggregate_by_key

STALE_AFTER_DAYS = 30

DELIVERY_TOTALS = schema(
    customer_id=STRING,
    event_date=DATE,
    received_at=TIMESTAMP,
    n_rows=BIGINT,
    data_usage_mb=DOUBLE,
    voice_minutes=DOUBLE,
    sms_count=BIGINT,
    n_bills=BIGINT,
)
HOURLY_COUNTS = schema(
    hour_start=TIMESTAMP,
    n_rows=BIGINT,
    n_redelivered=BIGINT,
    n_orphans=BIGINT,
    n_stale=BIGINT,
)


def latest_delivery_totals(parts: DataFrame) -> DataFrame:
    """Sum partial totals per delivery and keep the latest delivery per customer-day. Used as a merge rule."""
    deliveries = aggregate_by_key(F.sum, *DELIVERY)(parts)
    latest = max_by(
        struct(*deliveries.drop(*CUSTOMER_DAY).columns), "received_at"
    ).alias("latest")
    return (
        deliveries.groupBy(*CUSTOMER_DAY).agg(latest).select(*CUSTOMER_DAY, "latest.*")
    )


class UsageIngest(StreamJob):
    """Deduplicates the feed, appending valid rows to ``usage`` and the rest to ``quarantine`` with a rejection reason."""

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame) -> None:
        super().__init__(spark, folder)
        self.customers = customers
        self.usage = AppendTable(spark, f"{folder}/usage", FEED)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE)

    def transform(self, feed: DataFrame) -> DataFrame:
        return with_first_seen_markers(feed)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(
            validate_feed_rows(checkpoint(filter_new_rows(batch_df)), self.customers)
        )
        self.usage.append(validated_df.filter(col("verdict") == ACCEPTED), batch_id)
        self.quarantine.append(
            validated_df.filter(col("verdict") != ACCEPTED), batch_id
        )

    def result(self) -> DataFrame:
        combined_df = (
            self.usage.read()
            .withColumn("verdict", lit(ACCEPTED))
            .unionByName(self.quarantine.read())
        )
        return combined_df.select("feed_id", *CUSTOMER_DAY, "verdict")


class UsageUpsert(StreamJob):
    """Upserts the totals of each customer-day's latest delivery, whose rows may span batches and arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = UpsertTable(
            spark, f"{folder}/customer_days", DELIVERY_TOTALS, latest_delivery_totals
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return with_first_seen_markers(feed.dropna(subset=list(DELIVERY)))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_totals = (
            filter_new_rows(batch_df)
            .groupBy(*DELIVERY)
            .agg(
                count("*").alias("n_rows"),
                *(
                    F.sum(name).alias(name)
                    for name in ("data_usage_mb", "voice_minutes", "sms_count")
                ),
                count_if(is_bill()).alias("n_bills"),
            )
        )
        self.days.upsert(partial_totals, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class QualityMonitor(StreamJob):
    """Counts distinct, redelivered, orphaned and stale feed rows per hour. Any orphaned row fails that hour's check."""

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame) -> None:
        super().__init__(spark, folder)
        self.known = customers.select("customer_id", lit(True).alias("is_known"))
        self.hours = UpsertTable(
            spark,
            f"{folder}/hours",
            HOURLY_COUNTS,
            aggregate_by_key(F.sum, "hour_start"),
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        # Avoid date_trunc: it converts through the session time zone, which skips an hour when DST starts.
        received_date = col("received_at").cast("date")
        hour_start = received_date.cast(TIMESTAMP) + make_dt_interval(
            lit(0), hour("received_at")
        )
        is_stale = datediff(received_date, "event_date") > STALE_AFTER_DAYS
        annotated_df = feed.select(
            "feed_id",
            "customer_id",
            hour_start.alias("hour_start"),
            is_stale.alias("is_stale"),
        )
        return with_first_seen_markers(annotated_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new = col("is_new")
        increments = (
            summarize_arrivals(batch_df)
            .groupBy("hour_start", "customer_id")
            .agg(
                count_if(is_new).alias("n_rows"),
                (F.sum("copies") - count_if(is_new)).alias("n_redelivered"),
                count_if(is_new & col("is_stale")).alias("n_stale"),
            )
            .join(self.known, "customer_id", "left")
            .withColumn(
                "n_orphans", when(isnull("is_known"), col("n_rows")).otherwise(0)
            )
            .select(*HOURLY_COUNTS.names)
        )
        self.hours.upsert(self.hours.merge(increments), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read().withColumn(
            "status", when(col("n_orphans") == 0, OK).otherwise(FAIL)
        )

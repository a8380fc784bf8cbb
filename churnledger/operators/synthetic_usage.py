"""Generate synthetic daily usage and bills from a customer table, to test a warehouse at any scale.

Every value is a deterministic function of the seed, customer and date. The output therefore does not
depend on partitioning or retries, and adding customers or days leaves existing rows unchanged.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, least, lit, sequence, when

from churnledger.functions.keyed_random import (
    sample_beta,
    gamma,
    poisson_quantile,
    random_key,
    uniform,
)
from churnledger.rules import SEED, date_range
from churnledger.runtime import get_shuffle_partitions

# Assumed distributions of customer behaviour. A customer's mean and daily values share the same gamma shape.
DATA_SHAPE, DATA_SCALE_MB = 4, 350.0
VOICE_SHAPE, VOICE_SCALE_MINUTES = 3, 15.0
MEAN_SMS_PER_DAY = 5
BILL_PROBABILITY = 1 / 30
LATE_PROPENSITY_SHAPES = (2, 8)
BASE_DELAY_DAYS = 1.0
DELAY_DAYS_PER_PROPENSITY = 20.0

_DAYS_PER_CHUNK = 15


def build_customer_day_grid(
    customers: DataFrame, days: int, end_date: date
) -> DataFrame:
    """Return one row per customer and ``event_date`` for the ``days`` dates ending on ``end_date``.

    Each task handles a short date range for many customers, so a date-partitioned write needs no further shuffle.
    """
    if days < 1:
        raise ValueError("the grid needs at least one day")
    chunk_starts = date_range(
        end_date - timedelta(days - 1), end_date, step_days=_DAYS_PER_CHUNK
    )
    # An explicit partition count stops AQE from coalescing the small table into one task before it is exploded.
    chunks_df = customers.withColumn(
        "_start", explode(lit(list(chunk_starts)))
    ).repartitionByRange(
        get_shuffle_partitions(customers.sparkSession), "_start", "customer_id"
    )
    chunk_dates = sequence(
        "_start", least(date_add("_start", _DAYS_PER_CHUNK - 1), lit(end_date))
    )
    return chunks_df.withColumn("event_date", explode(chunk_dates)).drop("_start")


def generate_synthetic_usage(
    customers: DataFrame, days: int, end_date: date, seed: int = SEED
) -> DataFrame:
    """Generate one usage row per day for every distinct, non-null ``customer_id``."""
    customer_ids_df = customers.select("customer_id").dropna().distinct()
    customer_key = random_key(seed, "customer_id")
    late_propensity = sample_beta(
        customer_key, "late propensity", *LATE_PROPENSITY_SHAPES
    )
    profiles_df = customer_ids_df.select(
        "customer_id",
        (DATA_SCALE_MB * gamma(customer_key, "mean data", DATA_SHAPE)).alias(
            "mean_data"
        ),
        (VOICE_SCALE_MINUTES * gamma(customer_key, "mean voice", VOICE_SHAPE)).alias(
            "mean_voice"
        ),
        (BASE_DELAY_DAYS + DELAY_DAYS_PER_PROPENSITY * late_propensity).alias(
            "mean_delay"
        ),
    )
    day_key = col("day_key")
    is_bill = uniform(day_key, "bill") < BILL_PROBABILITY
    return (
        build_customer_day_grid(profiles_df, days, end_date)
        .withColumn("day_key", random_key(seed, "customer_id", "event_date"))
        .withColumn("sms_level", uniform(day_key, "sms"))
        .select(
            "customer_id",
            "event_date",
            (col("mean_data") / DATA_SHAPE * gamma(day_key, "data", DATA_SHAPE)).alias(
                "data_usage_mb"
            ),
            (
                col("mean_voice") / VOICE_SHAPE * gamma(day_key, "voice", VOICE_SHAPE)
            ).alias("voice_minutes"),
            poisson_quantile(col("sms_level"), MEAN_SMS_PER_DAY).alias("sms_count"),
            is_bill.alias("is_billing_event"),
            when(
                is_bill, F.round(col("mean_delay") * gamma(day_key, "delay", 1), 1)
            ).alias("days_to_pay"),
        )
    )

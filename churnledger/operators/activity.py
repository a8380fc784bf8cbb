"""Sessionisation of usage into activity spells: a customer's runs of active days with no long gap.

Dates are bucketed into blocks short enough that a gap within a block cannot end a spell. Usage is reduced to
a bitmask of active days per customer and block before any shuffle, then the blocks are merged into spells.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    count_if,
    date_add,
    date_sub,
    datediff,
    instr,
    lag,
    length,
    lit,
    pmod,
    reverse,
    unix_date,
)

from churnledger.functions.predicates import has_event_date
from churnledger.schemas import BIGINT, DATE, INT, STRING, schema

MAX_GAP_DAYS = 7

BLOCKS_SCHEMA = schema(
    customer_id=STRING, block_start=DATE, active_days=INT, n_rows=BIGINT
)
SPELLS_SCHEMA = schema(
    customer_id=STRING, first_day=DATE, last_day=DATE, n_active_days=INT, n_rows=BIGINT
)


def activity_blocks(usage_df: DataFrame) -> DataFrame:
    """Aggregate usage to ``BLOCKS_SCHEMA``. Bit n of ``active_days`` marks usage n days after ``block_start``."""
    offset = pmod(unix_date("event_date"), lit(MAX_GAP_DAYS + 1))
    return merge_blocks(
        usage_df.filter(has_event_date()).select(
            "customer_id",
            date_sub("event_date", offset).alias("block_start"),
            call_function("shiftleft", lit(1), offset).alias("active_days"),
            lit(1).alias("n_rows"),
        )
    )


def merge_blocks(blocks: DataFrame) -> DataFrame:
    """Merge partial blocks that share a customer and start date."""
    return blocks.groupBy("customer_id", "block_start").agg(
        bit_or("active_days").alias("active_days"), F.sum("n_rows").alias("n_rows")
    )


def activity_spells(blocks: DataFrame) -> DataFrame:
    """Group active days at most ``MAX_GAP_DAYS`` apart into spells, including ongoing ones (``SPELLS_SCHEMA``)."""
    bits = F.bin("active_days")
    customer_window = Window.partitionBy("customer_id").orderBy("block_start")
    gap_days = datediff("first_day", lag("last_day").over(customer_window))
    return (
        blocks.withColumn(
            "first_day", date_add("block_start", instr(reverse(bits), "1") - 1)
        )
        .withColumn("last_day", date_add("block_start", length(bits) - 1))
        .withColumn("spell", count_if(gap_days > MAX_GAP_DAYS).over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum(bit_count("active_days")).cast("int").alias("n_active_days"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("spell")
    )

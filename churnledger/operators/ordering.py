"""Exact ranks and running totals over groups that are too large for one task.

A window partitioned by label or model sorts each whole group in a single task. This module splits
each group into ordered range buckets instead. Prefix sums are computed within each bucket in
parallel, and only one row of totals per bucket is combined to compute the bucket offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from churnledger.runtime import checkpoint

SLICE = "_slice"

# A randomly ordered group is split into 2 ** 14 buckets by the leading bits of its random keys.
_RANDOM_SLICE_BITS = 14
# A range bucket has at most 2 ** 16 rows.
_RANGE_SLICE_BITS = 16

Order = Sequence[Column | str]


def with_range_buckets(
    rows: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    """Add the bucket id ``SLICE``, which increases with ``order``. ``order`` must be unique within a group.

    A large table has far more buckets than tasks, so a later shuffle by bucket avoids skew. Boundaries are
    sampled from the data and are nondeterministic: use the result only once, or checkpoint it.
    """
    sorted_df = rows.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    return sorted_df.withColumn(
        SLICE, shiftright(monotonically_increasing_id(), _RANGE_SLICE_BITS)
    )


def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the window's preceding rows, returning 0 for the first row."""
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def with_running_totals(
    rows: DataFrame, group_cols: Sequence[str], order: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """For each column in ``sum_cols``, add its sum over the group's preceding rows and over the whole group.

    The new columns are suffixed ``_before`` and ``_total``. ``order`` must be unique within a group.
    """
    bucketed_df = checkpoint(with_range_buckets(rows, group_cols, order))
    return _compute_prefix_sums(
        bucketed_df, group_cols, order, {name: col(name) for name in sum_cols}
    )


def with_position(
    rows: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    return _assign_positions(
        checkpoint(with_range_buckets(rows, group_cols, order)), group_cols, order
    )


def with_random_position(
    rows: DataFrame, group_cols: Sequence[str], random_key: Column, unique_col: str
) -> DataFrame:
    """Like ``with_position``, but ordered by ``random_key``, a 64-bit hash of ``unique_col``.

    Hashes are uniformly distributed, so their leading bits give balanced buckets without sampling the data.
    """
    bucketed_df = rows.withColumn(
        SLICE, shiftright(random_key, 64 - _RANDOM_SLICE_BITS)
    )
    return _assign_positions(bucketed_df, group_cols, [random_key, unique_col])


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, size: int, rank_col: str
) -> DataFrame:
    """Return the top ``size`` rows of each group, ranked from 1.

    Spark limits each partition to ``size`` rows per group before the shuffle, for sizes up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    if not group_cols:
        rows = rows.orderBy(*order).limit(size)
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(col(rank_col) <= size)


def _assign_positions(
    bucketed_df: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    row_counts_df = _compute_prefix_sums(
        bucketed_df, group_cols, order, {"_rows": lit(1)}
    )
    return row_counts_df.withColumnsRenamed(
        {"_rows_before": "position", "_rows_total": "group_size"}
    )


def _compute_prefix_sums(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    exprs: Mapping[str, Column],
) -> DataFrame:
    # A single struct join key is null-safe and lets the window reuse the join's shuffle.
    keyed_df = bucketed_df.withColumn("_part", struct(*group_cols, SLICE)).drop(SLICE)
    group_window = Window.partitionBy(*(col("_part")[name] for name in group_cols))
    offset_window = group_window.orderBy(col("_part")[SLICE])
    offsets_df = (
        keyed_df.groupBy("_part")
        .agg(*(F.sum(value).alias(name) for name, value in exprs.items()))
        .select(
            "_part",
            *(
                sum_preceding(name, offset_window).alias(f"{name}_before")
                for name in exprs
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in exprs),
        )
    )
    bucket_window = Window.partitionBy("_part").orderBy(*order)
    sums = {
        f"{name}_before": col(f"{name}_before")
        + sum_preceding(exprs[name], bucket_window)
        for name in exprs
    }
    return keyed_df.join(offsets_df, "_part").withColumns(sums).drop("_part")

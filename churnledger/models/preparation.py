"""Training data preparation: feature scaling, precision reduction and deterministic partitioning."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, struct, xxhash64

from churnledger.functions.numbers import spread
from churnledger.models.encoding import FEATURES_COLUMN
from churnledger.runtime import checkpoint, get_shuffle_partitions

# Training runs hundreds of short iterations, so each task needs enough rows to amortise its launch overhead.
ROWS_PER_FITTING_TASK = 20_000
MAX_ROWS_PER_BOOSTING_TASK = 500_000

_FLOAT_MAX = float(np.finfo(np.float32).max)


def standard_scores(rows: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a z-score expression per column, using its population standard deviation in ``rows`` (0 if constant)."""
    # Scaling by a power of two near the maximum absolute value is lossless and prevents overflow when squaring.
    max_abs = rows.agg(
        *(F.max(F.abs(col(name).cast("double"))) for name in columns)
    ).first()
    scaled = [
        col(name) / 2.0 ** (math.frexp(bound or 1)[1] - 1)
        for name, bound in zip(columns, max_abs, strict=True)
    ]
    stats = rows.agg(*(struct(avg(value), spread(value)) for value in scaled)).first()
    return {
        name: (value - mean) / stddev if stddev else lit(0.0)
        for name, value, (mean, stddev) in zip(columns, scaled, stats, strict=True)
    }


def single_precision(name: str) -> Column:
    """Clamp and cast a column to float32, so that training does not depend on the summation order of a mean."""
    return greatest(least(col(name), lit(_FLOAT_MAX)), lit(-_FLOAT_MAX)).cast("float")


def reduce_precision(name: str) -> Column:
    """Round like ``single_precision`` but keep the range of a double, using the high part of a Veltkamp split."""
    scaled = col(name) * (2.0**29 + 1)
    return scaled - (scaled - col(name))


def num_fitting_partitions(rows: DataFrame, n_rows: int) -> int:
    return max(
        1,
        min(
            math.ceil(n_rows / ROWS_PER_FITTING_TASK),
            get_shuffle_partitions(rows.sparkSession),
        ),
    )


def num_boosting_partitions(rows: DataFrame, n_rows: int, fits_at_once: int) -> int:
    """Return the partition count, capped at this fit's share of the cores unless tasks would exceed their row limit.

    Regardless of its size, each task adds launch overhead and a full histogram to shuffle in every pass.
    """
    cores_per_fit = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / fits_at_once
    )
    return max(
        min(num_fitting_partitions(rows, n_rows), cores_per_fit),
        math.ceil(n_rows / MAX_ROWS_PER_BOOSTING_TASK),
    )


def prepare_training_rows(features_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Checkpoint ``FEATURES_COLUMN`` and ``extra_columns``, partitioned and sorted by customer id.

    MLlib samples and aggregates per partition, so training is only reproducible with a deterministic layout.
    """
    n_partitions = num_fitting_partitions(features_df, features_df.count())
    sorted_df = features_df.repartition(
        n_partitions, xxhash64("customer_id")
    ).sortWithinPartitions("customer_id")
    return checkpoint(sorted_df.select(FEATURES_COLUMN, *extra_columns))

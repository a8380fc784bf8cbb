"""Isotonic recalibration: fit the best non-decreasing mapping from model scores to observed positive rates.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each bucket of
the score range is therefore pooled in its own task, and adjacent buckets are then merged in a tree,
four at a time. The pools in a bucket have strictly increasing positive rates, each a ratio of integer
counts, so ``n`` rows produce at most about ``n ** (2 / 3)`` pools, and typically ``n ** (1 / 3)``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from churnledger.operators.metrics import count_classes_by_score
from churnledger.operators.ordering import with_position
from churnledger.runtime import checkpoint

_SLICE_BITS = 16
_BITS_PER_LEVEL = 2
_POOL = ("first", "last", "n_positive", "n_scores")


def fit_isotonic_mapping(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``n_scores`` and the exact least-squares ``calibrated_score`` for each distinct score per group."""
    # Pack the group columns into a struct to make joins null-safe.
    class_counts_df = count_classes_by_score(
        outcomes.withColumn("group", struct(*group_cols)), ["group"]
    )
    score_counts_df = class_counts_df.withColumn(
        "n_scores", col("n_positive") + col("n_negative")
    )
    scores = checkpoint(with_position(score_counts_df, ["group"], ["score"]))
    last_position = scores.agg(F.max("position")).first()[0] or 0

    pools = scores.withColumns({"first": col("position"), "last": col("position")})
    for bits in range(
        _SLICE_BITS,
        max(last_position.bit_length(), _SLICE_BITS) + _BITS_PER_LEVEL,
        _BITS_PER_LEVEL,
    ):
        pools = _pool_adjacent_violators(pools, bits)

    # Emit each pool's positive rate at its first position in every bucket it spans, then forward-fill.
    spanned_bucket = explode(
        sequence(shiftright("first", _SLICE_BITS), shiftright("last", _SLICE_BITS))
    )
    pool_starts_df = pools.withColumn("slice", spanned_bucket).select(
        "group",
        greatest("first", shiftleft("slice", _SLICE_BITS)).alias("position"),
        (col("n_positive") / col("n_scores")).alias("risk"),
    )
    bucket_window = Window.partitionBy(
        "group", shiftright("position", _SLICE_BITS)
    ).orderBy("position")
    return scores.join(pool_starts_df, ["group", "position"], "left").select(
        "group.*",
        "score",
        "n_scores",
        F.max("risk").over(bucket_window).alias("calibrated_score"),
    )


def _pool_adjacent_violators(pools: DataFrame, bits: int) -> DataFrame:
    """Pool adjacent violators within each bucket of ``2 ** bits`` positions."""

    def pool_violators(bucket: pa.Table) -> pa.Table:
        stack: list[tuple[int, int, int, int]] = []
        columns = bucket.select(_POOL).sort_by("first").to_pydict().values()
        for first, last, positives, size in zip(*columns, strict=True):
            while stack and stack[-1][2] * size >= positives * stack[-1][3]:
                first, _, prev_positives, prev_size = stack.pop()
                positives = positives + prev_positives
                size = size + prev_size
            stack.append((first, last, positives, size))
        return pa.table(
            [bucket["group"][: len(stack)], *zip(*stack, strict=True)],
            ["group", *_POOL],
        )

    pools = pools.select("group", *_POOL)
    buckets = pools.withColumn("stretch", shiftright("first", bits)).groupBy(
        "group", "stretch"
    )
    return buckets.applyInArrow(pool_violators, pools.schema)

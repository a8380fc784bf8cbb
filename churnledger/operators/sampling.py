"""Stratified holdouts and folds with exact sizes.

Rows are assigned by a seeded hash of ``customer_id``, which must be unique, so assignments do not depend
on row order or partitioning. The input DataFrame is read more than once, so checkpoint it.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from churnledger.functions.keyed_random import random_key
from churnledger.operators.ordering import with_random_position
from churnledger.rules import SEED
from churnledger.runtime import checkpoint, collect_at_most

HOLDOUT_FRACTION = 0.2
MAX_CLASSES = 1000


def count_rows_by_class(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each observed class, in ascending class order."""
    return dict(
        sorted(collect_at_most(df.groupBy(label).count(), MAX_CLASSES, "classes"))
    )


def allocate_holdout_quotas(
    class_counts: Mapping[int, int], fraction: float = HOLDOUT_FRACTION
) -> dict[int, int]:
    """Allocate ``fraction`` of all rows, rounded up, across classes using the largest remainder method."""
    n_rows = sum(class_counts.values())
    n_holdout = math.ceil(Fraction(str(fraction)) * n_rows)
    quotas = {
        label_value: count * n_holdout // n_rows
        for label_value, count in class_counts.items()
    }
    classes_by_remainder = sorted(
        class_counts,
        key=lambda label_value: -(class_counts[label_value] * n_holdout % n_rows),
    )
    for label_value in classes_by_remainder[: n_holdout - sum(quotas.values())]:
        quotas[label_value] += 1
    return quotas


def stratified_split(
    df: DataFrame, label: str, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``in_holdout``: true for exactly ``fraction`` of the rows, rounded up, preserving class proportions."""
    return split_by_quotas(
        df,
        label,
        allocate_holdout_quotas(count_rows_by_class(df, label), fraction),
        seed,
    )


def split_by_quotas(
    df: DataFrame, label: str, quotas: Mapping[int, int], seed: int = SEED
) -> DataFrame:
    """Add ``in_holdout``: true for exactly the number of rows per class given in ``quotas``."""
    quota = _lookup_by_class(label, quotas)
    return _with_random_class_position(df, label, seed).select(
        *df.columns, (col("position") < quota).alias("in_holdout")
    )


def split_per_label(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Run ``stratified_split`` for each label, returning one row per label and customer."""
    df = checkpoint(df.select("customer_id", *labels))
    splits = (
        stratified_split(df, label).select(
            lit(label).alias("label_name"),
            "customer_id",
            col(label).alias("label_value"),
            "in_holdout",
        )
        for label in labels
    )
    return reduce(DataFrame.union, splits)


def assign_stratified_folds(
    df: DataFrame, label: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold``. Fold sizes differ by at most one, overall and within each class."""
    counts = count_rows_by_class(df, label)
    # Assign folds round-robin, with each class continuing from where the previous class ended.
    class_offset = _lookup_by_class(
        label, dict(zip(counts, accumulate(counts.values(), initial=0), strict=False))
    )
    fold = ((class_offset + col("position")) % n_folds + 1).cast("int")
    return _with_random_class_position(df, label, seed).select(
        *df.columns, fold.alias("fold")
    )


def _with_random_class_position(df: DataFrame, label: str, seed: int) -> DataFrame:
    return with_random_position(
        df, [label], random_key(seed, lit(label), "customer_id"), "customer_id"
    )


def _lookup_by_class(label: str, mapping: Mapping[int, int]) -> Column:
    return coalesce(
        *(
            when(col(label) == label_value, value)
            for label_value, value in mapping.items()
        ),
        lit(0)
    )

"""Bootstrap confidence intervals for AUC, clustered by customer.

A customer's weight in a resample is a Poisson draw keyed by their id, so every task can compute it without
coordination (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). The score range
is split into buckets of bounded size. Each bucket counts its concordant and tied pairs for all resamples
at once, on the exact scores, and the buckets are then combined as for a single AUC.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    percentile,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from churnledger.functions.keyed_random import GOLDEN_GAMMA, mix64, random_key
from churnledger.operators.joins import lookup_join
from churnledger.operators.metrics import count_classes_by_score, half_wins
from churnledger.operators.ordering import with_running_totals, sum_preceding
from churnledger.rules import SEED
from churnledger.runtime import checkpoint, get_shuffle_partitions
from churnledger.schemas import BIGINT, DOUBLE, schema

_SLICE_CELLS = 8192
_RESAMPLES_AT_ONCE = 64
_DRAWS_PER_HASH = 4
_DRAW_VALUES = 1 << 16
_PART_SUMS = schema(
    resample=BIGINT, n_positive=BIGINT, n_negative=BIGINT, half_wins=DOUBLE
)


def bootstrap_auc_intervals(
    outcomes: DataFrame,
    group_cols: Sequence[str],
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Return each group's customer count, exact ``auc``, and percentile interval ``auc_low`` to ``auc_high``.

    All three AUC columns are null if a class is absent. Resamples that lack a class are skipped.
    """
    # Pack the group columns into a struct to make joins null-safe.
    scores = outcomes.select(
        struct(*group_cols).alias("group"), "customer_id", "score", "outcome"
    )
    counts_df = checkpoint(count_classes_by_score(scores, ["group", "customer_id"]))
    keyed_df = (
        _with_score_buckets(counts_df)
        .withColumn("key", random_key(seed, "customer_id"))
        .drop("customer_id")
    )

    positives = col("n_positive")
    negatives = col("n_negative")
    bucket_half_wins = when(
        col("is_one_score"), half_wins(positives, lit(0), negatives)
    ).otherwise(col("half_wins"))
    total_half_wins = F.sum(
        bucket_half_wins + half_wins(positives, col("beaten"), lit(0))
    ).cast("double")
    auc_df = (
        _resample_parts(keyed_df, n_resamples)
        .groupBy("group", "resample", "slice", "is_one_score")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_positive", "n_negative", "half_wins")
            )
        )
        .withColumn(
            "beaten",
            sum_preceding(
                negatives, Window.partitionBy("group", "resample").orderBy("slice")
            ),
        )
        .groupBy("group", "resample")
        .agg(
            try_divide(
                total_half_wins, 2.0 * F.sum(positives) * F.sum(negatives)
            ).alias("auc")
        )
    )
    is_observed = col("resample") == 0
    bounds = percentile(
        when(~is_observed, col("auc")), [(1 - confidence) / 2, (1 + confidence) / 2]
    )
    intervals_df = auc_df.groupBy("group").agg(
        F.max(when(is_observed, col("auc"))).alias("auc"),
        bounds[0].alias("auc_low"),
        bounds[1].alias("auc_high"),
    )
    group_sizes_df = counts_df.groupBy("group").agg(
        count_distinct("customer_id").alias("n_customers")
    )
    return group_sizes_df.join(intervals_df, "group").select(
        "group.*", "n_customers", "auc", "auc_low", "auc_high"
    )


def _with_score_buckets(counts_df: DataFrame) -> DataFrame:
    """Add a score bucket (``slice``) and a salt (``part``) that limits each part to about ``_SLICE_CELLS`` rows.

    A score whose rows cross a bucket boundary gets its own bucket, and only those buckets have multiple parts.
    """
    scores = with_running_totals(
        counts_df.groupBy("group", "score").count(), ["group"], ["score"], ["count"]
    )
    first, last = (
        expr(f"({offset}) DIV {_SLICE_CELLS}")
        for offset in ("count_before", "count_before + count - 1")
    )
    buckets_df = scores.select(
        "group",
        "score",
        (first + last).alias("slice"),
        (last - first + 1).alias("parts"),
    )
    return lookup_join(counts_df, checkpoint(buckets_df), ["group", "score"]).select(
        *counts_df.columns,
        "slice",
        (col("parts") > 1).alias("is_one_score"),
        pmod(xxhash64("customer_id"), "parts").alias("part"),
    )


def _resample_parts(df: DataFrame, n_resamples: int) -> DataFrame:
    """Compute each part's weighted class counts and ``half_wins`` per ``resample``. Resample 0 is unweighted."""
    id_cols = ["group", "slice", "is_one_score"]

    def count_pairs(part: pa.Table) -> pa.Table:
        part = part.sort_by("score")
        keys = part["key"].to_numpy().view(np.uint64)
        score_end_indices = np.flatnonzero(
            np.diff(part["score"].to_numpy(), append=np.nan)
        )
        counts = [part[name].to_numpy() for name in ("n_positive", "n_negative")]
        batch_sums = []
        for batch_start in range(0, n_resamples + 1, _RESAMPLES_AT_ONCE):
            weights = _poisson_weights(keys, batch_start)
            positives, negatives = (
                np.cumsum(weights * count, axis=1)[:, score_end_indices]
                for count in counts
            )
            half_wins_per_positive = 2.0 * negatives - np.diff(negatives, prepend=0)
            batch_half_wins = (
                np.diff(positives, prepend=0) * half_wins_per_positive
            ).sum(axis=1)
            batch_sums.append(
                (positives[:, -1].copy(), negatives[:, -1].copy(), batch_half_wins)
            )
        resample_ids = np.arange(n_resamples + 1)
        columns = [
            resample_ids,
            *(
                np.concatenate(batches)[resample_ids]
                for batches in zip(*batch_sums, strict=True)
            ),
        ]
        id_table = part.select(id_cols).take(np.zeros_like(resample_ids))
        return pa.table([*id_table.columns, *columns], [*id_cols, *_PART_SUMS.names])

    # An explicit partition count stops AQE from coalescing the small but compute-heavy parts into a few tasks.
    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), "group", "slice", "part"
    )
    sums_df = partitioned_df.groupBy("group", "slice", "part").applyInArrow(
        count_pairs, schema(df[id_cols].schema, _PART_SUMS)
    )
    return sums_df.withColumn("half_wins", col("half_wins").cast("decimal(38, 0)"))


def _poisson_weights(keys: np.ndarray, first: int) -> np.ndarray:
    """Draw Poisson(1) weights of shape ``(_RESAMPLES_AT_ONCE, len(keys))``, starting at resample ``first``."""
    counters = np.arange(
        first // _DRAWS_PER_HASH,
        (first + _RESAMPLES_AT_ONCE) // _DRAWS_PER_HASH,
        dtype=np.uint64,
    )
    draws = mix64(keys[:, None] + counters * GOLDEN_GAMMA).view(np.uint16).T
    scaled_cdf = np.rint(
        _DRAW_VALUES
        * np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
    )
    weights = (
        np.arange(len(scaled_cdf), dtype=np.uint8)
        .repeat(np.diff(scaled_cdf, prepend=0).astype(int))
        .take(draws)
    )
    if first == 0:
        weights[0] = 1
    return weights

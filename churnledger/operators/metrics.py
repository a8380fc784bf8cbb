"""Exact binary classification metrics for any grouping of scored rows.

Scores are not rounded or binned unless the metric is defined on bins, and no group is ever
sorted in a single task. By default, inputs have a ``score`` column and a 0/1 ``outcome`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
    try_divide,
)

from churnledger.functions.numbers import probability_bin
from churnledger.operators.ordering import (
    SLICE,
    with_range_buckets,
    with_running_totals,
    sum_preceding,
    with_position,
)


def compute_score_metrics(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    outcome: str = "outcome",
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute class counts, mean score, positive rate, Brier score and ROC AUC.

    ``auc`` is the share of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null if either class is absent. Columns listed in ``sums`` are also
    summed per group. Metrics that the caller does not select are not computed.

    Pairs are counted without being materialized: first within each score range bucket, then across
    buckets, where every positive outranks all negatives in lower buckets.
    """
    positives = col("n_positive")
    negatives = col("n_negative")
    score_value = col(score)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_positive", "n_negative", *sums)
    ]

    bucket_window = Window.partitionBy(*group_cols, SLICE).orderBy(score)
    bucket_totals = (
        with_range_buckets(
            count_classes_by_score(df, group_cols, score, outcome, sums),
            group_cols,
            [score],
        )
        .withColumn("beaten", sum_preceding(negatives, bucket_window))
        .groupBy(*group_cols, SLICE)
        .agg(
            *sum_exprs,
            F.sum(half_wins(positives, col("beaten"), negatives)).alias("half_wins"),
            F.sum((positives + negatives) * score_value).alias("score_sum"),
            F.sum(
                positives * (1 - score_value) ** 2 + negatives * score_value**2
            ).alias("squared_error"),
        )
    )
    totals = (
        bucket_totals.withColumn(
            "beaten",
            sum_preceding(negatives, Window.partitionBy(*group_cols).orderBy(SLICE)),
        )
        .groupBy(*group_cols)
        .agg(
            *sum_exprs,
            F.sum(col("half_wins") + half_wins(positives, col("beaten"), lit(0))).alias(
                "half_wins"
            ),
            F.sum("score_sum").alias("score_sum"),
            F.sum("squared_error").alias("squared_error"),
        )
    )
    n_scores = positives + negatives
    return totals.select(
        *group_cols,
        *sums,
        n_scores.alias("n_scores"),
        positives,
        negatives,
        (col("score_sum") / n_scores).alias("mean_score"),
        (positives / n_scores).alias("positive_rate"),
        (col("squared_error") / n_scores).alias("brier_score"),
        try_divide(col("half_wins").cast("double"), 2.0 * positives * negatives).alias(
            "auc"
        ),
    )


def half_wins(
    positives: Column, lower_negatives: Column, tied_negatives: Column
) -> Column:
    """Return twice the Mann-Whitney U contribution of ``positives``: 2 per concordant pair and 1 per tie.

    Pair counts exceed 2 ** 63 at a few billion rows. Decimals keep them exact, so identical
    rankings have identical AUCs regardless of summation order.
    """
    return positives.cast("decimal(19, 0)") * (2 * lower_negatives + tied_negatives)


def count_classes_by_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    outcome: str = "outcome",
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_positive`` and ``n_negative`` per distinct score, collapsing ties into one row."""
    return df.groupBy(*group_cols, score).agg(
        count_if(col(outcome) == 1).alias("n_positive"),
        count_if(col(outcome) == 0).alias("n_negative"),
        *(F.sum(name).alias(name) for name in sums),
    )


def compute_brier_scores(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the Brier score (mean squared error), along with a baseline that always predicts the positive rate."""
    positive_rate = col("positive_rate")
    return (
        df.groupBy(*group_cols)
        .agg(
            count("*").alias("n_scores"),
            avg("outcome").alias("positive_rate"),
            avg((col("score") - col("outcome")) ** 2).alias("brier_score"),
        )
        .withColumn("baseline_brier", positive_rate * (1 - positive_rate))
    )


def calibration_table(
    df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute predicted and observed rates per probability bin, and each group's expected calibration error."""
    group_window = Window.partitionBy(*group_cols)
    weighted_error = col("n_scores") * F.abs(col("mean_score") - col("observed_rate"))
    return (
        df.groupBy(
            *group_cols, probability_bin(col("score"), n_bins).alias("score_bin")
        )
        .agg(
            count("*").alias("n_scores"),
            F.sum("outcome").alias("n_positive"),
            avg("score").alias("mean_score"),
            avg("outcome").alias("observed_rate"),
        )
        .withColumn(
            "calibration_error",
            F.sum(weighted_error).over(group_window)
            / F.sum("n_scores").over(group_window),
        )
    )


def gains_by_decile(
    df: DataFrame, group_cols: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Compute the positive count, cumulative gain and lift per score decile, highest scores first."""
    scores = df.select(*group_cols, "score", "outcome", tie_breaker)
    ranked = with_position(scores, group_cols, [desc("score"), tie_breaker])
    decile = expr("1 + 10 * position div group_size").cast("int")
    deciles = ranked.groupBy(*group_cols, decile.alias("decile")).agg(
        count("*").alias("n_scores"),
        F.sum("outcome").alias("n_positive"),
        F.min("score").alias("min_score"),
    )
    group_window = Window.partitionBy(*group_cols)
    total_positives = F.sum("n_positive").over(group_window)
    overall_rate = total_positives / F.sum("n_scores").over(group_window)
    return deciles.withColumns(
        {
            "cumulative_gain": try_divide(
                F.sum("n_positive").over(group_window.orderBy("decile")),
                total_positives,
            ),
            "lift": try_divide(col("n_positive") / col("n_scores"), overall_rate),
        }
    )


def find_best_f1_thresholds(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the inclusive score threshold that maximizes F1 (the highest on a tie), with its confusion matrix."""
    candidates = with_running_totals(
        count_classes_by_score(df, group_cols),
        group_cols,
        [desc("score")],
        ["n_positive", "n_negative"],
    )
    true_positives = col("n_positive_before") + col("n_positive")
    false_positives = col("n_negative_before") + col("n_negative")
    confusion_matrix = struct(
        col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (col("n_positive_total") - true_positives).alias("false_negatives"),
        (col("n_negative_total") - false_positives).alias("true_negatives"),
    )
    f1 = (
        2
        * true_positives
        / (true_positives + false_positives + col("n_positive_total"))
    )
    best = F.max(struct(f1.alias("f1"), confusion_matrix.alias("confusion")))
    return (
        candidates.groupBy(*group_cols)
        .agg(best.alias("best"))
        .select(*group_cols, "best.confusion.*", "best.f1")
    )

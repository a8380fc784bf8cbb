"""Audit the training frame for dropped customers, data leakage and feature drift."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    expr,
    get,
    greatest,
    inline,
    isnan,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    posexplode,
    struct,
    try_divide,
    when,
)

from churnledger.functions.numbers import spread
from churnledger.functions.predicates import (
    has_churned,
    in_lookback,
    is_bill,
    is_late_bill,
)
from churnledger.operators.frames import explode_labels
from churnledger.operators.metrics import compute_score_metrics
from churnledger.operators.ordering import with_running_totals
from churnledger.rules import DEFAULT_RULES, FEATURES, LABELS, NUMERIC_INPUTS, Rules
from churnledger.runtime import create_small_dataframe

# Compare values at this precision so that means differing only by summation order are treated as equal.
COMPARISON_DECIMALS = 6
PSI_BINS = 10
PSI_MIN_SHARE = 0.0001


def compute_frame_attrition(snapshot: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer counts and churn by ``reason``: 'no_usage', the first missing input's name, or 'kept'."""
    reason = coalesce(
        when(col("as_of_date").isNull(), "no_usage"),
        *(when(isnull(name) | isnan(name), name) for name in NUMERIC_INPUTS),
        lit("kept"),
    )
    return (
        customers.join(snapshot, "customer_id", "left")
        .groupBy(reason.alias("reason"))
        .agg(
            count("*").alias("n_customers"), count_if(has_churned()).alias("n_churned")
        )
        .withColumn("churn_rate", col("n_churned") / col("n_customers"))
    )


def label_horizon_sweep(
    frame: DataFrame,
    usage: DataFrame,
    as_of: date,
    horizons: Sequence[int],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the share of the frame's customers with a late bill within each horizon.

    The share never decreases as the horizon grows. ``horizon_complete`` is false when the usage
    data ends before the horizon does, so late bills may be missing.
    """
    days_ahead = datediff("event_date", lit(as_of))
    future_usage = usage.filter(col("event_date") > as_of)
    first_late_bills = (
        future_usage.filter(
            is_late_bill(rules)
            & (col("event_date") <= as_of + timedelta(max(horizons)))
        )
        .groupBy("customer_id")
        .agg(F.min(days_ahead).alias("days_to_late_bill"))
    )
    positive_counts = [
        struct(
            lit(days).alias("horizon_days"),
            count_if(col("days_to_late_bill") <= days).alias("n_positive"),
        )
        for days in horizons
    ]
    days_covered = coalesce(future_usage.agg(F.max(days_ahead)).scalar(), lit(0))
    return (
        frame.join(first_late_bills, "customer_id", "left")
        .agg(count("*").alias("n_rows"), array(*positive_counts).alias("positives"))
        .select("n_rows", inline("positives"))
        .select(
            "horizon_days",
            "n_rows",
            "n_positive",
            try_divide("n_positive", "n_rows").alias("positive_rate"),
            (days_covered >= col("horizon_days")).alias("horizon_complete"),
        )
    )


def find_payment_leakage(
    usage: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find customers whose features use bills still unpaid on ``as_of``, with point-in-time values for comparison."""
    days_to_pay = col("days_to_pay")
    bill_age = datediff(lit(as_of), "event_date")
    return (
        usage.filter(in_lookback([as_of], rules) & is_bill() & days_to_pay.isNotNull())
        .groupBy("customer_id")
        .agg(
            count_if(days_to_pay > bill_age).alias("n_open_bills"),
            avg(days_to_pay).alias("avg_days_to_pay_90d"),
            avg(when(days_to_pay <= bill_age, days_to_pay)).alias("avg_settled_days"),
            count_if(is_late_bill(rules)).alias("late_payment_count_90d"),
            count_if(is_late_bill(rules) & (bill_age > rules.late_after_days)).alias(
                "known_late_count"
            ),
        )
        .filter(col("n_open_bills") > 0)
    )


def single_input_auc(frame: DataFrame) -> DataFrame:
    """Compute the univariate AUC of each numeric input for each label. A ``strength`` near 1 suggests leakage."""
    keys = ["label_name", "input_name"]
    values = _unpivot_rounded_values(
        frame, LABELS, NUMERIC_INPUTS, "input_name"
    ).select("*", explode_labels())
    all_pairs = create_small_dataframe(
        frame.sparkSession,
        [(label, name) for label in LABELS for name in NUMERIC_INPUTS],
        "label_name string, input_name string",
    )
    return all_pairs.join(
        compute_score_metrics(values, keys, "value", "label_value"), keys, "left"
    ).select(*keys, "auc", greatest("auc", 1 - col("auc")).alias("strength"))


def compute_input_correlations(frame: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric columns in one pass; null if either is constant."""
    columns = [*NUMERIC_INPUTS, *LABELS]
    pairs = list(combinations(columns, 2))
    moments = frame.select(*(col(name).cast("double") for name in columns)).agg(
        count("*").alias("n_rows"),
        map_from_arrays(lit(columns), array(*map(spread, columns))).alias("spreads"),
        array(*(covar_pop(a, b) for a, b in pairs)).alias("covariances"),
    )
    column_a, column_b = (
        get(lit(list(names)), "pair") for names in zip(*pairs, strict=True)
    )
    stddevs = col("spreads")
    return moments.select(
        "*", posexplode("covariances").alias("pair", "covariance")
    ).select(
        column_a.alias("column_a"),
        column_b.alias("column_b"),
        "n_rows",
        try_divide("covariance", stddevs[column_a] * stddevs[column_b]).alias(
            "correlation"
        ),
    )


def feature_drift(
    snapshots: DataFrame, baseline_date: date, current_date: date
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov (KS) distance and population stability index (PSI).

    PSI bins values at the baseline deciles. A value is above the k-th decile if and only if at
    least k tenths of the baseline are below it, so the running totals used for the KS distance
    also determine the bins.
    """
    counts = (
        _unpivot_rounded_values(snapshots, ["as_of_date"], FEATURES, "feature_name")
        .filter(col("value").isNotNull())
        .groupBy("feature_name", "value")
        .agg(
            count_if(col("as_of_date") == baseline_date).alias("baseline"),
            count_if(col("as_of_date") == current_date).alias("current"),
        )
    )

    def empirical_cdf(period: str) -> Column:
        return try_divide(col(f"{period}_before") + col(period), f"{period}_total")

    def bin_share(period: str) -> Column:
        total = col(f"{period}_total")
        return when(total > 0, greatest(try_divide(period, total), lit(PSI_MIN_SHARE)))

    decile_index = expr(f"{PSI_BINS} * baseline_before div greatest(baseline_total, 1)")
    bins = (
        with_running_totals(
            counts, ["feature_name"], ["value"], ["baseline", "current"]
        )
        .groupBy(
            "feature_name",
            "baseline_total",
            "current_total",
            least(decile_index, lit(PSI_BINS - 1)),
        )
        .agg(
            F.sum("baseline").alias("baseline"),
            F.sum("current").alias("current"),
            F.max(F.abs(empirical_cdf("baseline") - empirical_cdf("current"))).alias(
                "widest_gap"
            ),
        )
    )
    baseline_share = bin_share("baseline")
    current_share = bin_share("current")
    all_features = create_small_dataframe(
        snapshots.sparkSession, [(name,) for name in FEATURES], "feature_name string"
    )
    return (
        bins.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature_name")
        .agg(
            coalesce(F.sum("baseline"), lit(0)).alias("n_baseline"),
            coalesce(F.sum("current"), lit(0)).alias("n_current"),
            F.max("widest_gap").alias("ks_distance"),
            F.sum(
                (current_share - baseline_share) * log(current_share / baseline_share)
            ).alias("psi"),
        )
    )


def _unpivot_rounded_values(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot ``value_cols`` to long format, with one rounded ``value`` per input row and column."""
    rounded = (
        F.round(name, COMPARISON_DECIMALS).cast("double").alias(name)
        for name in value_cols
    )
    return df.select(*id_cols, *rounded).unpivot(
        list(id_cols), list(value_cols), name_col, "value"
    )

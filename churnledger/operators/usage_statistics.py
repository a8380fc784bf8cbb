"""Usage distribution statistics: approximate counts and percentiles, and gamma distribution fits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    log,
    log1p,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from churnledger.functions.predicates import is_bill, has_event_date
from churnledger.operators.joins import lookup_join
from churnledger.rules import DEFAULT_RULES, Rules
from churnledger.runtime import checkpoint

MEASURES = ("data_usage_mb", "voice_minutes", "days_to_pay")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# A single task merges all partial sketches for a group, so the task count must not grow with the data.
MAX_SKETCHING_TASKS = 16_384

_NEWTON_STEPS = 4
_DIGAMMA_SHIFT = 10
# The terms c / x ** p of the asymptotic series of ln(x) - digamma(x), as {p: c}.
_DIGAMMA_SERIES = {
    1: 1 / 2,
    2: 1 / 12,
    4: -1 / 120,
    6: 1 / 252,
    8: -1 / 240,
    10: 1 / 132,
}


def estimate_active_customers(
    usage: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct customers for each date with usage and for both feature windows ending on that date.

    Only one fixed-size HyperLogLog sketch per day and task is shuffled. Windows are unions of daily sketches.
    """
    age = col("age")

    def estimate_active_count(window_days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(age < window_days, col("sketch")))
        )

    return (
        usage.filter(has_event_date())
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy("event_date")
        # Hash the IDs first, because HLL sketches ignore empty strings.
        .agg(hll_sketch_agg(xxhash64("customer_id"), SKETCH_PRECISION).alias("sketch"))
        .withColumn("age", explode(sequence(lit(0), lit(rules.lookback_days))))
        .groupBy(date_add("event_date", age).alias("as_of_date"))
        .agg(
            estimate_active_count(1).alias("active_1d"),
            estimate_active_count(rules.usage_days).alias("active_30d"),
            estimate_active_count(rules.lookback_days + 1).alias("active_90d"),
        )
        .filter(col("active_1d") > 0)
    )


def find_heavy_hitters(usage: DataFrame, min_share: float = 0.009) -> DataFrame:
    """Return the customers that account for at least ``min_share`` of all usage rows, with exact row counts.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives, and a second
    scan counts only those candidates. Neither pass shuffles a row per customer.
    """
    candidates = (
        usage.coalesce(MAX_SKETCHING_TASKS)
        .freqItems(["customer_id"], min_share / 2)
        .first()[0]
    )
    candidate_id = when(col("customer_id").isin(candidates), col("customer_id"))
    counts = checkpoint(
        usage.groupBy(candidate_id.alias("customer_id")).agg(
            count("*").alias("estimated_rows")
        )
    )
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    ).filter(
        isnotnull("customer_id")
        & (col("estimated_rows") >= min_share * col("total_rows"))
    )


def estimate_quantiles(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the approximate median and upper percentiles of each measure per contract."""
    measures = usage.select(
        "customer_id", *(_measure_column(name).alias(name) for name in MEASURES)
    )
    estimates = percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        lookup_join(
            measures, customers.select("customer_id", "contract"), ["customer_id"]
        )
        .unpivot("contract", list(MEASURES), "measure_name", "value")
        .filter(isnotnull("value"))
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy("contract", "measure_name")
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def fit_gamma_distributions(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Fit a gamma distribution to each measure's positive values per contract by maximum likelihood.

    The fit needs only sufficient statistics, which are pre-aggregated per customer before the join.
    Shape and scale are null for groups with fewer than two distinct values.
    """

    def aggregate_stats(name: str) -> Column:
        value = when(_measure_column(name) > 0, col(name))
        return struct(
            count(value).alias("n"),
            F.sum(value).alias("total"),
            F.sum(log(value)).alias("log_total"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        ).alias(name)

    mean = F.sum("sums.total") / F.sum("sums.n")
    # ln(mean(x)) - mean(ln(x)) is positive given two distinct values. Clamp it to guard against rounding error.
    log_gap = greatest(
        log(mean) - F.sum("sums.log_total") / F.sum("sums.n"), lit(2.0**-52)
    )
    moments = (
        usage.groupBy("customer_id")
        .agg(*map(aggregate_stats, MEASURES))
        .join(customers, "customer_id")
        .unpivot("contract", list(MEASURES), "measure_name", "sums")
        .filter(col("sums.n") > 0)
        .groupBy("contract", "measure_name")
        .agg(
            F.sum("sums.n").alias("n_values"),
            mean.alias("mean"),
            when(F.min("sums.lowest") < F.max("sums.highest"), log_gap).alias(
                "log_gap"
            ),
        )
    )
    scale = col("mean") / col("gamma_shape")
    return _with_gamma_shape(moments).select(
        "contract",
        "measure_name",
        "n_values",
        "gamma_shape",
        scale.alias("gamma_scale"),
    )


def _measure_column(name: str) -> Column:
    """Return the column for a measure. ``days_to_pay`` applies only to bills and is null on other rows."""
    return when(is_bill(), col(name)) if name == "days_to_pay" else col(name)


def _with_gamma_shape(moments: DataFrame) -> DataFrame:
    """Solve ln(k) - digamma(k) = ``log_gap`` for k (Minka, "Estimating a Gamma distribution", 2002)."""
    gap = col("log_gap")
    shape = col("gamma_shape")
    # The series is accurate only for large arguments, so shift the argument using the digamma recurrence.
    shifted_shape = shape + _DIGAMMA_SHIFT
    recurrence_terms = [1 / (shape + step) for step in range(_DIGAMMA_SHIFT)]
    value = (
        sum(c / shifted_shape**p for p, c in _DIGAMMA_SERIES.items())
        + sum(recurrence_terms)
        - log1p(_DIGAMMA_SHIFT / shape)
    )
    derivative = (
        _DIGAMMA_SHIFT / (shape * shifted_shape)
        - sum(p * c / shifted_shape ** (p + 1) for p, c in _DIGAMMA_SERIES.items())
        - sum(term**2 for term in recurrence_terms)
    )
    moments = moments.withColumn(
        "gamma_shape", (3 - gap + sqrt((gap - 3) ** 2 + 24 * gap)) / (12 * gap)
    )
    for _ in range(_NEWTON_STEPS):
        moments = moments.withColumn("gamma_shape", shape - (value - gap) / derivative)
    return moments

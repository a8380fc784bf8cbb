"""Join logged scores to observed outcomes and compare model performance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from churnledger import schemas
from churnledger.functions.numbers import to_indicator
from churnledger.functions.predicates import has_churned, is_valid_score
from churnledger.operators.labels import first_late_day, late_days_by_customer
from churnledger.operators.metrics import compute_score_metrics
from churnledger.rules import (
    CHURN_LABEL,
    DEFAULT_RULES,
    LABELS,
    LATE_PAYMENT_LABEL,
    Rules,
)

MODEL_KEY = ("label_name", "model_version")
SUBGROUP_ATTRIBUTES = ("contract", "payment_method", "gender", "senior_citizen")


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid score per customer, model and date, ignoring unknown labels."""
    return (
        score_log.filter(is_valid_score() & col("label_name").isin(*LABELS))
        .groupBy("customer_id", *MODEL_KEY, "as_of_date")
        .agg(
            F.max("score_id").alias("score_id"),
            max_by("score", "score_id").alias("score"),
        )
    )


def score_outcomes(
    score_log: DataFrame,
    customers: DataFrame,
    usage: DataFrame,
    rules: Rules = DEFAULT_RULES,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid score per customer, model and date, with its 0/1 ``outcome``.

    The churn outcome is the customer's current churn status. The late-payment outcome is whether a late
    bill falls within the horizon after the scoring date. ``attributes`` are customer columns to keep.
    """
    late_days_df = late_days_by_customer(
        usage.filter(_scored_horizon_filter(score_log, rules)), rules
    )
    actuals_df = customers.join(late_days_df, "customer_id", "left")
    outcome = when(col("label_name") == CHURN_LABEL, has_churned()).otherwise(
        first_late_day(rules).isNotNull()
    )
    return (
        get_latest_scores(score_log)
        .join(actuals_df, "customer_id")
        .select(
            *schemas.SCORE_LOG.names,
            to_indicator(outcome).alias("outcome"),
            *attributes,
        )
    )


def score_log_attrition(score_log: DataFrame, customers: DataFrame) -> DataFrame:
    """Count each model's logged scores by the reason ``score_outcomes`` excludes them, or as 'kept'.

    Reasons are checked in order: 'unknown_label', 'invalid_score', 'unknown_customer', and
    'superseded' by a later score for the same customer and date.
    """
    drop_reason = (
        when(~col("label_name").isin(*LABELS), "unknown_label")
        .when(col("is_valid") == 0, "invalid_score")
        .when(isnull("is_known"), "unknown_customer")
    )
    # Unless another reason applies, the latest score per customer and date is kept and the rest are superseded.
    reason_counts = array(
        struct(drop_reason.otherwise("kept").alias("reason"), lit(1).alias("n_scores")),
        struct(
            drop_reason.otherwise("superseded").alias("reason"),
            (col("count") - 1).alias("n_scores"),
        ),
    )
    return (
        score_log.groupBy(
            "customer_id",
            *MODEL_KEY,
            "as_of_date",
            to_indicator(is_valid_score()).alias("is_valid"),
        )
        .count()
        .join(
            customers.select("customer_id", lit(True).alias("is_known")),
            "customer_id",
            "left",
        )
        .select(*MODEL_KEY, inline(reason_counts))
        .groupBy(*MODEL_KEY, "reason")
        .agg(F.sum("n_scores").alias("n_scores"))
        .filter(col("n_scores") > 0)
    )


def subgroup_metrics(
    outcomes: DataFrame, attributes: Sequence[str] = SUBGROUP_ATTRIBUTES
) -> DataFrame:
    """Compute each model's metrics for every value of the given customer attributes in ``outcomes``."""
    id_cols = [*MODEL_KEY, "score", "outcome"]
    group_cols = [*MODEL_KEY, "attribute_name", "attribute_value"]
    wide_df = outcomes.select(
        *id_cols, *(col(name).cast("string") for name in attributes)
    )
    long_df = wide_df.unpivot(
        id_cols, list(attributes), "attribute_name", "attribute_value"
    )
    return compute_score_metrics(long_df, group_cols).select(
        *group_cols, "n_scores", "mean_score", "positive_rate", "brier_score", "auc"
    )


def compare_versions(outcomes: DataFrame) -> DataFrame:
    """Compute Brier score and AUC for each pair of model versions, on the customers and dates both scored.

    ``outcomes`` holds one row per version for a customer, label and date, so the self-join's fan-out is
    bounded by the number of versions in use.
    """
    join_keys = ["customer_id", "label_name", "as_of_date"]
    pair_cols = ["label_name", "version_a", "version_b"]

    def alias_columns(side: str) -> list[Column]:
        return [col("model_version").alias(f"version_{side}"), col("score").alias(side)]

    b_is_closer = when(col("outcome") == 1, col("b") > col("a")).otherwise(
        col("b") < col("a")
    )
    paired_df = (
        outcomes.select(*join_keys, "outcome", *alias_columns("a"))
        .join(outcomes.select(*join_keys, *alias_columns("b")), join_keys)
        .filter(col("version_a") < col("version_b"))
        .withColumn("n_b_closer", to_indicator(b_is_closer))
        .unpivot([*pair_cols, "outcome", "n_b_closer"], ["a", "b"], "side", "score")
    )

    def pivot_metric(metric: str, side: str) -> Column:
        return F.max(when(col("side") == side, col(metric)))

    return (
        compute_score_metrics(paired_df, [*pair_cols, "side"], sums=["n_b_closer"])
        .groupBy(*pair_cols)
        .agg(
            F.max("n_scores").alias("n_pairs"),
            pivot_metric("brier_score", "a").alias("brier_a"),
            pivot_metric("brier_score", "b").alias("brier_b"),
            pivot_metric("auc", "a").alias("auc_a"),
            pivot_metric("auc", "b").alias("auc_b"),
            F.max("n_b_closer").alias("n_b_closer"),
        )
    )


def _scored_horizon_filter(score_log: DataFrame, rules: Rules) -> Column:
    """Build a usage filter spanning the late-payment scores' horizons, with literal bounds for predicate pushdown."""
    # Use epoch days, because a mistyped date may lie outside the year range that Python can pass to Spark.
    epoch_day = unix_date("as_of_date")
    scores = score_log.filter(
        is_valid_score() & (col("label_name") == LATE_PAYMENT_LABEL)
    )
    min_day, max_day = (
        lit(bound).cast("int")
        for bound in scores.agg(F.min(epoch_day), F.max(epoch_day)).first()
    )
    bounds = map(date_from_unix_date, (min_day + 1, max_day + rules.horizon_days))
    return col("event_date").between(*bounds)

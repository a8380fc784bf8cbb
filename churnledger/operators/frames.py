"""Build training frames from features up to an as-of date and labels from after it.

No usage row contributes to both a feature and the late-payment label of the same training row.
There are three caveats. Customer attributes and churn are current values, because the customer
table has no history. A bill dated on or before the as-of date contributes its payment delay even
if it was paid later (see ``find_payment_leakage``). Any part of the horizon past the end of the
usage data is treated as "not late" (see ``label_horizon_sweep``).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from churnledger.functions.numbers import to_indicator
from churnledger.functions.predicates import has_churned, in_horizon
from churnledger.operators.labels import first_late_day, late_days_by_customer
from churnledger.rules import (
    CHURN_LABEL,
    DEFAULT_RULES,
    INPUTS,
    LABELS,
    LATE_PAYMENT_LABEL,
    NUMERIC_INPUTS,
    Rules,
)


def build_model_inputs(snapshots: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the snapshot rows eligible for scoring: known customers with all nine numeric inputs.

    Missing values are not imputed. Rows with a missing categorical input are kept.
    """
    return (
        snapshots.join(customers, "customer_id")
        .dropna(subset=list(NUMERIC_INPUTS))
        .select(
            "as_of_date",
            "customer_id",
            *INPUTS,
            to_indicator(has_churned()).alias(CHURN_LABEL)
        )
    )


def build_training_frames(
    snapshots: DataFrame,
    customers: DataFrame,
    usage: DataFrame,
    dates: Sequence[date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build model inputs from the snapshots for ``dates``, with both labels for each row's as-of date."""
    horizon_usage = usage.filter(in_horizon(dates, rules))
    return (
        build_model_inputs(
            snapshots.filter(col("as_of_date").isin(list(dates))), customers
        )
        .join(late_days_by_customer(horizon_usage, rules), "customer_id", "left")
        .withColumn(LATE_PAYMENT_LABEL, to_indicator(first_late_day(rules).isNotNull()))
        .select("as_of_date", "customer_id", *INPUTS, *LABELS)
    )


def training_frame(
    snapshots: DataFrame,
    customers: DataFrame,
    usage: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per customer for ``as_of``, with the id, the eleven inputs and the two labels."""
    return build_training_frames(snapshots, customers, usage, [as_of], rules).drop(
        "as_of_date"
    )


def explode_labels() -> Column:
    """Explode a frame row into one row per label, with ``label_name`` and ``label_value`` columns."""
    labels = (
        struct(lit(name).alias("label_name"), col(name).alias("label_value"))
        for name in LABELS
    )
    return inline(array(*labels))

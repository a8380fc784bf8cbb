"""Business-rule predicates for conformed usage, customer and score rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from churnledger.rules import DEFAULT_RULES, Rules


def has_event_date() -> Column:
    return col("event_date").isNotNull()


def event_date_between(start_date: date, end_date: date) -> Column:
    return col("event_date").between(start_date, end_date)


def in_lookback(dates: Sequence[date], rules: Rules = DEFAULT_RULES) -> Column:
    """Match events from the start of the earliest date's lookback window through the latest date."""
    return event_date_between(rules.lookback_start(min(dates)), max(dates))


def in_horizon(dates: Sequence[date], rules: Rules = DEFAULT_RULES) -> Column:
    """Match events after the earliest date, through the end of the latest date's label horizon."""
    return event_date_between(
        rules.horizon_start(min(dates)), rules.horizon_end(max(dates))
    )


def is_bill() -> Column:
    return col("is_billing_event")


def is_late_bill(rules: Rules = DEFAULT_RULES) -> Column:
    """Match bills whose ``days_to_pay`` exceeds the late threshold. A null value does not count as late."""
    return is_bill() & (col("days_to_pay") > rules.late_after_days)


def has_churned() -> Column:
    """Return true if ``churn`` is exactly 'Yes', and false for any other value, including null."""
    return col("churn").eqNullSafe("Yes")


def is_valid_score() -> Column:
    """Match scores in [0, 1]. NaN sorts above 1 in Spark, so it is also rejected."""
    return col("score").between(0.0, 1.0)

"""Build the late-payment label using only usage after the as-of date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, collect_set, datediff

from churnledger.functions.numbers import to_indicator
from churnledger.functions.predicates import in_horizon, has_event_date, is_late_bill
from churnledger.rules import DEFAULT_RULES, LATE_PAYMENT_LABEL, Rules


def build_late_payment_labels(
    usage: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each customer with usage in the horizon after ``as_of``: 1 if any bill in it is late, else 0."""
    return (
        usage.filter(in_horizon([as_of], rules))
        .groupBy("customer_id")
        .agg(F.max(to_indicator(is_late_bill(rules))).alias(LATE_PAYMENT_LABEL))
    )


def late_days_by_customer(usage: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per late-paying customer, with the dates of their late bills as ``late_days``.

    The set has at most one entry per calendar day, however many bills an account has. Joining on
    ``customer_id`` gives the label for any date without a range join or row fan-out.
    """
    late_bills = usage.filter(has_event_date() & is_late_bill(rules))
    return late_bills.groupBy("customer_id").agg(
        collect_set("event_date").alias("late_days")
    )


def first_late_day(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the earliest date in ``late_days`` within the horizon after ``as_of_date``, or null if none."""
    return array_min(
        F.filter(
            "late_days",
            lambda day: datediff(day, "as_of_date").between(1, rules.horizon_days),
        )
    )

"""Payment behaviour: delay aging, monthly roll rates, late-payer watchlists and repeat late payments."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    bool_or,
    col,
    count,
    datediff,
    desc,
    explode,
    isnull,
    lead,
    trunc,
    when,
)

from churnledger.functions.predicates import (
    in_lookback,
    is_bill,
    has_event_date,
    is_late_bill,
)
from churnledger.operators.joins import lookup_join
from churnledger.operators.ordering import with_running_totals, top_n_per_group
from churnledger.rules import DEFAULT_RULES, Rules

VERY_LATE_AFTER_DAYS = 30


def compute_delay_aging(
    usage: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count bills by aging bucket for each month and payment method, with exact delay percentiles."""
    group_cols = ["bill_month", "payment_method"]
    delay = col("days_to_pay")
    bills = usage.filter(has_event_date() & is_bill()).select(
        "customer_id", trunc("event_date", "month").alias("bill_month"), delay
    )
    delay_counts_df = (
        lookup_join(
            bills, customers.select("customer_id", "payment_method"), ["customer_id"]
        )
        .groupBy(*group_cols, delay)
        .agg(count("*").alias("n_bills"), count(delay).alias("n_known"))
    )

    def count_bills_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_bills")).otherwise(0))

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = 100 * (
            col("n_known_before") + col("n_known")
        ) >= percent * col("n_known_total")
        return F.min(when(reaches_percentile, delay))

    is_late = delay > rules.late_after_days
    return (
        with_running_totals(delay_counts_df, group_cols, [delay], ["n_known"])
        .groupBy(*group_cols)
        .agg(
            F.sum("n_bills").alias("n_bills"),
            count_bills_if(delay.isNull()).alias("n_unknown"),
            count_bills_if(~is_late).alias("n_on_time"),
            count_bills_if(is_late & (delay <= VERY_LATE_AFTER_DAYS)).alias(
                "n_late_to_30"
            ),
            count_bills_if(is_late & (delay > VERY_LATE_AFTER_DAYS)).alias(
                "n_late_over_30"
            ),
            compute_percentile(50).alias("median_days"),
            compute_percentile(90).alias("p90_days"),
        )
    )


def compute_roll_rates(usage: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute billed customers' monthly transition rates between 'on_time', 'late', 'unknown' and 'no_bill'.

    Transitions from the latest billed month are excluded, since the following month is not known yet.
    """
    bills = usage.filter(has_event_date() & is_bill()).withColumn(
        "from_month", trunc("event_date", "month")
    )
    state = (
        when(bool_or(is_late_bill(rules)), "late")
        .when(bool_or(isnull("days_to_pay")), "unknown")
        .otherwise("on_time")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("from_month")
    billed_next_month = lead("from_month").over(customer_window) == add_months(
        "from_month", 1
    )
    next_state = when(
        billed_next_month, lead("from_state").over(customer_window)
    ).otherwise("no_bill")
    from_state_total = F.sum("n_customers").over(
        Window.partitionBy("from_month", "from_state")
    )
    return (
        bills.groupBy("customer_id", "from_month")
        .agg(state.alias("from_state"))
        .withColumn("to_state", next_state)
        .filter(col("from_month") < bills.agg(F.max("from_month")).scalar())
        .groupBy("from_month", "from_state", "to_state")
        .agg(count("*").alias("n_customers"))
        .withColumn("roll_rate", col("n_customers") / from_state_total)
    )


def late_payer_watchlist(
    usage: DataFrame,
    customers: DataFrame,
    as_of: date,
    size: int = 100,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top ``size`` customers per contract by late bill count, then longest delay, in the lookback window."""
    late_payers = (
        usage.filter(in_lookback([as_of], rules) & is_late_bill(rules))
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_late_bills"),
            F.max("days_to_pay").alias("worst_days_to_pay"),
            F.max("event_date").alias("last_late_day"),
        )
    )
    rank_order = [desc("n_late_bills"), desc("worst_days_to_pay"), "customer_id"]
    matched_df = late_payers.join(
        customers.select("customer_id", "contract"), "customer_id"
    )
    ranked_df = top_n_per_group(matched_df, ["contract"], rank_order, size, "list_rank")
    return ranked_df.select("contract", "list_rank", *late_payers.columns)


def get_late_bills(usage: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the ``customer_id``, ``late_day`` and payment delay of every late bill with an event date."""
    return usage.filter(has_event_date() & is_late_bill(rules)).select(
        "customer_id",
        col("event_date").alias("late_day"),
        col("days_to_pay").alias("worst_days_to_pay"),
    )


def summarize_prior_late_days(
    late_payers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode ``late_days``, adding the count and the most recent of the prior late days in each lookback window."""
    prior_late_days = F.filter(
        "late_days",
        lambda day: datediff("late_day", day).between(1, rules.lookback_days),
    )
    return late_payers.withColumn("late_day", explode("late_days")).select(
        "customer_id",
        "late_day",
        array_max(prior_late_days).alias("previous_late_day"),
        F.size(prior_late_days).alias("n_earlier_late_days"),
    )

"""Retention analytics: churn risk, customer lifetime value and revenue at risk."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from churnledger.functions.numbers import probability_bin
from churnledger.functions.predicates import (
    event_date_between,
    has_churned,
    is_valid_score,
)
from churnledger.operators.joins import lookup_join
from churnledger.operators.ordering import top_n_per_group
from churnledger.operators.outcomes import MODEL_KEY, get_latest_scores
from churnledger.rules import DEFAULT_RULES, SCORE_COLUMNS, Rules
from churnledger.runtime import checkpoint

RISK_BANDS = 5


def usage_drop_alerts(
    usage: DataFrame, customers: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag active customers whose data usage fell by over half ('drop') or stopped ('silent') vs. the prior window."""
    current_start = rules.usage_start(as_of)
    is_current = col("event_date") >= current_start
    previous_mean = col("previous_mean")
    current_mean = col("current_mean")
    alert = when(current_mean.isNull(), "silent").when(
        current_mean < previous_mean / 2, "drop"
    )
    return (
        usage.filter(
            event_date_between(current_start - timedelta(rules.usage_days), as_of)
        )
        .groupBy("customer_id")
        .agg(
            avg(when(~is_current, col("data_usage_mb"))).alias("previous_mean"),
            avg(when(is_current, col("data_usage_mb"))).alias("current_mean"),
        )
        .filter((previous_mean > 0) & alert.isNotNull())
        .join(customers.filter(~has_churned()), "customer_id")
        .select("customer_id", alert.alias("alert"), previous_mean, current_mean)
    )


def compute_tenure_survival(customers: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability of surviving beyond each month of tenure, per contract."""
    contract_window = Window.partitionBy("contract")
    retention_rate = 1 - col("n_churned") / col("n_at_risk")
    return (
        customers.filter(col("tenure") >= 0)
        .groupBy("contract", "tenure")
        .agg(
            count("*").alias("n_customers"), count_if(has_churned()).alias("n_churned")
        )
        .withColumn(
            "n_at_risk",
            F.sum("n_customers").over(contract_window.orderBy(desc("tenure"))),
        )
        .withColumn(
            "survival", product(retention_rate).over(contract_window.orderBy("tenure"))
        )
        .select("contract", "tenure", "n_at_risk", "n_churned", "survival")
    )


def compute_lifetime_values(
    customers: DataFrame, horizon_months: int = 24
) -> DataFrame:
    """Compute each active customer's expected remaining months and revenue within the horizon.

    Uses the contract's ``compute_tenure_survival`` curve, held constant between observed tenures and after the last.
    """
    tenure = col("tenure").cast("bigint")
    tenure_window = Window.partitionBy("contract").orderBy(tenure)
    curve_step = struct(
        tenure.alias("first"),
        (lead(tenure).over(tenure_window) - 1).alias("last"),
        "survival",
    )

    def add_expected_months(acc: Column, step: Column) -> Column:
        months = (
            least(step["last"], tenure + horizon_months)
            - greatest(step["first"], tenure + 1)
            + 1
        )
        return acc + try_divide(step["survival"], "survival") * months

    # A struct join key is null-safe, so null contracts still match.
    join_key = struct("contract", "tenure").alias("place")
    lifetimes_df = (
        compute_tenure_survival(customers)
        .withColumn("step", curve_step)
        .withColumn(
            "ahead",
            collect_list("step").over(tenure_window.rangeBetween(0, horizon_months)),
        )
        .select(
            join_key,
            aggregate("ahead", lit(0.0), add_expected_months).alias("expected_months"),
        )
    )
    active_df = customers.filter(~has_churned()).select(
        "customer_id", "monthly_charges", join_key
    )
    revenue = (col("expected_months") * col("monthly_charges")).alias(
        "expected_revenue"
    )
    return lookup_join(active_df, checkpoint(lifetimes_df), ["place"]).select(
        "customer_id", "expected_months", revenue
    )


def compute_band_migration(score_log: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each model's risk band migration rates between known customers' consecutive scoring dates."""
    date_window = Window.partitionBy("customer_id", *MODEL_KEY).orderBy("as_of_date")
    band = probability_bin(col("score"), RISK_BANDS)
    cohort_cols = [*MODEL_KEY, "from_date", "to_date", "from_band"]
    return (
        get_latest_scores(score_log)
        .join(customers, "customer_id", "left_semi")
        .withColumns(
            {
                "from_date": col("as_of_date"),
                "to_date": lead("as_of_date").over(date_window),
            }
        )
        .withColumns({"from_band": band, "to_band": lead(band).over(date_window)})
        .filter(isnotnull("to_date"))
        .groupBy(*cohort_cols, "to_band")
        .agg(count("*").alias("n_customers"))
        .withColumn(
            "migration_rate",
            col("n_customers")
            / F.sum("n_customers").over(Window.partitionBy(*cohort_cols)),
        )
    )


def get_current_scores(score_log: DataFrame, model_version: str) -> DataFrame:
    """Return each customer's latest valid ``churn_score`` and ``late_score`` for one model version."""

    def get_latest_score(label: str) -> Column:
        score_record = when(
            col("label_name") == label, struct("as_of_date", "score_id", "score")
        )
        return F.max(score_record)["score"]

    return (
        score_log.filter((col("model_version") == model_version) & is_valid_score())
        .groupBy("customer_id")
        .agg(
            *(
                get_latest_score(label).alias(score_col)
                for label, score_col in SCORE_COLUMNS.items()
            )
        )
    )


def joint_risk_matrix(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers and monthly revenue by risk band pair from ``get_current_scores``; null means unscored."""

    def to_risk_band(score_col: str) -> Column:
        return when(isnotnull(score_col), probability_bin(col(score_col), RISK_BANDS))

    return (
        customers.join(scores, "customer_id", "left")
        .groupBy(
            to_risk_band("churn_score").alias("churn_band"),
            to_risk_band("late_score").alias("late_band"),
        )
        .agg(
            count("*").alias("n_customers"),
            F.sum("monthly_charges").alias("total_monthly_charges"),
        )
    )


def retention_call_list(
    scores: DataFrame, customers: DataFrame, size: int = 1000
) -> DataFrame:
    """Return the top ``size`` active customers by revenue at risk (churn score times monthly charges)."""
    candidates_df = (
        customers.filter(~has_churned())
        .join(scores, "customer_id")
        .select("customer_id", "churn_score", "monthly_charges")
        .dropna()
        .withColumn("revenue_at_risk", col("churn_score") * col("monthly_charges"))
    )
    ranked_df = top_n_per_group(
        candidates_df, [], [desc("revenue_at_risk"), "customer_id"], size, "list_rank"
    )
    return ranked_df.select("list_rank", *candidates_df.columns)

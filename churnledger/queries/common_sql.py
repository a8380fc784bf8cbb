"""Shared DuckDB SQL for the derived tables used by the cross-check queries."""

from collections.abc import Iterable
from datetime import date

from churnledger.rules import INPUTS, NUMERIC_INPUTS

LATE_BILL = "is_billing_event AND days_to_pay > 14"
VALID_SCORE = "NOT isnan(score) AND score BETWEEN 0 AND 1"
CHURNED = "churn IS NOT DISTINCT FROM 'Yes'"


def nan_to_null_sql(expr: str) -> str:
    """Return a SQL expression that converts NaN to NULL.

    Uses ``isnan`` because DuckDB may optimise away a NaN comparison based on Parquet statistics.
    """
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def parse_double_sql(expr: str) -> str:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{number_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _conformed_usage_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE (
        event_date::DATE AS event_date,
        {nan_to_null_sql("data_usage_mb")} AS data_usage_mb,
        {nan_to_null_sql("voice_minutes")} AS voice_minutes,
        {nan_to_null_sql("days_to_pay")} AS days_to_pay)
    FROM {table}"""


USAGE_SQL = _conformed_usage_sql("usage_events")
FEED_SQL = _conformed_usage_sql("(SELECT DISTINCT ON (feed_id) * FROM usage_feed)")

CUSTOMERS_SQL = f"""
    SELECT customer_id, gender, senior_citizen, partner, dependents, tenure, contract, payment_method,
        {nan_to_null_sql("monthly_charges")} AS monthly_charges,
        {parse_double_sql("total_charges")} AS total_charges, churn
    FROM subscribers"""

DELIVERIES_SQL = f"""
    SELECT * EXCLUDE (feed_id, received_at) FROM ({FEED_SQL}) SEMI JOIN subscribers USING (customer_id)
    WHERE event_date IS NOT NULL
    QUALIFY received_at = max(received_at) OVER (PARTITION BY customer_id, event_date)"""

DELIVERED_DAYS_SQL = f"SELECT DISTINCT customer_id, event_date FROM ({DELIVERIES_SQL})"

MERGED_USAGE_SQL = f"""
    SELECT * FROM ({USAGE_SQL}) ANTI JOIN ({DELIVERED_DAYS_SQL}) USING (customer_id, event_date)
    UNION ALL BY NAME ({DELIVERIES_SQL})"""


def dates_sql(dates: Iterable[date]) -> str:
    return f"SELECT unnest({[str(day) for day in dates]})::DATE AS as_of_date"


def snapshots_sql(dates: Iterable[date], usage_sql: str = USAGE_SQL) -> str:
    return f"""
    SELECT as_of_date, customer_id,
        avg(CASE WHEN age < 30 THEN data_usage_mb END) AS avg_data_usage_mb_30d,
        avg(CASE WHEN age < 30 THEN voice_minutes END) AS avg_voice_minutes_30d,
        count(CASE WHEN is_billing_event THEN 1 END)::INT AS billing_events_90d,
        avg(CASE WHEN is_billing_event THEN days_to_pay END) AS avg_days_to_pay_90d,
        count(CASE WHEN {LATE_BILL} THEN 1 END)::INT AS late_payment_count_90d
    FROM (
        SELECT *, as_of_date - event_date AS age
        FROM ({usage_sql}) JOIN ({dates_sql(dates)}) ON event_date BETWEEN as_of_date - 90 AND as_of_date)
    GROUP BY as_of_date, customer_id"""


def late_within_sql(table_alias: str, horizon_days: str = "30") -> str:
    return f"""EXISTS (
        SELECT 1 FROM ({USAGE_SQL}) bill
        WHERE bill.customer_id = {table_alias}.customer_id AND {LATE_BILL}
            AND event_date - {table_alias}.as_of_date BETWEEN 1 AND {horizon_days})"""


def frames_sql(dates: Iterable[date], usage_sql: str = USAGE_SQL) -> str:
    return f"""
    SELECT as_of_date, customer_id, {", ".join(INPUTS)},
        ({CHURNED})::INT AS churn_label, ({late_within_sql("snapshot")})::INT AS late_payment_label
    FROM ({snapshots_sql(dates, usage_sql)}) snapshot JOIN ({CUSTOMERS_SQL}) USING (customer_id)
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_INPUTS)}"""


def auc_sql(
    source_sql: str,
    group_cols: str,
    score_col: str = "score",
    outcome_col: str = "outcome",
    also: str = "",
) -> str:
    """Return SQL that computes the rank-sum AUC per group, plus any extra aggregates in ``also``."""
    return f"""
    SELECT {group_cols}, {also}
        (sum({outcome_col} * mid_rank) - sum({outcome_col}) * (sum({outcome_col}) + 1) / 2)
            / nullif(sum({outcome_col}) * sum(1 - {outcome_col}), 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY {score_col})
            + (count(*) OVER (PARTITION BY {group_cols}, {score_col}) - 1) / 2 AS mid_rank
        FROM ({source_sql}))
    GROUP BY {group_cols}"""


def scorecard_scores_sql(as_of: date, usage_sql: str = USAGE_SQL) -> str:
    return f"""
    SELECT as_of_date, customer_id, label_name,
        1 / (1 + exp(least(700, -coalesce(sum({nan_to_null_sql("weight")} * CASE input_name
            WHEN 'intercept' THEN 1
            WHEN 'contract' THEN (contract = category)::INT
            WHEN 'payment_method' THEN (payment_method = category)::INT
            {" ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_INPUTS)}
        END), 0)))) AS score
    FROM ({frames_sql([as_of], usage_sql)}), scorecard_terms
    GROUP BY as_of_date, customer_id, label_name"""

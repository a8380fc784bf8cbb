"""DuckDB cross-checks of the warehouse queries."""

from churnledger.queries.common_sql import (
    DELIVERED_DAYS_SQL,
    LATE_BILL,
    MERGED_USAGE_SQL,
    USAGE_SQL,
    snapshots_sql,
)
from churnledger.queries.warehouse import BACKFILL_DATES, RESTATED_DATES

USAGE_EVENTS_LOAD_SQL = f"""
    SELECT event_date, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
        count(CASE WHEN is_billing_event THEN 1 END) AS n_bills, count(data_usage_mb) AS n_data_values,
        count(days_to_pay) AS n_delay_values, sum(data_usage_mb) AS total_data_usage_mb
    FROM ({USAGE_SQL}) GROUP BY event_date"""

FEATURE_BACKFILL_SQL = snapshots_sql(BACKFILL_DATES)

USAGE_FEED_MERGE_SQL = f"""
    SELECT customer_id, count(*) AS n_rows,
        count(DISTINCT CASE WHEN delivered AND was_stored THEN event_date END) AS n_days_replaced,
        count(DISTINCT CASE WHEN delivered AND was_stored IS NULL THEN event_date END) AS n_days_inserted,
        sum(data_usage_mb) AS total_data_usage_mb, count(CASE WHEN {LATE_BILL} THEN 1 END) AS n_late_bills
    FROM ({MERGED_USAGE_SQL})
    LEFT JOIN (SELECT *, true AS delivered FROM ({DELIVERED_DAYS_SQL}))
        USING (customer_id, event_date)
    LEFT JOIN (SELECT DISTINCT customer_id, event_date, true AS was_stored FROM ({USAGE_SQL}))
        USING (customer_id, event_date)
    GROUP BY customer_id"""

LATE_DATA_RESTATEMENT_SQL = f"""
    SELECT fresh.*, earlier.customer_id IS NULL AS is_new,
        earlier.late_payment_count_90d AS previous_late_payment_count_90d
    FROM ({snapshots_sql(RESTATED_DATES, MERGED_USAGE_SQL)}) fresh
    LEFT JOIN ({snapshots_sql(RESTATED_DATES)}) earlier USING (as_of_date, customer_id)
    WHERE EXISTS (
        SELECT 1 FROM ({DELIVERED_DAYS_SQL}) delivery
        WHERE delivery.customer_id = fresh.customer_id AND fresh.as_of_date - event_date BETWEEN 0 AND 90)"""

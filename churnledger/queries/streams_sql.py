"""DuckDB cross-checks of the streaming jobs' final results, expressed as batch queries."""

from churnledger.queries.common_sql import (
    FEED_SQL,
    LATE_BILL,
    MERGED_USAGE_SQL,
    USAGE_SQL,
    VALID_SCORE,
    scorecard_scores_sql,
    snapshots_sql,
)
from churnledger.queries.streams import LIVE_FEATURE_DATE, LIVE_SCORE_DATE

_IS_KNOWN = "coalesce(customer_id IN (SELECT customer_id FROM subscribers), false)"

STREAM_USAGE_INGEST_SQL = f"""
    SELECT feed_id, customer_id, event_date, CASE
        WHEN customer_id IS NULL THEN 'missing_customer'
        WHEN NOT {_IS_KNOWN} THEN 'unknown_customer'
        WHEN event_date IS NULL THEN 'missing_date'
        WHEN event_date > received_at::DATE THEN 'future_date'
        WHEN data_usage_mb < 0 OR voice_minutes < 0 OR sms_count < 0 OR days_to_pay < 0 THEN 'negative_value'
        WHEN days_to_pay IS NOT NULL AND is_billing_event IS NOT true THEN 'delay_without_bill'
        ELSE 'accepted' END AS verdict
    FROM ({FEED_SQL})"""

STREAM_USAGE_UPSERT_SQL = f"""
    SELECT customer_id, event_date, received_at, count(*) AS n_rows, sum(data_usage_mb) AS data_usage_mb,
        sum(voice_minutes) AS voice_minutes, sum(sms_count)::BIGINT AS sms_count,
        count(CASE WHEN is_billing_event THEN 1 END) AS n_bills
    FROM ({FEED_SQL}) WHERE customer_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY customer_id, event_date, received_at
    QUALIFY received_at = max(received_at) OVER (PARTITION BY customer_id, event_date)"""

STREAM_QUALITY_MONITOR_SQL = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT feed_id) AS n_rows,
        count(*) - count(DISTINCT feed_id) AS n_redelivered,
        count(DISTINCT CASE WHEN NOT is_known THEN feed_id END) AS n_orphans,
        count(DISTINCT CASE WHEN received_at::DATE - event_date::DATE > 30 THEN feed_id END) AS n_stale,
        CASE WHEN n_orphans = 0 THEN 'OK' ELSE 'FAIL' END AS status
    FROM (SELECT *, {_IS_KNOWN} AS is_known FROM usage_feed) GROUP BY hour_start"""

STREAM_FEATURE_SNAPSHOT_SQL = snapshots_sql([LIVE_FEATURE_DATE])

STREAM_USAGE_WINDOWS_SQL = f"""
    SELECT window_end, contract, count(*) AS n_rows, avg(data_usage_mb) AS avg_data_usage_mb,
        avg(voice_minutes) AS avg_voice_minutes, count(CASE WHEN is_billing_event THEN 1 END) AS n_bills,
        count(CASE WHEN {LATE_BILL} THEN 1 END) AS n_late_bills
    FROM (
        SELECT *, event_date + (6 - dayofweek(event_date) + 7 * unnest(range(5)))::INT AS window_end
        FROM ({USAGE_SQL}))
    JOIN subscribers USING (customer_id)
    WHERE window_end - event_date < 30 GROUP BY window_end, contract"""

_LATE_DAYS_SQL = f"""
    SELECT customer_id, event_date AS late_day, max(days_to_pay) AS worst_days_to_pay
    FROM ({USAGE_SQL}) WHERE {LATE_BILL} GROUP BY customer_id, event_date"""

STREAM_REPEAT_LATE_ALERTS_SQL = f"""
    SELECT customer_id, later.late_day, max(earlier.late_day) AS previous_late_day,
        count(*)::INT AS n_earlier_late_days, later.worst_days_to_pay
    FROM ({_LATE_DAYS_SQL}) later JOIN ({_LATE_DAYS_SQL}) earlier USING (customer_id)
    WHERE later.late_day - earlier.late_day BETWEEN 1 AND 90 GROUP BY ALL"""

STREAM_ACTIVITY_SPELLS_SQL = f"""
    WITH active AS (
        SELECT customer_id, event_date, count(*) AS n_rows,
            event_date - lag(event_date) OVER (PARTITION BY customer_id ORDER BY event_date) AS pause
        FROM ({USAGE_SQL}) WHERE event_date IS NOT NULL GROUP BY customer_id, event_date)
    SELECT customer_id, min(event_date) AS first_day, max(event_date) AS last_day,
        count(*)::INT AS n_active_days, sum(n_rows)::BIGINT AS n_rows
    FROM (
        SELECT *, count(CASE WHEN pause > 7 THEN 1 END) OVER (PARTITION BY customer_id ORDER BY event_date) AS spell
        FROM active)
    GROUP BY customer_id, spell"""

STREAM_SCORE_OUTCOMES_SQL = f"""
    SELECT score_id, score_log.customer_id, as_of_date, score, min(late_day) AS first_late_day,
        (count(late_day) > 0)::INT AS outcome
    FROM score_log LEFT JOIN ({_LATE_DAYS_SQL}) late
        ON late.customer_id = score_log.customer_id AND late_day - as_of_date BETWEEN 1 AND 30
    WHERE label_name = 'late_payment_label' AND score_log.customer_id IS NOT NULL AND {VALID_SCORE}
    GROUP BY ALL"""

STREAM_RISK_SCORES_SQL = scorecard_scores_sql(LIVE_SCORE_DATE, MERGED_USAGE_SQL)

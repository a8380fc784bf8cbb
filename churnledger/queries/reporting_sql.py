"""DuckDB cross-checks of the reporting queries."""

from collections.abc import Sequence
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from churnledger.operators.narratives import FALLBACK_SUMMARY
from churnledger.queries.common import REPORT_DATE
from churnledger.queries.common_sql import (
    CHURNED,
    CUSTOMERS_SQL,
    LATE_BILL,
    USAGE_SQL,
    VALID_SCORE,
    dates_sql,
    snapshots_sql,
)
from churnledger.queries.reporting import CURRENT_MODEL_VERSION, REPORT_WEEKS
from churnledger.rules import LABELS


def _kpis_sql(dates: Sequence[date]) -> str:
    """Build the KPI query for the given dates. Percentages use integer arithmetic for exact half-up rounding."""
    return f"""
    SELECT as_of_date, count(customer_id) AS n_customers,
        ((20000 * count(CASE WHEN {CHURNED} THEN 1 END) + n_customers) // nullif(2 * n_customers, 0)) / 100
            AS churn_rate_pct,
        round(avg(avg_data_usage_mb_30d), 1) AS avg_data_usage_mb_30d,
        round(avg(avg_voice_minutes_30d), 1) AS avg_voice_minutes_30d,
        sum(late_payment_count_90d)::BIGINT AS total_late_payments_90d,
        ((20000 * count(nullif(late_payment_count_90d, 0)) + n_customers) // nullif(2 * n_customers, 0)) / 100
            AS pct_customers_with_late_payment_90d
    FROM ({snapshots_sql(dates)}) JOIN subscribers USING (customer_id)
    RIGHT JOIN ({dates_sql(dates)}) USING (as_of_date)
    GROUP BY as_of_date"""


OPERATIONS_KPIS_SQL = f"SELECT * EXCLUDE (as_of_date) FROM ({_kpis_sql([REPORT_DATE])})"

WEEKLY_KPI_TREND_SQL = f"""
    SELECT *, n_customers - lag(n_customers) OVER weekly AS n_customers_change,
        total_late_payments_90d - lag(total_late_payments_90d) OVER weekly AS late_payments_change
    FROM ({_kpis_sql(REPORT_WEEKS)}) WINDOW weekly AS (ORDER BY as_of_date)"""

KPIS_BY_SEGMENT_SQL = f"""
    SELECT ['both', 'contract', 'payment_method', 'all'][grouping(contract, payment_method) + 1] AS breakdown,
        contract, payment_method, count(*) AS n_customers, 100 * avg(({CHURNED})::INT) AS churn_rate_pct,
        avg(avg_data_usage_mb_30d) AS avg_data_usage_mb_30d, avg(avg_voice_minutes_30d) AS avg_voice_minutes_30d,
        sum(late_payment_count_90d)::BIGINT AS total_late_payments_90d,
        100 * avg((late_payment_count_90d > 0)::INT) AS pct_customers_with_late_payment_90d
    FROM ({snapshots_sql([REPORT_DATE])}) JOIN subscribers USING (customer_id)
    GROUP BY CUBE (contract, payment_method)"""

PAYMENT_DELAY_AGING_SQL = f"""
    SELECT date_trunc('month', event_date)::DATE AS bill_month, payment_method, count(*) AS n_bills,
        count(*) - count(days_to_pay) AS n_unknown,
        count(CASE WHEN days_to_pay <= 14 THEN 1 END) AS n_on_time,
        count(CASE WHEN days_to_pay > 14 AND days_to_pay <= 30 THEN 1 END) AS n_late_to_30,
        count(CASE WHEN days_to_pay > 30 THEN 1 END) AS n_late_over_30,
        list(days_to_pay ORDER BY days_to_pay NULLS LAST)[(count(days_to_pay) + 1) // 2] AS median_days,
        list(days_to_pay ORDER BY days_to_pay NULLS LAST)[(9 * count(days_to_pay) + 9) // 10] AS p90_days
    FROM ({USAGE_SQL}) JOIN subscribers USING (customer_id)
    WHERE is_billing_event AND event_date IS NOT NULL
    GROUP BY bill_month, payment_method"""

LATE_PAYMENT_ROLL_RATES_SQL = f"""
    WITH states AS (
        SELECT customer_id, date_trunc('month', event_date)::DATE AS billed,
            CASE WHEN max(days_to_pay) > 14 THEN 'late' WHEN count(days_to_pay) < count(*) THEN 'unknown'
                ELSE 'on_time' END AS state
        FROM ({USAGE_SQL}) WHERE is_billing_event AND event_date IS NOT NULL GROUP BY customer_id, billed),
    moves AS (
        SELECT a.billed AS from_month, a.state AS from_state, coalesce(b.state, 'no_bill') AS to_state,
            count(*) AS n_customers
        FROM states a LEFT JOIN states b ON a.customer_id = b.customer_id AND b.billed = a.billed + INTERVAL 1 MONTH
        WHERE a.billed < (SELECT max(billed) FROM states) GROUP BY ALL)
    SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY from_month, from_state) AS roll_rate FROM moves"""

LATE_PAYER_WATCHLIST_SQL = f"""
    SELECT contract,
        (row_number() OVER (PARTITION BY contract ORDER BY count(*) DESC, max(days_to_pay) DESC, customer_id))::INT
            AS list_rank,
        customer_id, count(*) AS n_late_bills, max(days_to_pay) AS worst_days_to_pay,
        max(event_date) AS last_late_day
    FROM ({USAGE_SQL}) JOIN subscribers USING (customer_id)
    WHERE {LATE_BILL} AND DATE '{REPORT_DATE}' - event_date BETWEEN 0 AND 90
    GROUP BY contract, customer_id QUALIFY list_rank <= 100"""

USAGE_DROP_ALERTS_SQL = f"""
    SELECT customer_id, CASE WHEN current_mean IS NULL THEN 'silent' ELSE 'drop' END AS alert,
        previous_mean, current_mean
    FROM (
        SELECT customer_id,
            avg(data_usage_mb) FILTER (DATE '{REPORT_DATE}' - event_date BETWEEN 30 AND 59) AS previous_mean,
            avg(data_usage_mb) FILTER (DATE '{REPORT_DATE}' - event_date BETWEEN 0 AND 29) AS current_mean
        FROM ({USAGE_SQL}) JOIN subscribers USING (customer_id) WHERE NOT ({CHURNED}) GROUP BY customer_id)
    WHERE previous_mean > 0 AND (current_mean IS NULL OR 2 * current_mean < previous_mean)"""

TENURE_SURVIVAL_SQL = f"""
    SELECT *, product(1 - n_churned / n_at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
    FROM (
        SELECT DISTINCT contract, tenure, count(*) OVER (PARTITION BY contract ORDER BY tenure DESC) AS n_at_risk,
            count(CASE WHEN {CHURNED} THEN 1 END) OVER (PARTITION BY contract, tenure) AS n_churned
        FROM subscribers WHERE tenure >= 0)"""


def _current_scores_sql(label: str, score_column: str) -> str:
    return f"""
    SELECT DISTINCT ON (customer_id) customer_id, score AS {score_column} FROM score_log
    WHERE label_name = '{label}' AND model_version = '{CURRENT_MODEL_VERSION}' AND {VALID_SCORE}
    ORDER BY as_of_date DESC, score_id DESC"""


JOINT_RISK_MATRIX_SQL = f"""
    SELECT floor(5 * churn_score)::INT - (churn_score = 1)::INT AS churn_band,
        floor(5 * late_score)::INT - (late_score = 1)::INT AS late_band,
        count(*) AS n_customers, sum(monthly_charges) AS total_monthly_charges
    FROM ({CUSTOMERS_SQL})
    LEFT JOIN ({_current_scores_sql("churn_label", "churn_score")}) USING (customer_id)
    LEFT JOIN ({_current_scores_sql("late_payment_label", "late_score")}) USING (customer_id)
    GROUP BY churn_band, late_band"""

RETENTION_CALL_LIST_SQL = f"""
    SELECT (row_number() OVER (ORDER BY churn_score * monthly_charges DESC, customer_id))::INT AS list_rank,
        customer_id, churn_score, monthly_charges, churn_score * monthly_charges AS revenue_at_risk
    FROM ({CUSTOMERS_SQL}) JOIN ({_current_scores_sql("churn_label", "churn_score")}) USING (customer_id)
    WHERE monthly_charges IS NOT NULL AND NOT ({CHURNED}) QUALIFY list_rank <= 1000"""

_NARRATIVES_SQL = f"""
    WITH blocks AS (
        SELECT *, list_filter(content, lambda b: b.type = 'text')[1] AS block FROM narrative_responses),
    graded AS (
        SELECT *, CASE WHEN error IS NOT NULL THEN 'error' WHEN stop_reason = 'refusal' THEN 'refusal'
            WHEN content IS NULL THEN 'no_response' WHEN block IS NULL THEN 'no_text'
            WHEN json_type(TRY_CAST(block.text AS JSON)) = 'OBJECT' THEN 'ok' ELSE 'bad_json' END AS outcome
        FROM blocks),
    replies AS (SELECT *, (CASE WHEN outcome = 'ok' THEN block.text ELSE '{{}}' END)::JSON AS reply FROM graded)
    SELECT response_id, as_of_date, outcome,
        CASE WHEN json_type(reply, '$.summary') = 'VARCHAR' THEN reply ->> '$.summary'
            ELSE '{FALLBACK_SUMMARY}' END AS summary,
        CASE WHEN json_type(reply, '$.watch_items') = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(reply, '$.watch_items[*]'))
            THEN reply ->> '$.watch_items[*]' ELSE [] END AS watch_items
    FROM replies"""

NARRATIVE_PARSE_SQL = f"SELECT * EXCLUDE (as_of_date) FROM ({_NARRATIVES_SQL})"

NARRATIVE_HEALTH_SQL = rf"""
    SELECT as_of_date, outcome, count(*) AS n_responses,
        count(*) / sum(count(*)) OVER (PARTITION BY as_of_date) AS share,
        count(CASE WHEN len(watch_items) > 3 THEN 1 END) AS n_too_many_items,
        count(list_filter(watch_items, lambda item: len(regexp_extract_all(item, '[^ \t\r\n]+')) > 12)[1])
            AS n_long_items
    FROM ({_NARRATIVES_SQL}) GROUP BY as_of_date, outcome"""

WATCH_ITEM_RANKING_SQL = f"""
    SELECT as_of_date,
        (row_number() OVER (PARTITION BY as_of_date ORDER BY count(DISTINCT response_id) DESC, watch_item))::INT
            AS item_rank,
        watch_item, count(DISTINCT response_id) AS n_responses
    FROM (
        SELECT as_of_date, response_id, trim(regexp_replace(
            translate(unnest(watch_items), '{ascii_uppercase}', '{ascii_lowercase}'), ' +', ' ', 'g'), ' '
        ) AS watch_item
        FROM ({_NARRATIVES_SQL}))
    WHERE watch_item <> '' GROUP BY as_of_date, watch_item QUALIFY item_rank <= 10"""

WEEKLY_OPS_REPORT_SQL = f"""
    SELECT figures.*, coalesce(summary, '{FALLBACK_SUMMARY}') AS summary, coalesce(watch_items, []) AS watch_items
    FROM ({_kpis_sql([REPORT_DATE])}) figures LEFT JOIN ({_NARRATIVES_SQL}) USING (as_of_date)
    ORDER BY response_id DESC LIMIT 1"""

RISK_BAND_MIGRATION_SQL = f"""
    WITH banded AS (
        SELECT DISTINCT ON (customer_id, label_name, model_version, as_of_date) *,
            least(floor(5 * score), 4)::INT AS band
        FROM score_log SEMI JOIN subscribers USING (customer_id)
        WHERE {VALID_SCORE} AND label_name IN {LABELS} ORDER BY score_id DESC),
    moves AS (
        SELECT a.label_name, a.model_version, a.as_of_date AS from_date, b.as_of_date AS to_date,
            a.band AS from_band, b.band AS to_band, count(*) AS n_customers
        FROM banded a ASOF JOIN banded b ON a.customer_id = b.customer_id AND a.label_name = b.label_name
            AND a.model_version = b.model_version AND a.as_of_date < b.as_of_date
        GROUP BY ALL)
    SELECT *, n_customers / sum(n_customers) OVER origin AS migration_rate
    FROM moves WINDOW origin AS (PARTITION BY label_name, model_version, from_date, to_date, from_band)"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
    WITH curve AS ({TENURE_SURVIVAL_SQL}),
    months AS (
        SELECT now.contract, now.tenure, arg_max(later.survival, later.tenure) / any_value(now.survival) AS staying
        FROM curve now, range(1, 25) ahead(months), curve later
        WHERE later.contract IS NOT DISTINCT FROM now.contract AND later.tenure <= now.tenure + ahead.months
        GROUP BY now.contract, now.tenure, ahead.months)
    SELECT customer_id, sum(staying) AS expected_months, sum(staying) * monthly_charges AS expected_revenue
    FROM ({CUSTOMERS_SQL}) c JOIN months m ON c.contract IS NOT DISTINCT FROM m.contract AND c.tenure = m.tenure
    WHERE NOT ({CHURNED}) GROUP BY customer_id, monthly_charges"""

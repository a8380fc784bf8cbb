"""DuckDB cross-checks of the feature, label and training-frame queries."""

from itertools import combinations

from churnledger.queries.common import REPORT_DATE, TRAIN_DATE
from churnledger.queries.common_sql import (
    CHURNED,
    CUSTOMERS_SQL,
    LATE_BILL,
    USAGE_SQL,
    auc_sql,
    frames_sql,
    late_within_sql,
    snapshots_sql,
)
from churnledger.queries.features import RETRAINING_DATES, SWEPT_HORIZONS
from churnledger.rules import FEATURES, LABELS, NUMERIC_INPUTS

FEATURE_SNAPSHOT_SQL = snapshots_sql([TRAIN_DATE])

LATE_PAYMENT_LABELS_SQL = f"""
    SELECT customer_id, coalesce(bool_or({LATE_BILL}), false)::INT AS late_payment_label
    FROM ({USAGE_SQL}) WHERE event_date - DATE '{TRAIN_DATE}' BETWEEN 1 AND 30
    GROUP BY customer_id"""

TRAINING_FRAME_SQL = f"SELECT * EXCLUDE (as_of_date) FROM ({frames_sql([TRAIN_DATE])})"

STACKED_TRAINING_FRAMES_SQL = frames_sql(RETRAINING_DATES)

_UNPIVOT_CATEGORICAL = "unnest(['contract', 'payment_method']) AS input_name, unnest([contract, payment_method]) AS category"
_UNPIVOT_NUMERIC = f"unnest({list(NUMERIC_INPUTS)}) AS input_name, unnest([{', '.join(NUMERIC_INPUTS)}]) AS value"

ONE_HOT_ENCODING_SQL = f"""
    WITH slots AS (
        SELECT *, row_number() OVER (ORDER BY input_name, category NULLS LAST) - 1 AS slot
        FROM (SELECT DISTINCT {_UNPIVOT_CATEGORICAL} FROM ({TRAINING_FRAME_SQL}))),
    later AS ({frames_sql([REPORT_DATE])})
    SELECT customer_id, slot::INT AS slot, slots.input_name, 1::DOUBLE AS value
    FROM (SELECT customer_id, {_UNPIVOT_CATEGORICAL} FROM later) own
    JOIN slots ON slots.input_name = own.input_name AND slots.category IS NOT DISTINCT FROM own.category
    UNION ALL
    SELECT customer_id,
        ((SELECT count(*) FROM slots) + list_position({list(NUMERIC_INPUTS)}, input_name) - 1)::INT,
        input_name, value
    FROM (SELECT customer_id, {_UNPIVOT_NUMERIC} FROM later) WHERE value <> 0"""

LABEL_HORIZON_SWEEP_SQL = f"""
    SELECT horizon_days, count(customer_id) AS n_rows,
        count(CASE WHEN {late_within_sql("frame", "horizon_days")} THEN 1 END) AS n_positive,
        n_positive / nullif(n_rows, 0) AS positive_rate,
        coalesce(any_value(last_day) >= DATE '{TRAIN_DATE}' + horizon_days, false) AS horizon_complete
    FROM (SELECT unnest({list(SWEPT_HORIZONS)}) AS horizon_days, max(event_date) AS last_day FROM ({USAGE_SQL}))
    LEFT JOIN ({frames_sql([TRAIN_DATE])}) frame ON true
    GROUP BY horizon_days"""

PAYMENT_LEAKAGE_AUDIT_SQL = f"""
    SELECT customer_id, sum((days_to_pay > age)::INT)::INT AS n_open_bills,
        avg(days_to_pay) AS avg_days_to_pay_90d,
        avg(CASE WHEN days_to_pay <= age THEN days_to_pay END) AS avg_settled_days,
        sum((days_to_pay > 14)::INT)::INT AS late_payment_count_90d,
        sum((days_to_pay > 14 AND age > 14)::INT)::INT AS known_late_count
    FROM (SELECT *, DATE '{TRAIN_DATE}' - event_date AS age FROM ({USAGE_SQL}))
    WHERE age BETWEEN 0 AND 90 AND is_billing_event AND days_to_pay IS NOT NULL
    GROUP BY customer_id HAVING n_open_bills > 0"""

TRAINING_FRAME_ATTRITION_SQL = f"""
    SELECT CASE WHEN as_of_date IS NULL THEN 'no_usage'
            {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in NUMERIC_INPUTS)}
            ELSE 'kept' END AS reason,
        count(*) AS n_customers, sum(({CHURNED})::INT)::BIGINT AS n_churned, avg(({CHURNED})::INT) AS churn_rate
    FROM ({CUSTOMERS_SQL}) LEFT JOIN ({FEATURE_SNAPSHOT_SQL}) USING (customer_id)
    GROUP BY reason"""

_LABELLED_VALUES = f"""
    SELECT input_name, round(value, 6) AS score,
        unnest({list(LABELS)}) AS label_name, unnest([{", ".join(LABELS)}]) AS outcome
    FROM (SELECT *, {_UNPIVOT_NUMERIC} FROM ({TRAINING_FRAME_SQL}))"""

SINGLE_INPUT_AUC_SQL = f"""
    SELECT label_name, input_name, auc, greatest(auc, 1 - auc) AS strength
    FROM (SELECT *, unnest({list(NUMERIC_INPUTS)}) AS input_name FROM (SELECT unnest({list(LABELS)}) AS label_name))
    LEFT JOIN ({auc_sql(_LABELLED_VALUES, "label_name, input_name")}) USING (label_name, input_name)"""

INPUT_CORRELATIONS_SQL = f"WITH frame AS MATERIALIZED ({TRAINING_FRAME_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n_rows,
        CASE WHEN min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}) THEN corr({col_a}, {col_b}) END AS correlation
    FROM frame""" for col_a, col_b in combinations((*NUMERIC_INPUTS, *LABELS), 2)
)

FEATURE_DRIFT_SQL = f"""
    WITH readings AS MATERIALIZED (
        SELECT feature_name, round(value, 6) AS value,
            (as_of_date = DATE '{TRAIN_DATE}')::INT AS b, (as_of_date = DATE '{REPORT_DATE}')::INT AS c
        FROM (
            SELECT as_of_date, unnest({list(FEATURES)}) AS feature_name, unnest([{", ".join(FEATURES)}]) AS value
            FROM ({snapshots_sql([TRAIN_DATE, REPORT_DATE])}))
        WHERE value IS NOT NULL),
    sizes AS (
        SELECT feature_name, sum(b)::BIGINT AS nb, sum(c)::BIGINT AS nc,
            list(value ORDER BY value) FILTER (b = 1) AS baseline
        FROM readings GROUP BY feature_name),
    comparable AS (
        SELECT feature_name, nb, nc,
            list_distinct(list_transform(range(1, 10), lambda k: baseline[(k * nb + 9) // 10])) AS edges
        FROM sizes WHERE nb > 0 AND nc > 0),
    distances AS (
        SELECT feature_name, max(gap) AS ks_distance FROM (
            SELECT feature_name, abs(sum(b) OVER so_far / nb - sum(c) OVER so_far / nc) AS gap
            FROM readings JOIN comparable USING (feature_name)
            WINDOW so_far AS (PARTITION BY feature_name ORDER BY value))
        GROUP BY feature_name),
    stability AS (
        SELECT feature_name, sum((c - b) * ln(c / b)) AS psi FROM (
            SELECT feature_name, len(list_filter(edges, lambda edge: edge < value)) AS bin,
                greatest(sum(b / nb), 0.0001) AS b, greatest(sum(c / nc), 0.0001) AS c
            FROM readings JOIN comparable USING (feature_name) GROUP BY feature_name, bin)
        GROUP BY feature_name)
    SELECT feature_name, coalesce(nb, 0) AS n_baseline, coalesce(nc, 0) AS n_current, ks_distance, psi
    FROM (SELECT unnest({list(FEATURES)}) AS feature_name)
    LEFT JOIN sizes USING (feature_name)
    LEFT JOIN distances USING (feature_name)
    LEFT JOIN stability USING (feature_name)"""

"""DuckDB cross-checks of the model evaluation queries."""

from churnledger.operators.outcomes import SUBGROUP_ATTRIBUTES
from churnledger.queries.common_sql import (
    CHURNED,
    VALID_SCORE,
    auc_sql,
    late_within_sql,
)
from churnledger.rules import LABELS

_MODEL_KEY = "label_name, model_version"

SCORE_OUTCOMES_SQL = f"""
    SELECT score_id, customer_id, {_MODEL_KEY}, as_of_date, score,
        (CASE WHEN label_name = 'churn_label' THEN {CHURNED} ELSE {late_within_sql("score_log")} END)::INT
            AS outcome
    FROM score_log JOIN subscribers USING (customer_id)
    WHERE {VALID_SCORE} AND label_name IN {LABELS}
    QUALIFY score_id = max(score_id) OVER (PARTITION BY customer_id, {_MODEL_KEY}, as_of_date)"""

SCORE_LOG_ATTRITION_SQL = f"""
    SELECT {_MODEL_KEY}, CASE
        WHEN score_id IN (SELECT score_id FROM ({SCORE_OUTCOMES_SQL})) THEN 'kept'
        WHEN label_name NOT IN {LABELS} THEN 'unknown_label'
        WHEN ({VALID_SCORE}) IS NOT true THEN 'invalid_score'
        WHEN customer_id IN (SELECT customer_id FROM subscribers) THEN 'superseded'
        ELSE 'unknown_customer' END AS reason, count(*) AS n_scores
    FROM score_log GROUP BY {_MODEL_KEY}, reason"""

ROC_AUC_SQL = auc_sql(
    SCORE_OUTCOMES_SQL,
    _MODEL_KEY,
    also="sum(outcome)::BIGINT AS n_positive, sum(1 - outcome)::BIGINT AS n_negative,",
)

BRIER_SCORE_SQL = f"""
    SELECT {_MODEL_KEY}, as_of_date, count(*) AS n_scores, avg(outcome) AS positive_rate,
        avg((score - outcome) ** 2) AS brier_score, var_pop(outcome) AS baseline_brier
    FROM ({SCORE_OUTCOMES_SQL}) GROUP BY {_MODEL_KEY}, as_of_date"""

CALIBRATION_TABLE_SQL = f"""
    SELECT {_MODEL_KEY}, least(floor(10 * score), 9)::INT AS score_bin, count(*) AS n_scores,
        sum(outcome)::BIGINT AS n_positive, avg(score) AS mean_score, avg(outcome) AS observed_rate,
        sum(abs(sum(score - outcome))) OVER model / sum(count(*)) OVER model AS calibration_error
    FROM ({SCORE_OUTCOMES_SQL}) GROUP BY {_MODEL_KEY}, score_bin WINDOW model AS (PARTITION BY {_MODEL_KEY})"""

GAINS_BY_DECILE_SQL = f"""
    SELECT {_MODEL_KEY}, (1 + 10 * (place - 1) // n)::INT AS decile, count(*) AS n_scores,
        sum(outcome)::BIGINT AS n_positive, min(score) AS min_score,
        max(captured / positives) AS cumulative_gain, avg(outcome) / max(positives / n) AS lift
    FROM (
        SELECT *, row_number() OVER ranking AS place, sum(outcome) OVER ranking AS captured,
            count(*) OVER model AS n, nullif(sum(outcome) OVER model, 0) AS positives
        FROM ({SCORE_OUTCOMES_SQL})
        WINDOW model AS (PARTITION BY {_MODEL_KEY}), ranking AS (model ORDER BY score DESC, score_id))
    GROUP BY {_MODEL_KEY}, decile"""

DECISION_THRESHOLDS_SQL = f"""
    SELECT DISTINCT ON ({_MODEL_KEY}) *,
        2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1
    FROM (
        SELECT {_MODEL_KEY}, score AS threshold,
            (sum(outcome) OVER flagged)::BIGINT AS true_positives,
            (sum(1 - outcome) OVER flagged)::BIGINT AS false_positives,
            (sum(outcome) OVER model - true_positives)::BIGINT AS false_negatives,
            (sum(1 - outcome) OVER model - false_positives)::BIGINT AS true_negatives
        FROM ({SCORE_OUTCOMES_SQL})
        WINDOW model AS (PARTITION BY {_MODEL_KEY}), flagged AS (model ORDER BY score DESC))
    ORDER BY f1 DESC, threshold DESC"""

_BY_ATTRIBUTE_SQL = f"""
    SELECT {_MODEL_KEY}, score, outcome, unnest({list(SUBGROUP_ATTRIBUTES)}) AS attribute_name,
        unnest([{", ".join(f"{name}::VARCHAR" for name in SUBGROUP_ATTRIBUTES)}]) AS attribute_value
    FROM ({SCORE_OUTCOMES_SQL}) JOIN subscribers USING (customer_id)"""

SUBGROUP_METRICS_SQL = auc_sql(
    _BY_ATTRIBUTE_SQL,
    f"{_MODEL_KEY}, attribute_name, attribute_value",
    also="""count(*) AS n_scores, avg(score) AS mean_score, avg(outcome) AS positive_rate,
        avg((score - outcome) ** 2) AS brier_score,""",
)

_VERSION_PAIR_KEY = "label_name, version_a, version_b"

MODEL_VERSION_COMPARISON_SQL = f"""
    WITH outcomes AS ({SCORE_OUTCOMES_SQL}),
    pairs AS (
        SELECT label_name, a.model_version AS version_a, b.model_version AS version_b,
            a.score AS score_a, b.score AS score_b, a.outcome
        FROM outcomes a JOIN outcomes b USING (customer_id, label_name, as_of_date)
        WHERE a.model_version < b.model_version)
    SELECT {_VERSION_PAIR_KEY}, count(*) AS n_pairs,
        avg((score_a - outcome) ** 2) AS brier_a, avg((score_b - outcome) ** 2) AS brier_b,
        any_value(a.auc) AS auc_a, any_value(b.auc) AS auc_b,
        count(CASE WHEN sign(score_b - score_a) = 2 * outcome - 1 THEN 1 END) AS n_b_closer
    FROM pairs
    JOIN ({auc_sql("FROM pairs", _VERSION_PAIR_KEY, "score_a")}) a USING ({_VERSION_PAIR_KEY})
    JOIN ({auc_sql("FROM pairs", _VERSION_PAIR_KEY, "score_b")}) b USING ({_VERSION_PAIR_KEY})
    GROUP BY {_VERSION_PAIR_KEY}"""

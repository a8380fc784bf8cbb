"""DuckDB cross-checks of the scorecard queries. Fitted models are covered by property tests instead."""

from churnledger.queries.common import REPORT_DATE
from churnledger.queries.common_sql import frames_sql, scorecard_scores_sql
from churnledger.rules import NUMERIC_INPUTS

SCORECARD_SCORING_SQL = scorecard_scores_sql(REPORT_DATE)

SCORECARD_REASONS_SQL = f"""
    WITH factors AS (
        SELECT customer_id, terms.*, CASE input_name
            WHEN 'contract' THEN coalesce(contract = category, false)::DOUBLE
            WHEN 'payment_method' THEN coalesce(payment_method = category, false)::DOUBLE
            {" ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_INPUTS)} END AS factor
        FROM ({frames_sql([REPORT_DATE])}), scorecard_terms terms WHERE NOT isnan(weight)),
    centred AS (SELECT *, weight * (factor - avg(factor) OVER (PARTITION BY term_id)) AS contribution FROM factors)
    SELECT customer_id, label_name,
        (row_number() OVER (PARTITION BY customer_id, label_name ORDER BY round(contribution, 6) DESC, term_id))::INT
            AS reason_rank,
        term_id, input_name, category, factor, contribution, score
    FROM centred JOIN ({SCORECARD_SCORING_SQL}) USING (customer_id, label_name)
    WHERE round(contribution, 6) > 0 QUALIFY reason_rank <= 3"""

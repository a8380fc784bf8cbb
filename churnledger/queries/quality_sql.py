"""DuckDB cross-checks of the data quality queries."""

from churnledger.queries.common import REPORT_DATE
from churnledger.queries.common_sql import (
    CUSTOMERS_SQL,
    USAGE_SQL,
    parse_double_sql,
    nan_to_null_sql,
)
from churnledger.rules import USAGE_METRICS
from churnledger.schemas import CUSTOMERS, DOUBLE, INT, STRING
from churnledger.sources.customer_files import HEADERS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*),'

_RECORDS_SQL = f"""
    WITH records AS (
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
        FROM customer_file_lines)
    SELECT *, CASE
        WHEN list_has_all(header, {[name.lower() for name in HEADERS.values()]}) IS NOT true THEN 'missing_column'
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN len(fields) <> len(header) THEN 'wrong_field_count' END AS reason
    FROM records LEFT JOIN (
        SELECT file_name, list_transform(fields, lambda f: lower(f)) AS header FROM records WHERE line_no = 1
    ) USING (file_name)
    WHERE line_no > 1"""


def _delivered_column_sql(name: str) -> str:
    field_expr = f"nullif(fields[list_position(header, '{HEADERS[name].lower()}')], '')"
    if CUSTOMERS[name].dataType == INT:
        return f"CASE WHEN regexp_full_match({field_expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({field_expr} AS INT) END"
    return (
        parse_double_sql(field_expr)
        if CUSTOMERS[name].dataType == DOUBLE
        else field_expr
    )


DELIVERED_CUSTOMERS_SQL = f"""
    SELECT {", ".join(f"{_delivered_column_sql(name)} AS {name}" for name in HEADERS)}
    FROM ({_RECORDS_SQL}) WHERE reason IS NULL"""

CUSTOMER_FILE_REJECTS_SQL = f"""
    SELECT file_name, line_no, line_text, reason FROM ({_RECORDS_SQL}) WHERE reason IS NOT NULL"""

ORPHAN_EVENTS_SQL = f"""
    SELECT origin, customer_id, count(*) AS n_rows,
        min(event_date)::DATE AS first_day, max(event_date)::DATE AS last_day
    FROM (
        SELECT 'export' AS origin, customer_id, event_date FROM usage_events
        UNION ALL SELECT 'feed', customer_id, event_date FROM usage_feed)
    ANTI JOIN ({DELIVERED_CUSTOMERS_SQL}) USING (customer_id)
    GROUP BY origin, customer_id"""


def _name_if_changed_sql(name: str) -> str:
    stored_expr = (
        f"nullif(was.{name}, '')"
        if CUSTOMERS[name].dataType == STRING
        else f"was.{name}"
    )
    return f"CASE WHEN {stored_expr} IS DISTINCT FROM now.{name} THEN '{name}' END"


CUSTOMER_FILE_DIFF_SQL = f"""
    SELECT customer_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
    FROM (
        SELECT customer_id,
            any_value(concat_ws(',', {", ".join(map(_name_if_changed_sql, CUSTOMERS.names[1:]))})) AS differing,
            CASE WHEN count(now.customer_id) > 1 THEN 'repeated'
                WHEN count(was.customer_id) = 0 THEN 'added'
                WHEN count(now.customer_id) = 0 THEN 'removed'
                WHEN differing <> '' THEN 'changed' END AS change
        FROM ({CUSTOMERS_SQL}) was FULL JOIN ({DELIVERED_CUSTOMERS_SQL}) now USING (customer_id)
        GROUP BY 1)
    WHERE change IS NOT NULL AND customer_id IS NOT NULL"""

USAGE_GRAIN_AUDIT_SQL = f"""
    SELECT customer_id, event_date, count(*) AS n_rows,
        count(DISTINCT (data_usage_mb, voice_minutes, sms_count, is_billing_event, days_to_pay)) AS n_versions,
        count(CASE WHEN is_billing_event THEN 1 END) AS n_bills,
        CASE WHEN n_versions = 1 THEN 'repeat' ELSE 'conflict' END AS kind
    FROM ({USAGE_SQL}) WHERE event_date IS NOT NULL
    GROUP BY customer_id, event_date HAVING count(*) > 1"""

CUSTOMER_DAY_COVERAGE_SQL = f"""
    WITH missing AS (
        SELECT *, event_date - (row_number() OVER (PARTITION BY customer_id ORDER BY event_date))::INT AS gap
        FROM (SELECT customer_id, DATE '{REPORT_DATE}' - unnest(range(91))::INT AS event_date FROM subscribers)
        ANTI JOIN ({USAGE_SQL}) USING (customer_id, event_date)),
    gaps AS (SELECT customer_id, count(*) AS n, min(event_date) AS first_day FROM missing GROUP BY customer_id, gap)
    SELECT customer_id, (91 - coalesce(sum(n), 0))::INT AS n_present_days,
        coalesce(sum(n), 0)::INT AS n_missing_days, count(n)::INT AS n_gaps,
        coalesce(max(n), 0)::INT AS longest_gap_days,
        first(first_day ORDER BY n DESC, first_day) AS longest_gap_start
    FROM subscribers LEFT JOIN gaps USING (customer_id) GROUP BY customer_id"""

USAGE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count(reading) AS n_null, count(reading) - count(x) AS n_nan,
        count(x) AS n_values, count(CASE WHEN x < 0 THEN 1 END) AS n_negative, count(DISTINCT x) AS n_distinct,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev_value
    FROM (SELECT {name} AS reading, ({nan_to_null_sql(name)})::DOUBLE AS x FROM usage_events)"""
    for name in USAGE_METRICS
)

DAILY_VOLUME_CHECK_SQL = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
        FROM ({USAGE_SQL})),
    counts AS (
        SELECT event_date, count(customer_id) AS n_rows
        FROM calendar LEFT JOIN ({USAGE_SQL}) USING (event_date) GROUP BY event_date)
    SELECT event_date, n_rows,
        CASE WHEN count(*) OVER earlier = 7 THEN quantile_disc(n_rows, 0.5) OVER earlier END AS baseline_rows,
        CASE WHEN 2 * n_rows < baseline_rows THEN 'LOW' WHEN 2 * n_rows > 3 * baseline_rows THEN 'HIGH'
            ELSE 'OK' END AS status,
        event_date BETWEEN min(event_date) OVER () + 90 AND max(event_date) OVER () - 30 AS trainable
    FROM counts WINDOW earlier AS (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

FEED_ARRIVAL_LAG_SQL = """
    SELECT (received_at::DATE - event_date::DATE)::INT AS lag_days, count(DISTINCT feed_id) AS n_rows,
        sum(n_rows) OVER (ORDER BY lag_days) / sum(n_rows) OVER () AS share_arrived
    FROM usage_feed WHERE event_date IS NOT NULL GROUP BY lag_days"""

"""Small input tables with many edge cases. All values, including LLM responses, are synthetic test data."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from math import nan
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from churnledger import schemas
from churnledger.rules import LABELS
from churnledger.sources.customer_files import HEADERS

TABLES = {
    "subscribers": schemas.SUBSCRIBERS,
    "usage_events": schemas.USAGE_EXPORT,
    "usage_feed": schemas.FEED_EXPORT,
    "customer_file_lines": schemas.FILE_LINES,
    "score_log": schemas.SCORE_LOG,
    "narrative_responses": schemas.RESPONSES,
    "quality_checks": schemas.CHECKS,
    "scorecard_terms": schemas.SCORECARD_TERMS,
}

HOT_KEY_ID = "pooled"
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "a",
    "A",
    " a",
    "a ",
    'q"q',
    "c,d",
    "back\\",
    "null",
    "é",
    "～",
    "\U0001f4f6",
]
KNOWN_IDS = [HOT_KEY_ID, *EDGE_CASE_STRINGS, *(f"C{i}" for i in range(70))]


def write_part(folder, table_name, rows, part=0):
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLES[table_name].names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLES[table_name])),
        table_dir / f"part-{part}.parquet",
    )


def write_tables(folder, tables):
    """Write each table as two Parquet part files. Tables missing from ``tables`` are written empty."""
    for table_name in TABLES:
        for part in range(2):
            write_part(folder, table_name, tables.get(table_name, [])[part::2], part)
    return str(folder)


def generate_edge_case_tables(seed=0):
    rng = Random(seed)
    subscribers = [
        _generate_subscriber_row(rng, customer_id) for customer_id in KNOWN_IDS
    ]
    usage_ids = KNOWN_IDS[:-3] + ["stranger", ""] + [HOT_KEY_ID] * 40
    events = [
        _generate_usage_row(rng, usage_ids, datetime(2026, 2, 10), 170)
        for _ in range(5000)
    ]
    tables = {
        "subscribers": subscribers,
        "usage_events": events + events[:200],
        "usage_feed": _generate_feed_rows(rng),
        "customer_file_lines": _generate_file_lines(rng, subscribers),
        "score_log": [
            _generate_score_log_row(rng, score_id) for score_id in range(2500)
        ],
        "narrative_responses": [
            _generate_response_row(rng, response_id) for response_id in range(200)
        ],
        "scorecard_terms": [
            (term_id, *term) for term_id, term in enumerate(_SCORECARD_TERMS)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _generate_subscriber_row(rng, customer_id):
    return (
        customer_id,
        rng.choice(["Female", "Male", None, ""]),
        _maybe_edge_case(rng, rng.randrange(2), None, 2),
        rng.choice(["Yes", "No"]),
        rng.choice(["Yes", "No", None]),
        _maybe_edge_case(rng, rng.randrange(12), None, -1, 0),
        rng.choice(
            ["Month-to-month", "Month-to-month", "One year", "One year ", None, ""]
        ),
        rng.choice(["Card"] * 12 + [None, *EDGE_CASE_STRINGS]),
        _maybe_edge_case(rng, rng.choice([20.0, 40.0, 99.95]), None, nan, 0.0, -5.0),
        _maybe_edge_case(
            rng,
            str(rng.randrange(9000)),
            None,
            " ",
            "NaN",
            " 1.5e2 ",
            "1,204.50",
            "-.5",
            "7.",
            "1d",
        ),
        rng.choice(["Yes", "Yes", "No", "No", "yes", " Yes", None]),
    )


def _generate_usage_row(rng, customer_ids, start_date, n_days):
    event_time = start_date + timedelta(
        days=rng.randrange(n_days), seconds=rng.choice([0, 0, 1, 86399])
    )
    return (
        rng.choice(customer_ids),
        (
            None
            if rng.random() < 0.03 or event_time.date() == date(2026, 4, 1)
            else event_time
        ),
        _maybe_edge_case(rng, rng.uniform(0, 900), None, nan, 0.0, -0.0, -3.0, 1e7),
        _maybe_edge_case(rng, rng.uniform(0, 60), None, nan),
        _maybe_edge_case(rng, rng.randrange(9), None, -1),
        rng.choice([True, False, False, None]),
        rng.choice(
            [
                None,
                None,
                nan,
                0.0,
                2.5,
                3.0,
                14.0,
                14.125,
                30.0,
                -1.0,
                rng.uniform(0, 40),
            ]
        ),
    )


def _generate_feed_rows(rng):
    customer_ids = KNOWN_IDS + [None, "", "stranger"] * 3 + [HOT_KEY_ID] * 40
    rows = []
    for feed_id in range(900):
        received_at = datetime(
            2026, 8, rng.randint(1, 4), rng.choice([0, 2, 23]), rng.choice([0, 59])
        )
        start_date, n_days = rng.choice(
            [(datetime(2026, 7, 28), 12), (datetime(2026, 4, 1), 40)]
        )
        rows += [
            (
                feed_id,
                received_at,
                *_generate_usage_row(rng, customer_ids, start_date, n_days),
            )
        ] * rng.choice([1, 1, 1, 2, 3])
    return rows + [rows[0]] * 400


def _generate_file_lines(rng, subscribers):
    def format_csv_line(fields, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    customer_rows = [
        _maybe_edge_case(rng, row, _generate_subscriber_row(rng, row[0]))
        for row in subscribers[5:]
    ]
    customer_rows += [
        _generate_subscriber_row(rng, customer_id)
        for customer_id in ("new", "C1", None)
    ] + [subscribers[20]]
    notes = ['said "no", twice', "\\", "", "x" * 20_000 + '",' * 3000]
    files = {"narrow.csv": ["customerID,Churn", "C2,Yes"]}
    for part, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
        column_order = rng.sample(range(12), 12)
        header = [
            name.upper() if part else name for name in (*HEADERS.values(), "Note")
        ]
        rows = [header] + [(*row, rng.choice(notes)) for row in customer_rows[part::2]]
        malformed_lines = [
            "",
            "too,few",
            "," * 12,
            '"open' + "," * 11,
            'in"side' + "," * 11,
            '"a"b' + "," * 11,
        ]
        files[f"part {part}.csv"] = [
            format_csv_line([row[i] for i in column_order], quoting) for row in rows
        ] + malformed_lines
    return [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]


def _generate_score_log_row(rng, score_id):
    return (
        score_id,
        rng.choice(KNOWN_IDS + [None, "stranger"] + [HOT_KEY_ID] * 40),
        _maybe_edge_case(rng, rng.choice(LABELS), "other_label"),
        _maybe_edge_case(rng, rng.choice(["v1", "v2"]), "V2", "v10"),
        rng.choice([date(2026, 4, 4), date(2026, 5, 30), date(2026, 7, 20)]),
        _maybe_edge_case(
            rng, round(rng.random(), rng.choice([1, 6])), None, nan, -1.0, 0.0, 1.0, 1.5
        ),
    )


def _generate_response_row(rng, response_id):
    items = rng.choices(
        [
            "Late  bills",
            " late bills",
            "ÉTÉ",
            "été",
            "",
            "a\tb",
            "word " * 12,
            "w\n" * 13,
        ],
        k=5,
    )
    payload = json.dumps(
        {
            "summary": 'Calm <b>"week"</b> \U0001f4f6',
            "watch_items": items[: rng.randrange(6)],
        }
    )
    malformed_payloads = [
        None,
        payload[:-3],
        payload + " done",
        "[]",
        "{}",
        '{"summary": 1, "watch_items": ["a", null]}',
    ]
    text_block = {
        "type": "text",
        "text": rng.choice([payload] * 8 + malformed_payloads),
    }
    content = [
        {"type": "thinking", "text": None},
        text_block,
        {"type": "text", "text": payload},
    ]
    return (
        response_id,
        rng.choice([date(2026, 7, 18), date(2026, 7, 25)]),
        _maybe_edge_case(rng, None, "timeout", ""),
        _maybe_edge_case(rng, "end_turn", "refusal", "Refusal", None),
        _maybe_edge_case(rng, content, None, [], content[:1], [None, text_block]),
    )


_SCORECARD_TERMS = [
    ("churn_label", "intercept", None, -1.0),
    ("churn_label", "intercept", "ignored", 0.25),
    ("churn_label", "tenure", None, -0.1),
    ("churn_label", "tenure", None, nan),
    ("churn_label", "contract", "Month-to-month", 0.5),
    ("churn_label", "contract", "Month-to-month", 0.5),
    ("churn_label", "contract", None, 9.0),
    ("churn_label", "contract", "", -2.0),
    ("churn_label", "shoe_size", None, 9.0),
    ("late_payment_label", "avg_days_to_pay_90d", None, 0.2),
    ("late_payment_label", "payment_method", "a", 1.0),
    ("extreme_label", "avg_data_usage_mb_30d", None, -50.0),
    ("termless_label", "unknown", None, 1.0),
]

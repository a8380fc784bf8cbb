"""Tests for narratives and the report page. All LLM responses here, including malformed ones, are synthetic."""

import json
import time
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from churnledger import schemas
from churnledger.operators import kpis
from churnledger.operators.narratives import FALLBACK_SUMMARY, parse_narratives
from churnledger.operators.narrator import (
    INSTRUCTION,
    REPLY_SCHEMA,
    generate_narratives,
)
from churnledger.plans.refresh import refresh_snapshots
from churnledger.plans.report import render_page, write_weekly_report
from tests.support import T, assert_rows_equal, customers, day, table, usage

VALID_RESPONSE_JSON = '{"summary": "Calm.", "watch_items": ["Bills"]}'
KPI_VALUES = (1, 100.0, 10.0, 1.0, 1, 100.0)


def text_block(text):
    return {"type": "text", "text": text}


def parsed(spark, **response):
    return parse_narratives(table(spark, schemas.REPLY, response)).first()


@pytest.mark.parametrize(
    "reply, outcome",
    [
        (
            {
                "error": "",
                "stop_reason": "refusal",
                "content": [text_block(VALID_RESPONSE_JSON)],
            },
            "error",
        ),
        (
            {"stop_reason": "refusal", "content": [text_block(VALID_RESPONSE_JSON)]},
            "refusal",
        ),
        ({}, "no_response"),
        ({"content": []}, "no_text"),
        ({"content": [None, {"type": "Text", "text": VALID_RESPONSE_JSON}]}, "no_text"),
        ({"content": [text_block(None), text_block(VALID_RESPONSE_JSON)]}, "bad_json"),
    ],
)
def test_failed_response_uses_fallback(spark, reply, outcome):
    assert parsed(spark, **reply) == (outcome, FALLBACK_SUMMARY, [])


@pytest.mark.parametrize(
    "text",
    [
        "",
        "null",
        f"[{VALID_RESPONSE_JSON}]",
        VALID_RESPONSE_JSON[:-1],
        VALID_RESPONSE_JSON.replace('"', "'"),
        f"```json\n{VALID_RESPONSE_JSON}\n```",
        f"{VALID_RESPONSE_JSON} That is all.",
        f"{VALID_RESPONSE_JSON},{VALID_RESPONSE_JSON}",
        f"{VALID_RESPONSE_JSON},{VALID_RESPONSE_JSON}] and more",
        '{"summary": "a",}',
        '{"other": NaN}',
        '{"other": 01}',
        '{"other": "raw\nline break"}',
        '{"other": "\\x"}',
        '{"summary": "a" /* note */}',
        '{"summary": [1,,2]}',
        '{"summary": "a", "watch_items": ["b" "c"]}',
        '{"summary": "a\\q", "watch_items": []}',
        '{"summary": "raw\ttab"}',
        '{"watch_items": [tru], "summary": "a"}',
    ],
)
def test_parsing_requires_single_strict_json_object(spark, text):
    assert parsed(spark, content=[text_block(text)]) == (
        "bad_json",
        FALLBACK_SUMMARY,
        [],
    )


@pytest.mark.parametrize(
    "text, summary, items",
    [
        (f" \n{VALID_RESPONSE_JSON}\t\r\n", "Calm.", ["Bills"]),
        ('{"summary": "", "extra": {"a": [1]}}', "", []),
        (
            '{"Summary": "a", "watch_items": ["d", " c ", "b", "b"]}',
            FALLBACK_SUMMARY,
            ["d", " c ", "b", "b"],
        ),
        ('{"summary": null, "watch_items": "[\\"a\\"]"}', FALLBACK_SUMMARY, []),
        ('{"summary": 7, "watch_items": ["a", 1]}', FALLBACK_SUMMARY, []),
        ('{"summary": ["a"], "watch_items": ["a", null]}', FALLBACK_SUMMARY, []),
        (
            '{"summary": {"k": 1, "k": 2}, "watch_items": ["a"]}',
            FALLBACK_SUMMARY,
            ["a"],
        ),
        ('{"watch_items": [{"k": 1, "k": 2}, "a"], "summary": "b"}', "b", []),
        ('{"watch_items": [{"x": {"k": 1, "k": 2}}], "summary": "b"}', "b", []),
        (
            '{"summary": {"x": {"k": 1, "k": 2}, "summary": "in", "watch_items": ["in"]}}',
            FALLBACK_SUMMARY,
            [],
        ),
        ('{"summary": "first", "summary": "last"}', "last", []),
        ('{"summary": "caf\\u00e9 \\ud83d\\udcf6\\n"}', "café \U0001f4f6\n", []),
    ],
)
def test_each_key_falls_back_independently(spark, text, summary, items):
    assert parsed(spark, content=[text_block(text)]) == ("ok", summary, items)


def test_long_summary_is_not_truncated(spark):
    summary = 'A "long" week. ' * 50_000
    assert (
        parsed(spark, content=[text_block(json.dumps({"summary": summary}))]).summary
        == summary
    )


def make_reports_df(spark, n_reports):
    return spark.range(n_reports, numPartitions=1).select(
        *(col("id").alias(name) for name in kpis.KPI_COLUMNS)
    )


def test_calls_model_for_every_report_and_isolates_failures(spark):
    def fake_model(request):
        n_customers = json.loads(request["figures"])["n_customers"]
        if n_customers == 1:
            return "not a reply at all"
        time.sleep(600 if n_customers == 4 else 0)
        narrative = {
            "summary": f"One in {6 // n_customers}.",
            "watch_items": ["Bills"] * n_customers,
        }
        return {"content": [{"type": "text", "text": json.dumps(narrative)}]}

    assert_rows_equal(
        generate_narratives(make_reports_df(spark, 6), fake_model, timeout=2).drop(
            *kpis.KPI_COLUMNS[1:]
        ),
        [
            (0, "error", FALLBACK_SUMMARY, []),
            (1, "no_response", FALLBACK_SUMMARY, []),
            (2, "ok", "One in 3.", ["Bills"] * 2),
            (3, "ok", "One in 2.", ["Bills"] * 3),
            (4, "error", FALLBACK_SUMMARY, []),
            (5, "too_many_items", FALLBACK_SUMMARY, []),
        ],
    )


def test_model_requests_include_all_fields_and_span_partitions(spark):
    def echo_model(request):
        narrative = {
            "summary": json.dumps(request),
            "watch_items": [str(TaskContext.get().partitionId())],
        }
        return {"content": [{"type": "text", "text": json.dumps(narrative)}]}

    rows = (
        generate_narratives(make_reports_df(spark, 16), echo_model)
        .orderBy("n_customers")
        .collect()
    )
    request = json.loads(rows[0].summary)
    assert json.loads(request.pop("figures")) == dict.fromkeys(kpis.KPI_COLUMNS, 0)
    assert request == {
        "instruction": INSTRUCTION,
        "reply_schema": json.dumps(REPLY_SCHEMA),
        "max_output_tokens": 1024,
    }
    assert len({row.watch_items[0] for row in rows}) == 8


@pytest.fixture
def report(spark, warehouse):
    warehouse.customers.replace(customers(spark, A={"churn": "Yes"}))
    refresh_snapshots(
        warehouse,
        [T],
        usage(spark, ("A", 0, 10, 1, True, 20), ("stranger", 0, 99, 9, True, 20)),
    )

    def write_report(as_of, narrator=None):
        row = write_weekly_report(
            warehouse, as_of, warehouse.report_path(as_of), narrator
        ).first()
        return row, Path(warehouse.report_path(as_of)).read_text()

    return write_report


def test_report_uses_latest_response_for_date_and_rerun_overwrites_it(spark, report):
    responses = table(
        spark,
        schemas.RESPONSES,
        {"response_id": 1, "as_of_date": T, "error": "older"},
        {
            "response_id": 2,
            "as_of_date": T,
            "content": [text_block(VALID_RESPONSE_JSON)],
        },
        {"response_id": 3, "as_of_date": day(7), "error": "another date"},
    )
    row, page = report(T, responses)
    assert row == (T, *KPI_VALUES, "Calm.", ["Bills"])
    assert (
        str(T) in page
        and "<th>churn_rate_pct</th><td>100.0</td>" in page
        and "<li>Bills</li>" in page
    )

    _, page = report(T)
    assert "Bills" not in page and FALLBACK_SUMMARY in page and "<li>None</li>" in page


def test_report_accepts_model_callable(report):
    response = {"content": [text_block(VALID_RESPONSE_JSON)]}
    assert report(T, lambda request: response)[0] == (
        T,
        *KPI_VALUES,
        "Calm.",
        ["Bills"],
    )


def test_unreadable_response_table_does_not_block_kpis(spark, report, tmp_path):
    for responses in (
        spark.range(1).select(lit("wrong columns")),
        str(tmp_path / "missing"),
    ):
        assert report(T, responses)[0] == (T, *KPI_VALUES, FALLBACK_SUMMARY, [])


def test_report_does_not_fall_back_to_earlier_snapshot(report):
    assert report(day(1))[0] == (
        day(1),
        0,
        None,
        None,
        None,
        None,
        None,
        FALLBACK_SUMMARY,
        [],
    )


def test_all_page_values_are_html_escaped():
    page = render_page(T, {"<n>": "<v>"}, "<s> & co", ["<i>"])
    assert all(
        f"&lt;{letter}&gt;" in page and f"<{letter}>" not in page for letter in "nvsi"
    )
    assert "&amp; co" in page

"""Tests of queries on small synthetic inputs against hand-computed results, covering boundaries, ties and null groups."""

import json
from datetime import date, datetime, time, timedelta
from math import exp, nan

import pytest

from churnledger.operators.kpis import KPI_COLUMNS
from churnledger.operators.outcomes import MODEL_KEY
from churnledger.queries.catalog import queries_by_name
from churnledger.rules import CHURN_LABEL, LATE_PAYMENT_LABEL
from churnledger.schemas import SUBSCRIBERS
from tests.awkward_tables import write_tables
from tests.support import HEADER_LINE, T, assert_rows_equal, customer_line, day


def make_timestamp(offset, hour=0):
    return None if offset is None else datetime.combine(day(offset), time(hour))


def subscriber(customer_id, **overrides):
    defaults = (
        customer_id,
        "Female",
        0,
        "Yes",
        "No",
        12,
        "One year",
        "Card",
        50.0,
        "600.0",
        "No",
    )
    return tuple(
        (dict(zip(SUBSCRIBERS.names, defaults, strict=True)) | overrides).values()
    )


def use(customer_id, offset, data_usage_mb=10.0, hour=0):
    return (
        customer_id,
        make_timestamp(offset, hour),
        data_usage_mb,
        1.0,
        0,
        False,
        None,
    )


def bill(customer_id, offset, days_to_pay):
    return (customer_id, make_timestamp(offset), 10.0, 1.0, 0, True, days_to_pay)


def delivery(*lines):
    return [
        ("next.csv", line_number, line)
        for line_number, line in enumerate([HEADER_LINE, *lines], 1)
    ]


def scores(*rows):
    """Build score log rows from (customer_id, score, label, version, days after T); the last three are optional."""
    padded_rows = (row + (CHURN_LABEL, "v2", 0)[len(row) - 2 :] for row in rows)
    return [
        (i, customer_id, label, version, day(offset), score)
        for i, (customer_id, score, label, version, offset) in enumerate(padded_rows)
    ]


def reply(response_id, summary="", items=(), offset=0):
    text = json.dumps({"summary": summary, "watch_items": list(items)})
    return (
        response_id,
        day(offset),
        None,
        "end_turn",
        [{"type": "text", "text": text}],
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, *args, **tables):
        return queries_by_name()[query_name](
            spark, write_tables(tmp_path, tables), *args
        )

    return run_query


def test_customer_file_diff(run):
    subscribers = [
        subscriber("same", total_charges=" 6e2"),
        subscriber("gone"),
        subscriber("twice"),
    ]
    lines = delivery(
        *map(customer_line, ["same", "twice", "twice", "new", ""]),
        customer_line("edited", "Yes"),
    )
    assert_rows_equal(
        run(
            "customer_file_diff",
            subscribers=[*subscribers, subscriber("edited", gender=None)],
            customer_file_lines=lines,
        ),
        [
            ("gone", "removed", None),
            ("twice", "repeated", None),
            ("new", "added", None),
            ("edited", "changed", "gender,churn"),
        ],
    )


def test_usage_grain_audit(run):
    events = [
        use("A", 0, nan),
        use("A", 0, None, hour=23),
        use("A", 1),
        use("a", 0),
        *[use("A", None)] * 2,
    ]
    assert_rows_equal(
        run(
            "usage_grain_audit",
            usage_events=[*events, bill("B", 0, 1.0), bill("B", 0, 1.0), use("B", 0)],
        ),
        [("A", T, 2, 1, 0, "repeat"), ("B", T, 3, 2, 2, "conflict")],
    )


def test_orphan_events(run):
    orphans_df = run(
        "orphan_events",
        customer_file_lines=delivery(*map(customer_line, ["A", "A", ""])),
        usage_events=[use("A", 0), use("a", 2), use("a", -1), use("", None)],
        usage_feed=[(1, make_timestamp(9), *use(None, 3))] * 2,
    )
    expected = [
        ("export", "a", 2, day(-1), day(2)),
        ("export", "", 1, None, None),
        ("feed", None, 2, day(3), day(3)),
    ]
    assert_rows_equal(orphans_df, expected)


def test_feed_arrival_lag(run):
    feed = [
        (feed_id, make_timestamp(0, 23), *use("A", offset))
        for feed_id, offset in enumerate([1, 0, 0, -5, None])
    ]
    assert_rows_equal(
        run("feed_arrival_lag", usage_feed=feed + feed[:1]),
        [(-1, 1, 0.25), (0, 2, 0.75), (5, 1, 1.0)],
    )


def test_usage_events_load(run):
    events = [
        bill("A", 0, 3.0),
        bill("A", 0, nan),
        use("a", 0, nan, hour=23),
        use("A", None, None),
    ]
    assert_rows_equal(
        run("usage_events_load", usage_events=events),
        [(T, 3, 2, 2, 2, 1, 20.0), (None, 1, 1, 0, 0, 0, None)],
    )


def test_weekly_kpi_trend(run):
    subscribers = [
        subscriber("A", churn="Yes"),
        subscriber("B"),
        subscriber("C", churn="yes"),
    ]
    events = [
        bill("A", -90, 15.0),
        use("B", -29, 0.25),
        use("C", -30),
        bill("B", 7, 14.0),
    ]
    assert_rows_equal(
        run(
            "weekly_kpi_trend",
            [day(-91), T, day(7)],
            subscribers=subscribers,
            usage_events=events,
        ),
        [
            (day(-91), 0, None, None, None, None, None, None, None),
            (T, 3, 33.33, 0.3, 1.0, 1, 33.33, 3, None),
            (day(7), 2, 0.0, 10.0, 1.0, 0, 0.0, -1, -1),
        ],
    )


def test_kpis_by_segment(run):
    subscribers = [subscriber("A", contract=None, churn="Yes"), subscriber("B")]
    kpis_a = (1, 100.0, 10.0, 1.0, 1, 100.0)
    kpis_b = (1, 0.0, 30.0, 1.0, 0, 0.0)
    overall_kpis = (2, 50.0, 20.0, 1.0, 1, 50.0)
    assert_rows_equal(
        run(
            "kpis_by_segment",
            T,
            subscribers=subscribers,
            usage_events=[bill("A", 0, 20.0), *[use("B", 0, 30.0)] * 3],
        ),
        [
            ("both", None, "Card", *kpis_a),
            ("both", "One year", "Card", *kpis_b),
            ("contract", None, None, *kpis_a),
            ("contract", "One year", None, *kpis_b),
            ("payment_method", None, "Card", *overall_kpis),
            ("all", None, None, *overall_kpis),
        ],
    )


def test_late_payment_roll_rates(run):
    may_bills = [
        bill("A", -15, 15.0),
        bill("A", -15, None),
        bill("B", -15, 15.0),
        bill("C", -15, nan),
    ]
    may, june = date(2026, 5, 1), date(2026, 6, 1)
    assert_rows_equal(
        run(
            "late_payment_roll_rates",
            usage_events=[*may_bills, bill("A", -14, 14.0), bill("B", 16, 15.0)],
        ),
        [
            (may, "late", "on_time", 1, 0.5),
            (may, "late", "no_bill", 1, 0.5),
            (may, "unknown", "no_bill", 1, 1.0),
            (june, "on_time", "no_bill", 1, 1.0),
        ],
    )


def test_late_payer_watchlist(run):
    subscribers = [*map(subscriber, "aBC"), subscriber("N", contract=None)]
    events = [
        bill("a", 0, 40.0),
        bill("B", -90, 40.0),
        bill("B", -91, 99.0),
        bill("N", -1, 15.0),
        bill("N", 1, 99.0),
    ]
    assert_rows_equal(
        run(
            "late_payer_watchlist",
            T,
            subscribers=subscribers,
            usage_events=events + [bill("C", -5, 15.0)] * 2,
        ),
        [
            ("One year", 1, "C", 2, 15.0, day(-5)),
            ("One year", 2, "B", 1, 40.0, day(-90)),
            ("One year", 3, "a", 1, 40.0, T),
            (None, 1, "N", 1, 15.0, day(-1)),
        ],
    )


def test_usage_drop_alerts(run):
    subscribers = [
        *map(subscriber, ["half", "less", "old"]),
        subscriber("mute", churn=None),
        subscriber("ex", churn="Yes"),
    ]
    prior_events = [
        use("half", -30),
        use("less", -59),
        use("old", -60),
        use("mute", -30),
        use("ex", -30),
    ]
    recent_events = [use("half", 0, 5.0), use("less", -29, 4.0), use("mute", 0, nan)]
    assert_rows_equal(
        run(
            "usage_drop_alerts",
            T,
            subscribers=subscribers,
            usage_events=prior_events + recent_events,
        ),
        [("less", "drop", 10.0, 4.0), ("mute", "silent", 10.0, None)],
    )


def test_joint_risk_matrix(run):
    score_log = scores(
        ("A", 0.1),
        ("A", 1.0),
        ("A", 0.1, CHURN_LABEL, "v2", -1),
        ("A", 0.2, LATE_PAYMENT_LABEL),
        ("B", 0.5, CHURN_LABEL, "v1"),
    )
    matrix_df = run(
        "joint_risk_matrix",
        subscribers=[subscriber("A"), subscriber("B", monthly_charges=nan)],
        score_log=score_log,
    )
    assert_rows_equal(matrix_df, [(4, 1, 1, 50.0), (None, None, 1, None)])


def test_retention_call_list(run):
    subscribers = [
        subscriber("a"),
        subscriber("B", monthly_charges=25.0, churn=None),
        subscriber("left", churn="Yes"),
    ]
    score_log = scores(
        ("a", 0.5), ("a", nan), ("B", 1.0), ("left", 1.0), ("stranger", 1.0)
    )
    calls_df = run("retention_call_list", subscribers=subscribers, score_log=score_log)
    assert_rows_equal(calls_df, [(1, "B", 1.0, 25.0, 25.0), (2, "a", 0.5, 50.0, 25.0)])


def test_narrative_health(run):
    responses = [
        reply(1, items=["w " * 12] * 3),
        reply(2, items="aaaa"),
        reply(3, items=["w\t" * 13]),
    ]
    health_df = run(
        "narrative_health",
        narrative_responses=[*responses, (4, T, "timeout", None, None)],
    )
    assert_rows_equal(
        health_df, [(T, "ok", 3, 0.75, 1, 1), (T, "error", 1, 0.25, 0, 0)]
    )


def test_watch_item_ranking(run):
    responses = [
        reply(1, items=[" Late  BILLS", "late bills", " ", "É"]),
        reply(2, items=["late bills", "z"]),
    ]
    ranking_df = run("watch_item_ranking", narrative_responses=responses)
    assert_rows_equal(
        ranking_df, [(T, 1, "late bills", 2), (T, 2, "z", 1), (T, 3, "É", 1)]
    )


def test_stacked_training_frames(run):
    events = [bill("A", 0, 2.0), bill("A", 30, 20.0), bill("A", 61, 20.0)]
    attributes = (12, 50.0, 600.0, 0, "One year", "Card", 0)
    assert_rows_equal(
        run(
            "stacked_training_frames",
            [day(-1), T, day(30)],
            subscribers=[subscriber("A")],
            usage_events=events,
        ),
        [
            (T, "A", 10.0, 1.0, 1, 2.0, 0, *attributes, 1),
            (day(30), "A", 10.0, 1.0, 2, 11.0, 1, *attributes, 0),
        ],
    )


def test_label_horizon_sweep(run):
    events = [
        bill("A", 0, 20.0),
        bill("B", 0, 1.0),
        bill("A", 7, 20.0),
        bill("B", 8, 20.0),
        bill("B", 8, 20.0),
    ]
    assert_rows_equal(
        run(
            "label_horizon_sweep",
            T,
            [1, 7, 8, 9],
            subscribers=[*map(subscriber, "AB")],
            usage_events=events,
        ),
        [
            (1, 2, 0, 0.0, True),
            (7, 2, 1, 0.5, True),
            (8, 2, 2, 1.0, True),
            (9, 2, 2, 1.0, False),
        ],
    )


def test_training_frame_attrition(run):
    subscribers = [
        *map(subscriber, "ABC"),
        subscriber("D", churn="Yes"),
        subscriber("E", tenure=None, total_charges="n/a"),
    ]
    events = [
        bill("A", 0, 1.0),
        bill("D", 0, 1.0),
        bill("E", 0, 1.0),
        bill("B", -30, 1.0),
        bill("C", -91, 1.0),
    ]
    assert_rows_equal(
        run(
            "training_frame_attrition", T, subscribers=subscribers, usage_events=events
        ),
        [
            ("kept", 2, 1, 0.5),
            ("avg_data_usage_mb_30d", 1, 0, 0.0),
            ("no_usage", 1, 0, 0.0),
            ("tenure", 1, 0, 0.0),
        ],
    )


def test_single_input_auc(run):
    subscribers = [
        subscriber("A", churn="Yes", monthly_charges=50.0000001),
        subscriber("B"),
        subscriber("C", tenure=13),
    ]
    auc_df = run(
        "single_input_auc",
        T,
        subscribers=subscribers,
        usage_events=[bill(customer_id, 0, 1.0) for customer_id in "ABC"],
    )
    assert_rows_equal(
        auc_df.filter("auc != 0.5"), [(CHURN_LABEL, "tenure", 0.25, 0.75)]
    )
    assert_rows_equal(
        auc_df.filter("auc IS NULL").groupBy("label_name").count(),
        [(LATE_PAYMENT_LABEL, 9)],
    )


def test_score_outcomes(run):
    late_bill_offsets = {"on 0": 0, "on 1": 1, "on 30": 30, "on 31": 31}
    outcomes_df = run(
        "score_outcomes",
        subscribers=[*map(subscriber, late_bill_offsets)],
        usage_events=[
            bill(customer_id, offset, 15.0)
            for customer_id, offset in late_bill_offsets.items()
        ]
        * 2,
        score_log=scores(
            *(
                (customer_id, 0.5, LATE_PAYMENT_LABEL)
                for customer_id in late_bill_offsets
            ),
            ("on 0", 1.0, LATE_PAYMENT_LABEL),
            ("on 1", 0.0),
        ),
    )
    assert_rows_equal(
        outcomes_df.select("score_id", "customer_id", "outcome"),
        [
            (4, "on 0", 0),
            (1, "on 1", 1),
            (2, "on 30", 1),
            (3, "on 31", 0),
            (5, "on 1", 0),
        ],
    )


def test_score_log_attrition(run):
    score_log = scores(
        ("A", 0.0),
        ("A", 1.0),
        ("A", nan),
        (None, -1.0),
        (None, 0.5),
        ("A", 0.5, "other"),
    )
    assert_rows_equal(
        run(
            "score_log_attrition", subscribers=[subscriber("A")], score_log=score_log
        ).select("reason", "n_scores"),
        [
            ("kept", 1),
            ("superseded", 1),
            ("invalid_score", 2),
            ("unknown_customer", 1),
            ("unknown_label", 1),
        ],
    )


@pytest.fixture
def evaluate(run):
    """Return a query runner over four scored customers, where A and B churned and B and C have tied scores."""
    subscribers = [
        subscriber(customer_id, churn="Yes" if customer_id < "C" else "No", gender=None)
        for customer_id in "ABC"
    ] + [subscriber("D")]
    base_scores = [("A", 1.0), ("B", 0.5), ("C", 0.5), ("D", 0.1)]
    return lambda query_name, *extra_scores: run(
        query_name,
        subscribers=subscribers,
        score_log=scores(*base_scores, *extra_scores),
    ).drop(*MODEL_KEY)


def test_brier_score(evaluate):
    brier_df = evaluate("brier_score", ("A", 0.0, CHURN_LABEL, "v2", 1))
    assert_rows_equal(brier_df, [(T, 4, 0.5, 0.1275, 0.25), (day(1), 1, 1.0, 1.0, 0.0)])


def test_calibration_table(evaluate):
    expected = [
        (1, 1, 0, 0.1, 0.0, 0.025),
        (5, 2, 1, 0.5, 0.5, 0.025),
        (9, 1, 1, 1.0, 1.0, 0.025),
    ]
    assert_rows_equal(evaluate("calibration_table"), expected)


def test_gains_by_decile(evaluate):
    expected = [
        (1, 1, 1, 1.0, 0.5, 2.0),
        (3, 1, 1, 0.5, 1.0, 2.0),
        (6, 1, 0, 0.5, 1.0, 0.0),
        (8, 1, 0, 0.1, 1.0, 0.0),
    ]
    assert_rows_equal(evaluate("gains_by_decile"), expected)


def test_subgroup_metrics(evaluate):
    overall_metrics = (4, 0.525, 0.5, 0.1275, 0.875)
    assert_rows_equal(
        evaluate("subgroup_metrics"),
        [
            ("gender", None, 3, 2 / 3, 2 / 3, 1 / 6, 0.75),
            ("gender", "Female", 1, 0.1, 0.0, 0.01, None),
            ("contract", "One year", *overall_metrics),
            ("payment_method", "Card", *overall_metrics),
            ("senior_citizen", "0", *overall_metrics),
        ],
    )


def test_model_version_comparison(evaluate):
    v1_scores = [
        ("B", 0.5, CHURN_LABEL, "v1"),
        ("D", 0.7, CHURN_LABEL, "v1"),
        ("A", 0.0, CHURN_LABEL, "v1", 1),
    ]
    assert_rows_equal(
        evaluate("model_version_comparison", *v1_scores),
        [("v1", "v2", 2, 0.37, 0.13, 0.0, 1.0, 1)],
    )


def test_stream_usage_upsert(run):
    latest_rows = [(2, make_timestamp(2), *bill("A", 0, 1.0))] * 2 + [
        (3, make_timestamp(2), *use("A", 0, nan))
    ]
    other_rows = [
        (4, make_timestamp(1), *use("A", 0, 99.0)),
        (5, make_timestamp(3), *use(None, 0)),
        (6, make_timestamp(3), *use("a", 0, None)),
    ]
    assert_rows_equal(
        run("stream_usage_upsert", usage_feed=latest_rows + other_rows),
        [
            ("A", T, make_timestamp(2), 2, 10.0, 2.0, 0, 1),
            ("a", T, make_timestamp(3), 1, None, 1.0, 0, 0),
        ],
    )


def test_stream_usage_windows(run):
    saturday = day(5)
    events = [
        bill("A", 5 - 29, 15.0),
        use("A", 5 - 30, 20.0),
        use("stranger", 0),
        use("A", None),
    ]
    assert_rows_equal(
        run(
            "stream_usage_windows",
            subscribers=[subscriber("A", contract=None)],
            usage_events=events,
        ),
        [
            (saturday, None, 1, 10.0, 1.0, 1, 1),
            *(
                (saturday - timedelta(weeks=weeks), None, 2, 15.0, 1.0, 1, 1)
                for weeks in range(1, 5)
            ),
        ],
    )


def test_risk_band_migration(run):
    score_history = [
        ("A", 0.9, 0),
        ("A", 0.2, 0),
        ("A", nan, 1),
        ("A", 1.0, 50),
        ("B", 0.3, 0),
        ("B", 0.39, 50),
        ("C", 0.3, 0),
    ]
    score_log = scores(
        *(
            (customer_id, score, CHURN_LABEL, "v2", offset)
            for customer_id, score, offset in score_history
        ),
        ("C", 0.3, CHURN_LABEL, "v1", 50),
    )
    migrations_df = run(
        "risk_band_migration",
        subscribers=[*map(subscriber, "ABC")],
        score_log=score_log,
    ).drop(*MODEL_KEY)
    assert_rows_equal(
        migrations_df, [(T, day(50), 1, 4, 1, 0.5), (T, day(50), 1, 1, 1, 0.5)]
    )


def test_customer_lifetime_value(run):
    tenures = {"A": 1, "B": 3, "C": 3, "D": 4, "E": -1}
    subscribers = [
        subscriber(
            customer_id, tenure=tenure, churn="Yes" if customer_id in "BD" else None
        )
        for customer_id, tenure in tenures.items()
    ]
    null_contract_subscriber = subscriber(
        "N", contract=None, monthly_charges=nan, tenure=2**31 - 1
    )
    lifetime_values_df = run(
        "customer_lifetime_value",
        3,
        subscribers=[*subscribers, null_contract_subscriber],
    )
    assert_rows_equal(
        lifetime_values_df, [("A", 5 / 3, 250 / 3), ("C", 0.0, 0.0), ("N", 3.0, None)]
    )


def test_scorecard_reasons(run):
    subscribers = [
        subscriber("A", tenure=10, contract=None),
        subscriber("B", tenure=14),
    ]
    terms = [
        ("tenure", None, -0.5),
        ("contract", "One year", -2.0),
        ("contract", "One year", 6.0),
    ]
    terms += [
        ("monthly_charges", None, 0.1),
        ("tenure", None, nan),
        ("contract", None, 9.0),
    ]
    reasons_df = run(
        "scorecard_reasons",
        T,
        subscribers=subscribers,
        usage_events=[bill(customer_id, 0, 1.0) for customer_id in "AB"],
        scorecard_terms=[
            (term_id, CHURN_LABEL, *term) for term_id, term in enumerate(terms)
        ],
    )
    assert_rows_equal(
        reasons_df.drop("label_name"),
        [
            ("A", 1, 0, "tenure", None, 10.0, 1.0, 0.5),
            ("A", 2, 1, "contract", "One year", 0.0, 1.0, 0.5),
            ("B", 1, 2, "contract", "One year", 1.0, 3.0, 1 / (1 + exp(-2))),
        ],
    )


def test_narrative_requests(run):
    tables = {"subscribers": [subscriber("A")], "usage_events": [use("A", 0, 1.26)]}
    prior_request, current_request = sorted(
        run("narrative_requests", [day(-1), T], **tables).collect()
    )
    assert list(json.loads(prior_request.figures).values()) == [
        0,
        None,
        None,
        None,
        None,
        None,
    ]
    assert json.loads(current_request.figures) == dict(
        zip(KPI_COLUMNS, [1, 0, 1.3, 1, 0, 0], strict=True)
    )
    assert (
        prior_request[2:] == current_request[2:]
        and prior_request.max_output_tokens == 1024
    )
    assert json.loads(prior_request.reply_schema)["required"] == [
        "summary",
        "watch_items",
    ]


def test_narrative_fact_check(run):
    near_half = "0.4" + "9" * 60
    huge_number = "9" * 400
    responses = [
        reply(1, "-1,234MB, 1235 or 1,234.4 in 30.", [f"{near_half} 0.5", huge_number]),
        reply(2, "7", offset=9999),
    ]
    tables = {
        "subscribers": [subscriber("A")],
        "usage_events": [use("A", 0, 1234.5)],
        "narrative_responses": responses,
    }
    data_usage_kpi = ("avg_data_usage_mb_30d", 1234.5)
    assert_rows_equal(
        run("narrative_fact_check", **tables),
        [
            (1, 1, "1,234", *data_usage_kpi, True),
            (1, 2, "1235", *data_usage_kpi, True),
            (1, 3, "1,234.4", *data_usage_kpi, False),
            (1, 4, "30", "n_customers", 1.0, True),
            (1, 5, near_half, "churn_rate_pct", 0.0, False),
            (1, 6, "0.5", "n_customers", 1.0, False),
            (1, 7, huge_number, *data_usage_kpi, False),
            (2, 1, "7", "n_customers", 0.0, False),
        ],
    )

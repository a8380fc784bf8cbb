from math import nan

import duckdb
import pytest

from churnledger.operators.quality import Check, get_blocking_failures, run_checks
from churnledger.queries.quality import quality_check_suite
from churnledger.runtime import create_isolated_session
from tests.awkward_tables import write_tables
from tests.support import connect_duckdb, settings


@pytest.fixture
def session(spark):
    isolated_session = create_isolated_session(spark)
    isolated_session.range(1, 4).createTempView("three")
    return isolated_session


@pytest.mark.parametrize(
    "sql, min_value, status, value",
    [
        ("SELECT count(*) FROM three", 3, "OK", 3.0),
        ("SELECT count(*) FROM three", 3.5, "FAIL", 3.0),
        ("SELECT count(*) FROM three", nan, "FAIL", 3.0),
        ("-- newest first\nSELECT id, 'x' FROM three ORDER BY id DESC;", 3, "OK", 3.0),
        ("WITH half AS (SELECT 0.5) SELECT * FROM half", 0.5, "OK", 0.5),
        ("SELECT 5 AS n, INTERVAL '1' MONTH AS n", 1, "OK", 5.0),
        ("SELECT 5, raise_error('in another column')", 1, "ERROR", None),
        ("SELECT true", 1, "OK", 1.0),
        ("SELECT false", 1, "FAIL", 0.0),
        ("SELECT max(id) FROM three WHERE id > 9", 0, "FAIL", None),
        ("SELECT double('NaN')", 0, "FAIL", None),
        ("SELECT id FROM three WHERE id > 9", 0, "ERROR", None),
        ("SELECT '5'", 1, "ERROR", None),
        ("SELECT current_date()", 1, "ERROR", None),
        ("SELECT 1 FROM retired", 1, "ERROR", None),
        ("SELECT count(* FROM", 1, "ERROR", None),
        ("SELECT raise_error('failed while running') FROM three", 1, "ERROR", None),
        ("", 1, "ERROR", None),
    ],
)
def test_check_status_and_value(session, sql, min_value, status, value):
    [result] = run_checks(session, [Check("check", sql, min_value)])
    assert (result.status, result.value) == (status, value)
    assert bool(result.error) == (status == "ERROR")


def test_checks_reject_non_query_statements(session, tmp_path):
    commands = [
        "DROP VIEW three",
        "CREATE OR REPLACE TEMP VIEW three AS SELECT 1",
        "SET spark.sql.ansi.enabled = false",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT 1",
    ]
    assert {
        result.status
        for result in run_checks(session, [Check(sql, sql) for sql in commands])
    } == {"ERROR"}
    assert session.table("three").count() == 3
    assert not (tmp_path / "out").exists()


def test_checks_inherit_caller_session_config(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        [result] = run_checks(
            create_isolated_session(spark),
            [Check("zone", "SELECT current_timezone() = 'Asia/Kathmandu'")],
        )
    assert result.status == "OK"


def test_only_critical_failures_and_errors_are_blocking(session):
    checks = [
        Check("broken", "nonsense"),
        Check("passes", "SELECT 1"),
        Check("advisory", "SELECT 0", critical=False),
        Check("fails", "SELECT 0"),
    ]
    assert [
        result.check.name
        for result in get_blocking_failures(run_checks(session, checks))
    ] == ["broken", "fails"]


def test_stored_check_results_match_duckdb(spark, sample_dir):
    results = {
        row.check_id: row for row in quality_check_suite(spark, sample_dir).collect()
    }
    connection = connect_duckdb(sample_dir)
    checks_sql = "SELECT check_id, sql_text, coalesce(min_value, 1), coalesce(critical, true) FROM quality_checks"
    checks = connection.sql(checks_sql).fetchall()
    assert len(results) == len(checks)
    for check_id, sql, min_value, critical in checks:
        try:
            value = connection.sql(sql).fetchall()[0][0]
        except (duckdb.Error, IndexError):
            value = "no number"
        status = (
            "ERROR"
            if isinstance(value, str)
            else "OK" if value is not None and value >= min_value else "FAIL"
        )
        assert (results[check_id].status, results[check_id].blocks) == (
            status,
            critical and status != "OK",
        )
        if status == "OK":
            assert results[check_id].value == pytest.approx(float(value))
    assert not spark.catalog.tableExists("subscribers")


def test_stored_checks_read_raw_tables_and_use_defaults_for_null_settings(
    spark, tmp_path
):
    tables = {
        "usage_events": [("A", None, nan, None, None, None, None)],
        "quality_checks": [
            (
                7,
                "nan",
                "SELECT count_if(isnan(data_usage_mb)) FROM usage_events",
                None,
                "NaN is still there",
                None,
            ),
            (3, "feed", "SELECT count(*) FROM usage_feed", None, None, None),
            (5, "feed", "SELECT count(*) FROM usage_feed", False, None, 0.0),
        ],
    }
    assert quality_check_suite(spark, write_tables(tmp_path, tables)).collect() == [
        (3, "feed", "FAIL", 0.0, None, True, True, None),
        (5, "feed", "OK", 0.0, None, False, False, None),
        (7, "nan", "OK", 1.0, None, True, False, "NaN is still there"),
    ]

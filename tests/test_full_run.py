"""End-to-end tests of the pipeline via run_all and the CLI."""

from pathlib import Path

import pytest

from churnledger.cli import main
from churnledger.plans.full_run import FullRunConfig, run_all
from churnledger.plans.gate import QualityGateFailedError
from churnledger.plans.loading import SourcePaths, generate_usage_export
from churnledger.plans.modelling import load_models
from churnledger.rules import LABELS
from churnledger.sources.warehouse import Warehouse
from tests.support import (
    SMALL_BOOSTING_CONFIG,
    HEADER_LINE,
    T,
    assert_rows_equal,
    customer_line,
    customers,
    day,
)


@pytest.fixture
def customers_csv(tmp_path):
    lines = [customer_line(f"C{i}", "No" if i % 3 else "Yes") for i in range(200)]
    path = tmp_path / "customers.csv"
    path.write_text("\n".join([HEADER_LINE, *lines]))
    return path


@pytest.fixture
def run(spark, tmp_path, customers_csv):
    export = generate_usage_export(
        spark, str(customers_csv), 60, day(30), str(tmp_path)
    )
    return FullRunConfig(
        SourcePaths(str(customers_csv), export.path),
        T,
        day(30),
        str(tmp_path / "out/report.html"),
        SMALL_BOOSTING_CONFIG,
    )


def run_and_interrupt_after(warehouse, config, stage):
    def interrupt(result):
        if result.stage == stage:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_all(warehouse, config, on_stage=interrupt)


def test_restarted_run_resumes_and_matches_uninterrupted_run(
    spark, tmp_path, warehouse, run
):
    baseline_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    expected = run_all(baseline_warehouse, run)
    assert [result.n_rows for result in expected[:-1]] == [
        200,
        12_000,
        4,
        200,
        200,
        200,
    ]

    run_and_interrupt_after(warehouse, run, "refresh_training_date")
    loaded_files = set(warehouse.usage.read().inputFiles())
    assert run_all(warehouse, run) == expected

    assert set(warehouse.usage.read().inputFiles()) == loaded_files
    assert_rows_equal(warehouse.features.read(), baseline_warehouse.features.read())
    assert tuple(load_models(warehouse)) == LABELS
    assert "<td>200</td>" in Path(run.report_path).read_text()


def test_source_corrupted_before_restart_is_reloaded_and_fails_quality_gate(
    warehouse, run, customers_csv
):
    run_and_interrupt_after(warehouse, run, "gate")
    customers_csv.write_text(f"{customers_csv.read_text()}\n{customer_line('C0')}")

    stage_results = []
    with pytest.raises(QualityGateFailedError):
        run_all(warehouse, run, on_stage=stage_results.append)

    assert [result[1:] for result in stage_results] == [
        ("done", 201),
        ("done", 12_000),
        ("failed", 3),
        *[("skipped", None)] * 4,
    ]
    assert warehouse.features.dates() == []
    assert not Path(run.report_path).exists()


def test_raw_tables_overwritten_before_restart_are_reloaded(spark, warehouse, run):
    run_and_interrupt_after(warehouse, run, "load_customers")
    warehouse.customers.replace(customers(spark, other={}))
    run_and_interrupt_after(warehouse, run, "load_customers")
    assert warehouse.customers.read().count() == 200


def test_cli_end_to_end_from_customer_file_to_stored_scores(
    tmp_path, warehouse, customers_csv, awkward_dir
):
    def run_cli(command):
        return main([*command.split(), "--warehouse", warehouse.folder])

    assert (
        main(
            f"expand --customers {customers_csv} --days 60 --end-date {day(30)} --out {tmp_path}".split()
        )
        == 0
    )
    assert (
        run_cli(
            f"refresh --customers {customers_csv} --usage {awkward_dir}/usage_events.parquet --as-of {T}"
        )
        == 1
    )
    assert run_cli(f"train --train-date {T}") == 1
    assert (
        run_cli(
            f"refresh --customers {customers_csv} --usage {tmp_path}/usage_events.parquet --as-of {T}"
        )
        == 0
    )
    assert run_cli(f"score --as-of {T}") == 1
    assert run_cli(f"backfill --first {day(29)} --last {day(30)}") == 0
    assert run_cli(f"merge-feed --feed {awkward_dir}/usage_feed.parquet") == 0
    assert run_cli(f"report --as-of {day(30)} --text-model no_such_module:ask") == 0
    assert run_cli(f"train --train-date {T} --trees 7") == 0
    assert [len(model.ensemble.trees) for model in load_models(warehouse).values()] == [
        7,
        7,
    ]
    assert run_cli(f"score --as-of {day(30)}") == 0
    assert (
        run_cli(
            f"score --as-of {day(29)} --scorecards {awkward_dir}/scorecard_terms.parquet"
        )
        == 0
    )

    assert "<td>200</td>" in Path(warehouse.report_path(day(30))).read_text()
    assert min(warehouse.scores.row_counts([day(29), day(30)]).values()) > 200

    downstream_jobs = [
        f"report --as-of {day(30)}",
        f"train --train-date {T} --trees 2",
        f"score --as-of {day(30)}",
    ]
    report_html = Path(warehouse.report_path(day(30))).read_text()
    scores = warehouse.scores.read().collect()
    assert (
        run_cli(
            f"refresh --customers {customers_csv} --usage {awkward_dir}/usage_events.parquet --as-of {T}"
        )
        == 1
    )
    assert [run_cli(job) for job in downstream_jobs] == [1, 1, 1]
    assert Path(warehouse.report_path(day(30))).read_text() == report_html
    assert_rows_equal(warehouse.scores.read(), scores)
    valid_usage_path = f"{tmp_path}/usage_events.parquet"
    assert (
        run_cli(
            f"refresh --customers {customers_csv} --multiline --usage {valid_usage_path} --as-of {T}"
        )
        == 0
    )
    assert [run_cli(job) for job in downstream_jobs] == [0, 0, 0]


def test_query_command_writes_result(spark, tmp_path, awkward_dir):
    assert (
        main(
            f"query feature_snapshot --data {awkward_dir} --as-of {day(1)} --out {tmp_path}/out".split()
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("as_of_date").distinct(),
        [(day(1),)],
    )
    with pytest.raises(SystemExit, match="takes no as_of"):
        main(f"query roc_auc --data {awkward_dir} --as-of {T}".split())

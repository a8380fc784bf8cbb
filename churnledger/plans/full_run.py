"""Resumable end-to-end pipeline: loading, quality gate, both feature refreshes, reporting and training."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

from churnledger.models.boosting import DEFAULT_BOOSTING_CONFIG, BoostingConfig
from churnledger.operators.quality import OK
from churnledger.plans.gate import QualityGateFailedError, close_gate, run_quality_gate
from churnledger.plans.loading import SourcePaths, load_customers, load_usage
from churnledger.plans.modelling import save_models, train_from_warehouse
from churnledger.plans.refresh import refresh_snapshots
from churnledger.plans.report import Narrator, write_weekly_report
from churnledger.rules import DEFAULT_RULES, Rules
from churnledger.sources import files
from churnledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GATE_STAGE = "gate"


@dataclass(frozen=True)
class FullRunConfig:
    """Inputs and settings that determine the output of a pipeline run."""

    sources: SourcePaths
    train_date: date
    report_date: date
    report_path: str
    settings: BoostingConfig = DEFAULT_BOOSTING_CONFIG
    rules: Rules = DEFAULT_RULES


class StageResult(NamedTuple):
    """Outcome of a stage: 'done', 'failed' or 'skipped'. For the quality gate, ``n_rows`` counts passed checks."""

    stage: str
    status: str
    n_rows: int | None


def run_all(
    warehouse: Warehouse,
    run: FullRunConfig,
    narrator: Narrator = None,
    on_stage: Callable[[StageResult], None] | None = None,
) -> list[StageResult]:
    """Run all stages in order, calling ``on_stage`` with each result as the stage finishes.

    After an interruption, rerunning with the same config and unchanged source files skips completed
    stages. The quality gate always runs. If it fails, downstream stages are reported as
    skipped and ``QualityGateFailedError`` is raised.
    """
    stages = _build_stages(warehouse, run, narrator)
    journal = _StageJournal(warehouse, run)
    results: list[StageResult] = []

    def report_stage(stage: str, status: str, n_rows: int | None) -> None:
        results.append(StageResult(stage, status, n_rows))
        log.info("stage %s: %s (%s)", *results[-1])
        if on_stage:
            on_stage(results[-1])

    try:
        for name, stage in stages.items():
            if name == GATE_STAGE or name not in journal.finished:
                journal.record(name, stage())
            report_stage(name, "done", journal.finished[name])
    except QualityGateFailedError as error:
        journal.close()
        report_stage(
            GATE_STAGE, "failed", sum(result.status == OK for result in error.results)
        )
        for name in list(stages)[len(results) :]:
            report_stage(name, "skipped", None)
        raise
    journal.close()
    return results


def _build_stages(
    warehouse: Warehouse, run: FullRunConfig, narrator: Narrator
) -> dict[str, Callable[[], int]]:
    def ingest_customers() -> int:
        close_gate(warehouse)
        load_customers(
            warehouse,
            run.sources.customers_csv,
            run.sources.line_end,
            run.sources.multiline,
        )
        return warehouse.customers.read().count()

    def ingest_usage() -> int:
        close_gate(warehouse)
        load_usage(warehouse, run.sources.usage_parquet)
        return warehouse.usage.read().count()

    def refresh(as_of: date) -> int:
        return refresh_snapshots(warehouse, [as_of], rules=run.rules)[as_of]

    def write_report() -> int:
        return (
            write_weekly_report(warehouse, run.report_date, run.report_path, narrator)
            .first()
            .n_customers
        )

    def train() -> int:
        result = train_from_warehouse(
            warehouse, run.train_date, run.settings, run.rules
        )
        save_models(warehouse, result.models)
        return result.n_frame_rows

    return {
        "load_customers": ingest_customers,
        "load_usage": ingest_usage,
        GATE_STAGE: lambda: len(run_quality_gate(warehouse)),
        "refresh_training_date": lambda: refresh(run.train_date),
        "refresh_report_date": lambda: refresh(run.report_date),
        "report": write_report,
        "train": train,
    }


class _StageJournal:
    """Tracks completed stages in a warehouse file so that an interrupted run can resume."""

    def __init__(self, warehouse: Warehouse, run: FullRunConfig) -> None:
        self._warehouse = warehouse
        self._path = f"{warehouse.folder}/run_journal.json"
        source_fingerprint = self._fingerprint(
            run.sources.customers_csv, run.sources.usage_parquet
        )
        self._run = json.dumps([asdict(run), source_fingerprint], default=str)
        try:
            saved_state = json.loads(files.read_text(warehouse.spark, self._path))
        except json.JSONDecodeError:
            saved_state = {}
        # If another job has replaced the raw tables since the last attempt, they must be reloaded.
        can_resume = (
            saved_state.get("run") == self._run
            and saved_state.get("raw_tables") == self._raw_tables()
        )
        self.finished: dict[str, int] = saved_state["finished"] if can_resume else {}

    def record(self, stage: str, n_rows: int) -> None:
        self.finished[stage] = n_rows
        state = {
            "run": self._run,
            "raw_tables": self._raw_tables(),
            "finished": self.finished,
        }
        files.write_text(self._warehouse.spark, self._path, json.dumps(state))

    def close(self) -> None:
        files.write_text(self._warehouse.spark, self._path, "{}")

    def _raw_tables(self) -> list[str]:
        return self._fingerprint(
            self._warehouse.customers.path, self._warehouse.usage.path
        )

    def _fingerprint(self, *paths: str) -> list[str]:
        return [
            entry
            for path in paths
            for entry in files.fingerprint(self._warehouse.spark, path)
        ]

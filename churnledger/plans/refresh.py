"""Refresh the feature table for one date, for a date range, or as part of a full load with quality checks."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from churnledger.operators.features import feature_snapshots
from churnledger.operators.quality import Check, CheckResult
from churnledger.plans.gate import close_gate, run_quality_gate, require_open_gate
from churnledger.plans.loading import SourcePaths, load_customers, load_usage
from churnledger.rules import DEFAULT_RULES, Rules, date_range
from churnledger.runtime import run_concurrently
from churnledger.sources.tables import create_aggregation_session
from churnledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Quality check results and the refreshed snapshot as stored in the feature table."""

    checks: list[CheckResult]
    n_rows: int
    snapshot: DataFrame


def refresh_snapshots(
    warehouse: Warehouse,
    dates: Iterable[date],
    usage: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> dict[date, int]:
    """Overwrite the snapshot partitions for ``dates`` and return their row counts. Other partitions are unchanged.

    A date with no rows is cleared. ``usage`` defaults to the warehouse's raw usage table.
    """
    dates = list(dates)
    if not dates:
        raise ValueError("there is no date to refresh")
    if usage is None:
        # Multi-date refreshes aggregate at customer-day grain, so larger tasks would only hold more rows in memory.
        session = (
            create_aggregation_session(warehouse.spark)
            if len(set(dates)) == 1
            else warehouse.spark
        )
        lookback_dates = date_range(rules.lookback_start(min(dates)), max(dates))
        usage = Warehouse(session, warehouse.folder).usage.read_dates(lookback_dates)
    warehouse.features.replace_dates(feature_snapshots(usage, dates, rules), dates)
    counts = warehouse.features.row_counts(dates)
    for day, n_rows in counts.items():
        log.info("stored %d feature rows for %s", n_rows, day)
    return counts


def backfill(
    warehouse: Warehouse, dates: Iterable[date], rules: Rules = DEFAULT_RULES
) -> dict[date, int]:
    """Backfill snapshots from the raw tables. Runs the quality gate first, as they may hold rejected data."""
    require_open_gate(warehouse)
    run_quality_gate(warehouse)
    return refresh_snapshots(warehouse, dates, rules=rules)


def run_gated_refresh(
    warehouse: Warehouse,
    sources: SourcePaths,
    as_of: date,
    extra_checks: Iterable[Check] = (),
    rules: Rules = DEFAULT_RULES,
) -> RefreshResult:
    """Reload both raw tables, run the quality gate, and overwrite the snapshot for ``as_of``.

    If the gate fails, ``QualityGateFailedError`` is raised before the feature table is modified. The rejected
    data stays in the raw tables for inspection, and reporting, training and scoring are blocked.
    """
    close_gate(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: load_customers(
            warehouse, sources.customers_csv, sources.line_end, sources.multiline
        ),
        lambda: load_usage(warehouse, sources.usage_parquet),
    )
    check_results = run_quality_gate(warehouse, extra_checks)
    counts = refresh_snapshots(warehouse, [as_of], rules=rules)
    return RefreshResult(
        check_results, counts[as_of], warehouse.features.read_dates([as_of])
    )

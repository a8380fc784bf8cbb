"""Data quality gate that validates the raw tables before downstream jobs use them."""

import logging
from collections.abc import Iterable, Sequence

from churnledger.operators.quality import (
    Check,
    CheckResult,
    get_blocking_failures,
    run_checks,
)
from churnledger.sources import files
from churnledger.sources.tables import create_aggregation_session
from churnledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Both key checks only group by ID, so partial aggregation before the shuffle prevents skew from large accounts.
# An anti join would lose that benefit: Spark pushes it below a DISTINCT expecting a broadcast join, then shuffles
# every usage row if the customer table turns out to be too large to broadcast.
GATE_CHECKS = (
    Check(
        "customers_nonempty",
        "SELECT count(*) FROM raw_customers",
        description="Customers were delivered",
    ),
    Check(
        "customers_unique_id",
        """
        SELECT count_if(customer_id IS NULL OR listings > 1) = 0
        FROM (SELECT customer_id, count(*) AS listings FROM raw_customers GROUP BY customer_id)
        """,
        description="No customer id is missing or listed twice",
    ),
    Check(
        "events_nonempty",
        "SELECT count(*) FROM raw_usage_events",
        description="Usage was delivered",
    ),
    Check(
        "events_reference_known_customers",
        """
        WITH mentions AS (
            SELECT customer_id, false AS is_listing FROM raw_usage_events
            UNION ALL
            SELECT customer_id, true FROM raw_customers WHERE customer_id IS NOT NULL
        )
        SELECT count_if(NOT is_known) = 0
        FROM (SELECT bool_or(is_listing) AS is_known FROM mentions GROUP BY customer_id)
        """,
        description="All usage belongs to a delivered customer",
    ),
)


class QualityGateFailedError(RuntimeError):
    """Raised when a critical check fails. ``results`` holds all check results and ``failures`` the blocking ones."""

    def __init__(self, results: Sequence[CheckResult]) -> None:
        self.results = list(results)
        self.failures = get_blocking_failures(results)
        super().__init__(
            "critical checks failed: "
            + ", ".join(failure.check.name for failure in self.failures)
        )


class QualityGateClosedError(QualityGateFailedError):
    """Raised when the raw tables hold data that an earlier run rejected or did not finish validating."""

    def __init__(self, reason: str) -> None:
        self.results, self.failures = [], []
        RuntimeError.__init__(
            self,
            f"the raw tables are not accepted ({reason}); refresh from a good delivery",
        )


def close_gate(
    warehouse: Warehouse, reason: str = "they were replaced but not checked"
) -> None:
    """Record that the raw tables must not be used until ``run_quality_gate`` succeeds."""
    files.write_text(warehouse.spark, warehouse.gate_refusal, reason)


def require_open_gate(warehouse: Warehouse) -> None:
    """Raise ``QualityGateClosedError`` if the latest validation failed or is pending. Reads only a small marker file."""
    if reason := files.read_text(warehouse.spark, warehouse.gate_refusal):
        raise QualityGateClosedError(reason)


def run_quality_gate(
    warehouse: Warehouse, extra_checks: Iterable[Check] = ()
) -> list[CheckResult]:
    """Run and log all checks on ``raw_customers`` and ``raw_usage_events``, raising on any blocking failure.

    The outcome is persisted for downstream jobs that run separately.
    """
    isolated_warehouse = Warehouse(
        create_aggregation_session(warehouse.spark), warehouse.folder
    )
    isolated_warehouse.customers.read().createTempView("raw_customers")
    isolated_warehouse.usage.read().createTempView("raw_usage_events")
    results = run_checks(isolated_warehouse.spark, [*GATE_CHECKS, *extra_checks])
    for result in results:
        log.info(
            "check %s: %s (%s)",
            result.check.name,
            result.status,
            result.error or result.value,
        )
    if get_blocking_failures(results):
        error = QualityGateFailedError(results)
        close_gate(warehouse, str(error))
        raise error
    files.write_text(warehouse.spark, warehouse.gate_refusal, "")
    return results

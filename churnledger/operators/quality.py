"""Data quality checks: SQL queries whose scalar result must meet a minimum threshold."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from churnledger.runtime import (
    collect_at_most,
    map_concurrently,
    create_small_dataframe,
)

OK, FAIL, ERROR = "OK", "FAIL", "ERROR"

# Each check runs as its own Spark job, so a suite is treated as configuration rather than distributed data.
MAX_CHECKS = 100_000


@dataclass(frozen=True)
class Check:
    """A SQL check that passes if the first column of its first row is at least ``min_value``; true counts as 1."""

    name: str
    sql: str
    min_value: float = 1.0
    critical: bool = True
    description: str | None = None


@dataclass(frozen=True)
class CheckResult:
    """A check's measured value, or the error that prevented its evaluation."""

    check: Check
    value: float | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        if self.error is not None:
            return ERROR
        return (
            OK
            if self.value is not None and self.value >= self.check.min_value
            else FAIL
        )

    @property
    def blocks(self) -> bool:
        """Whether this is a blocking failure: a critical check that failed or errored."""
        return self.check.critical and self.status != OK


def run_checks(spark: SparkSession, checks: Iterable[Check]) -> list[CheckResult]:
    """Run all checks concurrently against the session's tables. An error in one check never stops the others."""
    return map_concurrently(spark, lambda check: _evaluate_check(spark, check), checks)


def get_blocking_failures(results: Iterable[CheckResult]) -> list[CheckResult]:
    return [result for result in results if result.blocks]


def load_checks(checks_df: DataFrame) -> dict[int, Check]:
    """Load checks from a table, keyed by id in execution order. Null settings fall back to their defaults."""
    rows = collect_at_most(checks_df, MAX_CHECKS, "checks")
    return {
        row.check_id: Check(
            row.check_name,
            row.sql_text,
            Check.min_value if row.min_value is None else row.min_value,
            Check.critical if row.critical is None else row.critical,
            row.description,
        )
        for row in sorted(rows, key=lambda row: row.check_id)
    }


def results_to_dataframe(
    spark: SparkSession, check_ids: Sequence[int], results: Sequence[CheckResult]
) -> DataFrame:
    """Build a DataFrame with one row per result, keyed by check id."""
    return create_small_dataframe(
        spark,
        [
            (
                check_id,
                r.check.name,
                r.status,
                r.value,
                r.error,
                r.check.critical,
                r.blocks,
                r.check.description,
            )
            for check_id, r in zip(check_ids, results, strict=True)
        ],
        "check_id bigint, check_name string, status string, value double, error string, "
        "critical boolean, blocks boolean, description string",
    )


def _evaluate_check(spark: SparkSession, check: Check) -> CheckResult:
    try:
        # Spark executes commands such as DROP or SET eagerly. DESCRIBE QUERY accepts only queries,
        # so this rejects commands before they can affect a table or another check.
        spark.sql(f"DESCRIBE QUERY {check.sql}")
        result_df = spark.sql(check.sql)
        value_col, *other_cols = (
            f"column_{index}" for index in range(len(result_df.columns))
        )
        # The other columns must be evaluated too. Cast them to string, as their types may not convert to Python.
        row = (
            result_df.toDF(value_col, *other_cols)
            .select(value_col, struct(*other_cols).cast("string"))
            .first()
        )
    except Exception as exc:
        message = str(exc).strip() or type(exc).__name__
        return CheckResult(check, error=message.splitlines()[0])
    if not row:
        return CheckResult(check, error="the query returned no row")
    value = row[0]
    if not isinstance(value, int | float | Decimal | None):
        return CheckResult(
            check, error=f"the query returned {type(value).__name__}, not a number"
        )
    return CheckResult(
        check, None if value is None or math.isnan(value) else float(value)
    )

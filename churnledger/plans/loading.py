"""Load the raw tables from source files, and generate synthetic usage exports from a customer file."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_if

from churnledger.operators.synthetic_usage import generate_synthetic_usage
from churnledger.rules import SEED
from churnledger.sources.customer_files import extract_customer_ids, parse_delivery
from churnledger.sources.tables import COMPRESSION, create_copy_session
from churnledger.sources.text_lines import read_lines
from churnledger.sources.usage_files import read_usage_export
from churnledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourcePaths:
    """Source file locations and CSV options. Each path is a file, a directory or a glob.

    Set ``multiline`` if quoted customer fields may contain line breaks. It is off by default because an unmatched
    quote would merge adjacent lines into one record. ``line_end`` sets a custom record delimiter.
    """

    customers_csv: str
    usage_parquet: str
    line_end: str | None = None
    multiline: bool = False


@dataclass(frozen=True)
class UsageExport:
    path: str
    n_rows: int
    n_customers: int


def load_customers(
    warehouse: Warehouse,
    customers_csv: str,
    line_end: str | None = None,
    multiline: bool = False,
) -> None:
    """Overwrite the raw customer table with the parsed CSV rows, and the rejected-lines table with malformed lines."""
    parse_result = parse_delivery(
        read_lines(warehouse.spark, customers_csv, line_end, multiline)
    ).parsed_once()
    warehouse.customers.replace(parse_result.customers)
    warehouse.rejected_lines.replace(parse_result.rejected)
    if n_rejected := warehouse.rejected_lines.read().count():
        log.warning(
            "rejected %d customer lines, listed by file in %s",
            n_rejected,
            warehouse.rejected_lines.path,
        )


def load_usage(warehouse: Warehouse, usage_parquet: str) -> None:
    """Overwrite the raw usage table with a full Parquet export. The table is left unchanged if a column is missing."""
    warehouse.usage.replace(
        read_usage_export(create_copy_session(warehouse.spark), usage_parquet),
        from_files=True,
    )


def generate_usage_export(
    spark: SparkSession,
    customers_csv: str,
    n_days: int,
    end_date: date,
    output_dir: str,
    seed: int = SEED,
    line_end: str | None = None,
    multiline: bool = False,
) -> UsageExport:
    """Replace ``usage_events.parquet`` in ``output_folder`` by synthetic usage for the file's customers."""
    path = f"{output_dir}/usage_events.parquet"
    ids = extract_customer_ids(read_lines(spark, customers_csv, line_end, multiline))
    generate_synthetic_usage(ids, n_days, end_date, seed).write.mode(
        "overwrite"
    ).parquet(path, compression=COMPRESSION)
    # Each customer has exactly one row on the last day, so counting those rows avoids a distinct-count shuffle.
    counts = (
        spark.read.parquet(path)
        .agg(count("*"), count_if(col("event_date") == end_date))
        .first()
    )
    log.info("wrote %d usage rows for %d customers to %s", *counts, path)
    return UsageExport(path, *counts)

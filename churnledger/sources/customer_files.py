"""Parsing of customer CSV deliveries, where each file has its own header."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType

from churnledger import schemas
from churnledger.functions.csv_text import field_value, split_record
from churnledger.functions.numbers import nan_to_null, parse_double, parse_int
from churnledger.operators.joins import lookup_join
from churnledger.runtime import checkpoint

# Source CSV header for each customer column. Matching ignores case and column order.
HEADERS = {
    "customer_id": "customerID",
    "gender": "gender",
    "senior_citizen": "SeniorCitizen",
    "partner": "Partner",
    "dependents": "Dependents",
    "tenure": "tenure",
    "contract": "Contract",
    "payment_method": "PaymentMethod",
    "monthly_charges": "MonthlyCharges",
    "total_charges": "TotalCharges",
    "churn": "Churn",
}

_TEXT_PARSERS = {schemas.INT: parse_int, schemas.DOUBLE: parse_double}


@dataclass(frozen=True)
class Delivery:
    """Parsed data lines of a delivery, each either a customer record or a rejected line with its reason."""

    lines: DataFrame

    @property
    def customers(self) -> DataFrame:
        return conform_customers(self.lines.filter(col("reason").isNull()))

    @property
    def rejected(self) -> DataFrame:
        return self.lines.filter(col("reason").isNotNull()).select(
            *schemas.REJECTED_LINES.names
        )

    def parsed_once(self) -> "Delivery":
        """Return a checkpointed copy to avoid reparsing when reading both ``customers`` and ``rejected``."""
        return Delivery(checkpoint(self.lines))


def conform_customers(df: DataFrame) -> DataFrame:
    """Select and cast the customer schema's columns. NaN and unparseable numeric strings become null."""

    def cast_column(name: str, target_type: DataType) -> Column:
        if df.schema[name].dataType == schemas.STRING and target_type in _TEXT_PARSERS:
            return _TEXT_PARSERS[target_type](col(name))
        value = col(name).cast(target_type)
        return nan_to_null(value) if target_type == schemas.DOUBLE else value

    return df.select(
        *(
            cast_column(field.name, field.dataType).alias(field.name)
            for field in schemas.CUSTOMERS
        )
    )


def parse_delivery(lines: DataFrame) -> Delivery:
    """Parse numbered CSV lines, mapping fields to columns by header name.

    A line is rejected for a 'missing_column' in its file's header, for 'broken_quoting', or for a
    'wrong_field_count'. Rows with duplicate or missing IDs are kept for the quality gate to validate.
    """

    def find_column_positions(header_names: Column) -> Column:
        return array(
            *(
                array_position(header_names, header.lower())
                for header in HEADERS.values()
            )
        )

    fields = (
        _get_selected_field(index).alias(name) for index, name in enumerate(HEADERS)
    )
    rejected_text = when(col("reason").isNotNull(), col("line_text")).alias("line_text")
    return Delivery(
        _parse_records(lines, find_column_positions).select(
            "file_name", "line_no", rejected_text, "reason", *fields
        )
    )


def extract_customer_ids(lines: DataFrame) -> DataFrame:
    """Extract ``customer_id`` from each parseable line, using the first column if its file has no ID column."""

    def find_id_position(header_names: Column) -> Column:
        return array(
            greatest(
                array_position(header_names, HEADERS["customer_id"].lower()), lit(1)
            )
        )

    valid_records = _parse_records(lines, find_id_position).filter(
        col("reason").isNull()
    )
    return valid_records.select(_get_selected_field(0).alias("customer_id"))


def _parse_records(
    lines: DataFrame, find_positions: Callable[[Column], Column]
) -> DataFrame:
    """Split data lines into ``fields``, adding the selected column ``positions`` and any rejection ``reason``."""
    header_names = transform(
        split_record(col("line_text")), lambda field: lower(field_value(field))
    )
    file_layouts = (
        lines.filter(col("line_no") == 1)
        .select("file_name", header_names.alias("names"))
        .select(
            "file_name",
            size("names").alias("width"),
            find_positions(col("names")).alias("positions"),
        )
    )
    rejection_reason = (
        when(coalesce(array_min("positions"), lit(0)) == 0, "missing_column")
        .when(col("fields").isNull(), "broken_quoting")
        .when(size("fields") != col("width"), "wrong_field_count")
    )
    records = lines.filter(col("line_no") > 1).withColumn(
        "fields", split_record(col("line_text"))
    )
    return lookup_join(records, file_layouts, ["file_name"], "left").withColumn(
        "reason", rejection_reason
    )


def _get_selected_field(index: int) -> Column:
    return field_value(get("fields", (col("positions")[index] - 1).cast("int")))

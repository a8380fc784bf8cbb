import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, substring_index, transform

from churnledger.functions.csv_text import field_value, split_record
from churnledger.functions.numbers import parse_double, parse_int
from churnledger.plans.loading import load_customers
from churnledger.runtime import create_small_dataframe
from churnledger.sources.customer_files import extract_customer_ids
from churnledger.sources.text_lines import read_lines
from tests import support
from tests.support import HEADER_LINE, assert_rows_equal, customer_line

PARSED_ROW = ("Female", 0, "Yes", "No", 12, "One year", "Card", 50.0, 600.0, "No")


def apply_column_function(spark, function, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(function(col("text"))).collect()]


def values_of(line):
    return transform(split_record(line), field_value)


def test_parse_int_accepts_only_signed_digits_within_range(spark):
    expected = {" 7 ": 7, "+007": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "1.0", "1e2", "7\n", "\t7", "٧", "seven", "", "-"]
    )
    assert apply_column_function(spark, parse_int, expected) == list(expected.values())


def test_parse_double_accepts_only_finite_decimals(spark):
    expected = {" 412.35 ": 412.35, "-.5": -0.5, "7.": 7.0, "+1.25E3": 1250.0}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "49,90", "1d", "0x1p3", "$88.10", " ", ".", "1e"]
    )
    assert apply_column_function(spark, parse_double, expected) == list(
        expected.values()
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.text('a ,"\\é\U0001f4f6'), min_size=1), min_size=10
    ),
    strategies.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert (
        apply_column_function(spark, values_of, buffer.getvalue().splitlines())
        == expected
    )


def test_split_record_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    assert (
        apply_column_function(
            spark, split_record, ['"open,b', 'a"b,c', '"a"b,c', ' "a",b', '"a""']
        )
        == [None] * 5
    )


def test_long_field_is_not_truncated(spark):
    note = 'x",' * 300_000
    assert apply_column_function(
        spark, values_of, ['a,"' + note.replace('"', '""') + '",b']
    ) == [["a", note, "b"]]


def test_each_file_is_parsed_with_its_own_header(warehouse, tmp_path):
    def reverse_fields_and_prepend(line, extra_field):
        return ",".join([extra_field, *reversed(line.split(","))])

    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "plain.csv").write_text(
        f"\ufeff{HEADER_LINE}\r\n{customer_line('A')}\r\n\r\n{customer_line('')}\r\n"
    )
    reordered = [
        reverse_fields_and_prepend(HEADER_LINE.upper(), "Note"),
        reverse_fields_and_prepend(customer_line("B"), '"x, y"'),
    ]
    (input_dir / "reordered.csv.gz").write_bytes(
        gzip.compress("\n".join(reordered).encode())
    )
    (input_dir / "narrow.csv").write_text("customerID,Churn\nC,Yes\n")
    (input_dir / "empty.csv").touch()

    load_customers(warehouse, str(input_dir))

    assert_rows_equal(
        warehouse.customers.read(),
        [("A", *PARSED_ROW), (None, *PARSED_ROW), ("B", *PARSED_ROW)],
    )
    rejected_df = warehouse.rejected_lines.read().select(
        substring_index("file_name", "/", -1), "line_no", "reason"
    )
    assert_rows_equal(
        rejected_df,
        [("plain.csv", 3, "wrong_field_count"), ("narrow.csv", 2, "missing_column")],
    )


def test_reload_overwrites_table_and_treats_repeated_header_as_data(
    warehouse, tmp_path
):
    path = tmp_path / "customers.csv"
    for line in (customer_line("A"), HEADER_LINE):
        path.write_text(f"{HEADER_LINE}\n{line}\n")
        load_customers(warehouse, str(path))
    assert_rows_equal(
        warehouse.customers.read().select("customer_id", "tenure"),
        [("customerID", None)],
    )


def test_explicit_line_end_preserves_quoted_newlines(warehouse, tmp_path):
    multiline_id = '"two\nlines"'
    (tmp_path / "customers.csv").write_text(
        f"{HEADER_LINE}\r\n{customer_line(multiline_id)}\r\n"
    )
    load_customers(warehouse, str(tmp_path / "customers.csv"), line_end="\r\n")
    assert_rows_equal(warehouse.customers.read(), [("two\nlines", *PARSED_ROW)])


@pytest.mark.parametrize("block_bytes", ["300", "1000000"])
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, block_bytes):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 501))
        )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        lines_df = read_lines(spark, str(tmp_path)).select("line_no", "line_text")
        assert_rows_equal(
            lines_df, [(line_no, str(line_no)) for line_no in range(1, 501)] * 2
        )


def test_extract_customer_ids_uses_id_column_or_falls_back_to_first(spark, tmp_path):
    (tmp_path / "named.csv").write_text("plan,customerID\ngold,A\n")
    (tmp_path / "unnamed.csv").write_text("account,plan\nB,gold\n")
    assert_rows_equal(
        extract_customer_ids(read_lines(spark, str(tmp_path))), [("A",), ("B",)]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_parsed_across_partition_boundaries(
    spark, tmp_path, line_end
):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a,""\n\n\r\\é', k=rng.randrange(9))) for _ in range(3)]
        for _ in range(80)
    ]
    records[40][1] = "a long note\n" * 60
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(records)
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        lines_df = read_lines(spark, str(tmp_path), multiline=True).orderBy("line_no")
        actual = [
            row[0] for row in lines_df.select(values_of(col("line_text"))).collect()
        ]
    assert actual == [[field or None for field in record] for record in records]


def test_unclosed_quote_rejects_only_the_affected_line(warehouse, tmp_path):
    # Synthetic input with one deliberately malformed line.
    lines = [
        HEADER_LINE,
        customer_line('"two\nlines"'),
        customer_line('"open'),
        customer_line("B"),
    ]
    (tmp_path / "customers.csv").write_text("\n".join(lines))
    load_customers(warehouse, str(tmp_path / "customers.csv"), multiline=True)
    assert_rows_equal(
        warehouse.customers.read(), [("two\nlines", *PARSED_ROW), ("B", *PARSED_ROW)]
    )
    assert_rows_equal(
        warehouse.rejected_lines.read().select("line_no", "reason"),
        [(4, "broken_quoting")],
    )

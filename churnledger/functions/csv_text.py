"""Strict parsing of a single CSV record.

Spark's CSV reader applies one column order to all files and silently repairs malformed quoting.
Neither suits deliveries: each file has its own header, and malformed lines must be reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Matches a quoted field with inner quotes doubled, or an unquoted field. The possessive
# quantifiers never backtrack, so matching takes linear time on fields of any length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_record(line: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1),
    )


def field_value(field: Column) -> Column:
    """Unquote a field from ``split_record``. Return null if it is empty, whether quoted or not."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )

"""Read text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from churnledger.operators.joins import lookup_join
from churnledger.operators.ordering import sum_preceding
from churnledger.runtime import checkpoint

# A multiline record larger than this is assumed to be caused by an unmatched quote.
MAX_RECORD_BYTES = 256 * 1024**2


def read_lines(
    spark: SparkSession,
    path: str,
    line_separator: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Return ``file_name``, ``line_no`` (1-based) and ``line_text`` for every line in a file, folder or glob.

    Large files stay split into blocks that are read in parallel. A line's number is its position
    in its block plus the line counts of the file's preceding blocks.

    Lines end at LF, CR or CRLF unless ``line_separator`` specifies a single separator. With
    ``multiline``, each row is instead a CSV record, numbered by its first line. Records end at LF or
    CRLF, but never inside double quotes.
    """
    if multiline and line_separator:
        raise ValueError(
            "multi-line records end at LF or CRLF, so they take no other line end"
        )
    raw_df = spark.read.text(
        path, lineSep="\n" if multiline else line_separator, recursiveFileLookup=True
    )
    # The IDs are consecutive within a block, but must be checkpointed to stay stable.
    lines = checkpoint(
        raw_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_id"),
            col("value").alias("line_text"),
        )
    )
    running_line_count = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .select(
            "file_name", "block", (running_line_count - col("last_id")).alias("shift")
        )
    )
    numbered_df = lookup_join(
        lines, checkpoint(block_offsets), ["file_name", "block"]
    ).select(
        "file_name",
        "block",
        (col("line_id") + col("shift")).alias("line_no"),
        "line_text",
    )
    return (
        _join_records(checkpoint(_with_record_starts(numbered_df)))
        if multiline
        else numbered_df.drop("block")
    )


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add each line's ``quotes`` count and ``record_start``, the latest line preceded by an even number of quotes.

    Whether a block starts inside quotes depends on earlier blocks, so its last record start is computed for both cases.
    """
    block_key = ["file_name", "block"]
    block_window = Window.partitionBy(*block_key).orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("block")
    quote_count = octet_length("line_text") - octet_length(
        replace("line_text", lit('"'))
    )
    parity_df = lines.withColumn("quotes", quote_count).withColumn(
        "parity", sum_preceding("quotes", block_window) % 2
    )
    candidate_starts = (
        F.max(when(col("parity") == parity, col("line_no"))).over(block_window)
        for parity in (0, 1)
    )
    parity_df = checkpoint(
        parity_df.withColumn("last_starts", array(*candidate_starts))
    )

    last_start = get("last_starts", col("block_parity"))
    blocks = (
        parity_df.groupBy(*block_key)
        .agg(
            F.sum("quotes").alias("quotes"),
            max_by("last_starts", "line_no").alias("last_starts"),
        )
        .withColumn(
            "block_parity", (sum_preceding("quotes", file_window) % 2).cast("int")
        )
        .withColumn(
            "carried",
            F.max(last_start).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    return lookup_join(
        parity_df,
        checkpoint(blocks.select(*block_key, "block_parity", "carried")),
        block_key,
    ).select(
        "file_name",
        "line_no",
        "line_text",
        "quotes",
        coalesce(last_start, "carried").alias("record_start"),
    )


def _join_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records. Lines after an unclosed quote stay separate, to be validated individually."""
    record_key = ["file_name", "record_start"]
    is_malformed = (F.sum("quotes") % 2 == 1) | (
        F.sum(octet_length("line_text") + 1) > MAX_RECORD_BYTES
    )
    malformed_df = checkpoint(
        lines.groupBy(*record_key)
        .agg(is_malformed.alias("is_broken"))
        .filter("is_broken")
    )
    first_line = when(col("is_broken"), col("line_no")).otherwise(col("record_start"))
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
    )
    return (
        lookup_join(lines, malformed_df, record_key, "left")
        .groupBy("file_name", first_line.alias("first_line"))
        .agg(regexp_replace(record_text, r"\r\z", "").alias("line_text"))
        .withColumnRenamed("first_line", "line_no")
    )

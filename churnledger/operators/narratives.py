"""Parse and audit report narratives generated by a text model.

Narratives are optional. If a response is unusable for any reason, the report uses the fallback text.
"""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    size,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import ArrayType

from churnledger import schemas
from churnledger.functions.json_text import as_string, as_string_array, parse_object
from churnledger.operators.ordering import top_n_per_group

NARRATIVE_SCHEMA = schemas.schema(
    summary=schemas.STRING, watch_items=ArrayType(schemas.STRING)
)

# Fallback text for reports without a narrative, and the output limits requested from the model.
FALLBACK_SUMMARY = "AI narrative unavailable this run."
MAX_WATCH_ITEMS = 3
MAX_ITEM_WORDS = 12


def parse_narratives(responses: DataFrame) -> DataFrame:
    """Replace the raw response columns with parsed ``outcome``, ``summary`` and ``watch_items`` columns.

    The outcome is 'error', 'refusal', 'no_response', 'no_text', 'bad_json' or 'ok'. Only the first
    text block is read, and it must be exactly one JSON object. Each key that is missing or has the
    wrong type falls back independently. Values are not trimmed or truncated.
    """
    text_block = get(F.filter("content", lambda block: block["type"] == "text"), 0)
    failure_reason = (
        when(isnotnull("error"), "error")
        .when(col("stop_reason") == "refusal", "refusal")
        .when(isnull("content"), "no_response")
        .when(text_block.isNull(), "no_text")
    )
    parsed = when(
        failure_reason.isNull(),
        parse_object(text_block["text"], NARRATIVE_SCHEMA.names),
    )
    return responses.withColumn("parsed", parsed).select(
        *responses.drop(*schemas.REPLY.names).columns,
        failure_reason.when(isnull("parsed"), "bad_json")
        .otherwise("ok")
        .alias("outcome"),
        *_coalesce_with_fallback(
            as_string(col("parsed.summary")), as_string_array(col("parsed.watch_items"))
        ),
    )


def get_latest_narrative(responses: DataFrame, as_of: date) -> DataFrame:
    """Return exactly one row with the latest ``summary`` and ``watch_items`` for ``as_of``, or the fallback."""
    latest_response = (
        responses.filter(col("as_of_date") == as_of)
        .orderBy(desc("response_id"))
        .limit(1)
    )
    return parse_narratives(latest_response).agg(
        *_coalesce_with_fallback(first("summary"), first("watch_items"))
    )


def narrative_health(narratives: DataFrame) -> DataFrame:
    """Compute the share of responses and the number exceeding each output limit, per report date and outcome."""
    has_long_item = exists(
        "watch_items",
        lambda item: regexp_count(item, lit(r"[^ \t\r\n]+")) > MAX_ITEM_WORDS,
    )
    share = col("n_responses") / F.sum("n_responses").over(
        Window.partitionBy("as_of_date")
    )
    return (
        narratives.groupBy("as_of_date", "outcome")
        .agg(
            count("*").alias("n_responses"),
            count_if(size("watch_items") > MAX_WATCH_ITEMS).alias("n_too_many_items"),
            count_if(has_long_item).alias("n_long_items"),
        )
        .select(
            "as_of_date",
            "outcome",
            "n_responses",
            share.alias("share"),
            "n_too_many_items",
            "n_long_items",
        )
    )


def watch_item_ranking(narratives: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` watch items per date by response count, ignoring ASCII case and extra spaces."""

    def normalize(item: Column) -> Column:
        return trim(
            regexp_replace(translate(item, ascii_uppercase, ascii_lowercase), " +", " ")
        )

    item_counts = (
        narratives.select(
            "as_of_date",
            explode(array_distinct(transform("watch_items", normalize))).alias(
                "watch_item"
            ),
        )
        .filter(col("watch_item") != "")
        .groupBy("as_of_date", "watch_item")
        .agg(count("*").alias("n_responses"))
    )
    ranked = top_n_per_group(
        item_counts,
        ["as_of_date"],
        [desc("n_responses"), "watch_item"],
        top_n,
        "item_rank",
    )
    return ranked.select("as_of_date", "item_rank", "watch_item", "n_responses")


def _coalesce_with_fallback(summary: Column, watch_items: Column) -> list[Column]:
    return [
        coalesce(summary, lit(FALLBACK_SUMMARY)).alias("summary"),
        coalesce(watch_items, array().cast("array<string>")).alias("watch_items"),
    ]

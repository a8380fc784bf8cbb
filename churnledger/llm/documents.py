"""Shared helpers for selecting, wrapping and filtering document DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    transform,
)

from churnledger.operators.joins import lookup_join

SHINGLE_WORDS = 5

# An id block is the 64 consecutive ids that differ only in this many low-order bits.
_ID_BLOCK_BITS = 6


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def wrap_rows(documents: DataFrame, *keys: Column | str) -> DataFrame:
    """Select ``keys`` and pack all input columns into a ``row`` struct to avoid name collisions.

    Unpack with ``select("row.*")``.
    """
    return documents.select(*keys, struct("*").alias("row"))


def exclude_doc_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or not in ``excluded_ids``, preserving all columns.

    Excluded ids are encoded as one bitmask per id block, so a range of up to about 60 million consecutive
    ids can be broadcast regardless of how many are excluded. Beyond that, the documents are shuffled once.
    """
    doc_id = col("doc_id").cast("long")
    id_block = shiftright(doc_id, _ID_BLOCK_BITS).alias("run")
    bit = call_function(
        "shiftleft",
        lit(1).cast("long"),
        pmod(doc_id, lit(1 << _ID_BLOCK_BITS)).cast("int"),
    )
    masks = excluded_ids.groupBy(id_block).agg(bit_or(bit).alias("mask"))
    joined = lookup_join(
        wrap_rows(documents, id_block, bit.alias("bit")), masks, ["run"], "left"
    )
    return joined.filter("mask IS NULL OR (mask & bit) = 0").select("row.*")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]

"""Change detection between the current customer table and an incoming snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    concat_ws,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StructField

from churnledger import schemas

_ATTRIBUTE_FIELDS = [
    field for field in schemas.CUSTOMERS if field.name != "customer_id"
]


def customer_changes(current_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return one row per customer that is 'repeated', 'added', 'removed' or 'changed' in the incoming snapshot.

    Empty strings are treated as null because CSV cannot distinguish the two. Incoming rows with
    a null customer id are ignored.
    """
    attributes = struct(*map(_normalise_for_comparison, _ATTRIBUTE_FIELDS))
    old_df = current_df.select("customer_id", attributes.alias("old"))
    new_df = (
        incoming_df.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(count("*").alias("n_delivered"), any_value(attributes).alias("new"))
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~equal_null(f"old.{field.name}", f"new.{field.name}"), field.name)
            for field in _ATTRIBUTE_FIELDS
        ),
    )
    change_type = (
        when(col("n_delivered") > 1, "repeated")
        .when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") != col("new"), "changed")
    )
    return (
        old_df.join(new_df, "customer_id", "full")
        .withColumn("change", change_type)
        .filter(isnotnull("change"))
        .select(
            "customer_id",
            "change",
            when(col("change") == "changed", changed_columns).alias("changed_columns"),
        )
    )


def _normalise_for_comparison(field: StructField) -> Column:
    value = col(field.name)
    return (
        nullif(value, lit("")) if field.dataType == schemas.STRING else value
    ).alias(field.name)

"""Validation of the numbers in report narratives against their source KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    when,
)

from churnledger.operators.joins import lookup_join
from churnledger.operators.kpis import KPI_COLUMNS
from churnledger.rules import DEFAULT_RULES, Rules
from churnledger.runtime import checkpoint

_NUMBER_PATTERN = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?"
_DECIMAL_TYPE = "decimal(37, 4)"


def check_numbers(
    narratives_df: DataFrame, reports_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match every number in each summary and its watch items to the nearest report KPI for its ``as_of_date``.

    A number is ``supported`` if it is within half a unit in its last place of that KPI, or matches
    a window length in days. Ties go to the KPI listed first in ``KPI_COLUMNS``.
    """
    text = concat_ws(" ", "summary", "watch_items")
    matches = posexplode(regexp_extract_all(text, lit(_NUMBER_PATTERN), 0)).alias(
        "position", "number_text"
    )
    numbers_df = narratives_df.select("response_id", "as_of_date", matches)
    normalised = replace("number_text", lit(","))
    # KPIs have at most two decimal places, so beyond the third it only matters whether any digit is non-zero.
    truncated = regexp_replace(
        regexp_replace(normalised, r"(\.\d{3})0*+[1-9].*", "$11"), r"(\.\d{4}).*", "$1"
    )

    def build_candidate(order: int, name: str) -> Column:
        value = col(name).cast("double")
        distance = F.abs(col("exact") - col(name).try_cast(_DECIMAL_TYPE))
        # Fall back to doubles on decimal overflow. If those tie, the number far exceeds every KPI, so pick the largest.
        approx_distance = coalesce(
            distance.cast("double"), F.abs(normalised.cast("double") - value)
        )
        sort_keys = (
            approx_distance.alias("rough"),
            distance.alias("distance"),
            when(distance.isNull(), -value).alias("below"),
        )
        kpi_fields = (
            lit(order).alias("order"),
            lit(name).alias("nearest_figure"),
            value.alias("figure_value"),
        )
        return when(value.isNotNull(), struct(*sort_keys, *kpi_fields))

    decimal_places = length(regexp_extract("number_text", r"\.(.*)", 1))
    tolerance = get(
        lit(["0.5", "0.05", "0.005", "0"]), least(decimal_places, lit(3))
    ).cast(_DECIMAL_TYPE)
    is_window_length = col("number_text").isin(
        str(rules.usage_days), str(rules.lookback_days)
    )
    return (
        lookup_join(
            numbers_df,
            checkpoint(reports_df.select("as_of_date", *KPI_COLUMNS)),
            ["as_of_date"],
            "left",
        )
        .withColumn("exact", truncated.try_cast(_DECIMAL_TYPE))
        .withColumn(
            "nearest",
            least(
                *(
                    build_candidate(order, name)
                    for order, name in enumerate(KPI_COLUMNS)
                )
            ),
        )
        .select(
            "response_id",
            (col("position") + 1).alias("number_no"),
            "number_text",
            "nearest.nearest_figure",
            "nearest.figure_value",
            (
                is_window_length
                | coalesce(col("nearest.distance") <= tolerance, lit(False))
            ).alias("supported"),
        )
    )

"""Logistic scorecards: stored models with manually configured weights that need no training."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exp,
    inline,
    isnan,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from churnledger.models.importance import TOP_INPUTS, permutation_importance
from churnledger.operators.joins import lookup_join
from churnledger.rules import (
    CATEGORICAL_INPUTS,
    INPUTS,
    LABELS,
    NUMERIC_INPUTS,
    SCORE_COLUMNS,
)
from churnledger.runtime import checkpoint, collect_at_most

INTERCEPT = "intercept"

MAX_LABELS = 10_000


@dataclass(frozen=True)
class Scorecards:
    """One scorecard per label.

    ``weights`` holds each label's intercept and input weights; categorical inputs have a placeholder
    weight of 1. ``category_weights`` stays a DataFrame to support any cardinality. Its columns are
    ``input_name``, ``category`` and ``by_label``, a map from label to weight.
    """

    weights: Mapping[str, Mapping[str, float]]
    category_weights: DataFrame

    def inputs(self, label: str) -> list[str]:
        """Return the inputs used by the scorecard for ``label``."""
        return [name for name in INPUTS if name in self.weights.get(label, {})]

    def with_category_weights(self, df: DataFrame) -> DataFrame:
        """Replace each category with its label-to-weight map, or with null if the category is null or unknown."""
        for name in CATEGORICAL_INPUTS:
            lookup_df = self.category_weights.filter(col("input_name") == name)
            joined_df = lookup_join(
                df,
                lookup_df.select(col("category").alias(name), "by_label"),
                [name],
                "left",
            )
            df = joined_df.drop(name).withColumnRenamed("by_label", name)
        return df

    def probability(self, label: str) -> Column:
        """Return the sigmoid of the weighted sum. Requires ``with_category_weights`` to be applied first."""
        weights = self.weights.get(label, {})
        logit = lit(weights.get(INTERCEPT, 0.0))
        for name in self.inputs(label):
            if name in CATEGORICAL_INPUTS:
                logit += coalesce(try_element_at(name, lit(label)), lit(0.0))
            else:
                logit += weights[name] * col(name)
        return 1 / (1 + exp(-logit))


def is_category_term() -> Column:
    return (
        col("input_name").isin(*CATEGORICAL_INPUTS)
        & isnotnull("category")
        & ~isnan("weight")
    )


def read_scorecards(terms_df: DataFrame) -> Scorecards:
    """Build scorecards from a table of terms, summing duplicates and ignoring unknown inputs and NaN weights."""
    is_numeric = col("input_name").isin(INTERCEPT, *NUMERIC_INPUTS) & ~isnan("weight")
    grouped = terms_df.groupBy(
        "label_name",
        when(is_numeric | is_category_term(), col("input_name")).alias("name"),
    )
    weight = coalesce(F.sum(when(is_numeric, col("weight"))), lit(1.0)).alias("weight")
    weight_map = map_from_entries(
        collect_list(when(isnotnull("name"), struct("name", "weight")))
    )
    weights = dict(
        collect_at_most(
            grouped.agg(weight).groupBy("label_name").agg(weight_map),
            MAX_LABELS,
            "labels",
        )
    )
    category_weights_df = (
        terms_df.filter(is_category_term())
        .groupBy("input_name", "category", "label_name")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("input_name", "category")
        .agg(
            map_from_entries(collect_list(struct("label_name", "weight"))).alias(
                "by_label"
            )
        )
    )
    return Scorecards(weights, checkpoint(category_weights_df))


def scorecard_scores(inputs_df: DataFrame, scorecards: Scorecards) -> DataFrame:
    """Score each input row with every scorecard and return the columns of the score table."""
    scores = (
        struct(lit(label), scorecards.probability(label))
        for label in sorted(scorecards.weights)
    )
    score_array = array(*scores).cast(
        "array<struct<label_name: string, score: double>>"
    )
    return scorecards.with_category_weights(inputs_df).select(
        "as_of_date", "customer_id", inline(score_array)
    )


def scorecard_importance(training_df: DataFrame, scorecards: Scorecards) -> DataFrame:
    """Compute each input's permutation importance for both labels' scorecards on the full training data."""
    scores = {SCORE_COLUMNS[label]: scorecards.probability(label) for label in LABELS}
    used_inputs = {label: scorecards.inputs(label) for label in LABELS}
    weighted_df = checkpoint(scorecards.with_category_weights(training_df))
    return permutation_importance(
        weighted_df, lambda df: df.withColumns(scores), used_inputs
    ).select(
        "label_name",
        "input_name",
        col("auc").alias("base_auc"),
        "importance",
        "importance_rank",
        (col("importance_rank") <= TOP_INPUTS).alias("top_five"),
    )

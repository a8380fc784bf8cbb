"""L2-regularised (ridge) logistic regression: an explainable baseline for the boosted trees.

MLlib standardises every input, which makes the problem so ill-conditioned for rare categories that its solver
can take over a thousand passes. Newton's method on Spark aggregates needs about ten. The numeric inputs and the
common categories (at most a few hundred) are updated jointly. A rare category's weight depends far more on the
penalty than on any other term, so it is updated independently and kept in a DataFrame.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    tanh,
    when,
)

from churnledger.models.preparation import standard_scores
from churnledger.models.scorecards import INTERCEPT
from churnledger.models.training import has_enough_rows_per_class
from churnledger.operators.joins import lookup_join
from churnledger.rules import CATEGORICAL_INPUTS, LABELS, NUMERIC_INPUTS
from churnledger.runtime import (
    checkpoint,
    map_concurrently,
    run_concurrently,
    create_small_dataframe,
    union_all,
)

# Minimum fraction of rows for a category to count as common, which limits each input to 200 common categories.
_MIN_COMMON_FREQUENCY = 0.005
_MAX_PASSES = 200
_STEP_TOLERANCE = 1e-10
_LOSS_TOLERANCE = 1e-12
_RARE_WEIGHTS_SCHEMA = "term string, weight double, step double"


@dataclass(frozen=True)
class _SolverState:
    """The current weights, penalised loss and next Newton step. Common terms use arrays; rare terms use a DataFrame."""

    loss: float
    weights: np.ndarray
    step: np.ndarray
    rare: DataFrame
    longest_step: float


def logistic_odds_ratios(df: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Return the odds ratio of every term for each label that has both classes.

    The terms are the intercept, the standardised numeric inputs, and an indicator such as
    ``contract=One year`` per non-null category. Their weights minimise the mean log loss plus
    ``penalty`` times the sum of squared weights, excluding the intercept.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the weights are not unique")
    spark = df.sparkSession
    df = checkpoint(
        df.withColumns(
            {name: concat(lit(f"{name}="), name) for name in CATEGORICAL_INPUTS}
        )
    )
    labels = [
        label for label in LABELS if has_enough_rows_per_class(df, label, min_rows=1)
    ]
    n_rows = df.count()
    counts = (
        df.select(explode(array(*CATEGORICAL_INPUTS)).alias("term"))
        .dropna()
        .groupBy("term")
        .count()
    )
    common_terms = sorted(
        row.term
        for row in counts.filter(
            col("count") >= _MIN_COMMON_FREQUENCY * n_rows
        ).collect()
    )
    terms = [INTERCEPT, *NUMERIC_INPUTS, *common_terms]
    examples = checkpoint(_encode_examples(df, terms))

    def compute_odds_ratios(label: str) -> DataFrame:
        state = _minimise_loss(
            examples.withColumn("outcome", col(label)), len(terms), 2 * penalty * n_rows
        )
        weights = create_small_dataframe(
            spark,
            zip(terms, state.weights, state.step, strict=True),
            _RARE_WEIGHTS_SCHEMA,
        )
        odds_ratio = exp(col("weight") + col("step"))
        return weights.union(state.rare).withColumns(
            {"label_name": lit(label), "odds_ratio": odds_ratio}
        )

    output_schema = "label_name string, term string, odds_ratio double"
    return union_all(
        spark, map_concurrently(spark, compute_odds_ratios, labels), output_schema
    )


def _encode_examples(df: DataFrame, terms: list[str]) -> DataFrame:
    """Encode common terms as sparse (slot, value) ``entries``, leaving only rare values in the categorical columns."""

    def build_entry(slot: Column, value: Column) -> Column:
        return struct(slot.cast("int").alias("slot"), value.alias("value"))

    numerics = [lit(1.0), *standard_scores(df, NUMERIC_INPUTS).values()]
    slots = {
        name: array_position(lit(terms), col(name)) - 1 for name in CATEGORICAL_INPUTS
    }
    entries = array(
        *(build_entry(lit(slot), value) for slot, value in enumerate(numerics)),
        *(build_entry(slot, lit(1.0)) for slot in slots.values()),
    )
    return df.select(
        F.filter(entries, lambda entry: entry["slot"] >= 0).alias("entries"),
        *(when(slot < 0, col(name)).alias(name) for name, slot in slots.items()),
        *LABELS,
    )


def _minimise_loss(examples: DataFrame, n_terms: int, ridge: float) -> _SolverState:
    """Run Newton's method until convergence, halving the step size whenever the loss increases."""
    empty_weights = create_small_dataframe(
        examples.sparkSession, [], _RARE_WEIGHTS_SCHEMA
    )
    state = _SolverState(
        np.inf, np.zeros(n_terms), np.zeros(n_terms), empty_weights, np.inf
    )
    step_size = 1.0
    for _ in range(_MAX_PASSES):
        trial = _take_step(examples, state, step_size, ridge)
        state, step_size = (
            (state, step_size / 2)
            if trial.loss > state.loss * (1 + _LOSS_TOLERANCE)
            else (trial, 1.0)
        )
        if state.longest_step < _STEP_TOLERANCE:
            return state
    raise ArithmeticError("a logistic model did not converge")


def _take_step(
    examples: DataFrame, state: _SolverState, step_size: float, ridge: float
) -> _SolverState:
    weights = state.weights + step_size * state.step
    rare_weights = state.rare.select("term", col("weight") + step_size * col("step"))
    derivatives = checkpoint(_with_derivatives(examples, weights, rare_weights))
    (loss, gradient, hessian), (rare_weights, rare_sum_squares, max_rare_step) = (
        run_concurrently(
            examples.sparkSession,
            lambda: _aggregate_common_derivatives(derivatives, len(weights)),
            lambda: _compute_rare_steps(derivatives, ridge),
        )
    )
    penalties = np.append(0, np.full(len(weights) - 1, ridge))
    step = -np.linalg.solve(
        hessian + np.diag(penalties), gradient + penalties * weights
    )
    loss += (penalties @ weights**2 + ridge * rare_sum_squares) / 2
    return _SolverState(
        loss, weights, step, rare_weights, max(np.abs(step).max(), max_rare_step)
    )


def _with_derivatives(
    examples: DataFrame, weights: np.ndarray, rare_weights: DataFrame
) -> DataFrame:
    for name in CATEGORICAL_INPUTS:
        examples = lookup_join(
            examples, rare_weights.toDF(name, f"{name}_weight"), [name], "left"
        )
    rare_cols = {
        name: coalesce(f"{name}_weight", lit(0.0)) for name in CATEGORICAL_INPUTS
    }
    slot_weights = lit(weights.tolist())
    logit = col("logit")
    margin = aggregate(
        "entries",
        sum(rare_cols.values()),
        lambda acc, x: acc + x["value"] * slot_weights[x["slot"]],
    )
    probability = (1 + tanh(logit / 2)) / 2
    return examples.withColumn("logit", margin).select(
        "entries",
        array(
            *(
                struct(col(name).alias("term"), rare_cols[name].alias("weight"))
                for name in rare_cols
            )
        ).alias("rare"),
        (
            greatest(logit, lit(0.0))
            + log1p(exp(-F.abs(logit)))
            - col("outcome") * logit
        ).alias("loss"),
        (probability - col("outcome")).alias("error"),
        (probability * (1 - probability)).alias("curvature"),
    )


def _aggregate_common_derivatives(
    derivatives: DataFrame, n_terms: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss, and its gradient and Hessian for the common terms. Assumes the intercept is always in slot 0."""
    pairs = derivatives.select("*", inline("entries")).withColumn(
        "other", explode("entries")
    )
    product = col("value") * col("other.value")
    sums = (
        F.sum("loss"),
        F.sum(col("error") * product),
        F.sum(col("curvature") * product),
    )
    cells = (
        pairs.groupBy("slot", col("other.slot").alias("other_slot"))
        .agg(*sums)
        .toArrow()
    )
    row_indices, col_indices, *values = (column.to_numpy() for column in cells.columns)
    losses, errors, hessian = matrices = np.zeros((3, n_terms, n_terms))
    matrices[:, row_indices, col_indices] = values
    return losses[0, 0], errors[0], hessian


def _compute_rare_steps(
    derivatives: DataFrame, ridge: float
) -> tuple[DataFrame, float, float]:
    """Return the rare categories' weights and Newton steps, sum of squared weights, and maximum absolute step."""
    weight = F.max("weight")
    step = -(F.sum("error") + ridge * weight) / (F.sum("curvature") + ridge)
    by_term = (
        derivatives.select("error", "curvature", inline("rare"))
        .dropna(subset="term")
        .groupBy("term")
    )
    rare_weights = checkpoint(by_term.agg(weight.alias("weight"), step.alias("step")))
    sum_squares, max_step = rare_weights.agg(
        F.sum(col("weight") ** 2), F.max(F.abs("step"))
    ).first()
    return rare_weights, sum_squares or 0.0, max_step or 0.0

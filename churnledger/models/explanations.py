"""Model explainability: per-customer scorecard reason codes and per-input partial dependence curves."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnan,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from churnledger.functions.numbers import to_indicator
from churnledger.models.encoding import UNSEEN_CATEGORY_CODE
from churnledger.models.scorecards import (
    is_category_term,
    read_scorecards,
    scorecard_scores,
)
from churnledger.models.training import TrainedModel
from churnledger.operators.joins import lookup_join
from churnledger.operators.ordering import (
    with_running_totals,
    top_n_per_group,
    with_position,
)
from churnledger.rules import CATEGORICAL_INPUTS, INPUTS, NUMERIC_INPUTS
from churnledger.runtime import checkpoint, get_shuffle_partitions
from churnledger.schemas import DOUBLE, INT, STRING, schema

DEPENDENCE_SCHEMA = schema(
    label_name=STRING,
    input_name=STRING,
    point_no=INT,
    numeric_value=DOUBLE,
    category=STRING,
    mean_score=DOUBLE,
    base_score=DOUBLE,
    importance_rank=INT,
)

_DECIMALS = 6


def scorecard_reasons(inputs: DataFrame, terms: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` terms that raise the score most per customer and label, along with that score.

    A term's ``contribution`` is its weight times the deviation of the customer's ``factor`` from that
    factor's mean, so a low value or an absent category can also raise risk. Contributions are compared
    to six decimal places, only positive ones are kept, and ties go to the smaller ``term_id``.
    """
    inputs = checkpoint(inputs)
    values = _unpivot_inputs(inputs)
    n_customers = inputs.count()
    is_numeric = col("input_name").isin(*NUMERIC_INPUTS)
    # Numeric inputs have one factor; categorical inputs have one per category. The struct key keeps joins null-safe.
    factor_key = struct(
        "input_name", when(~is_numeric, col("category")).alias("category")
    ).alias("factor_of")
    means = values.groupBy(factor_key).agg(
        (F.sum(coalesce("numeric_value", lit(1.0))) / n_customers).alias("mean")
    )
    valid_terms = terms.filter(
        is_category_term() | is_numeric & ~isnan("weight")
    ).select("*", factor_key)
    valid_terms = checkpoint(
        valid_terms.join(means, "factor_of", "left").fillna({"mean": 0.0})
    )

    # An absent category contributes the same amount for every customer, so only the top few can become reasons.
    absence_order = [F.round(-col("weight") * col("mean"), _DECIMALS).desc(), "term_id"]
    per_category = top_n_per_group(
        valid_terms.filter(~is_numeric),
        ["label_name", "factor_of"],
        absence_order,
        top_n,
        "place",
    )
    top_absent = top_n_per_group(
        per_category,
        ["label_name"],
        absence_order,
        top_n * (len(CATEGORICAL_INPUTS) + 1),
        "place",
    )
    global_terms = checkpoint(
        valid_terms.filter(is_numeric).unionByName(top_absent.drop("place"))
    )
    match_only_terms = checkpoint(
        valid_terms.join(global_terms, "term_id", "left_anti").withColumn(
            "own", col("factor_of")
        )
    )

    customer_factors = values.select(
        "customer_id", "input_name", "numeric_value", factor_key.alias("own")
    )
    candidates = lookup_join(
        customer_factors, global_terms, ["input_name"]
    ).unionByName(
        lookup_join(
            customer_factors.filter(~is_numeric),
            match_only_terms,
            ["input_name", "own"],
        )
    )
    rounded_contribution = F.round("contribution", _DECIMALS)
    reasons = (
        candidates.withColumn(
            "factor",
            coalesce("numeric_value", to_indicator(col("own") == col("factor_of"))),
        )
        .withColumn("contribution", col("weight") * (col("factor") - col("mean")))
        .filter(rounded_contribution > 0)
    )
    key_cols = ["customer_id", "label_name"]
    return (
        top_n_per_group(
            reasons,
            key_cols,
            [rounded_contribution.desc(), "term_id"],
            top_n,
            "reason_rank",
        )
        .join(scorecard_scores(inputs, read_scorecards(terms)), key_cols)
        .select(
            *key_cols,
            "reason_rank",
            "term_id",
            "input_name",
            "category",
            "factor",
            "contribution",
            "score",
        )
    )


def dependence_points(df: DataFrame) -> DataFrame:
    """Return numbered grid points per input: distinct exact deciles if numeric, or all values if categorical."""
    counts = checkpoint(
        _unpivot_inputs(df).groupBy("input_name", "numeric_value", "category").count()
    )
    is_numeric = col("input_name").isin(*NUMERIC_INPUTS)

    def count_deciles_reached(count_expr: str) -> Column:
        return expr(f"least(10 * ({count_expr}) DIV count_total, 9)")

    deciles = (
        with_running_totals(
            counts.filter(is_numeric), ["input_name"], ["numeric_value"], ["count"]
        )
        .filter(
            count_deciles_reached("count_before + count")
            > count_deciles_reached("count_before")
        )
        .select(
            "input_name",
            F.round("numeric_value", _DECIMALS).alias("numeric_value"),
            "category",
        )
        .distinct()
        .withColumn(
            "point_no",
            row_number().over(
                Window.partitionBy("input_name").orderBy("numeric_value")
            ),
        )
    )
    categories = with_position(
        counts.filter(~is_numeric), ["input_name"], [asc_nulls_last("category")]
    )
    return checkpoint(
        deciles.union(
            categories.withColumn("point_no", col("position") + 1).select(
                deciles.columns
            )
        )
    )


def partial_dependence(trained: TrainedModel, points: DataFrame) -> DataFrame:
    """Compute the mean score over the full frame with one input fixed at each of the ``dependence_points``.

    The result follows ``DEPENDENCE_SCHEMA``. The whole grid is scored in one pass. Categories not used in
    any tree split score identically and share one grid value, so the work is bounded by the model size.
    """
    model = trained.model
    positions = trained.model.split_positions()
    deciles = (
        points.dropna(subset="numeric_value")
        .select("input_name", "numeric_value")
        .collect()
    )
    grid = [
        *deciles,
        *(
            (name, position)
            for name in positions
            for position in [UNSEEN_CATEGORY_CODE, *positions[name]]
        ),
    ]
    names = lit([name for name, _ in grid])
    values = lit([float(value) for _, value in grid])
    # The index past the end of the grid matches no input, so those rows stay unchanged and give the baseline.
    grid_cols = {
        "input_name": get(names, col("number")),
        "setting": get(values, col("number")),
    }
    overrides = {
        name: when(col("input_name") == name, col("setting")).otherwise(col(name))
        for name in INPUTS
    }
    means = checkpoint(
        model.encoding.with_positions(trained.split)
        .repartition(get_shuffle_partitions(points.sparkSession), "customer_id")
        .withColumn("number", explode(sequence(lit(0), lit(len(grid)))))
        .withColumns(grid_cols)
        .withColumns(overrides)
        .select(*grid_cols, model.probability().alias("score"))
        .groupBy(*grid_cols)
        .agg(avg("score").alias("mean_score"))
    )
    category_lookup = model.encoding.categories.select(
        struct("input_name", "category").alias("point"), "position"
    )
    is_split_category = coalesce(
        *(
            when(col("input_name") == name, col("position").isin(positions[name]))
            for name in positions
        )
    )
    return (
        points.withColumn("point", struct("input_name", "category"))
        .join(category_lookup, "point", "left")
        .withColumn(
            "setting",
            coalesce(
                "numeric_value",
                when(is_split_category, col("position")),
                lit(UNSEEN_CATEGORY_CODE),
            ),
        )
        .transform(lookup_join, means, ["input_name", "setting"])
        .join(broadcast(checkpoint(trained.evaluation())), "input_name")
        .withColumn(
            "base_score", lit(means.filter(isnull("input_name")).first().mean_score)
        )
        .select(*(col(field.name).cast(field.dataType) for field in DEPENDENCE_SCHEMA))
    )


def _unpivot_inputs(df: DataFrame) -> DataFrame:
    """Unpivot to one row per ``customer_id`` and ``input_name``, with either a ``numeric_value`` or a ``category``."""
    numerics = df.unpivot(
        "customer_id", list(NUMERIC_INPUTS), "input_name", "numeric_value"
    )
    categories = df.unpivot(
        "customer_id", list(CATEGORICAL_INPUTS), "input_name", "category"
    )
    return numerics.unionByName(categories, allowMissingColumns=True)

"""Permutation importance: the drop in a model's AUC when one raw input is permuted across rows."""

from collections.abc import Callable, Collection, Iterable, Mapping
from itertools import starmap
from operator import itemgetter
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, explode, inline, isnull, lit, struct, when

from churnledger.functions.keyed_random import random_key
from churnledger.operators.metrics import compute_score_metrics
from churnledger.operators.ordering import with_random_position
from churnledger.rules import INPUTS, SCORE_COLUMNS, SEED
from churnledger.runtime import get_shuffle_partitions, create_small_dataframe
from churnledger.schemas import DOUBLE, INT, STRING, schema

REPEATS = 5
TOP_INPUTS = 5

_BASE_ORDER_REPEAT_NO = -1

IMPORTANCE_SCHEMA = schema(
    label_name=STRING,
    input_name=STRING,
    auc=DOUBLE,
    brier_score=DOUBLE,
    importance=DOUBLE,
    importance_rank=INT,
)

# Adds the ``SCORE_COLUMNS`` of one or both labels to rows of a training frame.
Scorer = Callable[[DataFrame], DataFrame]


def build_permuted_variants(
    df: DataFrame, repeats: int = REPEATS, seed: int = SEED
) -> DataFrame:
    """Return a copy of ``df`` per ``repeat_no`` and ``input_no``, with only that input permuted.

    Each row gets a random base position and another random position per repeat. Joining on position
    pairs every row with exactly one donor row per repeat, giving a true permutation without collecting
    the data. Rows are exploded per input only after that join.
    """
    base_df = _assign_random_positions(df, [_BASE_ORDER_REPEAT_NO], seed).drop(
        "repeat_no"
    )
    donor_df = _assign_random_positions(
        df.select("customer_id", struct(*INPUTS).alias("donor")), range(repeats), seed
    )
    permuted_cols = {
        name: when(col("input_no") == input_no, col("donor")[name]).otherwise(col(name))
        for input_no, name in enumerate(INPUTS)
    }
    return (
        base_df.join(donor_df.select("position", "repeat_no", "donor"), "position")
        .withColumn("input_no", explode(lit(list(range(len(INPUTS))))))
        .withColumns(permuted_cols)
        .select(*df.columns, "repeat_no", "input_no")
    )


def permutation_importance(
    df: DataFrame,
    scorer: Scorer,
    used_inputs: Mapping[str, Collection[str]],
    repeats: int = REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute each input's mean AUC drop and rank, along with the baseline AUC and Brier score.

    The result follows ``IMPORTANCE_SCHEMA``. ``used_inputs`` maps each label to the inputs its model uses;
    other inputs get importance 0 without being evaluated. All variants are scored in one pass. Importance
    may be negative, and is null if a class is absent. Ties are broken by ``INPUTS`` order. ``df`` should
    be checkpointed.
    """
    variants = build_permuted_variants(df, repeats, seed).unionByName(
        df, allowMissingColumns=True
    )
    metrics = _evaluate_variants(scorer(variants), used_inputs)
    ranking = [
        (label, *entry)
        for label_no, label in enumerate(used_inputs)
        for entry in _rank_inputs(
            [variant for variant in metrics if variant.label_no == label_no]
        )
    ]
    return create_small_dataframe(df.sparkSession, ranking, IMPORTANCE_SCHEMA)


def _assign_random_positions(
    df: DataFrame, repeat_numbers: Iterable[int], seed: int
) -> DataFrame:
    """Replicate ``df`` per ``repeat_no`` and assign ``position`` from a different random order for each repeat."""
    repeated = df.withColumn("repeat_no", explode(lit(list(repeat_numbers))))
    sort_key = random_key(seed, "repeat_no", "customer_id")
    indexed = with_random_position(repeated, ["repeat_no"], sort_key, "customer_id")
    # An explicit partition count stops AQE from coalescing the join into a few tasks right before the explode.
    return indexed.repartition(get_shuffle_partitions(df.sparkSession), "position")


def _evaluate_variants(
    scored: DataFrame, used_inputs: Mapping[str, Collection[str]]
) -> list[Row]:
    """Collect one row of metrics per label, used input and repeat. The baseline variant has a null ``input_no``."""

    def build_label_struct(label_no: int, label: str) -> Column:
        is_used = col("input_no").isin(
            [INPUTS.index(name) for name in used_inputs[label]]
        )
        return struct(
            lit(label_no).alias("label_no"),
            col(SCORE_COLUMNS[label]).alias("score"),
            col(label).alias("outcome"),
            (isnull("input_no") | is_used).alias("matters"),
        )

    per_label = inline(array(*starmap(build_label_struct, enumerate(used_inputs))))
    group_cols = ["label_no", "input_no", "repeat_no"]
    metrics = compute_score_metrics(
        scored.select("input_no", "repeat_no", per_label).filter("matters"), group_cols
    )
    return metrics.select(*group_cols, "auc", "brier_score").collect()


def _rank_inputs(variants: list[Row]) -> list[tuple]:
    """Rank one label's inputs by mean AUC drop, returning ``IMPORTANCE_SCHEMA`` rows without ``label_name``."""
    auc, brier_score = next(
        ((row.auc, row.brier_score) for row in variants if row.input_no is None),
        (None, None),
    )
    if auc is None:
        auc_drops = [(name, None) for name in INPUTS]
    else:
        auc_drops = [
            (
                name,
                fmean(
                    [auc - row.auc for row in variants if row.input_no == input_no]
                    or [0.0]
                ),
            )
            for input_no, name in enumerate(INPUTS)
        ]
        auc_drops.sort(key=itemgetter(1), reverse=True)
    return [
        (name, auc, brier_score, auc_drop, rank)
        for rank, (name, auc_drop) in enumerate(auc_drops, start=1)
    ]

import math

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, corr, desc, format_string

from churnledger.operators.sampling import (
    allocate_holdout_quotas,
    assign_stratified_folds,
    stratified_split,
)
from churnledger.queries import features
from churnledger.rules import LABELS
from tests.support import assert_rows_equal


def make_labelled_df(spark, negatives, positives):
    return spark.range(negatives + positives).select(
        "id",
        format_string("C%05d", "id").alias("customer_id"),
        (col("id") >= negatives).cast("int").alias("y"),
    )


@settings(database=None)
@given(strategies.lists(strategies.integers(1, 10**12), min_size=1, max_size=4))
def test_holdout_quotas_are_proportional_and_total_one_fifth_rounded_up(class_sizes):
    n_rows = sum(class_sizes)
    n_holdout = -(-n_rows // 5)
    quotas = allocate_holdout_quotas(dict(enumerate(class_sizes)))
    assert sum(quotas.values()) == n_holdout
    assert all(
        abs(quotas[label_value] * n_rows - size * n_holdout) < n_rows
        for label_value, size in enumerate(class_sizes)
    )


@pytest.mark.parametrize(
    "negatives, positives, expected",
    [
        (30, 30, {0: 6, 1: 6}),
        (7, 4, {0: 2, 1: 1}),
        (14, 1, {0: 3}),
        (0, 1, {1: 1}),
        (0, 0, {}),
    ],
)
def test_holdout_sizes_are_exact(spark, negatives, positives, expected):
    split_df = stratified_split(make_labelled_df(spark, negatives, positives), "y")
    assert split_df.count() == negatives + positives
    assert dict(split_df.where("in_holdout").groupBy("y").count().collect()) == expected


def test_split_depends_on_seed_not_row_order_or_partitioning(spark):
    df = make_labelled_df(spark, 4000, 1000)
    split_df = stratified_split(df, "y")
    assert_rows_equal(
        stratified_split(df.orderBy(desc("id")).repartition(3), "y"), split_df
    )
    assert (
        abs(split_df.select(corr("id", col("in_holdout").cast("int"))).first()[0])
        < 0.05
    )
    assert stratified_split(df, "y", seed=7).exceptAll(split_df).count() > 1000


@pytest.mark.parametrize("negatives, positives", [(4, 4), (5, 5), (100, 31)])
def test_folds_are_balanced_overall_and_per_class(spark, negatives, positives):
    folds = assign_stratified_folds(
        make_labelled_df(spark, negatives, positives), "y", 3
    ).toPandas()
    for subset in (folds, folds[folds.y == 0], folds[folds.y == 1]):
        fold_sizes = subset.fold.value_counts()
        assert (
            set(fold_sizes.index) == {1, 2, 3}
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


def test_training_frame_is_split_separately_per_label(spark, sample_dir):
    training_pdf = (
        features.training_frame(spark, sample_dir).toPandas().set_index("customer_id")
    )
    splits = (
        features.stratified_split(spark, sample_dir).toPandas().set_index("customer_id")
    )
    holdouts = []
    for label in LABELS:
        split = splits[splits.label_name == label]
        holdouts.append(split[split.in_holdout])
        assert split.label_value.to_dict() == training_pdf[label].to_dict()
        assert len(holdouts[-1]) == math.ceil(len(training_pdf) / 5)
        assert holdouts[-1].label_value.sum() == pytest.approx(
            len(holdouts[-1]) * training_pdf[label].mean(), abs=0.5
        )
    assert set(holdouts[0].index) != set(holdouts[1].index)

"""Tests for encoding, boosted models, permutation importance and experiments, using synthetic data with known signals."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit, substring, when

from churnledger import schemas
from churnledger.models import experiments, explanations, preparation, trees
from churnledger.models.boosting import RiskModel
from churnledger.models.encoding import FEATURES_COLUMN, Encoding
from churnledger.models.importance import build_permuted_variants
from churnledger.models.scorecards import read_scorecards, scorecard_importance
from churnledger.models.training import train_model, train_models
from churnledger.models.trees import BoostingConfig
from churnledger.plans.modelling import (
    MissingSnapshotError,
    load_models,
    save_models,
    train_from_warehouse,
)
from churnledger.rules import CHURN_LABEL, INPUTS, LABELS, LATE_PAYMENT_LABEL
from churnledger.runtime import map_concurrently, create_small_dataframe
from tests.support import (
    LARGE_TABLE_CONF,
    SMALL_BOOSTING_CONFIG,
    T,
    assert_rows_equal,
    day,
    pairwise_auc,
    make_synthetic_training_df,
    settings,
)

SIGNAL_FEATURE_BY_LABEL = {
    CHURN_LABEL: "contract",
    LATE_PAYMENT_LABEL: "avg_days_to_pay_90d",
}


@pytest.fixture(scope="module")
def frame(spark):
    return make_synthetic_training_df(spark, 601)


@pytest.fixture(scope="module")
def trained(frame):
    return {fit.label: fit for fit in train_models(frame, SMALL_BOOSTING_CONFIG)}


def with_categories(df, contract, payment_method):
    return df.withColumns(
        {
            "contract": lit(contract).cast("string"),
            "payment_method": lit(payment_method),
        }
    )


@pytest.mark.parametrize(
    "contract, payment_method, slots",
    [
        ("One year", "Barter", [0, 1, 0, 1, 0, 0]),
        (None, "unseen", [0, 0, 1, 0, 0, 0]),
        ("one year", "", [0] * 6),
    ],
)
def test_encodes_null_as_last_category_and_unseen_as_zeros(
    frame, contract, payment_method, slots
):
    encoding = Encoding.learn(frame)
    customer_df = with_categories(
        frame.where("customer_id = 'C00000'"), contract, payment_method
    )
    vector = encoding.with_vector(customer_df).first()[FEATURES_COLUMN].toArray()
    assert list(vector[:6]) == slots
    nonzero = [(slot, float(value)) for slot, value in enumerate(vector) if value]
    assert_rows_equal(
        encoding.nonzero_slots(customer_df).select("slot", "value"), nonzero
    )


@pytest.fixture(scope="module")
def full_size_fits(spark):
    """Train default models for a label determined by 30 of 300 payment methods, and for two rare labels with no signal."""
    customer_number = substring("customer_id", 2, 5).cast("int")
    high_cardinality_cols = {
        "payment_method": (customer_number % 300).cast("string"),
        CHURN_LABEL: (customer_number % 10 == 0).cast("int"),
    }
    training_dfs = [
        make_synthetic_training_df(spark, 18_000).withColumns(high_cardinality_cols),
        make_synthetic_training_df(spark, 10_000).withColumn(
            CHURN_LABEL, (customer_number < 20).cast("int")
        ),
        make_synthetic_training_df(spark, 20_000).withColumn(
            CHURN_LABEL, (customer_number < 10).cast("int")
        ),
    ]
    return map_concurrently(
        spark, lambda df: train_model(df, CHURN_LABEL), training_dfs
    )


def test_model_uses_all_categories_of_high_cardinality_feature(full_size_fits):
    holdout = full_size_fits[0].scores().where("in_holdout").toPandas()
    assert full_size_fits[0].model.encoding.sizes == {
        "contract": 3,
        "payment_method": 300,
    }
    assert pairwise_auc(holdout.score, holdout.label_value) > 0.95


def test_rare_label_loss_stays_near_base_rate_loss(full_size_fits):
    base_rate = 20 / 10_000
    curve = full_size_fits[1].loss_curve().toPandas()
    assert len(curve) == 100
    assert curve.holdout_loss.min() <= 1.05 * -(
        base_rate * np.log(base_rate) + (1 - base_rate) * np.log(1 - base_rate)
    )


def test_rare_label_scores_stay_near_base_rate(full_size_fits):
    base_rate = 10 / 20_000
    holdout = full_size_fits[2].scores().where("in_holdout").toPandas()
    assert ((holdout.score - holdout.label_value) ** 2).mean() <= 1.1 * base_rate * (
        1 - base_rate
    )
    assert holdout.score.mean() == pytest.approx(base_rate, rel=0.2)


def test_single_split_matches_hand_computed_newton_steps(frame):
    df = frame.where("customer_id < 'C00100'").withColumn(
        "tenure", substring("customer_id", 2, 5).cast("int")
    )
    df = df.withColumn(CHURN_LABEL, expr("int(tenure >= 75)"))
    scores = RiskModel.fit(
        df, CHURN_LABEL, BoostingConfig(trees=1, max_depth=1, leaf_penalty=2)
    ).score(df)
    newton_steps = {0: 75 * -0.25 / (75 * 0.1875 + 2), 1: 25 * 0.75 / (25 * 0.1875 + 2)}
    expected = [
        (label, float(1 / (1 + 3 * np.exp(-0.1 * step))))
        for label, step in newton_steps.items()
    ]
    assert_rows_equal(scores.select(CHURN_LABEL, "score").distinct(), expected)


def test_small_fit_uses_distributed_aggregation_on_every_pass(frame, monkeypatch):
    calls, original_node_sums = [], trees._node_sums

    def spy_node_sums(*args):
        calls.append(args)
        return original_node_sums(*args)

    monkeypatch.setattr(trees, "_node_sums", spy_node_sums)
    RiskModel.fit(frame, CHURN_LABEL, BoostingConfig(trees=3, max_depth=2))
    assert len(calls) == 4


def test_passes_read_batched_rows_without_changing_scores(spark, frame, monkeypatch):
    config = BoostingConfig(trees=2, max_depth=2)
    block_counts = []
    expected = sorted(RiskModel.fit(frame, CHURN_LABEL, config).score(frame).collect())

    def spy_node_sums(blocks, *args, original_node_sums=trees._node_sums):
        block_counts.append(blocks.count())
        return original_node_sums(blocks, *args)

    monkeypatch.setattr(trees, "_node_sums", spy_node_sums)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        assert (
            sorted(RiskModel.fit(frame, CHURN_LABEL, config).score(frame).collect())
            == expected
        )
    assert block_counts == [4, 4, 4]


@pytest.mark.parametrize("n_codes", [128, 129, 100_000])
def test_histogram_matches_row_by_row_tree_traversal(n_codes):
    rng, depth = np.random.default_rng(0), 8
    codes = rng.integers(0, n_codes, (200, len(INPUTS)))
    labels = rng.integers(0, 2, 200)
    lower_bounds, upper_bounds = rng.integers(0, n_codes, (2, 1 << depth)) // [[3], [1]]
    tree = trees.Tree(
        rng.integers(0, len(INPUTS), 1 << depth),
        lower_bounds,
        upper_bounds,
        np.zeros(2 << depth),
    )
    expected = defaultdict(lambda: np.zeros(3))
    for row, label in zip(codes, labels, strict=True):
        node = 1
        for _ in range(depth):
            for code in row:
                expected[node, code] += [
                    1,
                    (label - 0.5) * trees._UNIT,
                    0.25 * trees._UNIT,
                ]
            node = 2 * node + int(
                lower_bounds[node] <= row[tree.inputs[node]] <= upper_bounds[node]
            )

    [block] = trees._unpack_blocks(
        [trees._Block(codes, labels, np.zeros(200)).packed()]
    )
    for node, code, sums in zip(
        *trees._build_histogram(*block, dict.fromkeys(range(depth), tree)), strict=True
    ):
        expected[node, code] -= sums
    assert not np.any(list(expected.values()))


def test_partition_count_exceeds_core_share_only_above_task_row_limit(spark, frame):
    n_cores = spark.sparkContext.defaultParallelism
    max_rows = preparation.MAX_ROWS_PER_BOOSTING_TASK
    partition_counts = [
        preparation.num_boosting_partitions(frame, n_rows, fits_at_once=n_cores)
        for n_rows in (0, max_rows, max_rows + 1, 99 * max_rows)
    ]
    assert partition_counts == [1, 1, 2, 99]


def test_scores_are_independent_of_task_and_shard_counts(spark, frame, monkeypatch):
    df = frame.withColumns(
        {
            "payment_method": expr("string(tenure % 24)"),
            CHURN_LABEL: expr("int(tenure % 8 = 0)"),
        }
    )
    config = BoostingConfig(trees=4, max_depth=3, min_leaf_rows=5, max_bins=2)
    expected = sorted(RiskModel.fit(df, CHURN_LABEL, config).score(df).collect())
    monkeypatch.setattr(preparation, "ROWS_PER_FITTING_TASK", 100)
    monkeypatch.setattr(trees, "_CODES_PER_SHARD", 18)
    monkeypatch.setattr(trees, "_TREES_PER_CHECKPOINT", 1)
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        assert (
            sorted(RiskModel.fit(df, CHURN_LABEL, config).score(df).collect())
            == expected
        )


@pytest.mark.parametrize("label", LABELS)
def test_metrics_match_holdout_scores_and_signal_feature_ranks_first(trained, label):
    holdout = trained[label].scores().where("in_holdout").toPandas()
    ranking = trained[label].evaluation().orderBy("importance_rank").collect()
    assert sorted(row.input_name for row in ranking) == sorted(INPUTS)
    assert [row.importance_rank for row in ranking] == list(range(1, 12))
    assert ranking[0][:4] == (label, SIGNAL_FEATURE_BY_LABEL[label], 480, 121)
    assert (
        ranking[0].auc
        == pytest.approx(pairwise_auc(holdout.score, holdout.label_value))
        and ranking[0].auc > 0.8
    )
    assert ranking[0].brier_score == pytest.approx(
        ((holdout.score - holdout.label_value) ** 2).mean()
    )
    assert {row.input_name: row.importance for row in ranking}["total_charges"] == 0


def test_training_is_deterministic_regardless_of_partitioning(spark, frame, trained):
    with settings(spark, LARGE_TABLE_CONF):
        retrained = train_model(
            frame.repartition(5).checkpoint(), CHURN_LABEL, SMALL_BOOSTING_CONFIG
        )
        assert sorted(retrained.scores().collect()) == sorted(
            trained[CHURN_LABEL].scores().collect()
        )


def test_no_leakage_from_holdout_rows_or_other_label(frame, trained):
    in_holdout = col("in_holdout")
    leaky_df = trained[CHURN_LABEL].split.withColumns(
        {
            "contract": when(in_holdout, "Holdout only").otherwise(col("contract")),
            "tenure": when(in_holdout, -col(CHURN_LABEL)).otherwise(col("tenure")),
            LATE_PAYMENT_LABEL: col(CHURN_LABEL),
        }
    )
    model = train_model(
        leaky_df.drop("in_holdout"), CHURN_LABEL, SMALL_BOOSTING_CONFIG
    ).model
    assert sorted(model.score(frame).collect()) == sorted(
        trained[CHURN_LABEL].model.score(frame).collect()
    )


def test_loss_curve_ends_at_final_model_loss(trained):
    curve = trained[CHURN_LABEL].loss_curve().toPandas().sort_values("round_no")
    scores = trained[CHURN_LABEL].scores().toPandas()
    losses = -np.log(np.where(scores.label_value == 1, scores.score, 1 - scores.score))
    assert list(curve.round_no) == [1, 2, 3, 4, 5]
    assert curve.train_loss.iloc[-1] == pytest.approx(losses[~scores.in_holdout].mean())
    assert curve.holdout_loss.iloc[-1] == pytest.approx(
        losses[scores.in_holdout].mean()
    )
    assert list(curve[curve.is_best].holdout_loss) == [curve.holdout_loss.min()]


def test_loaded_models_match_scores_of_latest_saved_models(frame, trained, warehouse):
    assert load_models(warehouse) == {}
    save_models(warehouse, dict.fromkeys(LABELS, trained[LATE_PAYMENT_LABEL].model))
    save_models(warehouse, {CHURN_LABEL: trained[CHURN_LABEL].model})
    # Simulate the partial output of an interrupted save.
    trained[CHURN_LABEL].model.encoding.save(
        f"{warehouse.models}/{CHURN_LABEL}/version-3/categories"
    )
    df = frame.union(with_categories(frame, "unseen", None))
    loaded_models = load_models(warehouse)
    for label, fit in trained.items():
        assert set(loaded_models[label].score(df).collect()) == set(
            fit.model.score(df).collect()
        )
        assert (
            loaded_models[label].score(df).where("score BETWEEN 0 AND 1").count()
            == 1202
        )


def test_training_requires_two_rows_per_class(frame):
    tiny_df = frame.where("customer_id < 'C00004'").withColumns(
        {
            CHURN_LABEL: expr("int(customer_id < 'C00002')"),
            LATE_PAYMENT_LABEL: expr("int(customer_id < 'C00001')"),
        }
    )
    [fit] = train_models(tiny_df, SMALL_BOOSTING_CONFIG)
    assert (fit.label, fit.n_train, fit.n_holdout) == (CHURN_LABEL, 3, 1)
    ranking = (
        fit.evaluation()
        .orderBy("importance_rank")
        .select("input_name", "auc", "importance")
    )
    assert ranking.collect() == [(name, None, None) for name in INPUTS]


def test_trains_on_values_outside_float32_range(frame):
    extreme_df = frame.withColumn("monthly_charges", (col(CHURN_LABEL) * 2 - 1) * 1e300)
    assert (
        RiskModel.fit(extreme_df, CHURN_LABEL, SMALL_BOOSTING_CONFIG)
        .score(extreme_df)
        .where(f"round(score) = {CHURN_LABEL}")
        .count()
        == 601
    )


def test_training_raises_on_missing_snapshot(warehouse):
    with pytest.raises(MissingSnapshotError, match=str(T)):
        train_from_warehouse(warehouse, T)


def test_each_variant_permutes_exactly_one_feature(frame):
    original = frame.toPandas().fillna("null").set_index("customer_id").sort_index()
    variants = (
        build_permuted_variants(frame, repeats=2)
        .toPandas()
        .fillna("null")
        .set_index("customer_id")
        .sort_index()
    )
    groups = variants.groupby(["input_no", "repeat_no"])
    assert len(groups) == 22
    for (input_no, _), variant in groups:
        name = INPUTS[input_no]
        assert (
            variant[original.columns]
            .drop(columns=name)
            .equals(original.drop(columns=name))
        )
        assert sorted(variant[name]) == sorted(original[name])
    first, second = (groups.get_group((0, repeat))[INPUTS[0]] for repeat in range(2))
    assert max(abs(first.corr(second)), abs(first.corr(original[INPUTS[0]]))) < 0.15


def test_permuting_only_predictive_scorecard_feature_drops_auc_to_chance(frame):
    terms = [
        (1, LATE_PAYMENT_LABEL, "avg_days_to_pay_90d", None, 0.1),
        (2, LATE_PAYMENT_LABEL, "total_charges", None, 1.0),
    ]
    scorecards = read_scorecards(
        create_small_dataframe(frame.sparkSession, terms, schemas.SCORECARD_TERMS)
    )
    training_pdf = frame.toPandas()
    ranking = (
        scorecard_importance(frame, scorecards)
        .orderBy("label_name", "importance_rank")
        .collect()
    )
    churn, late_payment = ranking[:11], ranking[11:]
    assert [row[1:4] for row in churn] == [(name, 0.5, 0.0) for name in INPUTS]
    assert late_payment[0].base_auc == pytest.approx(
        pairwise_auc(training_pdf.avg_days_to_pay_90d, training_pdf[LATE_PAYMENT_LABEL])
    )
    assert late_payment[0].importance == pytest.approx(
        late_payment[0].base_auc - 0.5, abs=0.04
    )
    assert [row.importance for row in late_payment[1:]] == [0.0] * 10
    assert [row.top_five for row in late_payment] == [True] * 5 + [False] * 6


def test_cross_validation_selects_depth_that_captures_interaction(frame):
    interaction_df = frame.withColumn(
        CHURN_LABEL, expr("int((tenure > 24) != (monthly_charges > 55))")
    )
    scores = experiments.cross_validate_depths(
        interaction_df, CHURN_LABEL, [1, 3], 3, SMALL_BOOSTING_CONFIG
    )
    assert_rows_equal(
        scores.groupBy("max_depth", "chosen").count(), [(1, False, 601), (3, True, 601)]
    )
    assert scores.select("customer_id", "fold").distinct().count() == 601


def test_cross_validation_divides_cores_among_folds(spark, frame, monkeypatch):
    partition_counts = []

    def spy_node_sums(blocks, *args, original_node_sums=trees._node_sums):
        partition_counts.append(blocks.rdd.getNumPartitions())
        return original_node_sums(blocks, *args)

    monkeypatch.setattr(trees, "_node_sums", spy_node_sums)
    monkeypatch.setattr(preparation, "ROWS_PER_FITTING_TASK", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    assert (
        experiments.cross_validate_depths(
            frame, CHURN_LABEL, [1], 3, BoostingConfig(trees=1)
        ).count()
        == 601
    )
    assert partition_counts == [2, 2, 2]


def test_cross_validation_prefers_smaller_depth_on_tie(frame):
    unsplittable_df = frame.where("customer_id < 'C00030'")
    scores = experiments.cross_validate_depths(
        unsplittable_df, CHURN_LABEL, [5, 2], 3, SMALL_BOOSTING_CONFIG
    )
    assert_rows_equal(
        scores.select("max_depth", "chosen").distinct(), [(2, True), (5, False)]
    )


def test_backtest_fits_on_training_date_only(frame):
    flipped_df = frame.withColumn(LATE_PAYMENT_LABEL, 1 - col(LATE_PAYMENT_LABEL))
    snapshots_df = frame.withColumn("as_of_date", lit(T)).union(
        flipped_df.withColumn("as_of_date", lit(day(30)))
    )
    scores = experiments.out_of_time_backtest(
        snapshots_df, {T: day(-30), day(30): T}, SMALL_BOOSTING_CONFIG
    ).toPandas()
    assert len(scores) == 601 and set(
        zip(scores.test_date, scores.train_date, strict=True)
    ) == {(day(30), T)}
    assert pairwise_auc(scores.score, scores.label_value) < 0.2


def test_shared_model_underestimates_late_payment_among_churners(frame):
    scores = experiments.compare_shared_and_independent(frame, BoostingConfig(trees=30))
    assert (
        scores.where(
            "shared_late_score >= 0 AND shared_churn_score + shared_late_score <= 1"
        ).count()
        == 601
    )
    metrics = {row[:2]: row for row in experiments.approach_metrics(scores).collect()}
    assert (
        min(
            metrics[CHURN_LABEL, approach].auc for approach in ("shared", "independent")
        )
        > 0.8
    )
    assert (
        metrics[LATE_PAYMENT_LABEL, "independent"].brier_score
        < metrics[LATE_PAYMENT_LABEL, "shared"].brier_score
    )


def test_partial_dependence_matches_mean_score_with_feature_fixed(frame, trained):
    new_category_df = frame.withColumn(
        "payment_method", expr("if(tenure = 0, 'New', payment_method)")
    )
    grid_points = explanations.dependence_points(new_category_df)
    days_to_pay = sorted(
        row[0] for row in frame.select("avg_days_to_pay_90d").collect()
    )
    churn, late_payment = (
        explanations.partial_dependence(trained[label], grid_points).toPandas()
        for label in LABELS
    )

    def expected_mean_score(label, column=CHURN_LABEL, value=None):
        modified_df = frame.withColumn(
            column, lit(value).cast(frame.schema[column].dataType)
        )
        return pytest.approx(
            trained[label].model.score(modified_df).agg(avg("score")).first()[0]
        )

    curve = late_payment[late_payment.importance_rank == 1].sort_values("point_no")
    assert list(curve.numeric_value) == [
        round(days_to_pay[-(-k * 601 // 10) - 1], 6) for k in range(1, 10)
    ]
    assert curve.mean_score.iloc[-1] == expected_mean_score(
        LATE_PAYMENT_LABEL, "avg_days_to_pay_90d", curve.numeric_value.max()
    )
    assert (
        curve.mean_score.iloc[0]
        < curve.base_score.iloc[0]
        == expected_mean_score(LATE_PAYMENT_LABEL)
    )
    contracts = churn[churn.importance_rank == 1].sort_values("point_no")
    assert list(contracts.category) == ["Month-to-month", "One year", None]
    assert list(contracts.mean_score) == [
        expected_mean_score(CHURN_LABEL, "contract", value)
        for value in contracts.category
    ]
    assert churn[churn.category == "New"].mean_score.item() == expected_mean_score(
        CHURN_LABEL, "payment_method", "New"
    )
    assert (churn.input_name == "total_charges").sum() == 1

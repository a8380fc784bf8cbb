"""Queries for risk model training, scoring and experiments."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from churnledger.models import experiments, explanations, logistic, scorecards, segments
from churnledger.models.training import (
    LOSS_CURVE_SCHEMA,
    SPLIT_SCORES_SCHEMA,
    TrainedModel,
    train_models,
)
from churnledger.operators.metrics import compute_score_metrics
from churnledger.plans import modelling
from churnledger.plans.loading import load_usage
from churnledger.plans.refresh import refresh_snapshots
from churnledger.queries.common import (
    REPORT_DATE,
    TRAIN_DATE,
    load_training_frame,
    load_model_inputs,
    create_scratch_warehouse,
)
from churnledger.queries.features import stacked_training_frames
from churnledger.rules import CHURN_LABEL, DEFAULT_RULES
from churnledger.runtime import (
    checkpoint,
    map_concurrently,
    run_concurrently,
    union_all,
)
from churnledger.sources.dataset import Dataset

log = logging.getLogger(__name__)

BACKTEST_DATES = (date(2026, 6, 1), date(2026, 7, 1))
SHORT_HORIZONS = (1, 7)
TRIED_DEPTHS = (2, 5)
FOLDS = 3


def train_risk_models(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Train both models from a stored snapshot and return holdout metrics and feature importances."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.customers.replace(dataset.customers()),
        lambda: load_usage(warehouse, dataset.path("usage_events")),
    )
    refresh_snapshots(warehouse, [as_of])
    return modelling.train_from_warehouse(warehouse, as_of).evaluation


def holdout_risk_scores(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Return both models' predicted probabilities on the training and holdout sets, for auditing metrics."""
    trained_models = _train_from_dataset(Dataset(spark, data_dir), as_of)
    return union_all(
        spark, map(TrainedModel.scores, trained_models), SPLIT_SCORES_SCHEMA
    )


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Compute both models' training and holdout loss at each boosting iteration."""
    trained_models = _train_from_dataset(Dataset(spark, data_dir), as_of)
    return union_all(
        spark,
        map_concurrently(spark, TrainedModel.loss_curve, trained_models),
        LOSS_CURVE_SCHEMA,
    )


def score_current_customers(
    spark: SparkSession,
    data_dir: str,
    train_date: date = TRAIN_DATE,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Train, save and reload the models, then score customers at ``as_of`` and return the stored scores."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    modelling.save_models(
        warehouse,
        {
            trained.label: trained.model
            for trained in _train_from_dataset(dataset, train_date)
        },
    )
    return modelling.score_with_models(
        warehouse,
        load_model_inputs(dataset, as_of),
        as_of,
        modelling.load_models(warehouse),
    )


def out_of_time_backtest(
    spark: SparkSession, data_dir: str, test_dates: Sequence[date] = BACKTEST_DATES
) -> DataFrame:
    """Score late-payment risk on each test date with a model trained one label horizon earlier."""
    train_dates = {
        test_date: test_date - timedelta(DEFAULT_RULES.horizon_days)
        for test_date in test_dates
    }
    stacked_df = stacked_training_frames(
        spark, data_dir, [*train_dates.values(), *test_dates]
    )
    return experiments.out_of_time_backtest(stacked_df, train_dates)


def short_horizon_late_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TRAIN_DATE,
    horizons: Sequence[int] = SHORT_HORIZONS,
) -> DataFrame:
    """Score late-payment risk for each horizon (1 and 7 days by default) and log its holdout metrics."""
    dataset = Dataset(spark, data_dir)
    scores_df = experiments.horizon_scores(
        load_model_inputs(dataset, as_of), dataset.usage(), as_of, horizons
    )
    for row in compute_score_metrics(
        scores_df.filter("in_holdout"), ["horizon_days"], outcome="label_value"
    ).collect():
        log.info(
            "horizon of %d days: holdout AUC %s, Brier score %s",
            row.horizon_days,
            row.auc,
            row.brier_score,
        )
    return scores_df


def partial_dependence(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Compute partial dependence curves for each model and input, with inputs ranked by importance."""
    training_df = checkpoint(load_training_frame(Dataset(spark, data_dir), as_of))
    trained_models, grid_points = run_concurrently(
        spark,
        lambda: train_models(training_df),
        lambda: explanations.dependence_points(training_df),
    )
    curve_dfs = map_concurrently(
        spark,
        lambda trained: explanations.partial_dependence(trained, grid_points),
        trained_models,
    )
    return union_all(spark, curve_dfs, explanations.DEPENDENCE_SCHEMA)


def cross_validated_tuning(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TRAIN_DATE,
    depths: Sequence[int] = TRIED_DEPTHS,
) -> DataFrame:
    """Return out-of-fold churn scores for each candidate tree depth and flag the best depth."""
    return experiments.cross_validate_depths(
        load_model_inputs(Dataset(spark, data_dir), as_of), CHURN_LABEL, depths, FOLDS
    )


def shared_versus_independent_models(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Return scores from two binary models and one three-class model, and log both approaches' metrics."""
    scores_df = experiments.compare_shared_and_independent(
        load_training_frame(Dataset(spark, data_dir), as_of)
    )
    for row in experiments.approach_metrics(scores_df).collect():
        log.info("%s, %s model: holdout AUC %s, Brier score %s", *row)
    return scores_df


def logistic_baseline(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Fit a logistic regression baseline for each label and return its odds ratios."""
    return logistic.logistic_odds_ratios(
        load_training_frame(Dataset(spark, data_dir), as_of)
    )


def usage_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into five segments by usage, payment behaviour and monthly value."""
    return segments.usage_segments(load_model_inputs(Dataset(spark, data_dir), as_of))


def scorecard_scoring(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Apply the stored scorecards to customers at ``as_of``, then write and return the scores."""
    dataset = Dataset(spark, data_dir)
    return modelling.score_with_scorecards(
        create_scratch_warehouse(spark),
        load_model_inputs(dataset, as_of),
        as_of,
        dataset.scorecard_terms(),
    )


def scorecard_reasons(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top three risk-increasing terms per customer and scorecard, as reason codes for calls."""
    dataset = Dataset(spark, data_dir)
    return explanations.scorecard_reasons(
        load_model_inputs(dataset, as_of), dataset.scorecard_terms()
    )


def scorecard_permutation_importance(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Rank scorecard inputs by permutation importance, measured as the drop in AUC."""
    dataset = Dataset(spark, data_dir)
    return scorecards.scorecard_importance(
        load_training_frame(dataset, as_of),
        scorecards.read_scorecards(dataset.scorecard_terms()),
    )


def _train_from_dataset(data: Dataset, as_of: date) -> list[TrainedModel]:
    return train_models(checkpoint(load_training_frame(data, as_of)))

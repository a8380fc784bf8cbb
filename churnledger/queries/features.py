"""Queries that build and audit features, labels and training frames."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnledger.models.encoding import Encoding
from churnledger.operators import features, frame_audits, frames, labels, sampling
from churnledger.queries.common import (
    REPORT_DATE,
    TRAIN_DATE,
    load_training_frame,
    load_model_inputs,
    with_int_counts,
)
from churnledger.rules import DEFAULT_RULES, LABELS, Rules, date_range
from churnledger.sources.dataset import Dataset

RETRAINING_DATES = tuple(date_range(date(2026, 5, 2), date(2026, 6, 27), step_days=14))
SWEPT_HORIZONS = (1, 7, 14, 30, 60)


def feature_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Compute trailing-window usage and payment features for each active customer."""
    return with_int_counts(
        features.feature_snapshot(Dataset(spark, data_dir).usage(), as_of)
    )


def late_payment_labels(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TRAIN_DATE,
    horizon_days: int = DEFAULT_RULES.horizon_days,
) -> DataFrame:
    """Label whether each customer has a late-paid bill within the horizon strictly after ``as_of``."""
    return labels.build_late_payment_labels(
        Dataset(spark, data_dir).usage(), as_of, Rules(horizon_days=horizon_days)
    )


def training_frame(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Build the training frame: one row per customer with the eleven model inputs and both labels."""
    return with_int_counts(load_training_frame(Dataset(spark, data_dir), as_of))


def stacked_training_frames(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = RETRAINING_DATES
) -> DataFrame:
    """Build training frames for multiple as-of dates in one DataFrame, for periodic retraining."""
    dataset = Dataset(spark, data_dir)
    usage_df = dataset.usage()
    snapshots_df = features.feature_snapshots(usage_df, dates)
    return with_int_counts(
        frames.build_training_frames(snapshots_df, dataset.customers(), usage_df, dates)
    )


def stratified_split(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Create a separate stratified 80/20 train/holdout split for each label."""
    return sampling.split_per_label(
        load_training_frame(Dataset(spark, data_dir), as_of), LABELS
    )


def one_hot_encoding(
    spark: SparkSession,
    data_dir: str,
    learn_date: date = TRAIN_DATE,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Fit a one-hot encoding on the model inputs at ``learn_date`` and apply it to those at ``as_of``."""
    dataset = Dataset(spark, data_dir)
    return Encoding.learn(load_model_inputs(dataset, learn_date)).nonzero_slots(
        load_model_inputs(dataset, as_of)
    )


def label_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TRAIN_DATE,
    horizons: Sequence[int] = SWEPT_HORIZONS,
) -> DataFrame:
    """Compute the class balance of the late-payment label for each horizon."""
    dataset = Dataset(spark, data_dir)
    return frame_audits.label_horizon_sweep(
        load_model_inputs(dataset, as_of), dataset.usage(), as_of, horizons
    )


def payment_leakage_audit(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Find customers whose features leak payment delays that were not yet known on ``as_of``."""
    return with_int_counts(
        frame_audits.find_payment_leakage(Dataset(spark, data_dir).usage(), as_of)
    )


def training_frame_attrition(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Count customers included in or excluded from the training frame by reason, with churn rates."""
    dataset = Dataset(spark, data_dir)
    return frame_audits.compute_frame_attrition(
        features.feature_snapshot(dataset.usage(), as_of), dataset.customers()
    )


def single_input_auc(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Compute the univariate AUC of each numeric input against each label."""
    return frame_audits.single_input_auc(
        load_training_frame(Dataset(spark, data_dir), as_of)
    )


def input_correlations(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN_DATE
) -> DataFrame:
    """Compute pairwise correlations among the numeric inputs and both labels."""
    return frame_audits.compute_input_correlations(
        load_training_frame(Dataset(spark, data_dir), as_of)
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    baseline: date = TRAIN_DATE,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Measure each feature's distribution drift between ``baseline`` and ``as_of``."""
    snapshots_df = features.feature_snapshots(
        Dataset(spark, data_dir).usage(), [baseline, as_of]
    )
    return frame_audits.feature_drift(snapshots_df, baseline, as_of)

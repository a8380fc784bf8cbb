"""Model evaluation queries that compare logged scores with observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnledger.operators import metrics, outcomes
from churnledger.operators.outcomes import MODEL_KEY, SUBGROUP_ATTRIBUTES
from churnledger.operators.recalibration import fit_isotonic_mapping
from churnledger.operators.resampling import bootstrap_auc_intervals
from churnledger.sources.dataset import Dataset


def score_outcomes(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Join each valid logged score to its outcome and the requested customer ``attributes``."""
    dataset = Dataset(spark, data_dir)
    return outcomes.score_outcomes(
        dataset.score_log(), dataset.customers(), dataset.usage(), attributes=attributes
    )


def score_log_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged scores included in or excluded from evaluation, by model and reason."""
    dataset = Dataset(spark, data_dir)
    return outcomes.score_log_attrition(dataset.score_log(), dataset.customers())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    metrics_df = metrics.compute_score_metrics(
        score_outcomes(spark, data_dir), MODEL_KEY
    )
    return metrics_df.select(*MODEL_KEY, "n_positive", "n_negative", "auc")


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's AUC using a customer-level bootstrap."""
    return bootstrap_auc_intervals(score_outcomes(spark, data_dir), MODEL_KEY)


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score per model and scoring date, alongside a base-rate baseline."""
    return metrics.compute_brier_scores(
        score_outcomes(spark, data_dir), [*MODEL_KEY, "as_of_date"]
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk across ten score bins for each model."""
    return metrics.calibration_table(score_outcomes(spark, data_dir), MODEL_KEY)


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift by score decile for each model."""
    return metrics.gains_by_decile(
        score_outcomes(spark, data_dir), MODEL_KEY, tie_breaker="score_id"
    )


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises F1 for each model, with its confusion matrix counts."""
    return metrics.find_best_f1_thresholds(score_outcomes(spark, data_dir), MODEL_KEY)


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by contract type, payment method, gender and senior citizen status."""
    return outcomes.subgroup_metrics(
        score_outcomes(spark, data_dir, SUBGROUP_ATTRIBUTES)
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise on the customers and dates that both scored."""
    return outcomes.compare_versions(score_outcomes(spark, data_dir))


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from score to observed risk for each model."""
    return fit_isotonic_mapping(score_outcomes(spark, data_dir), MODEL_KEY)

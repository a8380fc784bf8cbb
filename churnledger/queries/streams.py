"""Streaming queries that process all available input files and then stop.

Given a dedicated ``folder``, a query stores its checkpoint and tables there, and the next call
processes only the files that have arrived since. Without one, it starts from scratch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnledger.queries.common import with_int_counts
from churnledger.runtime import new_scratch_path
from churnledger.sources.dataset import Dataset
from churnledger.sources.warehouse import Warehouse
from churnledger.streaming.feed_jobs import QualityMonitor, UsageIngest, UsageUpsert
from churnledger.streaming.score_jobs import LiveRiskScores, ScoreOutcomes
from churnledger.streaming.usage_jobs import (
    ActivitySpells,
    StreamingFeatureSnapshot,
    RepeatLateAlerts,
    UsageWindows,
)

LIVE_FEATURE_DATE = date(2026, 7, 31)
LIVE_SCORE_DATE = date(2026, 8, 7)


def stream_usage_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the validation result of each distinct feed row, read from the usage and quarantine tables."""
    dataset = Dataset(spark, data_dir)
    return UsageIngest(
        spark, _resolve_stream_folder(spark, folder), dataset.customers()
    ).catch_up(dataset.as_streams().feed())


def stream_usage_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the feed and return the latest delivery for each customer and event date."""
    return UsageUpsert(spark, _resolve_stream_folder(spark, folder)).catch_up(
        Dataset(spark, data_dir).as_streams().feed()
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return hourly referential integrity results for the feed, with counts of redelivered and stale rows."""
    dataset = Dataset(spark, data_dir)
    return QualityMonitor(
        spark, _resolve_stream_folder(spark, folder), dataset.customers()
    ).catch_up(dataset.as_streams().feed())


def stream_feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LIVE_FEATURE_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Update the feature table from the usage stream and return the rows for its latest date."""
    folder = _resolve_stream_folder(spark, folder)
    job = StreamingFeatureSnapshot(
        spark, folder, Warehouse(spark, folder).features, as_of
    )
    return with_int_counts(job.catch_up(Dataset(spark, data_dir).as_streams().usage()))


def stream_usage_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return usage and late-bill metrics per contract over 30-day sliding windows ending each Saturday."""
    dataset = Dataset(spark, data_dir)
    return UsageWindows(
        spark, _resolve_stream_folder(spark, folder), dataset.customers()
    ).catch_up(dataset.as_streams().usage())


def stream_repeat_late_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return an alert for each time a customer pays late again within 90 days."""
    return RepeatLateAlerts(spark, _resolve_stream_folder(spark, folder)).catch_up(
        Dataset(spark, data_dir).as_streams().usage()
    )


def stream_activity_spells(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each customer's usage into activity spells separated by inactivity gaps."""
    return ActivitySpells(spark, _resolve_stream_folder(spark, folder)).catch_up(
        Dataset(spark, data_dir).as_streams().usage()
    )


def stream_score_outcomes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join each logged late-payment score to the first late bill within its label horizon, if any."""
    streams = Dataset(spark, data_dir).as_streams()
    return ScoreOutcomes(spark, _resolve_stream_folder(spark, folder)).catch_up(
        streams.score_log(), streams.usage()
    )


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LIVE_SCORE_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Return risk scores initialized from the usage history and updated from the feed."""
    dataset = Dataset(spark, data_dir)
    folder = _resolve_stream_folder(spark, folder)
    job = LiveRiskScores(
        spark,
        folder,
        Warehouse(spark, folder).scores,
        as_of,
        history=dataset.usage(),
        customers=dataset.customers(),
        scorecard_terms=dataset.scorecard_terms(),
    )
    return job.catch_up(dataset.as_streams().feed())


def _resolve_stream_folder(spark: SparkSession, folder: str | None) -> str:
    return folder or new_scratch_path(spark, "stream")

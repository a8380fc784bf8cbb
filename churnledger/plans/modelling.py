"""Train risk models from warehouse tables, save and load model versions, and persist scores."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from churnledger import schemas
from churnledger.models.boosting import (
    DEFAULT_BOOSTING_CONFIG,
    BoostingConfig,
    RiskModel,
)
from churnledger.models.importance import TOP_INPUTS
from churnledger.models.scorecards import read_scorecards, scorecard_scores
from churnledger.models.training import EVALUATION_SCHEMA, train_models
from churnledger.operators.frames import training_frame
from churnledger.plans.gate import require_open_gate
from churnledger.rules import DEFAULT_RULES, LABELS, Rules, date_range
from churnledger.runtime import (
    checkpoint,
    map_concurrently,
    create_small_dataframe,
    union_all,
)
from churnledger.sources import files
from churnledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class MissingSnapshotError(LookupError):
    """Raised when the feature table has no snapshot for the requested date."""


class MissingModelsError(LookupError):
    """Raised when the warehouse has no saved models."""


@dataclass(frozen=True)
class TrainingResult:
    """Fitted models by label, their evaluation results (``EVALUATION_SCHEMA``), and the training frame's row count."""

    models: dict[str, RiskModel]
    evaluation: DataFrame
    n_frame_rows: int


def read_snapshot(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Read the feature snapshot for ``as_of``, with no fallback to another date. Requires an open quality gate."""
    require_open_gate(warehouse)
    if not warehouse.features.has_date(as_of):
        raise MissingSnapshotError(
            f"{warehouse.features.path} has no snapshot for {as_of}; refresh that date first"
        )
    return warehouse.features.read_dates([as_of])


def train_from_warehouse(
    warehouse: Warehouse,
    train_date: date,
    config: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
    rules: Rules = DEFAULT_RULES,
) -> TrainingResult:
    """Fit and evaluate both risk models on the same training frame, and log their metrics and top features."""
    spark = warehouse.spark
    snapshot = read_snapshot(warehouse, train_date)
    usage = warehouse.usage.read_dates(
        date_range(rules.horizon_start(train_date), rules.horizon_end(train_date))
    )
    training_df = checkpoint(
        training_frame(snapshot, warehouse.customers.read(), usage, train_date, rules)
    )
    trained_models = train_models(training_df, config)

    evaluation_rows = []
    for model_rows in map_concurrently(
        spark, lambda trained: trained.evaluation().collect(), trained_models
    ):
        model_rows.sort(key=lambda row: row.importance_rank)
        log.info(
            "%(label_name)s: AUC %(auc)s, Brier score %(brier_score)s, "
            "%(n_train)d training and %(n_holdout)d holdout rows",
            model_rows[0].asDict(),
        )
        for row in model_rows[:TOP_INPUTS]:
            log.info(
                "%s: input %d is %s (%s)",
                row.label_name,
                row.importance_rank,
                row.input_name,
                row.importance,
            )
        evaluation_rows += model_rows
    models = {trained.label: trained.model for trained in trained_models}
    return TrainingResult(
        models,
        create_small_dataframe(spark, evaluation_rows, EVALUATION_SCHEMA),
        training_df.count(),
    )


def save_models(warehouse: Warehouse, models: Mapping[str, RiskModel]) -> None:
    """Save each model and its feature encoding as the next version for its label. Other labels are unaffected.

    A version is visible only once it is marked complete, so an interrupted save leaves the previous one in use.
    """

    def save(label: str) -> None:
        path_prefix = f"{warehouse.models}/{label}/version-"
        version = (
            max(files.list_folder_numbers(warehouse.spark, path_prefix), default=0) + 1
        )
        models[label].save(f"{path_prefix}{version}")
        files.mark_complete(warehouse.spark, f"{path_prefix}{version}")

    map_concurrently(warehouse.spark, save, models)


def load_models(warehouse: Warehouse) -> dict[str, RiskModel]:
    """Load the latest complete model version for each label, omitting labels that have none."""

    def load(label: str) -> RiskModel | None:
        path_prefix = f"{warehouse.models}/{label}/version-"
        versions = files.list_folder_numbers(
            warehouse.spark, path_prefix, complete_only=True
        )
        return (
            RiskModel.load(warehouse.spark, f"{path_prefix}{max(versions)}")
            if versions
            else None
        )

    models = map_concurrently(warehouse.spark, load, LABELS)
    return {label: model for label, model in zip(LABELS, models, strict=True) if model}


def score_with_models(
    warehouse: Warehouse,
    inputs: DataFrame,
    as_of: date,
    models: Mapping[str, RiskModel],
) -> DataFrame:
    """Score the model inputs for ``as_of`` with each model and overwrite that date's stored scores."""
    scores = (
        model.score(inputs).withColumn("label_name", lit(label))
        for label, model in models.items()
    )
    return _store_scores(
        warehouse, union_all(warehouse.spark, scores, schemas.SCORES), as_of
    )


def score_with_scorecards(
    warehouse: Warehouse, inputs: DataFrame, as_of: date, terms: DataFrame
) -> DataFrame:
    """Score the model inputs for ``as_of`` with each scorecard and overwrite that date's stored scores."""
    return _store_scores(
        warehouse, scorecard_scores(inputs, read_scorecards(terms)), as_of
    )


def _store_scores(warehouse: Warehouse, scores: DataFrame, as_of: date) -> DataFrame:
    require_open_gate(warehouse)
    warehouse.scores.replace_dates(scores, [as_of])
    log.info("replaced the scores for %s in %s", as_of, warehouse.scores.path)
    return warehouse.scores.read_dates([as_of])

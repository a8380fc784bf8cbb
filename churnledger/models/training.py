"""Training and evaluation of the churn and late-payment models.

The two risks are separate binary classification problems, each with its own train/holdout split:
a customer can have either risk without the other, and each needs its own decision threshold.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from churnledger.models.boosting import (
    DEFAULT_BOOSTING_CONFIG,
    BoostingConfig,
    RiskModel,
)
from churnledger.models.importance import permutation_importance
from churnledger.operators.sampling import (
    count_rows_by_class,
    allocate_holdout_quotas,
    split_by_quotas,
)
from churnledger.rules import INPUTS, LABELS, SCORE_COLUMNS
from churnledger.runtime import checkpoint, map_concurrently, create_small_dataframe
from churnledger.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, schema

log = logging.getLogger(__name__)

MIN_ROWS_PER_CLASS = 2

SPLIT_SCORES_SCHEMA = schema(
    label_name=STRING,
    customer_id=STRING,
    label_value=INT,
    in_holdout=BOOLEAN,
    score=DOUBLE,
)
EVALUATION_SCHEMA = schema(
    label_name=STRING,
    input_name=STRING,
    n_train=BIGINT,
    n_holdout=BIGINT,
    auc=DOUBLE,
    brier_score=DOUBLE,
    importance=DOUBLE,
    importance_rank=INT,
)
LOSS_CURVE_SCHEMA = schema(
    label_name=STRING,
    round_no=INT,
    n_train=BIGINT,
    n_holdout=BIGINT,
    train_loss=DOUBLE,
    holdout_loss=DOUBLE,
    is_best=BOOLEAN,
)


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model and its train/holdout split. Rows flagged ``in_holdout`` were excluded from training."""

    label: str
    model: RiskModel
    split: DataFrame
    n_train: int
    n_holdout: int

    def scores(self) -> DataFrame:
        """Return the predicted probability for every training and holdout customer (``SPLIT_SCORES_SCHEMA``)."""
        labelled_df = self.split.withColumns(
            {"label_name": lit(self.label), "label_value": col(self.label)}
        )
        return self.model.score(labelled_df).select(*SPLIT_SCORES_SCHEMA.names)

    def evaluation(self) -> DataFrame:
        """Return the holdout AUC, Brier score and permutation importance of each input (``EVALUATION_SCHEMA``)."""
        holdout_df = checkpoint(
            self.model.encoding.with_positions(self.split.filter("in_holdout"))
        )
        scores = {SCORE_COLUMNS[self.label]: self.model.probability()}
        importance_df = permutation_importance(
            holdout_df, lambda df: df.withColumns(scores), {self.label: INPUTS}
        )
        counts = {
            "n_train": lit(self.n_train).cast("bigint"),
            "n_holdout": lit(self.n_holdout).cast("bigint"),
        }
        return importance_df.withColumns(counts).select(*EVALUATION_SCHEMA.names)

    def loss_curve(self) -> DataFrame:
        """Return train and holdout loss per round, flagging the first holdout minimum (``LOSS_CURVE_SCHEMA``)."""
        train_losses = self.model.loss_by_tree(
            self.split.filter(~col("in_holdout")), self.label
        )
        holdout_losses = self.model.loss_by_tree(
            self.split.filter("in_holdout"), self.label
        )
        best_index = holdout_losses.index(min(holdout_losses))
        rows = [
            (
                self.label,
                index + 1,
                self.n_train,
                self.n_holdout,
                *losses,
                index == best_index,
            )
            for index, losses in enumerate(
                zip(train_losses, holdout_losses, strict=True)
            )
        ]
        return create_small_dataframe(self.split.sparkSession, rows, LOSS_CURVE_SCHEMA)


def has_enough_rows_per_class(
    df: DataFrame, label: str, classes: int = 2, min_rows: int = MIN_ROWS_PER_CLASS
) -> bool:
    """Return whether every class of ``label`` has enough rows, logging the class counts if not."""
    return _check_class_sizes(count_rows_by_class(df, label), label, classes, min_rows)


def train_model(
    df: DataFrame,
    label: str,
    config: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
    n_concurrent_fits: int = 1,
) -> TrainedModel | None:
    """Fit on a training split of a checkpointed DataFrame, stratified by ``label``.

    Returns None if a class has too few rows. The model is not refitted on the holdout set.
    """
    class_counts = count_rows_by_class(df, label)
    if not _check_class_sizes(class_counts, label):
        return None
    quotas = allocate_holdout_quotas(class_counts)
    split_df = checkpoint(split_by_quotas(df, label, quotas, config.seed))
    n_holdout = sum(quotas.values())
    model = RiskModel.fit(
        split_df.filter(~col("in_holdout")), label, config, n_concurrent_fits
    )
    return TrainedModel(
        label, model, split_df, sum(class_counts.values()) - n_holdout, n_holdout
    )


def train_models(
    df: DataFrame, config: BoostingConfig = DEFAULT_BOOSTING_CONFIG
) -> list[TrainedModel]:
    """Train both models concurrently on a checkpointed DataFrame, skipping labels with too few rows in a class."""
    models = map_concurrently(
        df.sparkSession,
        lambda label: train_model(df, label, config, len(LABELS)),
        LABELS,
    )
    return [model for model in models if model]


def _check_class_sizes(
    class_counts: Mapping[int, int],
    label: str,
    classes: int = 2,
    min_rows: int = MIN_ROWS_PER_CLASS,
) -> bool:
    has_enough_rows = (
        len(class_counts) == classes and min(class_counts.values()) >= min_rows
    )
    if not has_enough_rows:
        log.warning(
            "no model for %s: %d classes of %d rows are needed, found %s",
            label,
            classes,
            min_rows,
            class_counts,
        )
    return has_enough_rows

"""Fit, score, save and load a gradient-boosted risk model."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, floor, lit, struct

from churnledger.models.encoding import UNSEEN_CATEGORY_CODE, Encoding
from churnledger.models.preparation import num_boosting_partitions, single_precision
from churnledger.models.trees import (
    BoostingConfig,
    Tree,
    add_tree_predictions,
    as_matrix,
    compact_codes,
    grow_trees,
)
from churnledger.operators.ordering import with_running_totals
from churnledger.rules import CATEGORICAL_INPUTS, INPUTS, NUMERIC_INPUTS
from churnledger.runtime import run_concurrently
from churnledger.schemas import BIGINT, INT, schema
from churnledger.sources import files

DEFAULT_BOOSTING_CONFIG = BoostingConfig()


@dataclass(frozen=True)
class Ensemble:
    """The model state serialized to executors. Its size depends on the config, not on the data volume.

    ``edges`` holds the bin edges of each numeric input, and ``first_codes`` holds each input's code offset.
    """

    start: float
    edges: Sequence[Sequence[float]]
    first_codes: Sequence[int]
    trees: Sequence[Tree] = ()

    def codes(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Encode numeric inputs and category positions as a code matrix. Unseen categories match no split."""
        numerics = as_matrix(columns[: len(self.edges)])
        positions = as_matrix(columns[len(self.edges) :])
        bins = np.vstack([*map(np.searchsorted, self.edges, numerics.T), positions.T]).T
        return compact_codes(
            np.where(
                bins == UNSEEN_CATEGORY_CODE,
                UNSEEN_CATEGORY_CODE,
                bins + self.first_codes,
            )
        )

    def staged_log_odds(self, columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the cumulative log-odds after each boosting iteration."""
        codes, log_odds = self.codes(columns), self.start
        for tree in self.trees:
            log_odds = log_odds + tree.predict(codes)
            yield log_odds

    def probabilities(self, *columns: pa.Array) -> pa.Array:
        return pa.array(
            np.exp(
                -np.logaddexp(
                    0,
                    -add_tree_predictions(self.start, self.trees, self.codes(columns)),
                )
            )
        )


@dataclass(frozen=True)
class RiskModel:
    """A boosted tree ensemble and the encoding it was fitted with.

    Boosting starts from the training set's log-odds, so scores for imbalanced labels need no calibration.
    A tree can split on any single training category, which is equivalent to splitting on its one-hot slot.
    """

    encoding: Encoding
    ensemble: Ensemble

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        config: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
        concurrent_fits: int = 1,
    ) -> "RiskModel":
        """Fit the encoding and the trees on ``df`` alone, using only the eleven inputs as features.

        ``concurrent_fits`` is the number of fits sharing the cluster. It affects the task count but not the model.
        """
        encoding, edges, (n_rows, n_positive) = run_concurrently(
            df.sparkSession,
            lambda: Encoding.learn(df),
            lambda: _bin_edges(df, config.max_bins),
            df.agg(count("*"), count_if(col(label) == 1)).first,
        )
        bin_counts = [encoding.sizes.get(name, config.max_bins) for name in INPUTS]
        code_offsets = list(accumulate(bin_counts, initial=0))
        ensemble = Ensemble(
            math.log(max(n_positive, 0.5) / max(n_rows - n_positive, 0.5)),
            edges,
            code_offsets[:-1],
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = ensemble.codes(batch.columns[1:]).astype(np.int64)
                yield pa.record_batch([batch[0], *codes.T], ["outcome", *INPUTS])

        examples = encoding.with_positions(df).select(
            col(label).cast("int"), *_model_columns()
        )
        encoded = examples.repartition(
            num_boosting_partitions(df, n_rows, concurrent_fits)
        ).mapInArrow(
            encode_batches, schema(outcome=INT, **dict.fromkeys(INPUTS, BIGINT))
        )
        trees = grow_trees(
            encoded.withColumn("log_odds", lit(ensemble.start)),
            code_offsets[1:],
            config,
        )
        return cls(encoding, replace(ensemble, trees=trees))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        payload = json.loads(files.read_text(spark, f"{folder}/ensemble.json"))
        trees = [
            Tree(**{name: np.array(values) for name, values in tree.items()})
            for tree in payload.pop("trees")
        ]
        return cls(
            Encoding.load(spark, f"{folder}/categories"),
            Ensemble(**payload, trees=trees),
        )

    def save(self, folder: str) -> None:
        """Write the model to ``folder``, which must not already contain a model."""
        self.encoding.save(f"{folder}/categories")
        payload = json.dumps(asdict(self.ensemble), default=np.ndarray.tolist)
        files.write_text(
            self.encoding.categories.sparkSession, f"{folder}/ensemble.json", payload
        )

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        encoded = self.encoding.with_positions(
            df.select(struct("*").alias("row"), *INPUTS)
        )
        return encoded.select("row.*", self.probability().alias(output_col))

    def probability(self) -> Column:
        """Return the positive-class probability for rows encoded by ``encoding.with_positions``."""
        return arrow_udf(self.ensemble.probabilities, "double")(*_model_columns())

    def split_positions(self) -> Mapping[str, list[int]]:
        """Return the category positions used in tree splits, per input. Other categories score as unseen."""
        splits = {
            pair
            for tree in self.ensemble.trees
            for pair in zip(tree.inputs, tree.lows.tolist(), strict=True)
        }
        return {
            name: sorted(
                code - self.ensemble.first_codes[index]
                for index, code in splits
                if INPUTS[index] == name
            )
            for name in CATEGORICAL_INPUTS
        }

    def loss_by_tree(self, df: DataFrame, label: str) -> list[float]:
        """Return the mean log loss (natural log) on labelled rows after each boosting iteration."""
        ensemble = self.ensemble

        def sum_batch_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                signs = 1 - 2 * batch[0].to_numpy()
                losses = [
                    np.logaddexp(0, signs * logit).sum()
                    for logit in ensemble.staged_log_odds(batch.columns[1:])
                ]
                yield pa.record_batch(
                    {
                        "tree": range(len(losses)),
                        "loss": losses,
                        "rows": [len(batch)] * len(losses),
                    }
                )

        examples = self.encoding.with_positions(df).select(label, *_model_columns())
        sums = examples.mapInArrow(
            sum_batch_losses, "tree bigint, loss double, rows bigint"
        )
        return [
            loss
            for _, loss in sorted(
                sums.groupBy("tree").agg(F.sum("loss") / F.sum("rows")).collect()
            )
        ]


def _model_columns() -> list[Column]:
    return [
        *(single_precision(name).alias(name) for name in NUMERIC_INPUTS),
        *map(col, CATEGORICAL_INPUTS),
    ]


def _bin_edges(df: DataFrame, max_bins: int) -> list[list[float]]:
    """Return the midpoints between adjacent exact quantile bins for each numeric input."""
    values = df.select(_model_columns()).unpivot(
        [], list(NUMERIC_INPUTS), "input_name", "value"
    )
    ranked = with_running_totals(
        values.groupBy("input_name", "value").count(),
        ["input_name"],
        ["value"],
        ["count"],
    )
    bin_index = floor(
        max_bins * (col("count_before") + col("count") / 2) / col("count_total")
    )
    bins = sorted(
        ranked.groupBy("input_name", bin_index)
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    return [
        [
            (lower[-1] + upper[-2]) / 2
            for lower, upper in pairwise(row for row in bins if row.input_name == name)
        ]
        for name in NUMERIC_INPUTS
    ]

"""Shared utilities for the text classifiers: bounded sampling of labelled documents and an optimiser."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, get, lit, pmod, xxhash64

from churnledger.llm.documents import select_id_and_text
from churnledger.llm.ragged import Ragged
from churnledger.operators.joins import lookup_join
from churnledger.runtime import checkpoint, create_small_dataframe

_SAMPLING_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the number of ``documents`` and total feature ``values`` in a training sample."""

    documents: int
    values: int


@dataclass(frozen=True)
class LabelledSample:
    """Per-document features, labels and sample weights. The weights average 1 and restore the class distribution."""

    features: Ragged
    labels: np.ndarray
    weights: np.ndarray

    def log_odds(self) -> float:
        """Return the smoothed log-odds of label 1, or 0 for an empty sample."""
        positive_weight = self.weights @ self.labels
        return float(
            np.log(
                (positive_weight + 0.5) / (self.weights.sum() - positive_weight + 0.5)
            )
        )


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    extract_features: Callable[[str], Column],
    limits: SampleLimits,
) -> LabelledSample:
    """Collect the features of a deterministic stratified sample, with half of the document limit per class.

    Features are computed on the executors from the full text. Null ids and labels other than 0 and 1 are
    ignored. Duplicate rows in either table count once, and conflicting labels resolve to 1.
    """
    label = col(label_column).cast("int")
    valid_labels = labels.filter(label.isin(0, 1)).select(
        col("doc_id").cast("long"), label.alias("label")
    )
    texts = select_id_and_text(documents)
    valid_labels = checkpoint(
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    class_counts = np.array(
        valid_labels.agg(*(count_if(col("label") == value) for value in (0, 1))).first()
    )
    fractions = (limits.documents / 2 / np.maximum(class_counts, 1)).tolist()
    candidates = valid_labels.filter(
        pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
        < _SAMPLING_HASH_RANGE * get(lit(fractions), col("label"))
    )

    joined = lookup_join(texts, candidates, ["doc_id"]).withColumn(
        "lot", xxhash64("text", "doc_id")
    )
    features = checkpoint(
        joined.select("lot", "label", extract_features("text").alias("values"))
    )
    feature_sizes = (
        features.groupBy("lot")
        .agg(F.max(F.size("values")))
        .orderBy("lot")
        .limit(limits.documents)
    )
    remaining_capacity = limits.values
    selected_hashes = []
    for row_hash, size in feature_sizes.collect():
        if size <= remaining_capacity:
            remaining_capacity -= size
            selected_hashes.append((row_hash,))
    features = features.join(
        broadcast(
            create_small_dataframe(documents.sparkSession, selected_hashes, "lot long")
        ),
        "lot",
    )
    sample = features.dropDuplicates(["lot"]).toArrow().sort_by("lot")

    sample_labels = sample["label"].to_numpy()
    weights = (
        class_counts[sample_labels]
        / np.bincount(sample_labels, minlength=2)[sample_labels]
    )
    return LabelledSample(
        Ragged.from_arrow(sample["values"]),
        sample_labels,
        weights * len(weights) / max(weights.sum(), 1),
    )


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_parameters: np.ndarray,
    steps: int,
    rate: float | np.ndarray,
) -> np.ndarray:
    """Minimise an objective using Adam (Kingma and Ba, 2015), with the learning rate decaying linearly to zero."""
    parameters = initial_parameters.copy()
    first_moment = np.zeros_like(initial_parameters)
    second_moment = np.zeros_like(initial_parameters)
    for step in range(1, steps + 1):
        gradient = gradient_fn(parameters)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= rate * (1 - (step - 1) / steps) * direction
    return parameters


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def score_documents(
    documents: DataFrame, score_fn: Callable[[str], Column]
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for every row."""
    scores = select_id_and_text(documents).select(
        "doc_id", score_fn("text").alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))

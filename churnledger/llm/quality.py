"""Document quality classifier using a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its potential depends on its own features and those of the adjacent
lines, and a transition weight favours neighbours with the same label. Forward-backward computes each
line's probability of being good, and document quality is the length-weighted mean of these probabilities.

Only documents are labelled, so line labels are latent: the CRF is trained by minimising the
cross-entropy of that mean.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, posexplode, split

from churnledger.llm.batches import make_text_udf
from churnledger.llm.documents import select_id_and_text
from churnledger.llm.learning import (
    LabelledSample,
    SampleLimits,
    collect_labelled_sample,
    minimise,
    score_documents,
)
from churnledger.llm.line_features import FEATURES, extract_line_features
from churnledger.llm.ragged import Ragged, concat_ranges, is_run_start

_MAX_POTENTIAL = 30.0
_FINITE_DIFFERENCE_STEP = 1e-5
_LABEL_NOISE = 1e-3


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. ``penalty`` is the precision of a Gaussian prior on the standardised features' weights."""

    sample: SampleLimits = SampleLimits(documents=6_000, values=2_000_000)
    steps: int = 120
    penalty: float = 0.5


DEFAULT_TRAINING_CONFIG = QualityTrainingConfig()


class LinearChainBatch:
    """Vectorised forward-backward over a batch of binary-label chains, one position at a time."""

    def __init__(self, chain_lengths: np.ndarray):
        positions = concat_ranges(0, chain_lengths)
        # Sort longer chains first, so the chains at each position are a prefix of those at the previous one.
        self._order = np.lexsort((-np.repeat(chain_lengths, chain_lengths), positions))
        position_ranges = list(
            pairwise([0, *np.cumsum(np.bincount(positions)).tolist()])
        )
        self._steps = [
            (slice(previous_start, previous_start + end - start), slice(start, end))
            for (previous_start, _), (start, end) in pairwise(position_ranges)
        ]

    def marginals(self, potentials: np.ndarray, transition: float) -> np.ndarray:
        """Return each line's marginal probability of label 1.

        A label sequence's score is the sum of the potentials of its 1s, plus ``transition`` per equal adjacent pair.
        Messages are stored as odds, which stay within ``exp(±transition)`` regardless of chain length.
        """
        odds = np.exp(np.clip(potentials[self._order], -_MAX_POTENTIAL, _MAX_POTENTIAL))
        transition_factor = np.exp(transition)
        forward, backward = np.ones((2, len(odds)))
        for previous, current in self._steps:
            belief = odds[previous] * forward[previous]
            forward[current] = (belief * transition_factor + 1) / (
                belief + transition_factor
            )
        for previous, current in reversed(self._steps):
            belief = odds[current] * backward[current]
            backward[previous] = (belief * transition_factor + 1) / (
                belief + transition_factor
            )
        marginals = np.empty(len(odds))
        marginals[self._order] = 1 / (1 + 1 / (odds * forward * backward))
        return marginals


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF: feature standardisation parameters, feature weights and the transition weight."""

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    transition: float

    def probability(self, text: Column | str) -> Column:
        """Return the text's quality score, from 0 to 1. Null or blank text has no good lines and scores 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts)
            return pa.array(
                lines.holding(_line_length_weights(lines) * self._marginals(lines))
                .sums()
                .clip(0, 1)
            )

        return make_text_udf(score_batch, "double")(text)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` for every row, including duplicates and null ids.

        Requires no shuffle. Other columns are ignored, and empty input produces empty output.
        """
        return score_documents(documents, self.probability)

    def label_lines(self, documents: DataFrame) -> DataFrame:
        """Classify each non-blank line.

        Returns ``doc_id``, ``line_number`` (zero-based, skipping blanks), ``line``, ``probability`` and ``is_good``.
        """

        def compute_marginals(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts)
            return lines.holding(self._marginals(lines)).to_arrow()

        scored_documents = select_id_and_text(documents).select(
            "doc_id",
            F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")).alias("line"),
            make_text_udf(compute_marginals, "array<double>")("text").alias(
                "probability"
            ),
        )
        lines = scored_documents.select(
            "doc_id",
            posexplode(arrays_zip("line", "probability")).alias("line_number", "pair"),
        )
        return lines.select("doc_id", "line_number", "pair.*").withColumn(
            "is_good", col("probability") >= 0.5
        )

    def _marginals(self, lines: Ragged) -> np.ndarray:
        potentials = (
            _build_context_features(lines, self.centres, self.scales) @ self.weights
        )
        return LinearChainBatch(lines.sizes).marginals(potentials, self.transition)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    training: QualityTrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> QualityModel:
    """Fit a quality model on a bounded sample of the documents labelled 0 or 1.

    See ``collect_labelled_sample`` for how invalid and duplicate rows are handled. With only one class,
    every line is assigned that class. With no labels, every line gets a probability of 0.5.
    """

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        return Ragged(lines.values.ravel(), lines.offsets * len(FEATURES)).to_arrow()

    features_udf = make_text_udf(extract_flat_features, "array<float>")
    return _fit(
        collect_labelled_sample(
            documents, labels, label_column, features_udf, training.sample
        ),
        training,
    )


def _fit(sample: LabelledSample, training: QualityTrainingConfig) -> QualityModel:
    lines = Ragged(
        sample.features.values.reshape(-1, len(FEATURES)),
        sample.features.offsets // len(FEATURES),
    )
    raw_features = lines.values if len(lines.values) else np.zeros((1, len(FEATURES)))
    centres = raw_features.mean(axis=0, dtype=np.float64)
    scales = raw_features.std(axis=0, dtype=np.float64) + 0.05
    inputs = _build_context_features(lines, centres, scales)
    length_weights = _line_length_weights(lines)
    chains = LinearChainBatch(lines.sizes)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        potentials = inputs @ parameters[:-1]
        transition = parameters[-1]
        marginals = chains.marginals(potentials, transition)
        quality = (
            _LABEL_NOISE
            + (1 - 2 * _LABEL_NOISE) * lines.holding(length_weights * marginals).sums()
        )
        errors = np.repeat(
            sample.weights * (quality - sample.labels) / (quality * (1 - quality)),
            lines.sizes,
        )
        # The marginals' Jacobian is a covariance matrix and hence symmetric, so perturbing the potentials by the
        # length weights gives the quality gradient with respect to all potentials in one pass (Domke, 2010).
        potential_deltas = (
            chains.marginals(
                potentials + _FINITE_DIFFERENCE_STEP * length_weights, transition
            )
            - marginals
        )
        transition_deltas = length_weights * (
            chains.marginals(potentials, transition + _FINITE_DIFFERENCE_STEP)
            - marginals
        )
        gradient = (
            np.append((errors * potential_deltas) @ inputs, errors @ transition_deltas)
            / _FINITE_DIFFERENCE_STEP
        )
        gradient[1:] += training.penalty * parameters[1:]
        return gradient

    parameters = np.zeros(inputs.shape[1] + 1)
    parameters[0] = sample.log_odds()
    if len(set(sample.labels)) == 2:
        parameters = minimise(compute_gradient, parameters, training.steps, rate=0.2)
    return QualityModel(centres, scales, parameters[:-1], parameters[-1])


def _build_context_features(
    lines: Ragged, centres: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Stack the bias and standardised features of each line and its two neighbours, zero-padding at document ends."""
    line_features = np.column_stack(
        [np.ones(len(lines.values)), (lines.values - centres) / scales]
    )
    is_first_line = is_run_start(lines.row_numbers())[:, None]
    return np.hstack(
        [
            line_features,
            np.roll(line_features, 1, axis=0) * ~is_first_line,
            np.roll(line_features * ~is_first_line, -1, axis=0),
        ]
    )


def _line_length_weights(lines: Ragged) -> np.ndarray:
    """Return each line's byte length as a fraction of its document's total."""
    lengths = np.exp(
        lines.values[:, FEATURES.index("log_bytes")].astype(np.float64)
    ).round()
    return lengths / np.repeat(lines.holding(lengths).sums(), lines.sizes)

"""A toxicity classifier: a factorization machine (Rendle, 2010) over the hashed words of a document.

Each term has a linear weight and a latent vector, and each pair of terms in a document contributes the dot
product of their vectors. The model can therefore learn interactions that a linear model cannot, such as
an insult and a group's name being toxic together but harmless separately.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from churnledger.llm.batches import make_text_udf
from churnledger.llm.learning import (
    LabelledSample,
    SampleLimits,
    collect_labelled_sample,
    minimise,
    score_documents,
    sigmoid,
)
from churnledger.llm.ragged import Ragged, look_up
from churnledger.llm.words import tokenize_alphanumeric
from churnledger.rules import SEED

_HASH_BITS = 31
_BATCH_DOCUMENTS = 512


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. Every hashed word in the sample gets a weight and ``factors`` latent factors.

    The L2 penalties are the precisions of Gaussian priors, which shrink weak terms without dropping any. The
    prior on a term's factors widens with its document frequency and reaches half its full width at
    ``factor_documents``. Otherwise the model would overfit long texts through their many rare-word pairs.
    """

    sample: SampleLimits = SampleLimits(documents=24_000, values=12_000_000)
    factors: int = 8
    steps: int = 600
    weight_penalty: float = 0.2
    factor_penalty: float = 25.0
    factor_documents: int = 25


DEFAULT_TRAINING_CONFIG = ToxicityTrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine. ``terms`` is sorted; each term has a weight and a column of ``factors``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored on the bias alone."""
        return make_text_udf(self._probabilities, "double")(text)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` for every row, including duplicates and null ids.

        No shuffle is needed. Other columns are ignored, and empty input returns no rows.
        """
        return score_documents(documents, self.probability)

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at or below the threshold, with all their columns."""
        return documents.filter(
            self.probability(col("text").cast("string")) <= threshold
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        term_indices = _index_known_terms(_hash_terms(texts), self.terms)
        return pa.array(
            sigmoid(self.bias + _log_odds(term_indices, self.weights, self.factors)[0])
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    training: ToxicityTrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Fit on a bounded sample of the documents labelled 0 or 1; see ``collect_labelled_sample`` for edge cases.

    With only one class, the model always predicts that class. With no labels, every text scores 0.5.
    """
    hash_terms_udf = make_text_udf(
        lambda texts: _hash_terms(texts).to_arrow(), "array<int>"
    )
    return _fit(
        collect_labelled_sample(
            documents, labels, label_column, hash_terms_udf, training.sample
        ),
        training,
    )


def _fit(sample: LabelledSample, training: ToxicityTrainingConfig) -> ToxicityModel:
    if len(set(sample.labels)) < 2:
        return ToxicityModel(
            np.empty(0, np.int32),
            sample.log_odds(),
            np.empty(0),
            np.empty((training.factors, 0)),
        )
    terms, prior_scales = _compute_term_priors(sample)
    term_indices = sample.features.holding(
        np.searchsorted(terms, sample.features.values)
    )
    rng = np.random.default_rng(SEED)
    n_documents = len(sample.labels)

    # One column per term holds its weight and factors. The bias is in the first row of an extra last column.
    initial_params = np.zeros((1 + training.factors, len(terms) + 1), np.float32)
    initial_params[1:, :-1], initial_params[0, -1] = (
        rng.normal(0, 0.01, (training.factors, len(terms))),
        sample.log_odds(),
    )
    penalties = np.zeros_like(initial_params)
    penalties[0, :-1] = training.weight_penalty / prior_scales**2
    penalties[1:, :-1] = (
        training.factor_penalty
        * (1 + training.factor_documents / np.bincount(term_indices.values)) ** 2
    )
    penalties /= n_documents

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        batch = rng.choice(
            n_documents, min(n_documents, _BATCH_DOCUMENTS), replace=False
        )
        batch_terms = term_indices.take(batch)
        factors = params[1:, :-1]
        log_odds, factor_sums = _log_odds(batch_terms, params[0, :-1], factors)
        errors = (
            (sigmoid(params[0, -1] + log_odds) - sample.labels[batch])
            * sample.weights[batch]
            / len(batch)
        )

        def sum_by_term(doc_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                batch_terms.values, doc_values.repeat(batch_terms.sizes), len(terms)
            ).astype(np.float32)

        gradient = penalties * params
        term_errors = sum_by_term(errors)
        gradient[0] += np.append(term_errors, errors.sum())
        for factor_gradient, factor, factor_sum in zip(
            gradient[1:, :-1], factors, factor_sums, strict=True
        ):
            factor_gradient += sum_by_term(errors * factor_sum) - term_errors * factor
        return gradient

    learning_rates = np.array([0.2] + [0.02] * training.factors, np.float32)
    fitted = minimise(
        compute_gradient, initial_params, training.steps, learning_rates[:, None]
    )
    return ToxicityModel(
        terms, float(fitted[0, -1]), fitted[0, :-1].copy(), fitted[1:, :-1].copy()
    )


def _compute_term_priors(sample: LabelledSample) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's distinct terms and the scale of the prior on each term's weight.

    The scale is the term's absolute log frequency ratio, weighted by its statistical significance. Without
    it, the thousands of weakly predictive words in a long document would add up to noise.
    """
    terms, doc_freqs = np.unique(sample.features.values, return_counts=True)
    toxic_terms, counts = np.unique(
        sample.features.take(np.flatnonzero(sample.labels)).values, return_counts=True
    )
    n_toxic = np.zeros(len(terms), np.float32)
    n_toxic[np.searchsorted(terms, toxic_terms)] = counts
    n_clean = (doc_freqs - n_toxic).astype(np.float32)
    base_rate = float((counts.sum() + 1) / (doc_freqs.sum() + 2))
    toxic_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
    deviance = 2 * (
        n_toxic * np.log(toxic_rate / base_rate)
        + n_clean * np.log((1 - toxic_rate) / (1 - base_rate))
    )
    log_ratio = np.log(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate)
    significance = sigmoid(deviance / 2 - np.log(len(terms) + 1) / 2)
    return terms, np.abs(log_ratio) * significance + 0.05


def _hash_terms(texts: pa.Array) -> Ragged:
    word_hashes = tokenize_alphanumeric(texts)
    return word_hashes.holding(
        (word_hashes.values >> (64 - _HASH_BITS)).astype(np.int32)
    ).distinct()


def _index_known_terms(term_hashes: Ragged, terms: np.ndarray) -> Ragged:
    """Map each document's term hashes to indices in ``terms``, dropping terms not seen in training."""
    match_indices, term_indices = look_up(terms, term_hashes.values)
    return term_hashes.select(match_indices).holding(term_indices)


def _log_odds(
    term_indices: Ragged, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds without bias, and the factor sums. Pairwise terms are ``(sum(v)**2 - sum(v**2)) / 2``."""
    term_scores = weights.take(term_indices.values).astype(np.float64)
    factor_sums = np.empty((len(factors), len(term_indices)))
    for i, factor in enumerate(factors):
        values = factor.take(term_indices.values).astype(np.float64)
        factor_sums[i] = term_indices.holding(values).sums()
        term_scores -= values**2 / 2
    return (
        term_indices.holding(term_scores).sums() + (factor_sums**2).sum(axis=0) / 2,
        factor_sums,
    )

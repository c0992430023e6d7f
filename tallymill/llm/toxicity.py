"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a weight and a short vector of latent factors, and the dot product of two such vectors is their
interaction weight. The model can therefore learn that an insult and the mention of a group are toxic together even
if neither is alone. Terms are words and their stems, obtained by stripping short suffixes so inflected forms match.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from tallymill.llm.labelled import (
    NUM_FOLDS,
    TrainingSample,
    SampleBounds,
    add_scores,
    calibrate,
    collect_training_sample,
    lookup_terms,
    log_count_ratios,
    sigmoid,
)
from tallymill.llm.words import BASE, WORD_NORMALIZATION_TABLE, hash_terms
from tallymill.shipping import check_model_size, broadcast_model

SAMPLE_BOUNDS = SampleBounds(rows=20_000, terms=1 << 13)

_STEM_BYTES = (4, 5, 6, 7, 8)
_MAX_ENDING_BYTES = 4
_SHORT_TEXT_WORDS = 100

_BATCH_SIZE = 128
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_ADAGRAD_INITIAL_ACCUMULATOR = 0.01
_REGULARIZATION_STRENGTH = 3.0
_FACTOR_SCALE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with a weight and a row of latent factors for each term hash in ``vocabulary``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def margin(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the log odds of label 1. Pairwise interactions are summed in time linear in the number of terms."""
        weighted = self.factors[indices] * values[:, None]
        interactions = (
            np.square(weighted.sum(axis=0)).sum() - np.square(weighted).sum()
        ) / 2
        return float(self.bias + (self.weights[indices] * values).sum() + interactions)

    def score(self, text: bytes) -> float:
        """Return the probability that a UTF-8 text has label 1."""
        return float(
            sigmoid(
                self.margin(
                    *lookup_terms(self.vocabulary, *_extract_term_features(text))
                )
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rank: int = 4,
    bounds: SampleBounds = SAMPLE_BOUNDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a model to predict ``label`` from text, on a sample of the labelled documents limited by ``bounds``.

    ``rank`` is the number of factors per term; 0 gives a linear model. Null ids and labels are ignored. Texts are
    deduplicated, and conflicting labels resolve to 1. With no labelled rows, nothing is classified as toxic.
    """
    return _fit_sample(
        collect_training_sample(
            docs, labels, label, _extract_term_features, bounds, doc_id, text
        ),
        rank,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 at or above ``threshold``. Requires no shuffle.

    Scoring uses the full text and no other input. Null or empty text is scored on the bias alone. Duplicate rows
    get equal scores, empty input returns no rows, and existing columns with these names are replaced.
    """
    model_bytes = model.vocabulary.nbytes + model.weights.nbytes + model.factors.nbytes
    check_model_size(docs.sparkSession, "the toxicity model", model_bytes)
    get_model = broadcast_model(
        docs.sparkSession, vars(model), lambda fields: ToxicityModel(**fields)
    )
    return add_scores(docs, lambda content: get_model().score(content), threshold, text)


def _extract_term_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return term hashes and feature values: log-scaled counts for short texts, and frequencies for long ones."""
    words = text.translate(WORD_NORMALIZATION_TABLE).split()
    terms, counts = np.unique(
        np.append(hash_terms(words), _hash_stems(words)).view(np.int64),
        return_counts=True,
    )
    return terms, np.log1p(2 * counts / (1 + len(words) / _SHORT_TEXT_WORDS)).astype(
        np.float32
    )


def _hash_stems(words: list[bytes]) -> np.ndarray:
    """Hash each word's candidate stems. Suffix length is capped, since a much longer word is not an inflection."""
    prefixes = np.array(words, "S8").view("<u8")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    stems = [
        prefixes[(lengths > size) & (lengths <= size + _MAX_ENDING_BYTES)]
        & (2 ** (8 * size) - 1)
        for size in _STEM_BYTES
    ]
    return np.concatenate(stems) * np.uint64(BASE)


def _fit_sample(sample: TrainingSample, rank: int) -> ToxicityModel:
    slope, intercept = calibrate(
        sample,
        lambda fold_mask: _train_adagrad(sample, fold_mask, rank),
        ToxicityModel.margin,
    )
    model = _train_adagrad(sample, np.ones(NUM_FOLDS, bool), rank)
    return replace(
        model,
        weights=slope * model.weights,
        factors=slope**0.5 * model.factors,
        bias=slope * model.bias + intercept,
    )


def _train_adagrad(
    sample: TrainingSample, fold_mask: np.ndarray, rank: int
) -> ToxicityModel:
    """Minimize the regularized logistic loss on the selected folds with mini-batch AdaGrad.

    The first parameter column holds the linear weights, scaled by each term's absolute log-count ratio. This
    penalizes a rare but discriminative word less than a common one that fits by chance.
    """
    train_indices = np.flatnonzero(fold_mask[sample.folds])
    rng = np.random.default_rng(0)
    scales = np.full((len(sample.vocabulary), 1 + rank), _FACTOR_SCALE)
    scales[:, 0] = np.abs(log_count_ratios(sample.counts[fold_mask].sum(axis=0)))
    parameters = rng.normal(0, 0.1, scales.shape) * (np.arange(1 + rank) > 0)
    squared_grad_sum = np.full_like(parameters, _ADAGRAD_INITIAL_ACCUMULATOR)
    n_positives = sample.labels[train_indices].sum()
    bias = float(np.log((n_positives + 1) / (len(train_indices) - n_positives + 2)))
    for _ in range(_TRAINING_STEPS if len(train_indices) else 0):
        gradient, bias_gradient = _compute_gradient(
            sample, rng.choice(train_indices, _BATCH_SIZE), parameters * scales, bias
        )
        gradient = (
            gradient * scales
            + _REGULARIZATION_STRENGTH / len(train_indices) * parameters
        )
        squared_grad_sum += gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        bias -= bias_gradient
    parameters *= scales
    return ToxicityModel(
        sample.vocabulary, parameters[:, 0].copy(), parameters[:, 1:].copy(), bias
    )


def _compute_gradient(
    sample: TrainingSample, batch: np.ndarray, parameters: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Return the gradients of a batch's mean loss with respect to the weights and factors, and to the bias."""
    col_indices, values = (
        np.concatenate([arrays[row] for row in batch])
        for arrays in (sample.columns, sample.values)
    )
    row_indices = np.repeat(
        np.arange(len(batch)), [len(sample.columns[row]) for row in batch]
    )
    weighted = parameters.take(col_indices, axis=0).T * values
    sums = np.array(
        [np.bincount(row_indices, entries, len(batch)) for entries in weighted]
    )
    sum_squares = np.bincount(
        row_indices, np.square(weighted[1:]).sum(axis=0), len(batch)
    )
    margins = bias + sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_squares) / 2
    errors = (sigmoid(margins) - sample.labels[batch]) / len(batch)
    gradients = sums.take(row_indices, axis=1) - weighted
    gradients[0] = 1
    gradients *= errors[row_indices] * values
    return np.array(
        [np.bincount(col_indices, entries, len(parameters)) for entries in gradients]
    ).T, float(errors.sum())
